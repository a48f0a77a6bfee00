"""Tests for language model scores against a recursive reference implementation of context-tree weighting (CTW)."""

import math
import random
import zlib
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.builders import create_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import documents_df, reference_words, prose
from tillbook.llm import context_tree, queries
from tillbook.llm.language_model import score_documents


def bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit of the normalised text."""
    data = (
        b"\n" * depth + b"".join(word + b" " for word in reference_words(text)) + b"\n"
    )
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index, bit in enumerate(bits):
            yield bits[:bit_index], data[offset - depth : offset][::-1], bit


def weighted(events):
    """Return the CTW weighted probability of a sequence of (remaining context, bit) events."""
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    branches = {context[0] for context, _ in events if context}
    if not branches:
        return kt_estimate
    children = (
        [(context[1:], bit) for context, bit in events if context[0] == branch]
        for branch in branches
    )
    return (kt_estimate + math.prod(map(weighted, children))) / 2


def reference_ctw_score(text, train_texts, depth):
    """Sum each bit's log10 probability: the ratio of the training bits' CTW probability with and without it."""
    train_events = [
        entry for train_text in train_texts for entry in bit_contexts(train_text, depth)
    ]
    score = 0.0
    for bit_prefix, *event in bit_contexts(text, depth):
        events = [entry[1:] for entry in train_events if entry[0] == bit_prefix]
        score += math.log10(weighted([*events, event]) / weighted(events))
    return score


def reference_unigram_scores(rows, is_held_out):
    counts = Counter(
        word
        for n, text in rows
        if not is_held_out(n)
        for word in [*reference_words(text), None]
    )
    total = counts.total()
    for doc_id, text in rows:
        train_counts = [counts[word] for word in [*reference_words(text), None]]
        score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in train_counts
        )
        yield doc_id, is_held_out(doc_id), len(train_counts), sum(
            map(bool, train_counts)
        ), total, score


@pytest.mark.parametrize(("depth", "shipped"), [(2, 1000), (4, 8), (6, 0)])
def test_scores_match_reference_regardless_of_broadcast_key_limit(
    spark, depth, shipped
):
    rows = [(1, "Abab  ab\tab"), (2, None), (3, ""), *[(4, " é ba")] * 2, (None, "a\0")]
    rows += [(10, "ab AB zé"), (11, None)]
    scores_df = score_documents(
        documents_df(spark, rows), col("doc_id") >= 10, depth, shipped
    )
    train_texts = [text for doc_id, text in rows if (doc_id or 0) < 10]
    unigram_rows = reference_unigram_scores(rows, lambda doc_id: (doc_id or 0) >= 10)
    expected = [
        (*row, reference_ctw_score(text, train_texts, depth))
        for row, (_, text) in zip(unigram_rows, rows)
    ]
    assert_rows_equal(
        collect_rows(scores_df.drop("n_bytes", "bits_per_byte")), expected
    )


def test_held_out_prose_compresses_better_than_noise_and_long_texts_are_not_truncated(
    spark,
):
    rng = random.Random(0)
    long_text = prose(rng, 400_000)
    rows = [
        (0, long_text),
        (1, prose(rng, 300)),
        (2, "".join(rng.sample(long_text[:2000], 2000))),
    ]
    scores = collect_rows(
        score_documents(documents_df(spark, rows), col("doc_id") > 0),
        "doc_id",
        "n_bytes",
        "bits_per_byte",
    )
    assert scores[0][1] == len(long_text.encode()) + 2
    assert scores[1][2] < 2 and scores[2][2] > 6


def test_splits_skewed_context_without_changing_probabilities(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "16"})
    rng = random.Random(1)
    contexts = [b"e " if i % 3 == 0 else rng.randbytes(1) + b" " for i in range(3000)]
    keys = {
        int.from_bytes(rng.randbytes(2) + context + rng.choice([b"a", b"b"]), "little")
        for context in contexts
    }
    ngrams_df = create_df(
        spark,
        "key long, trained long",
        [(key, rng.randrange(9)) for key in sorted(keys)],
    )

    def get_max_group_size():
        groups, _ = context_tree._partition_ngrams(ngrams_df, 4)
        return groups.count().agg(F.max("count")).first()[0]

    assert get_max_group_size() < 300
    split_log_probs = collect_rows(
        context_tree.compute_ngram_log_probabilities(ngrams_df, 4)
    )
    monkeypatch.setattr(context_tree, "_MAX_SPLIT_CONTEXTS", 0)
    assert get_max_group_size() > 950
    assert_rows_equal(
        split_log_probs,
        collect_rows(context_tree.compute_ngram_log_probabilities(ngrams_df, 4)),
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scores_df = score_documents(
        documents_df(spark, [(1, "some text")]), held_out=lit(True)
    )
    assert_rows_equal(
        collect_rows(scores_df, "n_known", "train_tokens", "bits_per_byte"),
        [(0, 0, 8.0)],
    )
    assert score_documents(documents_df(spark, [])).isEmpty()


def test_dataset_unigram_scores_match_reference(spark, data_dir):
    rows = collect_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = reference_unigram_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    scores_df = queries.language_model_scores(spark, data_dir)
    assert_rows_equal(
        collect_rows(scores_df.drop("score", "n_bytes", "bits_per_byte")), expected
    )

"""Score documents by how well a language model trained on the corpus compresses them.

The first pass counts byte n-grams and words across all documents. N-gram probabilities are then estimated by
context-tree weighting, with smoothed word frequencies as a baseline. The second pass sums the log probabilities per
document, using a bounded lookup table in the task closure for frequent keys and a join for the rest.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    when,
)

from tillbook.llm.context_tree import SUBTREE_DEPTH, compute_ngram_log_probabilities
from tillbook.llm.hashing import KeyIndex, eight_byte_windows
from tillbook.llm.ragged import RaggedArray, concat_ranges, run_offsets, split_batches
from tillbook.llm.words import (
    to_delimited_bytes,
    select_id_and_text,
    is_word_byte,
    hash_words,
)
from tillbook.storage import stored

MAX_DEPTH = 6

_SMOOTHING = 0.1
# Words and byte n-grams share one table; word keys are negative.
_WORD_FLAG = np.int64(-(1 << 63))
_END_OF_TEXT = -1
_IS_WORD = "key < 0"
_BATCH_BYTES = 2 << 20


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    depth: int = 4,
    max_lookup_keys: int = 1 << 20,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every row of ``docs``.

    Each text is tokenised in full into ASCII-lowercased words and an end-of-text token. Returns ``doc_id`` and:

    - ``held_out``, with null treated as false;
    - ``n_tokens``, the token count including end-of-text, of which ``n_known`` occur among the ``train_tokens``;
    - ``base_score``, the unigram log10 probability of those tokens, with additive smoothing of 0.1;
    - ``score``, the log10 probability of its ``n_bytes`` bytes (each word plus a space, then a newline) under
      context-tree weighting with ``depth`` bytes of context; and ``bits_per_byte``, the equivalent code length.

    A null or empty text has only the end-of-text token. Duplicate rows each count in training and scoring, and null
    ids are preserved. With no training data, every byte costs eight bits. Empty input returns no rows.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}")
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = select_id_and_text(docs, is_held_out.alias("held_out"))
    counts = stored(_count_keys(texts, depth), "key-counts")

    word_counts = counts.where(_IS_WORD)
    train_tokens, vocab_size = word_counts.agg(
        coalesce(F.sum("trained"), lit(0)), count_if(col("trained") > 0)
    ).first()
    unigram_prob = (col("trained") + _SMOOTHING) / (
        train_tokens + _SMOOTHING * (vocab_size + 1)
    )
    ngrams = compute_ngram_log_probabilities(counts.where(~expr(_IS_WORD)), depth)
    model = stored(
        word_counts.withColumn("log10_p", log10(unigram_prob)).unionByName(ngrams),
        "language-model",
    )

    return _sum_document_scores(texts, model, depth, max_lookup_keys).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_bytes",
        (-col("score") * log2(lit(10.0)) / col("n_bytes")).alias("bits_per_byte"),
    )


def _unigram_keys(texts: pa.Array) -> RaggedArray:
    words = hash_words(texts)
    keys = np.insert(
        words.values.view(np.int64) | _WORD_FLAG, words.offsets[1:], _END_OF_TEXT
    )
    return RaggedArray.of_lengths(keys, words.lengths + 1)


def _ngram_keys(texts: pa.Array, depth: int) -> RaggedArray:
    """Return an n-gram key for each byte of the normalised texts, left-padding the context with newlines."""
    delimited = to_delimited_bytes(
        pc.ascii_lower(texts), before="\n" * depth, after=" \n"
    )
    word_mask = is_word_byte(delimited.values)
    data = np.where(word_mask, delimited.values, ord(" "))
    keep_mask = word_mask | np.roll(word_mask, 1)
    newline_idx = concat_ranges(
        delimited.offsets[:-1] - 1, np.full(len(delimited), depth + 1)
    )
    data[newline_idx], keep_mask[newline_idx] = ord("\n"), True
    padded = RaggedArray.of_lengths(data[keep_mask], delimited.sums(keep_mask))
    is_ngram_start = np.ones(len(padded.values), bool)
    is_ngram_start[
        concat_ranges(padded.offsets[1:] - depth, np.full(len(padded), depth))
    ] = False
    keys = eight_byte_windows(padded.values)[:-1][is_ngram_start].view(np.int64)
    keys &= (1 << 8 * (depth + 1)) - 1
    return RaggedArray.of_lengths(keys, padded.lengths - depth)


def _count_keys(texts: DataFrame, depth: int) -> DataFrame:
    """Count occurrences of each ``key`` in all texts (``seen``) and in the training texts (``trained``)."""

    def count_batch_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for held_out in (False, True):
                subset = batch["text"].filter(pc.equal(batch["held_out"], held_out))
                for keys in (
                    _unigram_keys(subset).values,
                    _ngram_keys(subset, depth).values,
                ):
                    keys.sort()
                    offsets = run_offsets(keys)
                    counts = np.diff(offsets)
                    yield pa.record_batch(
                        {
                            "key": keys[offsets[:-1]],
                            "seen": counts,
                            "trained": counts * (not held_out),
                        }
                    )

    partial_counts = texts.select("text", "held_out").mapInArrow(
        count_batch_keys, "key long, seen long, trained long"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


def _collect_most_frequent_keys(model: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the model's most frequent keys, using a histogram to avoid a global sort."""
    bucket = floor(8 * log2("seen"))
    histogram = (
        model.groupBy(bucket.alias("grade"))
        .count()
        .toArrow()
        .sort_by([("grade", "descending")])
    )
    top_buckets = histogram["grade"].to_numpy()[np.cumsum(histogram["count"]) <= limit]
    return (
        model.where(bucket.isin(top_buckets.tolist()))
        .select("key", "log10_p", expr("trained > 0 AS known"))
        .toArrow()
    )


def _sum_document_scores(
    texts: DataFrame, model: DataFrame, depth: int, max_lookup_keys: int
) -> DataFrame:
    """Sum key scores per document. Only rare keys go through the join, which avoids skew from hot keys."""
    frequent_keys = _collect_most_frequent_keys(model, max_lookup_keys)
    index = KeyIndex(frequent_keys["key"].to_numpy())
    log10_p = np.append(frequent_keys["log10_p"], 0.0)
    is_known = np.append(frequent_keys["known"], False)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            words = _unigram_keys(batch["text"])
            ngrams = _ngram_keys(batch["text"], depth)
            word_idx = index.find(words.values)
            ngram_idx = index.find(ngrams.values)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": words.lengths,
                    "n_bytes": ngrams.lengths,
                    "n_known": words.sums(is_known[word_idx]),
                    "base_score": words.sums(log10_p[word_idx]),
                    "score": ngrams.sums(log10_p[ngram_idx]),
                    "rare_words": words.where(word_idx < 0).to_lists(),
                    "rare_grams": ngrams.where(ngram_idx < 0).to_lists(),
                }
            )

    partial_scores = texts.mapInArrow(
        score_batches,
        "doc_id long, held_out boolean, n_tokens long, n_bytes long, n_known long, base_score double, score double,"
        " rare_words array<long>, rare_grams array<long>",
    )
    partial_scores = stored(
        partial_scores.withColumn("serial", monotonically_increasing_id()),
        "partial-scores",
    )
    is_word = expr(_IS_WORD)
    rare_aggs = {
        "n_known": count_if(is_word & (col("trained") > 0)),
        "base_score": F.sum(when(is_word, col("log10_p"))),
        "score": F.sum(when(~is_word, col("log10_p"))),
    }
    rare_scores = partial_scores.select(
        "serial", explode(concat("rare_words", "rare_grams")).alias("key")
    ).join(model, "key")
    rare_scores = rare_scores.groupBy("serial").agg(
        *(agg_expr.alias(f"rare_{name}") for name, agg_expr in rare_aggs.items())
    )
    totals = {name: col(name) + coalesce(f"rare_{name}", lit(0)) for name in rare_aggs}
    return partial_scores.join(rare_scores, "serial", "left").withColumns(totals)

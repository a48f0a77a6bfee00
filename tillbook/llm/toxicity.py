"""Toxicity scoring by the per-token log-likelihood ratio between a toxic and a non-toxic language model.

Training counts n-grams in Spark over a bounded sample of labelled documents. Scoring is one pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    log,
    tanh,
    when,
    xxhash64,
)

from tillbook.llm.hashing import combine_hashes, hash_spans
from tillbook.llm.kneser_ney import ClassModels, NgramCounts
from tillbook.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    run_offsets,
    split_batches,
    iter_text_slices,
)
from tillbook.llm.words import (
    to_delimited_bytes,
    select_id_and_text,
    mask_to_spans,
    build_shingle_sets,
    text_or_empty,
)
from tillbook.storage import stored

THRESHOLD = 0.3

_STEM_LETTERS = 4
_END, _NO_CONTEXT = 1, 0
# Critical value of the G-test at p = 0.0001.
_G_TEST_THRESHOLD = 15.1

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_UTF8_CHAR_LENGTHS = np.array(
    [1 + (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0) for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the logistic calibration that maps their log-likelihood ratio to a probability."""

    models: ClassModels
    intercept: float
    slope: float

    def score(self, text: Column) -> Column:
        """Return the probability that the text as a whole is toxic. Null is treated as an empty string."""
        log_odds = self.intercept + self.slope * _log_likelihood_ratio(
            self.models, coalesce(text, lit(""))
        )
        return (1 + tanh(log_odds / 2)) / 2


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_class: int = 8000,
    max_ngrams: int = 300_000,
) -> ToxicityModel:
    """Train a toxicity model on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Up to ``max_docs_per_class`` documents are sampled from each class by id hash, then exact and near
    duplicates are removed. The model keeps at most ``max_ngrams`` unigrams and as many bigrams.
    Other labels, including null, are ignored, and a document with both labels is treated as toxic. With no
    toxic examples, every score is near 0.
    """
    doc_labels = labels.where(col("toxic").cast("int").isin(0, 1)).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("int")).alias("toxic"))
    doc_labels = stored(
        doc_labels.join(
            select_id_and_text(docs).select("doc_id"), "doc_id", "left_semi"
        ),
        "labels",
    )
    non_toxic, toxic = (
        doc_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_docs_per_class)
        for label in (0, 1)
    )
    raw_sample = select_id_and_text(docs).join(
        broadcast(non_toxic.union(toxic)), "doc_id"
    )
    sample = stored(_deduplicate_by_minhash(raw_sample), "labelled-sample")

    models = ClassModels(_count_ngrams(sample, max_ngrams))
    scores = sample.select(
        "toxic", _log_likelihood_ratio(models, col("text")).alias("gap")
    ).toArrow()
    return ToxicityModel(
        models,
        *_calibrate(
            scores["gap"].to_numpy(),
            scores["toxic"].to_numpy(),
            _count_by_class(doc_labels),
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row of ``docs``.

    The score depends only on the full text, so identical texts score the same. Null text is treated as empty.
    Null and duplicate ids are passed through, and empty input returns no rows.
    """
    scored = docs.select("doc_id", model.score(text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, preserving all columns."""
    return docs.where(model.score(text_or_empty()) < threshold)


def tokenize_stems_and_suffixes(texts: pa.Array) -> RaggedArray:
    """Tokenize each text into a hashed stem and optional suffix per lowercased word, followed by an end token.

    Stems are fixed-length prefixes, which let the model generalise across inflections of a word.
    """
    lowercased = to_delimited_bytes(pc.utf8_lower(texts))
    data = lowercased.values
    starts, ends = mask_to_spans(_letter_byte_mask(data))
    stem_ends = starts
    for _ in range(_STEM_LETTERS):
        stem_ends = np.minimum(stem_ends + _UTF8_CHAR_LENGTHS[data[stem_ends]], ends)
    has_suffix = stem_ends < ends
    word_offsets = lengths_to_offsets(1 + has_suffix)
    tokens = np.empty(word_offsets[-1], np.uint64)
    tokens[word_offsets[:-1]] = hash_spans(data, starts, stem_ends) + has_suffix
    tokens[word_offsets[:-1][has_suffix] + 1] = ~hash_spans(
        data, stem_ends[has_suffix], ends[has_suffix]
    )
    text_offsets = word_offsets[np.searchsorted(starts, lowercased.offsets)]
    return RaggedArray(
        np.insert(tokens, text_offsets[1:], _END),
        text_offsets + np.arange(len(text_offsets)),
    )


def _letter_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, excluding the symbols and whitespace of ASCII, Latin-1 and General Punctuation."""
    mask = _IS_WORD_BYTE[data]
    latin1 = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    mask[
        np.concatenate(
            [latin1, latin1 + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = False
    return mask


def _log_likelihood_ratio(models: ClassModels, text: Column) -> Column:
    @arrow_udf("double")
    def log_likelihood_ratio_udf(texts: pa.Array) -> pa.Array:
        log_ratios = np.empty(len(texts))
        for row_slice in iter_text_slices(texts):
            tokens = tokenize_stems_and_suffixes(texts[row_slice])
            non_toxic, toxic = models.log_likelihoods(tokens).T
            log_ratios[row_slice] = (toxic - non_toxic) / tokens.lengths
        return pa.array(log_ratios)

    return log_likelihood_ratio_udf(text)


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Keep one text per class and MinHash, so n-grams from heavily duplicated texts do not appear significant."""

    def add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = build_shingle_sets(batch["text"], 5)
            minhashes = np.append(shingles.values.view(np.int64), 0)[
                shingles.offsets[:-1]
            ] * (shingles.lengths > 0)
            yield batch.append_column("least", pa.array(minhashes))

    texts = sample.select("toxic", "text").mapInArrow(
        add_minhash, "toxic int, text string, least long"
    )
    return (
        texts.groupBy("toxic", "least").agg(F.min("text").alias("text")).drop("least")
    )


def _count_by_class(df: DataFrame) -> list[int]:
    return list(df.agg(*(count_if(col("toxic") == label) for label in (0, 1))).first())


def _count_ngrams(sample: DataFrame, max_ngrams: int) -> NgramCounts:
    count_cols = ["count_0", "count_1", "docs_0", "docs_1"]

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = tokenize_stems_and_suffixes(batch["text"])
            for contexts in (
                np.full_like(tokens.values, _NO_CONTEXT),
                np.roll(tokens.values, 1),
            ):
                keys = combine_hashes(contexts, tokens.values)
                order = np.argsort(keys, kind="stable")
                postings = RaggedArray(tokens.owners()[order], run_offsets(keys[order]))
                first_in_doc = np.diff(postings.values, prepend=-1) != 0
                first_in_doc[postings.offsets[:-1]] = True
                toxic, first_indices = (
                    batch["toxic"].to_numpy()[postings.values] == 1,
                    order[postings.offsets[:-1]],
                )
                counts = [
                    postings.sums(mask)
                    for mask in (
                        ~toxic,
                        toxic,
                        first_in_doc & ~toxic,
                        first_in_doc & toxic,
                    )
                ]
                key_arrays = [
                    contexts[first_indices].view(np.int64),
                    tokens.values[first_indices].view(np.int64),
                ]
                yield pa.record_batch(
                    [*key_arrays, *counts], ["context", "token", *count_cols]
                )

    partial_counts = sample.mapInArrow(
        count_partition_ngrams,
        ", ".join(f"{name} long" for name in ["context", "token", *count_cols]),
    )
    totals = partial_counts.groupBy("context", "token").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    is_unigram = col("context") == _NO_CONTEXT
    candidates = totals.withColumn(
        "telling", _g_statistic(*_count_by_class(sample)) >= _G_TEST_THRESHOLD
    )
    candidates = stored(candidates.where(is_unigram | col("telling")), "expressions")
    by_frequency = [desc(col("count_0") + col("count_1")), "context", "token"]
    unigrams, bigrams = (
        candidates.where(cond).orderBy(*by_frequency).limit(max_ngrams).toArrow()
        for cond in (is_unigram, ~is_unigram)
    )
    return NgramCounts(
        tokens=unigrams["token"].to_numpy().view(np.uint64),
        token_counts=np.column_stack([unigrams["count_0"], unigrams["count_1"]]),
        is_telling=unigrams["telling"].to_numpy(),
        contexts=bigrams["context"].to_numpy().view(np.uint64),
        followers=bigrams["token"].to_numpy().view(np.uint64),
        pair_counts=np.column_stack([bigrams["count_0"], bigrams["count_1"]]),
    )


def _g_statistic(n_non_toxic: int, n_toxic: int) -> Column:
    """Compute Dunning's G statistic for the null hypothesis that both classes use an n-gram in equal shares of docs."""

    def log_likelihood(doc_freq: Column, n_docs: int) -> Column:
        return sum(
            when(k > 0, k * log(k / max(n_docs, 1))).otherwise(0.0)
            for k in (doc_freq, n_docs - doc_freq)
        )

    non_toxic_freq = col("docs_0")
    toxic_freq = col("docs_1")
    pooled = log_likelihood(non_toxic_freq + toxic_freq, n_non_toxic + n_toxic)
    return 2 * (
        log_likelihood(non_toxic_freq, n_non_toxic)
        + log_likelihood(toxic_freq, n_toxic)
        - pooled
    )


def _calibrate(
    log_ratios: np.ndarray, labels: np.ndarray, class_sizes: list[int]
) -> tuple[float, float]:
    """Fit the intercept and slope of a logistic regression, reweighting each class to its share of all labels."""
    sample_sizes = np.bincount(labels, minlength=2)
    if not sample_sizes.all():
        return (10.0 if sample_sizes[1] else -10.0), 0.0
    weights = (
        (np.array(class_sizes) / sample_sizes)[labels] * len(labels) / sum(class_sizes)
    )
    features = np.column_stack([np.ones_like(log_ratios), log_ratios])
    # Weak L2 regularisation keeps the slope finite when the classes are perfectly separable.
    l2_penalty = np.array([1e-6, 1e-4])

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        return (
            weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + l2_penalty @ coefficients**2 / 2
        )

    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = features.T * (
            weights * probabilities * (1 - probabilities)
        ) @ features + np.diag(l2_penalty)
        step = np.linalg.solve(
            hessian,
            features.T @ (weights * (probabilities - labels))
            + l2_penalty * coefficients,
        )
        coefficients = min(
            (coefficients - step / 2**halvings for halvings in range(8)), key=loss
        )
    return float(coefficients[0]), float(coefficients[1])

"""Tests for raking against a reference implementation, and for the resulting samples."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import create_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import documents_df, with_conflicting_columns
from tillbook.llm import queries
from tillbook.llm.mixing import (
    Margin,
    MixingRecipe,
    assign_mix,
    sample_mix,
    vocabulary_topic,
    word_count,
)

DOCS_SCHEMA = "doc_id long, source string, lang string, topic int, size long"


def stratified_docs_df(spark, rows):
    return with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows).repartition(3))


@pytest.mark.parametrize("max_cells", [1000, 0], ids=["few cells", "many cells"])
def test_probabilities_match_reference_raking_and_sample_meets_targets(
    spark, monkeypatch, max_cells
):
    monkeypatch.setattr("tillbook.llm.mixing.FEW_CELLS", max_cells)
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choice("aaaabbc")
        lang = rng.choice(["en", "en", "en" if source == "a" else "de", "de", None])
        rows.append((doc_id, source, lang, rng.randrange(2), rng.randrange(1, 100)))
    shares = [
        {"a": 0.4, "b": 0.3, "c": 0.3},
        {"en": 0.4, "de": 0.4, None: 0.2},
        {0: 0.6, 1: 0.4},
    ]
    margins = [
        Margin(col(name), weights)
        for name, weights in zip(["source", "lang", "topic"], shares)
    ]
    mixed_df = assign_mix(
        stratified_docs_df(spark, rows),
        MixingRecipe(margins, col("size"), fraction=0.2),
    )
    _, probabilities, selected = map(
        np.array, zip(*collect_rows(mixed_df, "doc_id", "probability", "selected"))
    )

    _, *levels, sizes = map(np.array, zip(*rows))
    targets = [
        (column == level, share)
        for column, weights in zip(levels, shares)
        for level, share in weights.items()
    ]
    expected = np.ones(len(rows))
    for mask, share in targets * 50:
        expected[mask] *= 0.2 * share * sizes.sum() / (expected * sizes)[mask].sum()
    np.testing.assert_allclose(probabilities, expected, rtol=1e-3)
    for mask, share in targets:
        assert sizes[selected & mask].sum() / sizes.sum() == pytest.approx(
            0.2 * share, rel=0.1
        )


def test_handles_underrepresented_unlisted_and_null_levels(spark):
    rows = [
        (1, "scarce", None, None, 10),
        *[(2, "ample", None, None, 300)] * 2,
        (None, None, None, None, 200),
        (3, "unlisted", None, None, 190),
        (4, "empty", None, None, None),
        (5, "ample", None, None, 0),
    ]
    margin = Margin(
        col("source"), {"scarce": 1, "ample": 3, None: 1, "absent": 5, "empty": 5}
    )
    mixed_df = assign_mix(
        stratified_docs_df(spark, rows),
        MixingRecipe([margin], col("size"), fraction=0.5),
    )
    expected = [(1, 1.0), (2, 0.5), (2, 0.5), (None, 0.5), (3, 0.0), (4, 0.0), (5, 0.5)]
    assert_rows_equal(collect_rows(mixed_df, "doc_id", "probability"), expected)
    assert mixed_df.columns.count("selected") == 1
    assert len(set(collect_rows(mixed_df.where("doc_id = 2"), "selected"))) == 1


def test_sample_preserves_columns_and_is_independent_of_partitioning(spark):
    docs = stratified_docs_df(
        spark, [(doc_id, "a", "en", 0, 1) for doc_id in range(200)]
    )
    recipe = MixingRecipe([Margin(col("source"))], col("size"), fraction=0.5)
    sample = collect_rows(sample_mix(docs, recipe))
    assert 70 < len(sample) < 130 and set(sample) < set(collect_rows(docs))
    assert collect_rows(sample_mix(docs.repartition(7), recipe)) == sample
    assert sample_mix(docs.limit(0), recipe).isEmpty()


def test_word_count_and_topic_use_full_text(spark):
    texts = [None, "", "Gardening, and\tmore", "so " * 300_000 + "gardening"]
    docs = documents_df(spark, enumerate(texts))
    actual = collect_rows(
        docs.select(
            "doc_id", word_count(col("text")), vocabulary_topic(col("text"), 1000)
        )
    )
    topic = actual[2][2]
    assert (
        actual == [(0, None, None), (1, 0, None), (2, 3, topic), (3, 300_001, topic)]
        and topic is not None
    )


def test_dataset_language_shares_match_temperature_scaled_targets(spark, data_dir):
    mixed_df = queries.source_mix(spark, data_dir)
    assert mixed_df.count() == queries.read_table(spark, data_dir, "documents").count()
    totals_df = (
        mixed_df.groupBy("lang")
        .agg(F.sum("n_tokens"), F.sum(col("n_tokens") * col("probability")))
        .drop("lang")
    )
    tokens, expected_tokens = np.array(collect_rows(totals_df)).T
    np.testing.assert_allclose(
        expected_tokens,
        0.5 * tokens.sum() * tokens**0.7 / np.sum(tokens**0.7),
        rtol=0.05,
    )

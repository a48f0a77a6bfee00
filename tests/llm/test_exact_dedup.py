"""Tests for exact deduplication and its underlying Bloom filters."""

from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower

from tests.builders import create_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import documents_df
from tillbook.llm import queries
from tillbook.llm.bloom import MAX_WORDS, BloomFilter, split_by_keys
from tillbook.llm.exact_dedup import find_duplicate_groups, drop_exact_duplicates

LONG_TEXT = "x" * 2_000_000
EDGE_CASE_ROWS = [
    (1, "a"),
    (2, "a"),
    (2, "a"),
    (None, "a"),
    (3, "A"),
    (4, None),
    (5, ""),
    (6, LONG_TEXT + "1"),
    (7, LONG_TEXT + "2"),
]


def test_keeps_one_row_per_text(spark):
    groups_df = find_duplicate_groups(documents_df(spark, EDGE_CASE_ROWS))
    assert collect_rows(groups_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, False),
        (2, 2, 4, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (7, 7, 1, True),
    ]
    assert_rows_equal(
        collect_rows(groups_df, "doc_id", "text_sha256"),
        [(n, sha256((t or "").encode()).hexdigest()) for n, t in EDGE_CASE_ROWS],
    )


def test_deduplication_preserves_all_columns(spark):
    docs = documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs, compared=lower("text"))
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df) == collect_rows(
        docs.where("doc_id IN (3, 5, 6, 7)")
    )


def test_empty_input_returns_no_duplicate_groups(spark):
    assert find_duplicate_groups(documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("max_words", [MAX_WORDS, 2], ids=["roomy", "saturated"])
def test_result_is_exact_regardless_of_bloom_filter_saturation(spark, max_words):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id % 2400)) AS text"
    )
    expected_df = docs.groupBy("text").agg(F.max("doc_id"), count("*")).drop("text")
    assert collect_rows(
        find_duplicate_groups(docs, max_filter_words=max_words).where("kept"),
        "doc_id",
        "group_size",
    ) == collect_rows(expected_df)


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    keys_df = spark.range(20_000).selectExpr("id % 19000 AS key")
    candidates_df, unique_df = BloomFilter.of_repeated(keys_df, col("key")).split(
        keys_df, col("key")
    )
    assert unique_df.where("key < 1000").isEmpty()
    assert 2000 <= candidates_df.count() < 2200


def test_split_by_keys_is_exact(spark):
    df = spark.range(5000).selectExpr("int(nullif(id, 0)) AS doc_id")
    matched_df, unmatched_df = split_by_keys(
        df, create_df(spark, "doc_id long", [(None,), (7,), (7,), (9,), (9999,)])
    )
    assert collect_rows(matched_df) == [(None,), (7,), (9,)]
    assert unmatched_df.count() == 4997


def test_dataset_duplicates_match_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    assert_rows_equal(
        collect_rows(queries.exact_duplicates(spark, data_dir)),
        connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall(),
    )

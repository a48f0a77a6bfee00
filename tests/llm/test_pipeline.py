"""Tests for the corpus pipeline, using a synthetic corpus with injected edge cases."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpus import documents_df, prose
from tests.llm.test_toxicity import abuse, labels
from tillbook.storage import stored


@pytest.fixture
def write_dataset(spark, tmp_path):
    def write(doc_rows, label_rows):
        metadata_columns = {
            "lang": when(col("doc_id") % 4 > 0, "en"),
            "source": (col("doc_id") % 3).cast("string"),
        }
        documents_df(spark, doc_rows).withColumns(metadata_columns).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        labels(spark, label_rows).write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_removes_only_expected_documents(spark, write_dataset):
    rng = random.Random(0)
    clean_rows = [(doc_id, prose(rng, 150)) for doc_id in range(300)]
    toxic_rows = [(doc_id, abuse(rng, 150)) for doc_id in range(300, 360)]
    edge_case_rows = [
        (400, clean_rows[0][1]),
        (401, clean_rows[1][1] + " more"),
        (402, None),
        (403, ""),
        (404, prose(rng, 20_000)),
    ]
    rows = [*clean_rows, *toxic_rows, *edge_case_rows, clean_rows[2]]
    data_dir = write_dataset(
        rows, [(doc_id, int(doc_id >= 300)) for doc_id in range(0, 360, 2)]
    )

    docs_df, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df, docs_df = docs_df, stored(stage(spark, docs_df, data_dir), name)
        assert docs_df.columns == input_df.columns and set(
            collect_rows(docs_df)
        ) <= set(collect_rows(input_df))
        removed_ids[name] = [
            doc_id
            for (doc_id,) in collect_rows(
                input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
            )
        ]
    assert 100 < len(removed_ids.pop("mixing")) < 200
    assert removed_ids == {
        "toxicity": list(range(300, 360)),
        "exact_dedup": [0, 2, 402],
        "jaccard_join": [401],
    }
    assert collect_rows(
        packing_stage(spark, docs_df, data_dir).where("start = 0"), "doc_id"
    ) == collect_rows(docs_df, "doc_id")


def test_each_stage_handles_edge_case_rows_without_upstream_cleaning(
    spark, write_dataset
):
    rng = random.Random(1)
    rows = [
        (doc_id, (abuse if doc_id < 40 else prose)(rng, 100)) for doc_id in range(200)
    ]
    long_text = prose(rng, 30_000)
    edge_case_rows = [
        (None, None),
        (None, rows[50][1]),
        (300, None),
        (301, ""),
        (302, long_text),
        (303, long_text + " more"),
        rows[60],
    ]
    data_dir = write_dataset(
        [*rows, *edge_case_rows], [(doc_id, int(doc_id < 40)) for doc_id in range(200)]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {
        name: stage(spark, docs_df, data_dir) for name, stage in corpus_pipeline.STAGES
    }

    def count_doc_ids(df):
        return Counter(doc_id for (doc_id,) in collect_rows(df, "doc_id"))

    input_counts = count_doc_ids(docs_df)
    assert count_doc_ids(results.pop("packing").where("start = 0")) == input_counts
    assert all(output_df.columns == docs_df.columns for output_df in results.values())
    assert input_counts - count_doc_ids(results["toxicity"]) == Counter(range(40))
    assert input_counts - count_doc_ids(results["exact_dedup"]) == Counter(
        [None, None, 60, 300]
    )
    assert input_counts - count_doc_ids(results["jaccard_join"]) == Counter([303])
    mixed_counts = Counter(collect_rows(results["mixing"]))
    assert (
        mixed_counts
        and mixed_counts.items()
        < Counter(collect_rows(docs_df.where("text <> ''"))).items()
    )


def test_empty_corpus_returns_no_sequences(spark, write_dataset):
    assert corpus_pipeline.run(spark, write_dataset([], [])).isEmpty()

"""Tests for diagnosing folders of many small CSV files. All data is synthetic, and some is intentionally malformed."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from tests.builders import CSV_HEADER, write_inbox_file
from tests.compare import collect_rows
from tests.test_task_sizes import MAX_PARTITION_BYTES_KEY, get_stage_task_counts
from tillbook.plans.load import diagnose_csv_folder
from tillbook.sources.inbox import Inbox
from tillbook.tasks import small_files_packed

OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
RECORD = "2024,Jan,1,A,1\n"


def test_diagnosis_coalesces_small_files_into_few_tasks(spark, tmp_path, configure):
    configure({OPEN_COST_KEY: "4m", MAX_PARTITION_BYTES_KEY: "4m"})
    for release_id in range(60):
        inbox_dir = write_inbox_file(
            tmp_path / "in", 1, release_id, CSV_HEADER + RECORD
        )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "diagnosis")
    try:
        report_df = diagnose_csv_folder(spark, inbox_dir, str(tmp_path / "out"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert collect_rows(report_df, "release_id", "outcome") == [
        (release_id, "ok") for release_id in range(60)
    ]
    assert max(get_stage_task_counts(spark, "diagnosis")) <= 10


def test_partitions_stay_within_size_limit_for_larger_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillbook.tasks.PACK_BYTES", 4000)
    for release_id in range(40):
        inbox_dir = write_inbox_file(
            tmp_path / "in",
            1,
            release_id,
            CSV_HEADER + RECORD * (100 if release_id % 2 else 1),
        )
    with small_files_packed(spark):
        partition_sizes = collect_rows(
            Inbox(spark, inbox_dir, "csv")
            .files()
            .groupBy(spark_partition_id())
            .sum("length")
        )
    assert max(size for _, size in partition_sizes) <= 4000


def test_failed_diagnosis_restores_spark_config(spark, tmp_path, configure):
    configure({OPEN_COST_KEY: "3m", MAX_PARTITION_BYTES_KEY: "128m"})
    spark.conf.unset(MAX_PARTITION_BYTES_KEY)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        diagnose_csv_folder(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    assert [
        spark.conf.get(key, None) for key in (OPEN_COST_KEY, MAX_PARTITION_BYTES_KEY)
    ] == ["3m", None]


def test_edge_case_files_in_same_task_are_validated_independently(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.minPartitionNum": "1"})
    cases = [
        ([""], "missing_columns", 5),
        (["\n\n"], "missing_columns", 5),
        ([CSV_HEADER], "ok", 0),
        ([CSV_HEADER + "2024,Jan,NULL,A,NULL"], "ok", 0),
        ([CSV_HEADER + ",,,,"], "bad_year", 1),
        ([CSV_HEADER + RECORD + '"open'], "malformed", None),
        ([CSV_HEADER + RECORD + "2024,Feb,1,A,1,1"], "malformed", None),
        (["Year,Month\n2024,Jan\n" + RECORD], "malformed", None),
        ([CSV_HEADER + RECORD, CSV_HEADER + RECORD], "duplicates", 1),
    ]
    for release_id, (contents, *_) in enumerate(cases):
        for day, content in enumerate(contents, 1):
            inbox_dir = write_inbox_file(
                tmp_path / "in", 1, release_id, content, day=day
            )
    report_df = diagnose_csv_folder(spark, inbox_dir, str(tmp_path / "out"))
    expected = [
        (release_id, *diagnosis) for release_id, (_, *diagnosis) in enumerate(cases)
    ]
    assert collect_rows(report_df, "release_id", "outcome", "offenders") == expected

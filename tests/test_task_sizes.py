"""Task sizing tests: task count must scale with input size, and small files must be packed into few tasks."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.builders import create_df, write_inbox_file, build_xlsx, build_year_sheet
from tests.compare import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    get_shuffle_row_counts,
)
from tillbook import schema
from tillbook.models import seasonality
from tillbook.operators import changes, comparisons, hierarchy, series, signals
from tillbook.plans.load import Load
from tillbook.plans.pipeline import run_pipeline
from tillbook.plans.transform import extract
from tillbook.sources.inbox import Inbox
from tillbook.streaming.runtime import StreamRunner

AREAS, LABELS, MONTHS = 200, 2, 36
ROW_COUNT = AREAS * LABELS * MONTHS
ROWS_PER_TASK = 720
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def sales(spark, monkeypatch):
    """Declining sales series in a single partition holding 20 times the target rows per task."""
    monkeypatch.setattr("tillbook.tasks.ROWS_PER_TASK", ROWS_PER_TASK)
    date_expr = f"add_months(DATE'2020-01-01', int(id % {MONTHS}))"
    return spark.range(ROW_COUNT, numPartitions=1).selectExpr(
        "id + 1 AS sales_id",
        f"id div {LABELS * MONTHS} AS area_id",
        f"{date_expr} AS sales_date",
        f"smallint(year({date_expr})) AS year",
        f"tinyint(month({date_expr})) AS month",
        f"date_format({date_expr}, 'MMM') AS month_name",
        "string(NULL) AS naics_code",
        f"string(id div {MONTHS} % {LABELS}) AS kind_of_business",
        f"CAST(100 - id % {MONTHS} AS DECIMAL(18,2)) AS sales",
        "TIMESTAMP'2025-01-01' AS created_at",
    )


def assert_balanced_tasks(result_df, expected_count):
    """Assert that ``result_df`` has ``expected_count`` rows and no partition exceeds twice its target size."""
    row_counts = [
        count
        for (count,) in collect_rows(
            result_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(row_counts) == expected_count
    assert max(row_counts) <= 2 * expected_count * ROWS_PER_TASK / ROW_COUNT


def test_rollup_limits_rows_per_task(spark, sales):
    categories = create_df(
        spark,
        schema.CATEGORIES,
        [(1, None, None, "Total"), (2, 1, None, "0"), (3, 1, None, "1")],
    )
    assert_balanced_tasks(
        hierarchy.roll_up_hierarchy(sales, categories), AREAS * MONTHS * 3
    )


def get_stage_task_counts(spark, job_group):
    """Return the number of tasks in each stage of a job group."""
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    return [
        stage_info.numTasks
        for stage_info in map(tracker.getStageInfo, stage_ids)
        if stage_info
    ]


@pytest.fixture
def small_workbooks(tmp_path):
    """An inbox folder with one ten-row workbook for each of 60 areas."""
    for area in range(60):
        rows = [
            [code, "A", *(area * 9973 + code * 101 + month for month in range(12))]
            for code in range(10)
        ]
        folder = write_inbox_file(
            tmp_path / "in",
            area,
            area,
            build_xlsx({"2024": build_year_sheet(2024, *rows)}),
        )
    return folder


def test_extracted_records_are_not_broadcast(spark, small_workbooks):
    inbox = Inbox(spark, small_workbooks, "xlsx")
    records = extract(inbox.files(), inbox.releases()).records
    assert "BuildRight" in get_physical_plan(
        records
    ) and "BuildLeft" not in get_physical_plan(records)
    assert records.count() == 60 * 10 * 12


def test_stream_packs_small_files_into_few_tasks(spark, small_workbooks, tmp_path):
    files = Inbox(spark, small_workbooks, "xlsx").watch(files_per_batch=60)
    batch_counts = []
    runner = StreamRunner(str(tmp_path / "progress"))
    query = runner.for_each_batch(
        "count", files, lambda batch_df, _: batch_counts.append(batch_df.count())
    )
    query.awaitTermination()
    assert batch_counts == [60]
    assert max(get_stage_task_counts(spark, query.runId)) <= 8


def test_list_shares_scale_task_count_for_labels_in_multiple_lists(spark, sales):
    lists = create_df(
        spark, schema.LABEL_LISTS, [(name, label) for name in "abc" for label in "01"]
    )
    row_counts = collect_rows(
        comparisons.compute_list_shares(sales, lists)
        .groupBy(spark_partition_id())
        .count(),
        "count",
    )
    assert sum(count for (count,) in row_counts) == 3 * ROW_COUNT
    assert max(row_counts)[0] <= 2 * ROWS_PER_TASK


def test_deepest_slumps_limit_series_per_task(sales):
    assert_balanced_tasks(signals.deepest_slumps(sales), AREAS * LABELS)


def test_yearly_changes_limit_sorted_rows_per_task(sales):
    assert_balanced_tasks(changes.yearly_changes(sales), ROW_COUNT)


def test_pipeline_packs_small_files_into_few_tasks(
    spark, warehouse, small_workbooks, tmp_path, configure
):
    configure({"spark.sql.files.openCostInBytes": "128m"})
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        validation = run_pipeline(
            spark, small_workbooks, str(tmp_path / "out"), Load(warehouse)
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert collect_rows(validation.summary, "total_records") == [(10 * 12,)] * 60
    assert max(get_stage_task_counts(spark, "small files")) <= 20


def test_decomposition_limits_sorted_rows_per_task(sales):
    assert_balanced_tasks(seasonality.classical_decomposition(sales), ROW_COUNT)


def groups_per_task(df):
    """Return the group count per task in the plan's first hash aggregation. Requires AQE to be disabled."""
    node = df._jdf.queryExecution().executedPlan()
    while node.children().nonEmpty():
        if node.nodeName() == "HashAggregate":
            first_aggregate = node
        node = node.children().head()
    return [
        len(groups) for groups in first_aggregate.execute().toJavaRDD().glom().collect()
    ]


@pytest.fixture
def assert_few_years_per_task(sales, monkeypatch, configure):
    """Check partial aggregation size on input partitioned by month, where each task would see every series-year."""

    def check(operator):
        expected = collect_rows(operator(sales))
        configure({"spark.sql.adaptive.enabled": "false"})
        monkeypatch.setattr("tillbook.tasks.ROWS_PER_TASK", ROWS_PER_TASK // 2)
        result_df = operator(sales.repartition(3, "month").localCheckpoint())
        assert max(groups_per_task(result_df)) <= ROWS_PER_TASK
        assert_rows_equal(collect_rows(result_df), expected)

    return check


def test_rollup_limits_partial_aggregation_size(spark, assert_few_years_per_task):
    categories = create_df(
        spark,
        schema.CATEGORIES,
        [(1, None, None, "Total"), (2, 1, None, "0"), (3, 1, None, "1")],
    )
    assert_few_years_per_task(
        lambda sales: hierarchy.roll_up_hierarchy(sales, categories)
    )


def test_year_timelines_spread_skewed_year_across_tasks(sales, monkeypatch, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr("tillbook.tasks.ROWS_PER_TASK", ROWS_PER_TASK // 2)
    hot_key = {
        "area_id": lit(-1),
        "kind_of_business": lit("A"),
        "sales_date": expr("DATE'2020-01-01'"),
    }
    skewed_df = sales.withColumns(
        hot_key | {"naics_code": col("sales_id").cast("string")}
    )
    group_counts = groups_per_task(series.year_timelines(sales.union(skewed_df)))
    assert max(group_counts) <= ROWS_PER_TASK
    assert sum(group_counts) == ROW_COUNT // 12 + len(group_counts)


def test_list_shares_limit_partial_aggregation_size(spark, assert_few_years_per_task):
    lists = create_df(spark, schema.LABEL_LISTS, [("a", "0"), ("a", "1")])
    assert_few_years_per_task(
        lambda sales: comparisons.compute_list_shares(sales, lists)
    )


def test_deepest_slumps_limit_partial_aggregation_size(assert_few_years_per_task):
    assert_few_years_per_task(signals.deepest_slumps)


def test_yearly_changes_limit_partial_aggregation_size(assert_few_years_per_task):
    assert_few_years_per_task(changes.yearly_changes)


def test_decomposition_limits_partial_aggregation_size(assert_few_years_per_task):
    assert_few_years_per_task(seasonality.classical_decomposition)


def max_groups_per_task(df):
    """Return the maximum groups per task in any hash aggregation of the main input. Requires AQE to be disabled."""
    node, group_counts = df._jdf.queryExecution().executedPlan(), []
    while node.children().nonEmpty():
        if node.nodeName() == "HashAggregate":
            group_counts.extend(
                len(groups) for groups in node.execute().toJavaRDD().glom().collect()
            )
        node = node.children().head()
    return max(group_counts)


@pytest.fixture
def assert_few_years_per_merge(sales, monkeypatch, configure):
    """Check final aggregation size on small partitions whose combined series-years overflow one shuffle partition."""

    def check(operator):
        configure(
            {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
        )
        monkeypatch.setattr("tillbook.tasks.ROWS_PER_TASK", ROWS_PER_TASK // 2)
        # Partitioning by the column itself would let Spark skip the shuffle that file-based input requires.
        partitioned_df = sales.repartition(8, F.hash("area_id")).localCheckpoint()
        expected = collect_rows(operator(partitioned_df))
        configure({"spark.sql.shuffle.partitions": "1"})
        result_df = operator(partitioned_df)
        assert max_groups_per_task(result_df) <= ROWS_PER_TASK
        assert_rows_equal(collect_rows(result_df), expected)

    return check


def test_list_shares_limit_final_aggregation_size(spark, assert_few_years_per_merge):
    lists = create_df(spark, schema.LABEL_LISTS, [("a", "0"), ("a", "1")])
    assert_few_years_per_merge(
        lambda sales: comparisons.compute_list_shares(sales, lists)
    )


@pytest.mark.parametrize(
    "operator",
    [
        series.year_timelines,
        lambda sales: series.year_timelines(sales, [*schema.SERIES, schema.CODE]),
        lambda sales: series.build_timelines(
            sales.drop(schema.CODE), partition_by=[schema.AREA]
        ),
        series.with_spines,
    ],
)
def test_timeline_sums_and_gaps_are_independent_of_partitioning(
    sales, monkeypatch, operator
):
    huge_or_null = expr(
        "CAST(nullif(sales_id % 7, 0) * 1234567890123456.78 - 4e15BD AS DECIMAL(18,2))"
    )
    key_columns = {
        "area_id": expr("area_id div 4"),
        "naics_code": expr("string(nullif(area_id % 4, 0))"),
    }
    sparse_df = sales.where("month != 5 AND sales_id % 5 > 1").withColumns(
        key_columns | {"sales": huge_or_null}
    )
    results = []
    for rows_per_task in (ROW_COUNT, ROWS_PER_TASK // 2):
        monkeypatch.setattr("tillbook.tasks.ROWS_PER_TASK", rows_per_task)
        results.append(sorted(operator(sparse_df).toJSON().collect()))
    assert results[0] and results[0] == results[1]


def test_deepest_slumps_limit_final_aggregation_size(assert_few_years_per_merge):
    assert_few_years_per_merge(signals.deepest_slumps)


def test_yearly_changes_limit_final_aggregation_size(assert_few_years_per_merge):
    assert_few_years_per_merge(changes.yearly_changes)


def test_decomposition_limits_final_aggregation_size(assert_few_years_per_merge):
    assert_few_years_per_merge(seasonality.classical_decomposition)


@pytest.fixture
def stored_sales(spark, sales, tmp_path, monkeypatch, configure):
    """``sales`` stored as 40 Parquet files, small enough for one task to read at the default split size."""
    folder = tmp_path / "sales"
    sales.write.option("maxRecordsPerFile", ROWS_PER_TASK // 2).parquet(str(folder))
    monkeypatch.setattr("tillbook.tasks.ROWS_PER_TASK", ROWS_PER_TASK // 2)
    monkeypatch.setattr(
        "tillbook.tasks.SPLIT_BYTES",
        max(file.stat().st_size for file in folder.glob("*.parquet")),
    )
    configure(
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "0"}
    )
    # Set the split size through configure() before unsetting it, so that it is restored on teardown.
    configure({"spark.sql.adaptive.enabled": "false", MAX_PARTITION_BYTES_KEY: "128m"})
    spark.conf.unset(MAX_PARTITION_BYTES_KEY)
    return spark.read.parquet(str(folder))


@pytest.fixture
def assert_few_rows_per_scan(sales, stored_sales, configure):
    """Check that an operator limits the rows each scan task reads, and therefore buffers for the shuffle."""

    def check(operator):
        configure(
            {
                "spark.sql.shuffle.partitions": "1",
                "spark.sql.parquet.enableVectorizedReader": "false",
            }
        )
        result_df = operator(stored_sales)
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        row_counts = [
            len(partition) for partition in scan.execute().toJavaRDD().glom().collect()
        ]
        assert sum(row_counts) == ROW_COUNT
        assert max(row_counts) <= ROWS_PER_TASK
        assert_rows_equal(collect_rows(result_df), collect_rows(operator(sales)))

    return check


def test_deepest_slumps_limit_rows_per_scan_task(assert_few_rows_per_scan):
    assert_few_rows_per_scan(signals.deepest_slumps)


def test_shuffles_only_yearly_aggregates_when_smaller_splits_suffice(stored_sales):
    assert get_shuffle_row_counts(series.year_timelines(stored_sales)) == [
        ROW_COUNT // 12
    ]


def test_preserves_user_configured_split_size(spark, stored_sales, configure):
    configure({MAX_PARTITION_BYTES_KEY: "64m"})
    assert series.year_timelines(stored_sales).count() == ROW_COUNT // 12
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "64m"


def test_small_input_does_not_change_split_size(spark, stored_sales):
    assert (
        series.year_timelines(stored_sales.where("area_id = 1")).count()
        == LABELS * MONTHS // 12
    )
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None


def test_yearly_changes_limit_rows_per_scan_task(assert_few_rows_per_scan):
    assert_few_rows_per_scan(changes.yearly_changes)


def test_decomposition_limits_rows_per_scan_task(assert_few_rows_per_scan):
    assert_few_rows_per_scan(seasonality.classical_decomposition)

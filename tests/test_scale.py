"""Scalability tests for task balance, scan pushdown and physical plans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from tests.compare import get_physical_plan, collect_rows, get_shuffle_row_counts
from tillbook.operators import series
from tillbook.operators.joins import salted_join
from tillbook.operators.ordering import PARTITION_ID, with_row_numbers, range_partition
from tillbook.queries import quality, reports, trends

DISABLED_OPTIMIZATIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}
SIZE = 60_000


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame where key 0 has a third of the rows and most values are tied."""
    configure(DISABLED_OPTIMIZATIONS_CONF)
    key = when(col("id") % 3 == 0, 0).otherwise(nullif(col("id") % 500 + 1, lit(7)))
    return spark.range(SIZE, numPartitions=16).withColumns(
        {"key": key, "value": F.hash("id") % 4}
    )


def test_salted_join_distributes_hot_key_across_tasks(skewed):
    key_counts = skewed.groupBy("key").count()
    joined = salted_join(skewed, key_counts, ["key"], ["id"], "left")
    assert collect_rows(joined) == collect_rows(skewed.join(key_counts, "key", "left"))
    partition_sizes = joined.groupBy(spark_partition_id()).agg(
        count("count").alias("rows")
    )
    assert max(collect_rows(partition_sizes, "rows"))[0] < SIZE / 8


def test_salted_join_supports_aqe_skew_splitting(skewed, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined = salted_join(
        skewed, skewed.groupBy("key").count(), ["key"], ["id"], fan_out=2
    )
    joined.collect()
    assert "skew=true" in get_physical_plan(joined)


def test_row_numbering_distributes_hot_key_and_matches_window(skewed):
    order = [desc("value"), "id"]
    assert (
        max(
            collect_rows(
                range_partition(skewed, ["key"], order).groupBy(PARTITION_ID).count(),
                "count",
            )
        )[0]
        < SIZE / 16
    )
    window = Window.partitionBy("key")
    expected = skewed.select(
        "id", row_number().over(window.orderBy(*order)), count("*").over(window)
    )
    assert collect_rows(
        with_row_numbers(skewed, ["key"], order), "id", "position", "group_size"
    ) == collect_rows(expected)


@pytest.mark.parametrize(
    "query",
    [
        reports.monthly_pivot,
        reports.parameterized_series_query,
        reports.total_growth,
        reports.list_contribution_shares,
        reports.sector_wide_panel,
    ],
)
def test_scans_push_down_label_filters_and_prune_columns(
    spark, data_dir, configure, query
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    scans = re.findall(
        r"FileScan .*sales_date.*", get_physical_plan(query(spark, data_dir))
    )
    assert scans and all(
        re.search(r"PushedFilters: .*In\(kind_of_business", scan) for scan in scans
    )
    assert not any("created_at" in scan for scan in scans)


@pytest.mark.parametrize(
    "query", [quality.series_preview, trends.top_spending_categories]
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(query(spark, data_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        trends.trend_all_series,
        trends.year_over_year_change,
        trends.drawdown_and_recovery,
        trends.unusual_months,
    ],
)
def test_series_windows_share_one_shuffle(spark, data_dir, query):
    assert get_physical_plan(query(spark, data_dir)).count("Exchange") == 2


@pytest.mark.parametrize(
    "query",
    [
        trends.percent_change_all_series,
        trends.level_shift_detection,
        trends.unusual_months,
        quality.series_gap_runs,
    ],
)
def test_filters_do_not_recompute_timelines(spark, data_dir, query):
    assert get_physical_plan(query(spark, data_dir)).count("flatten(transform(") == len(
        ["high", "low"]
    )


@pytest.mark.parametrize(
    "query", [trends.rolling_windows_all_series, trends.percent_change_all_series]
)
def test_date_spines_and_series_share_one_scan(spark, data_dir, query):
    result = query(spark, data_dir)
    result.collect()
    assert (
        get_physical_plan(result).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_series_with_many_codes_is_partially_aggregated_before_first_shuffle(
    spark, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    tasks, years = 4, 10
    sales = spark.range(SIZE, numPartitions=tasks).selectExpr(
        "1 AS area_id",
        "'A' AS kind_of_business",
        f"add_months(DATE'2010-01-01', int(id % {12 * years})) AS sales_date",
        "CAST(id AS DECIMAL(18,2)) AS sales",
    )
    assert get_shuffle_row_counts(series.build_timelines(sales)) == [
        years,
        tasks * years,
    ]

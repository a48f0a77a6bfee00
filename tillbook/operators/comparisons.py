"""Compare series within a label list or against their area's total."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col

from tillbook.functions.amounts import total
from tillbook.functions.ratios import percent, percent_change
from tillbook.functions.timelines import Timeline
from tillbook.operators.joins import SMALL_SALT_BUCKETS, only_values, salted_join
from tillbook.operators.labels import LIST_NAME, clean_list_entries
from tillbook.operators.series import (
    MONTH_NO,
    SERIES_TIMELINE,
    VALUE_COLUMNS,
    select_labels,
    build_timelines,
    explode_observations,
)
from tillbook.schema import AREA, DATE, LABEL, SERIES, TOTAL_TYPE
from tillbook.tasks import compute_task_count

AREA_TOTAL = Timeline("area_total")


def compute_combined_totals(sales: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Sum sales for the given labels per area and month, ignoring missing values."""
    return (
        select_labels(sales, labels)
        .groupBy(AREA, DATE)
        .agg(total("sales").alias("combined_sales"))
    )


def with_shares(observations: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the group's monthly ``combined_sales``, each row's ``share_pct`` and each label's ``avg_share_pct``.

    A group is a small set of series being compared within one area. The average is unweighted and ignores
    missing values, so a group's averages can add up to more than 100.
    """
    combined = (
        F.sum("sales").over(Window.partitionBy(*group_cols, DATE)).cast(TOTAL_TYPE)
    )
    return (
        observations.withColumn("combined_sales", combined)
        .withColumn("share_pct", percent("sales", "combined_sales"))
        .withColumn(
            "avg_share_pct",
            avg("share_pct").over(Window.partitionBy(*group_cols, LABEL)),
        )
    )


def average_shares(shares: DataFrame) -> DataFrame:
    """Average the shares from ``with_shares`` per series, rounding half to even at two decimal places."""
    return shares.groupBy(*SERIES).agg(
        bround(avg("share_pct"), 2).alias("avg_share_pct")
    )


def build_listed_timelines(sales: DataFrame, entries: DataFrame) -> DataFrame:
    """Build timelines for the labels that appear in at least one list."""
    labels = entries.select(LABEL)
    return build_timelines(
        salted_join(
            only_values(sales, labels), labels, [LABEL], [AREA, "year"], "left_semi"
        )
    )


def compute_list_shares(sales: DataFrame, label_lists: DataFrame) -> DataFrame:
    """Apply ``with_shares`` to every label list in every area.

    Each task sorts all the months it explodes, so the partition count scales with the number of listed rows.
    """
    entries = clean_list_entries(label_lists)
    timelines = salted_join(
        build_listed_timelines(sales, entries), entries, [LABEL], spread_by=[AREA]
    )
    num_partitions = compute_task_count(
        sales.sparkSession, _count_listed_rows(sales, entries)
    )
    observations = explode_observations(
        timelines.repartition(num_partitions, AREA, LIST_NAME)
    ).select(LIST_NAME, *VALUE_COLUMNS)
    return with_shares(observations, [AREA, LIST_NAME])


def _count_listed_rows(sales: DataFrame, entries: DataFrame) -> int:
    """Count sales rows, once for each list that contains the row's label."""
    label_counts = only_values(sales, entries.select(LABEL)).groupBy(LABEL).count()
    return label_counts.join(entries, LABEL).agg(F.sum("count")).first()[0] or 0


def join_area_totals(sales: DataFrame, total_label: str) -> DataFrame:
    """Join each area's ``total_label`` timeline, as ``AREA_TOTAL``, to the timelines of its other labels.

    Areas without ``total_label`` are dropped.
    """
    totals = build_timelines(select_labels(sales, [total_label])).select(
        AREA, col(SERIES_TIMELINE.name).alias(AREA_TOTAL.name)
    )
    timelines = build_timelines(sales.where(col(LABEL) != total_label))
    return salted_join(timelines, totals, [AREA], [LABEL], fan_out=SMALL_SALT_BUCKETS)


def contributions_to_total(sales: DataFrame, total_label: str) -> DataFrame:
    """Compute each series' share of its area's total and its contribution to the total's year-over-year change.

    Contributions are in percentage points.
    """
    month = col(MONTH_NO)
    series_cents = SERIES_TIMELINE.cents(month)
    prior_series_cents = SERIES_TIMELINE.cents(month - 12)
    total_cents = AREA_TOTAL.cents(month)
    prior_total_cents = AREA_TOTAL.cents(month - 12)
    return (
        explode_observations(join_area_totals(sales, total_label))
        .where(total_cents.isNotNull())
        .select(
            *VALUE_COLUMNS,
            AREA_TOTAL.amount(month).alias("total_sales"),
            percent(series_cents, total_cents).alias("share_pct"),
            percent_change(total_cents, prior_total_cents).alias("total_change_pct"),
            percent(series_cents - prior_series_cents, prior_total_cents).alias(
                "contribution_points"
            ),
        )
    )

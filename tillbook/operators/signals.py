"""Detect drawdowns, turning points, outliers and level shifts in a series.

Most use ``running_year``, the exact rolling total of twelve consecutive months, which removes seasonality.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_compact,
    col,
    first,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from tillbook.functions.evaluation import pushdown_barrier
from tillbook.functions.months import month_index_to_date
from tillbook.functions.ratios import cents, percent, ratio
from tillbook.operators.rolling import rolling_annual_totals
from tillbook.operators.series import (
    MONTH_NO,
    SERIES_TIMELINE,
    VALUE_COLUMNS,
    series_window,
    build_sortable_timelines,
    build_timelines,
    explode_months,
)
from tillbook.schema import DATE, SERIES

# The median absolute deviation of a standard normal variable.
NORMAL_MAD = 0.6745
MIN_SPREAD = 1e-9


def deepest_slumps(sales: DataFrame) -> DataFrame:
    """Return the maximum drawdown of each series' rolling annual total, with its recovery date if any."""
    rolling_total = col("running_year")
    peak_sales = col("peak.running_year")
    # Negate the month so that max() breaks ties in favor of the earlier one.
    tiebreaker = (-col(MONTH_NO)).alias("earliness")
    peak = F.max(struct(rolling_total, tiebreaker)).over(series_window())
    drawdown_pct = percent(cents(peak_sales - rolling_total), cents(peak_sales)).alias(
        "depth_pct"
    )
    drawdown = when(
        (peak_sales > 0) & (rolling_total < peak_sales),
        struct(drawdown_pct, tiebreaker, rolling_total, "peak"),
    )
    is_recovered = (col(MONTH_NO) > -col("worst.earliness")) & (
        rolling_total >= col("worst.peak.running_year")
    )
    return (
        rolling_annual_totals(
            build_sortable_timelines(sales), SERIES_TIMELINE.observed()
        )
        .withColumn("peak", peak)
        .withColumn("worst", F.max(drawdown).over(Window.partitionBy(*SERIES)))
        .where(col("worst").isNotNull())
        .groupBy(*SERIES)
        .agg(
            first("worst").alias("worst"),
            F.min(when(is_recovered, col(DATE))).alias("recovery_date"),
        )
        .select(
            *SERIES,
            month_index_to_date(-col("worst.peak.earliness")).alias("peak_date"),
            col("worst.peak.running_year").alias("peak_sales"),
            month_index_to_date(-col("worst.earliness")).alias("trough_date"),
            col("worst.running_year").alias("trough_sales"),
            "worst.depth_pct",
            "recovery_date",
        )
    )


def find_turning_points(sales: DataFrame, radius: int = 6) -> DataFrame:
    """Find months whose rolling annual total is a strict maximum or minimum over ``radius`` months on each side."""
    window = series_window()
    rolling_total = col("running_year")
    month = col(MONTH_NO)
    neighbors = [
        lag(rolling_total, offset).over(window)
        for offset in range(-radius, radius + 1)
        if offset
    ]
    is_contiguous = (
        lead(month, radius).over(window) - lag(month, radius).over(window) == 2 * radius
    )
    turn_type = when(rolling_total > greatest(*neighbors), "peak").when(
        rolling_total < least(*neighbors), "trough"
    )
    return (
        rolling_annual_totals(
            build_sortable_timelines(sales), SERIES_TIMELINE.observed()
        )
        .withColumn("turn", when(is_contiguous, turn_type))
        .where(col("turn").isNotNull())
        .select(
            *SERIES,
            DATE,
            "turn",
            (rolling_total.cast("double") / 12).alias("trend"),
            (month - lag(month).over(window)).alias("months_since_previous"),
        )
    )


def detect_outliers(
    sales: DataFrame, threshold: float = 3.5, min_changes: int = 24
) -> DataFrame:
    """Find values whose year-over-year log change has an extreme modified z-score within their series."""

    def yoy_log_change(month: Column) -> Column:
        return when(
            SERIES_TIMELINE.cents(month) > 0,
            log(ratio(SERIES_TIMELINE.value(month), SERIES_TIMELINE.value(month - 12))),
        )

    month = col(MONTH_NO)
    abs_deviations = transform("changes", lambda change: F.abs(change - col("median")))
    series_stats = (
        build_timelines(sales)
        .withColumn(
            "changes",
            pushdown_barrier(
                sort_array(
                    array_compact(transform(SERIES_TIMELINE.calendar(), yoy_log_change))
                )
            ),
        )
        .where(F.size("changes") >= min_changes)
        .withColumn("median", _median_of_sorted("changes"))
        .withColumn("distances", pushdown_barrier(sort_array(abs_deviations)))
        .withColumn("spread", _median_of_sorted("distances"))
        .where(col("spread") >= MIN_SPREAD)
    )
    z_score = NORMAL_MAD * (yoy_log_change(month) - col("median")) / col("spread")
    return (
        explode_months(series_stats, SERIES_TIMELINE.calendar())
        .select(
            *VALUE_COLUMNS,
            SERIES_TIMELINE.amount(month - 12).alias("prior_sales"),
            z_score.alias("score"),
        )
        .where(F.abs("score") > threshold)
    )


def detect_level_shifts(
    sales: DataFrame, min_ratio: Decimal = Decimal("1.25")
) -> DataFrame:
    """Find each series' largest level shift between two consecutive twelve-month periods of positive values."""
    before = col("before_sales")
    after = col("after_sales")
    greater = greatest(before, after)
    smaller = least(before, after)
    sort_key = struct(ratio(cents(greater), cents(smaller)), -col(MONTH_NO))
    # The post-shift window ends at this row, and the pre-shift window ends twelve months earlier.
    shift = struct(add_months(DATE, -11).alias("shift_date"), before, after)
    return (
        rolling_annual_totals(
            build_sortable_timelines(sales), SERIES_TIMELINE.positive()
        )
        .withColumnRenamed("running_year", "after_sales")
        .withColumn(
            "before_sales", first(after).over(series_window().rangeBetween(-12, -12))
        )
        .where(before.isNotNull() & (greater >= smaller * lit(min_ratio)))
        .groupBy(*SERIES)
        .agg(max_by(shift, sort_key).alias("shift"))
        .select(*SERIES, "shift.*")
        .withColumn("shift_factor", ratio(after, before))
    )


def _median_of_sorted(array_col: str) -> Column:
    """Return the median of a sorted array column."""
    size = F.size(array_col)
    return (
        get(array_col, shiftright(size - 1, 1)) + get(array_col, shiftright(size, 1))
    ) / 2

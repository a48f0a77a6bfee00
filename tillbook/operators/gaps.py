"""Detect and fill missing months in a series. Null values and absent rows are both gaps; zero is not."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    size,
    when,
)

from tillbook.functions.months import month_index_to_date
from tillbook.operators.joins import SMALL_SALT_BUCKETS, salted_join
from tillbook.operators.series import (
    MONTH_NO,
    SERIES_TIMELINE,
    build_area_spines,
    lag_month,
    build_timelines,
    explode_months,
)
from tillbook.schema import AREA, DATE, LABEL, SERIES


def find_gap_runs(sales: DataFrame) -> DataFrame:
    """Find each run of missing months between two observations, and count how many are missing area-wide."""
    gap_start, gap_end = col("first"), col("last")
    runs = (
        explode_months(build_timelines(sales), SERIES_TIMELINE.observed())
        .withColumns({"first": lag_month() + 1, "last": col(MONTH_NO) - 1})
        .where(gap_start <= gap_end)
    )
    all_months = sequence(array_min("spine"), array_max("spine"))
    area_gaps = build_area_spines(sales).select(
        AREA, array_except(all_months, "spine").alias("silent")
    )
    return salted_join(
        runs, area_gaps, [AREA], [LABEL], fan_out=SMALL_SALT_BUCKETS
    ).select(
        *SERIES,
        month_index_to_date(gap_start).alias("gap_start"),
        month_index_to_date(gap_end).alias("gap_end"),
        (gap_end - gap_start + 1).alias("gap_months"),
        size(F.filter("silent", lambda month: month.between(gap_start, gap_end))).alias(
            "area_wide_months"
        ),
    )


def fill_gaps(sales: DataFrame) -> DataFrame:
    """Expand each series to consecutive months, filling interior gaps by forward fill and linear interpolation.

    Each observation generates the months up to the next one, which avoids a join to a calendar table.
    """
    month = col(MONTH_NO)
    step = col("step")
    distance = col("distance")
    delta_cents = SERIES_TIMELINE.cents(month + distance) - SERIES_TIMELINE.cents(month)
    interpolated_cents = SERIES_TIMELINE.cents(month) + when(
        step > 0, delta_cents * step / distance
    ).otherwise(0)
    return (
        explode_months(build_timelines(sales), SERIES_TIMELINE.observed())
        .withColumn("distance", coalesce(lag_month(-1) - month, lit(1)))
        .withColumn("step", explode(sequence(lit(0), distance - 1)))
        .select(
            *SERIES,
            month_index_to_date(month + step).alias(DATE),
            when(step == 0, col("sales")).alias("sales"),
            col("sales").alias("carried_sales"),
            (interpolated_cents / 100).alias("interpolated_sales"),
        )
    )

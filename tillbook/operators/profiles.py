"""Profile the published table's size, coverage and totals. All profiles use map-side aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.functions.amounts import total
from tillbook.functions.months import (
    count_distinct_months,
    month_index,
    month_mask,
    month_start,
)
from tillbook.operators.series import drop_null_sales
from tillbook.schema import AREA, CODE, DATE, LABEL

# 2**14 buckets give a sketch of at most 16 kB and a standard error below 1%.
SKETCH_BITS = 14

_GRAIN_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def count_null_sales() -> Column:
    """Return an aggregate that counts rows with null sales. It yields null, not 0, for empty input."""
    return F.sum(col("sales").isNull().cast("int"))


def latest_year(sales: DataFrame) -> Column:
    """Return the table's latest year as a scalar subquery, even if all its sales are null."""
    return sales.agg(F.max("year")).scalar()


def summarize_load(
    sales: DataFrame, group_cols: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute the row count, year range, distinct label count and null sales count, overall or per group."""
    return sales.groupBy(*group_cols).agg(
        count("*").alias("total_records"),
        F.min("year").alias("earliest_year"),
        F.max("year").alias("latest_year"),
        count_distinct(LABEL).alias("business_categories"),
        count_null_sales().alias("null_sales_records"),
        *extra_aggs,
    )


def month_coverage(sales: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count each month's rows in total, with non-null sales and with null sales."""
    return sales.groupBy(*group_cols, "year", "month", "month_name").agg(
        count("*").alias("rows_total"),
        count("sales").alias("rows_with_sales"),
        count_null_sales().alias("null_sales_rows"),
    )


def filter_latest_year(sales: DataFrame) -> DataFrame:
    """Keep only the rows from the table's latest year."""
    return sales.where(col("year") == latest_year(sales))


def summarize_areas(sales: DataFrame) -> DataFrame:
    """Compute the ``summarize_load`` metrics per area, plus incomplete years, all-null months and reporting lag."""
    has_value = col("sales").isNotNull()
    record_stats = (
        sales.groupBy(AREA, LABEL, CODE, "year")
        .agg(count("*").alias("rows"), count_null_sales().alias("nulls"))
        .groupBy(AREA)
        .agg(
            F.sum("rows").alias("total_records"),
            F.sum("nulls").alias("null_sales_records"),
            F.min("year").alias("earliest_year"),
            F.max("year").alias("latest_year"),
            count_distinct(LABEL).alias("business_categories"),
            count_if(col("rows") < 12).alias("short_years"),
        )
    )
    blank_months = count_distinct_months(col("month")) - count_distinct_months(
        when(has_value, col("month"))
    )
    month_stats = (
        sales.groupBy(AREA, "year")
        .agg(
            blank_months.alias("blanks"),
            F.max(when(has_value, col(DATE))).alias("last"),
        )
        .groupBy(AREA)
        .agg(
            F.sum("blanks").alias("blank_months"),
            F.max("last").alias("last_value_date"),
        )
    )
    latest_month = drop_null_sales(sales).agg(month_index(F.max(DATE))).scalar()
    return record_stats.join(month_stats, AREA).withColumn(
        "months_behind", latest_month - month_index("last_value_date")
    )


def summarize_years(sales: DataFrame) -> DataFrame:
    """Compute exact control totals per year, for reconciling a copy of the table with its source."""
    series_years = sales.groupBy("year", AREA, LABEL).agg(
        count("*").alias("rows"),
        count_null_sales().alias("nulls"),
        F.min(DATE).alias("first"),
        F.max(DATE).alias("last"),
        total("sales").alias("sales"),
    )
    return series_years.groupBy("year").agg(
        F.sum("rows").alias("row_count"),
        count_distinct(AREA).alias("areas"),
        count_distinct(LABEL).alias("labels"),
        F.sum("nulls").alias("null_sales"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        total("sales").alias("control_sum"),
    )


def approximate_profile(sales: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct areas, labels and series, per year and overall (null year).

    The table is scanned once and only HyperLogLog sketches are shuffled; the overall row merges them.
    """
    sketch_inputs = {
        "approx_areas": col(AREA),
        "approx_labels": xxhash64(LABEL),
        "approx_series": xxhash64(AREA, col(CODE).isNull(), CODE, LABEL),
    }
    yearly_stats = sales.groupBy("year").agg(
        count("*").alias("rows"),
        count_null_sales().alias("nulls"),
        *(
            hll_sketch_agg(column, SKETCH_BITS).alias(name)
            for name, column in sketch_inputs.items()
        ),
    )
    return (
        yearly_stats.rollup("year")
        .agg(
            F.sum("rows").alias("total_records"),
            F.sum("nulls").alias("null_sales_records"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
        .where(col("total_records") > 0)
    )


def calendar_totals(sales: DataFrame) -> DataFrame:
    """Aggregate each label across all areas by month, quarter, year and all time.

    Sums are pre-aggregated to one row per label and month before the shuffle. Distinct area counts are
    not additive, so they are computed separately, grouped by the bitmask of months each area reports in
    a year. In both cases the row count per label is bounded by the calendar, and each row contributes
    to the periods that overlap its months.
    """
    monthly_totals = sales.groupBy(LABEL, "year", "month").agg(
        month_mask(col("month")).alias("mask"),
        count("*").alias("rows"),
        count_null_sales().alias("nulls"),
        total("sales").alias("sales"),
        lit(True).alias("for_all_time"),
    )
    area_counts = (
        drop_null_sales(sales)
        .groupBy(LABEL, AREA, "year")
        .agg(month_mask(col("month")).alias("mask"))
        .withColumn(
            "for_all_time",
            col("year") == F.min("year").over(Window.partitionBy(AREA, LABEL)),
        )
        .groupBy(LABEL, "year", "mask", "for_all_time")
        .agg(count("*").alias("areas"))
    )
    first_month = col("first_month")
    overlaps_period = col("mask").bitwiseAND(col("period_mask")) != 0
    return (
        monthly_totals.unionByName(area_counts, allowMissingColumns=True)
        .repartition(LABEL)
        .select("*", inline(_periods()).alias("grain", "first_month", "period_mask"))
        .where(
            when(first_month.isNull(), col("for_all_time")).otherwise(overlaps_period)
        )
        .groupBy(LABEL, "grain", month_start("year", first_month).alias("period_start"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("nulls").alias("null_rows"),
            zeroifnull(F.sum("areas")).alias("reporting_areas"),
            total("sales").alias("total_sales"),
        )
    )


def _periods() -> Column:
    """Return the grain, first month and month bitmask of each period in a year; the all-time entry has only a grain."""
    periods = (
        f"('{grain}', {first_month}, {(2**num_months - 1) << first_month})"
        for grain, num_months in _GRAIN_MONTHS.items()
        for first_month in range(1, 13, num_months)
    )
    return expr(f"array({', '.join(periods)}, ('all', null, null))")

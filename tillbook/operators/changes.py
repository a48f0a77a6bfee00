"""Month-over-month and year-over-year changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    percentile_approx,
    product,
    when,
    year,
)

from tillbook.functions.months import month_index_to_date
from tillbook.functions.ratios import percent_change, ratio
from tillbook.operators.series import (
    MONTH_NO,
    SERIES_TIMELINE,
    VALUE_COLUMNS,
    lag_month,
    build_sortable_timelines,
    build_timelines,
    explode_observations,
    explode_months,
    with_spines,
)
from tillbook.schema import DATE, LABEL, SERIES, TOTAL_TYPE

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def pct_change_since(base_month: Column) -> Column:
    """Return the percent change from ``base_month`` to the current month, or null if either value is missing.

    Applies to rows produced by ``explode_months``.
    """
    return percent_change(
        SERIES_TIMELINE.value(col(MONTH_NO)), SERIES_TIMELINE.value(base_month)
    )


def monthly_changes(sales: DataFrame) -> DataFrame:
    """Compute each value's change from the previous month in its area's date spine, without filling gaps."""
    previous_month = lag_month()
    return (
        explode_months(with_spines(sales), col("spine"))
        .where(SERIES_TIMELINE.cents(col(MONTH_NO)).isNotNull())
        .select(
            *VALUE_COLUMNS,
            month_index_to_date(previous_month).alias("previous_date"),
            SERIES_TIMELINE.amount(previous_month).alias("previous_sales"),
            pct_change_since(previous_month).alias("change_pct"),
        )
    )


def yearly_changes(sales: DataFrame) -> DataFrame:
    """Compute the year-over-year change for each month and for the year to date.

    The year-to-date change covers only months present in both years, so partial years stay comparable.
    """
    month = col(MONTH_NO)
    ytd_window = (
        Window.partitionBy(*SERIES, "year")
        .orderBy(DATE)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        explode_observations(build_sortable_timelines(sales))
        .select(
            *VALUE_COLUMNS,
            SERIES_TIMELINE.amount(month - 12).alias("prior_sales"),
            pct_change_since(month - 12).alias("change_pct"),
            floor(month / 12).alias("year"),
            SERIES_TIMELINE.cents(month - 12).alias("earlier"),
            when(
                SERIES_TIMELINE.cents(month - 12).isNotNull(),
                SERIES_TIMELINE.cents(month),
            ).alias("current"),
        )
        .withColumns(
            {
                "ytd_sales": F.sum("sales").over(ytd_window).cast(TOTAL_TYPE),
                "matched_months": count("earlier").over(ytd_window).cast("int"),
                "ytd_change_pct": percent_change(
                    F.sum("current").over(ytd_window), F.sum("earlier").over(ytd_window)
                ),
            }
        )
        .drop("year", "earlier", "current")
    )


def change_quantiles(sales: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Compute approximate ``QUANTILES`` of year-over-year change per label and year, across all areas.

    Only bounded-size sketches are shuffled, so a label reported by every area does not cause skew.
    """
    prior_year_month = col(MONTH_NO) - 12
    estimates = percentile_approx(
        "change", list(QUANTILES.values()), round(1 / relative_error)
    )
    return (
        explode_observations(build_timelines(sales))
        .where(SERIES_TIMELINE.cents(prior_year_month) > 0)
        .withColumn("change", pct_change_since(prior_year_month))
        .groupBy(LABEL, year(DATE).cast("smallint").alias("year"))
        .agg(
            count("*").alias("observations"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def chained_index(sales: DataFrame) -> DataFrame:
    """Compute a monthly chain-linked index per label across all areas, with a base of 100.

    Each link ratio uses only areas with a positive value in both months, so an area that starts
    reporting, stops reporting or skips a month does not distort the index.
    """
    current = SERIES_TIMELINE.cents(col(MONTH_NO))
    previous = SERIES_TIMELINE.cents(col(MONTH_NO) - 1)
    link_ratio = ratio(F.sum(current), F.sum(previous))
    cumulative_window = Window.partitionBy(LABEL).orderBy(DATE)
    return (
        explode_observations(build_timelines(sales))
        .where((current > 0) & (previous > 0))
        .groupBy(LABEL, DATE)
        .agg(count("*").alias("matched_areas"), link_ratio.alias("link"))
        .withColumn("index_value", 100 * product("link").over(cumulative_window))
    )

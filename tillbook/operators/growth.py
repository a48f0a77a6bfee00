"""Multi-year growth rates, and rankings by growth and by sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from tillbook.functions.ratios import cents, percent, percent_change, ratio
from tillbook.operators.hierarchy import parent_labels
from tillbook.operators.joins import SMALL_SALT_BUCKETS, salted_join
from tillbook.operators.ordering import with_row_numbers
from tillbook.operators.series import get_complete_years, drop_null_sales, yearly_values
from tillbook.schema import AREA, DATE, LABEL, SERIES


def total_growth(sales: DataFrame) -> DataFrame:
    """Compute each series' growth from the first to the last year in which its *area* has a value.

    All series in an area are measured over the same range, so a series missing either year has null
    growth. Partial years are not adjusted; ``compound_growth`` avoids that bias.
    """
    year = F.year(DATE).cast("smallint")
    year_ranges = (
        drop_null_sales(sales)
        .groupBy(AREA)
        .agg(F.min(year).alias("area_first"), F.max(year).alias("area_last"))
    )
    return (
        salted_join(
            _get_first_and_last_years(yearly_values(sales)),
            year_ranges,
            [AREA],
            [LABEL],
            fan_out=SMALL_SALT_BUCKETS,
        )
        .select(
            *SERIES,
            col("area_first").alias("first_year"),
            col("area_last").alias("last_year"),
            when(col("first_year") == col("area_first"), col("first_sales")).alias(
                "first_sales"
            ),
            when(col("last_year") == col("area_last"), col("last_sales")).alias(
                "last_sales"
            ),
        )
        .withColumn(
            "growth_pct", percent_change(cents("last_sales"), cents("first_sales"))
        )
    )


def rank_by_growth(growth: DataFrame) -> DataFrame:
    """Add ``growth_rank`` within each area, by descending growth with nulls last and ties broken by label."""
    ranked = with_row_numbers(growth, [AREA], [desc_nulls_last("growth_pct"), LABEL])
    return ranked.select(
        *growth.columns, col("position").cast("int").alias("growth_rank")
    )


def compound_growth(sales: DataFrame) -> DataFrame:
    """Compute each series' compound annual growth rate (CAGR) between its first and last complete year."""
    first_sales = col("first_sales")
    last_sales = col("last_sales")
    growth_factor = F.pow(
        ratio(last_sales, first_sales),
        ratio(lit(1), col("last_year") - col("first_year")),
    )
    return (
        _get_first_and_last_years(get_complete_years(sales))
        .where(col("years") >= 2)
        .withColumnRenamed("years", "complete_years")
        .withColumn(
            "growth_pct",
            when((first_sales > 0) & (last_sales > 0), (growth_factor - 1) * 100),
        )
    )


def top_businesses_by_sales(
    sales: DataFrame, categories: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` businesses by sales per area and year, excluding totals and subtotals.

    Each task keeps only ``top_n`` labels per area and year before the shuffle. Shares are relative to
    all businesses, including those outside the top ``top_n``.
    """
    yearly = salted_join(
        yearly_values(sales), parent_labels(categories), [LABEL], [AREA], "left_anti"
    )
    area_totals = yearly.groupBy(AREA, "year").agg(
        F.sum("yearly_sales").alias("area_sales")
    )
    rank_window = Window.partitionBy(AREA, "year").orderBy(desc("yearly_sales"), LABEL)
    return (
        yearly.select(
            AREA,
            "year",
            row_number().over(rank_window).alias("sales_rank"),
            LABEL,
            "yearly_sales",
        )
        .where(col("sales_rank") <= top_n)
        .join(area_totals, [AREA, "year"])
        .withColumn("share_pct", percent("yearly_sales", "area_sales"))
        .drop("area_sales")
    )


def rank_areas(sales: DataFrame) -> DataFrame:
    """Rank areas by sales within each label and complete year, and add the peer group's exact median.

    Rank, percentile and median are derived from row numbers, so a peer group need not fit in one task.
    """
    peer_keys = [LABEL, "year"]
    position = col("position")
    peer_count = col("group_size")
    numbered = with_row_numbers(
        get_complete_years(sales), peer_keys, [desc("yearly_sales"), AREA]
    )
    medians = (
        numbered.where(F.abs(2 * position - peer_count - 1) <= 1)
        .groupBy(*peer_keys)
        .agg(ratio(F.sum("yearly_sales"), count("*")).alias("median_sales"))
    )
    ties = (
        numbered.groupBy(*peer_keys, "yearly_sales")
        .agg(F.min(position).alias("shared_rank"), count("*").alias("tied"))
        .where(col("tied") > 1)
    )
    ranked = salted_join(
        numbered, ties, [*peer_keys, "yearly_sales"], [AREA], "left", SMALL_SALT_BUCKETS
    )
    rank = coalesce("shared_rank", position)
    return salted_join(
        ranked, medians, peer_keys, [AREA], fan_out=SMALL_SALT_BUCKETS
    ).select(
        *SERIES,
        "year",
        "yearly_sales",
        peer_count.alias("peer_count"),
        rank.alias("sales_rank"),
        percent(peer_count - rank + 1, peer_count).alias("percentile"),
        "median_sales",
    )


def _get_first_and_last_years(yearly: DataFrame) -> DataFrame:
    """Return each series' year count, its first and last year, and the sales in those two years."""
    return yearly.groupBy(*SERIES).agg(
        count("*").cast("int").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        min_by("yearly_sales", "year").alias("first_sales"),
        max_by("yearly_sales", "year").alias("last_sales"),
    )

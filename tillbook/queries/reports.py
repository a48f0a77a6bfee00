"""Reporting queries for selected businesses in every area."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import correlations
from tillbook.operators import comparisons, growth, hierarchy, rolling, series
from tillbook.plans.reports import (
    write_change_report,
    write_rolling_report,
    write_trend_report,
)
from tillbook.queries.selections import (
    ESSENTIAL_LABELS,
    HAT_LABELS,
    PASTIME_LABELS,
    SECTOR_CODES,
    TOTAL,
)
from tillbook.schema import AREA, CODE, DATE, LABEL
from tillbook.sources.adhoc import run_sql
from tillbook.sources.dataset import read_sales, read_table
from tillbook.storage import new_scratch_path

SERIES_BY_LABEL_SQL = """
SELECT area_id, sales_date, naics_code, kind_of_business, sales
FROM published_sales
WHERE kind_of_business IN (:first, :second, :third) AND sales IS NOT NULL
"""


def trend_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trend report for the total and the pastime shops, and return its data."""
    return write_trend_report(
        read_sales(spark, data_dir),
        TOTAL,
        PASTIME_LABELS,
        new_scratch_path(spark, "trend"),
    ).figures


def percentage_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the percentage-change report for both hat shop categories and return its data."""
    return write_change_report(
        read_sales(spark, data_dir), HAT_LABELS, new_scratch_path(spark, "change")
    ).figures


def rolling_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rolling-window report for both essential businesses and return its data."""
    return write_rolling_report(
        read_sales(spark, data_dir),
        ESSENTIAL_LABELS,
        new_scratch_path(spark, "rolling"),
    ).figures


def parameterized_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch series with parameterized SQL. Commas and quotes in the bound labels are treated as data."""
    params = {
        "first": "Ladies' hat shops",
        "second": "Kite, yarn, and puzzle shops",
        "third": "x' OR '1'='1",
    }
    return run_sql(
        spark,
        SERIES_BY_LABEL_SQL,
        params,
        {"published_sales": read_sales(spark, data_dir)},
    )


def multi_series_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pastime shop sales sorted by area, date, label and code for plotting."""
    pastime_df = series.select_labels(read_sales(spark, data_dir), PASTIME_LABELS)
    return pastime_df.select(AREA, DATE, LABEL, CODE, "sales").orderBy(
        AREA, DATE, LABEL, CODE
    )


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum pastime shop sales across codes and align them on all dates where any has a value, leaving gaps null."""
    return series.align_to_spine(
        series.select_labels(read_sales(spark, data_dir), PASTIME_LABELS)
    )


def monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot pastime shop sales by label for each area and month, summed across codes."""
    return series.pivot_labels(
        series.series_values(read_sales(spark, data_dir)),
        [AREA, DATE],
        "sales",
        PASTIME_LABELS,
    )


def annual_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot annual pastime shop totals by label for each area and year."""
    yearly_df = series.yearly_values(read_sales(spark, data_dir))
    return series.pivot_labels(
        yearly_df, [AREA, "year"], "yearly_sales", PASTIME_LABELS
    )


def total_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pastime shops' growth over their combined year range in each area."""
    return growth.total_growth(
        series.select_labels(read_sales(spark, data_dir), PASTIME_LABELS)
    )


def combined_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales across both hat shop categories for each area and month."""
    return comparisons.compute_combined_totals(read_sales(spark, data_dir), HAT_LABELS)


def average_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hat shop category's mean monthly share of their combined sales, to two decimal places."""
    hat_sales_df = series.series_values(
        series.select_labels(read_sales(spark, data_dir), HAT_LABELS)
    )
    return comparisons.average_shares(comparisons.with_shares(hat_sales_df, [AREA]))


def rolling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the 12-month rolling means of both essential businesses by label."""
    means_df = rolling.aligned_means(
        series.select_labels(read_sales(spark, data_dir), ESSENTIAL_LABELS), [12]
    )
    return series.pivot_labels(means_df, [AREA, DATE], "mean_12", ESSENTIAL_LABELS)


def sector_wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide-format panel of the ten trade sectors, by month and by year."""
    categories_df = read_table(spark, data_dir, "categories")
    return hierarchy.sector_panel(
        read_sales(spark, data_dir), categories_df, SECTOR_CODES
    )


def list_contribution_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's monthly and average share of its list's total, per area."""
    return comparisons.compute_list_shares(
        read_sales(spark, data_dir), read_table(spark, data_dir, "label_lists")
    )


def list_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the labels in each list, per area."""
    return correlations.correlate_label_pairs(
        read_sales(spark, data_dir), read_table(spark, data_dir, "label_lists")
    )

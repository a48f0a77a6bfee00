"""Trend and growth queries across all series."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import correlations
from tillbook.operators import (
    changes,
    comparisons,
    gaps,
    growth,
    hierarchy,
    profiles,
    rolling,
    series,
    signals,
)
from tillbook.queries.selections import TOTAL
from tillbook.sources.dataset import read_sales, read_table


def trend_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series with a rolling mean over its last 12 observations."""
    return rolling.trend(series.build_timelines(read_sales(spark, data_dir)))


def rolling_windows_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each series to its area's date spine and compute 3-, 6- and 12-month trailing means."""
    return rolling.aligned_means(read_sales(spark, data_dir))


def percent_change_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month change per series, without filling gaps."""
    return changes.monthly_changes(read_sales(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year change in monthly and year-to-date sales per series."""
    return changes.yearly_changes(read_sales(spark, data_dir))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of year-over-year change across areas, per business and year."""
    return changes.change_quantiles(read_sales(spark, data_dir))


def matched_area_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly index per business that is not distorted by changes in area coverage."""
    return changes.chained_index(read_sales(spark, data_dir))


def annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series' sales by year, with the number of months in each total."""
    return series.yearly_values(read_sales(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each business's sales across areas by month, quarter, year and all time."""
    return profiles.calendar_totals(read_sales(spark, data_dir))


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales through the category hierarchy, filling in unreported parent categories."""
    return hierarchy.roll_up_hierarchy(
        read_sales(spark, data_dir), read_table(spark, data_dir, "categories")
    )


def growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each area's businesses by growth between the area's first and last year."""
    return growth.rank_by_growth(growth.total_growth(read_sales(spark, data_dir)))


def compound_annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' compound annual growth rate (CAGR) between its first and last complete year."""
    return growth.compound_growth(read_sales(spark, data_dir))


def top_spending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five businesses by sales per area and year, excluding totals."""
    return growth.top_businesses_by_sales(
        read_sales(spark, data_dir), read_table(spark, data_dir, "categories")
    )


def area_ranking_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank areas for each business and year, and include the median."""
    return growth.rank_areas(read_sales(spark, data_dir))


def growth_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's share of its area's total and percentage-point contribution to the yearly change."""
    return comparisons.contributions_to_total(read_sales(spark, data_dir), TOTAL)


def rolling_correlation_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-year rolling correlation between each business and its area's total."""
    return correlations.correlate_with_total(read_sales(spark, data_dir), TOTAL)


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each series to a full calendar and fill interior gaps by linear interpolation and forward fill."""
    return gaps.fill_gaps(read_sales(spark, data_dir))


def drawdown_and_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' maximum drawdown and recovery date, excluding seasonal effects."""
    return signals.deepest_slumps(read_sales(spark, data_dir))


def trend_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peaks and troughs in each series' 12-month trend."""
    return signals.find_turning_points(read_sales(spark, data_dir))


def unusual_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect values whose year-over-year change is an outlier for their series."""
    return signals.detect_outliers(read_sales(spark, data_dir))


def level_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the strongest level shift in each series, such as one caused by a reclassification."""
    return signals.detect_level_shifts(read_sales(spark, data_dir))

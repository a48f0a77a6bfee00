"""Queries that fit a model to every series."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import (
    adjustment,
    clusters,
    factors,
    forecasts,
    imputation,
    reconciliation,
    seasonality,
    sectors,
    similarity,
)
from tillbook.sources.dataset import read_sales, read_table
from tillbook.sources.exports import write_report
from tillbook.storage import new_scratch_path


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into trend, fixed seasonal and residual components."""
    return seasonality.classical_decomposition(read_sales(spark, data_dir))


def robust_seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate month-of-year factors per series using median polish, which is robust to outliers and gaps."""
    return seasonality.fit_median_polish(read_sales(spark, data_dir))


def trend_season_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate long-term growth, seasonal amplitude and noise per series using least squares."""
    return seasonality.fit_trend_regression(read_sales(spark, data_dir))


def model_based_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust each series, accounting for calendar effects, outliers and seasonal drift."""
    return adjustment.seasonally_adjust(read_sales(spark, data_dir))


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series 12 months ahead using Holt-Winters exponential smoothing."""
    return forecasts.forecast_holt_winters(read_sales(spark, data_dir))


def sales_forecast_with_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 6-month forecasts with 80% intervals, including holdout months, and write the backtest scores."""
    forecast_df = forecasts.forecast_with_intervals(read_sales(spark, data_dir))
    write_report(
        forecasts.score_backtest(forecast_df),
        new_scratch_path(spark, "backtest-scores"),
    )
    return forecast_df.drop("year_earlier")


def coherent_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 12-month forecasts reconciled across each area's classes, sectors and total."""
    return reconciliation.forecast_reconciled(
        read_sales(spark, data_dir), read_table(spark, data_dir, "categories")
    )


def impute_suppressed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute suppressed values, plus a 1-in-19 holdout of known values for evaluation."""
    return imputation.impute_gaps(
        read_sales(spark, data_dir), hide=imputation.holdout(one_in=19)
    )


def seasonal_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each series to one of six clusters by seasonal profile and write the cluster profiles."""
    clustering = clusters.cluster_seasonal_profiles(read_sales(spark, data_dir))
    write_report(clustering.clusters, new_scratch_path(spark, "cluster-profiles"))
    return clustering.members


def similar_series_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each series, find the five with the most similar movements across all areas."""
    return similarity.find_similar_series(read_sales(spark, data_dir))


def common_growth_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three monthly factors that explain growth common to all series."""
    return factors.compute_growth_factors(read_sales(spark, data_dir))


def sector_from_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each label's trade sector, training on the coded labels, and write an accuracy report."""
    output_dir = new_scratch_path(spark, "sectors")
    predictions_df = sectors.predict_sectors(
        read_sales(spark, data_dir), read_table(spark, data_dir, "categories")
    )
    saved_df = write_report(predictions_df, f"{output_dir}/predictions")
    write_report(sectors.compute_accuracy(saved_df), f"{output_dir}/accuracy")
    return saved_df

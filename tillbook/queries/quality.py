"""Data quality and profiling queries for the published table."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import gaps, labels, profiles, sampling, series
from tillbook.plans.validate import validate_table
from tillbook.queries.selections import TOTAL
from tillbook.sources.dataset import read_sales, read_table
from tillbook.storage import new_scratch_path


def validate_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both post-load validation reports and return month coverage combined with the summary."""
    return (
        validate_table(read_sales(spark, data_dir))
        .write(new_scratch_path(spark, "validation"))
        .combined()
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the row count, year range, distinct labels and null count, even for an empty table."""
    return profiles.summarize_load(read_sales(spark, data_dir))


def series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest values of each area's total."""
    return series.get_earliest_sales(read_sales(spark, data_dir), TOTAL)


def area_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row count, year range, nulls, incomplete years and reporting lag per area."""
    return profiles.summarize_areas(read_sales(spark, data_dir))


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of areas, labels and series, per year and overall."""
    return profiles.approximate_profile(read_sales(spark, data_dir))


def missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed labels with no values in an area, which would cause an analysis to reject that area."""
    return labels.find_missing_labels(
        read_sales(spark, data_dir), read_table(spark, data_dir, "label_lists")
    )


def label_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a label has values under multiple codes."""
    return labels.find_code_conflicts(read_sales(spark, data_dir))


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ only in case or accents, along with their preferred spelling."""
    return labels.find_spelling_variants(read_sales(spark, data_dir))


def series_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each area's codes and labels that identify the same business across code, name or spelling changes."""
    return labels.resolve_lineages(read_sales(spark, data_dir))


def series_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive missing months within each series."""
    return gaps.find_gap_runs(read_sales(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample, stratified by area and year."""
    return sampling.stratified_sample(read_sales(spark, data_dir))

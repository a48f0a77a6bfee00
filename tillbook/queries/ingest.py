"""Ingestion queries over source workbooks, sheets, CSV files and text records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillbook.operators import records, sheets
from tillbook.plans.load import quarantine_invalid_records
from tillbook.plans.transform import extract
from tillbook.schema import AREA, CODE, LABEL, RELEASE, STAGING_COLUMNS
from tillbook.sources.dataset import read_table
from tillbook.sources.inbox import RELEASE_COLUMNS
from tillbook.sources.received_csv import validate_headers
from tillbook.storage import new_scratch_path


def transform_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's validation outcome, sheet and record counts, and year range."""
    files_df = read_table(spark, data_dir, "workbooks").withColumnRenamed(
        "workbook_id", RELEASE
    )
    stats_df = extract(
        files_df.withColumn("length", length("content")),
        files_df.select(*RELEASE_COLUMNS),
    ).workbooks
    return stats_df.withColumnRenamed(RELEASE, "workbook_id").drop(
        AREA, "received_at", "error"
    )


def sheet_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sheet for the required size, headers and markers, and locate its section boundaries."""
    return sheets.validate_sheet_structure(read_table(spark, data_dir, "sheet_rows"))


def month_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each month to its column in every year sheet, and report misspelt headers that leave a month unmapped."""
    return sheets.map_month_headers(read_table(spark, data_dir, "sheet_rows"))


def section_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business rows between each valid sheet's section markers, with cleaned code and label."""
    grid_df = read_table(spark, data_dir, "sheet_rows")
    lines_df = sheets.extract_section_lines(
        grid_df, sheets.detect_sheet_layouts(grid_df)
    )
    return lines_df.select(*sheets.SHEET, "row_idx", "year", CODE, LABEL)


def grid_to_long_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every valid sheet into twelve monthly records per business, each traceable to its source row."""
    return sheets.extract_monthly_records(
        read_table(spark, data_dir, "sheet_rows")
    ).drop("oversized")


def sheet_total_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose twelve monthly values do not sum to the annual total reported in the sheet."""
    return sheets.find_total_mismatches(read_table(spark, data_dir, "sheet_rows"))


def published_seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the publisher's seasonal factors from each sheet's two sections."""
    return sheets.derive_seasonal_factors(read_table(spark, data_dir, "sheet_rows"))


def csv_required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns missing from each CSV file's header."""
    return validate_headers(read_table(spark, data_dir, "csv_files"), keep=["file_id"])


def prepare_canonical_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text records that pass all validation rules, as typed staging rows."""
    valid_df = records.get_valid_rows(read_table(spark, data_dir, "long_records"))
    return valid_df.select("batch_id", "line_no", *STAGING_COLUMNS)


def load_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail load validation, and return each rule violation with its raw value."""
    quarantine_df = quarantine_invalid_records(
        read_table(spark, data_dir, "long_records"), new_scratch_path(spark, "faults")
    )
    return records.explode_rule_violations(quarantine_df).select(
        "batch_id", "line_no", "rule_name", AREA, "raw_value"
    )


def invalid_month_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the invalid month names in each batch."""
    invalid_df = records.get_invalid_records(
        read_table(spark, data_dir, "long_records")
    )
    return records.invalid_months(invalid_df, ["batch_id"])


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys within each batch, including keys that only match after cleaning."""
    return records.duplicate_keys(
        records.get_valid_rows(read_table(spark, data_dir, "long_records")),
        ["batch_id"],
    )


def unparsed_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the kinds of raw sales values that silently parse to null, and how often they occur."""
    return records.profile_unparsed_sales(read_table(spark, data_dir, "long_records"))

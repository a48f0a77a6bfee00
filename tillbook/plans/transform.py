"""Transform job: convert xlsx workbooks with one sheet per year to validated long-format CSV."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from tillbook.functions.months import month_name, month_start
from tillbook.operators import sheets
from tillbook.operators.joins import SMALL_SALT_BUCKETS, salted_join
from tillbook.operators.sheets import DEFAULT_FORMAT, SheetFormat
from tillbook.schema import CODE, DATE, LABEL, RELEASE, STAGING_COLUMNS
from tillbook.session import run_concurrently
from tillbook.sources.exports import write_reports
from tillbook.sources.inbox import RELEASE_COLUMNS, Inbox
from tillbook.sources.long_csv import write_releases
from tillbook.sources.workbooks import DecodedWorkbooks
from tillbook.storage import checkpoint_to_storage, stored

ACCEPTED = "ok"
# Workbook rejection reasons in priority order; the first match is reported.
REJECTION_REASONS = (
    "unreadable",
    "no_year_sheet",
    "unsound_sheet",
    "oversized",
    "duplicate_keys",
)


@dataclass(frozen=True)
class ExtractionResult:
    """Extracted records and validation results for a set of workbooks.

    ``records`` holds the staging rows of the accepted workbooks, each with its release. ``workbooks`` has
    every workbook's outcome and statistics, and ``sheets`` has every sheet's status, including 'skipped'.
    """

    records: DataFrame
    workbooks: DataFrame
    sheets: DataFrame


def transform_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    fmt: SheetFormat = DEFAULT_FORMAT,
) -> ExtractionResult:
    """Transform the workbooks in ``input_folder``, which must exist, overwriting any previous output.

    ``output_folder`` receives the CSV in ``records``, one subfolder per accepted workbook, and the ``workbooks``
    and ``sheets`` reports. A rejected workbook produces no records and does not affect the others.
    """
    return transform_inbox(Inbox(spark, input_folder, "xlsx"), output_folder, fmt)


def transform_inbox(
    inbox: Inbox, output_folder: str, fmt: SheetFormat = DEFAULT_FORMAT
) -> ExtractionResult:
    """Transform an inbox that may be filtered to a subset of releases. See ``transform_folder`` for the output."""
    result = extract(inbox.files(), inbox.releases(), fmt)
    _, reports = run_concurrently(
        inbox.spark,
        [
            partial(write_releases, result.records, records_folder(output_folder)),
            partial(
                write_reports,
                {"workbooks": result.workbooks, "sheets": result.sheets},
                output_folder,
            ),
        ],
    )
    return ExtractionResult(result.records, **reports)


def records_folder(output_folder: str) -> str:
    """Return the path where ``transform_folder`` writes the CSV."""
    return f"{output_folder}/records"


def extract(
    files_df: DataFrame, releases_df: DataFrame, fmt: SheetFormat = DEFAULT_FORMAT
) -> ExtractionResult:
    """Decode and validate ``files_df``. ``releases_df`` lists the expected releases, with or without content."""
    decoded = DecodedWorkbooks(files_df)
    layouts_df = checkpoint_to_storage(sheets.detect_sheet_layouts(decoded.grid, fmt))
    records_df = stored(
        sheets.unpivot(sheets.extract_section_lines(decoded.grid, layouts_df)),
        "records",
    )
    # Spark overestimates the size of checkpointed joins and would broadcast the highly compressed records instead.
    outcomes_df = stored(
        _compute_workbook_outcomes(
            releases_df, decoded.unreadable, layouts_df, records_df
        ),
        "outcomes",
    )
    accepted_df = outcomes_df.where(col("outcome") == ACCEPTED).select(*RELEASE_COLUMNS)
    release_records_df = records_df.withColumnRenamed("workbook", RELEASE)
    staging_df = (
        salted_join(
            release_records_df,
            accepted_df,
            [RELEASE],
            ["sheet", "row_idx"],
            fan_out=SMALL_SALT_BUCKETS,
        )
        .withColumns(
            {DATE: month_start("year", "month"), "month_name": month_name(col("month"))}
        )
        .select(RELEASE, "received_at", *STAGING_COLUMNS)
    )
    return ExtractionResult(
        staging_df,
        outcomes_df,
        layouts_df.select(col("workbook").alias(RELEASE), "sheet", "verdict"),
    )


def _compute_workbook_outcomes(
    releases_df: DataFrame,
    unreadable_df: DataFrame,
    layouts_df: DataFrame,
    records_df: DataFrame,
) -> DataFrame:
    """Return one row per workbook: its first rejection reason, or 'ok' with its counts and year range."""
    sheet_stats_df = layouts_df.groupBy("workbook").agg(
        count("year").alias("worksheets"),
        F.min("year").alias("earliest_year"),
        F.max("year").alias("latest_year"),
        bool_or(~col("verdict").isin("ok", "skipped")).alias("unsound"),
    )
    record_stats_df = (
        records_df.groupBy("workbook", "year", CODE, LABEL)
        .agg(
            count("*").alias("rows"),
            count("sales").alias("valued"),
            F.max("oversized").alias("oversized"),
        )
        .groupBy("workbook")
        .agg(
            F.sum("rows").alias("records"),
            F.sum(col("rows") - col("valued")).alias("null_sales"),
            F.sum(col("rows") - 12).alias("surplus_records"),
            F.max("oversized").alias("oversized"),
        )
    )
    rejection_conditions = (
        col("error").isNotNull() | col("worksheets").isNull(),
        col("worksheets") == 0,
        col("unsound"),
        col("oversized"),
        col("surplus_records") > 0,
    )
    outcome = coalesce(
        *map(when, rejection_conditions, REJECTION_REASONS), lit(ACCEPTED)
    )
    stat_cols = ("worksheets", "records", "null_sales", "earliest_year", "latest_year")
    keys_checked = col("outcome").isin(ACCEPTED, "duplicate_keys")
    return (
        releases_df.withColumn("workbook", col(RELEASE))
        .join(unreadable_df, "workbook", "left")
        .join(sheet_stats_df, "workbook", "left")
        .join(record_stats_df, "workbook", "left")
        .fillna(0, ["records", "null_sales", "surplus_records"])
        .withColumn("outcome", outcome)
        .select(
            *RELEASE_COLUMNS,
            "outcome",
            when(keys_checked, col("surplus_records")).alias("surplus_records"),
            *(
                when(col("outcome") == ACCEPTED, col(name)).alias(name)
                for name in stat_cols
            ),
            "error",
        )
    )

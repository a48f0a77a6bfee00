"""Extract monthly records from spreadsheet grids.

A grid has one row per sheet row: ``workbook``, ``sheet``, ``row_idx``, ``cells`` and ``is_numeric``.
A sheet named for a year has month headers in one row, business codes in column 0, labels in column 1,
and its unadjusted values between two markers. Each operator first aggregates every sheet to a single
layout row and then joins that back, so a large sheet is never shuffled to a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    get,
    inline,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    sequence,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
)

from tillbook.functions.amounts import amount, is_oversized
from tillbook.functions.evaluation import pushdown_barrier
from tillbook.functions.months import month_name, month_number
from tillbook.functions.ratios import ratio
from tillbook.functions.text import parse_cell_code, has_content, marker_form, trimmed
from tillbook.operators.joins import SMALL_SALT_BUCKETS, salted_join
from tillbook.schema import CODE, LABEL, TOTAL_TYPE

SHEET = ("workbook", "sheet")
CODE_COLUMN, LABEL_COLUMN = 0, 1

_ROWS_PER_BLOCK = 1 << 16

# Matches a trimmed month header such as "Oct. 2024(p)", capturing the month, year and note.
_MONTH_HEADER_PATTERN = r"(?U)\A([A-Za-z]{3})\.?\s*+([0-9]{4})(?:\s*+\(([^)]*+)\))?\z"


@dataclass(frozen=True)
class SheetFormat:
    """A publisher's expected sheet layout. Row indexes are zero-based."""

    header_row: int = 4
    start_marker: str = "NOT ADJUSTED"
    stop_marker: str = "ADJUSTED(2)"
    total_header: str = "TOTAL"
    min_rows: int = 7
    min_columns: int = 3


DEFAULT_FORMAT = SheetFormat()


def sheet_year(sheet_name: Column) -> Column:
    """Parse the year from a sheet name; null unless the trimmed name is four digits."""
    return regexp_extract(sheet_name, r"(?U)\A\s*+([0-9]{4})\s*+\z", 1).try_cast(
        "smallint"
    )


def filter_year_sheets(grid: DataFrame) -> DataFrame:
    """Return the rows of sheets whose name is a year."""
    return grid.where(sheet_year(col("sheet")).isNotNull())


def detect_sheet_layouts(
    grid: DataFrame, sheet_format: SheetFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return one row per sheet with its size, headers, markers and a ``verdict``, which is 'ok' if it is valid.

    ``header_months`` holds the month of each header cell and ``month_columns`` the column index of each month.
    """
    normalized_headers = transform("header", lambda cell: upper(trimmed(cell)))
    header_metadata = pushdown_barrier(
        coalesce(transform("header", _parse_header_month), array()).alias(
            "header_months"
        ),
        _last_index_of(
            normalized_headers, lit(sheet_format.total_header.upper())
        ).alias("total_column"),
    )
    validation_status = (
        when(col("year").isNull(), "skipped")
        .when(
            (col("row_count") < sheet_format.min_rows)
            | (col("column_count") < sheet_format.min_columns),
            "too_small",
        )
        .when(array_max("header_months").isNull(), "no_month_header")
        .when(col("start_row").isNull(), "no_start_marker")
        .when(col("stop_row").isNull(), "no_stop_marker")
        .otherwise("ok")
    )
    month_columns = transform(
        _months(), lambda month: _last_index_of(col("header_months"), month)
    )
    return (
        _summarize_sheets(grid, sheet_format)
        .select("*", header_metadata)
        .withColumns({"month_columns": month_columns, "verdict": validation_status})
    )


def validate_sheet_structure(
    grid: DataFrame, sheet_format: SheetFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return each sheet's size, validation status and section bounds, and whether its workbook is valid."""
    layouts = detect_sheet_layouts(grid, sheet_format)
    is_valid = col("verdict") == "ok"
    all_valid = bool_and(when(col("year").isNotNull(), is_valid))
    workbooks = layouts.groupBy("workbook").agg(
        coalesce(all_valid, lit(False)).alias("workbook_ok")
    )
    sheets = layouts.select(
        *SHEET,
        "year",
        "row_count",
        "column_count",
        "verdict",
        when(is_valid, col("start_row")).alias("start_row"),
        when(is_valid, col("stop_row")).alias("stop_row"),
    )
    return salted_join(sheets, workbooks, ["workbook"], spread_by=["sheet"])


def map_month_headers(
    grid: DataFrame, sheet_format: SheetFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return twelve rows per year sheet, with each month's column index and note, or a near-miss header.

    A malformed header such as ``June 2024`` silently drops the month; ``near_miss`` reports it.
    """
    month = col("month")
    header = trimmed(get("header", col("col_idx")))
    near_misses = F.filter(
        transform("header", trimmed),
        lambda cell: lower(cell).startswith(lower(month_name(month)))
        & cell.contains(trimmed(col("sheet"))),
    )
    return _explode_month_columns(
        detect_sheet_layouts(filter_year_sheets(grid), sheet_format)
    ).select(
        *SHEET,
        month,
        size(
            F.filter("header_months", lambda header_month: header_month == month)
        ).alias("header_count"),
        "col_idx",
        when(
            header.endswith(")"), regexp_extract(header, _MONTH_HEADER_PATTERN, 3)
        ).alias("note"),
        when(col("col_idx").isNull(), try_element_at(near_misses, lit(-1))).alias(
            "near_miss"
        ),
    )


def extract_business_lines(grid: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the labelled rows after the start marker of each valid sheet, with code, label and layout.

    ``in_section`` is true for unadjusted lines and false for those after the stop marker.
    """
    valid_layouts = layouts.where(col("verdict") == "ok")
    row_idx = col("row_idx")
    label = get("cells", LABEL_COLUMN)
    return (
        salted_join(
            grid.where(has_content(label)),
            valid_layouts,
            SHEET,
            spread_by=["row_idx"],
            fan_out=SMALL_SALT_BUCKETS,
        )
        .where((row_idx > col("start_row")) & (row_idx != col("stop_row")))
        .select(
            *SHEET,
            row_idx,
            "year",
            parse_cell_code(
                get("cells", CODE_COLUMN), get("is_numeric", CODE_COLUMN)
            ).alias(CODE),
            trimmed(label).alias(LABEL),
            (row_idx < col("stop_row")).alias("in_section"),
            "cells",
            "month_columns",
            "total_column",
        )
    )


def extract_section_lines(grid: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the lines strictly between the start and stop markers of each valid sheet."""
    return extract_business_lines(grid, layouts).where("in_section").drop("in_section")


def extract_monthly_records(
    grid: DataFrame, sheet_format: SheetFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return the unadjusted values of all valid sheets in long format, each traceable to its source row."""
    return unpivot(
        extract_section_lines(grid, detect_sheet_layouts(grid, sheet_format))
    )


def unpivot(lines: DataFrame) -> DataFrame:
    """Unpivot each line into exactly twelve records; a month with no column, cell or number has null sales.

    An amount too large to store also becomes null and is flagged as ``oversized``.
    """
    cell = get("cells", col("col_idx"))
    records = _explode_month_columns(lines).withColumn("sales", amount(cell))
    oversized = is_oversized(cell, col("sales")).alias("oversized")
    return records.select(
        *SHEET, "row_idx", "year", "month", CODE, LABEL, "sales", oversized
    )


def find_total_mismatches(
    grid: DataFrame, sheet_format: SheetFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return section lines that have all twelve amounts but whose sum differs from the sheet's total column."""
    zero = lit(0).cast(TOTAL_TYPE)
    month_sum = aggregate(
        _month_amounts(), zero, lambda acc, x: (acc + x).cast(TOTAL_TYPE)
    )
    return (
        extract_section_lines(grid, detect_sheet_layouts(grid, sheet_format))
        .select(
            *SHEET,
            "row_idx",
            CODE,
            LABEL,
            month_sum.alias("month_sum"),
            amount(get("cells", col("total_column"))).alias("stated_total"),
        )
        .where(col("stated_total") != col("month_sum"))
        .withColumn(
            "difference", (col("stated_total") - col("month_sum")).cast(TOTAL_TYPE)
        )
    )


def derive_seasonal_factors(
    grid: DataFrame, sheet_format: SheetFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Derive the publisher's seasonal factors by dividing each unadjusted value by the matching adjusted value.

    Duplicate lines resolve to the first occurrence. One aggregation collects both sides, avoiding a self-join.
    """
    line = struct("row_idx", "amounts")
    return (
        extract_business_lines(grid, detect_sheet_layouts(grid, sheet_format))
        .withColumn("amounts", _month_amounts())
        .groupBy(*SHEET, CODE, LABEL)
        .agg(
            F.min(when(col("in_section"), line))["amounts"].alias("sales"),
            F.min(when(~col("in_section"), line))["amounts"].alias("adjusted_sales"),
            _months().alias("month"),
        )
        .select(
            *SHEET, CODE, LABEL, inline(arrays_zip("month", "sales", "adjusted_sales"))
        )
        .dropna(subset=["sales", "adjusted_sales"])
        .withColumn("seasonal_factor", ratio("sales", "adjusted_sales"))
    )


def _summarize_sheets(grid: DataFrame, sheet_format: SheetFormat) -> DataFrame:
    """Find each sheet's year, size, header cells, start marker and the first stop marker after it, in one scan.

    A sheet may have any number of stop markers, so they are first collected per block of rows. Each
    block keeps only two candidates: its first stop marker, and the first after its own start marker.
    """
    row_idx = col("row_idx")
    marker = col("marker")
    aggregations = [
        F.max("row_count").alias("row_count"),
        F.max("column_count").alias("column_count"),
        F.max("header").alias("header"),
        F.min("start_row").alias("start_row"),
    ]
    first_stop_after_start = array_min(
        F.filter("stops", lambda stop_row: stop_row > col("start_row"))
    )
    return (
        grid.withColumn("marker", marker_form(get("cells", LABEL_COLUMN)))
        .select(
            *SHEET,
            floor(row_idx / _ROWS_PER_BLOCK).alias("block"),
            (row_idx + 1).alias("row_count"),
            size("cells").alias("column_count"),
            when(row_idx == sheet_format.header_row, col("cells")).alias("header"),
            when(marker == marker_form(lit(sheet_format.start_marker)), row_idx).alias(
                "start_row"
            ),
            when(marker == marker_form(lit(sheet_format.stop_marker)), row_idx).alias(
                "stop_row"
            ),
        )
        .groupBy(*SHEET, "block")
        .agg(*aggregations, collect_list("stop_row").alias("stops"))
        .withColumn("stops", array(array_min("stops"), first_stop_after_start))
        .groupBy(*SHEET)
        .agg(*aggregations, flatten(collect_list("stops")).alias("stops"))
        .withColumns(
            {"stop_row": first_stop_after_start, "year": sheet_year(col("sheet"))}
        )
        .drop("stops")
    )


def _months() -> Column:
    return sequence(lit(1), lit(12)).cast("array<tinyint>")


def _parse_header_month(cell: Column) -> Column:
    """Parse the month number from a header cell; null unless the header's year matches the sheet's."""
    text = trimmed(cell)
    matches_sheet_year = regexp_extract(text, _MONTH_HEADER_PATTERN, 2).try_cast(
        "smallint"
    ) == col("year")
    return when(matches_sheet_year, month_number(substring(text, 1, 3)))


def _last_index_of(values: Column, target: Column) -> Column:
    """Return the last zero-based index of ``target`` in an array, or null if it is absent."""
    return array_max(
        transform(values, lambda value, index: when(value == target, index))
    )


def _explode_month_columns(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``month``, with that month's ``col_idx``."""
    exploded = df.select(
        "*", posexplode_outer("month_columns").alias("month", "col_idx")
    )
    return exploded.withColumn("month", (col("month") + 1).cast("tinyint"))


def _month_amounts() -> Column:
    return transform("month_columns", lambda col_idx: amount(get("cells", col_idx)))

"""Builders for small synthetic test inputs."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import schema
from tillbook.functions.months import MONTH_NAMES

LOADED_AT = datetime(2025, 1, 1, tzinfo=UTC)
CSV_HEADER = "Year,Month,NAICS Code,Kind of Business,Sales\n"


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    spark_schema = StructType.fromDDL(ddl)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def to_money(value: float | str | None) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def month(offset: int, year: int = 2024) -> date:
    """Return the first day of the month ``offset`` months after January of ``year``."""
    return date(year + offset // 12, offset % 12 + 1, 1)


def series_rows(
    label: str,
    values: Iterable,
    area: int = 1,
    code: str | None = None,
    year: int = 2024,
) -> list[tuple]:
    """Build staging rows for consecutive months from January; None gives null sales and ``...`` skips the month."""
    points = (
        (month(offset, year), value)
        for offset, value in enumerate(values)
        if value is not ...
    )
    return [
        (
            area,
            d,
            d.year,
            d.month,
            MONTH_NAMES[d.month - 1],
            code,
            label,
            to_money(value),
        )
        for d, value in points
    ]


def staged(spark: SparkSession, *series: Sequence[tuple]) -> DataFrame:
    return create_df(
        spark, schema.STAGED_SALES, [row for rows in series for row in rows]
    )


def monthly_sales_df(spark: SparkSession, *series: Sequence[tuple]) -> DataFrame:
    rows = (row for rows in series for row in rows)
    return create_df(
        spark,
        schema.MONTHLY_SALES,
        [(row_id, *row, LOADED_AT) for row_id, row in enumerate(rows, 1)],
    )


def time_after_load(**timedelta_kwargs: float) -> datetime:
    return LOADED_AT + timedelta(**timedelta_kwargs)


def revision_row(
    revision_id: int,
    sales: float | None,
    published_at: datetime,
    *,
    label: str = "A",
    day: date = month(0),
    area: int = 1,
    code: str | None = None,
    status: str = "revised",
    received_at: datetime | None = None,
) -> tuple:
    return (
        revision_id,
        area,
        day,
        code,
        label,
        to_money(sales),
        status,
        published_at,
        received_at or published_at,
    )


def revisions_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(spark, schema.SALES_REVISIONS, rows)


def build_year_sheet(
    year: int, *rows: Sequence, adjusted: Sequence[Sequence] = ()
) -> list[Sequence]:
    """Build a valid sheet with twelve month columns and a total column; each row holds a code, label and values."""
    header = ["Code", "Business", *(f"{name}. {year}" for name in MONTH_NAMES), "TOTAL"]
    return [
        ["Title"],
        [],
        [],
        [],
        header,
        [None, "NOT ADJUSTED"],
        *rows,
        [None, "ADJUSTED(2)"],
        *adjusted,
    ]


def grid(
    spark: SparkSession,
    sheets: Mapping[str, Sequence[Sequence]],
    workbook: str = "book",
) -> DataFrame:
    rows = [
        (
            workbook,
            name,
            index,
            [None if c is None else str(c) for c in row],
            [isinstance(c, int | float) for c in row],
        )
        for name, sheet in sheets.items()
        for index, row in enumerate(sheet)
        if row
    ]
    return create_df(spark, schema.SHEET_ROWS, rows)


def build_xlsx(
    sheets: Mapping[str, Sequence[Sequence] | str], inline: bool = False
) -> bytes:
    """Build a minimal XLSX workbook. Each sheet is either a list of rows or raw row XML."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings = []

    def cell_xml(address: str, value: object) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def row_xml(number: int, values: Sequence) -> str:
        return f'<row r="{number}">{"".join(cell_xml(f"{chr(65 + i)}{number}", v) for i, v in enumerate(values))}</row>'

    def relationships_xml(targets: Iterable[tuple[str, str]]) -> str:
        items = (
            f'<Relationship Id="r{n}" Type="{rel_ns}/{k}" Target="{to}"/>'
            for n, (k, to) in enumerate(targets)
        )
        return (
            f'<Relationships xmlns="urn:relationships">{"".join(items)}</Relationships>'
        )

    # Worksheet files are deliberately numbered in reverse tab order.
    sheet_paths = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    tabs = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{index}"/>'
        for index, name in enumerate(sheets)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, sheet in zip(sheet_paths, sheets.values()):
            data = (
                sheet
                if isinstance(sheet, str)
                else "".join(row_xml(*item) for item in enumerate(sheet, 1))
            )
            archive.writestr(
                f"xl/{path}",
                f"<worksheet {main_ns}><sheetData>{data}</sheetData></worksheet>",
            )
        targets = [
            *(("worksheet", path) for path in sheet_paths),
            ("sharedStrings", "/xl/sharedStrings.xml"),
        ]
        archive.writestr(
            "_rels/.rels", relationships_xml([("officeDocument", "xl/workbook.xml")])
        )
        archive.writestr("xl/_rels/workbook.xml.rels", relationships_xml(targets))
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_ns} xmlns:r="{rel_ns}"><sheets>{tabs}</sheets></workbook>',
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {main_ns}>{''.join(shared_strings)}</sst>"
        )
    return buffer.getvalue()


def write_inbox_file(
    inbox: Path, area: int, release: int, content: bytes | str, day: int = 1
) -> str:
    """Write a workbook (bytes) or CSV file (str) to ``inbox``, named as received on ``day`` of January 2025."""
    inbox.mkdir(exist_ok=True)
    extension, data = (
        ("csv", content.encode()) if isinstance(content, str) else ("xlsx", content)
    )
    (
        inbox / f"area{area}_release{release}_202501{day:02d}T000000Z.{extension}"
    ).write_bytes(data)
    return str(inbox)

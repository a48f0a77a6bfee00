"""Tests for decoding and transforming synthetic workbooks, including deliberately corrupt ones."""

import csv
import os
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, spark_partition_id

from tests.builders import (
    time_after_load,
    create_df,
    write_inbox_file,
    build_xlsx,
    build_year_sheet,
)
from tests.compare import collect_rows
from tillbook.plans.transform import transform_folder
from tillbook.sources import inbox
from tillbook.sources.workbooks import DecodedWorkbooks, read_cells, plan_decode_tasks

VALID_SHEETS = {
    "Notes": [["Read me"]],
    "2024": build_year_sheet(2024, [631.0, 'Pots, "pans"', 1.5, "(S)"]),
    "2023": build_year_sheet(2023),
}


def cells(spark, tmp_path, *contents):
    for release, content in enumerate(contents):
        folder = write_inbox_file(tmp_path / "in", 1, release, content)
    return collect_rows(read_cells(spark, folder, str(tmp_path / "unreadable")))


def test_shared_and_inline_strings_decode_identically(spark, tmp_path):
    sheets = {" b ": [[], [None, " x<y ", 2.5, "N/A", "7"]], "a": [[" "]]}
    expected = [
        (" b ", 1, 1, " x<y ", None),
        (" b ", 1, 2, None, 2.5),
        (" b ", 1, 4, "7", None),
    ]
    expected += [("a", 0, 0, " ", None)]
    actual = cells(spark, tmp_path, build_xlsx(sheets), build_xlsx(sheets, inline=True))
    assert actual == [(workbook, *cell) for workbook in (0, 1) for cell in expected]


def test_handles_formulas_errors_formatting_and_missing_cell_references(
    spark, tmp_path
):
    sheet_xml = (
        '<row r="3"><c r="AB3"><f>1+1</f><v>2</v></c><c t="str"><f>A1</f><v>text</v></c>'
        '<c t="e"><v>#DIV/0!</v></c><c s="1"/><c t="b"><v>1</v></c></row>'
        '<row><c t="inlineStr"><is><r><t>a </t></r><r><rPr><b/></rPr><t>b_x000D_</t></r>'
        "<rPh><t>c</t></rPh></is></c></row>"
    )
    assert [
        cell[2:] for cell in cells(spark, tmp_path, build_xlsx({"s": sheet_xml}))
    ] == [
        (2, 27, None, 2.0),
        (2, 28, "text", None),
        (2, 31, "TRUE", None),
        (3, 0, "a b\r", None),
    ]


def test_unreadable_files_are_skipped_and_reported(spark, tmp_path):
    partly_corrupt = build_xlsx({"first": [["fine"]], "second": "<row><c>"})
    out_of_bounds = build_xlsx({"s": '<row r="1"><c r="ZZZZZZ1"><v>1</v></c></row>'})
    actual = cells(
        spark,
        tmp_path,
        build_xlsx({"s": [[1]]}),
        build_xlsx(VALID_SHEETS)[:-40],
        b"<html/>",
        b"",
        partly_corrupt,
        out_of_bounds,
    )
    assert actual == [(0, "s", 0, 0, None, 1.0)]
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "unreadable")), "workbook"
    ) == [(n,) for n in range(1, 6)]


def test_large_workbook_sheets_are_distributed_across_tasks(spark, tmp_path):
    year_sheets = {
        str(year): build_year_sheet(year, [1, "A", year]) for year in range(1990, 2025)
    }
    for release, sheets in enumerate(
        [
            year_sheets,
            VALID_SHEETS,
            {**year_sheets, "damaged": "<row><c>", "too": "<row>"},
        ]
    ):
        files = inbox.Inbox(
            spark, write_inbox_file(tmp_path, 1, release, build_xlsx(sheets)), "xlsx"
        ).files()
    unsplit = DecodedWorkbooks(files)
    split = DecodedWorkbooks(files, whole_file_bytes=len(build_xlsx(VALID_SHEETS)))
    assert collect_rows(split.cells) == collect_rows(unsplit.cells)
    assert collect_rows(split.unreadable, "workbook") == [(2,)]
    assert (
        split.grid.where("workbook = 0").select(spark_partition_id()).distinct().count()
        > 4
    )


def test_decode_tasks_per_workbook_are_capped_at_sheet_count(spark, tmp_path):
    for release, content in enumerate(
        [build_xlsx({"only": [[1]]}), build_xlsx(VALID_SHEETS), b"not a workbook"]
    ):
        files = inbox.Inbox(
            spark, write_inbox_file(tmp_path, 1, release, content), "xlsx"
        ).files()
    assert collect_rows(
        plan_decode_tasks(files, whole_file_bytes=0).groupBy("release_id").count()
    ) == [(0, 1), (1, 3), (2, 1)]


def test_workbooks_are_validated_independently(spark, tmp_path):
    duplicate_key_sheets = {
        "2024": build_year_sheet(2024, [None, "A"]),
        " 2024": build_year_sheet(2024, [None, "A "], [1, "A"]),
    }
    workbooks = [
        build_xlsx(VALID_SHEETS),
        b"not a workbook",
        build_xlsx({"Notes": [["x"]]}),
        build_xlsx({**VALID_SHEETS, "2022": []}),
        build_xlsx({"2024": build_year_sheet(2024, [1, "A", 1e17], [1, "A"])}),
        build_xlsx(duplicate_key_sheets),
        b"",
    ]
    for release, workbook in enumerate(workbooks):
        folder = write_inbox_file(tmp_path / "in", 9, release, workbook)
    result = transform_folder(spark, folder, str(tmp_path / "out"))
    assert collect_rows(result.workbooks.drop("area_id", "received_at", "error")) == [
        (0, "ok", 0, 2, 12, 11, 2023, 2024),
        (1, "unreadable", *[None] * 6),
        (2, "no_year_sheet", *[None] * 6),
        (3, "unsound_sheet", *[None] * 6),
        (4, "oversized", *[None] * 6),
        (5, "duplicate_keys", 12, *[None] * 5),
        (6, "unreadable", *[None] * 6),
    ]
    skipped_df = result.sheets.where("verdict = 'skipped'")
    assert collect_rows(skipped_df, "release_id", "sheet") == [
        (0, "Notes"),
        (2, "Notes"),
        (3, "Notes"),
    ]
    assert collect_rows(result.records, "release_id") == [(0,)] * 12


def test_csv_is_partitioned_by_release_and_overwritten_on_rerun(spark, tmp_path):
    output = tmp_path / "out"
    transform_folder(
        spark,
        write_inbox_file(tmp_path / "earlier", 1, 1, build_xlsx(VALID_SHEETS)),
        str(output),
    )
    transform_folder(
        spark,
        write_inbox_file(tmp_path / "later", 4, 2, build_xlsx(VALID_SHEETS), day=9),
        str(output),
    )
    [file] = output.glob("records/*/*.csv")
    assert file.parent.name == "release=area4_release2_20250109T000000.000000Z"
    header, *records = csv.reader(file.read_text().splitlines())
    assert header == ["Year", "Month", "NAICS Code", "Kind of Business", "Sales"]
    assert len(records) == 12
    assert ["2024", "Jan", "631", 'Pots, "pans"', "1.50"] in records
    assert ["2024", "Feb", "631", 'Pots, "pans"', "NULL"] in records


def test_missing_input_folder_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        transform_folder(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))


def test_untagged_file_is_treated_as_standalone_release(spark, tmp_path):
    file = tmp_path / "sales 2024 100%.xlsx"
    file.write_bytes(build_xlsx(VALID_SHEETS))
    os.utime(file, (time_after_load().timestamp(), time_after_load().timestamp()))
    result = transform_folder(spark, str(file), str(tmp_path / "out"))
    assert collect_rows(result.workbooks, "area_id", "received_at", "outcome") == [
        (0, time_after_load(), "ok")
    ]


def test_release_tag_round_trips_in_non_utc_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    release = (-3, 2**62, datetime(2024, 11, 3, 5, 30, 1, 250, UTC))
    release_df = create_df(
        spark, "release_id bigint, area_id bigint, received_at timestamp", [release]
    )
    assert collect_rows(
        release_df.select(*inbox.parse_release_columns(inbox.release_tag(), lit(None)))
    ) == [release]

"""Tests for loading and publishing synthetic releases, including fault injection."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    CSV_HEADER,
    time_after_load,
    create_df,
    series_rows,
    monthly_sales_df,
    write_inbox_file,
    staged,
    build_xlsx,
    build_year_sheet,
)
from tests.compare import collect_rows
from tillbook.plans.audits import AuditError
from tillbook.plans.load import Load, diagnose_csv_folder, load_batches, load_csv_folder
from tillbook.plans.pipeline import run_pipeline
from tillbook.plans.validate import validate_table
from tillbook.schema import LONG_RECORDS
from tillbook.sources import received_csv


def build_batches(spark, *specs):
    """Build a DataFrame with two records per (area_id, batch_id, month_text) spec."""
    records = [
        (batch_id, i, area_id, "2024", month_text, None, f"L{i}", str(batch_id))
        for area_id, batch_id, month_text in specs
        for i in range(2)
    ]
    return create_df(spark, LONG_RECORDS, records)


def get_release_statuses(loader):
    return dict(collect_rows(loader.ledger.read(), "release_id", "status"))


def assert_ids_are_unique_and_positive(df):
    ids = [sales_id for (sales_id,) in collect_rows(df, "sales_id")]
    assert len(set(ids)) == len(ids) and min(ids) > 0


def test_publishes_latest_valid_release_per_area(spark, warehouse, tmp_path):
    def write_release(area_id, release_id, day, *records):
        return write_inbox_file(
            tmp_path / "in", area_id, release_id, CSV_HEADER + "\n".join(records), day
        )

    write_release(1, 10, 1, "2024,Jan,1,old,1")
    write_release(1, 9, 2, "2024,Jan,1,tied,1")
    write_release(1, 11, 2, "2024,Jan,1,newest good,1", "2024,Feb,,newest good,(S)")
    write_release(1, 12, 3, "2024,Jan,1,fine,1", "2024,Sept,1,faulty,1")
    write_release(2, 20, 1, "2024,Jan,1,emptied,1")
    write_release(2, 21, 2)
    folder = write_release(3, 30, 1, "2024,Jan,1,Clash,1", "2024,Jan,1,CLASH,1")
    loader = load_csv_folder(spark, folder, warehouse)
    assert collect_rows(loader.target.read(), "release_id", "month", "sales") == [
        (11, 1, 1),
        (11, 2, None),
    ]
    assert collect_rows(
        loader.ledger.read().where("status <> 'superseded'"),
        "release_id",
        "status",
        "reason",
    ) == [
        (11, "published", None),
        (12, "rejected", "bad_month"),
        (21, "published", None),
        (30, "rejected", "repeated_key"),
    ]
    assert collect_rows(loader.held_back(), "area_id", "reason") == [
        (1, "bad_month"),
        (3, "repeated_key"),
    ]

    write_release(1, 13, 4)
    write_release(2, 22, 1, "2024,Jan,1,came late but is older,1")
    write_release(3, 31, 1, "2024,Jan,1,corrected,1")
    loader = load_csv_folder(spark, folder, warehouse)
    assert collect_rows(loader.target.read(), "kind_of_business") == [("corrected",)]
    assert [
        release_id
        for release_id, status in get_release_statuses(loader).items()
        if status == "published"
    ] == [13, 21, 31]
    assert loader.held_back().isEmpty()


def test_interrupted_load_resumes_from_storage_and_rerun_is_noop(spark, warehouse):
    records_df = build_batches(spark, (1, 1, "Jan"), (1, 2, "Jan"), (1, 3, "nope"))
    load_batches(records_df, Load(warehouse), stage_only=True)
    assert Load(warehouse).target.is_empty()
    assert get_release_statuses(Load(warehouse)) == {
        1: "superseded",
        2: "staged",
        3: "rejected",
    }

    loader = Load(warehouse)
    loader.publish()
    assert collect_rows(loader.target.read(), "release_id", "sales") == [(2, 2), (2, 2)]
    versions = [
        table.version() for table in (loader.staging, loader.target, loader.ledger)
    ]
    load_batches(records_df, loader)
    assert [
        table.version() for table in (loader.staging, loader.target, loader.ledger)
    ] == versions


def test_interrupt_between_target_and_ledger_commits_creates_no_duplicates(
    spark, warehouse, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    loader = Load(warehouse)
    load_batches(build_batches(spark, (1, 1, "Jan")), loader, stage_only=True)
    monkeypatch.setattr(loader.ledger, "replace", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        loader.publish()
    resumed_loader = Load(warehouse)
    load_batches(build_batches(spark, (2, 2, "Jan")), resumed_loader)
    assert (
        collect_rows(resumed_loader.release_report(), "status", "target_rows")
        == [("published", 2)] * 2
    )
    assert_ids_are_unique_and_positive(resumed_loader.target.read())


def test_missing_staging_rows_fail_audit_and_leave_target_unchanged(spark, warehouse):
    loader = Load(warehouse)
    load_batches(build_batches(spark, (1, 1, "Jan")), loader)
    rows_before = collect_rows(loader.target.read())
    load_batches(build_batches(spark, (1, 2, "Jan")), loader, stage_only=True)
    loader.staging.replace(loader.staging.read().limit(1))
    with pytest.raises(AuditError, match="the target"):
        loader.publish()
    assert collect_rows(loader.target.read()) == rows_before


def test_rerun_parses_only_new_files(spark, warehouse, tmp_path, monkeypatch):
    def scan_inbox_spy(inbox):
        parsed_release_ids.append(
            collect_rows(original_scan_inbox(inbox).select("release_id").distinct())
        )
        return original_scan_inbox(inbox)

    parsed_release_ids = []
    original_scan_inbox = received_csv.scan_inbox
    monkeypatch.setattr(received_csv, "scan_inbox", scan_inbox_spy)
    for release_id in (1, 1, 2):
        loader = load_csv_folder(
            spark,
            write_inbox_file(
                tmp_path / "in", release_id, release_id, CSV_HEADER + "2024,Jan,1,A,1"
            ),
            warehouse,
        )
    assert parsed_release_ids == [[(1,)], [(2,)]]
    assert collect_rows(loader.target.read(), "sales_id", "release_id") == [
        (1, 1),
        (2, 2),
    ]


def test_rejections_include_diagnostics(spark, warehouse, tmp_path):
    long_text = "x" * 256
    cases = {
        CSV_HEADER: ("ok", 0, None),
        'Year,"Month': ("malformed", None, None),
        "": ("missing_columns", 5, "Kind of Business|Month|NAICS Code|Sales|Year"),
        "Year,Month,Sales": ("missing_columns", 2, "Kind of Business|NAICS Code"),
        CSV_HEADER + "24,Sept,1,A\n,Jan,1,A": ("bad_year", 2, None),
        CSV_HEADER
        + "2024,SEPT ,1,A\n2024,sept,1,\n2024, ,1,A\n2024,mid-may,1,A": (
            "bad_month",
            4,
            "|Mid-May|Sept",
        ),
        CSV_HEADER + "2024,NA,1, ": ("blank_label", 1, None),
        CSV_HEADER + "2024,NA,1,A": ("missing_month", 1, None),
        CSV_HEADER + f"2024,Jan,,{long_text}\n" * 3: ("duplicates", 2, None),
        CSV_HEADER
        + f"2024,Jan,{long_text},{long_text},1e17\n2024,Jan,1,A\n2024,Jan,1,a": (
            "too_large",
            1,
            None,
        ),
        CSV_HEADER + "2024,Jan,1,A\n2024,Jan,1,a\n2024,Jan,1,á": ("clash", 2, None),
    }
    for release_id, content in enumerate(cases):
        folder = write_inbox_file(tmp_path / "in", 1, release_id, content)
    expected = [
        (release_id, 1, *diagnostics)
        for release_id, diagnostics in enumerate(cases.values())
    ]
    assert (
        collect_rows(diagnose_csv_folder(spark, folder, str(tmp_path / "out")))
        == expected
    )
    rejected_df = (
        load_csv_folder(spark, folder, warehouse)
        .ledger.read()
        .where("status = 'rejected'")
    )
    assert (
        collect_rows(
            rejected_df,
            "release_id",
            "area_id",
            "fault",
            "offenders",
            "offending_values",
        )
        == expected[1:]
    )


def test_pipeline_reports_which_stage_rejected_workbook(spark, warehouse, tmp_path):
    valid_sheets = {
        "2023": build_year_sheet(2023, [1, "A\r\nb", 1, 2]),
        "2024": build_year_sheet(2024, [1, "A", 4], [None, "B", 8]),
    }
    write_inbox_file(tmp_path / "in", 1, 1, build_xlsx(valid_sheets))
    write_inbox_file(
        tmp_path / "in",
        1,
        2,
        build_xlsx({"2024": build_year_sheet(2024, [1, "x" * 256])}),
        day=2,
    )
    write_inbox_file(tmp_path / "in", 1, 3, b"damaged", day=3)
    write_inbox_file(tmp_path / "in", 2, 4, build_xlsx(valid_sheets))
    folder = write_inbox_file(
        tmp_path / "in", 2, 5, build_xlsx({"2024": build_year_sheet(2024)})
    )
    for _ in range(2):
        validation = run_pipeline(spark, folder, str(tmp_path / "out"), Load(warehouse))
        assert collect_rows(validation.summary) == [(1, 36, 2023, 2024, 3, 32, 1, 15)]
        coverage = collect_rows(
            validation.coverage, "year", "month", "rows_total", "rows_with_sales"
        )
        assert coverage == [
            (2024, 1, 2, 2),
            *((2024, month, 2, 0) for month in range(2, 13)),
        ]
        rejections = collect_rows(
            spark.read.parquet(str(tmp_path / "out" / "rejections"))
        )
        assert rejections == [
            (1, 2, "load", "long_label"),
            (1, 3, "transform", "unreadable"),
        ]


def test_untagged_file_is_reloaded_when_overwritten(spark, warehouse, tmp_path):
    csv_path = tmp_path / "sales.csv"
    for day in (1, 2):
        csv_path.write_text(f"{CSV_HEADER}2024,Jan,1,A,{day}")
        os.utime(csv_path, (time_after_load(days=day).timestamp(),) * 2)
        loader = load_csv_folder(spark, str(csv_path), warehouse)
        assert collect_rows(loader.target.read(), "sales") == [(day,)]
    assert collect_rows(loader.ledger.read(), "received_at", "status") == [
        (time_after_load(days=1), "superseded"),
        (time_after_load(days=2), "published"),
    ]


def test_pipeline_publishes_nothing_without_valid_input(spark, warehouse, tmp_path):
    folder = write_inbox_file(tmp_path / "in", 1, 1, b"damaged")
    assert (
        run_pipeline(spark, folder, str(tmp_path / "out"), Load(warehouse))
        .combined()
        .isEmpty()
    )


def test_coverage_reports_all_null_latest_year_in_month_order(spark):
    validation = validate_table(
        monthly_sales_df(
            spark, series_rows("A", [0] * 12 + [None] * 3), series_rows("a", [None])
        )
    )
    assert collect_rows(validation.summary) == [(16, 2024, 2025, 2, 4)]
    assert [tuple(row) for row in validation.coverage.collect()] == [
        (2025, month, month_name, 1, 0, 1)
        for month, month_name in enumerate(["Jan", "Feb", "Mar"], 1)
    ]


def test_empty_table_has_summary_but_no_coverage(spark):
    validation = validate_table(monthly_sales_df(spark))
    assert collect_rows(validation.summary) == [(0, None, None, 0, None)]
    assert validation.combined().isEmpty()

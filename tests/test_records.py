"""Tests for record validation rules and table constraints, using synthetic valid and invalid rows."""

from tests.builders import create_df, month, staged
from tests.compare import collect_rows
from tillbook.operators import records
from tillbook.plans.load import quarantine_invalid_records
from tillbook.schema import LONG_RECORDS


def build_batches(spark, *batches):
    """Build a DataFrame with one batch per list of raw (year, month, code, label, sales) tuples."""
    rows = [
        (batch_id, line_no, 1, *fields)
        for batch_id, batch in enumerate(batches)
        for line_no, fields in enumerate(batch)
    ]
    return create_df(spark, LONG_RECORDS, rows)


def test_valid_rows_are_cast_and_codes_are_preserved(spark):
    raw_rows = [
        (" 2024.0", " fEB", " 0631 ", "\tA  b\xa0", "1e3"),
        ("2024", "Jan", "NA", "x" * 255 + " ", "(S)"),
    ]
    valid_df = records.get_valid_rows(build_batches(spark, raw_rows))
    assert collect_rows(
        valid_df, "sales_date", "month_name", "naics_code", "kind_of_business", "sales"
    ) == [
        (month(0), "Jan", None, "x" * 255, None),
        (month(1), "Feb", " 0631 ", "A  b", 1000),
    ]


def test_quarantine_reports_each_rule_violation_with_raw_value(spark, tmp_path):
    raw_rows = [
        ("2021.5", "Sept", "c" * 31, " ", "1e16"),
        (None, "NA", None, "x" * 256, "abc"),
        ("2024", " ", "🛒" * 30, "A", None),
        ("2024", "Jan", None, "fine", "1"),
    ]
    violations_df = records.explode_rule_violations(
        quarantine_invalid_records(build_batches(spark, raw_rows), str(tmp_path))
    )
    assert collect_rows(violations_df, "line_no", "rule_name", "raw_value") == [
        (0, "bad_month", "Sept"),
        (0, "bad_year", "2021.5"),
        (0, "blank_label", " "),
        (0, "long_code", "c" * 31),
        (0, "oversized_sales", "1e16"),
        (1, "bad_year", None),
        (1, "long_label", "x" * 256),
        (1, "missing_month", "NA"),
        (2, "bad_month", " "),
    ]
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "invalid_months")), "month_text"
    ) == [(" ",), ("Sept",)]


def test_detects_duplicates_after_cleaning_and_with_null_codes(spark):
    duplicate_rows = [
        ("2024", "Jan", None, "A", "1"),
        ("2024.0", "jan", "NULL", " A", "1.00"),
        ("2024", "Jan", "", "A", "1"),
    ]
    conflicting_rows = [
        ("2024", "Jan", "1", "A", "1"),
        ("2024", "Jan", "1", "a", "1"),
        ("2024", "Jan", "1", "A", "(S)"),
    ]
    duplicates_df = records.duplicate_keys(
        records.get_valid_rows(build_batches(spark, duplicate_rows, conflicting_rows)),
        ["batch_id"],
    )
    assert collect_rows(
        duplicates_df,
        "batch_id",
        "surplus_rows",
        "first_line",
        "last_line",
        "conflicting",
    ) == [
        (0, 2, 0, 2, False),
        (1, 1, 0, 2, True),
    ]


def test_label_variants_collide_only_when_code_is_not_null(spark):
    def build_row_pair(code, other_code, other_label):
        return [
            ("2024", "Jan", code, "Caf\xe9", "1"),
            ("2024", "Jan", other_code, other_label, "1"),
        ]

    raw_df = build_batches(
        spark,
        build_row_pair(None, None, "CAFE"),
        build_row_pair("1a", "1A ", "CAFE"),
        build_row_pair(None, None, "Caf\xe9"),
    )
    validation_df = records.validate_releases(
        records.parse_records(raw_df), ["batch_id"]
    )
    assert collect_rows(validation_df) == [
        (0, 2, None, None, None, None),
        (1, 2, "repeated_key", "clash", 1, None),
        (2, 2, "repeated_key", "duplicates", 1, None),
    ]

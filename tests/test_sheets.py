"""Tests for sheet operators using synthetic cell grids."""

from tests.builders import create_df, grid, to_money, build_year_sheet
from tests.compare import assert_rows_equal, collect_rows
from tillbook.operators import sheets
from tillbook.operators.sheets import SheetFormat
from tillbook.schema import SHEET_ROWS

PARTIAL_YEAR = [
    ["Title"],
    [],
    [],
    [],
    ["Code", "Business", "Jan. 2026", "Apr. 2026(p)", "CY CUM", "Jan. 2025"],
    [None, "NOT ADJUSTED"],
    [None, "All, total", 100, 110, 210, 90],
    [441.0, "Motor", 40, "(S)", 40, 35],
    [999, None, 1, 1, 2, 1],
    ["44-45", " Retail\xa0", 60, 70.5, 130.5, 55],
    [None, "ADJUSTED (2)"],
    [441, "Motor", 41, 42, 83, 36],
]


def partial_year_with_rows(overrides):
    return [overrides.get(index, row) for index, row in enumerate(PARTIAL_YEAR)]


def test_each_data_row_yields_twelve_records_in_partial_year(spark):
    records = sheets.extract_monthly_records(
        grid(spark, {"2026": PARTIAL_YEAR, "Notes": PARTIAL_YEAR})
    )
    assert records.count() == 36
    assert collect_rows(
        records.dropna(subset="sales"),
        "naics_code",
        "kind_of_business",
        "month",
        "sales",
    ) == [
        (None, "All, total", 1, 100),
        (None, "All, total", 4, 110),
        ("44-45", "Retail", 1, 60),
        ("44-45", "Retail", 4, to_money(70.5)),
        ("441", "Motor", 1, 40),
    ]


def test_validation_reports_first_structural_error(spark):
    workbook = {
        "2026": PARTIAL_YEAR,
        "2026 ": PARTIAL_YEAR[:6],
        "2025 notes": PARTIAL_YEAR,
        "2024": PARTIAL_YEAR,
        " 2026": partial_year_with_rows({5: [None, "NOT ADJUSTED figures"]}),
        "\t2026": partial_year_with_rows({3: [None, "ADJUSTED(2)"], 10: []}),
    }
    assert_rows_equal(
        collect_rows(
            sheets.validate_sheet_structure(grid(spark, workbook)),
            "sheet",
            "verdict",
            "start_row",
            "stop_row",
            "workbook_ok",
        ),
        [
            ("2026", "ok", 5, 10, False),
            ("2026 ", "too_small", None, None, False),
            ("2025 notes", "skipped", None, None, False),
            ("2024", "no_month_header", None, None, False),
            (" 2026", "no_start_marker", None, None, False),
            ("\t2026", "no_stop_marker", None, None, False),
        ],
    )


def test_workbook_requires_year_sheet(spark):
    workbooks = grid(spark, {"Notes": PARTIAL_YEAR}, "a").union(
        grid(spark, {"Notes": [["x"]], "2026": PARTIAL_YEAR}, "b")
    )
    assert collect_rows(
        sheets.validate_sheet_structure(workbooks), "workbook", "workbook_ok"
    ) == [("a", False), ("b", True), ("b", True)]


def test_stop_marker_before_start_marker_is_ignored(spark):
    result = sheets.validate_sheet_structure(
        grid(spark, {"2026": partial_year_with_rows({2: [None, "adjusted(2)"]})})
    )
    assert collect_rows(result, "verdict", "start_row", "stop_row") == [("ok", 5, 10)]


def test_markers_are_found_across_row_blocks_in_large_sheet(spark):
    def build_sheet_rows(workbook, start_rows, stop_rows):
        cells = {4: [None, None, "Jan 2026"]}
        cells |= dict.fromkeys(start_rows, [None, "NOT ADJUSTED"]) | dict.fromkeys(
            stop_rows, [None, "ADJUSTED(2)"]
        )
        return [
            (workbook, "2026", index, row, [False] * len(row))
            for index, row in cells.items()
        ]

    same_block = build_sheet_rows(
        "same", [70_000, 140_001], [9, 69_999, 70_005, 70_006, 140_000]
    )
    later_block = build_sheet_rows(
        "later", [70_000, 140_001], [9, 69_999, 140_000, 140_002]
    )
    result = sheets.validate_sheet_structure(
        create_df(spark, SHEET_ROWS, same_block + later_block)
    )
    assert collect_rows(result, "workbook", "start_row", "stop_row") == [
        ("later", 70_000, 140_000),
        ("same", 70_000, 70_005),
    ]


def test_header_mapping_uses_rightmost_match_and_reports_near_misses(spark):
    header = [
        "Jan. 2026(p)",
        " JAN2026 ",
        "feb\xa02026 ( r )",
        "Mar 2026()",
        "June 2026",
        "Jul 2025",
        "January 2026",
    ]
    result = sheets.map_month_headers(
        grid(
            spark,
            {"2026": partial_year_with_rows({4: header}), "2020": [["no header row"]]},
        )
    )
    assert result.count() == 24
    detected_headers = result.where("header_count > 0 or near_miss is not null")
    assert collect_rows(
        detected_headers, "month", "header_count", "col_idx", "note", "near_miss"
    ) == [
        (1, 2, 1, None, None),
        (2, 1, 2, " r ", None),
        (3, 1, 3, "", None),
        (6, 0, None, None, "June 2026"),
    ]


def test_extraction_supports_custom_sheet_format(spark):
    sheet_format = SheetFormat(
        header_row=0, start_marker="Raw", stop_marker="Smoothed", min_rows=3
    )
    sheet = [[None, None, "Feb 2020"], [None, "raw"], [1, "A", 5], [None, "smoothed"]]
    records = sheets.extract_monthly_records(grid(spark, {"2020": sheet}), sheet_format)
    assert collect_rows(records.dropna(subset="sales"), "month", "sales") == [(2, 5)]


def test_totals_are_checked_only_when_all_months_and_total_are_present(spark):
    sheet = build_year_sheet(
        2024,
        [1, "agrees", *[1] * 12, 12],
        [2, "off by a cent", *[1] * 12, 12.01],
        [3, "rounded first", *["1.005"] * 12, 12.06],
        [4, "suppressed", "(S)", *[1] * 11, 99],
        [5, "oversized", 1e17, *[1] * 11, 99],
    )
    mismatches = sheets.find_total_mismatches(grid(spark, {"2024": sheet}))
    assert collect_rows(mismatches, "naics_code", "difference") == [
        ("2", to_money(0.01)),
        ("3", to_money(-0.06)),
    ]


def test_seasonal_factors_use_first_of_duplicate_rows(spark):
    unadjusted = [[None, "A", 30, 30, 30], [None, "A", 1], [7, "B", 5]]
    adjusted = [[None, "A", 20, 0, "(S)"], [None, "A", 2], [8, "B", 5]]
    factors = sheets.derive_seasonal_factors(
        grid(spark, {"2024": build_year_sheet(2024, *unadjusted, adjusted=adjusted)})
    )
    assert collect_rows(factors, "kind_of_business", "month", "seasonal_factor") == [
        ("A", 1, 1.5),
        ("A", 2, None),
    ]

"""Tests of the built-in queries against hand-computed results, covering ties, gaps and division by zero."""

import math
from datetime import date

import pytest

from tests.builders import (
    time_after_load,
    create_df,
    series_rows,
    month,
    monthly_sales_df,
)
from tests.compare import assert_rows_equal, collect_rows
from tillbook.queries import modelling, quality, reports, trends
from tillbook.queries.selections import HAT_LABELS, PASTIME_LABELS, TOTAL
from tillbook.schema import CATEGORIES, LABEL_LISTS

CATEGORY_TREE = [
    (1, None, None, TOTAL),
    (2, 1, "631", "Motors"),
    (3, 1, "652", "Dining"),
    (4, 2, "6311", "Cars"),
]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that writes the given sales series and extra tables to Parquet and runs a query on them."""

    def run_query(query, *series, **tables):
        for name, df in {
            "monthly_sales": monthly_sales_df(spark, *series),
            **tables,
        }.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return query(spark, str(tmp_path))

    return run_query


def test_compound_growth_uses_complete_years_only(answer):
    growing = series_rows("A", [1] * 12 + [None] + [7] * 11 + [4] * 12 + [99])
    result_df = answer(
        trends.compound_annual_growth,
        growing,
        series_rows("from zero", [0] * 12 + [1] * 12),
        series_rows("new", [1] * 23),
    )
    assert_rows_equal(
        collect_rows(result_df),
        [
            (1, "A", 2, 2024, 2026, 12, 48, 100),
            (1, "from zero", 2, 2024, 2025, 0, 12, None),
        ],
    )


def test_top_spending_excludes_totals_and_breaks_ties_by_label(spark, answer):
    series = [
        series_rows(TOTAL, [999]),
        series_rows("Motors", [500]),
        series_rows("Cars", [20, 30]),
        *(series_rows(name, [10]) for name in "aEDCB"),
    ]
    series += [
        series_rows("A", [5], area=2),
        series_rows("B", [-5], area=2),
        series_rows("C", [None], area=2),
    ]
    result_df = answer(
        trends.top_spending_categories,
        *series,
        categories=create_df(spark, CATEGORIES, CATEGORY_TREE),
    )
    tied_rows = [(1, 2024, rank, label, 10, 10) for rank, label in enumerate("BCDE", 2)]
    zero_sum_rows = [(2, 2024, 1, "A", 5, None), (2, 2024, 2, "B", -5, None)]
    assert_rows_equal(
        collect_rows(result_df),
        [(1, 2024, 1, "Cars", 50, 50), *tied_rows, *zero_sum_rows],
    )


def test_growth_contribution_requires_total_and_both_prior_year_values(answer):
    total = series_rows(TOTAL, [200, 0, 50, None, *[...] * 8, 250, 10, 100])
    result_df = answer(
        trends.growth_contribution,
        total,
        series_rows("A", [20, 1, None, 4, *[...] * 8, 50, 2, 30]),
    )
    assert_rows_equal(
        collect_rows(result_df.drop("area_id", "kind_of_business")),
        [
            (month(0), 20, 200, 10, None, None),
            (month(1), 1, 0, None, None, None),
            (month(12), 50, 250, 20, 25, 15),
            (month(13), 2, 10, 20, None, None),
            (month(14), 30, 100, 30, 100, None),
        ],
    )


def test_turning_point_is_strict_extremum_among_twelve_neighbours(answer):
    values = [0] * 12 + [6] * 12 + [1] * 12 + [2] * 12
    plateau = [0] * 12 + [6] * 13 + [0] * 12
    with_gap = [*values[:29], None]
    result_df = answer(
        trends.trend_turning_points,
        series_rows("A", values),
        series_rows("tie", plateau),
        series_rows("gap", with_gap),
    )
    assert_rows_equal(
        collect_rows(result_df),
        [(1, "A", month(23), "peak", 6, None), (1, "A", month(35), "trough", 1, 12)],
    )


def test_unusual_months_use_modified_z_score(answer):
    # The log2 year-over-year changes are eight of -1, seven of 0, eight of 1 and one of 6: median 0, MAD 1.
    values = [8] * 12 + [4, 16, 8] * 4 + [8] * 11 + [512]
    zero_mad = [8] * 35 + [512]
    too_short = [None, *values[1:]]
    result_df = answer(
        trends.unusual_months,
        series_rows("A", values),
        series_rows("no spread", zero_mad),
        series_rows("23 changes", too_short),
    )
    assert_rows_equal(
        collect_rows(result_df), [(1, "A", month(35), 512, 8, 0.6745 * 6)]
    )


def test_decomposition_recovers_constant_seasonal_factors(answer):
    pattern = [5, 15] * 6
    result_df = answer(
        modelling.seasonal_decomposition,
        series_rows("A", pattern * 2),
        series_rows("zeros", [0] * 13),
        series_rows("one", [3]),
    )
    expected = [
        *(
            ("A", month(n), pattern[n % 12], 10, pattern[n % 12] / 10, 10, 1)
            for n in range(6, 18)
        ),
        *(
            ("A", month(n), pattern[n % 12], None, pattern[n % 12] / 10, 10, None)
            for n in (*range(6), *range(18, 24))
        ),
        *(
            ("zeros", month(n), 0, 0 if n == 6 else None, None, None, None)
            for n in range(13)
        ),
        ("one", month(0), 3, None, None, None, None),
    ]
    assert_rows_equal(collect_rows(result_df.drop("area_id")), expected)


def test_regression_fits_annual_doubling_across_excluded_year(answer):
    # Sales are constant within each year, so each month's intercept is 1/12 below the previous one on a log2 scale.
    doubling = [5] * 12 + [0] * 12 + [20] * 12
    no_second_january = [5] * 12 + [-5] + [5] * 11
    result_df = answer(
        modelling.trend_season_regression,
        series_rows("A", doubling),
        series_rows("B", no_second_january),
    )
    assert_rows_equal(
        collect_rows(result_df), [(1, "A", 24, 2, math.pow(2, 11 / 12), 1)], places=6
    )


def test_calendar_rollup_aggregates_same_rows_at_every_grain(answer):
    result_df = answer(
        trends.calendar_rollup,
        series_rows("A", [1, 2, ..., None]),
        series_rows("A", [4], area=2),
    )
    assert collect_rows(result_df.drop("kind_of_business")) == [
        ("all", None, 4, 1, 2, 7),
        ("month", month(0), 2, 0, 2, 5),
        ("month", month(1), 1, 0, 1, 2),
        ("month", month(3), 1, 1, 0, None),
        ("quarter", month(0), 3, 0, 2, 7),
        ("quarter", month(3), 1, 1, 0, None),
        ("year", month(0), 4, 1, 2, 7),
    ]


def test_area_summary_counts_incomplete_years_and_null_months(answer):
    series = [
        series_rows("A", [1] * 12 + [None]),
        series_rows("A", [2], code="1"),
        series_rows("B", [0, None], 2),
        series_rows("C", [None], 3),
    ]
    assert collect_rows(answer(quality.area_load_summary, *series)) == [
        (1, 14, 1, 2024, 2025, 1, 2, 1, month(11), 0),
        (2, 2, 1, 2024, 2024, 1, 1, 1, month(0), 11),
        (3, 1, 1, 2024, 2024, 1, 1, 1, None, None),
    ]


def test_code_conflicts_require_multiple_non_null_values(answer):
    series = [
        series_rows("A", [1, None, None]),
        series_rows("A", [2, 5, 7], code="9"),
        series_rows("A", [4, -5], code="10"),
        series_rows("a", [1]),
    ]
    assert collect_rows(answer(quality.label_code_conflicts, *series)) == [
        (1, "A", month(0), 3, True, "10", "9", 7),
        (1, "A", month(1), 2, False, "10", "9", 0),
    ]


def test_sector_panel_matches_by_label_and_excludes_subcategories(spark, answer):
    series = [
        series_rows("Motors", [1, 0]),
        series_rows("Motors", [2], code="652"),
        series_rows("Cars", [9] * 3),
        series_rows("Dining", [None, 5]),
    ]
    assert collect_rows(
        answer(
            reports.sector_wide_panel,
            *series,
            categories=create_df(spark, CATEGORIES, CATEGORY_TREE),
        )
    ) == [
        (1, "month", month(0), 3, *[None] * 8, None),
        (1, "month", month(1), 0, *[None] * 8, 5),
        (1, "year", date(2024, 1, 1), 3, *[None] * 8, 5),
    ]


def test_list_shares_handle_null_values_and_zero_totals(spark, answer):
    lists = create_df(
        spark,
        LABEL_LISTS,
        [("x", "A"), ("x", "A"), ("x", "B"), ("x", None), ("y", "a")],
    )
    result_df = answer(
        reports.list_contribution_shares,
        series_rows("A", [1, 4, 2]),
        series_rows("B", [3, None, -2]),
        label_lists=lists,
    )
    assert collect_rows(result_df.drop("area_id")) == [
        ("x", "A", month(0), 1, 4, 25, 62.5),
        ("x", "A", month(1), 4, 4, 100, 62.5),
        ("x", "A", month(2), 2, 0, None, 62.5),
        ("x", "B", month(0), 3, 4, 75, 75),
        ("x", "B", month(2), -2, 0, None, 75),
    ]


def test_combined_total_includes_months_where_either_label_has_a_value(answer):
    series = [
        series_rows(HAT_LABELS[0], [1, None, None, 2]),
        series_rows(HAT_LABELS[1], [2, 5, None, -2]),
        series_rows("other", [9] * 4),
    ]
    assert collect_rows(answer(reports.combined_total, *series)) == [
        (1, month(0), 3),
        (1, month(1), 5),
        (1, month(3), 0),
    ]


def test_series_preview_returns_five_rows_and_breaks_ties_by_id(answer):
    series = [
        series_rows(TOTAL, [None, 9, 8, 7, 6, 5]),
        series_rows(TOTAL, [..., 1], code="1"),
        series_rows(TOTAL, [None], area=2),
    ]
    expected = [
        (1, month(1), 9),
        (2, month(1), 1),
        (3, month(2), 8),
        (4, month(3), 7),
        (5, month(4), 6),
    ]
    assert (
        collect_rows(answer(quality.series_preview, *series).drop("area_id"))
        == expected
    )


def test_selected_series_are_sorted_by_area_date_and_label(answer):
    first_label, second_label, _ = PASTIME_LABELS
    series = [
        series_rows(first_label, [5], area=2),
        series_rows(second_label, [2, 4]),
        series_rows(first_label, [1, 3, None]),
        series_rows(first_label.upper(), [9]),
    ]
    assert [
        row.sales for row in answer(reports.multi_series_select, *series).collect()
    ] == [1, 2, 3, 4, 5]

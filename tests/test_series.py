"""Tests for series operators using small inputs with hand-computed results."""

import pytest
from pyspark.errors import PySparkException

from tests.builders import create_df, series_rows, to_money, month, monthly_sales_df
from tests.compare import assert_rows_equal, collect_rows
from tillbook.models import correlations
from tillbook.operators import (
    changes,
    gaps,
    growth,
    hierarchy,
    rolling,
    series,
    signals,
)
from tillbook.plans.reports import (
    write_change_report,
    write_rolling_report,
    write_trend_report,
)
from tillbook.schema import CATEGORIES, LABEL_LISTS

# March is missing only from A; April is missing from both series.
A = series_rows("A", [10, 20, None, None, 30, 60, 0, 30])
B = series_rows("B", [30, 20, 40, ..., 10, 20, 50, 10])


def collect_series_values(df, column, label):
    """Return a column's values for one series in date order, rounded to two decimal places."""
    sorted_rows = collect_rows(
        df.where(df.kind_of_business == label), "sales_date", column
    )
    return [
        None if value is None else round(float(value), 2) for _, value in sorted_rows
    ]


def test_trend_skips_missing_months(spark):
    trend = rolling.trend(series.build_timelines(monthly_sales_df(spark, A, B)), 3)
    assert collect_series_values(trend, "rolling_3", "A") == [
        None,
        None,
        20,
        36.67,
        30,
        30,
    ]


def test_aligned_means_are_null_across_gaps_but_skip_months_missing_from_all_series(
    spark,
):
    means = rolling.aligned_means(
        monthly_sales_df(spark, A, B, series_rows("late", [...] * 4 + [1, 2, 3])), [3]
    )
    assert collect_series_values(means, "mean_3", "A") == [
        None,
        None,
        None,
        None,
        None,
        30,
        30,
    ]
    assert collect_series_values(means, "mean_3", "B") == [
        None,
        None,
        30,
        23.33,
        23.33,
        26.67,
        26.67,
    ]
    assert collect_series_values(means, "mean_3", "late") == [
        None,
        None,
        None,
        None,
        None,
        2,
        None,
    ]


def test_large_value_does_not_affect_precision_of_later_means(spark):
    trend = rolling.trend(
        series.build_timelines(
            monthly_sales_df(spark, series_rows("A", ["9" * 16, 0.01, 0.03]))
        ),
        2,
    )
    assert collect_rows(trend, "sales_date", "rolling_2")[-1] == (month(2), 0.02)


def test_sum_across_codes_is_exact_for_any_magnitude_and_sign(spark):
    max_amount = to_money("9999999999999999.99")
    input_series = [
        series_rows(
            "A", [max_amount, -max_amount, max_amount * (-1) ** n, -0.01], code=str(n)
        )
        for n in range(40)
    ]
    values = series.series_values(
        monthly_sales_df(
            spark, *input_series, series_rows("A", [-0.01, 0.01, 0.01, "10000000.00"])
        )
    )
    cent = to_money(0.01)
    expected = [
        40 * max_amount - cent,
        cent - 40 * max_amount,
        cent,
        to_money("9999999.60"),
    ]
    assert collect_rows(values, "sales_date", "sales") == [
        (month(n), value) for n, value in enumerate(expected)
    ]


def test_sales_stored_as_doubles_keep_cent_precision(spark):
    sales = monthly_sales_df(spark, series_rows("A", [0.29]))
    values = series.series_values(sales.withColumn("sales", sales.sales.cast("double")))
    assert collect_rows(values, "sales") == [(to_money(0.29),)]


def test_timeline_treats_missing_years_as_gaps(spark):
    sales = monthly_sales_df(
        spark,
        series_rows("A", [1], year=1700),
        series_rows("A", [2], year=2022),
        series_rows("A", [4, *[...] * 11, 8]),
    )
    assert collect_series_values(changes.yearly_changes(sales), "prior_sales", "A") == [
        None,
        None,
        None,
        4,
    ]
    assert collect_series_values(
        rolling.trend(series.build_timelines(sales), 2), "rolling_2", "A"
    ) == [None, 1.5, 3, 6]


def test_rolling_mean_supports_multi_decade_window(spark):
    trend = rolling.trend(
        series.build_timelines(monthly_sales_df(spark, series_rows("A", range(361)))),
        360,
    )
    assert collect_series_values(trend, "rolling_360", "A") == [None] * 359 + [
        179.5,
        180.5,
    ]


def test_rolling_correlation_is_precise_for_large_values_and_null_for_constant_window(
    spark,
):
    large_values = [
        to_money(10**11) + to_money(cents / 100) for cents in (1, 2, 3, 3, 3, 1)
    ]
    sales = monthly_sales_df(
        spark,
        series_rows("A", large_values),
        series_rows("T", [1, 2, 3, 4, 5, None, 7]),
        series_rows("A", [1, 2, 3], area=2),
    )
    result = correlations.correlate_with_total(sales, "T", months=3, min_paired=3)
    assert_rows_equal(
        collect_rows(result, "sales_date", "correlation"),
        [(month(2), 1.0), (month(3), 3**0.5 / 2), (month(4), None)],
    )


def test_monthly_change_uses_date_spine_without_filling_gaps(spark):
    result = changes.monthly_changes(monthly_sales_df(spark, A, B))
    assert collect_series_values(result, "change_pct", "A") == [
        None,
        100,
        None,
        100,
        -100,
        None,
    ]
    assert collect_series_values(result, "change_pct", "B") == [
        None,
        -33.33,
        100,
        -75,
        100,
        150,
        -80,
    ]
    assert (
        collect_rows(result.where(result.sales_date == month(4)), "previous_date")
        == [(month(2),)] * 2
    )


def test_year_to_date_change_uses_matched_months_only(spark):
    result = changes.yearly_changes(
        monthly_sales_df(
            spark, series_rows("A", [10, None, 30, *[...] * 9, 20, 99, 30])
        )
    )
    assert collect_series_values(result, "ytd_change_pct", "A") == [
        None,
        None,
        100,
        100,
        25,
    ]


def test_new_area_does_not_shift_chained_index(spark):
    index = changes.chained_index(
        monthly_sales_df(
            spark,
            series_rows("A", [10, 11, 11]),
            series_rows("A", [..., 500, 500], area=2),
        )
    )
    assert collect_series_values(index, "index_value", "A") == [110, 110]


def test_only_interior_gaps_are_reported_and_filled(spark):
    sales = monthly_sales_df(
        spark,
        series_rows("A", [None, 10, None, ..., 40, None]),
        series_rows("B", [..., ..., 1]),
    )
    assert collect_rows(gaps.find_gap_runs(sales)) == [
        (1, "A", month(2), month(3), 2, 1)
    ]
    assert collect_series_values(gaps.fill_gaps(sales), "interpolated_sales", "A") == [
        10,
        20,
        30,
        40,
    ]
    assert collect_series_values(gaps.fill_gaps(sales), "carried_sales", "A") == [
        10,
        10,
        10,
        40,
    ]


def test_pivot_rejects_duplicate_keys(spark):
    sales = monthly_sales_df(
        spark, series_rows("A", [1], code="1"), series_rows("A", [2], code="2")
    )
    with pytest.raises(PySparkException, match="Cannot pivot"):
        series.pivot_labels(sales, ["sales_date"], "sales", ["A"]).collect()


def test_growth_uses_area_year_range_and_equal_ratios_tie(spark):
    yearly_sales = {
        "A": (1, 7, 1.1),
        "B": (3, 7, 3.3),
        "C": (..., 10, 40),
        "D": (200, 150, 100),
        "E": (0, 1, 1),
    }
    input_series = [
        series_rows(label, [value], year=2022 + n)
        for label, values in yearly_sales.items()
        for n, value in enumerate(values)
    ]
    ranking = growth.rank_by_growth(
        growth.total_growth(monthly_sales_df(spark, *input_series))
    )
    expected = [
        (1, "A", 10),
        (2, "B", 10),
        (3, "D", -50),
        (4, "C", None),
        (5, "E", None),
    ]
    assert_rows_equal(
        collect_rows(ranking, "growth_rank", "kind_of_business", "growth_pct"), expected
    )


def test_tied_areas_share_a_rank(spark):
    input_series = [
        series_rows("A", [value] * 12, area)
        for area, value in enumerate([5, 3, 3, 1, 1, 1])
    ]
    ranked = growth.rank_areas(
        monthly_sales_df(spark, *input_series, series_rows("A", [9] * 11, area=9))
    )
    expected = [(1, 100, 24), *[(2, 500 / 6, 24)] * 2, *[(4, 50, 24)] * 3]
    assert_rows_equal(
        collect_rows(ranked, "sales_rank", "percentile", "median_sales"), expected
    )


def test_correlation_is_null_for_pairs_without_overlap_or_variance(spark):
    sales = monthly_sales_df(
        spark, A, B, series_rows("C", [5] * 8), series_rows("D", [...] * 9 + [1, 2])
    )
    label_lists = create_df(
        spark,
        LABEL_LISTS,
        [("x", label) for label in ("A", "A", "B", "C", "D", "unreported", None)],
    )
    result = correlations.correlate_label_pairs(sales, label_lists).where(
        "label_a = 'A'"
    )
    expected = [("B", 6, -0.641), ("C", 6, None), ("D", 0, None)]
    assert_rows_equal(
        collect_rows(result, "label_b", "shared_months", "correlation"),
        expected,
        places=3,
    )


def test_rollup_prefers_reported_value_over_sum_of_children(spark):
    tree = [
        (1, None, None, "root"),
        (2, 1, "a", "mid"),
        (3, 2, "b", "low"),
        (4, 3, "c", "leaf"),
        (5, 1, "d", "side"),
    ]
    sales = monthly_sales_df(
        spark,
        series_rows("leaf", [7, 7]),
        series_rows("mid", [5, None]),
        series_rows("side", [1, 1]),
        series_rows("other", [9]),
    )
    result = hierarchy.roll_up_hierarchy(
        sales, create_df(spark, CATEGORIES, tree)
    ).where("category_id < 3")
    assert collect_rows(result, "sales_date", "depth", "best_sales", "remainder") == [
        (month(0), 0, 6, None),
        (month(0), 1, 5, -2),
        (month(1), 0, 8, None),
        (month(1), 1, 7, None),
    ]


def test_earlier_of_two_equal_drawdowns_is_reported(spark):
    values = [10] * 14 + [4] + [10] * 20 + [4] + [10] * 3
    drawdowns = signals.deepest_slumps(
        monthly_sales_df(
            spark, series_rows("A", values), series_rows("rising", range(30))
        )
    )
    assert_rows_equal(
        collect_rows(drawdowns),
        [(1, "A", month(11), 120, month(14), 114, 5, month(26))],
    )


def test_level_shift_detection_uses_inclusive_threshold_and_ignores_seasonality(spark):
    sales = monthly_sales_df(
        spark,
        series_rows("A", [0.04] * 15 + [0.05] * 15),
        series_rows("seasonal", [*range(1, 13)] * 4),
    )
    assert_rows_equal(
        collect_rows(signals.detect_level_shifts(sales)),
        [(1, "A", month(15), to_money(0.48), to_money(0.6), 1.25)],
    )


@pytest.fixture
def report_sales(spark):
    """Return sales where area 1 is valid, 2 lacks a label, 3 has two codes on one date and 4 has neither label."""
    two_codes = [
        *series_rows("A", [1], 3, "x"),
        *series_rows("A", [2], 3, "y"),
        *series_rows("B", [1], 3),
    ]
    return monthly_sales_df(
        spark,
        A,
        B,
        series_rows("A", [1], area=2),
        two_codes,
        series_rows("other", [1], area=4),
    )


def test_change_report_writes_expected_tables(report_sales, tmp_path):
    report = write_change_report(report_sales, ["A", "B"], str(tmp_path))
    assert collect_series_values(report.figures, "share_pct", "B") == [
        75,
        50,
        100,
        25,
        25,
        100,
        25,
    ]
    assert collect_series_values(report.figures, "change_pct", "A") == [
        None,
        100,
        None,
        None,
        100,
        -100,
        None,
    ]
    assert collect_rows(report.tables["average_share"]) == [
        (1, "A", 50.0),
        (1, "B", 57.14),
    ]
    assert collect_rows(report.tables["correlation"]) == [(1, "A", "B", -0.641)]
    assert collect_rows(report.tables["share"])[2] == (1, month(2), None, 100.0)
    assert collect_rows(report.tables["refused"]) == [
        (2, "absent_label", ["B"]),
        (3, "two_values_on_one_date", ["A"]),
        (4, "absent_label", ["A", "B"]),
    ]
    assert {folder.name for folder in tmp_path.iterdir()} == set(report.tables)


def test_rolling_report_writes_expected_tables(report_sales, tmp_path):
    report = write_rolling_report(
        report_sales, ["B", "A"], str(tmp_path), lengths=[2, 3]
    )
    assert collect_series_values(report.tables["windows"], "mean_2", "A") == [
        None,
        15,
        None,
        None,
        45,
        30,
        15,
    ]
    assert report.tables["comparison"].columns == ["area_id", "sales_date", "B", "A"]
    assert collect_rows(report.tables["comparison"])[2] == (1, month(2), 30.0, None)
    assert collect_rows(report.tables["annual"]) == [(1, 2024, 180, 150)]


def test_trend_report_allows_missing_labels_and_sorts_by_growth(
    spark, report_sales, tmp_path
):
    next_year_sales = monthly_sales_df(
        spark,
        series_rows("A", [75], year=2025),
        series_rows("B", [360], year=2025),
        series_rows("0. new", [1], year=2025),
    )
    sales = report_sales.union(next_year_sales).union(
        monthly_sales_df(spark, series_rows("T", range(13)))
    )
    report = write_trend_report(sales, "T", ["0. new", "A", "B"], str(tmp_path))
    assert collect_rows(report.tables["refused"]) == [
        (3, "two_values_on_one_date", ["A"])
    ]
    assert collect_series_values(report.tables["total"], "rolling_12", "T") == [
        None
    ] * 11 + [5.5, 6.5]
    growth_rows = [
        (row.kind_of_business, row.growth_pct)
        for row in report.tables["growth"].where("area_id = 1").collect()
    ]
    assert growth_rows == [("B", 100), ("A", -50), ("0. new", None)]


def test_labels_differing_only_in_case_get_distinct_columns(spark, tmp_path):
    sales = monthly_sales_df(
        spark,
        series_rows("shoes", [1, 2]),
        series_rows("Shoes", [3, 2]),
        series_rows("AREA_ID", [0, 0]),
    )
    wide_df = write_change_report(
        sales, ["shoes", "Shoes", "AREA_ID"], str(tmp_path)
    ).tables["share"]
    assert wide_df.columns == [
        "area_id",
        "sales_date",
        "shoes",
        "Shoes (2)",
        "AREA_ID (2)",
    ]
    assert collect_rows(wide_df) == [(1, month(0), 25, 75, 0), (1, month(1), 50, 50, 0)]


def test_normalized_label_selection_ignores_case_and_accents(spark):
    sales = monthly_sales_df(
        spark,
        series_rows("CAFE ", [1]),
        series_rows("café", [2], area=2),
        series_rows(" cafe", [4]),
        series_rows("tea", [8]),
    )
    selected = series.select_labels(
        series.normalize_label_spellings(sales, ["Café"]), ["Café"]
    )
    assert collect_rows(selected, "kind_of_business", "sales") == [
        ("Café", 1),
        ("Café", 2),
    ]

"""Tests for models on synthetic series with known structure and on degenerate inputs."""

import numpy as np
import pytest

from tests.builders import create_df, series_rows, month, monthly_sales_df
from tests.compare import assert_rows_equal, collect_rows
from tillbook.models import (
    adjustment,
    clusters,
    factors,
    forecasts,
    imputation,
    reconciliation,
    sectors,
    similarity,
)
from tillbook.schema import CATEGORIES, SERIES
from tillbook.storage import checkpoint_to_storage

SEASONAL_FACTORS = np.array(
    [0.8, 0.8, 0.9, 1.0, 1.0, 1.1, 1.1, 1.0, 0.9, 1.0, 1.0, 1.4]
)


def generate_seasonal_series(years, seed=0, level=1000, noise=0.02):
    months = np.arange(12 * years)
    return (
        level
        * 1.002**months
        * np.tile(SEASONAL_FACTORS, years)
        * np.random.default_rng(seed).lognormal(0, noise, len(months))
    )


def collect_series_array(df, column, label="A"):
    return np.array(
        [
            value
            for _, value in collect_rows(
                df.where(df.kind_of_business == label), "sales_date", column
            )
        ]
    )


def test_adjustment_recovers_seasonal_drift_calendar_effect_outlier_and_level_shift(
    spark,
):
    years, first_year = 14, 2010
    month_starts = np.array(
        [month(n, first_year) for n in range(12 * years + 1)], dtype="datetime64[D]"
    )
    weekdays = np.busday_count(month_starts[:-1], month_starts[1:])
    calendar_factors = np.exp(
        0.006 * (weekdays - 2.5 * (np.diff(month_starts).astype(int) - weekdays))
    )
    values = generate_seasonal_series(years, noise=0.005) * calendar_factors
    values[11::12] *= np.linspace(1.0, 1.15, years)
    values[50] *= 3
    values[100:] *= 0.5
    sales_df = monthly_sales_df(
        spark,
        series_rows("A", values, year=first_year),
        series_rows("short", [1, 0, -1]),
    )
    adjusted_df = adjustment.seasonally_adjust(sales_df)

    np.testing.assert_allclose(
        collect_series_array(adjusted_df, "calendar_factor"),
        calendar_factors,
        atol=0.005,
    )
    assert {
        n: outlier_type
        for n, outlier_type in enumerate(collect_series_array(adjusted_df, "outlier"))
        if outlier_type
    } == {50: "additive", 100: "level_shift"}
    seasonal_factors = collect_series_array(adjusted_df, "seasonal_factor")
    assert seasonal_factors[50] == pytest.approx(SEASONAL_FACTORS[2], rel=0.02)
    assert seasonal_factors[-1] / seasonal_factors[11] > 1.08
    assert list(collect_series_array(adjusted_df, "adjusted_sales", "short")) == [
        1,
        0,
        -1,
    ]


def test_seasonal_factors_shrink_towards_one_for_short_series(spark):
    all_series = [
        series_rows(str(years), generate_seasonal_series(years, noise=0.001))
        for years in (1, 2, 3)
    ]
    adjusted_df = adjustment.seasonally_adjust(
        monthly_sales_df(spark, *all_series, series_rows("never positive", [0, -2]))
    )
    assert adjusted_df.where("adjusted_sales IS NULL").isEmpty()
    december_rows = collect_rows(
        adjusted_df.where(adjusted_df.sales_date == month(11)),
        "evidence",
        "seasonal_factor",
    )
    np.testing.assert_allclose(
        december_rows, [(0, 1), (0.5, 1.4**0.5), (1, 1.4)], atol=0.03
    )


def test_holdout_months_do_not_leak_into_backtest(spark):
    def run_backtest(holdout_multiplier):
        values = generate_seasonal_series(5)
        values[-6:] *= holdout_multiplier
        sales_df = monthly_sales_df(
            spark,
            series_rows("A", values),
            series_rows("B", generate_seasonal_series(5, seed=1)),
        )
        backtest_df = forecasts.forecast_with_intervals(sales_df).where(
            "phase = 'backtest'"
        )
        return collect_rows(
            backtest_df, "kind_of_business", "horizon", "forecast", "low", "high"
        )

    assert_rows_equal(run_backtest(1), run_backtest(10))


def test_forecasts_ignore_outlier_and_follow_level_shift(spark):
    true_values = generate_seasonal_series(6)
    spiked = true_values[:60].copy()
    shifted = true_values[:60].copy()
    spiked[-1] *= 10
    shifted[-4:] *= 10
    sparse = [
        value if n % 2 else None for n, value in enumerate(generate_seasonal_series(8))
    ]
    sales_df = monthly_sales_df(
        spark,
        series_rows("A", spiked),
        series_rows("B", shifted),
        series_rows("flat", [7] * 50),
        series_rows("sparse", sparse),
    )
    forecast_df = forecasts.forecast_with_intervals(sales_df)
    assert (
        forecast_df.where("0 < low AND low <= forecast AND forecast <= high").count()
        == 48
    )
    future_df = forecast_df.where("phase = 'future'")
    np.testing.assert_allclose(
        collect_series_array(future_df, "forecast"), true_values[60:66], rtol=0.1
    )
    np.testing.assert_allclose(
        collect_series_array(future_df, "forecast", "B"),
        10 * true_values[60:66],
        rtol=0.1,
    )


def test_holt_winters_requires_twelve_consecutive_positive_months(spark):
    sales_df = monthly_sales_df(
        spark,
        series_rows("A", [None, *range(1, 13)]),
        series_rows("broken", [*range(1, 12), 0] * 3),
    )
    forecast_df = forecasts.forecast_holt_winters(sales_df)
    assert_rows_equal(
        collect_rows(forecast_df), [(1, "A", n, month(12 + n), n) for n in range(1, 13)]
    )


def test_holdout_values_do_not_leak_into_imputation(spark):
    def run_imputation(holdout_multiplier):
        values = [
            v * holdout_multiplier if (2024 * 12 + n + 2) % 19 == 0 else v
            for n, v in enumerate(generate_seasonal_series(6))
        ]
        values[20:40], values[45] = [None] * 20, 0
        sales_df = monthly_sales_df(
            spark,
            series_rows("A", values),
            series_rows("Other", generate_seasonal_series(6, seed=1)),
        )
        return imputation.impute_gaps(sales_df, imputation.holdout(19)).drop("actual")

    imputed_rows = collect_rows(run_imputation(1))
    assert_rows_equal(imputed_rows, collect_rows(run_imputation(50)))
    estimates_by_date = {
        sales_date: estimate
        for _, label, sales_date, estimate in imputed_rows
        if label == "A"
    }
    assert month(45) not in estimates_by_date
    np.testing.assert_allclose(
        [estimates_by_date[month(n)] for n in range(20, 40)],
        generate_seasonal_series(6)[20:40],
        rtol=0.1,
    )


def test_reconciled_forecast_includes_discontinued_and_non_positive_series(spark):
    category_rows = [
        (1, None, None, "total"),
        (2, 1, "1", "unreported"),
        (3, 2, "11", "A"),
    ]
    category_rows += [(4, 1, "2", "B"), (5, 1, "3", "old")]
    a = generate_seasonal_series(4, noise=0.1).round()
    b = generate_seasonal_series(4, seed=1, noise=0.1)[::-1].round()
    all_series = [
        series_rows("total", a + b + 5),
        series_rows("A", a),
        series_rows("B", b),
        series_rows("old", [5] * 12),
        series_rows("outside", a),
    ]
    sales_df = monthly_sales_df(
        spark,
        *all_series,
        series_rows("A", [3], area=2),
        series_rows("total", [0, -1], area=2)
    )
    forecast_df = reconciliation.forecast_reconciled(
        sales_df, create_df(spark, CATEGORIES, category_rows)
    )
    assert collect_rows(
        forecast_df.where("horizon = 1"),
        *SERIES,
        "parent_label",
        "sales_date",
        "silent_months"
    ) == [
        (1, "A", "total", month(48), 0),
        (1, "B", "total", month(48), 0),
        (1, "old", "total", month(48), 36),
        (1, "outside", None, month(48), 0),
        (1, "total", None, month(48), 0),
        (2, "A", "total", month(2), 1),
        (2, "total", None, month(2), None),
    ]
    area_df = forecast_df.where("area_id = 1")
    remainders = collect_series_array(area_df, "forecast", "total") - sum(
        collect_series_array(area_df, "forecast", child) for child in ("A", "B", "old")
    )
    assert remainders.min() > -1e-9
    np.testing.assert_allclose(
        collect_rows(forecast_df.where("area_id = 2"), "forecast"), 3, rtol=0.01
    )


def test_reconciliation_preserves_historical_parent_remainder_unless_negative(spark):
    categories_df = create_df(
        spark,
        CATEGORIES,
        [(1, None, None, "total"), (2, 1, "1", "A"), (3, 1, "2", "B")],
    )
    a = generate_seasonal_series(4, noise=0.1).round()
    b = generate_seasonal_series(4, seed=1, noise=0.1)[::-1].round()
    totals = {1: a + b, 2: 2 * (a + b), 3: (a + b) / 2}
    all_series = [
        series_rows(*series, area_id)
        for area_id in totals
        for series in [("total", totals[area_id]), ("A", a), ("B", b)]
    ]
    forecast_df = checkpoint_to_storage(
        reconciliation.forecast_reconciled(
            monthly_sales_df(spark, *all_series), categories_df
        )
    )
    assert collect_rows(
        forecast_df.where("horizon = 1").dropna(subset="remainder"),
        "area_id",
        "consistent_history",
    ) == [
        (1, True),
        (2, True),
        (3, False),
    ]
    for area_id, expected_ratio in {1: 1, 2: 2, 3: 1}.items():
        area_df = forecast_df.where(forecast_df.area_id == area_id)
        base_ratio, reconciled_ratio = (
            collect_series_array(area_df, column, "total")
            / (
                collect_series_array(area_df, column, "A")
                + collect_series_array(area_df, column, "B")
            )
            for column in ("base_forecast", "forecast")
        )
        assert np.abs(base_ratio - expected_ratio).max() > 0.01
        np.testing.assert_allclose(
            reconciled_ratio, expected_ratio, rtol=1e-9 if expected_ratio == 1 else 0.05
        )


def test_six_profiles_form_six_clusters_despite_imbalance(spark):
    profiles = [[2 if n == peak else 1 for n in range(12)] for peak in range(6)]
    majority_series = [
        series_rows("0", np.multiply(profiles[0], area_id), area_id)
        for area_id in range(2, 200)
    ]
    clustering = clusters.cluster_seasonal_profiles(
        monthly_sales_df(
            spark,
            *majority_series,
            *(series_rows(str(n), profile) for n, profile in enumerate(profiles))
        )
    )
    assert collect_rows(clustering.clusters, "size") == [(1,)] * 5 + [(199,)]
    assert clustering.members.where("distance > 1e-12").isEmpty()


def test_neighbour_search_expands_undersized_blocks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    vectors_df = create_df(
        spark, "id bigint, shape array<double>", enumerate(np.eye(6).tolist())
    )
    assert (
        similarity.find_nearest_neighbours(
            vectors_df, similarity.SearchSettings(neighbours=1)
        ).count()
        == 6 * 5
    )


def test_neighbour_search_reaches_target_recall_with_many_identical_series(spark):
    vectors = np.random.default_rng(0).normal(size=(900, 8))
    vectors[:300] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = create_df(
        spark, "id bigint, shape array<double>", enumerate(vectors.tolist())
    )
    settings = similarity.SearchSettings(orderings_per_pass=4, neighbours=40)
    matches = collect_rows(
        similarity.find_nearest_neighbours(vectors_df, settings),
        "id",
        "match_rank",
        "correlation",
    )
    best_correlations = -np.sort(-(vectors @ vectors.T - 3 * np.eye(900)), axis=1)[
        :, :5
    ]
    assert (
        np.mean(
            np.reshape([row[2] for row in matches], (900, 5))
            >= best_correlations - 0.01
        )
        >= 0.93
    )


def test_too_few_series_yield_fewer_matches_and_no_growth_factors(spark):
    all_series = [
        series_rows(label, generate_seasonal_series(5, seed))
        for seed, label in enumerate("AB")
    ]
    sales_df = monthly_sales_df(spark, *all_series, series_rows("constant", [4] * 60))
    matches = collect_rows(
        similarity.find_similar_series(sales_df),
        "kind_of_business",
        "match_rank",
        "match_label",
    )
    assert matches == [("A", 1, "B"), ("B", 1, "A")]
    assert factors.compute_growth_factors(sales_df).isEmpty()


def test_sector_prediction_uses_only_training_labels(spark):
    categories_df = create_df(
        spark,
        CATEGORIES,
        [(1, None, "631", "Food"), (2, None, "632", "Fuel"), (3, 1, "6311", "Nuts")],
    )
    codes_by_label = {
        "Cheese shops": "6311",
        "Honey stalls": "631",
        "Peat stalls": "6329",
        "Peat yards": "631",
    }
    coded_series = [
        series_rows(label, [1], code=code) for label, code in codes_by_label.items()
    ]
    uncoded_series = [
        series_rows(label, [None], code="0632")
        for label in ("PEAT dealers", "市場", "42")
    ]
    predictions_df = sectors.predict_sectors(
        monthly_sales_df(spark, *coded_series, *uncoded_series), categories_df
    )
    assert collect_rows(
        predictions_df.where("subset <> 'train'"),
        "kind_of_business",
        "subset",
        "predicted_sector",
    ) == [
        ("42", "uncoded", "631"),
        ("PEAT dealers", "uncoded", "632"),
        ("Peat yards", "test", "632"),
        ("市場", "uncoded", "631"),
    ]
    assert (
        collect_rows(
            sectors.predict_sectors(
                monthly_sales_df(spark, *uncoded_series), categories_df
            ),
            "predicted_sector",
        )
        == [(None,)] * 3
    )

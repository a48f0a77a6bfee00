"""Tests for models and estimates on the dataset, against per-series reference implementations or holdout values."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean, median

import numpy as np
import pytest

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    fetch_sql_rows,
    collect_rows,
)
from tillbook.operators.sampling import stratified_sample
from tillbook.queries import modelling, quality, trends
from tillbook.sources.dataset import read_sales

LATEST_JANUARY_SQL = "SELECT 12 * max(year) FROM monthly_sales"


@pytest.fixture(scope="module")
def values(data_dir):
    return fetch_series_values(data_dir)


def fetch_series_values(data_dir):
    """Return non-null monthly sales totals as {(area_id, label): {month_index: sales}}."""
    values_by_series = defaultdict(dict)
    query = "SELECT area_id, kind_of_business, year * 12 + month - 1, sum(sales) FROM monthly_sales GROUP BY ALL"
    for area_id, label, month, sales in fetch_sql_rows(data_dir, query):
        if sales is not None:
            values_by_series[area_id, label][month] = float(sales)
    return values_by_series


@pytest.fixture(scope="module")
def positives(values):
    return {
        key: {month: value for month, value in series.items() if value > 0}
        for key, series in values.items()
    }


@pytest.fixture(scope="module")
def latest_january(data_dir):
    return fetch_sql_rows(data_dir, LATEST_JANUARY_SQL)[0][0]


def day(month_index):
    return date(month_index // 12, month_index % 12 + 1, 1)


def number(sales_date):
    return sales_date.year * 12 + sales_date.month - 1


def filter_complete_series(all_series, months):
    return {
        key: [series[m] for m in months]
        for key, series in all_series.items()
        if set(months) <= set(series)
    }


def test_median_polish_matches_reference(spark, data_dir, positives):
    expected = []
    for key, series in positives.items():
        by_month = [[m for m in series if m % 12 == month] for month in range(12)]
        by_year = [
            [m for m in series if m // 12 == year] for year in {m // 12 for m in series}
        ]
        if min(map(len, by_month)) < 3:
            continue
        residuals, effects = {
            m: math.log(value) for m, value in series.items()
        }, Counter()
        for group in [*by_year, *by_month] * 10:
            group_median = median(residuals[m] for m in group)
            residuals.update({m: residuals[m] - group_median for m in group})
            effects[id(group)] += group_median
        mean_effect = fmean(effects[id(group)] for group in by_month)
        expected += [
            (*key, n, len(group), math.exp(effects[id(group)] - mean_effect))
            for n, group in enumerate(by_month, 1)
        ]
    assert_rows_equal(
        collect_rows(modelling.robust_seasonal_factors(spark, data_dir)), expected
    )


def test_exponential_smoothing_matches_reference(spark, data_dir, positives):
    expected = []
    for key, series in positives.items():
        log_sales = {month: math.log(value) for month, value in series.items()}
        start_month = next(
            (
                m
                for m in sorted(log_sales)
                if all(m + n in log_sales for n in range(12))
            ),
            None,
        )
        if start_month is None:
            continue
        level, slope, last_month = (
            fmean(log_sales[start_month + n] for n in range(12)),
            0.0,
            max(log_sales),
        )
        seasonal = {
            (start_month + n) % 12: log_sales[start_month + n] - level
            for n in range(12)
        }
        for month in range(start_month + 12, last_month + 1):
            error = (
                log_sales[month] - (level + slope + seasonal[month % 12])
                if month in log_sales
                else 0
            )
            level, slope = level + slope + 0.3 * error, slope + 0.01 * error
            seasonal[month % 12] += 0.15 * error
        for horizon in range(1, 13):
            forecast = math.exp(
                level + horizon * slope + seasonal[(last_month + horizon) % 12]
            )
            expected.append((*key, horizon, day(last_month + horizon), forecast))
    assert_rows_equal(
        collect_rows(modelling.seasonal_smoothing_forecast(spark, data_dir)), expected
    )


def test_forecasts_beat_seasonal_naive_and_intervals_are_calibrated(
    spark, data_dir, positives
):
    forecast_rows = collect_rows(
        modelling.sales_forecast_with_backtest(spark, data_dir)
    )
    assert_rows_equal(
        [
            (*row[:5], None if row[5] is None else float(row[5]))
            for row in forecast_rows
        ],
        [
            (
                *key,
                phase,
                horizon,
                day(max(series) + horizon - holdout_months),
                series.get(max(series) + horizon - holdout_months),
            )
            for key, series in positives.items()
            if len(series) >= 42
            for phase, holdout_months in (("future", 0), ("backtest", 6))
            for horizon in range(1, 7)
        ],
    )
    errors, naive_errors, covered = [], [], []
    for area_id, label, _, _, sales_date, actual, forecast, low, high in forecast_rows:
        assert 0 < low <= forecast <= high < math.inf
        if actual and (
            prior_year_sales := positives[area_id, label].get(number(sales_date) - 12)
        ):
            errors.append(abs(forecast / float(actual) - 1))
            naive_errors.append(abs(prior_year_sales / float(actual) - 1))
            covered.append(low <= actual <= high)
    assert median(errors) <= 0.95 * median(naive_errors)
    assert 0.65 <= fmean(covered) <= 0.92


def test_imputation_beats_linear_interpolation(spark, data_dir, values, positives):
    interpolated = {}
    for (area_id, label), series in positives.items():
        train_months = sorted(
            month for month in series if (month + 1 + len(label)) % 19
        )
        if len(series) >= 36:
            for month in set(range(train_months[0], train_months[-1])) - set(
                train_months
            ):
                if month in series or month not in values[area_id, label]:
                    interpolated[area_id, label, day(month)] = np.interp(
                        month, train_months, [series[m] for m in train_months]
                    )
    imputed_rows = collect_rows(modelling.impute_suppressed_values(spark, data_dir))
    assert [row[:3] for row in imputed_rows] == sorted(interpolated)
    errors, interpolation_errors = [], []
    for area_id, label, sales_date, actual, estimate in imputed_rows:
        assert 0 < estimate < math.inf
        assert (actual and float(actual)) == positives[area_id, label].get(
            number(sales_date)
        )
        if actual:
            errors.append(abs(estimate / float(actual) - 1))
            interpolation_errors.append(
                abs(interpolated[area_id, label, sales_date] / float(actual) - 1)
            )
    assert median(errors) <= 0.8 * median(interpolation_errors)


def test_clusters_are_compact_and_converged(spark, data_dir, positives):
    shares = defaultdict(list)
    for year in {month // 12 for series in positives.values() for month in series}:
        for key, monthly_sales in filter_complete_series(
            positives, range(year * 12, year * 12 + 12)
        ).items():
            shares[key].append(np.array(monthly_sales) / sum(monthly_sales))
    member_rows = collect_rows(modelling.seasonal_shape_clusters(spark, data_dir))
    assert [row[:3] for row in member_rows] == sorted(
        (*key, len(yearly_profiles)) for key, yearly_profiles in shares.items()
    )
    profiles = np.array([np.mean(shares[row[:2]], axis=0) for row in member_rows])
    peaks, cluster_ids, distances = (
        np.array(column) for column in list(zip(*member_rows))[3:]
    )
    assert set(cluster_ids) == set(range(6))
    centroid_distances = np.array(
        [
            np.linalg.norm(profiles - profiles[cluster_ids == n].mean(axis=0), axis=1)
            for n in range(6)
        ]
    )
    np.testing.assert_allclose(peaks, profiles.max(axis=1))
    np.testing.assert_allclose(
        distances,
        centroid_distances[cluster_ids, np.arange(len(member_rows))],
        atol=1e-12,
    )
    unexplained_variance_ratio = np.sum(distances**2) / np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )
    assert np.mean(centroid_distances.argmin(axis=0) == cluster_ids) >= 0.98
    assert unexplained_variance_ratio <= 0.4


@pytest.mark.parametrize(
    "dataset", ["sf0.01", "sf0.1"], ids=["one block", "many blocks"]
)
def test_similarity_search_has_high_recall_against_brute_force(
    spark, data_root, dataset
):
    data_dir = str(data_root / dataset)
    latest_january = fetch_sql_rows(data_dir, LATEST_JANUARY_SQL)[0][0]
    complete_series = filter_complete_series(
        fetch_series_values(data_dir), range(latest_january - 24, latest_january)
    )
    non_constant_series = {
        key: series for key, series in complete_series.items() if len(set(series)) > 1
    }
    index_by_key = {key: index for index, key in enumerate(non_constant_series)}
    correlations = np.corrcoef(list(non_constant_series.values()))
    np.fill_diagonal(correlations, -2)
    best_correlations = -np.sort(-correlations, axis=1)
    matches = collect_rows(modelling.similar_series_search(spark, data_dir))
    assert [row[:3] for row in matches] == sorted(
        (*key, rank) for key in non_constant_series for rank in range(1, 6)
    )
    assert len({(*row[:2], *row[3:5]) for row in matches}) == len(matches)
    query_indices, match_indices = (
        [index_by_key[row[key_slice]] for row in matches]
        for key_slice in (slice(0, 2), slice(3, 5))
    )
    reported_correlations = np.array([row[5] for row in matches])
    np.testing.assert_allclose(
        reported_correlations, correlations[query_indices, match_indices], atol=1e-12
    )
    assert np.all(np.diff(reported_correlations.reshape(-1, 5)) <= 0)
    recall = np.mean(
        reported_correlations
        >= best_correlations[query_indices, [row[2] - 1 for row in matches]] - 0.01
    )
    assert recall >= 0.9


def test_growth_factors_match_svd(spark, data_dir, positives, latest_january):
    log_sales = np.log(
        list(
            filter_complete_series(
                positives, range(latest_january - 48, latest_january)
            ).values()
        )
    )
    growth = log_sales[:, 12:] - log_sales[:, :-12]
    _, singular_values, vectors = np.linalg.svd(
        growth - growth.mean(axis=1, keepdims=True), full_matrices=False
    )
    expected = [
        (
            n + 1,
            day(month),
            loading,
            singular_values[n] ** 2 / np.sum(singular_values**2),
            len(log_sales),
        )
        for n, vector in enumerate(vectors[:3])
        for month, loading in enumerate(
            vector * np.sign(max(vector, key=abs)), latest_january - 36
        )
    ]
    assert_rows_equal(
        collect_rows(modelling.common_growth_factors(spark, data_dir)), expected
    )


def test_sectors_are_learned_from_labels(spark, data_root):
    # The smaller datasets have too few labels to train on.
    data_dir = str(data_root / "sf0.1")
    predictions_df = modelling.sector_from_label(spark, data_dir)
    assert_matches_sql(
        predictions_df.drop("predicted_sector"),
        data_dir,
        """
        SELECT m.kind_of_business, min(c.naics_code) AS known_sector,
            if(known_sector IS NULL, 'uncoded', if(length(m.kind_of_business) % 5 = 0, 'test', 'train')) AS subset
        FROM (SELECT DISTINCT kind_of_business, naics_code FROM monthly_sales) m
        LEFT JOIN categories c ON length(c.naics_code) = 3 AND starts_with(m.naics_code, c.naics_code) GROUP BY 1
        """,
    )
    sectors_by_label = defaultdict(set)
    for label, sector in collect_rows(
        predictions_df, "kind_of_business", "predicted_sector"
    ):
        sectors_by_label[label.casefold()].add(sector)
    assert all(
        len(sectors) == 1 and None not in sectors
        for sectors in sectors_by_label.values()
    )
    accuracy = fmean(
        known == predicted
        for _, known, subset, predicted in collect_rows(predictions_df)
        if subset == "test"
    )
    assert accuracy >= 0.7


def test_adjustment_preserves_all_values_and_smooths_series(spark, data_dir, values):
    adjusted_pdf = (
        modelling.model_based_seasonal_adjustment(spark, data_dir).toArrow().to_pandas()
    )
    assert len(adjusted_pdf) == sum(map(len, values.values()))
    assert np.isfinite(adjusted_pdf.adjusted_sales).all()
    adjusted_pdf = adjusted_pdf.astype({"sales": float}).query("sales > 0")
    reconstructed_sales = (
        adjusted_pdf.trend
        * adjusted_pdf.seasonal_factor
        * adjusted_pdf.calendar_factor
        * adjusted_pdf.irregular
    )
    np.testing.assert_allclose(reconstructed_sales, adjusted_pdf.sales)
    log_sales = np.log(
        adjusted_pdf.set_index(["area_id", "kind_of_business", "sales_date"])[
            ["sales", "adjusted_sales"]
        ]
    )
    median_abs_changes = (
        log_sales.sort_index().groupby(level=[0, 1]).diff().abs().median()
    )
    assert median_abs_changes.adjusted_sales < 0.7 * median_abs_changes.sales


def test_hierarchical_forecasts_cover_all_series_and_are_coherent(
    spark, data_dir, values
):
    forecast_pdf = (
        modelling.coherent_tree_forecast(spark, data_dir).toArrow().to_pandas()
    )
    assert forecast_pdf.groupby(
        ["area_id", "kind_of_business"]
    ).size().to_dict() == dict.fromkeys(values, 12)
    assert (
        np.isfinite(forecast_pdf.forecast).all() and (forecast_pdf.forecast >= 0).all()
    )
    assert (
        forecast_pdf.groupby(["area_id", "horizon"]).sales_date.nunique() == 1
    ).all()
    child_totals = forecast_pdf.groupby(
        ["area_id", "parent_label", "horizon"]
    ).forecast.sum()
    parents_pdf = (
        forecast_pdf.dropna(subset="remainder")
        .set_index(["area_id", "kind_of_business", "horizon"])
        .sort_index()
    )
    assert list(parents_pdf.index) == list(child_totals.index)
    np.testing.assert_allclose(
        parents_pdf.forecast.values,
        child_totals.values + parents_pdf.remainder.values,
        atol=1e-6,
    )
    assert (parents_pdf.remainder >= 0).all()
    relative_adjustments = (
        forecast_pdf.forecast / forecast_pdf.base_forecast - 1
    ).abs()
    assert relative_adjustments.median() < 0.05


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts = fetch_sql_rows(
        data_dir,
        """
        SELECT year, count(*), count(*) - count(sales), count(DISTINCT area_id), count(DISTINCT kind_of_business),
            count(DISTINCT (area_id, naics_code, kind_of_business))
        FROM monthly_sales GROUP BY ROLLUP (year) ORDER BY year NULLS FIRST
        """,
    )
    for actual, expected in zip(
        collect_rows(quality.approx_table_profile(spark, data_dir)),
        exact_counts,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir, values):
    yoy_changes = defaultdict(list)
    for (_, label), series in values.items():
        for month, value in series.items():
            if series.get(month - 12, 0) > 0:
                yoy_changes[label, month // 12].append(
                    (value / series[month - 12] - 1) * 100
                )
    quantile_rows = collect_rows(trends.approx_change_quantiles(spark, data_dir))
    assert [row[:3] for row in quantile_rows] == sorted(
        (*key, len(group)) for key, group in yoy_changes.items()
    )
    for label, year, size, *estimates in quantile_rows:
        sorted_changes = sorted(yoy_changes[label, year])
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = max(math.floor((quantile - 0.01) * size), 1)
            max_rank = min(math.ceil((quantile + 0.01) * size) + 1, size)
            assert (
                sorted_changes[min_rank - 1] - 1e-9
                <= estimate
                <= sorted_changes[max_rank - 1] + 1e-9
            )


def test_audit_sample_meets_quotas_and_is_unbiased_and_deterministic(spark, data_dir):
    population = fetch_sql_rows(
        data_dir,
        "SELECT sales_id, area_id, year, sales, month FROM monthly_sales WHERE sales IS NOT NULL",
    )
    rows_by_id = {row[0]: row for row in population}
    stratum_sizes = Counter(row[1:3] for row in population)
    quotas = {stratum: math.ceil(size / 50) for stratum, size in stratum_sizes.items()}
    sample = collect_rows(quality.audit_sample(spark, data_dir))
    assert Counter(row[1:3] for row in set(sample)) == quotas
    assert sample == [
        (
            *rows_by_id[r[0]][:4],
            stratum_sizes[r[1:3]],
            stratum_sizes[r[1:3]] / quotas[r[1:3]],
        )
        for r in sample
    ]
    month_count_deviations = Counter(rows_by_id[row[0]][4] for row in sample)
    for row in population:
        month_count_deviations[row[4]] -= quotas[row[1:3]] / stratum_sizes[row[1:3]]
    assert max(map(abs, month_count_deviations.values())) <= 2 * math.sqrt(len(sample))
    repartitioned_df = read_sales(spark, data_dir).repartition(7)
    assert (
        collect_rows(stratified_sample(repartitioned_df))
        == sample
        != collect_rows(stratified_sample(repartitioned_df, seed=1))
    )

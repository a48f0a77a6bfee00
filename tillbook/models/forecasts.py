"""Univariate forecasts. All models are fitted on the log scale, so only positive values are used."""

from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    log,
    map_from_arrays,
    percentile_approx,
    posexplode,
    sequence,
    transform,
    try_element_at,
    when,
)

from tillbook.functions.months import month_index_to_date
from tillbook.functions.ratios import ratio
from tillbook.models.histories import fit, clipped_exp, build_log_histories
from tillbook.models.smoothers import (
    MIN_NOISE,
    estimate_seasonal_effects,
    median,
    estimate_noise_from_diffs,
    sliding_windows,
)
from tillbook.operators.joins import salted_join
from tillbook.operators.series import MONTH_NO, SERIES_TIMELINE
from tillbook.schema import DATE, SERIES
from tillbook.storage import checkpoint_to_storage

FUTURE = "future"
BACKTEST = "backtest"
_CALIBRATION = "calibration"

# The adaptive model selects one of these level gains for each series.
_CANDIDATE_GAINS = np.array([0.08, 0.15, 0.3, 0.5, 0.8])
# In standard deviations. A larger error is an outlier, unless the previous one also exceeded it with the same sign.
_OUTLIER_THRESHOLD = 2.5
_DRIFT_WEIGHT = 0.8


@dataclass(frozen=True)
class SmoothingGains:
    """Fraction of each forecast error applied to the level, slope and seasonal components."""

    level: float = 0.3
    slope: float = 0.01
    season: float = 0.15


def forecast_holt_winters(
    sales: DataFrame, months: int = 12, gains: SmoothingGains = SmoothingGains()
) -> DataFrame:
    """Forecast with Holt-Winters and fixed ``gains``, initialised from each series' first 12 consecutive months."""

    def extrapolate(logs: np.ndarray, _: pa.RecordBatch) -> list[np.ndarray]:
        row_idx = np.arange(len(logs))[:, None]
        is_observed = ~np.isnan(logs)
        ends_full_year = ~np.isnan(sliding_windows(logs, 11, 0)).any(axis=-1)
        init_end = ends_full_year.argmax(axis=1)
        last_idx = is_observed.cumsum(axis=1).argmax(axis=1)
        first_year = init_end[:, None] - np.arange(12)
        level = np.where(
            ends_full_year.any(axis=1), logs[row_idx, first_year].mean(axis=1), np.nan
        )
        slope = np.zeros(len(logs))
        season = np.zeros((len(logs), 12))
        season[row_idx, first_year % 12] = logs[row_idx, first_year] - level[:, None]
        for t in range(12, logs.shape[1]):
            is_active = (init_end < t) & (t <= last_idx)
            error = np.where(
                is_active & is_observed[:, t],
                logs[:, t] - (level + slope + season[:, t % 12]),
                0.0,
            )
            level += is_active * slope + gains.level * error
            slope += gains.slope * error
            season[:, t % 12] += gains.season * error
        horizons = np.arange(1, months + 1)
        return [
            level[:, None]
            + horizons * slope[:, None]
            + season[row_idx, (last_idx[:, None] + horizons) % 12]
        ]

    candidates = (
        build_log_histories(sales)
        .where(col("observations") >= 12)
        .drop(SERIES_TIMELINE.name)
    )
    return (
        _explode_horizons(fit(candidates, extrapolate, ["path"]), col("last_month"))
        .where(col("log_forecast").isNotNull())
        .select(
            *SERIES, "horizon", DATE, clipped_exp(col("log_forecast")).alias("forecast")
        )
    )


def forecast_with_intervals(
    sales: DataFrame, months: int = 6, coverage: float = 0.8, min_observations: int = 42
) -> DataFrame:
    """Forecast the next ``months`` of each series and backtest its last ``months``, with prediction intervals.

    Forecasts in the 'backtest' phase are fitted with those months held out, and include the ``actual`` and
    ``year_earlier`` values. Interval widths are calibrated across all series, as in split conformal
    prediction, using a third forecast of the months before the backtest.
    """
    if min_observations <= 2 * months:
        raise ValueError(
            "A series needs more observations than backtest and calibration hold back"
        )
    phases = lit([FUTURE, BACKTEST, _CALIBRATION])
    month_range = sequence(col("origin") - 11, col("origin") + months)
    positive_sales = transform(
        month_range,
        lambda month: when(
            SERIES_TIMELINE.cents(month) > 0, SERIES_TIMELINE.amount(month)
        ),
    )
    runs = (
        build_log_histories(sales)
        .where(col("observations") >= min_observations)
        .select("*", posexplode(phases).alias("steps_back", "phase"))
        .withColumn("origin", col("last_month") - months * col("steps_back"))
        .withColumn("recent", map_from_arrays(month_range, positive_sales))
        .drop(SERIES_TIMELINE.name)
    )
    paths = fit(runs, partial(adaptive_path, months=months), ["path", "noise"])
    forecasts = checkpoint_to_storage(
        _explode_horizons(paths, col("origin")).select(
            *SERIES,
            "phase",
            "horizon",
            DATE,
            "log_forecast",
            col("noise")[0].alias("noise"),
            try_element_at("recent", col(MONTH_NO)).alias("actual"),
            try_element_at("recent", col(MONTH_NO) - 12).alias("year_earlier"),
        )
    )
    scaled_error = F.abs(log("actual") - col("log_forecast")) / col("noise")
    widths = (
        forecasts.where(col("phase") == _CALIBRATION)
        .groupBy("horizon")
        .agg(percentile_approx(scaled_error, coverage).alias("width"))
        .fillna(NormalDist().inv_cdf((1 + coverage) / 2), ["width"])
    )
    centre = col("log_forecast")
    margin = col("width") * col("noise")
    return salted_join(
        forecasts.where(col("phase") != _CALIBRATION), widths, ["horizon"], SERIES
    ).select(
        *SERIES,
        "phase",
        "horizon",
        DATE,
        "actual",
        clipped_exp(centre).alias("forecast"),
        clipped_exp(centre - margin).alias("low"),
        clipped_exp(centre + margin).alias("high"),
        "year_earlier",
    )


def score_backtest(forecasts: DataFrame) -> DataFrame:
    """Compute model and seasonal naive median errors and interval coverage, per horizon and overall (null)."""

    def median_error(estimate_col: str) -> Column:
        return percentile_approx(F.abs(ratio(estimate_col, "actual") - 1), 0.5)

    return (
        forecasts.where(col("phase") == BACKTEST)
        .dropna(subset=["actual", "year_earlier"])
        .rollup("horizon")
        .agg(
            count("*").alias("forecasts"),
            median_error("forecast").alias("median_error"),
            median_error("year_earlier").alias("naive_median_error"),
            avg(col("actual").between(col("low"), col("high")).cast("int")).alias(
                "coverage"
            ),
        )
    )


def adaptive_path(
    logs: np.ndarray, series: pa.RecordBatch, months: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' log forecasts for the ``months`` after its ``origin``, and its noise estimate.

    Used as a ``fit`` routine. The model has fixed seasonality, constant drift and a level that is robust to
    outliers but tracks level shifts. Data after the origin is masked, and the forecasts are NaN if there
    is no positive value up to the origin.
    """
    origin = (series["origin"].to_numpy() - series["start"].to_numpy())[:, None]
    logs = np.where(np.arange(logs.shape[1]) <= origin, logs, np.nan)
    season = estimate_seasonal_effects(logs)
    adjusted = logs - season
    drift = (
        _DRIFT_WEIGHT
        * np.nan_to_num(median(adjusted - sliding_windows(adjusted, 12, 0)[..., 0]))[
            :, None
        ]
        / 12
    )
    detrended = adjusted - drift * np.arange(logs.shape[1])
    threshold = _OUTLIER_THRESHOLD * estimate_noise_from_diffs(adjusted)

    level = np.full((len(logs), len(_CANDIDATE_GAINS)), np.nan)
    prev_excess = np.zeros_like(level)
    loss = np.zeros_like(level)
    for value in detrended.T[:, :, None]:
        level = np.where(np.isnan(level), value, level)
        error = np.nan_to_num(value - level)
        clipped_error = np.clip(error, -threshold, threshold)
        is_shift = (error - clipped_error) * prev_excess > 0
        level += np.where(is_shift, error, _CANDIDATE_GAINS * clipped_error)
        prev_excess = np.where(
            np.isnan(value), prev_excess, (error - clipped_error) * ~is_shift
        )
        loss += clipped_error**2

    row_idx = np.arange(len(logs))
    best_idx = loss.argmin(axis=1)
    noise = np.fmax(
        np.sqrt(loss[row_idx, best_idx] / np.sum(~np.isnan(logs), axis=1).clip(1)),
        MIN_NOISE,
    )
    future_idx = origin + np.arange(1, months + 1)
    return (
        level[row_idx, best_idx, None]
        + drift * future_idx
        + season[row_idx[:, None], future_idx % 12],
        noise[:, None],
    )


def _explode_horizons(paths: DataFrame, origin: Column) -> DataFrame:
    return (
        paths.select("*", posexplode("path").alias("horizon", "log_forecast"))
        .withColumn("horizon", col("horizon") + 1)
        .withColumn(MONTH_NO, origin + col("horizon"))
        .withColumn(DATE, month_index_to_date(col(MONTH_NO)))
    )

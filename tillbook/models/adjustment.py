"""Seasonal adjustment with calendar effects, outliers, level shifts and moving seasonality.

The model is multiplicative and broadly follows X-11 with regression pre-adjustment (Findley et al.,
1998): components are estimated in turn over a fixed number of iterations, with extreme months clipped.
"""

import numpy as np
import pyarrow as pa
from dateutil.easter import easter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillbook.functions.ratios import ratio
from tillbook.models.histories import at_month, fit, clipped_exp, build_log_histories
from tillbook.models.smoothers import (
    reshape_by_year,
    estimate_seasonal_effects,
    median,
    moving_average,
    estimate_noise_from_diffs,
    sliding_windows,
)
from tillbook.operators.series import MONTH_NO, VALUE_COLUMNS, explode_observations

# The 3x5 seasonal moving average over years, and a triangular 13-month average for the trend.
_SEASON_WEIGHTS = np.convolve(np.ones(3), np.ones(5))
_TREND_WEIGHTS = np.convolve(np.ones(7), np.ones(7))

# In standard deviations of the series' noise.
_DAMPING_THRESHOLD = 2.5
_OUTLIER_THRESHOLD = 4.0

_SHIFT_MONTHS = 6
_EASTER_SHOPPING_DAYS = 8
_T_STAT_THRESHOLD = 2.5
_NUM_ITERATIONS = 3
# Estimating seasonality requires repeat observations of a calendar month. Three full years give 24 repeats.
_REPEATS_FOR_FULL_EVIDENCE = 24


def seasonally_adjust(sales: DataFrame) -> DataFrame:
    """Decompose each value into ``trend``, ``seasonal_factor``, ``calendar_factor`` and ``irregular``.

    ``adjusted_sales`` is sales divided by the seasonal and calendar factors. Outliers and level shifts are
    excluded from the factors but remain in the adjusted values, and ``outlier`` gives their type.

    Every value is adjusted. Factors shrink towards 1 for series with few repeated positive observations of the
    same calendar months; ``evidence`` is the weight applied, from 0 (full shrinkage) to 1 (none).
    """
    month = col(MONTH_NO)
    effects = ("trend", "seasonal_factor", "calendar_factor")
    is_extreme = F.abs(at_month("score", month)) > _OUTLIER_THRESHOLD
    outlier_type = when(at_month("shift", month) != 0, "level_shift").when(
        is_extreme, "additive"
    )
    return (
        explode_observations(
            fit(
                build_log_histories(sales),
                _decompose,
                [*effects, "shift", "score", "evidence"],
            )
        )
        .select(
            *VALUE_COLUMNS,
            *(clipped_exp(at_month(effect, month)).alias(effect) for effect in effects),
            outlier_type.alias("outlier"),
            col("evidence")[0].alias("evidence"),
        )
        .withColumn(
            "adjusted_sales",
            ratio("sales", col("seasonal_factor") * col("calendar_factor")),
        )
        .withColumn("irregular", ratio("adjusted_sales", "trend"))
    )


def _decompose(logs: np.ndarray, series: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    regressors = _calendar_regressors(
        series["start"].to_numpy()[:, None] + np.arange(logs.shape[1])
    )
    year_counts = np.sum(~np.isnan(reshape_by_year(logs)), axis=1)
    evidence = np.minimum(
        np.maximum(year_counts - 1, 0).sum(axis=1, keepdims=True)
        / _REPEATS_FOR_FULL_EVIDENCE,
        1,
    )
    stable_seasonal = estimate_seasonal_effects(logs)
    seasonal = stable_seasonal
    calendar = np.zeros_like(logs)
    for _ in range(_NUM_ITERATIONS):
        adjusted = logs - seasonal - calendar
        sigma = estimate_noise_from_diffs(adjusted)
        shifts = _detect_level_shifts(adjusted, sigma)
        cum_shifts = np.cumsum(shifts, axis=1)
        rolling_median = median(sliding_windows(adjusted - cum_shifts, 3, 3))
        limit = _DAMPING_THRESHOLD * sigma
        clipped = rolling_median + np.clip(
            adjusted - cum_shifts - rolling_median, -limit, limit
        )
        trend = moving_average(clipped, _TREND_WEIGHTS)
        residuals = clipped - trend + calendar
        calendar = _fit_calendar_effect(residuals, regressors, sigma)
        drift = moving_average(
            reshape_by_year(residuals - calendar + seasonal - stable_seasonal),
            _SEASON_WEIGHTS,
        )
        pattern = reshape_by_year(stable_seasonal) + np.nan_to_num(drift)
        # Normalise the factors to a mean of 1 so that annual totals are approximately preserved.
        seasonal = (
            pattern - np.log(np.exp(pattern).mean(axis=2, keepdims=True))
        ).reshape(logs.shape)
    z_score = (logs - trend - cum_shifts - seasonal - calendar) / sigma
    return (
        trend + cum_shifts,
        evidence * seasonal,
        evidence * calendar,
        evidence * shifts,
        evidence * z_score,
        evidence,
    )


def _detect_level_shifts(adjusted: np.ndarray, sigma: np.ndarray) -> np.ndarray:
    """Return the size of the level shift (an abrupt, sustained change) starting in each month, or 0 if none."""
    median_before = median(sliding_windows(adjusted, _SHIFT_MONTHS, 0)[..., :-1])
    median_after = median(sliding_windows(adjusted, 0, _SHIFT_MONTHS - 1))
    shift = median_after - median_before
    jump = np.sign(shift) * np.diff(adjusted, prepend=np.nan)
    # Distinguishing a level shift from an outlier requires enough observations on both sides.
    n_observed = np.sum(
        ~np.isnan(sliding_windows(adjusted, _SHIFT_MONTHS, _SHIFT_MONTHS - 1)), axis=-1
    )
    is_candidate = (np.minimum(np.abs(shift), jump) > _OUTLIER_THRESHOLD * sigma) & (
        n_observed > _SHIFT_MONTHS + 2
    )
    fit_error = np.where(is_candidate, np.abs(jump - np.abs(shift)), np.nan)
    return np.where(
        fit_error == np.fmin.reduce(sliding_windows(fit_error, 3, 3), axis=-1),
        shift,
        0.0,
    )


def _fit_calendar_effect(
    residuals: np.ndarray, regressors: np.ndarray, sigma: np.ndarray
) -> np.ndarray:
    """Fit each series' calendar effect by least squares, keeping only the significant coefficients."""
    design = regressors * ~np.isnan(residuals)[:, :, None]
    gram_inv = np.linalg.inv(
        design.transpose(0, 2, 1) @ design + 1e-6 * np.eye(regressors.shape[2])
    )
    coefficients = np.einsum(
        "sij,sj->si",
        gram_inv,
        np.einsum("stj,st->sj", design, np.nan_to_num(residuals)),
    )
    std_errors = sigma * np.sqrt(np.einsum("sii->si", gram_inv))
    return np.einsum(
        "stj,sj->st",
        regressors,
        coefficients * (np.abs(coefficients) > _T_STAT_THRESHOLD * std_errors),
    )


def _calendar_regressors(month_numbers: np.ndarray) -> np.ndarray:
    """Build monthly regressors for trading days (weekdays vs. weekends), leap years and Easter shopping days.

    Each is centred on its long-run mean for the calendar month, since the seasonal factor captures that mean.
    """
    month_range = np.arange(month_numbers.min(), month_numbers.max() + 1)
    year, month = np.divmod(month_range, 12)
    start, next_start = (
        (np.datetime64("0000-01") + month_range + step).astype("datetime64[D]")
        for step in (0, 1)
    )
    days = (next_start - start).astype(int)
    weekdays = np.busday_count(start, next_start)
    mean_march_share = np.mean([_easter_share_in_march(y) for y in range(1900, 2100)])
    march_deviation = (
        np.array([_easter_share_in_march(y) for y in np.clip(year, 1, 9999)])
        - mean_march_share
    )
    columns = (
        weekdays - 2.5 * (days - weekdays),
        np.where(month == 1, days - 28.25, 0.0),
        np.select([month == 2, month == 3], [march_deviation, -march_deviation]),
    )
    return np.stack(columns, axis=1)[month_numbers - month_range[0]]


def _easter_share_in_march(year: int) -> float:
    easter_sunday = easter(int(year))
    days_in_april = (
        0
        if easter_sunday.month == 3
        else min(easter_sunday.day - 1, _EASTER_SHOPPING_DAYS)
    )
    return 1 - days_in_april / _EASTER_SHOPPING_DAYS

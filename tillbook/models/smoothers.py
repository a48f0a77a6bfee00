"""Robust smoothers for matrices of series, with NaN for missing values."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
# Lower bound on a series' noise estimate, in log units.
MIN_NOISE = 1e-3


def median(values: np.ndarray, axis: int = -1) -> np.ndarray:
    """Like ``np.nanmedian``, but much faster on many short slices, and does not warn on all-NaN slices."""
    sorted_values = np.sort(values, axis=axis)
    count = np.sum(~np.isnan(values), axis=axis, keepdims=True)
    low, high = (
        np.take_along_axis(sorted_values, idx, axis)
        for idx in ((count - 1) // 2, count // 2)
    )
    return np.squeeze((low + high) / 2, axis)


def reshape_by_year(series: np.ndarray) -> np.ndarray:
    """Return a view indexed by series, year and month."""
    return series.reshape(len(series), -1, 12)


def sliding_windows(values: np.ndarray, before: int, after: int) -> np.ndarray:
    """Return the window around each element along axis 1 as a new last axis, padded with NaN at the edges."""
    padding = [(0, 0), (before, after), *[(0, 0)] * (values.ndim - 2)]
    return sliding_window_view(
        np.pad(values, padding, constant_values=np.nan), before + after + 1, axis=1
    )


def moving_average(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the centred weighted moving average along axis 1, ignoring NaN."""
    windows = sliding_windows(values, len(weights) // 2, len(weights) // 2)
    is_observed = ~np.isnan(windows)
    total_weight = is_observed @ weights
    return (
        np.where(is_observed, windows, 0.0)
        @ weights
        / np.where(total_weight > 0, total_weight, np.nan)
    )


def estimate_noise(residuals: np.ndarray) -> np.ndarray:
    """Return each row's robust standard deviation around zero as a column vector."""
    return np.fmax(MAD_TO_SIGMA * median(np.abs(residuals)), MIN_NOISE)[:, None]


def estimate_noise_from_diffs(series: np.ndarray) -> np.ndarray:
    """Estimate each row's noise from its month-to-month differences, for robustness to trends and level shifts."""
    return estimate_noise(np.diff(series) / np.sqrt(2))


def estimate_seasonal_effects(logs: np.ndarray) -> np.ndarray:
    """Estimate one additive effect per calendar month, repeated along each series; 0 for months never observed."""
    season = np.zeros_like(logs)
    for _ in range(2):
        residuals = logs - season - median(sliding_windows(logs - season, 6, 6))
        month_medians = median(reshape_by_year(residuals), axis=1)[:, None]
        deviations = reshape_by_year(residuals) - month_medians
        threshold = 2 * estimate_noise(deviations.reshape(logs.shape))[:, :, None]
        counts = np.sum(~np.isnan(deviations), axis=1, keepdims=True)
        refinement = np.nansum(
            np.clip(deviations, -threshold, threshold), axis=1, keepdims=True
        ) / np.maximum(counts, 1)
        reshape_by_year(season)[:] += np.nan_to_num(month_medians) + refinement
    return season

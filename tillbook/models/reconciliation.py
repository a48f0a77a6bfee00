"""Forecast reconciliation across the category hierarchy within each area."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, posexplode, transform

from tillbook.functions.months import month_index_to_date, month_index
from tillbook.models.forecasts import adaptive_path
from tillbook.models.histories import fit, clipped_exp, build_log_histories
from tillbook.models.matrices import to_lists, to_matrix
from tillbook.models.smoothers import MAD_TO_SIGMA
from tillbook.operators.hierarchy import category_paths
from tillbook.operators.joins import salted_join
from tillbook.operators.series import SERIES_TIMELINE, drop_null_sales
from tillbook.schema import AREA, DATE, LABEL, SERIES
from tillbook.storage import checkpoint_to_storage

# Half-life of the recency weights used to estimate a parent's typical remainder.
_HALF_LIFE_MONTHS = 12
_MIN_MONTHS_FOR_REMAINDER = 3
# Relative uncertainty added to a base forecast for each month without a positive value.
_UNCERTAINTY_PER_MISSING_MONTH = 0.05
# The sum of the children may exceed the parent by this fraction due to rounding alone.
_ROUNDING_TOLERANCE = 1e-3
_CENT = 0.01

_RECONCILED_SCHEMA = (
    "area_id bigint, kind_of_business string, origin int, category_id bigint, silent_months int, "
    "base_forecast array<double>, parent_label string, forecast array<double>, remainder array<double>, "
    "consistent_history boolean"
)


def forecast_reconciled(
    sales: DataFrame, categories: DataFrame, months: int = 12
) -> DataFrame:
    """Compute reconciled forecasts of every non-empty series for the ``months`` after its area's last observation.

    A series' ``parent_label`` is the nearest ancestor that its area also reports. Areas report only some
    categories, so a parent's ``forecast`` is the sum of its children's plus a non-negative ``remainder`` for
    unreported categories. Each ``base_forecast`` is adjusted to meet this constraint by weighted least
    squares, with weights based on its noise. Labels outside the hierarchy keep their base forecast.

    The more months since a series' last positive value (``silent_months``), the more it may be adjusted. A
    series with no positive values has a base forecast of zero. ``consistent_history`` is false for a parent
    whose children usually summed to more than it, so their forecasts cannot both add up and match their history.

    Series are fitted without repartitioning by area. Only one row per category is then shuffled to the area's task.
    """

    def build_history_and_forecast(
        logs: np.ndarray, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, ...]:
        origin_idx = (batch["origin"].to_numpy() - batch["start"].to_numpy())[:, None]
        reversed_idx = origin_idx - np.arange(origin_idx.max() + 1)
        clipped_idx = reversed_idx.clip(0, logs.shape[1] - 1)
        history = np.where(
            reversed_idx == clipped_idx,
            np.exp(np.take_along_axis(logs, clipped_idx, axis=1)),
            np.nan,
        )
        return history, *adaptive_path(logs, batch, months)

    origin = col("origin")
    origins = (
        drop_null_sales(sales)
        .groupBy(AREA)
        .agg(month_index(F.max(DATE)).alias("origin"))
    )
    histories = salted_join(
        build_log_histories(sales).drop(SERIES_TIMELINE.name),
        origins,
        [AREA],
        spread_by=[LABEL],
    )
    inactive_months = origin - col("last_month")
    base = fit(histories, build_history_and_forecast, ["past", "path", "noise"]).select(
        *SERIES,
        origin,
        "past",
        inactive_months.alias("silent_months"),
        (col("noise")[0] + _UNCERTAINTY_PER_MISSING_MONTH * inactive_months).alias(
            "doubt"
        ),
        transform("path", lambda log: coalesce(clipped_exp(log), lit(0.0))).alias(
            "base_forecast"
        ),
    )
    with_categories = checkpoint_to_storage(
        salted_join(base, category_paths(categories), [LABEL], [AREA], "left")
    )
    is_classified = col("category_id").isNotNull()
    reconciled = (
        with_categories.where(is_classified)
        .groupBy(AREA)
        .applyInArrow(_reconcile_area, _RECONCILED_SCHEMA)
    )
    unclassified = with_categories.where(~is_classified).withColumn(
        "forecast", col("base_forecast")
    )
    horizon_idx = col("place")
    return (
        reconciled.unionByName(unclassified, allowMissingColumns=True)
        .select("*", posexplode("base_forecast").alias("place", "base"))
        .select(
            *SERIES,
            "category_id",
            "parent_label",
            (horizon_idx + 1).alias("horizon"),
            month_index_to_date(origin + horizon_idx + 1).alias(DATE),
            col("base").alias("base_forecast"),
            get("forecast", horizon_idx).alias("forecast"),
            get("remainder", horizon_idx).alias("remainder"),
            "silent_months",
            "consistent_history",
        )
    )


def _reconcile_area(series: pa.Table) -> pa.Table:
    base, history = (
        to_matrix(series[name].combine_chunks()) for name in ("base_forecast", "past")
    )
    idx_by_category = {
        category: idx for idx, category in enumerate(series["category_id"].to_pylist())
    }
    parent_idx = [
        next(
            (
                idx_by_category[ancestor]
                for ancestor in ancestors
                if ancestor in idx_by_category
            ),
            None,
        )
        for ancestors in series["ancestors"].to_pylist()
    ]
    children = np.equal.outer(np.arange(len(base)), parent_idx).astype(float)
    # Each row of the constraint matrix computes one series minus the sum of its children.
    constraints = np.eye(len(base)) - children
    is_parent = children.any(axis=1)

    share, spread = _remainder_shares(constraints, history)
    uncertainty = series["doubt"].to_numpy()[:, None]
    # A parent with no positive values gets a large standard error, so its children determine its forecast.
    base_std = (
        np.where(
            np.isnan(uncertainty),
            is_parent[:, None] * 100 * base.max(axis=0),
            uncertainty * base,
        )
        + _CENT
    )
    prior_mean = np.maximum(share, 0) * base
    prior_std = np.where(is_parent[:, None], spread * base, np.nan)
    by_month = zip(base.T, base_std.T, prior_mean.T, prior_std.T)
    remainders = np.column_stack(
        [_solve_remainders(constraints, *month_args) for month_args in by_month]
    )

    is_consistent = pa.array(
        share[:, 0] >= -_ROUNDING_TOLERANCE, mask=~is_parent | np.isnan(share[:, 0])
    )
    return (
        series.select([*SERIES, "origin", "category_id", "silent_months"])
        .append_column("base_forecast", to_lists(base))
        .append_column(
            "parent_label", series[LABEL].take(pa.array(parent_idx, pa.int32()))
        )
        .append_column(
            "forecast", to_lists(np.linalg.inv(constraints).round() @ remainders)
        )
        .append_column(
            "remainder", to_lists(np.where(is_parent[:, None], remainders, np.nan))
        )
        .append_column("consistent_history", is_consistent)
    )


def _solve_remainders(
    constraints: np.ndarray,
    base: np.ndarray,
    base_std: np.ndarray,
    prior_mean: np.ndarray,
    prior_std: np.ndarray,
) -> np.ndarray:
    """Solve for each series' remainder (its value minus the sum of its children) in one month.

    Remainders are shrunk towards ``prior_mean`` unless their ``prior_std`` is NaN. The most negative
    remainder is fixed at zero and the system is solved again, until none is negative.
    """
    is_fixed = np.zeros(len(base), bool)
    while True:
        is_constrained = is_fixed | ~np.isnan(prior_std)
        weighted = constraints[is_constrained] * base_std**2
        covariance = weighted @ constraints[is_constrained].T + np.diag(
            np.where(is_fixed, 0, prior_std)[is_constrained] ** 2
        )
        # Regularise to avoid a singular matrix when one series is much larger than its related series.
        covariance += 1e-12 * np.diag(np.diag(covariance))
        imbalance = (constraints @ base - np.where(is_fixed, 0, prior_mean))[
            is_constrained
        ]
        remainders = np.where(
            is_fixed,
            0,
            constraints @ (base - weighted.T @ np.linalg.solve(covariance, imbalance)),
        )
        if not (remainders < 0).any():
            return remainders
        is_fixed[np.nanargmin(remainders)] = True


def _remainder_shares(
    constraints: np.ndarray, history: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the typical share of each series not covered by its children, and its current uncertainty.

    Uses the months in which the series and all its children reported, weighted by recency. Both results
    are NaN if there are too few such months.
    """
    is_complete = np.abs(constraints) @ np.isnan(history) == 0
    is_complete &= is_complete.sum(axis=1, keepdims=True) >= _MIN_MONTHS_FOR_REMAINDER
    shares = (
        constraints @ np.nan_to_num(history) / np.where(is_complete, history, np.nan)
    )
    months_since = is_complete.argmax(axis=1, keepdims=True)
    weights = is_complete * 0.5 ** (
        (np.arange(history.shape[1]) - months_since).clip(0) / _HALF_LIFE_MONTHS
    )
    share = _weighted_median(shares, weights)
    spread = MAD_TO_SIGMA * _weighted_median(np.abs(shares - share), weights)
    return share, spread + _UNCERTAINTY_PER_MISSING_MONTH * months_since


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted median of each row as a column vector."""
    order = np.argsort(values, axis=1)
    cumulative_weights = np.take_along_axis(weights, order, axis=1).cumsum(axis=1)
    median_idx = (cumulative_weights >= cumulative_weights[:, -1:] / 2).argmax(
        axis=1, keepdims=True
    )
    return np.take_along_axis(
        values, np.take_along_axis(order, median_idx, axis=1), axis=1
    )

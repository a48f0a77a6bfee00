"""Imputation of suppressed values."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
)

from tillbook.functions.months import month_index_to_date
from tillbook.models.histories import at_month, fit, clipped_exp, build_log_histories
from tillbook.models.smoothers import (
    estimate_seasonal_effects,
    median,
    estimate_noise_from_diffs,
    sliding_windows,
)
from tillbook.operators.joins import SMALL_SALT_BUCKETS, salted_join
from tillbook.operators.series import MONTH_NO, SERIES_TIMELINE
from tillbook.schema import AREA, DATE, LABEL, SERIES
from tillbook.storage import checkpoint_to_storage

_LEVEL_WEIGHTS = 0.7 ** np.abs(np.arange(-8, 9))
_DAMPING_THRESHOLD = 2.0
# Shrinks an area's mean monthly residual towards zero, as if this many extra series had a zero residual.
_PRIOR_SERIES_COUNT = 4


def holdout(one_in: int) -> Callable[[Column], Column]:
    """Return a predicate that holds out one month in ``one_in``, staggered by label so areas keep other series."""
    return lambda month: (month + 1 + length(LABEL)) % one_in == 0


def impute_gaps(
    sales: DataFrame,
    hide: Callable[[Column], Column] | None = None,
    min_observations: int = 36,
) -> DataFrame:
    """Compute an ``estimate`` for each gap between a series' first and last unmasked positive value.

    The estimate is the series' level plus its seasonal effect, adjusted by that month's residuals of the
    other series in the area. For evaluation, positive values in months matching the ``hide`` predicate are
    held out from every model and also imputed, with the true value in ``actual``.
    """

    def needs_imputation(month: Column) -> Column:
        return at_month("surprises", month).isNull() & coalesce(
            SERIES_TIMELINE.cents(month) > 0, lit(True)
        )

    def build_gap_struct(month: Column) -> Column:
        return struct(
            month.alias(MONTH_NO),
            SERIES_TIMELINE.amount(month).alias("actual"),
            at_month("expected", month).alias("expected"),
        )

    observations = col("observations")
    has_enough_data = (observations >= min_observations) | (
        size(SERIES_TIMELINE.positive()) >= min_observations
    )
    histories = build_log_histories(sales, hide).where(
        has_enough_data & (observations >= 2)
    )
    gap_structs = transform(
        F.filter(sequence("first_month", "last_month"), needs_imputation),
        build_gap_struct,
    )
    fitted = checkpoint_to_storage(
        fit(histories, _fit_seasonal_baseline, ["expected", "surprises"]).select(
            *SERIES, "start", "surprises", gap_structs.alias("gaps")
        )
    )
    area_residuals = (
        fitted.select(AREA, "start", posexplode("surprises").alias("place", "surprise"))
        .groupBy(AREA, (col("start") + col("place")).alias(MONTH_NO))
        .agg(
            (F.sum("surprise") / (count("surprise") + _PRIOR_SERIES_COUNT)).alias(
                "surprise"
            )
        )
    )
    gaps = fitted.select(*SERIES, inline("gaps"))
    estimate = clipped_exp(col("expected") + coalesce("surprise", lit(0.0)))
    return salted_join(
        gaps, area_residuals, [AREA, MONTH_NO], [LABEL], "left", SMALL_SALT_BUCKETS
    ).select(
        *SERIES,
        month_index_to_date(col(MONTH_NO)).alias(DATE),
        "actual",
        estimate.alias("estimate")
    )


def _fit_seasonal_baseline(
    logs: np.ndarray, _: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' monthly fitted values (level plus seasonal effect) and clipped residuals."""
    season = estimate_seasonal_effects(logs)
    adjusted = logs - season
    threshold = _DAMPING_THRESHOLD * estimate_noise_from_diffs(adjusted)
    # A moving median preserves level shifts, and clipping deviations from it limits the influence of outliers.
    moving_median = median(sliding_windows(adjusted, 3, 3))
    radius = len(_LEVEL_WEIGHTS) // 2
    deviations = np.clip(
        sliding_windows(adjusted, radius, radius) - moving_median[..., None],
        -threshold[..., None],
        threshold[..., None],
    )
    total_weight = ~np.isnan(deviations) @ _LEVEL_WEIGHTS
    level = moving_median + np.nan_to_num(deviations) @ _LEVEL_WEIGHTS / np.maximum(
        total_weight, 1e-9
    )
    months = np.arange(logs.shape[1])
    interpolated = np.array(
        [
            np.interp(months, months[~np.isnan(row)], row[~np.isnan(row)])
            for row in level
        ]
    )
    return interpolated + season, np.clip(adjusted - level, -threshold, threshold)

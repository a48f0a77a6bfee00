"""Three methods for separating a fixed seasonal pattern from a series' trend."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    exp,
    get,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    regr_sxx,
    regr_sxy,
    regr_syy,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from tillbook.functions.ratios import ratio
from tillbook.models.histories import fit, build_log_histories
from tillbook.models.smoothers import reshape_by_year, median
from tillbook.operators.rolling import moving_sum
from tillbook.operators.series import (
    MONTH_NO,
    SERIES_TIMELINE,
    VALUE_COLUMNS,
    build_sortable_timelines,
    explode_observations,
)
from tillbook.schema import SERIES


def classical_decomposition(sales: DataFrame) -> DataFrame:
    """Decompose each value into trend * seasonal factor * irregular, using the ratio to a centred moving average.

    The trend is null within six months of a gap. Factors average 1, and are null for a series unless
    every calendar month has a positive factor.
    """
    series_window = Window.partitionBy(*SERIES)
    month_window = Window.partitionBy(*SERIES, "month")
    # 2x12 moving average: the 12-month sums ending five and six months ahead give the correct 13-month weights.
    trend = (moving_sum(-6, 5) + moving_sum(-5, 6)) / 100 / 24
    detrended = when(col("trend") > 0, ratio("sales", "trend"))
    monthly_factor = when(
        (col(MONTH_NO) == col("first_seen")) & (col("raw") > 0), col("raw")
    )
    factor = when(
        count(monthly_factor).over(series_window) == 12,
        ratio("raw", avg(monthly_factor).over(series_window)),
    )
    return (
        explode_observations(build_sortable_timelines(sales))
        .select(
            *VALUE_COLUMNS,
            MONTH_NO,
            trend.alias("trend"),
            pmod(MONTH_NO, 12).alias("month"),
        )
        .withColumns(
            {
                "raw": avg(detrended).over(month_window),
                "first_seen": F.min(MONTH_NO).over(month_window),
            }
        )
        .select(*VALUE_COLUMNS, "trend", factor.alias("seasonal_factor"))
        .withColumn("adjusted_sales", ratio("sales", "seasonal_factor"))
        .withColumn(
            "irregular", when(col("trend") > 0, ratio("adjusted_sales", "trend"))
        )
    )


def fit_median_polish(
    sales: DataFrame, iterations: int = 10, min_years: int = 3
) -> DataFrame:
    """Fit 12 seasonal factors per series, with product 1, by Tukey's median polish of log values by year and month."""

    def polish(logs: np.ndarray, _: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        residuals = reshape_by_year(logs)
        effects = np.zeros((len(logs), 12))
        for _ in range(iterations):
            residuals = residuals - median(residuals, axis=2)[:, :, None]
            month_medians = median(residuals, axis=1)
            residuals = residuals - month_medians[:, None]
            effects += month_medians
        counts = np.sum(~np.isnan(residuals), axis=1, dtype=float)
        return np.exp(effects - effects.mean(axis=1, keepdims=True)), counts

    candidates = build_log_histories(sales).where(col("observations") >= 12 * min_years)
    return (
        fit(candidates.drop(SERIES_TIMELINE.name), polish, ["factors", "counts"])
        .where(array_min("counts") >= min_years)
        .select(
            *SERIES, "counts", posexplode("factors").alias("place", "seasonal_factor")
        )
        .select(
            *SERIES,
            (col("place") + 1).cast("tinyint").alias("month"),
            get("counts", "place").cast("int").alias("observations"),
            "seasonal_factor",
        )
    )


def fit_trend_regression(sales: DataFrame, min_years: int = 2) -> DataFrame:
    """Regress each series' log values on time by least squares, with one intercept per calendar month.

    With month intercepts the slope is the pooled within-month slope, so two aggregations give the exact
    fit. All three results are multiplicative: annual growth, seasonal peak-to-trough ratio and typical error.
    """
    x = col(MONTH_NO).cast("double")
    y = log(SERIES_TIMELINE.value(col(MONTH_NO)))
    monthly_stats = (
        explode_observations(build_sortable_timelines(sales))
        .where(SERIES_TIMELINE.cents(col(MONTH_NO)) > 0)
        .groupBy(*SERIES, pmod(MONTH_NO, 12))
        .agg(
            count("*").alias("count"),
            struct(avg(x).alias("x"), avg(y).alias("y")).alias("mean"),
            regr_sxx(y, x).alias("xx"),
            regr_sxy(y, x).alias("xy"),
            regr_syy(y, x).alias("yy"),
        )
    )
    slope = col("slope")
    intercepts = transform("means", lambda mean: mean["y"] - slope * mean["x"])
    squared_error = greatest(col("yy") - slope * col("xy"), lit(0.0))
    return (
        monthly_stats.where(col("count") >= min_years)
        .groupBy(*SERIES)
        .agg(
            collect_list("mean").alias("means"),
            *(F.sum(c).alias(c) for c in ("count", "xx", "xy", "yy")),
        )
        .where(size("means") == 12)
        .withColumn("slope", ratio("xy", "xx"))
        .select(
            *SERIES,
            col("count").cast("int").alias("observations"),
            exp(12 * slope).alias("yearly_factor"),
            exp(array_max(intercepts) - array_min(intercepts)).alias("seasonal_swing"),
            exp(sqrt(squared_error / col("count"))).alias("error_factor"),
        )
    )

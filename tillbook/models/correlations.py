"""Pearson correlation between pairs of series, computed on their levels.

Spark joins each pair's timelines into a single row, and tasks correlate batches of these rows as matrices.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, posexplode

from tillbook.functions.months import month_index_to_date
from tillbook.functions.timelines import Timeline
from tillbook.models.matrices import map_matrices, to_matrix
from tillbook.operators.comparisons import (
    AREA_TOTAL,
    join_area_totals,
    build_listed_timelines,
)
from tillbook.operators.joins import salted_join
from tillbook.operators.labels import LIST_NAME, clean_list_entries
from tillbook.operators.series import SERIES_TIMELINE
from tillbook.schema import AREA, DATE, LABEL, SERIES
from tillbook.storage import checkpoint_to_storage

_PAIRED_TIMELINE = Timeline("partner")


def correlate_label_pairs(sales: DataFrame, lists: DataFrame) -> DataFrame:
    """Correlate each pair of labels in a list, per area, over their overlapping months.

    Pairs come from self-joining the list entries rather than the sales data. Each series is then joined once
    per pair that references it, so a long list is distributed across tasks as evenly as many short ones.
    """
    entries = clean_list_entries(lists)
    label_pairs = (
        entries.withColumnRenamed(LABEL, "label_a")
        .join(entries.withColumnRenamed(LABEL, "label_b"), LIST_NAME)
        .where(col("label_a") < col("label_b"))
    )
    series = checkpoint_to_storage(
        build_listed_timelines(sales, entries).select(*SERIES, SERIES_TIMELINE.name)
    )
    pairs = salted_join(
        series.toDF(AREA, "label_a", SERIES_TIMELINE.name),
        label_pairs,
        ["label_a"],
        spread_by=[AREA],
    ).join(series.toDF(AREA, "label_b", _PAIRED_TIMELINE.name), [AREA, "label_b"])
    key_cols = [LIST_NAME, AREA, "label_a", "label_b"]
    return _correlate_pairs(pairs, _PAIRED_TIMELINE, key_cols, _sum_all_months).select(
        *key_cols,
        col("counts")[0].cast("bigint").alias("shared_months"),
        col("correlations")[0].alias("correlation"),
    )


def correlate_with_total(
    sales: DataFrame, total_label: str, months: int = 24, min_paired: int = 18
) -> DataFrame:
    """Compute each series' rolling correlation with its area total over the trailing ``months`` calendar months."""
    return (
        _correlate_pairs(
            join_area_totals(sales, total_label),
            AREA_TOTAL,
            SERIES,
            partial(_sum_trailing_months, months),
        )
        .select("*", posexplode("counts").alias("place", "paired"))
        .where(col("paired") >= max(min_paired, 1))
        .select(
            *SERIES,
            month_index_to_date(col("start") + col("place")).alias(DATE),
            col("paired").cast("int").alias("paired_months"),
            get("correlations", "place").alias("correlation"),
        )
    )


def _correlate_pairs(
    pairs: DataFrame,
    other: Timeline,
    key_cols: Sequence[str],
    sum_terms: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Compute ``counts`` and ``correlations`` arrays, with one element per window that ``sum_terms`` aggregates."""

    def correlate(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sides = np.stack([to_matrix(batch["x"]), to_matrix(batch["y"])])
        count, x, y, xx, yy, xy = sum_terms(
            np.where(np.isnan(sides).any(axis=0), np.nan, sides)
        )
        denominator = np.sqrt(
            np.maximum((count * xx - x * x) * (count * yy - y * y), 0)
        )
        return count, np.clip(
            (count * xy - x * y) / np.where(denominator > 0, denominator, np.nan), -1, 1
        )

    calendar = SERIES_TIMELINE.calendar()
    aligned = pairs.select(
        *key_cols,
        SERIES_TIMELINE.start,
        SERIES_TIMELINE.along(calendar).alias("x"),
        other.along(calendar).alias("y"),
    )
    return map_matrices(
        aligned, correlate, inputs=["x", "y"], outputs=["counts", "correlations"]
    )


def _sum_all_months(sides: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            term.sum(axis=1, keepdims=True)
            for term in _correlation_terms(sides, np.fmax.reduce(sides, 2)[..., None])
        ]
    )


def _sum_trailing_months(months: int, sides: np.ndarray) -> np.ndarray:
    length = sides.shape[2]
    sums = np.zeros((6, *sides.shape[1:]))
    for lag in range(min(months, length)):
        for acc, term in zip(
            sums, _correlation_terms(sides[..., : length - lag], sides[..., lag:])
        ):
            acc[:, lag:] += term
    return sums


def _correlation_terms(sides: np.ndarray, origin: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each month's contribution to the count and the sums of x, y, xx, yy and xy, or zero if unpaired.

    Values are shifted by ``origin``, one of the observed values, so a constant series gives exactly zero and
    small changes in a large series are not lost to floating-point cancellation.
    """
    deviations = sides - origin
    is_paired = ~np.isnan(deviations[0])
    x, y = np.where(is_paired, deviations, 0.0)
    return is_paired, x, y, x * x, y * y, x * y

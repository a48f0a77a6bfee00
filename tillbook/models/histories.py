"""Log-transformed histories with one row per series, so that a task can fit many series as one matrix."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    exp,
    get,
    signum,
    size,
    transform,
    when,
)

from tillbook.functions.evaluation import pushdown_barrier
from tillbook.models.matrices import map_matrices, to_matrix
from tillbook.operators.profiles import latest_year
from tillbook.operators.series import SERIES_TIMELINE, build_timelines
from tillbook.schema import SERIES

# Takes a matrix of log values (one row per series, NaN for gaps) and the source batch of histories. Column 0
# is a series' ``start`` and the width is a multiple of 12. Returns one matrix per output, one row per series.
Routine = Callable[[np.ndarray, pa.RecordBatch], Sequence[np.ndarray]]

# Keeps exp() within the range of a double.
_MAX_EXPONENT = 700.0


def build_log_histories(
    sales: DataFrame, hide: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Extend ``build_timelines`` with ``logs``, the monthly log values from ``start`` (always a January).

    Entries are null for non-positive values and for months matching the ``hide`` predicate.
    ``observations``, ``first_month`` and ``last_month`` describe the non-null entries.
    """

    def log_value(month: Column) -> Column:
        log = F.log(SERIES_TIMELINE.value(month))
        return log if hide is None else when(~hide(month), log)

    usable_months = F.filter(
        SERIES_TIMELINE.calendar(), lambda _, idx: get("logs", idx).isNotNull()
    )
    return (
        build_timelines(sales)
        .withColumn("logs", transform(SERIES_TIMELINE.calendar(), log_value))
        .withColumn("usable", pushdown_barrier(usable_months))
        .select(
            *SERIES,
            SERIES_TIMELINE.name,
            SERIES_TIMELINE.start,
            "logs",
            size("usable").alias("observations"),
            array_min("usable").alias("first_month"),
            array_max("usable").alias("last_month"),
        )
    )


def fit(histories: DataFrame, routine: Routine, outputs: Sequence[str]) -> DataFrame:
    """Replace the ``logs`` column from ``build_log_histories`` with the routine's ``outputs`` arrays (NaN as null)."""
    return map_matrices(
        histories,
        lambda batch: routine(to_matrix(batch["logs"]), batch),
        ["logs"],
        outputs,
    )


def at_month(array_col: str, month: Column) -> Column:
    """Look up a month index in a monthly array column that begins at ``start``."""
    return get(array_col, month - col("start"))


def clipped_exp(exponent: Column) -> Column:
    """Compute exp(), clipping the exponent so that the result stays positive and finite for extreme inputs."""
    return exp(
        when(
            F.abs(exponent) > _MAX_EXPONENT, signum(exponent) * _MAX_EXPONENT
        ).otherwise(exponent)
    )


def build_recent_vectors(sales: DataFrame, years: int) -> DataFrame:
    """Return the series with no gaps in the ``years`` before the table's latest year, which is usually partial.

    ``values`` is in chronological order, beginning at the month index ``start``.
    """
    max_year = latest_year(sales)
    values = transform(
        SERIES_TIMELINE.observed(), lambda month: SERIES_TIMELINE.amount(month)
    )
    return (
        build_timelines(
            sales.where((col("year") >= max_year - years) & (col("year") < max_year))
        )
        .select(
            *SERIES, SERIES_TIMELINE.start, pushdown_barrier(values).alias("values")
        )
        .where(size("values") == 12 * years)
    )

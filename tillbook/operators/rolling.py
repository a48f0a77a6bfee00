"""Trailing sums and means."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, size

from tillbook.operators.series import (
    MONTH_NO,
    SERIES_TIMELINE,
    VALUE_COLUMNS,
    lag_month,
    build_timelines,
    explode_months,
    with_spines,
)
from tillbook.schema import DATE, SERIES

DEFAULT_WINDOW_LENGTHS = (3, 6, 12)


def moving_sum(start_offset: int, end_offset: int) -> Column:
    """Sum cents over an inclusive offset range on ``explode_months`` output; null on a gap or out of bounds."""
    return expr(
        " + ".join(
            f"get(path, place + {offset})"
            for offset in range(end_offset, start_offset - 1, -1)
        )
    )


def trailing_mean(length: int) -> Column:
    """Average the last ``length`` months on ``explode_months`` output; null if the window is short or has a gap."""
    if length < 1:
        raise ValueError(f"A window length must be positive, not {length}")
    return moving_sum(1 - length, 0) / 100 / length


def trailing_means(lengths: Sequence[int]) -> list[Column]:
    """Return a ``trailing_mean`` column named ``mean_<length>`` for each distinct window length."""
    return [
        trailing_mean(length).alias(f"mean_{length}")
        for length in dict.fromkeys(lengths)
    ]


def trend(timelines: DataFrame, length: int = 12) -> DataFrame:
    """Explode timelines and add ``rolling_<length>``, the trailing mean of the observations, skipping gaps."""
    return explode_months(timelines, SERIES_TIMELINE.observed()).select(
        *VALUE_COLUMNS, trailing_mean(length).alias(f"rolling_{length}")
    )


def aligned_means(
    sales: DataFrame, lengths: Sequence[int] = DEFAULT_WINDOW_LENGTHS
) -> DataFrame:
    """Compute trailing means for each series over its area's date spine.

    A gap in a series nulls the means that include it, while a month missing from the whole area is skipped.
    """
    return explode_months(with_spines(sales), col("spine")).select(
        *VALUE_COLUMNS, *trailing_means(lengths)
    )


def latest_means(
    sales: DataFrame, lengths: Sequence[int] = DEFAULT_WINDOW_LENGTHS
) -> DataFrame:
    """Return each series' observation count, latest observation, and trailing means as of that observation."""
    return (
        explode_months(build_timelines(sales), SERIES_TIMELINE.observed())
        .where(lag_month(-1).isNull())
        .select(
            *SERIES,
            size("months").alias("observations"),
            col(DATE).alias("last_date"),
            col("sales").alias("last_sales"),
            *trailing_means(lengths),
        )
    )


def rolling_annual_totals(timelines: DataFrame, months: Column) -> DataFrame:
    """Return the exact total, ``running_year``, for each timeline month that ends twelve consecutive ``months``."""
    month = col(MONTH_NO)
    return (
        explode_months(timelines, months)
        .where(lag_month(11) == month - 11)
        .select(
            *SERIES,
            DATE,
            month,
            SERIES_TIMELINE.amount(*(month - offset for offset in range(12))).alias(
                "running_year"
            ),
        )
    )

"""Ratios, percentages and correlation. A zero or null denominator returns null instead of raising an error."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    col,
    covar_pop,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, since Spark's decimal division would keep only a few decimal places."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return ratio(part, total) * 100


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return (ratio(current, previous) - 1) * 100


def cents(amount: Column | str) -> Column:
    """Convert an amount to cents. Doubles represent whole cents exactly, so equal ratios tie when ranked."""
    return _to_column(amount) * 100


def correlation(
    x: Column | str, y: Column | str, over: WindowSpec | None = None
) -> Column:
    """Compute the Pearson correlation of rows where both values are non-null.

    Acts as an aggregate, or as a window function if ``over`` is given. Returns null if there are fewer than
    two such rows or either column is constant, where Spark's ``corr`` would fail.
    """
    x = _to_column(x).cast("double")
    y = _to_column(y).cast("double")
    moments = [
        covar_pop(x, y),
        var_pop(when(y.isNotNull(), x)),
        var_pop(when(x.isNotNull(), y)),
    ]
    covariance, x_variance, y_variance = (
        moments if over is None else [m.over(over) for m in moments]
    )
    denominator = sqrt(x_variance * y_variance)
    return when(
        denominator > 0, greatest(lit(-1.0), least(lit(1.0), covariance / denominator))
    )

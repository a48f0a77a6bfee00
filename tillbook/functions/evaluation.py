"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def pushdown_barrier(*columns: Column) -> Column:
    """Project ``columns`` while blocking predicate pushdown on them, including inferred null checks.

    Spark pushes a filter below a projection by inlining the column's full expression at every
    reference, even inside a higher-order array function. It cannot do that with generator output,
    so the columns are wrapped in a generator that yields a single row.
    """
    return inline(array(struct(*columns)))

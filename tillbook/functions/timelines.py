"""Timelines: monthly time series stored in a single column and accessed by month index.

A timeline covers whole calendar years, with nulls for missing months, so its size is bounded by its date range.
Each series passes through shuffles and joins as one row, and year-over-year lags or trailing twelve-month
windows become array lookups that need no sort.

Spark adds decimals of over 18 digits several times slower than longs. Values are therefore stored as cents
split across two longs, ``high * 10**9 + low``, which can hold the exact sum of nine billion amounts of any size.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    expr,
    flatten,
    get,
    lit,
    map_keys,
    sequence,
    size,
    struct,
    transform,
)

from tillbook.schema import TOTAL_TYPE

_SPLIT_BASE = 10**9
# SQL operators that extract the high and low parts of an amount in cents.
_SPLIT_OPERATORS = {"high": "div", "low": "%"}


def year_timeline(year_col: str, month_col: str, cents_col: str) -> Column:
    """Aggregate one year's rows into a timeline, summing ``cents_col`` by ``month_col``."""

    def sum_by_month(op: str) -> Column:
        exprs = (
            f"sum({cents_col} {op} {_SPLIT_BASE}) FILTER (WHERE {month_col} = {month})"
            for month in range(1, 13)
        )
        return expr(f"array({', '.join(exprs)})")

    return struct(
        (col(year_col) * 12).alias("start"),
        *(sum_by_month(op).alias(part) for part, op in _SPLIT_OPERATORS.items()),
    )


def sum_timelines(year_col: str, timeline_col: str) -> Column:
    """Aggregate one year's timelines by element-wise sum. A month is null only if it is null in every input."""
    sums = (
        array(*(F.sum(col(timeline_col)[part][i]) for i in range(12))).alias(part)
        for part in _SPLIT_OPERATORS
    )
    return struct((col(year_col) * 12).alias("start"), *sums)


def concat_timelines(timelines_by_year: Column) -> Column:
    """Concatenate a year-to-timeline map into one timeline, filling each missing year with twelve nulls."""
    min_year = array_min(map_keys(timelines_by_year))
    max_year = array_max(map_keys(timelines_by_year))
    nulls = array_repeat(lit(None).cast("bigint"), 12)

    def concat_part(part: str) -> Column:
        arrays = transform(
            sequence(min_year, max_year),
            lambda year: coalesce(timelines_by_year[year][part], nulls),
        )
        return flatten(arrays).alias(part)

    return struct((min_year * 12).alias("start"), *map(concat_part, _SPLIT_OPERATORS))


@dataclass(frozen=True)
class Timeline:
    """Accessor for the timeline in column ``name``. Months are ``months.month_index`` values."""

    name: str

    @property
    def start(self) -> Column:
        return col(f"{self.name}.start")

    @property
    def end(self) -> Column:
        return self.start + size(f"{self.name}.low") - 1

    def calendar(self) -> Column:
        """Return an array of all months in the timeline."""
        return sequence(self.start, self.end)

    def observed(self) -> Column:
        """Return an array of the months with a non-null value."""
        return F.filter(
            self.calendar(),
            lambda _, offset: get(f"{self.name}.low", offset).isNotNull(),
        )

    def positive(self) -> Column:
        """Return an array of the months with a positive value, for which the logarithm is defined."""
        return F.filter(self.calendar(), lambda month: self.cents(month) > 0)

    def amount(self, *months: Column) -> Column:
        """Return the exact sum over the given months, or null if any is missing or out of range."""
        return _combine_amount_parts(*self._sums(months))

    def total(self, month: Column) -> Column:
        """Aggregate each row's value at ``month`` into an exact sum, ignoring nulls."""
        return _combine_amount_parts(*map(F.sum, self._sums([month])))

    def cents(self, *months: Column) -> Column:
        """Return ``amount`` in cents as a double, which is exact up to 2**53 and much faster than a decimal."""
        high, low = self._sums(months)
        return high * float(_SPLIT_BASE) + low

    def along(self, months: Column) -> Column:
        """Return ``cents`` for each month in the ``months`` array."""
        return transform(months, lambda month: self.cents(month))

    def value(self, month: Column) -> Column:
        """Return one month's ``amount`` as a double."""
        return self.cents(month) / 100

    def _sums(self, months: Sequence[Column]) -> list[Column]:
        start, *parts = (
            col(f"{self.name}.{field}") for field in ("start", *_SPLIT_OPERATORS)
        )
        offsets = [month - start for month in months]
        return [
            reduce(operator.add, (get(part, offset) for offset in offsets))
            for part in parts
        ]


def _combine_amount_parts(high: Column, low: Column) -> Column:
    return (high * Decimal(_SPLIT_BASE // 100) + low * Decimal("0.01")).cast(TOTAL_TYPE)

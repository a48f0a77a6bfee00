"""Helpers for skewed joins, null-safe joins and deduplication by key."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

DEFAULT_SALT_BUCKETS = 16
# For lookup tables not much smaller than the salted side, where replication would otherwise dominate the shuffle.
SMALL_SALT_BUCKETS = 4

MAX_FILTER_VALUES = 200

_SALT = "_salt"


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    fan_out: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with few rows per key, salting to spread skewed keys across tasks.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries, and ``lookup`` is
    replicated for every salt value. Salting also gives each side its own shuffle, which adaptive query
    execution needs to split partitions that are still too large. No join hint is set, so ``lookup`` is
    broadcast only when Spark considers it small enough.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copies of unmatched facts")
    # A nullable salt would make Spark compute it a second time, as a filter on the scan.
    salted = rows.withColumn(
        _SALT, coalesce(pmod(xxhash64(*spread_by), fan_out).cast("int"), lit(0))
    )
    replicated = lookup.withColumn(_SALT, explode(sequence(lit(0), lit(fan_out - 1))))
    return salted.join(replicated, [*join_keys, _SALT], how).drop(_SALT)


def only_values(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Pre-filter ``rows`` before a join with ``values``, whose only column is the join key.

    Unlike a join, the filter can be pushed down to the scan. Filtering is skipped if ``values`` contains
    a null or more than ``MAX_FILTER_VALUES`` distinct values.
    """
    keys = [
        value for (value,) in values.distinct().limit(MAX_FILTER_VALUES + 1).collect()
    ]
    return (
        rows
        if len(keys) > MAX_FILTER_VALUES or None in keys
        else rows.where(col(values.columns[0]).isin(keys))
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, join_keys, how)``, but with the null-safe equality that business keys need."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def max_struct_by(
    order_cols: Sequence[str], columns: Sequence[str], where: Column | None = None
) -> Column:
    """Aggregate to a struct of ``order_cols`` and ``columns`` from the row that sorts last by ``order_cols``."""
    row = struct(
        *order_cols, *(column for column in columns if column not in order_cols)
    )
    return F.max(row if where is None else when(where, row))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by ``order_cols``. Each task shuffles only its own latest row per key."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        max_struct_by(order_cols, value_cols).alias("_newest")
    )
    return latest.select(*keys, "_newest.*").select(*df.columns)

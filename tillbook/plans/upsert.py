"""Upsert rows into a stored table by key."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, concat_ws, lit, octet_length

from tillbook.operators.joins import max_struct_by, null_safe_join, only_values
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import IdempotentStep, Table
from tillbook.storage import checkpoint_to_storage

MAX_BROADCAST_BYTES = 32 << 20
# Per-field overhead in a broadcast row, in addition to the field's text.
_FIELD_BYTES = 16


def read_matching_rows(
    table: Table, keys_df: DataFrame, partitions: Collection[int]
) -> DataFrame:
    """Read the rows in ``partitions`` that match ``keys_df``, using a null-safe semi join on all its columns.

    If the first key column has few distinct values, they are pushed down as a filter to skip files and pages.
    Small key sets are broadcast to avoid shuffling the stored rows; larger ones use a shuffle join.
    """
    key_text = concat_ws("", *(col(name).cast("string") for name in keys_df.columns))
    size_df = keys_df.agg(
        F.sum(octet_length(key_text) + _FIELD_BYTES * len(keys_df.columns))
    )
    prefilter = partial(
        only_values, table.read(partitions), keys_df.select(keys_df.columns[0])
    )
    (key_bytes,), existing_df = run_concurrently(
        table.spark, [size_df.first, prefilter]
    )
    lookup_df = (
        broadcast(keys_df)
        if (key_bytes or 0) <= MAX_BROADCAST_BYTES
        else keys_df.distinct()
    )
    return null_safe_join(existing_df, lookup_df, keys_df.columns, "left_semi")


def upsert_latest(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    step: IdempotentStep | None = None,
) -> set[int]:
    """Upsert ``df``, keeping the latest row per key by ``order_by``, and return the table partitions it covers.

    Only incoming rows that add a key or supersede a stored row are written. Taking the maximum is idempotent and
    order-independent, so duplicates, stale rows and replayed batches write nothing. The table must be
    partitioned by a function of ``keys``.
    """
    columns = table.columns()
    partitions = table.parts_of(df)
    union_df = df.select(*columns, lit(False).alias("is_stored"))
    if table.version().row_folders(partitions):
        union_df = union_df.union(
            read_matching_rows(table, df.select(*keys), partitions).select(
                *columns, lit(True)
            )
        )
    latest_row = max_struct_by(
        [*order_by, "is_stored"], [name for name in columns if name not in keys]
    )
    latest_df = union_df.groupBy(*keys).agg(
        latest_row.alias("best"), bool_or("is_stored").alias("replaces")
    )
    upserts_df = checkpoint_to_storage(
        latest_df.where(~col("best.is_stored")).select(*keys, "best.*", "replaces")
    )
    table.append(
        table.clustered(upserts_df, partitions),
        retiring=upserts_df.where("replaces").select(*keys),
        step=step,
    )
    return partitions

"""Distributed sorting and row numbering for groups that may be too large for one task.

A window function sorts each group in a single task. Range partitioning instead spreads a large group
over consecutive partitions, so only one summary row per partition has to be shuffled to a single task.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillbook.operators.joins import null_safe_join
from tillbook.storage import checkpoint_to_storage

PARTITION_ID = "_slice"
PARTITION_ROW_ID = "_slot"


def range_partition(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort by ``group_cols`` and ``order_cols``, adding ``PARTITION_ID`` and ``PARTITION_ROW_ID``.

    Row IDs are consecutive within a partition. Range boundaries are resampled for every job, so the
    result is checkpointed to keep them stable.
    """
    ordered = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    return checkpoint_to_storage(
        ordered.withColumns(
            {
                PARTITION_ID: spark_partition_id(),
                PARTITION_ROW_ID: monotonically_increasing_id(),
            }
        )
    )


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within the group, and ``group_size``."""
    partitioned = range_partition(df, group_cols, order_cols)
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("rows").over(group_window.orderBy(PARTITION_ID)) - col(
        "rows"
    )
    offsets = (
        partitioned.groupBy(*group_cols, PARTITION_ID)
        .agg(count("*").alias("rows"), F.min(PARTITION_ROW_ID).alias("first_slot"))
        .select(
            *group_cols,
            PARTITION_ID,
            (preceding_rows + 1 - col("first_slot")).alias("_offset"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    return (
        null_safe_join(partitioned, offsets, [*group_cols, PARTITION_ID])
        .withColumn("position", col(PARTITION_ROW_ID) + col("_offset"))
        .drop(PARTITION_ID, PARTITION_ROW_ID, "_offset")
    )


def with_sequential_index(df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``df`` with a consecutive 1-based ``position`` in arbitrary order, along with its row count.

    The rows are checkpointed so that task retries cannot change a position. One offset per partition is
    broadcast to avoid shuffling the rows.
    """
    indexed = checkpoint_to_storage(
        df.withColumns(
            {
                PARTITION_ID: spark_partition_id(),
                PARTITION_ROW_ID: monotonically_increasing_id(),
            }
        )
    )
    sizes = (
        indexed.groupBy(PARTITION_ID)
        .agg(count("*").alias("rows"), F.max(PARTITION_ROW_ID).alias("last_slot"))
        .toArrow()
    )
    end_positions = sizes["rows"].to_numpy().cumsum()
    offsets = pa.table(
        {
            PARTITION_ID: sizes[PARTITION_ID],
            "_offset": end_positions - sizes["last_slot"].to_numpy(),
        }
    )
    joined = indexed.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), PARTITION_ID
    )
    return joined.select(
        *df.columns, (col(PARTITION_ROW_ID) + col("_offset")).alias("position")
    ), int(end_positions.max(initial=0))

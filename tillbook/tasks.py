"""Task and partition sizing.

Spark sizes tasks by compressed input bytes. Sales rows compress very well and a timeline explodes into
many rows, so operations that hold rows in memory, such as sorts, are sized by row count instead.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    spark_partition_id,
    xxhash64,
)

# Sorting this many sales rows takes about 100 MB.
ROWS_PER_TASK = 500_000

# Groups sampled per ROWS_PER_TASK groups. Estimates the count within a few percent, for little more than a scan.
_COUNTED_GROUPS = 5_000

# A split of this size holds about three million rows of a stored sales table.
SPLIT_BYTES = 16 * 2**20

# Per-task byte and file limits for parsing text. PACK_BYTES holds about ROWS_PER_TASK / 3 sales records.
PACK_BYTES = 8 * 2**20
PACK_FILES = 128

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed to use all cores and limit each task to about ``ROWS_PER_TASK`` rows."""
    return max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def fits_in_one_task(row_count: int) -> bool:
    """Return whether ``row_count`` is within the per-task row limit."""
    return row_count <= ROWS_PER_TASK


def repartition_for_aggregation(
    df: DataFrame, group_columns: Sequence[Column | str]
) -> DataFrame:
    """Repartition ``df`` by ``group_columns`` if needed, so each task has at most about ``2 * ROWS_PER_TASK`` groups.

    An aggregating task holds every group it reads in memory, nearly one per row if groups are scattered across
    files. The group count is estimated in one pass, and ``df`` is repartitioned only if it exceeds the limit.
    """
    if all(
        group_count <= 2 * ROWS_PER_TASK
        for group_count in _estimate_groups_per_task(df, group_columns)
    ):
        return df
    return df.repartition(
        compute_task_count(df.sparkSession, df.count()), *group_columns
    )


def groups_fit_in_tasks(df: DataFrame, group_columns: Sequence[Column | str]) -> bool:
    """Return whether a plain ``groupBy`` on ``group_columns`` has at most about ``2 * ROWS_PER_TASK`` groups per task.

    Map tasks hold the groups they read. Reduce tasks divide all groups among themselves, and their number is
    capped by the session's shuffle partition count regardless of input size.
    """
    group_counts = _estimate_groups_per_task(df, group_columns)
    groups_per_reducer = sum(group_counts) / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max([*group_counts, groups_per_reducer]) <= 2 * ROWS_PER_TASK


def _estimate_groups_per_task(
    df: DataFrame, group_columns: Sequence[Column | str]
) -> list[int]:
    """Estimate the number of distinct groups in each partition of ``df`` using hash-based sampling."""
    modulus = math.ceil(ROWS_PER_TASK / _COUNTED_GROUPS)
    hashes = df.select(
        xxhash64(*group_columns).alias("hash"), spark_partition_id().alias("task")
    )
    sampled_counts = (
        hashes.where(col("hash") % modulus == 0)
        .groupBy("task")
        .agg(approx_count_distinct("hash"))
    )
    return [group_count * modulus for _, group_count in sampled_counts.collect()]


def limit_file_split_size(spark: SparkSession) -> bool:
    """Set the maximum file split size to ``SPLIT_BYTES`` unless already configured; return whether this call set it.

    A task that shuffles to many partitions buffers all of its input. The setting is not restored, because
    Spark only reads it when an action runs.
    """
    if spark.conf.get(_MAX_PARTITION_BYTES_KEY, None) is not None:
        return False
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, SPLIT_BYTES)
    return True


@contextmanager
def small_files_packed(spark: SparkSession) -> Iterator[None]:
    """Pack up to ``PACK_FILES`` files, within ``PACK_BYTES``, into each task for scans that run in this context.

    Spark's default file open cost is 4 MB, so each task would get only a few small files and its overhead would
    exceed the parsing cost. Lower session values are respected, and the original config is restored on exit.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    overrides = {
        _MAX_PARTITION_BYTES_KEY: min(sql_conf.filesMaxPartitionBytes(), PACK_BYTES),
        _OPEN_COST_KEY: min(sql_conf.filesOpenCostInBytes(), PACK_BYTES // PACK_FILES),
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, size in overrides.items():
            spark.conf.set(key, size)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing to two tasks per core instead of one per path, unless already configured.

    The setting is not restored, because streaming queries read it for every micro-batch.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, 2 * spark.sparkContext.defaultParallelism
        )

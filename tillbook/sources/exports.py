"""Parquet exports for analysts and downstream systems."""

import posixpath
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter

from tillbook.schema import AREA, DATE, LABEL
from tillbook.session import run_concurrently
from tillbook.storage import MetadataStore

_MARKER = "_TILLBOOK_OUTPUT"


@contextmanager
def replacing(table: DataFrame, folder: str) -> Iterator[DataFrameWriter]:
    """Yield a writer for ``table`` whose ``save()`` overwrites only this library's previous output in ``folder``.

    A marker file identifies the library's output. A non-empty directory without it raises ``FileExistsError``,
    so a mistyped path cannot wipe an inbox or a table. The marker is kept in the parent directory during the
    write, so a run interrupted at any point can be retried.
    """
    parent_dir, dir_name = posixpath.split(folder.rstrip("/"))
    parent_store = MetadataStore(
        table.sparkSession, f"{parent_dir}/" if parent_dir else "."
    )
    output_marker = f"{dir_name}/{_MARKER}"
    pending_marker = f".{dir_name}{_MARKER}"
    if not parent_store.has(pending_marker):
        if parent_store.has(output_marker):
            parent_store.rename(output_marker, pending_marker)
        elif MetadataStore(table.sparkSession, folder).names():
            raise FileExistsError(f"{folder} holds something other than earlier output")
        else:
            parent_store.create(pending_marker, "")
    yield table.write.mode("overwrite").options(
        path=folder, partitionOverwriteMode="static"
    )
    parent_store.rename(pending_marker, output_marker)


def export_by_year(sales: DataFrame, folder: str) -> DataFrame:
    """Write ``sales`` to ``folder``, partitioned by year and sorted by label, area and date, and read it back.

    This enables partition pruning on year and row group skipping on label. Range partitioning on the
    full sort key, rather than year alone, produces evenly sized files with non-overlapping key ranges.
    """
    sort_columns = ["year", LABEL, AREA, DATE]
    with replacing(
        sales.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
        folder,
    ) as writer:
        writer.save(format="parquet", partitionBy="year")
    return (
        sales.sparkSession.read.schema(sales.schema)
        .parquet(folder)
        .select(*sales.columns)
    )


def write_report(table: DataFrame, folder: str) -> DataFrame:
    """Write ``table`` to ``folder`` as Parquet and read it back."""
    with replacing(table, folder) as writer:
        writer.save(format="parquet")
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def write_reports(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Run ``write_report`` concurrently for all tables, writing each to a subdirectory named after its key."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_report, table, f"{folder}/{name}")
        for name, table in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_actions)))

"""File discovery and release metadata for inbox directories.

A file's area and release are identified by a tag anywhere in its path, such as
``area7_release12_20250131T093000.000000Z``. Files with the same tag belong to the same release. An untagged
file is treated as a separate release from area 0, with its modification time as ``received_at``.
Overwriting it with a newer file creates a new release.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    xxhash64,
)

from tillbook.schema import AREA, RELEASE
from tillbook.storage import MetadataStore
from tillbook.tasks import limit_listing_parallelism

RELEASE_COLUMNS = (RELEASE, AREA, "received_at")
# Sort key that orders an area's releases from oldest to newest.
RELEASE_ORDER = ("received_at", RELEASE)
UNTAGGED_AREA = 0
MAX_CHOSEN_RELEASES = 20_000

_TAG_PATTERN = (
    r".*area(-?[0-9]+)_release(-?[0-9]+)_([0-9]{8}T[0-9]{6}(?:\.[0-9]{1,6})?Z)"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ENTRY_SCHEMA = "path string, modified_at timestamp, is_folder boolean"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)


def release_tag() -> Column:
    """Build the release tag from a row's ``RELEASE_COLUMNS``."""
    received_at_utc = timestamp_add(
        "MICROSECOND", unix_micros("received_at"), expr("TIMESTAMP_NTZ'1970-01-01'")
    )
    timestamp_text = date_format(received_at_utc, "yyyyMMdd'T'HHmmss.SSSSSS'Z'")
    parts = (
        lit("area"),
        col(AREA),
        lit("_release"),
        col(RELEASE),
        lit("_"),
        timestamp_text,
    )
    return concat(*(coalesce(part.cast("string"), lit("null")) for part in parts))


def parse_release_columns(path: Column, modified_at: Column) -> list[Column]:
    """Parse ``RELEASE_COLUMNS`` from a file URI, with fallbacks for untagged files."""
    area_id, release_id, timestamp_text = (
        regexp_extract(path, _TAG_PATTERN, group) for group in (1, 2, 3)
    )
    fallback_release_id = shiftrightunsigned(
        xxhash64(_strip_scheme(path), modified_at), 1
    )
    received_at = try_to_timestamp(timestamp_text, lit("yyyyMMdd'T'HHmmss[.SSSSSS]X"))
    return [
        coalesce(release_id.try_cast("bigint"), fallback_release_id).alias(RELEASE),
        coalesce(area_id.try_cast("bigint"), lit(UNTAGGED_AREA)).alias(AREA),
        coalesce(received_at, modified_at).alias("received_at"),
    ]


def listing_options(extension: str) -> dict[str, str]:
    """Return reader options that recursively match files by extension, ignoring case."""
    extension_glob = "".join(f"[{char.lower()}{char.upper()}]" for char in extension)
    return {"pathGlobFilter": f"*.{extension_glob}", "recursiveFileLookup": "true"}


@dataclass(frozen=True)
class Inbox:
    """Source of files with ``extension`` under ``folder``, optionally filtered to the release IDs in ``chosen``.

    ``folder`` may also point to a single file. Reading a path that does not exist raises an error.
    """

    spark: SparkSession
    folder: str
    extension: str
    chosen: frozenset[int] | None = None

    def files(self) -> DataFrame:
        """Return one row per non-empty file with its release columns, ``path``, ``length`` and ``content``."""
        return _with_release_columns(self.scan("binaryFile"))

    def scan(self, source_format: str, **options: str) -> DataFrame:
        """Read the files with the given Spark data source. Files filtered out by ``chosen`` are not opened."""
        limit_listing_parallelism(self.spark)
        df = self.spark.read.load(
            self.folder, source_format, **options, **listing_options(self.extension)
        )
        if self.chosen is None:
            return df
        release_id, *_ = parse_release_columns(
            col("_metadata.file_path"), col("_metadata.file_modification_time")
        )
        return df.where(release_id.isin(*self.chosen))

    def watch(self, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame with the same columns as ``files``."""
        limit_listing_parallelism(self.spark)
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, **listing_options(self.extension)
        )
        return _with_release_columns(reader.load(self.folder))

    def releases(self) -> DataFrame:
        """Return one row per release, including those with only empty files, without reading file contents."""
        return distinct_releases(
            _select_file_metadata(self.files(), *RELEASE_COLUMNS).union(
                self.empty_files()
            )
        )

    def empty_files(self) -> DataFrame:
        """Return the release columns for each zero-byte file.

        Spark scans skip empty files, so they must be listed separately to be reported. One task lists the
        root directory, and its subdirectories are then distributed across tasks.
        """
        storage, path = FileSystem.from_uri(
            MetadataStore(self.spark, self.folder).uri().replace("s3a:", "s3:", 1)
        )
        find_empty = partial(_find_empty_files, storage, f".{self.extension.lower()}")
        root_df = self.spark.range(1, numPartitions=1).select(lit(path).alias("path"))
        children_df = root_df.mapInArrow(
            partial(find_empty, False), _ENTRY_SCHEMA
        ).repartition("path")
        empty_files_df = children_df.mapInArrow(
            partial(find_empty, True), _ENTRY_SCHEMA
        )
        releases_df = empty_files_df.select(
            *parse_release_columns(col("path"), col("modified_at"))
        )
        return (
            releases_df
            if self.chosen is None
            else releases_df.where(col(RELEASE).isin(*self.chosen))
        )

    def narrowed_to(self, releases_df: DataFrame) -> Self:
        """Return a copy filtered to ``releases_df``, or this inbox if there are too many IDs for an IN filter."""
        release_ids = (
            releases_df.select(RELEASE)
            .limit(MAX_CHOSEN_RELEASES + 1)
            .toArrow()[RELEASE]
            .to_pylist()
        )
        return (
            self
            if len(release_ids) > MAX_CHOSEN_RELEASES
            else replace(self, chosen=frozenset(release_ids))
        )


def distinct_releases(files_df: DataFrame) -> DataFrame:
    """Return one row per release, with the latest ``received_at`` among its files."""
    return files_df.groupBy(RELEASE, AREA).agg(
        F.max("received_at").alias("received_at")
    )


def get_file_size_stats(files_df: DataFrame) -> tuple[int, int]:
    """Return the total and maximum file ``length`` in ``files_df``."""
    total_size, max_size = (
        _select_file_metadata(files_df, "length")
        .agg(F.sum("length"), F.max("length"))
        .first()
    )
    return total_size or 0, max_size or 0


def compute_straggler_threshold(
    files_df: DataFrame,
    min_threshold: int,
    max_threshold: int,
    size_stats: tuple[int, int] | None = None,
) -> int | None:
    """Return the average input size per task, clamped to the given bounds, or None if no file exceeds it.

    Pass the result of ``get_file_size_stats`` as ``size_stats`` to avoid recomputing it.
    """
    total_size, max_size = size_stats or get_file_size_stats(files_df)
    threshold = min(
        max(
            total_size // files_df.sparkSession.sparkContext.defaultParallelism,
            min_threshold,
        ),
        max_threshold,
    )
    return threshold if max_size > threshold else None


def _select_file_metadata(files_df: DataFrame, *columns: str) -> DataFrame:
    """Select metadata columns and coalesce to one partition per core, which is enough since no files are opened."""
    return files_df.select(*columns).coalesce(
        files_df.sparkSession.sparkContext.defaultParallelism
    )


def _find_empty_files(
    storage: FileSystem, suffix: str, descend: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield empty files at or under each ``path``. Recurse into subdirectories if ``descend``, else yield them."""

    def iter_entries(path: str) -> Iterator[dict]:
        path_info = storage.get_file_info(path)
        for entry in (
            [path_info]
            if path_info.is_file
            else storage.get_file_info(FileSelector(path, allow_not_found=True))
        ):
            name = entry.base_name
            if name.startswith(".") or (name.startswith("_") and "=" not in name):
                continue
            if descend and not entry.is_file:
                yield from iter_entries(entry.path)
            elif not entry.is_file or (
                entry.size == 0 and name.lower().endswith(suffix)
            ):
                yield {
                    "path": entry.path,
                    "modified_at": entry.mtime,
                    "is_folder": not entry.is_file,
                }

    entries = (
        entry
        for batch in batches
        for path in batch["path"].to_pylist()
        for entry in iter_entries(path)
    )
    while chunk := list(islice(entries, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, _ENTRY_ARROW_SCHEMA)


def _strip_scheme(uri: Column) -> Column:
    """Strip the scheme and leading slashes, which can differ between URIs for the same file."""
    return regexp_replace(uri, r"\A\w+:/+", "")


def _with_release_columns(files_df: DataFrame) -> DataFrame:
    path = col("_metadata.file_path")
    return files_df.select(
        *parse_release_columns(path, col("modificationTime")),
        path.alias("path"),
        "length",
        "content",
    )

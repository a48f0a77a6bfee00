"""Parquet tables with atomic commits.

Overwriting a Parquet folder is not atomic, so jobs use write-audit-publish. New rows are written to a new
folder, read back and audited, and become visible once a small commit file references that folder. A job
that fails before committing leaves the table unchanged, and readers never see a mix of two versions.
A table supports one writer at a time; a concurrent writer fails at commit.

Small changes use merge-on-read. New rows are appended along with tombstones (the keys of the rows they
replace), which readers apply with an anti join. Compaction merges these changes into the base files.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tillbook.session import run_concurrently
from tillbook.storage import MetadataStore
from tillbook.tasks import compute_task_count

# Partitioning schemes. Each is a SQL expression with a bounded number of integer values.
UNPARTITIONED = "0"
BY_YEAR = "year"
BY_SALES_YEAR = "year(sales_date)"

# After this many appends, the next one compacts the table first, which bounds what readers must list and join.
MAX_APPENDS = 200

_FILES_PER_TASK = 32
# Metadata column in every file: the number of the commit that wrote the row.
_WRITTEN_IN = "written_in"

Audit = Callable[[DataFrame], None]


def partition_by_hash(*columns: str, buckets: int) -> str:
    """Return a SQL expression that hashes ``columns`` into ``buckets`` partitions."""
    return f"pmod(xxhash64({', '.join(columns)}), {buckets})"


class IdempotentStep(NamedTuple):
    """A unit of work that must be applied only once, such as a streaming micro-batch."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot.

    Rows are stored in ``folders`` (one per partition) and ``appended``, with each file sorted by the ``order``
    columns. ``retired`` maps each key schema to its tombstone folders. ``steps`` holds the last step applied by
    each writer, and ``last_id`` the highest surrogate key assigned, if one was recorded.
    """

    number: int
    schema: str
    split: str
    order: Sequence[str] = ()
    folders: dict[str, str] = field(default_factory=dict)
    appends: int = 0
    appended: list[str] = field(default_factory=list)
    retired: dict[str, list[str]] = field(default_factory=dict)
    steps: dict[str, int] = field(default_factory=dict)
    last_id: int | None = None

    def row_folders(self, parts: Collection[int] | None = None) -> list[str]:
        return [
            path
            for path in (*self.folders.values(), *self.appended)
            if parts is None or _parse_partition_id(path) in parts
        ]

    def followed(self, step: IdempotentStep | None, last_id: int | None) -> "Version":
        """Return the next version with the same data, recording ``step`` and ``last_id`` if given."""
        steps = self.steps | ({step.writer: step.number} if step else {})
        return replace(
            self,
            number=self.number + 1,
            steps=steps,
            last_id=self.last_id if last_id is None else last_id,
        )


class Table:
    """A table stored at ``path``, optionally exposed as the catalog view ``view``."""

    def __init__(self, spark: SparkSession, path: str, view: str | None = None) -> None:
        self.spark = spark
        self.path = path
        self._view = view
        self._commits = MetadataStore(spark, f"{path}/commits")

    def exists(self) -> bool:
        return self._commits.has(_commit_file_name(0))

    def create_if_absent(
        self,
        schema: str,
        partition_by: str = UNPARTITIONED,
        sort_by: Sequence[str] = (),
    ) -> "Table":
        """Create an empty table. An existing table keeps its rows, schema, partitioning and sort order."""
        if not self.exists():
            self._commit(Version(0, schema, partition_by, sort_by))
        self._refresh_view()
        return self

    def version(self) -> Version:
        """Return the latest committed version."""
        if not self.exists():
            raise FileNotFoundError(f"No table at {self.path}")
        # Commit numbers are contiguous, so an exponential search avoids listing a long history.
        number, stride = 0, 1
        while stride:
            if self._commits.has(_commit_file_name(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return Version(**json.loads(self._commits.read(_commit_file_name(number))))

    def is_empty(self) -> bool:
        """Return whether the table has no data files. Files whose rows are all deleted count until compaction."""
        return not self.version().row_folders()

    def has_applied(self, step: IdempotentStep) -> bool:
        return self.version().steps.get(step.writer, -1) >= step.number

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, or only the partitions in ``parts``. Later commits do not affect the result."""
        version = self.version()
        df = self._scan(version.schema, version.row_folders(parts)).alias("stored")
        for key_schema, folders in version.retired.items():
            df = df.join(
                self._scan(key_schema, folders).alias("retired"),
                expr(_is_deleted_sql(key_schema)),
                "anti",
            )
        return df.drop(_WRITTEN_IN)

    def columns(self) -> list[str]:
        return StructType.fromDDL(self.version().schema).names

    def part(self) -> Column:
        """Return the expression that computes a row's partition ID."""
        return expr(self.version().split).cast("int")

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition IDs of the rows in ``df``."""
        return {
            partition_id
            for (partition_id,) in df.select(self.part()).distinct().collect()
        }

    def clustered(
        self, df: DataFrame, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Rebalance ``df`` by table partition, so a task writes a few large files instead of many small ones.

        Adaptive query execution splits oversized partitions across tasks. If ``parts`` lists only a few
        partitions, the shuffle is not worth its cost and ``df`` is returned unchanged.
        """
        if parts is not None and len(parts) <= _FILES_PER_TASK:
            return df
        return (
            df.withColumn("_part", self.part()).hint("rebalance", "_part").drop("_part")
        )

    def ranged(self, df: DataFrame, row_count: int, *row_key: str) -> DataFrame:
        """Range-partition ``df`` by table partition and sort order into even ranges that one task can sort.

        ``row_count`` determines the number of ranges. The ``row_key`` columns break ties, however many rows tie.
        """
        return df.repartitionByRange(
            compute_task_count(self.spark, row_count),
            self.part(),
            *self.version().order,
            *row_key,
        )

    def replace(
        self,
        df: DataFrame,
        parts: Collection[int] | None = None,
        audit: Audit | None = None,
        step: IdempotentStep | None = None,
        last_id: int | None = None,
    ) -> None:
        """Overwrite the partitions in ``parts``, or the whole table, with ``df``; others are not rewritten.

        ``audit`` receives the rows read back from the new files and can raise to abort the commit.
        ``step`` and ``last_id`` are recorded in the same commit as the rows.
        """
        base = self.version()
        new_folders = self._write(base, df, audit)
        if parts is None:
            base = replace(base, folders={}, appends=0, appended=[], retired={})
        elif unexpected_partitions := set(map(_parse_partition_id, new_folders)) - set(
            parts
        ):
            raise ValueError(
                f"Rows belong in parts {sorted(unexpected_partitions)}, which are not being replaced"
            )
        replaced = set(base.row_folders(parts))
        folders = {
            str(_parse_partition_id(path)): path
            for path in (*base.folders.values(), *new_folders)
            if path not in replaced
        }
        appended = [path for path in base.appended if path not in replaced]
        self._commit(
            replace(base.followed(step, last_id), folders=folders, appended=appended)
        )
        self._refresh_view()

    def append(
        self,
        df: DataFrame,
        retiring: DataFrame | None = None,
        audit: Audit | None = None,
        step: IdempotentStep | None = None,
        last_id: int | None = None,
    ) -> None:
        """Append ``df`` and delete existing rows that match a key in ``retiring``, using null-safe equality.

        Unless compaction is due, only new rows and tombstones are written, and no existing rows are read.
        See ``replace`` for the other arguments.
        """
        if self.version().appends >= MAX_APPENDS:
            self.compact()
        base = self.version()
        writes = [
            partial(self._write, base, df, audit),
            partial(self._retire, base, retiring),
        ]
        new_folders, tombstones = run_concurrently(self.spark, writes)
        if new_folders or step or tombstones != base.retired:
            changes = {
                "appends": base.appends + 1,
                "appended": base.appended + new_folders,
                "retired": tombstones,
            }
            self._commit(replace(base.followed(step, last_id), **changes))
            self._refresh_view()

    def compact(self) -> None:
        """Rewrite the table without its deleted rows, so reads become plain scans again."""
        if self.version().appends:
            self.replace(self.clustered(self.read()))

    def unused_folders(self) -> list[str]:
        """List folders from older versions and failed runs. They are never deleted, as readers may still use them."""
        version = self.version()
        referenced_folders = set(version.row_folders()).union(*version.retired.values())
        return [
            f"{self.path}/{folder}"
            for write_id in MetadataStore(self.spark, f"{self.path}/data").names()
            for folder in self._part_folders(f"data/{write_id}")
            if folder not in referenced_folders
        ]

    def _write(
        self, base: Version, df: DataFrame, audit: Audit | None = None
    ) -> list[str]:
        """Write ``df`` for the commit after ``base`` and return the new folder of each non-empty partition."""
        columns = [
            col(f.name).cast(f.dataType) for f in StructType.fromDDL(base.schema)
        ]
        metadata_columns = {
            _WRITTEN_IN: lit(base.number + 1).cast("bigint"),
            "part": expr(base.split).cast("int"),
        }
        output_df = df.select(*columns).withColumns(metadata_columns)
        output_folder = f"data/{uuid.uuid4().hex}"
        if base.order:
            output_df = output_df.sortWithinPartitions("part", *base.order)
        output_df.write.partitionBy("part").parquet(f"{self.path}/{output_folder}")
        folders = self._part_folders(output_folder)
        if audit:
            audit(self._scan(base.schema, folders).drop(_WRITTEN_IN))
        return folders

    def _retire(self, base: Version, keys_df: DataFrame | None) -> dict[str, list[str]]:
        """Write ``keys_df`` as tombstones if the table has data, and return all tombstone folders by key schema."""
        if keys_df is None or not base.row_folders():
            return base.retired
        schema = ", ".join(f"{name} {dtype}" for name, dtype in keys_df.dtypes)
        folders = base.retired.get(schema, []) + self._write(
            Version(base.number, schema, UNPARTITIONED), keys_df
        )
        return base.retired | {schema: folders} if folders else base.retired

    def _part_folders(self, output_folder: str) -> list[str]:
        names = MetadataStore(self.spark, f"{self.path}/{output_folder}").names()
        return [f"{output_folder}/{name}" for name in names if name.startswith("part=")]

    def _scan(self, schema: str, folders: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{schema}, {_WRITTEN_IN} bigint")
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        # limit(0) tells the optimiser that the table is empty, so it can prune joins and unions involving it.
        return df if folders else df.limit(0)

    def _commit(self, version: Version) -> None:
        self._commits.create(
            _commit_file_name(version.number), json.dumps(asdict(version))
        )

    def _refresh_view(self) -> None:
        if self._view is None:
            return

        def build_source_sql(folders: Collection[str]) -> str:
            return f"parquet.{_quote_identifier(self.path + '/{' + ','.join(folders) + '}')}"

        version = self.version()
        schema = StructType.fromDDL(version.schema)
        if version.row_folders():
            query = f"SELECT {', '.join(map(_quote_identifier, schema.names))} FROM {build_source_sql(version.row_folders())} stored"
            for key_schema, folders in version.retired.items():
                query += f" ANTI JOIN {build_source_sql(folders)} retired ON {_is_deleted_sql(key_schema)}"
        else:
            null_columns = ", ".join(
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote_identifier(f.name)}"
                for f in schema
            )
            query = f"SELECT {null_columns} WHERE false"
        # ALTER VIEW is a single catalog operation, whereas replacing the view drops it first.
        command = "ALTER" if self.spark.catalog.tableExists(self._view) else "CREATE"
        self.spark.sql(f"{command} VIEW {self._view} AS {query}")


class Warehouse:
    """A folder of named tables. If ``database`` is set, each table is also exposed there as a SQL view."""

    def __init__(
        self, spark: SparkSession, folder: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._database = database
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")

    def table(self, name: str) -> Table:
        if not name.isidentifier():
            raise ValueError(
                f"A table name may hold only letters, digits and underscores: {name!r}"
            )
        view = (
            f"{_quote_identifier(self._database)}.{_quote_identifier(name)}"
            if self._database
            else None
        )
        return Table(self.spark, f"{self.folder}/{name}", view)

    def install(
        self,
        name: str,
        schema: str,
        partition_by: str = UNPARTITIONED,
        sort_by: Sequence[str] = (),
    ) -> Table:
        """Return the named table, creating it if it does not exist."""
        return self.table(name).create_if_absent(schema, partition_by, sort_by)


def _commit_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _is_deleted_sql(key_schema: str) -> str:
    """Build the SQL predicate that matches a ``stored`` row to a ``retired`` tombstone from a later commit."""
    key_conditions = (
        f"stored.{name} <=> retired.{name}"
        for name in map(_quote_identifier, StructType.fromDDL(key_schema).names)
    )
    return " AND ".join(
        [*key_conditions, f"coalesce(stored.{_WRITTEN_IN}, 0) < retired.{_WRITTEN_IN}"]
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"

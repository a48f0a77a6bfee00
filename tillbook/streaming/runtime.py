"""Helpers for reading streams and running Structured Streaming queries."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.sources.warehouse import IdempotentStep, Table
from tillbook.storage import MetadataStore

# State is never evicted, so keep it on disk in RocksDB and checkpoint only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read Parquet files under ``path``, including subdirectories, as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxFilesPerTrigger=max_files_per_trigger, recursiveFileLookup=True
    ).parquet(path)


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that checkpoint under ``progress_folder``, which must be on shared storage.

    With a trigger ``interval`` such as "1 minute", queries run until stopped. Without one, they process the
    available data and terminate, which suits scheduled jobs. ``state_partitions`` is fixed by a query's first
    run and defaults to the session's shuffle partition count.
    """

    progress_folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, IdempotentStep], None],
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch of new or updated rows. A batch may be replayed after a failure.

        The ``IdempotentStep`` holds the batch id and the query id, which is stable as long as the checkpoint exists.
        """
        checkpoint = MetadataStore(
            stream.sparkSession, f"{self.progress_folder}/{name}"
        )

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(
                batch_df,
                IdempotentStep(
                    f"stream {json.loads(checkpoint.read('metadata'))['id']}", batch_id
                ),
            )

        return self._start(
            name,
            stream.sparkSession,
            stream.writeStream.outputMode("update").foreachBatch(run_batch),
        )

    def append(self, name: str, stream: DataFrame, path: str) -> StreamingQuery:
        """Append the stream to the Parquet table at ``path`` with exactly-once semantics."""
        return self._start(
            name,
            stream.sparkSession,
            stream.writeStream.format("parquet").option("path", path),
        )

    def _start(
        self, name: str, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query_conf = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_SETTINGS.items()
        }
        if self.state_partitions:
            query_conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config on start, so the original values can be restored afterwards.
        original_conf = {key: spark.conf.get(key, None) for key in query_conf}
        try:
            _apply_spark_conf(spark, query_conf)
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.progress_folder}/{name}"
            )
        finally:
            _apply_spark_conf(spark, original_conf)


def require_same_streaming_query(table: Table, step: IdempotentStep) -> None:
    """Raise if ``table`` has steps from another writer, since a new query resets the batch ids and state it needs."""
    if other_writers := table.version().steps.keys() - {step.writer}:
        raise RuntimeError(
            f"{table.path} is kept by {min(other_writers)}; restart that from its progress folder, or fill a new warehouse"
        )


def await_all_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _apply_spark_conf(spark: SparkSession, conf: dict[str, str | None]) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

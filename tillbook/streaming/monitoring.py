"""Streaming jobs that monitor the revisions feed: daily volumes, release sessions and large-revision alerts."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.months import to_micros, period_number, to_utc_date
from tillbook.operators.alerts import (
    AlertRule,
    filter_alert_candidates,
    find_revision_alerts,
)
from tillbook.operators.revisions import PRELIMINARY
from tillbook.plans.upsert import read_matching_rows, upsert_latest
from tillbook.schema import AREA, DATE, SALES_REVISIONS, SERIES
from tillbook.sources.warehouse import (
    BY_SALES_YEAR,
    IdempotentStep,
    Warehouse,
    partition_by_hash,
)
from tillbook.storage import checkpoint_to_storage
from tillbook.streaming.runtime import StreamRunner, require_same_streaming_query


def deduplicate_revisions(revisions: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate a stream by ``revision_id`` using the state store, returning the id and ``columns``.

    ``dropDuplicates`` shuffles all duplicates of an id to one task, so each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["revision_id"].to_numpy(), return_index=True)[1]
            )

    selected_df = revisions.select("revision_id", *columns)
    return selected_df.mapInArrow(
        deduplicate_batches, selected_df.schema
    ).dropDuplicates(["revision_id"])


class DailyPublications:
    """Maintains total, null and late figure counts in ``table``, by UTC publication date and status."""

    def __init__(
        self, warehouse: Warehouse, late_after: timedelta = timedelta(hours=24)
    ) -> None:
        self.table = warehouse.install(
            "daily_publications",
            "published_day date, status string, figures bigint, null_figures bigint, late_figures bigint, "
            "max_delay_seconds bigint",
        )
        self._late_after = late_after

    def start(self, revisions: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
        derived_columns = [
            to_utc_date("published_at").alias("published_day"),
            col("sales").isNull().alias("is_null"),
            (unix_micros("received_at") - unix_micros("published_at")).alias("delay"),
        ]
        delay = col("delay")
        daily_counts = (
            deduplicate_revisions(revisions, "status", *derived_columns)
            .groupBy("published_day", "status")
            .agg(
                count("*").alias("figures"),
                count_if("is_null").alias("null_figures"),
                count_if(delay > to_micros(self._late_after)).alias("late_figures"),
                period_number(F.max(delay), timedelta(seconds=1)).alias(
                    "max_delay_seconds"
                ),
            )
        )
        return [runner.for_each_batch("daily_publications", daily_counts, self._store)]

    def _store(self, batch_df: DataFrame, step: IdempotentStep) -> None:
        require_same_streaming_query(self.table, step)
        # Daily counts only increase, so the row with the highest count is the latest.
        upsert_latest(
            self.table,
            checkpoint_to_storage(batch_df),
            ["published_day", "status"],
            ["figures"],
            step,
        )


class ReleaseSessions:
    """Sessionizes each area's revisions into ``table``; a gap longer than ``max_gap`` starts a new session.

    Spark's session window would drop late rows and shuffle an entire area to one task. Instead, each micro-batch
    is pre-aggregated map-side into one partial session per area and ``max_gap``-long period, which cannot contain
    a longer gap. These few partial sessions are then merged with the stored sessions, extending or combining them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        max_gap: timedelta = timedelta(minutes=30),
        buckets: int = 4,
    ):
        self.table = warehouse.install(
            "release_sessions",
            "area_id bigint, started_at timestamp, ended_at timestamp, figures bigint, "
            "preliminary_figures bigint, first_month date, last_month date",
            partition_by_hash(AREA, buckets=buckets),
            [AREA],
        )
        self._max_pause = max_gap

    def start(self, revisions: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
        preliminary_count = (
            (col("status") == PRELIMINARY).cast("int").alias("preliminary_figures")
        )
        events = deduplicate_revisions(
            revisions, AREA, DATE, "published_at", preliminary_count
        ).select(
            AREA,
            col("published_at").alias("started_at"),
            col("published_at").alias("ended_at"),
            lit(1).alias("figures"),
            "preliminary_figures",
            col(DATE).alias("first_month"),
            col(DATE).alias("last_month"),
        )
        return [runner.for_each_batch("release_sessions", events, self._merge)]

    def _merge(self, batch_df: DataFrame, step: IdempotentStep) -> None:
        require_same_streaming_query(self.table, step)
        period = period_number(unix_micros("started_at"), self._max_pause)
        partial_sessions = checkpoint_to_storage(
            _merge_sessions(batch_df.withColumn("span", period))
        )
        # Counts are additive, so skip replayed batches to avoid double counting.
        if self.table.has_applied(step):
            return
        area_window = Window.partitionBy(AREA).orderBy("started_at", "ended_at")
        max_previous_end = F.max("ended_at").over(
            area_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = unix_micros("started_at") - unix_micros(
            max_previous_end
        ) > to_micros(self._max_pause)
        changed = checkpoint_to_storage(
            read_matching_rows(
                self.table,
                partial_sessions.select(AREA),
                self.table.parts_of(partial_sessions),
            )
            .withColumn("is_new", lit(False))
            .unionByName(partial_sessions.withColumn("is_new", lit(True)))
            .withColumn("after_pause", exceeds_gap)
            .withColumn("span", count_if("after_pause").over(area_window))
            .withColumn(
                "changes", bool_or("is_new").over(Window.partitionBy(AREA, "span"))
            )
            .where("changes")
        )
        self.table.append(
            _merge_sessions(changed),
            changed.where(~col("is_new")).select(AREA, "started_at"),
            step=step,
        )


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    return (
        partial_sessions.groupBy(AREA, "span")
        .agg(
            *(F.min(name).alias(name) for name in ("started_at", "first_month")),
            *(F.max(name).alias(name) for name in ("ended_at", "last_month")),
            *(F.sum(name).alias(name) for name in ("figures", "preliminary_figures")),
        )
        .drop("span")
    )


class RevisionAlerts:
    """Appends an alert to ``table`` for each pair of preliminary and revised figures that matches ``rule``.

    Either side may arrive first and arbitrarily late, so both are stored, partitioned into periods the length of
    the rule's time limit. Each micro-batch is matched by key against stored figures in the same and adjacent
    periods. Spark's stream-stream join would compare all revisions of a key pairwise in one task.
    """

    def __init__(self, warehouse: Warehouse, rule: AlertRule = AlertRule()) -> None:
        self.table = warehouse.install(
            "revision_alerts",
            "preliminary_id bigint, revised_id bigint, area_id bigint, sales_date date, naics_code string, "
            "kind_of_business string, preliminary_sales decimal(18,2), revised_sales decimal(18,2), "
            "change_pct double",
            BY_SALES_YEAR,
        )
        partition_expr = f"unix_micros(published_at) div {to_micros(rule.within)}"
        schema = f"{SALES_REVISIONS}, seniority bigint"
        self._seen = warehouse.install(
            "revision_alert_figures", schema, partition_expr, [AREA]
        )
        if self._seen.version().split != partition_expr:
            raise ValueError(f"{self._seen.path} was filled under another time limit")
        self._rule = rule

    def start(self, revisions: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
        return [
            runner.for_each_batch(
                "revision_alerts", filter_alert_candidates(revisions), self._match
            )
        ]

    def _match(self, batch_df: DataFrame, step: IdempotentStep) -> None:
        require_same_streaming_query(self._seen, step)
        if self.table.has_applied(step):
            return
        # Earlier batches take precedence, so a duplicate neither overwrites the stored row nor is matched again.
        ranked_df = batch_df.withColumn("seniority", lit(-step.number))
        keys = [AREA, "revision_id", "published_at"]
        periods = upsert_latest(self._seen, ranked_df, keys, ["seniority"], step)
        scan_periods = {period + offset for period in periods for offset in (-1, 0, 1)}
        candidates = checkpoint_to_storage(
            read_matching_rows(
                self._seen, batch_df.select(*SERIES, DATE).distinct(), scan_periods
            )
        )
        alerts = find_revision_alerts(
            candidates, self._rule, is_new=col("seniority") == -step.number
        )
        self.table.append(alerts, step=step)

"""Streaming jobs that maintain the latest figures and their rolling trends from the revision feed.

State is kept in warehouse tables, so the streaming queries themselves are stateless.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.revisions import REVISION_ORDER
from tillbook.operators.rolling import DEFAULT_WINDOW_LENGTHS, latest_means
from tillbook.plans.upsert import read_matching_rows, upsert_latest
from tillbook.schema import BUSINESS_KEY, SALES_REVISIONS, SERIES
from tillbook.sources.warehouse import (
    BY_SALES_YEAR,
    IdempotentStep,
    Warehouse,
    partition_by_hash,
)
from tillbook.streaming.runtime import StreamRunner


class LatestFigures:
    """Maintains the latest revision for each business key in ``table``, including withdrawals."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.install(
            "latest_figures", SALES_REVISIONS, BY_SALES_YEAR, BUSINESS_KEY
        )

    def start(
        self, revisions_df: DataFrame, runner: StreamRunner
    ) -> list[StreamingQuery]:
        return [runner.for_each_batch("latest_figures", revisions_df, self._merge)]

    def _merge(self, revisions_df: DataFrame, _: IdempotentStep) -> None:
        upsert_latest(self.table, revisions_df, BUSINESS_KEY, REVISION_ORDER)


class RollingTrend:
    """Maintains the latest value and rolling means of each series in ``table``.

    A withdrawal can bring any older month back into the window, so all figures are stored. Both tables are
    hash-partitioned by series into ``buckets``, and each batch recomputes and writes only the affected series.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        lengths: Sequence[int] = DEFAULT_WINDOW_LENGTHS,
        buckets: int = 4,
    ):
        columns = (
            "area_id bigint, kind_of_business string, observations int, last_date date, last_sales decimal(28,2)",
            *(f"mean_{length} double" for length in lengths),
        )
        partition_by = partition_by_hash(*SERIES, buckets=buckets)
        self.table = warehouse.install(
            "rolling_trend", ", ".join(columns), partition_by
        )
        self._figures = warehouse.install(
            "rolling_trend_figures", SALES_REVISIONS, partition_by, SERIES
        )
        self._lengths = lengths

    def start(
        self, revisions_df: DataFrame, runner: StreamRunner
    ) -> list[StreamingQuery]:
        return [runner.for_each_batch("rolling_trend", revisions_df, self._refresh)]

    def _refresh(self, revisions_df: DataFrame, step: IdempotentStep) -> None:
        if self.table.has_applied(step):
            return
        partition_ids = upsert_latest(
            self._figures, revisions_df, BUSINESS_KEY, REVISION_ORDER
        )
        affected_series_df = revisions_df.select(*SERIES).distinct()
        means_df = latest_means(
            read_matching_rows(self._figures, affected_series_df, partition_ids),
            self._lengths,
        )
        self.table.append(means_df, retiring=affected_series_df, step=step)

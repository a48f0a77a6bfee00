"""Streaming ingestion of workbooks and text records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.amounts import total
from tillbook.operators import records
from tillbook.operators.sheets import DEFAULT_FORMAT, SheetFormat
from tillbook.plans.transform import ACCEPTED, extract
from tillbook.plans.upsert import upsert_latest
from tillbook.schema import (
    AREA,
    BUSINESS_KEY,
    DATE,
    LONG_RECORDS,
    RELEASE,
    STAGED_SALES,
    STAGING_COLUMNS,
)
from tillbook.session import run_concurrently
from tillbook.sources.inbox import (
    RELEASE_COLUMNS,
    RELEASE_ORDER,
    Inbox,
    distinct_releases,
)
from tillbook.sources.warehouse import BY_SALES_YEAR, IdempotentStep, Warehouse
from tillbook.storage import checkpoint_to_storage
from tillbook.streaming.runtime import StreamRunner

_RELEASE_SCHEMA = "release_id bigint, area_id bigint, received_at timestamp"


class WorkbookIngest:
    """Upserts valid workbooks into ``figures`` and records rejected ones in ``quarantine``.

    Conflicts are resolved by latest received time, not processing order. Keys that are missing from
    a newer workbook are retained.
    """

    def __init__(
        self, warehouse: Warehouse, sheet_format: SheetFormat = DEFAULT_FORMAT
    ) -> None:
        figure_schema = "sales_date date, naics_code string, kind_of_business string, sales decimal(18,2)"
        self.figures = warehouse.install(
            "workbook_figures",
            f"{_RELEASE_SCHEMA}, {figure_schema}",
            BY_SALES_YEAR,
            [AREA],
        )
        self.quarantine = warehouse.install(
            "workbook_quarantine", f"{_RELEASE_SCHEMA}, outcome string, error string"
        )
        self._form = sheet_format

    def start(
        self, inbox: Inbox, runner: StreamRunner, files_per_batch: int = 1000
    ) -> list[StreamingQuery]:
        """Start watching an inbox of xlsx files."""
        return [
            runner.for_each_batch(
                "workbook_ingest",
                inbox.watch(files_per_batch),
                partial(self._merge, inbox),
            )
        ]

    def _merge(self, inbox: Inbox, files_df: DataFrame, _: IdempotentStep) -> None:
        # Empty files trigger a batch but do not appear in it. Quarantining them again is a no-op.
        releases_df = distinct_releases(
            files_df.select(*RELEASE_COLUMNS).union(inbox.empty_files())
        )
        extracted = extract(files_df, releases_df, self._form)
        rejected_df = extracted.workbooks.where(col("outcome") != ACCEPTED)
        run_concurrently(
            files_df.sparkSession,
            [
                lambda: upsert_latest(
                    self.quarantine, rejected_df, [AREA, RELEASE], ["received_at"]
                ),
                lambda: upsert_latest(
                    self.figures,
                    checkpoint_to_storage(extracted.records),
                    BUSINESS_KEY,
                    RELEASE_ORDER,
                ),
            ],
        )


class RecordValidation:
    """Routes valid text records to a typed staging table and invalid ones to a quarantine table."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._staging = f"{warehouse.folder}/record_staging"
        self._quarantine = f"{warehouse.folder}/record_quarantine"

    def start(
        self, text_records_df: DataFrame, runner: StreamRunner
    ) -> list[StreamingQuery]:
        """Start one stateless streaming query per sink; neither requires a shuffle."""
        valid_df = records.get_valid_rows(text_records_df).select(
            "batch_id", "line_no", *STAGING_COLUMNS
        )
        return [
            runner.append("record_staging", valid_df, self._staging),
            runner.append(
                "record_quarantine",
                records.get_invalid_records(text_records_df),
                self._quarantine,
            ),
        ]

    def staged(self) -> DataFrame:
        return self._spark.read.schema(
            f"batch_id bigint, line_no int, {STAGED_SALES}"
        ).parquet(self._staging)

    def quarantined(self) -> DataFrame:
        return self._spark.read.schema(
            f"{LONG_RECORDS}, broken_rules array<string>"
        ).parquet(self._quarantine)

    def batch_report(self) -> DataFrame:
        """Return staged and quarantined row counts per ``batch_id``, with control totals for the staged rows."""
        is_staged = col("broken_rules").isNull()
        return (
            self.staged()
            .unionByName(self.quarantined(), allowMissingColumns=True)
            .groupBy("batch_id")
            .agg(
                count_if(is_staged).alias("staged_rows"),
                count_if(~is_staged).alias("quarantined_rows"),
                count_if(is_staged & col("sales").isNull()).alias("null_sales"),
                total("sales").alias("control_sum"),
                F.max(DATE).alias("last_date"),
            )
        )

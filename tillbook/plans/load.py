"""Load job: validate releases of text records, stage the latest valid release per area, and publish.

A ledger table tracks the status of every release, so the job can stop after staging and be resumed by
another process, and a release that has already been processed is never loaded again.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    lit,
    split,
    substring_index,
    when,
)

from tillbook.functions.amounts import total
from tillbook.operators import records
from tillbook.operators.joins import get_latest_records, salted_join
from tillbook.operators.profiles import count_null_sales
from tillbook.plans.audits import reconcile_counts
from tillbook.plans.publish import (
    DEFAULT_STAGING,
    DEFAULT_TARGET,
    install_staging,
    install_target,
    replace_areas,
)
from tillbook.schema import AREA, CSV_FIELDS, DATE, LABEL, RELEASE
from tillbook.sources import received_csv
from tillbook.sources.exports import write_report
from tillbook.sources.inbox import RELEASE_COLUMNS, RELEASE_ORDER, Inbox
from tillbook.sources.warehouse import Warehouse
from tillbook.storage import checkpoint_to_storage
from tillbook.tasks import small_files_packed

logger = logging.getLogger(__name__)

REJECTED = "rejected"
STAGED = "staged"
PUBLISHED = "published"
SUPERSEDED = "superseded"
STATUS_OK = "ok"
RELEASE_KEY = [AREA, RELEASE]

_LEDGER_SCHEMA = (
    "area_id bigint, release_id bigint, received_at timestamp, status string, input_rows bigint, reason string, "
    "fault string, offenders bigint, offending_values string"
)


class Load:
    """Manage the staging, target and ledger tables of a load, creating any that do not exist."""

    def __init__(
        self,
        warehouse: Warehouse,
        staging: str = DEFAULT_STAGING,
        target: str = DEFAULT_TARGET,
    ):
        self.staging = install_staging(warehouse, staging)
        self.target = install_target(warehouse, target)
        self.ledger = warehouse.install(f"{target}_releases", _LEDGER_SCHEMA)

    def unseen(self, inbox: Inbox) -> Inbox | None:
        """Return the inbox filtered to releases not in the ledger, or None if there are none. Opens no files."""
        if self.ledger.is_empty():
            return inbox
        unprocessed = inbox.narrowed_to(
            inbox.releases().join(self.ledger.read(), RELEASE_KEY, "left_anti")
        )
        return None if unprocessed.chosen == frozenset() else unprocessed

    def run(self, records_df: DataFrame, validation_df: DataFrame) -> None:
        """Stage and publish new releases."""
        self.stage(records_df, validation_df)
        self.publish()

    def stage(self, records_df: DataFrame, validation_df: DataFrame) -> None:
        """Record new releases in the ledger and stage those that are now the latest valid release for their area.

        ``records_df`` holds typed rows with their release key. ``validation_df`` has one row per release, as
        returned by ``validate_for_staging``. Anything left staged by an earlier run is published first, because
        the staging table is about to be overwritten.
        """
        self.publish()
        ledger_df = self.ledger.read()
        incoming_df = checkpoint_to_storage(
            validation_df.join(ledger_df, RELEASE_KEY, "left_anti")
        )
        if incoming_df.isEmpty():
            return
        valid_df = incoming_df.unionByName(ledger_df, allowMissingColumns=True).where(
            col("reason").isNull()
        )
        latest_df = get_latest_records(
            valid_df.select(*RELEASE_COLUMNS), [AREA], RELEASE_ORDER
        )
        status = when(col("reason").isNotNull(), REJECTED).otherwise(
            coalesce("status", lit(SUPERSEDED))
        )
        entries_df = checkpoint_to_storage(
            incoming_df.join(
                latest_df.select(*RELEASE_KEY, lit(STAGED).alias("status")),
                RELEASE_KEY,
                "left",
            )
            .withColumn("status", status)
            .select(*ledger_df.columns)
        )
        to_stage_df = entries_df.where(col("status") == STAGED)
        self.staging.replace(
            salted_join(
                records_df,
                to_stage_df.select(*RELEASE_KEY),
                RELEASE_KEY,
                [LABEL, DATE],
                "left_semi",
            ),
            audit=lambda staged_df: reconcile_counts(
                staged_df, to_stage_df, RELEASE_KEY, "staging"
            ),
        )
        self.ledger.replace(ledger_df.unionByName(entries_df))
        logger.info("Staged new releases in %s", self.staging.path)

    def publish(self) -> None:
        """Atomically publish the staged releases from storage. Do nothing if none are staged.

        If a run stops between the target commit and the ledger commit, the next run overwrites the same areas
        with the same rows.
        """
        ledger_df = self.ledger.read()
        status = col("status")
        pending_df = ledger_df.where(status == STAGED)
        if pending_df.isEmpty():
            return
        replace_areas(self.target, self.staging.read(), pending_df)
        refreshed_df = pending_df.select(AREA, lit(True).alias("refreshed"))
        new_status = when(status == STAGED, PUBLISHED).when(
            (status == PUBLISHED) & col("refreshed"), SUPERSEDED
        )
        entries_df = salted_join(ledger_df, refreshed_df, [AREA], [RELEASE], "left")
        self.ledger.replace(
            entries_df.withColumn("status", new_status.otherwise(status))
        )
        logger.info("Published the staged releases to %s", self.target.path)

    def held_back(self) -> DataFrame:
        """Return each area's latest release if it was rejected, meaning the area's data is stale."""
        return get_latest_records(self.ledger.read(), [AREA], RELEASE_ORDER).where(
            col("status") == REJECTED
        )

    def release_report(self) -> DataFrame:
        """Return the ledger with each release's row count, null sales count and total sales in the target."""
        by_release = self.target.read().groupBy(*RELEASE_KEY)
        target_stats_df = by_release.agg(
            count("*").alias("target_rows"),
            count_null_sales().alias("target_null_sales"),
            total("sales").alias("target_sales"),
        )
        report_df = self.ledger.read().join(target_stats_df, RELEASE_KEY, "left")
        return report_df.fillna(0, ["target_rows", "target_null_sales"])


def validate_for_staging(records_df: DataFrame, releases_df: DataFrame) -> DataFrame:
    """Return one validation result per release for ``Load.stage``.

    A file-level ``problem`` in ``releases_df`` takes precedence over record-level errors in ``records_df``.
    """
    problem = col("problem")
    error_type = when(problem == "empty_file", "missing_columns").otherwise(
        substring_index(problem, ":", 1)
    )
    details = split(substring_index(problem, ": ", -1), r"\|")
    missing = when(problem == "empty_file", lit(sorted(CSV_FIELDS))).when(
        error_type == "missing_columns", details
    )
    file_error = {
        "reason": problem,
        "fault": error_type,
        "offenders": array_size(missing),
        "offending_values": array_join(missing, "|"),
    }
    return releases_df.join(
        records.validate_releases(records_df, RELEASE_KEY), RELEASE_KEY, "left"
    ).select(
        *RELEASE_COLUMNS,
        coalesce("input_rows", lit(0)).alias("input_rows"),
        *(
            when(problem.isNull(), col(name)).otherwise(value).alias(name)
            for name, value in file_error.items()
        ),
    )


def diagnose_csv_folder(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Validate each CSV file without loading it, and report the first error to fix, if any.

    Write the report to ``output_folder`` and return it as written. It has each release's ``outcome`` ('ok' or an
    error type), the number of ``offenders``, and the missing columns or invalid months in ``offending_values``.
    """
    with small_files_packed(spark):
        _, validation_df = _read_and_validate(Inbox(spark, input_folder, "csv"))
    is_valid = col("fault").isNull()
    report_df = validation_df.select(
        RELEASE,
        AREA,
        when(is_valid, STATUS_OK).otherwise(col("fault")).alias("outcome"),
        when(is_valid, 0).otherwise(col("offenders")).alias("offenders"),
        "offending_values",
    )
    return write_report(report_df, output_folder)


def _read_and_validate(inbox: Inbox) -> tuple[DataFrame, DataFrame]:
    parsed_df = checkpoint_to_storage(
        records.parse_records(received_csv.scan_inbox(inbox))
    )
    records_df = parsed_df.where("is_record")
    return records_df, validate_for_staging(
        records_df, received_csv.validate_files(inbox.releases(), parsed_df)
    )


def load_csv_folder(
    spark: SparkSession,
    input_folder: str,
    warehouse: Warehouse,
    staging: str = DEFAULT_STAGING,
    target: str = DEFAULT_TARGET,
) -> Load:
    """Load the CSV files in ``input_folder``, each a full release for its area.

    An entire file is rejected, with the reason recorded in the ledger, if it is malformed or has a missing
    column, an invalid record or a duplicate key. A valid file with no records clears its area. Files already
    in the ledger are not read again.
    """
    loader = Load(warehouse, staging, target)
    if unprocessed := loader.unseen(Inbox(spark, input_folder, "csv")):
        loader.stage(*_read_and_validate(unprocessed))
    loader.publish()
    return loader


def load_batches(raw_df: DataFrame, loader: Load, stage_only: bool = False) -> None:
    """Load text records whose ``batch_id`` identifies a full release for their area; higher IDs are newer.

    Batches already in the ledger are skipped without being parsed. With ``stage_only``, new batches stay
    staged until the next run.
    """
    releases_df = raw_df.withColumnRenamed("batch_id", RELEASE)
    processed_df = loader.ledger.read().select(*RELEASE_KEY)
    records_df = records.parse_records(
        salted_join(releases_df, processed_df, RELEASE_KEY, ["line_no"], "left_anti")
    )
    validation_df = records.validate_releases(records_df, RELEASE_KEY)
    loader.stage(
        records_df, validation_df.withColumn("received_at", lit(None).cast("timestamp"))
    )
    if not stage_only:
        loader.publish()


def quarantine_invalid_records(raw_df: DataFrame, output_folder: str) -> DataFrame:
    """Write records that fail load validation to the ``quarantine`` subfolder and return them as written.

    Also write ``invalid_months``, a sorted list of each batch's invalid month names, the most common error.
    """
    quarantine_df = write_report(
        records.get_invalid_records(raw_df), f"{output_folder}/quarantine"
    )
    invalid_months_df = records.invalid_months(quarantine_df, ["batch_id"])
    write_report(
        invalid_months_df.orderBy("batch_id", "month_text"),
        f"{output_folder}/invalid_months",
    )
    return quarantine_df

"""Run the transform, load and validation stages as a single job."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillbook.operators.records import parse_records
from tillbook.operators.sheets import DEFAULT_FORMAT, SheetFormat
from tillbook.plans.audits import reconcile_counts
from tillbook.plans.load import REJECTED, RELEASE_KEY, Load, validate_for_staging
from tillbook.plans.transform import (
    ACCEPTED,
    REJECTION_REASONS,
    records_folder,
    transform_inbox,
)
from tillbook.plans.validate import Validation, validate_areas
from tillbook.sources.exports import write_report
from tillbook.sources.inbox import RELEASE_COLUMNS, Inbox
from tillbook.sources.long_csv import read_releases
from tillbook.storage import stored
from tillbook.tasks import compute_task_count

logger = logging.getLogger(__name__)


def run_pipeline(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    loader: Load,
    fmt: SheetFormat = DEFAULT_FORMAT,
) -> Validation:
    """Convert the workbooks in ``input_folder`` to long-format CSV and load them into ``loader.target``.

    Workbooks already in the ledger are not read again. An invalid workbook is rejected without blocking the rest;
    a failed stage raises and later stages do not run. In addition to the transform output for the new workbooks,
    ``output_folder`` receives ``rejections``, with the stage and reason for every release rejected so far,
    and the per-area ``summary`` and ``coverage`` reports, which are returned.
    """
    loader.publish()
    if unprocessed := loader.unseen(Inbox(spark, input_folder, "xlsx")):
        _ingest_workbooks(unprocessed, output_folder, loader, fmt)

    stage = when(col("reason").isin(*REJECTION_REASONS), "transform").otherwise("load")
    rejected_df = loader.ledger.read().where(col("status") == REJECTED)
    write_report(
        rejected_df.select(*RELEASE_KEY, stage.alias("stage"), "reason"),
        f"{output_folder}/rejections",
    )

    logger.info("Validating %s", loader.target.path)
    return validate_areas(loader.target.read()).write(output_folder)


def _ingest_workbooks(
    inbox: Inbox, output_folder: str, loader: Load, fmt: SheetFormat
) -> None:
    logger.info("Transforming %s", inbox.folder)
    workbooks_df = transform_inbox(inbox, output_folder, fmt).workbooks
    is_accepted = col("outcome") == ACCEPTED

    logger.info("Loading %s", loader.target.path)
    accepted_df = workbooks_df.where(is_accepted).withColumnRenamed(
        "records", "input_rows"
    )
    # The scan orders files by size, so partitions are skewed; smaller partitions balance the work across cores.
    num_partitions = 4 * compute_task_count(
        inbox.spark, accepted_df.agg(F.sum("input_rows")).first()[0] or 0
    )
    raw_df = read_releases(inbox.spark, records_folder(output_folder)).drop(
        "received_at"
    )
    records_df = stored(parse_records(raw_df).coalesce(num_partitions), "rows")
    reconcile_counts(records_df, accepted_df, RELEASE_KEY, "the CSV")
    releases_df = workbooks_df.select(
        *RELEASE_COLUMNS, when(~is_accepted, col("outcome")).alias("problem")
    )
    loader.run(records_df, validate_for_staging(records_df, releases_df))

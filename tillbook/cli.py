"""Run Tillbook's jobs. Arguments may also be read from a file named with @, one per line."""

import logging
import time
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook import schema
from tillbook.operators.series import normalize_label_spellings
from tillbook.plans import reports
from tillbook.plans.load import STATUS_OK, Load, diagnose_csv_folder, load_csv_folder
from tillbook.plans.lookup import look_up_sales
from tillbook.plans.pipeline import run_pipeline
from tillbook.plans.publish import (
    DEFAULT_BUCKETS,
    DEFAULT_STAGING,
    DEFAULT_TARGET,
    install_target,
    publish_offers,
    publish_to_database,
)
from tillbook.plans.revise import merge_revisions
from tillbook.plans.transform import ACCEPTED, transform_folder
from tillbook.plans.validate import validate_table
from tillbook.queries import selections
from tillbook.queries.catalog import get_all_queries
from tillbook.session import build_session
from tillbook.sources import long_csv
from tillbook.sources.adhoc import run_sql
from tillbook.sources.database import DEFAULT_BATCH_SIZE, Database
from tillbook.sources.exports import export_by_year, write_report
from tillbook.sources.inbox import Inbox
from tillbook.sources.warehouse import Table, Warehouse, partition_by_hash
from tillbook.streaming.figures import LatestFigures, RollingTrend
from tillbook.streaming.ingest import RecordValidation, WorkbookIngest
from tillbook.streaming.monitoring import (
    DailyPublications,
    ReleaseSessions,
    RevisionAlerts,
)
from tillbook.streaming.runtime import (
    StreamRunner,
    await_all_queries,
    read_parquet_stream,
)

logger = logging.getLogger(__name__)

# Each stream's job, and the schema of the Parquet files that it reads; workbooks have none.
STREAMS = {
    "workbooks": (WorkbookIngest, None),
    "records": (RecordValidation, schema.LONG_RECORDS),
    "latest-figures": (LatestFigures, schema.SALES_REVISIONS),
    "rolling-trend": (RollingTrend, schema.SALES_REVISIONS),
    "daily-publications": (DailyPublications, schema.SALES_REVISIONS),
    "release-sessions": (ReleaseSessions, schema.SALES_REVISIONS),
    "revision-alerts": (RevisionAlerts, schema.SALES_REVISIONS),
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    started = time.perf_counter()
    options.run(
        SparkSession.getActiveSession() or build_session(f"tillbook {options.command}"),
        options,
    )
    logger.info(
        "Finished %s in %.1f seconds", options.command, time.perf_counter() - started
    )


def install(spark: SparkSession, options: Namespace) -> None:
    """Create the published table with a chosen number of buckets. Other commands create it with a few."""
    install_target(
        _open_warehouse(spark, options),
        options.target,
        partition_by_hash(schema.AREA, buckets=options.buckets),
    )


def transform(spark: SparkSession, options: Namespace) -> None:
    """Turn a folder of xlsx workbooks into long-format CSV."""
    workbooks = transform_folder(spark, options.input, options.output).workbooks
    workbooks.groupBy("outcome").count().show()
    _report_findings(
        workbooks.where(col("outcome") != ACCEPTED),
        "Workbooks that were rejected",
        options,
    )


def diagnose(spark: SparkSession, options: Namespace) -> None:
    """Tell which CSV files a load would reject, and what to fix in each."""
    report = diagnose_csv_folder(spark, options.input, options.output)
    _report_findings(
        report.where(col("outcome") != STATUS_OK),
        "Files that would be rejected",
        options,
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """Validate, stage and publish a folder of CSV files."""
    tables = load_csv_folder(
        spark,
        options.input,
        _open_warehouse(spark, options),
        options.staging,
        options.target,
    )
    _report_rejected_releases(tables, options)


def pipeline(spark: SparkSession, options: Namespace) -> None:
    """Transform, load and validate a folder of xlsx workbooks."""
    tables = Load(_open_warehouse(spark, options), options.staging, options.target)
    run_pipeline(spark, options.input, options.output, tables).summary.show()
    _report_rejected_releases(tables, options)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the sound areas in a Parquet table of typed rows."""
    offers = spark.read.schema(schema.STAGED_SALES).parquet(options.input)
    publication = publish_offers(
        offers, _open_warehouse(spark, options), options.staging, options.target
    )
    publication.verdicts.groupBy("reason").count().show(truncate=False)


def revise(spark: SparkSession, options: Namespace) -> None:
    """Merge a Parquet table of revisions into the published table."""
    revisions = spark.read.schema(schema.SALES_REVISIONS).parquet(options.input)
    merge_revisions(
        install_target(_open_warehouse(spark, options), options.target), revisions
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Fold the changes that were appended to a warehouse table into it, while no other job writes to it."""
    _open_warehouse(spark, options).table(options.name).compact()


def lookup(spark: SparkSession, options: Namespace) -> None:
    """Fetch the figures of some labels and months from a published table."""
    request = spark.createDataFrame(
        [("request", label) for label in options.labels], schema.LABEL_LISTS
    )
    found = look_up_sales(
        _read_table(spark, options.table),
        request,
        options.first,
        options.last,
        options.fold,
    )
    _output_result(found.figures.drop("list_name"), options)
    _report_findings(
        found.absent.drop("list_name"),
        "Requested labels without a value in an area",
        options,
    )


def validate(spark: SparkSession, options: Namespace) -> None:
    """Show a published table's summary and the coverage of its latest year."""
    validation = validate_table(_read_table(spark, options.table))
    validation.summary.show()
    validation.coverage.show()


def trend(spark: SparkSession, options: Namespace) -> None:
    """Write the trend report."""
    sales = _read_sales_for_labels(spark, options, [options.total, *options.labels])
    _report_rejected_areas(
        reports.write_trend_report(
            sales, options.total, options.labels, options.output
        ),
        options,
    )


def change(spark: SparkSession, options: Namespace) -> None:
    """Write the percentage-change report."""
    sales = _read_sales_for_labels(spark, options, options.labels)
    _report_rejected_areas(
        reports.write_change_report(sales, options.labels, options.output), options
    )


def rolling(spark: SparkSession, options: Namespace) -> None:
    """Write the rolling-window report."""
    sales = _read_sales_for_labels(spark, options, options.labels)
    _report_rejected_areas(
        reports.write_rolling_report(
            sales, options.labels, options.output, options.lengths
        ),
        options,
    )


def export(spark: SparkSession, options: Namespace) -> None:
    """Export a published table as long-format CSV, or as sorted Parquet by year."""
    write = long_csv.export_table if options.format == "csv" else export_by_year
    write(_read_table(spark, options.table), options.output)


def mirror(spark: SparkSession, options: Namespace) -> None:
    """Copy a published table into a relational database, through a staging table there."""
    database = Database(options.url, dict(options.property), options.connections)
    sales = _read_table(spark, options.table)
    target = publish_to_database(
        sales, database, options.staging, options.target, options.batch_size
    )
    logger.info("Published %d rows to %s", target.count(), target.name)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL, with :name parameters, on a published table, which it calls monthly_sales."""
    parameters = dict(options.parameter)
    _output_result(
        run_sql(
            spark,
            options.statement,
            parameters,
            {"monthly_sales": _read_table(spark, options.table)},
        ),
        options,
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a dataset folder."""
    _output_result(get_all_queries()[options.name](spark, options.dataset), options)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    job, layout = STREAMS[options.name]
    running = job(_open_warehouse(spark, options))
    runner = StreamRunner(options.progress, options.interval)
    if layout is None:
        await_all_queries(
            running.start(
                Inbox(spark, options.input, "xlsx"), runner, options.files_per_batch
            )
        )
    else:
        await_all_queries(
            running.start(
                read_parquet_stream(
                    spark, options.input, layout, options.files_per_batch
                ),
                runner,
            )
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillbook", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    folders = {
        "input": "the folder to read",
        "output": "the folder to write; earlier output in it is replaced",
        "warehouse": "the folder of the stored tables",
        "table": "the folder of a warehouse table, or of plain Parquet",
        "dataset": "a folder of tables named <table>.parquet",
        "progress": "the folder in which the stream saves its progress",
    }

    def add(
        run: Callable[[SparkSession, Namespace], None], *needs: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in needs:
            command.add_argument(f"--{name}", required=True, help=folders[name])
        if "warehouse" in needs:
            command.add_argument(
                "--database",
                help="a catalog database in which to keep a view of each table",
            )
        return command

    command = add(install, "warehouse")
    command.add_argument("--target", default=DEFAULT_TARGET)
    command.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="the table's number of folders",
    )
    add(compact, "warehouse").add_argument(
        "name", nargs="?", default=DEFAULT_TARGET, help="the table to compact"
    )
    for run in (transform, diagnose):
        add(run, "input", "output").add_argument(
            "--strict", action="store_true", help="fail if a file is rejected"
        )
    loads = [
        add(load, "input", "warehouse"),
        add(pipeline, "input", "output", "warehouse"),
    ]
    for command in loads:
        command.add_argument(
            "--strict",
            action="store_true",
            help="fail if an area's newest release is rejected",
        )
    to_database = add(mirror, "table")
    for command in (*loads, add(publish, "input", "warehouse"), to_database):
        command.add_argument("--staging", default=DEFAULT_STAGING)
        command.add_argument("--target", default=DEFAULT_TARGET)
    to_database.add_argument("--url", required=True, help="the database's JDBC URL")
    to_database.add_argument(
        "--property", nargs=2, metavar=("NAME", "VALUE"), action="append", default=[]
    )
    to_database.add_argument("--connections", type=int, default=Database.connections)
    to_database.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
    add(revise, "input", "warehouse").add_argument("--target", default=DEFAULT_TARGET)
    add(validate, "table")

    def add_by_label(
        run: Callable, labels: Sequence[str] | None, *needs: str
    ) -> ArgumentParser:
        command = add(run, "table", *needs)
        command.add_argument(
            "--labels", nargs="+", default=labels, required=labels is None
        )
        command.add_argument(
            "--fold",
            action="store_true",
            help="match labels in any case, with or without accents",
        )
        command.add_argument(
            "--strict", action="store_true", help="fail if an area cannot be served"
        )
        return command

    add_by_label(trend, selections.PASTIME_LABELS, "output").add_argument(
        "--total", default=selections.TOTAL
    )
    add_by_label(change, selections.HAT_LABELS, "output")
    command = add_by_label(rolling, selections.ESSENTIAL_LABELS, "output")
    command.add_argument(
        "--lengths", nargs="+", type=int, default=reports.DEFAULT_WINDOW_LENGTHS
    )
    command = add_by_label(lookup, None)
    command.add_argument("--output", help=folders["output"])
    for end in ("first", "last"):
        command.add_argument(
            f"--{end}",
            type=date.fromisoformat,
            help=f"the {end} month, such as 2024-01-01",
        )
    add(export, "table", "output").add_argument(
        "--format", choices=["csv", "parquet"], default="csv"
    )

    command = add(sql, "table")
    command.add_argument("statement")
    command.add_argument(
        "--parameter", nargs=2, metavar=("NAME", "VALUE"), action="append", default=[]
    )
    command.add_argument("--output", help=folders["output"])
    command = add(query, "dataset")
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {one.__doc__}" for name, one in get_all_queries().items()
    )
    command.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="NAME",
        help="one of the queries below",
    )
    command.add_argument("--output", help=folders["output"])

    command = add(stream, "input", "warehouse", "progress")
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    command.add_argument("--files-per-batch", type=int, default=1000)
    return parser


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _read_table(spark: SparkSession, folder: str) -> DataFrame:
    table = Table(spark, folder)
    return table.read() if table.exists() else spark.read.parquet(folder)


def _read_sales_for_labels(
    spark: SparkSession, options: Namespace, labels: Sequence[str]
) -> DataFrame:
    sales = _read_table(spark, options.table)
    return normalize_label_spellings(sales, labels) if options.fold else sales


def _output_result(result: DataFrame, options: Namespace) -> None:
    (write_report(result, options.output) if options.output else result).show(
        truncate=False
    )


def _report_rejected_releases(tables: Load, options: Namespace) -> None:
    tables.ledger.read().groupBy("status", "reason").count().orderBy(
        "status", "reason"
    ).show(truncate=False)
    _report_findings(
        tables.held_back().drop("status"),
        "Areas whose newest release was rejected",
        options,
    )


def _report_rejected_areas(report: reports.Report, options: Namespace) -> None:
    logger.info("Wrote the tables %s", ", ".join(report.tables))
    report.tables["refused"].groupBy("reason").count().show(truncate=False)
    _report_findings(report.tables["refused"], "Areas that were refused", options)


def _report_findings(findings: DataFrame, subject: str, options: Namespace) -> None:
    """Show the first findings, and with ``--strict`` end with a failure if there are any."""
    if count := findings.count():
        logger.warning("%s: %d", subject, count)
        findings.show(truncate=False)
        if options.strict:
            raise SystemExit(f"{subject}: {count}")

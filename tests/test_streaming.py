"""Tests for streaming jobs on synthetic data. Each new input restarts the job and replays its last micro-batch."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    time_after_load,
    create_df,
    month,
    revision_row,
    revisions_df,
    write_inbox_file,
    build_xlsx,
    build_year_sheet,
)
from tests.compare import assert_rows_equal, collect_rows, count_parquet_rows
from tillbook.schema import LONG_RECORDS, SALES_REVISIONS
from tillbook.sources.inbox import Inbox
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


@pytest.fixture
def catch_up(tmp_path):
    """Return a function that runs a job on available input, then deletes its last checkpoint commit to simulate a crash."""

    def run(job, stream):
        for query in job.start(
            stream, StreamRunner(str(tmp_path / "progress"), state_partitions=2)
        ):
            query.awaitTermination()
        for commits_dir in tmp_path.glob("progress/*/commits"):
            last_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda file: int(file.name)
            )
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    return run


@pytest.fixture
def feed(spark, tmp_path, catch_up):
    def process_batches(job, *batches):
        for batch in batches:
            revisions_df(spark, *batch).coalesce(1).write.parquet(
                str(tmp_path / "feed"), mode="append"
            )
            catch_up(
                job, read_parquet_stream(spark, str(tmp_path / "feed"), SALES_REVISIONS)
            )
        return job

    return process_batches


@pytest.mark.usefixtures("any_change_size")
def test_older_revision_does_not_overwrite_newer(warehouse, feed):
    first_revision = revision_row(1, 10, time_after_load(days=1))
    job = feed(
        LatestFigures(warehouse),
        [first_revision, revision_row(3, None, time_after_load(days=2))],
        [revision_row(2, 20, time_after_load(days=2)), first_revision],
    )
    assert collect_rows(job.table.read(), "revision_id", "sales") == [(3, None)]


def test_rolling_mean_falls_back_to_older_month_after_withdrawal(warehouse, feed):
    revisions = [
        revision_row(n, 10 * n, time_after_load(), day=month(n)) for n in range(1, 4)
    ]
    other_revisions = [
        revision_row(4, 1, time_after_load(), label="gone"),
        revision_row(5, 7, time_after_load(), label="quiet"),
    ]
    job = feed(
        RollingTrend(warehouse, lengths=[2], buckets=1), revisions + other_revisions
    )
    assert collect_rows(job.table.read(), "kind_of_business", "mean_2") == [
        ("A", 25),
        ("gone", None),
        ("quiet", None),
    ]
    feed(
        job,
        [
            revision_row(6, None, time_after_load(days=1), day=month(3)),
            revision_row(7, None, time_after_load(days=1), label="gone"),
        ],
    )
    assert collect_rows(job.table.read()) == [
        (1, "A", 2, month(2), 20, 15),
        (1, "quiet", 1, month(0), 7, None),
    ]


def test_daily_counts_deduplicate_revisions_and_include_late_data(warehouse, feed):
    on_time = revision_row(
        1, None, time_after_load(hours=23), received_at=time_after_load(hours=47)
    )
    late = revision_row(
        2, 1, time_after_load(), received_at=time_after_load(hours=24, microseconds=1)
    )
    job = feed(
        DailyPublications(warehouse),
        [on_time],
        [revision_row(3, 1, time_after_load(days=400))],
        [late, on_time],
    )
    assert collect_rows(job.table.read()) == [
        (date(2025, 1, 1), "revised", 2, 1, 1, 86400),
        (date(2026, 2, 5), "revised", 1, 0, 0, 0),
    ]


def test_late_revision_merges_two_release_sessions(warehouse, feed):
    after_session_gap = time_after_load(minutes=90, microseconds=1)
    first_batch = [
        revision_row(1, 1, time_after_load(), status="preliminary"),
        revision_row(2, 1, time_after_load(minutes=60)),
        revision_row(3, 1, after_session_gap),
    ]
    job = feed(ReleaseSessions(warehouse), first_batch)
    assert job.table.read().count() == 3
    feed(
        job,
        [
            revision_row(4, 1, time_after_load(minutes=30), day=month(5)),
            revision_row(5, 1, time_after_load(), area=2),
            *first_batch,
        ],
    )
    assert collect_rows(job.table.read()) == [
        (1, time_after_load(), time_after_load(minutes=60), 3, 1, month(0), month(5)),
        (1, after_session_gap, after_session_gap, 1, 0, month(0), month(0)),
        (2, time_after_load(), time_after_load(), 1, 0, month(0), month(0)),
    ]


def test_alerts_apply_change_threshold_and_time_window_in_any_arrival_order(
    warehouse, feed
):
    preliminary = revision_row(1, 100, time_after_load(), status="preliminary")
    revised = [
        revision_row(2, 105, time_after_load(days=1)),
        revision_row(3, 105.01, time_after_load(days=90)),
        revision_row(4, 200, time_after_load(days=90, microseconds=1)),
        revision_row(5, 200, time_after_load(microseconds=-1)),
        revision_row(6, 200, time_after_load(days=1), code="other"),
    ]
    job = feed(
        RevisionAlerts(warehouse),
        revised,
        [preliminary],
        [revision_row(7, 0, time_after_load()), preliminary, *revised],
    )
    assert_rows_equal(
        collect_rows(job.table.read(), "preliminary_id", "revised_id", "change_pct"),
        [(1, 3, 5.01), (1, 7, -100)],
    )


def test_each_record_is_routed_to_exactly_one_output(
    spark, warehouse, tmp_path, catch_up
):
    job = RecordValidation(warehouse)
    folder = str(tmp_path / "feed")
    for index, (month_text, sales) in enumerate(
        [("Feb", "2"), ("nope", "4"), ("Feb", "(S)")]
    ):
        record = (7, index, 1, "2024", month_text, None, "A", sales)
        create_df(spark, LONG_RECORDS, [record]).write.parquet(folder, mode="append")
        catch_up(job, read_parquet_stream(spark, folder, LONG_RECORDS))
    assert collect_rows(job.batch_report()) == [(7, 2, 1, 1, 2, month(1))]
    assert collect_rows(job.quarantined(), "broken_rules") == [(["bad_month"],)]


def test_workbooks_merge_by_time_received(spark, warehouse, tmp_path, catch_up):
    job = WorkbookIngest(warehouse)
    inbox = tmp_path / "in"
    write_inbox_file(
        inbox,
        1,
        1,
        build_xlsx({"2024": build_year_sheet(2024, [1, "A", "(S)", 2])}),
        day=5,
    )
    write_inbox_file(inbox, 1, 2, b"damaged on purpose", day=6)
    catch_up(job, Inbox(spark, str(inbox), "xlsx"))
    write_inbox_file(
        inbox,
        1,
        3,
        build_xlsx({"2024": build_year_sheet(2024, [1, "A", 9, 9], [2, "B", 3])}),
        day=1,
    )
    catch_up(job, Inbox(spark, str(inbox), "xlsx"))
    figures = job.figures.read()
    assert figures.count() == 24
    assert collect_rows(
        figures.dropna(), "kind_of_business", "sales", "release_id"
    ) == [("A", 2, 1), ("B", 3, 3)]
    assert collect_rows(job.quarantine.read(), "release_id", "outcome") == [
        (2, "unreadable")
    ]
    assert count_parquet_rows(warehouse.folder) == 24 + 1


def test_empty_workbook_is_quarantined_when_it_is_the_only_input(
    spark, warehouse, tmp_path, catch_up
):
    job = WorkbookIngest(warehouse)
    catch_up(job, Inbox(spark, write_inbox_file(tmp_path / "in", 1, 1, b""), "xlsx"))
    assert collect_rows(job.quarantine.read(), "release_id", "outcome") == [
        (1, "unreadable")
    ]


@pytest.mark.parametrize(
    "stream",
    [LatestFigures, RollingTrend, DailyPublications, ReleaseSessions, RevisionAlerts],
)
def test_single_row_batch_has_bounded_write_amplification(warehouse, feed, stream):
    history = [
        revision_row(
            2 * n + offset,
            1 + offset,
            time_after_load(days=n, minutes=offset),
            label=str(n),
            status=status,
        )
        for n in range(100)
        for offset, status in enumerate(["preliminary", "revised"])
    ]
    job = feed(stream(warehouse), history)
    initial_row_count = count_parquet_rows(warehouse.folder)
    feed(job, [revision_row(1000, 9, time_after_load(minutes=2), label="0")])
    assert (
        initial_row_count >= 100
        and 0 < count_parquet_rows(warehouse.folder) - initial_row_count <= 4
    )


@pytest.mark.parametrize("stream", [ReleaseSessions, RevisionAlerts, DailyPublications])
def test_stream_with_new_checkpoint_cannot_resume_existing_monitoring_table(
    spark, warehouse, tmp_path, feed, stream
):
    job = feed(stream(warehouse), [revision_row(1, 1, time_after_load())])
    revisions_df(spark, revision_row(2, 1, time_after_load(days=1))).write.parquet(
        str(tmp_path / "other feed")
    )
    other_source = read_parquet_stream(
        spark, str(tmp_path / "other feed"), SALES_REVISIONS
    )
    with pytest.raises(
        StreamingQueryException, match="restart that from its progress folder"
    ):
        await_all_queries(
            job.start(
                other_source,
                StreamRunner(str(tmp_path / "other progress"), state_partitions=2),
            )
        )


def test_starting_stream_leaves_session_config_unchanged(spark, warehouse, feed):
    original_conf = spark.conf.getAll
    feed(LatestFigures(warehouse), [revision_row(1, 1, time_after_load())])
    assert spark.conf.getAll == original_conf

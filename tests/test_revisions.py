"""Tests for batch revision processing: version history, snapshots, merges and incremental totals."""

import random
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from tests.builders import (
    time_after_load,
    series_rows,
    month,
    monthly_sales_df,
    revision_row,
    revisions_df,
    staged,
)
from tests.compare import assert_rows_equal, collect_rows
from tillbook.operators import revisions as operators
from tillbook.operators.alerts import find_revision_alerts
from tillbook.plans.revise import AnnualTotals


def test_history_deduplicates_breaks_ties_and_skips_unchanged_values(spark):
    feed_rows = [
        revision_row(1, None, time_after_load(days=1)),
        revision_row(2, 5, time_after_load(days=2)),
        revision_row(3, 7, time_after_load(days=2)),
        revision_row(4, 7, time_after_load(days=3)),
        revision_row(5, None, time_after_load(days=4)),
    ]
    history_df = operators.build_version_history(
        revisions_df(spark, *feed_rows, *feed_rows)
    )
    assert collect_rows(
        history_df, "version_no", "revision_id", "sales", "valid_from", "valid_to"
    ) == [
        (1, 1, None, time_after_load(days=1), time_after_load(days=2)),
        (2, 3, 7, time_after_load(days=2), time_after_load(days=4)),
        (3, 5, None, time_after_load(days=4), None),
    ]


def test_history_is_correct_when_hot_key_spans_many_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(2)
    hot_key_values = [
        value
        for _ in range(60)
        for value in [rng.choice([None, 1, 2])] * rng.choice([1, 1, 2, 30])
    ]
    feed_rows, expected = [], []
    for label, values in {
        "before": [1, 1, 2],
        "hot": hot_key_values,
        "later": [None],
    }.items():
        feed_rows += [
            revision_row(
                len(feed_rows) + n, value, time_after_load(hours=n), label=label
            )
            for n, value in enumerate(values)
        ]
        change_indices = [
            n for n, value in enumerate(values) if n == 0 or value != values[n - 1]
        ]
        end_times = [*(time_after_load(hours=n) for n in change_indices[1:]), None]
        expected += [
            (label, version_no, values[n], time_after_load(hours=n), valid_to)
            for version_no, (n, valid_to) in enumerate(
                zip(change_indices, end_times), 1
            )
        ]
    history_df = operators.build_version_history(revisions_df(spark, *feed_rows))
    assert_rows_equal(
        collect_rows(
            history_df,
            "kind_of_business",
            "version_no",
            "sales",
            "valid_from",
            "valid_to",
        ),
        expected,
    )


def test_snapshot_includes_only_revisions_received_by_as_of_date(spark):
    feed_df = revisions_df(
        spark,
        *[revision_row(1, 10, time_after_load(days=-9))] * 2,
        revision_row(2, 20, time_after_load(days=-5), received_at=time_after_load()),
        revision_row(
            3, 30, time_after_load(days=-7), received_at=time_after_load(days=3)
        ),
    )
    snapshots_df = operators.get_revisions_as_of(
        feed_df, [date(2024, 1, 1), date(2025, 1, 1), date(2025, 2, 1)]
    )
    assert collect_rows(snapshots_df, "as_of", "sales", "known_revisions") == [
        (date(2025, 1, 1), 10, 1),
        (date(2025, 2, 1), 20, 3),
    ]


def test_alerts_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(5)
    values = [None, 0, -3, 94.99, 95, 99.9, 100, 100.1, 104.9, 105, 105.01, 105.2, 300]
    feed_rows = [
        revision_row(
            n,
            rng.choice(values),
            time_after_load(days=rng.randrange(-200, 200, 10)),
            code=code,
            status=status,
        )
        for n, (code, status) in enumerate(
            [*product([None, "1"], ["preliminary", "revised", "withdrawn"])] * 60
        )
    ]
    expected = [
        (a[0], b[0])
        for a, b in product(feed_rows, feed_rows)
        if (a[3], a[6], b[6]) == (b[3], "preliminary", "revised")
        and timedelta(0) <= b[7] - a[7] <= timedelta(90)
        if None not in (a[5], b[5]) and 0 < a[5] < 20 * abs(b[5] - a[5])
    ]
    assert (
        collect_rows(
            find_revision_alerts(revisions_df(spark, *feed_rows)),
            "preliminary_id",
            "revised_id",
        )
        == expected
    )


def test_alerts_avoid_pairwise_comparison_for_hot_key_with_small_changes(spark):
    num_revisions = 400_000
    revision_id_col = col("revision_id")
    feed_df = (
        revisions_df(spark, revision_row(0, 1, time_after_load()))
        .withColumn("revision_id", explode(sequence(lit(0), lit(num_revisions - 1))))
        .withColumn(
            "status", when(revision_id_col % 2 == 0, "preliminary").otherwise("revised")
        )
        .withColumn(
            "sales",
            when(revision_id_col < 2, 9e7)
            .otherwise(1e7 + revision_id_col)
            .cast("decimal(18,2)"),
        )
    )
    assert find_revision_alerts(feed_df).count() == num_revisions - 2


def test_release_diff_classifies_all_change_types(spark):
    old_df = monthly_sales_df(
        spark,
        series_rows("A", [1, None, 3, 4, 5, None, 7]),
        series_rows("A", [1], area=2),
    )
    new_df = staged(
        spark,
        series_rows("A", [1, 2, None, 5, ..., None, 7, 8]),
        series_rows("A", [...] * 6 + [7]),
    )
    assert collect_rows(
        operators.diff_releases(new_df, old_df),
        "sales_date",
        "change_type",
        "new_sales",
        "difference",
    ) == [
        (month(1), "filled", 2, None),
        (month(2), "blanked", None, None),
        (month(3), "revised", 5, 1),
        (month(4), "removed", None, None),
        (month(6), "ambiguous", None, None),
        (month(7), "added", 8, None),
    ]


def test_incremental_updates_rewrite_only_affected_years_and_are_idempotent(
    spark, warehouse
):
    sales_df = monthly_sales_df(
        spark,
        series_rows("A", [1, 2]),
        series_rows("B", [4]),
        series_rows("C", [8]),
        series_rows("A", [9], year=2010),
    )
    totals = AnnualTotals(warehouse, sales_df)
    totals.build()
    unaffected_files = totals.table.read([2010]).inputFiles()

    first_batch = revision_row(1, 10, time_after_load(days=5)), revision_row(
        2, None, time_after_load(days=1), label="B"
    )
    totals.apply("first", revisions_df(spark, *first_batch))
    late_batch = (
        revision_row(3, 99, time_after_load(days=4)),
        revision_row(4, 99, time_after_load(), day=month(1)),
        revision_row(5, 7, time_after_load(days=-1), day=month(12)),
    )
    totals.apply("second", revisions_df(spark, *late_batch))
    totals.apply("empty", revisions_df(spark))
    version = totals.table.version()
    AnnualTotals(warehouse, sales_df).apply(
        "first", revisions_df(spark, *reversed(first_batch))
    )

    assert totals.table.version() == version
    assert totals.table.read([2010]).inputFiles() == unaffected_files
    assert collect_rows(totals.table.read().drop("area_id")) == [
        ("A", 2010, 9, 1),
        ("A", 2024, 12, 2),
        ("A", 2025, 7, 1),
        ("C", 2024, 8, 1),
    ]


def test_received_year_is_reprocessed_when_new_revisions_arrive(spark, warehouse):
    totals = AnnualTotals(warehouse, monthly_sales_df(spark, series_rows("A", [1, 2])))
    first_revision = revision_row(1, 10, time_after_load(days=1))
    totals.apply_by_year_received(revisions_df(spark, first_revision))
    totals.apply_by_year_received(
        revisions_df(
            spark, first_revision, revision_row(2, 500, time_after_load(days=2))
        )
    )
    assert collect_rows(totals.table.read(), "yearly_sales") == [(502,)]

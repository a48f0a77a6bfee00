"""Tests for warehouse tables, exports, the relational connector and ad hoc SQL."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.builders import create_df, series_rows, monthly_sales_df
from tests.compare import collect_rows
from tillbook.sources.adhoc import run_sql
from tillbook.sources.exports import export_by_year, replacing, write_report
from tillbook.sources.warehouse import BY_YEAR, IdempotentStep, Warehouse
from tillbook.storage import new_scratch_path, get_shared_folder

TABLE_SCHEMA = "year int, value string"


@pytest.fixture
def table(spark, warehouse):
    new_table = warehouse.install("things", TABLE_SCHEMA, BY_YEAR)
    new_table.replace(create_df(spark, TABLE_SCHEMA, [(2023, "a"), (2024, "b")]))
    return new_table


def test_reinstall_preserves_existing_rows(warehouse, table):
    assert collect_rows(warehouse.install("things", TABLE_SCHEMA).read()) == [
        (2023, "a"),
        (2024, "b"),
    ]


def test_partition_overwrite_preserves_other_partitions_and_reader_snapshots(
    spark, table
):
    snapshot_df = table.read()
    files = table.read([2023]).inputFiles()
    table.replace(create_df(spark, TABLE_SCHEMA, [(2025, "c")]), parts=[2024, 2025])
    assert collect_rows(table.read()) == [(2023, "a"), (2025, "c")]
    assert table.read([2023]).inputFiles() == files
    assert collect_rows(snapshot_df) == [(2023, "a"), (2024, "b")]
    assert [Path(folder).name for folder in table.unused_folders()] == ["part=2024"]


def test_append_deletes_only_older_rows_and_compaction_preserves_results(
    spark, tmp_path, monkeypatch
):
    table = Warehouse(spark, str(tmp_path), database="append_test").install(
        "things", TABLE_SCHEMA, BY_YEAR
    )
    table.replace(
        create_df(spark, TABLE_SCHEMA, [(2023, "a"), (2023, None), (2024, "b")])
    )
    table.append(
        create_df(spark, TABLE_SCHEMA, [(2024, "c")]),
        retiring=create_df(spark, "year int", [(2024,)]),
    )
    table.append(
        create_df(spark, TABLE_SCHEMA, [(2025, None)]),
        retiring=create_df(spark, "value string", [(None,)]),
    )
    table.append(create_df(spark, TABLE_SCHEMA, [(2024, "d")]))
    expected = [(2023, "a"), (2024, "c"), (2024, "d"), (2025, None)]
    assert (
        collect_rows(table.read())
        == collect_rows(spark.table("append_test.things"))
        == expected
    )

    monkeypatch.setattr("tillbook.sources.warehouse.MAX_APPENDS", 3)
    table.append(create_df(spark, TABLE_SCHEMA, []))
    assert (
        collect_rows(table.read())
        == collect_rows(spark.table("append_test.things"))
        == expected
    )
    assert not table.version().retired and len(table.version().row_folders()) == 3


def test_clustering_writes_one_file_per_small_partition(spark, table):
    unclustered_df = spark.range(400, numPartitions=4).selectExpr(
        "int(1900 + id % 40) AS year", "string(id) AS value"
    )
    table.replace(table.clustered(unclustered_df, table.parts_of(unclustered_df)))
    assert len(table.read().inputFiles()) == 40
    assert collect_rows(table.read()) == collect_rows(unclustered_df)


def test_failed_audit_or_row_outside_target_partitions_leaves_table_unchanged(
    spark, table
):
    def fail_audit(staged_df):
        raise RuntimeError(f"{staged_df.count()} is too few")

    with pytest.raises(RuntimeError, match="1 is too few"):
        table.replace(
            create_df(spark, TABLE_SCHEMA, [(2023, "x")]),
            audit=fail_audit,
            step=IdempotentStep("job"),
        )
    with pytest.raises(ValueError, match="2023"):
        table.replace(create_df(spark, TABLE_SCHEMA, [(2023, "x")]), parts=[2024])
    assert collect_rows(table.read()) == [(2023, "a"), (2024, "b")]
    assert not table.has_applied(IdempotentStep("job"))


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse, table):
    def commit_concurrent_write(_):
        warehouse.table("things").replace(
            create_df(spark, TABLE_SCHEMA, [(2020, "faster")])
        )

    with pytest.raises(FileExistsError):
        table.replace(
            create_df(spark, TABLE_SCHEMA, [(2020, "slower")]),
            audit=commit_concurrent_write,
        )
    assert collect_rows(table.read()) == [(2020, "faster")]


def test_idempotent_steps_are_committed_with_data(spark, warehouse, table):
    for batch_id in range(6):
        table.replace(
            create_df(spark, TABLE_SCHEMA, [(2024, str(batch_id))]),
            step=IdempotentStep("stream", batch_id),
        )
        reopened = warehouse.table("things")
        assert reopened.has_applied(IdempotentStep("stream", batch_id))
        assert not reopened.has_applied(IdempotentStep("stream", batch_id + 1))


def test_catalog_views_reflect_every_commit(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), database="view_test").install(
        "things", TABLE_SCHEMA, BY_YEAR
    )
    assert collect_rows(spark.table("view_test.things")) == []
    table.replace(create_df(spark, TABLE_SCHEMA, [(2023, "a"), (2024, "b")]))
    table.replace(create_df(spark, TABLE_SCHEMA, [(2024, "c")]), parts=[2024])
    assert collect_rows(spark.sql("SELECT * FROM view_test.things")) == [
        (2023, "a"),
        (2024, "c"),
    ]


def test_scratch_paths_are_under_configured_shared_folder(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_year_export_overwrites_sorts_and_supports_partition_pruning(spark, tmp_path):
    sales = monthly_sales_df(
        spark,
        *(series_rows(label, range(30), area) for label in "CAB" for area in (2, 1)),
    ).repartition(3)
    export_by_year(
        monthly_sales_df(spark, series_rows("old", [1], year=1999)), str(tmp_path)
    )
    exported_df = export_by_year(sales, str(tmp_path))
    assert collect_rows(exported_df) == collect_rows(sales)
    assert sorted(folder.name for folder in tmp_path.glob("year=*")) == [
        "year=2024",
        "year=2025",
        "year=2026",
    ]
    for file in tmp_path.glob("*/*.parquet"):
        keys = [
            (r["kind_of_business"], r["area_id"], r["sales_date"])
            for r in pq.ParquetFile(file).read().to_pylist()
        ]
        assert keys == sorted(keys)
    # Corrupt the other years' files to verify partition pruning: reading one year must not open them.
    for file in tmp_path.glob("year=202[46]/*.parquet"):
        file.write_bytes(b"spoilt")
    assert len(collect_rows(exported_df.where("year = 2025"))) == 72


def test_export_interrupted_after_write_can_be_retried(spark, tmp_path):
    df = create_df(spark, TABLE_SCHEMA, [(2024, "a")])
    folder = str(tmp_path / "report")
    for _ in range(2):
        with pytest.raises(KeyboardInterrupt), replacing(df, folder) as writer:
            writer.save(format="parquet")
            raise KeyboardInterrupt
        assert collect_rows(write_report(df, folder)) == [(2024, "a")]
    assert [path.name for path in tmp_path.iterdir()] == ["report"]


def test_write_report_overwrites_only_its_own_output(spark, tmp_path):
    df = create_df(spark, TABLE_SCHEMA, [(2024, "a")])
    df.write.parquet(str(tmp_path / "theirs"))
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "theirs", tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_report(df.limit(0), str(path))
    assert collect_rows(spark.read.parquet(str(tmp_path / "theirs"))) == [(2024, "a")]
    write_report(df, str(tmp_path / "ours"))
    assert write_report(df.limit(0), str(tmp_path / "ours")).isEmpty()


def test_sql_parameters_are_bound_as_literals(spark):
    # Simulate a SQL injection attempt.
    injection_payload = "x' OR '1'='1"
    tables = {
        "sales": monthly_sales_df(
            spark, series_rows(injection_payload, [1]), series_rows("other", [2])
        )
    }
    statement = "SELECT sales FROM sales WHERE kind_of_business = :label"
    assert collect_rows(
        run_sql(spark, statement, {"label": injection_payload}, tables)
    ) == [(1,)]
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        run_sql(spark, statement, {"other": 1}, tables)

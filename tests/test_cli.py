"""End-to-end CLI tests, from a synthetic workbook to reports and exports."""

import pytest

from tests.builders import (
    CSV_HEADER,
    time_after_load,
    series_rows,
    monthly_sales_df,
    revision_row,
    revisions_df,
    write_inbox_file,
    staged,
    build_xlsx,
    build_year_sheet,
)
from tests.compare import collect_rows
from tillbook.cli import main
from tillbook.sources.warehouse import Table


def run(*args, **folders):
    main(
        [
            *args,
            *(
                arg
                for name, folder in folders.items()
                for arg in (f"--{name}", str(folder))
            ),
        ]
    )


def test_commands_read_output_of_previous_commands(spark, tmp_path, capsys):
    workbook = build_xlsx(
        {
            "2024": build_year_sheet(
                2024, [1, "Pots, pans", 1, 2, 4], [2, "Ann's", 3, 2, 1]
            )
        }
    )
    warehouse_dir = tmp_path / "warehouse"
    table_dir = tmp_path / "warehouse" / "monthly_sales"
    run(
        "transform",
        input=write_inbox_file(tmp_path / "in", 7, 1, workbook),
        output=tmp_path / "csv",
    )
    run("load", input=tmp_path / "csv", warehouse=warehouse_dir)

    staged(spark, series_rows("Pots, pans", [5], area=8)).write.parquet(
        str(tmp_path / "offers")
    )
    run("publish", input=tmp_path / "offers", warehouse=warehouse_dir)
    revisions_df(
        spark, revision_row(1, 9, time_after_load(), area=9, label="Ann's")
    ).write.parquet(str(tmp_path / "revisions"))
    run("revise", input=tmp_path / "revisions", warehouse=warehouse_dir)
    run("compact", warehouse=warehouse_dir)

    run(
        "change",
        "--labels",
        "Pots, pans",
        "Ann's",
        table=table_dir,
        output=tmp_path / "change",
    )
    assert "|absent_label|2" in capsys.readouterr().out
    statement = "SELECT area_id, sum(sales) AS sales FROM monthly_sales WHERE kind_of_business = :label GROUP BY 1"
    run(
        "sql",
        statement,
        "--parameter",
        "label",
        "Ann's",
        table=table_dir,
        output=tmp_path / "answer",
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        (7, 6),
        (9, 9),
    ]


def test_strict_mode_commands_exit_and_print_failure_reason(spark, tmp_path, capsys):
    write_inbox_file(tmp_path / "in", 1, 1, b"damaged on purpose")
    inbox_dir = write_inbox_file(tmp_path / "in", 1, 2, CSV_HEADER + "2024,SEPT,1,A,6")
    for command, expected_output in [
        ("transform", "unreadable"),
        ("diagnose", "|Sept"),
    ]:
        with pytest.raises(SystemExit, match="rejected: 1"):
            run(command, "--strict", input=inbox_dir, output=tmp_path / command)
        assert expected_output in capsys.readouterr().out

    monthly_sales_df(spark, series_rows("Café", [1, 2])).write.parquet(
        str(tmp_path / "sales")
    )
    for command in ("rolling", "lookup"):
        folders = {"table": tmp_path / "sales", "output": tmp_path / command}
        with pytest.raises(SystemExit, match=": 1"):
            run(command, "--strict", "--labels", "CAFE", **folders)
        assert "CAFE" in capsys.readouterr().out
        run(command, "--strict", "--fold", "--labels", "CAFE", **folders)


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    revisions_df(spark, revision_row(1, 5, time_after_load())).write.parquet(
        str(tmp_path / "feed")
    )
    run(
        "stream",
        "latest-figures",
        input=tmp_path / "feed",
        warehouse=tmp_path,
        progress=tmp_path / "progress",
    )
    assert collect_rows(
        Table(spark, str(tmp_path / "latest_figures")).read(), "sales"
    ) == [(5,)]


def test_reads_arguments_from_file(spark, data_root, tmp_path, capsys):
    (tmp_path / "job.args").write_text(
        f"query\nload_summary\n--dataset\n{data_root / 'sf0.001'}\n"
    )
    run(f"@{tmp_path / 'job.args'}")
    assert "total_records" in capsys.readouterr().out

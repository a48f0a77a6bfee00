"""Tests for reading and writing CSV. All data is synthetic, and some is intentionally malformed."""

import csv
import io
import random

import pytest

from tests.builders import (
    CSV_HEADER,
    create_df,
    series_rows,
    monthly_sales_df,
    write_inbox_file,
)
from tests.compare import assert_rows_equal, collect_rows
from tillbook.functions.text import MISSING_TOKENS
from tillbook.schema import CSV_FIELDS
from tillbook.sources import long_csv, received_csv
from tillbook.sources.inbox import Inbox

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
EDGE_CASE_FIELDS = [
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\n\n",
    " padded ",
    "it's",
    "市場 🛒",
    "#x",
]


def read(spark, tmp_path, *contents):
    for release_id, content in enumerate(contents):
        inbox_dir = write_inbox_file(tmp_path / "in", 1, release_id, content)
    records_df = received_csv.read_records(spark, inbox_dir, str(tmp_path / "report"))
    problems = collect_rows(
        spark.read.parquet(str(tmp_path / "report")), "release_id", "problem"
    )
    return collect_rows(records_df, "release_id", *CSV_FIELDS.values()), dict(problems)


def parse_with_python_csv(content):
    header, *records = filter(
        None, csv.reader(io.StringIO(content.removeprefix(BOM), newline=""))
    )
    padded_records = [record + [""] * len(header) for record in records]
    projected_records = [
        [record[header.index(name)] for name in CSV_FIELDS] for record in padded_records
    ]
    return [
        tuple(None if field in MISSING_TOKENS else field for field in record)
        for record in projected_records
    ]


def random_csv(rng, num_records):
    def random_field():
        if rng.random() < 0.5:
            return rng.choice(
                ["2024", "", "NULL", '5" nails', 'a""b"', "x y", '"quoted"tail']
            )
        return (
            '"'
            + "".join(rng.choices(EDGE_CASE_FIELDS, k=rng.randint(0, 3))).replace(
                '"', '""'
            )
            + '"'
        )

    header = rng.sample([*CSV_FIELDS, "Remark"], 6)
    lines = [
        ",".join(random_field() for _ in range(rng.choice([0, 2, 6, 6, 6])))
        for _ in range(num_records)
    ]
    return rng.choice(["", BOM, "\n" * 9]) + rng.choice(["\n", "\r\n"]).join(
        [",".join(header), *lines]
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    records, problems = read(
        spark,
        tmp_path,
        CSV_HEADER + '2024,Jan,0631,"A, ""b""\nc\\",1\n\n2024,Feb\n',
        BOM
        + '\r\n"Sales",Remark,Year,Month,Kind of Business,NAICS Code,Sales\r\n"NA",x, 2024,jan,A ,"",9',
        CSV_HEADER,
    )
    assert problems == {}
    assert records == [
        (0, "2024", "Feb", None, None, None),
        (0, "2024", "Jan", "0631", 'A, "b"\nc\\', "1"),
        (1, " 2024", "jan", None, "A ", None),
    ]


def test_invalid_files_are_skipped_and_reported(spark, tmp_path):
    valid_record = "2024,Jan,1,A,1\n"
    records, problems = read(
        spark,
        tmp_path,
        CSV_HEADER + valid_record + '2024,Feb,1,"A\n',
        CSV_HEADER + valid_record + "2024,Feb,1,A,1,\n",
        CSV_HEADER.lower().replace("month", "Month") + valid_record,
        "",
    )
    assert records == []
    assert problems == {
        0: "malformed: a quote is never closed",
        1: "malformed: a record has more fields than the header",
        2: "missing_columns: Kind of Business|NAICS Code|Sales|Year",
        3: "empty_file",
    }


@pytest.mark.parametrize(
    "whole_file_bytes", [received_csv.WHOLE_FILE_BYTES, 200], ids=["whole", "cut"]
)
def test_parsing_random_files_matches_python_csv_reader(
    spark, tmp_path, configure, whole_file_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(1)
    contents = [random_csv(rng, num_records) for num_records in (0, 1, 30, 60, 90, 120)]
    for release_id, content in enumerate(
        [*contents, contents[-1] + '\n"never closed' + "\n1,2" * 50]
    ):
        inbox_dir = write_inbox_file(tmp_path / "in", 1, release_id, content)
    scan_df = received_csv.scan_inbox(
        Inbox(spark, inbox_dir, "csv"), whole_file_bytes, lines_per_piece=3
    )
    actual = collect_rows(
        scan_df, "release_id", *CSV_FIELDS.values(), "is_record", "problem"
    )
    assert {(row[0], row[-1]) for row in actual if row[-1]} == {
        (6, "malformed: a quote is never closed")
    }
    assert_rows_equal(
        [row[:-2] for row in actual if row[-2] and not row[-1]],
        [
            (release_id, *record)
            for release_id, content in enumerate(contents)
            for record in parse_with_python_csv(content)
        ],
    )


def test_whole_file_and_chunked_reads_match_for_any_preamble(spark, tmp_path):
    rng = random.Random(2)
    bodies = [random_csv(rng, rng.randrange(6)) for _ in range(60)]
    preambles = [
        "\n\n\n\n" + BOM + "\n",
        *("".join(rng.choices([BOM, "\n", "\r\n"], k=n % 12)) for n in range(59)),
    ]
    fuzzed_contents = [
        "".join(rng.choices([BOM, "\n", "\r", '"', ",", "x", CSV_HEADER], k=n % 9 + 1))
        for n in range(90)
    ]
    for release_id, content in enumerate(
        [*map(str.__add__, preambles, bodies), *fuzzed_contents]
    ):
        inbox = Inbox(
            spark, write_inbox_file(tmp_path / "in", 1, release_id, content), "csv"
        )

    def scan_and_validate(whole_file_bytes):
        scan_df = received_csv.scan_inbox(inbox, whole_file_bytes, lines_per_piece=2)
        problems_df = received_csv.validate_files(inbox.releases(), scan_df).select(
            "release_id", "problem"
        )
        valid_df = scan_df.where("is_record").join(
            problems_df.dropna(), "release_id", "left_anti"
        )
        return collect_rows(valid_df, "release_id", *CSV_FIELDS.values()), collect_rows(
            problems_df
        )

    whole_file_result = scan_and_validate(received_csv.WHOLE_FILE_BYTES)
    for actual, expected in zip(
        scan_and_validate(len(BOM.encode())), whole_file_result
    ):
        assert actual == expected
    expected = [
        (release_id, *record)
        for release_id, body in enumerate(bodies)
        for record in parse_with_python_csv(body)
    ]
    assert_rows_equal(
        [record for record in whole_file_result[0] if record[0] < len(bodies)], expected
    )


def test_file_discovery_is_recursive_case_insensitive_and_includes_empty_files(
    spark, tmp_path
):
    contents = {
        "a/{}.CSV": CSV_HEADER + "2024",
        "a/b c/{}.Csv": "",
        "{}.csv": "",
        "{}.txt": "",
        "_hidden/{}.csv": "",
    }
    for release_id, (path_template, content) in enumerate(contents.items()):
        path = (
            tmp_path
            / "in"
            / path_template.format(f"area1_release{release_id}_20250101T000000Z")
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    records_df = received_csv.read_records(
        spark, str(tmp_path / "in"), str(tmp_path / "report")
    )
    assert collect_rows(records_df, "release_id", "year_text") == [(0, "2024")]
    assert collect_rows(spark.read.parquet(str(tmp_path / "report")), "release_id") == [
        (1,),
        (2,),
    ]


def test_long_field_is_not_truncated(spark, tmp_path):
    label = 'x"\n,' * 100_000
    records, _ = read(
        spark, tmp_path, CSV_HEADER + '2024,Jan,1,"' + label.replace('"', '""') + '",5'
    )
    assert records == [(0, "2024", "Jan", "1", label, "5")]


def test_headers_are_validated_independently_of_records(spark):
    required_columns = "Kind of Business|Month|NAICS Code|Sales|Year"
    contents = [
        BOM + "\n" + CSV_HEADER + '"open',
        '"Year",year,Sales ,"a,b",Year,\r\n',
        "",
        "\r\n\n",
    ]
    validation_df = received_csv.validate_headers(
        create_df(spark, "id int, content string", enumerate(contents)), ["id"]
    )
    assert collect_rows(validation_df) == [
        (0, 5, "", 0, True),
        (1, 6, "Kind of Business|Month|NAICS Code|Sales", 4, False),
        (2, 0, required_columns, 0, False),
        (3, 0, required_columns, 0, False),
    ]


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    long_csv.export_table(monthly_sales_df(spark, series_rows("old", [1])), export_dir)
    texts = [*EDGE_CASE_FIELDS, "lone\rreturn", "ends in return\r", "007", '""', "\t"]
    sales_df = monthly_sales_df(
        spark,
        *(
            series_rows(text, ["9999999999999999.99", None, -0.01], code=text)
            for text in texts
        ),
    )
    sales_df = sales_df.union(
        monthly_sales_df(spark, series_rows("no code", [0], area=-2))
    )
    long_csv.export_table(sales_df, export_dir)
    restored_df = long_csv.read_export(spark, export_dir)
    assert collect_rows(restored_df) == collect_rows(sales_df, *restored_df.columns)

"""Helpers for comparing results with DuckDB output or expected tuples, ignoring row order."""

import math
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillbook.sources.dataset import TABLES


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return database(data_dir).sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, with a 1e-9 tolerance for floats."""
    actual, expected = df.toArrow(), database(data_dir).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(f.name, "ascending") for f in sort_fields])
        for table in (actual, expected)
    )
    for field in sort_fields:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            assert left.equals(right), field.name


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the rows written per shuffle, last shuffle first. Joins and AQE are not supported."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    counts = []
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        node = node.children().head()
    return counts


def count_parquet_rows(directory: str) -> int:
    """Count rows in all Parquet files under ``directory``, including files no longer referenced by a table."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df``, or only the given columns, as sorted tuples with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: Iterable[tuple], expected: Iterable[tuple], places: int = 9
) -> None:
    """Assert that the rows are equal in any order, comparing floats to ``places`` decimal places."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    tolerance = 10.0**-places
    for actual_row, expected_row in zip(actual, expected):
        normalised_row = tuple(
            (
                b
                if isinstance(a, float)
                and b is not None
                and math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
                else a
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert normalised_row == expected_row


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )

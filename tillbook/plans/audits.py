"""Data quality checks that fail a job before it publishes incorrect data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.operators.constraints import key_years, surplus_rows
from tillbook.schema import AREA, CODE, LABEL


class AuditError(RuntimeError):
    """Raised when written data fails an audit check."""


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise ``AuditError`` with a few example rows if ``violations`` is not empty."""
    if examples := violations.take(3):
        raise AuditError(f"{message}, for example {[row.asDict() for row in examples]}")


def reconcile_counts(
    actual: DataFrame, expected: DataFrame, keys: Sequence[str], location: str
) -> None:
    """Raise ``AuditError`` unless ``actual`` has exactly ``expected.input_rows`` rows per key and no other keys."""
    actual_counts = actual.select(
        *keys, lit(1).alias("found"), lit(0).alias("expected")
    )
    expected_counts = expected.select(
        *keys, lit(0).alias("found"), col("input_rows").alias("expected")
    )
    counts = (
        actual_counts.unionByName(expected_counts)
        .groupBy(*keys)
        .agg(*(F.sum(c).alias(c) for c in ("found", "expected")))
    )
    require_empty(
        counts.where(col("found") != col("expected")),
        f"Row counts in {location} do not match",
    )


def require_unique_keys(sales: DataFrame, location: str) -> None:
    """Raise ``AuditError`` if any business key is duplicated."""
    duplicates = key_years(sales, [AREA]).where(surplus_rows() > 0)
    require_empty(
        duplicates.select(AREA, "key_year", CODE, LABEL), f"Keys repeat in {location}"
    )

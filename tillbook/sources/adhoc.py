"""Ad hoc parameterized SQL queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run ``statement`` with its ``:name`` markers bound to ``parameters``. Unbound markers raise an error.

    Spark binds values after parsing, which prevents SQL injection through parameters. Each entry in
    ``tables`` is registered as a session-scoped temporary view named after its key.
    """
    for view_name, df in (tables or {}).items():
        df.createOrReplaceTempView(view_name)
    return spark.sql(statement, args=dict(parameters or {}))

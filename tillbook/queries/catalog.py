"""Discover queries by name and load their reference SQL."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import ingest, modelling, publishing, quality, reports, trends

Query = Callable[[SparkSession, str], DataFrame]

SQL_FOLDER = Path(__file__).parent / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return all of the library's queries, keyed by name."""
    return discover_queries(ingest, publishing, quality, reports, trends, modelling)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }


def load_sql_definitions(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Load the SQL keyed by query name, replacing each ``${name}`` with the clause in ``sql/shared/name.sql``."""
    return {
        path.stem: _expand_sql_includes(path) for path in sorted(folder.glob("*.sql"))
    }


def _expand_sql_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _expand_sql_includes(SQL_FOLDER / "shared" / f"{match[1]}.sql"),
        sql,
    )

"""Check that queries match their SQL definitions and avoid unnecessary cross joins and row-at-a-time Python UDFs."""

import re

import pytest

from tests.compare import assert_matches_sql, get_physical_plan
from tillbook.queries.catalog import get_all_queries, load_sql_definitions

DEFINITIONS = load_sql_definitions()
# This query needs a cross join because it checks every combination of area and list entry.
CROSS_JOIN_QUERY = "missing_categories"


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(spark, data_dir, name):
    result = get_all_queries()[name](spark, data_dir)
    assert_matches_sql(result, data_dir, DEFINITIONS[name])
    assert "BatchEvalPython" not in get_physical_plan(result)
    assert bool(
        re.search("CartesianProduct|NestedLoopJoin", get_physical_plan(result))
    ) == (name == CROSS_JOIN_QUERY)

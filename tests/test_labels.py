"""Tests for label validation and lineage resolution."""

import random

from tests.builders import create_df, series_rows, monthly_sales_df
from tests.compare import collect_rows
from tillbook.operators import labels
from tillbook.operators.components import connected_components
from tillbook.schema import LABEL_LISTS


def test_reports_reason_for_each_missing_label(spark):
    sales_df = monthly_sales_df(
        spark,
        series_rows("Here", [0]),
        series_rows("Nulls", [None]),
        series_rows("NULLS", [1]),
        series_rows("Caf\xe9", [1]),
    )
    label_lists_df = create_df(
        spark,
        LABEL_LISTS,
        [("x", label) for label in ("Here", "Nulls", "cafe ", "Gone", "Gone", None)],
    )
    assert collect_rows(
        labels.find_missing_labels(sales_df, label_lists_df),
        "kind_of_business",
        "reason",
    ) == [
        ("Gone", "absent"),
        ("Nulls", "only_nulls"),
        ("cafe ", "other_spelling"),
    ]


def test_most_frequent_spelling_is_preferred(spark):
    sales_df = monthly_sales_df(
        spark,
        series_rows("b", [1, None]),
        series_rows("B", [1]),
        series_rows("a", [1]),
        series_rows("A", [1]),
        series_rows("a a", [1]),
    )
    actual = collect_rows(
        labels.find_spelling_variants(sales_df), "kind_of_business", "preferred_label"
    )
    assert actual == [("A", "A"), ("B", "b"), ("a", "A"), ("b", "b")]


def test_lineages_link_transitively_but_not_via_null_codes_or_across_areas(spark):
    sales_df = monthly_sales_df(
        spark,
        series_rows("Caf\xe9", [1], code="1", year=2020),
        series_rows("CAFE", [1], code="2", year=2021),
        series_rows("Coffee", [None], code="2", year=2022),
        series_rows("coffee", [1], year=2019),
        series_rows("Tea", [1]),
        series_rows("Juice", [1], area=2, code="2"),
    )
    assert collect_rows(
        labels.resolve_lineages(sales_df), "lineage_label", "lineage_size"
    ) == [
        *[("Coffee", 4)] * 4,
        ("Juice", 1),
        ("Tea", 1),
    ]


def test_unlinked_series_forms_singleton_lineage(spark):
    assert collect_rows(
        labels.resolve_lineages(
            monthly_sales_df(spark, series_rows("A", [1], code="1"))
        ),
        "lineage_size",
    ) == [(1,)]


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(2001, 2500)),
        (3000, 3000),
        (4001, 4000),
    ]
    nodes_by_component = {}
    for node, component in collect_rows(
        connected_components(create_df(spark, "node int, other int", edges)),
        "node",
        "component",
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        [*range(1000)],
        [*range(2000, 2500)],
        [4000, 4001],
    ]

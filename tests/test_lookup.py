"""Tests for sales lookups by label and date range."""

import re

from tests.builders import create_df, series_rows, month, monthly_sales_df
from tests.compare import get_physical_plan, collect_rows
from tillbook.plans.lookup import look_up_sales
from tillbook.schema import LABEL_LISTS
from tillbook.storage import stored

LISTS = [("x", "Café"), ("x", "CAFE "), ("x", None), ("y", "cafe"), ("y", " Café")]


def sales(spark):
    return monthly_sales_df(
        spark,
        series_rows("Café", [1, None, 3]),
        series_rows("café", [4], code="1"),
        series_rows("Café", [None], area=2),
    )


def test_row_matches_each_list_once_by_normalized_label(spark):
    result = look_up_sales(sales(spark), create_df(spark, LABEL_LISTS, LISTS))
    assert collect_rows(
        result.figures, "list_name", "kind_of_business", "sales", "exact_match"
    ) == [
        ("x", "Café", 1, True),
        ("x", "Café", 3, True),
        ("x", "café", 4, False),
        ("y", "Café", 1, False),
        ("y", "Café", 3, False),
        ("y", "café", 4, False),
    ]
    assert collect_rows(result.absent) == [
        (1, "y", " Café"),
        *sorted((2, *entry) for entry in LISTS if entry[1]),
    ]


def test_exact_lookup_in_date_range_works_without_filter_pushdown(spark, monkeypatch):
    monkeypatch.setattr("tillbook.operators.joins.MAX_FILTER_VALUES", 0)
    result = look_up_sales(
        sales(spark),
        create_df(spark, LABEL_LISTS, LISTS[:2]),
        first=month(1),
        last=month(2),
        fold=False,
    )
    assert collect_rows(result.figures, "sales_id", "sales", "exact_match") == [
        (3, 3, True)
    ]
    assert collect_rows(result.absent) == [
        (1, "x", "CAFE "),
        (2, "x", "CAFE "),
        (2, "x", "Café"),
    ]


def test_labels_are_normalized_only_after_deduplication(spark, monkeypatch):
    plans = []

    def stored_spy(df, purpose):
        plans.append(get_physical_plan(df))
        return stored(df, purpose)

    monkeypatch.setattr("tillbook.plans.lookup.stored", stored_spy)
    look_up_sales(stored(sales(spark), "sales"), create_df(spark, LABEL_LISTS, LISTS))
    row_filters = re.findall(r"Filter .*isnotnull\(sales#.*", "".join(plans))
    assert row_filters and not any("lower(" in row_filter for row_filter in row_filters)


def test_null_labels_never_match_and_duplicate_rows_are_preserved(spark):
    edge_cases_df = monthly_sales_df(
        spark,
        series_rows(None, [1]),
        series_rows(" ", [2]),
        series_rows("CAFÉ", [3], area=None),
    )
    label_lists_df = create_df(
        spark,
        LABEL_LISTS,
        [("x", None), ("x", ""), ("x", "cafe"), ("x", "cafe"), (None, "CAFÉ")],
    )
    result = look_up_sales(edge_cases_df.union(edge_cases_df), label_lists_df)
    assert (
        collect_rows(result.figures, "list_name", "sales_id", "exact_match")
        == [("x", 2, False)] * 2 + [("x", 3, False)] * 2
    )
    assert collect_rows(result.absent) == [
        (None, "x", ""),
        (None, "x", "cafe"),
        (1, "x", "cafe"),
    ]
    empty_result = look_up_sales(monthly_sales_df(spark), label_lists_df)
    assert collect_rows(empty_result.figures) == collect_rows(empty_result.absent) == []

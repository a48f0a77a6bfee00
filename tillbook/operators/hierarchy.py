"""Traverse the ragged hierarchy of business categories and roll up sales along it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    get,
    getbit,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    transform,
    trunc,
    when,
)

from tillbook.functions.amounts import total
from tillbook.functions.months import month_index_to_date
from tillbook.operators.joins import only_values, salted_join
from tillbook.operators.series import (
    MONTH_NO,
    SERIES_TIMELINE,
    drop_null_sales,
    year_timelines,
)
from tillbook.schema import AREA, CODE, DATE, LABEL, TOTAL_TYPE
from tillbook.storage import checkpoint_to_storage
from tillbook.tasks import compute_task_count

_ANCESTORS_SQL = """
WITH RECURSIVE tree(category_id, kind_of_business, ancestors) MAX RECURSION LEVEL 10000 AS (
    SELECT category_id, kind_of_business, slice(array(parent_id), 1, 0)
    FROM {categories} WHERE parent_id IS NULL
    UNION ALL
    SELECT child.category_id, child.kind_of_business, array_prepend(tree.ancestors, child.parent_id)
    FROM {categories} child JOIN tree ON child.parent_id = tree.category_id
)
SELECT * FROM tree
"""


def category_paths(categories: DataFrame) -> DataFrame:
    """Return each category's ID, label and ``ancestors``, ordered from parent to root."""
    return checkpoint_to_storage(
        categories.sparkSession.sql(_ANCESTORS_SQL, categories=categories)
    )


def parent_labels(categories: DataFrame) -> DataFrame:
    """Return the labels of categories that have children (totals and subtotals)."""
    parents = categories.select(col("parent_id").alias("category_id"))
    return categories.join(parents, "category_id", "left_semi").select(LABEL)


def roll_up_hierarchy(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute reported sales, the sum of child sales and the best available value per area, month and category.

    A category contributes its reported value to its parent, falling back to the sum of its children. A
    reported value therefore rolls up to each ancestor, up to and including the first with its own value.
    This takes a single pass at any depth, for twelve months at once. Each area and year has at most one
    row per category. A task holds the sums for all its months, so the partition count scales with the row count.
    """
    masks = map_from_entries(
        collect_list(struct("category_id", "mask")).over(
            Window.partitionBy(AREA, "year")
        )
    )
    steps, month = col("steps"), col(MONTH_NO)
    reported_sales = col("reported_sales")
    children_sales = col("children_sales")
    return (
        salted_join(
            year_timelines(sales),
            category_paths(categories),
            [LABEL],
            spread_by=[AREA, "year"],
        )
        .repartition(
            compute_task_count(sales.sparkSession, sales.count()), AREA, "year"
        )
        .withColumns(
            {"masks": masks, "line": array_prepend("ancestors", col("category_id"))}
        )
        .select(
            "*",
            posexplode(transform("line", _rollup_month_mask)).alias(
                "steps", "reaching"
            ),
        )
        .where(col("reaching") != 0)
        .withColumns(
            {"category_id": get("line", steps), "depth": size("ancestors") - steps}
        )
        .withColumn(MONTH_NO, explode(SERIES_TIMELINE.calendar()))
        .where(getbit("reaching", month - SERIES_TIMELINE.start + 1) == 1)
        .groupBy(AREA, "year", month, "category_id", "depth")
        .agg(
            SERIES_TIMELINE.total(when(steps == 0, month)).alias("reported_sales"),
            SERIES_TIMELINE.total(when(steps > 0, month)).alias("children_sales"),
        )
        .select(
            AREA,
            month_index_to_date(month).alias(DATE),
            "category_id",
            "depth",
            reported_sales,
            children_sales,
        )
        .withColumn("best_sales", coalesce(reported_sales, children_sales))
        .withColumn("remainder", (reported_sales - children_sales).cast(TOTAL_TYPE))
    )


def sector_panel(
    sales: DataFrame, categories: DataFrame, codes: Sequence[str]
) -> DataFrame:
    """Pivot sales into one ``sector_<code>`` column per code, for each area at monthly and yearly grain.

    Rows are joined on the label that ``categories`` assigns to the code; their own code is ignored.
    """
    sectors = categories.where(col(CODE).isin(*codes)).select(
        LABEL, col(CODE).alias("sector")
    )
    periods = create_map(lit("month"), DATE, lit("year"), trunc(DATE, "year"))
    return (
        salted_join(
            only_values(drop_null_sales(sales), sectors.select(LABEL)),
            sectors,
            [LABEL],
            spread_by=[AREA, DATE],
        )
        .select(AREA, "sector", "sales", explode(periods).alias("grain", "period"))
        .groupBy(AREA, "grain", "period")
        .agg(
            *(
                total(when(col("sector") == code, col("sales"))).alias(f"sector_{code}")
                for code in codes
            )
        )
    )


def _rollup_month_mask(_: Column, steps: Column) -> Column:
    """Return the bitmask of months in which a row contributes to the category ``steps`` levels up.

    This is the row's ``mask`` without the months reported by any intermediate ancestor.
    """

    def clear_reported_months(mask: Column, category_id: Column) -> Column:
        return mask.bitwiseAND(bitwise_not(coalesce(col("masks")[category_id], lit(0))))

    return aggregate(
        F.slice("ancestors", 1, greatest(steps - 1, lit(0))),
        col("mask"),
        clear_reported_months,
    )

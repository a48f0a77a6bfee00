"""Look up sales in the published table by label and date range."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col

from tillbook.functions.evaluation import pushdown_barrier
from tillbook.functions.text import folded
from tillbook.operators.joins import only_values, salted_join
from tillbook.operators.labels import LIST_NAME, clean_list_entries
from tillbook.operators.series import drop_null_sales
from tillbook.schema import AREA, CODE, DATE, LABEL
from tillbook.storage import stored


@dataclass(frozen=True)
class LookupResult:
    """Matching sales rows per list (``figures``) and unmatched requested labels per area (``absent``)."""

    figures: DataFrame
    absent: DataFrame


def look_up_sales(
    sales_df: DataFrame,
    lists_df: DataFrame,
    first: date | None = None,
    last: date | None = None,
    fold: bool = True,
) -> LookupResult:
    """Look up non-null sales for the labels in each list, from month ``first`` to month ``last`` inclusive.

    With ``fold``, matching ignores case, accents and trailing spaces; ``exact_match`` indicates whether the list
    contains the row's exact label. Matching labels are found by scanning only the label column, then applied as an
    exact filter alongside the dates, which enables data skipping on a table sorted by label and date.
    """
    join_key = folded(col(LABEL)) if fold else col(LABEL)
    entries_df = clean_list_entries(lists_df).select(
        LIST_NAME, col(LABEL).alias("requested"), join_key.alias("key")
    )
    period_df = drop_null_sales(sales_df)
    if first:
        period_df = period_df.where(col(DATE) >= first)
    if last:
        period_df = period_df.where(col(DATE) <= last)
    # Without the barrier, the join's null check would be pushed below the distinct and normalize every row's label.
    labels_df = (
        (period_df if fold else lists_df)
        .select(LABEL)
        .distinct()
        .withColumn("key", pushdown_barrier(join_key))
    )
    matches_df = stored(labels_df.join(entries_df, "key").drop("key"), "spellings")
    filtered_df = only_values(period_df, matches_df.select(LABEL))

    lookup_df = matches_df.groupBy(LIST_NAME, LABEL).agg(
        bool_or(col(LABEL) == col("requested")).alias("exact_match")
    )
    result_df = salted_join(filtered_df, lookup_df, [LABEL], ["sales_id"])
    matched_requests_df = salted_join(
        filtered_df.select(AREA, LABEL).distinct(), matches_df, [LABEL], [AREA]
    )
    # The result covers every area and list entry, so this cross join is about the size of the report.
    requests_df = sales_df.select(AREA).distinct().crossJoin(entries_df.drop("key"))
    return LookupResult(
        result_df.select(
            LIST_NAME, "sales_id", AREA, DATE, CODE, LABEL, "sales", "exact_match"
        ),
        requests_df.join(
            matched_requests_df, requests_df.columns, "left_anti"
        ).withColumnRenamed("requested", LABEL),
    )

"""Track changes to published values, from individual revisions or new releases.

Revisions of a business key are applied in order of ``published_at``, then ``revision_id``, regardless
of arrival order. Rows with the same ``revision_id`` are duplicates and count once.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline_outer,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from tillbook.functions.months import to_utc_date
from tillbook.functions.ratios import percent
from tillbook.operators.joins import (
    max_struct_by,
    get_latest_records,
    null_safe_join,
    salted_join,
)
from tillbook.operators.ordering import PARTITION_ID, range_partition
from tillbook.schema import AREA, BUSINESS_KEY, DATE, LABEL, TOTAL_TYPE

REVISION_ORDER = ("published_at", "revision_id")
PRELIMINARY, REVISED = "preliminary", "revised"


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each business key."""
    return get_latest_records(revisions, BUSINESS_KEY, REVISION_ORDER)


def get_revisions_as_of(revisions: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return the latest revision per key among those *received* before each cutoff date (UTC)."""
    snapshots = []
    for cutoff in sorted(set(cutoffs)):
        is_received = col("received_day") < lit(cutoff)
        latest_revision = max_struct_by(
            REVISION_ORDER, ["sales", "status"], where=is_received
        ).alias("figure")
        snapshots.append(
            struct(
                lit(cutoff).alias("as_of"),
                latest_revision,
                count_if(is_received).alias("known_revisions"),
            )
        )
    return (
        revisions.withColumn("received_day", to_utc_date("received_at"))
        .where(col("received_day") < lit(max(cutoffs)))
        .distinct()
        .groupBy(*BUSINESS_KEY)
        .agg(array(*snapshots).alias("snapshots"))
        .select(*BUSINESS_KEY, inline_outer("snapshots"))
        .where(col("known_revisions") > 0)
        .select(
            "as_of",
            *BUSINESS_KEY,
            "figure.revision_id",
            "figure.sales",
            "figure.status",
            "known_revisions",
        )
    )


def summarize_revision_sizes(revisions: DataFrame) -> DataFrame:
    """Summarize, per label, the percent change in values that started as preliminary and ended as revised."""
    revision = struct(*REVISION_ORDER, "status", "sales")
    first = col("first")
    last = col("last")
    change_pct = col("change")
    return (
        revisions.groupBy(*BUSINESS_KEY)
        .agg(F.min(revision).alias("first"), F.max(revision).alias("last"))
        .where((first["status"] == PRELIMINARY) & (first["sales"] > 0))
        .where((last["status"] == REVISED) & last["sales"].isNotNull())
        .withColumn("change", percent(last["sales"] - first["sales"], first["sales"]))
        .groupBy(LABEL)
        .agg(
            count("*").alias("figures"),
            count_if(change_pct > 0).alias("revised_up"),
            count_if(change_pct < 0).alias("revised_down"),
            avg(change_pct).alias("mean_change_pct"),
            avg(F.abs(change_pct)).alias("mean_abs_change_pct"),
            F.max(F.abs(change_pct)).alias("max_abs_change_pct"),
        )
    )


def build_version_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each key's values, with version numbers and validity periods.

    Skewed keys are range-partitioned by publication time. Changes are detected within each partition, and
    ``_resolve_partition_boundaries`` then corrects for earlier and later partitions.
    """
    deduplicated = get_latest_records(
        revisions.select(*BUSINESS_KEY, *REVISION_ORDER, "sales"),
        [*BUSINESS_KEY, "published_at"],
        ["revision_id"],
    )
    partition_window = Window.partitionBy(*BUSINESS_KEY, PARTITION_ID).orderBy(
        "published_at"
    )
    row_no = row_number().over(partition_window)
    changes = (
        range_partition(deduplicated, BUSINESS_KEY, ["published_at"])
        .withColumn(
            "differs",
            (row_no == 1)
            | ~col("sales").eqNullSafe(lag("sales").over(partition_window)),
        )
        .where("differs")
        .withColumns(
            {
                "place": row_no,
                "next_change": lead("published_at").over(partition_window),
            }
        )
    )
    return (
        null_safe_join(
            changes,
            _resolve_partition_boundaries(changes),
            [*BUSINESS_KEY, PARTITION_ID],
            "left",
        )
        .fillna({"repeats": 0, "versions_before": 0})
        .where(col("place") > col("repeats"))
        .select(
            *BUSINESS_KEY,
            (col("versions_before") + col("place") - col("repeats"))
            .cast("int")
            .alias("version_no"),
            "revision_id",
            "sales",
            col("published_at").alias("valid_from"),
            coalesce("next_change", "later_change").alias("valid_to"),
        )
    )


def _resolve_partition_boundaries(changes: DataFrame) -> DataFrame:
    """For keys that span partitions, return whether each partition's first row ``repeats`` the previous value
    (1 or 0), the number of ``versions_before`` it, and the start of the first version in a later partition.
    """
    key_window = Window.partitionBy(*BUSINESS_KEY)
    asc_window = key_window.orderBy(PARTITION_ID)
    desc_window = key_window.orderBy(desc(PARTITION_ID))
    repeats_previous = (row_number().over(asc_window) > 1) & col(
        "first.sales"
    ).eqNullSafe(lag("last").over(asc_window))
    version_count = col("changes") - col("repeats")
    first_valid_from = when(col("repeats") == 1, col("first.next_change")).otherwise(
        col("first.published_at")
    )
    return (
        changes.groupBy(*BUSINESS_KEY, PARTITION_ID)
        .agg(
            count("*").alias("changes"),
            F.min(struct("published_at", "sales", "next_change")).alias("first"),
            max_by("sales", "published_at").alias("last"),
        )
        .withColumns(
            {
                "repeats": repeats_previous.cast("int"),
                "slices": count("*").over(key_window),
            }
        )
        .where(col("slices") > 1)
        .select(
            *BUSINESS_KEY,
            PARTITION_ID,
            "repeats",
            (F.sum(version_count).over(asc_window) - version_count).alias(
                "versions_before"
            ),
            F.min(first_valid_from)
            .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("later_change"),
        )
    )


def diff_releases(staged: DataFrame, published: DataFrame) -> DataFrame:
    """Return the keys that publishing the staged releases would add, remove, fill, blank or revise.

    Both sides are unioned into one aggregation, which treats null codes as equal and combines duplicate
    staged rows on the map side.
    """
    old_sales = col("old_sales")
    new_sales = col("new_sales")
    incoming = staged.dropna(subset=[DATE, LABEL]).select(
        *BUSINESS_KEY, "sales", lit(True).alias("is_new")
    )
    current = salted_join(
        published, staged.select(AREA).distinct(), [AREA], [LABEL, DATE], "left_semi"
    )
    is_new = col("is_new")
    change_type = (
        when(col("new_rows") > 1, "ambiguous")
        .when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .when(old_sales.isNull() & new_sales.isNotNull(), "filled")
        .when(old_sales.isNotNull() & new_sales.isNull(), "blanked")
        .when(old_sales != new_sales, "revised")
    )
    return (
        incoming.unionByName(
            current.select(*BUSINESS_KEY, "sales", lit(False).alias("is_new"))
        )
        .groupBy(*BUSINESS_KEY)
        .agg(
            count_if(is_new).alias("new_rows"),
            count_if(~is_new).alias("old_rows"),
            F.max(when(~is_new, col("sales"))).alias("old_sales"),
            when(count_if(is_new) == 1, F.max(when(is_new, col("sales")))).alias(
                "new_sales"
            ),
        )
        .select(*BUSINESS_KEY, change_type.alias("change_type"), old_sales, new_sales)
        .where(col("change_type").isNotNull())
        .withColumn("difference", (new_sales - old_sales).cast(TOTAL_TYPE))
    )

"""Find missing labels, code conflicts and spelling variants, and resolve label lineages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from tillbook.functions.amounts import total
from tillbook.functions.text import folded
from tillbook.operators.components import connected_components
from tillbook.operators.joins import SMALL_SALT_BUCKETS, salted_join
from tillbook.operators.series import explode_observations, year_timelines
from tillbook.schema import AREA, CODE, DATE, LABEL, SERIES
from tillbook.storage import checkpoint_to_storage

LIST_NAME = "list_name"


def clean_list_entries(label_lists: DataFrame) -> DataFrame:
    """Drop null and duplicate entries from manually maintained label lists."""
    return label_lists.select(LIST_NAME, LABEL).dropna().distinct()


def find_missing_labels(sales: DataFrame, label_lists: DataFrame) -> DataFrame:
    """Find listed labels with no values in each area, with the reason: 'only_nulls', 'other_spelling' or 'absent'."""
    entries = clean_list_entries(label_lists).withColumn("fold", folded(col(LABEL)))
    series = checkpoint_to_storage(
        sales.groupBy(*SERIES).agg(
            (count("sales") > 0).alias("has_values"), folded(col(LABEL)).alias("fold")
        )
    )
    spellings = (
        series.where("has_values")
        .select(AREA, "fold", lit(True).alias("has_spelling"))
        .distinct()
    )
    # Every area/entry pair must be checked and most are absent, so the cross join is about the size of the output.
    expected = series.select(AREA).distinct().crossJoin(entries)
    reason = (
        when(col("has_values").isNotNull(), "only_nulls")
        .when(col("has_spelling"), "other_spelling")
        .otherwise("absent")
    )
    return (
        expected.join(series.drop("fold"), list(SERIES), "left")
        .where(~col("has_values").eqNullSafe(True))
        .join(spellings, [AREA, "fold"], "left")
        .select(AREA, LIST_NAME, LABEL, reason.alias("reason"))
    )


def find_code_conflicts(sales: DataFrame) -> DataFrame:
    """Find months in which a label has values under multiple codes, which the business key allows but a pivot does not.

    Conflicts are rare, so only years with more values than observed months are checked month by month.
    """
    conflict_years = (
        year_timelines(sales)
        .where(col("figures") > bit_count("mask"))
        .select(*SERIES, "year")
    )
    timelines = salted_join(
        year_timelines(sales, [*SERIES, CODE]),
        conflict_years,
        conflict_years.columns,
        [CODE],
    )
    return (
        explode_observations(timelines)
        .groupBy(*SERIES, DATE)
        .agg(
            count("*").alias("code_count"),
            bool_or(col(CODE).isNull()).alias("has_null_code"),
            F.min(CODE).alias("first_code"),
            F.max(CODE).alias("last_code"),
            total("sales").alias("total_sales"),
        )
        .where(col("code_count") > 1)
    )


def find_spelling_variants(sales: DataFrame) -> DataFrame:
    """Find labels that differ only in case or accents, and map each to its most frequent spelling."""
    labels = (
        sales.groupBy(LABEL)
        .agg(count("*").alias("row_count"), count_distinct(AREA).alias("area_count"))
        .withColumn("fold", folded(col(LABEL)))
    )
    preferred = min_by(LABEL, struct(-col("row_count"), LABEL))
    variants = (
        labels.groupBy("fold")
        .agg(preferred.alias("preferred_label"), count("*").alias("spellings"))
        .where(col("spellings") > 1)
    )
    return salted_join(labels, variants, ["fold"], spread_by=[LABEL]).select(
        LABEL, "preferred_label", "spellings", "row_count", "area_count"
    )


def resolve_lineages(sales: DataFrame) -> DataFrame:
    """Track each business across changes to its code, label and spelling.

    A segment is a distinct (area, code, label). Segments in an area share a lineage if they are linked
    transitively by codes or normalised labels, and the lineage takes the label of its most recent segment.
    Normalised labels are the graph's nodes. Each code links its labels to its minimum label, so the edge
    count is linear rather than quadratic in the number of labels per code.
    """
    segments = checkpoint_to_storage(
        sales.groupBy(AREA, CODE, LABEL)
        .agg(F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"))
        .withColumn("node", folded(col(LABEL)))
    )
    hub_nodes = (
        segments.groupBy(AREA, CODE)
        .agg(F.min("node").alias("other"), F.max("node").alias("greatest"))
        .where(col("other") != col("greatest"))
    )
    components = connected_components(
        salted_join(segments, hub_nodes, [AREA, CODE], spread_by=[LABEL]), [AREA]
    )
    members = salted_join(
        segments, components, [AREA, "node"], [CODE, LABEL], "left", SMALL_SALT_BUCKETS
    ).withColumn("component", coalesce("component", "node"))
    summaries = members.groupBy(AREA, "component").agg(
        min_by(LABEL, struct(-unix_date("last_date"), LABEL)).alias("lineage_label"),
        count("*").alias("lineage_size"),
    )
    return salted_join(
        members,
        summaries,
        [AREA, "component"],
        [CODE, LABEL],
        fan_out=SMALL_SALT_BUCKETS,
    ).select(
        AREA, CODE, LABEL, "first_date", "last_date", "lineage_label", "lineage_size"
    )

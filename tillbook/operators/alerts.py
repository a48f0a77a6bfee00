"""Detect revisions that differ significantly from a preliminary value.

A key may have a very large number of revisions, and a pairwise comparison would take quadratic time
even if no value had changed. Each side is therefore grouped into buckets (the ``cell`` columns): the
revisions of one key that are close in time and within one percent in value. Buckets are matched on their
min/max bounds, and rows are joined only through the bucket pairs that can contain an alert.
"""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    log,
    struct,
    unix_micros,
)

from tillbook.functions.months import to_micros, period_number
from tillbook.functions.ratios import percent
from tillbook.operators.joins import SMALL_SALT_BUCKETS, salted_join
from tillbook.operators.revisions import PRELIMINARY, REVISED
from tillbook.schema import BUSINESS_KEY


@dataclass(frozen=True)
class AlertRule:
    """Alert when a value changes by more than ``threshold_pct``, at most ``within`` after its first publication."""

    threshold_pct: Decimal = Decimal(5)
    within: timedelta = timedelta(days=90)

    def is_far(self, before: Column, after: Column) -> Column:
        return F.abs(after - before) * 100 > before * lit(self.threshold_pct)


def filter_alert_candidates(revisions: DataFrame) -> DataFrame:
    """Keep the revisions eligible for an alert: positive preliminary values and non-null revised values."""
    status, sales = col("status"), col("sales")
    return revisions.where(
        ((status == PRELIMINARY) & (sales > 0))
        | ((status == REVISED) & sales.isNotNull())
    )


def find_revision_alerts(
    revisions: DataFrame, rule: AlertRule = AlertRule(), is_new: Column | None = None
) -> DataFrame:
    """Return one row per pair of distinct ``revisions`` that meets ``rule``, where at least one satisfies ``is_new``."""
    candidates = filter_alert_candidates(revisions).withColumn(
        "is_new", lit(True) if is_new is None else is_new
    )
    preliminary, revised = (
        _assign_buckets(candidates, status, rule.within)
        for status in (PRELIMINARY, REVISED)
    )
    bucket_pairs = _find_matching_buckets(
        _compute_bucket_bounds(preliminary), _compute_bucket_bounds(revised), rule
    )
    matched = salted_join(
        preliminary,
        bucket_pairs,
        ["preliminary_cell"],
        ["preliminary_id"],
        fan_out=SMALL_SALT_BUCKETS,
    )
    before = col("preliminary_sales")
    after = col("revised_sales")
    return (
        salted_join(
            matched,
            revised,
            ["revised_cell"],
            ["preliminary_id"],
            fan_out=SMALL_SALT_BUCKETS,
        )
        .where(
            (col("revised_at") - col("preliminary_at")).between(
                0, to_micros(rule.within)
            )
        )
        .where(rule.is_far(before, after))
        .select("preliminary_id", "revised_id", "revised_cell.key.*", before, after)
        .withColumn("change_pct", percent(after - before, before))
    )


def _assign_buckets(candidates: DataFrame, status: str, period: timedelta) -> DataFrame:
    """Return the bucket, ID, sales and timestamp of each candidate with the given status.

    The bucket is a struct, so its null fields compare equal in joins.
    """
    published_micros = unix_micros("published_at")
    bucket = struct(
        struct(*BUSINESS_KEY).alias("key"),
        period_number(published_micros, period).alias("period"),
        floor(100 * log("sales")).alias("band"),
        "is_new",
    )
    bucketed = candidates.where(col("status") == status).select(
        bucket, "revision_id", "sales", published_micros
    )
    return bucketed.toDF(
        *(f"{status}_{name}" for name in ("cell", "id", "sales", "at"))
    )


def _compute_bucket_bounds(bucketed: DataFrame) -> DataFrame:
    """Return the minimum and maximum sales and timestamp of each bucket."""
    grouped = bucketed.toDF("cell", "id", "sales", "at").groupBy("cell")
    return grouped.agg(
        F.min("sales").alias("lowest"),
        F.max("sales").alias("highest"),
        F.min("at").alias("earliest"),
        F.max("at").alias("latest"),
    )


def _find_matching_buckets(
    preliminary: DataFrame, revised: DataFrame, rule: AlertRule
) -> DataFrame:
    """Return the bucket pairs whose bounds meet the rule. A matching revision is in the same period or the next."""
    period = col("cell.period")
    before = preliminary.withColumn("reach", explode(array(period, period + 1))).alias(
        "before"
    )
    same_key = col("before.cell.key") == col("after.cell.key")
    may_increase = rule.is_far(col("before.lowest"), col("after.highest"))
    may_decrease = rule.is_far(col("before.highest"), col("after.lowest"))
    return (
        before.join(
            revised.alias("after"),
            same_key & (col("reach") == col("after.cell.period")),
        )
        .where(col("before.cell.is_new") | col("after.cell.is_new"))
        .where(col("after.latest") >= col("before.earliest"))
        .where(col("after.earliest") <= col("before.latest") + to_micros(rule.within))
        .where(may_increase | may_decrease)
        .select(
            col("before.cell").alias("preliminary_cell"),
            col("after.cell").alias("revised_cell"),
        )
    )

"""Apply sales revisions to stored tables incrementally, without a full refresh."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tillbook.functions.amounts import total
from tillbook.functions.months import month_name, to_utc_date
from tillbook.operators.joins import SMALL_SALT_BUCKETS, null_safe_join, salted_join
from tillbook.operators.revisions import REVISION_ORDER, get_latest_revisions
from tillbook.operators.series import drop_null_sales
from tillbook.plans.audits import require_unique_keys
from tillbook.plans.publish import last_sales_id, stamped
from tillbook.plans.upsert import read_matching_rows, upsert_latest
from tillbook.schema import BUSINESS_KEY, CODE, DATE, SALES_REVISIONS, SERIES
from tillbook.sources.warehouse import (
    BY_SALES_YEAR,
    BY_YEAR,
    IdempotentStep,
    Table,
    Warehouse,
)
from tillbook.storage import checkpoint_to_storage

logger = logging.getLogger(__name__)

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

_TOTALS_SCHEMA = "area_id bigint, kind_of_business string, year smallint, yearly_sales decimal(28,2), value_count bigint"


@dataclass(frozen=True)
class MergeResult:
    """The target's ``rows`` after a merge, each with its ``outcome``, and the row ``counts`` per outcome."""

    rows: DataFrame
    counts: dict[str, int]


def merge_revisions(target: Table, revisions_df: DataFrame) -> MergeResult:
    """Atomically upsert the latest revision for each key into a published table.

    New keys are inserted. An existing row is updated if the revision was published after the row was loaded or,
    if the row has already been revised, after that revision. Merges are therefore idempotent and safe to run
    out of order. Only inserted and updated rows are written.
    """
    latest_df = checkpoint_to_storage(
        get_latest_revisions(
            revisions_df.select(*BUSINESS_KEY, *REVISION_ORDER, "sales")
        ).select(*BUSINESS_KEY, struct(*REVISION_ORDER, "sales").alias("new"))
    )
    last_id = last_sales_id(target)
    version = target.version().number + 1
    existing_df = read_matching_rows(
        target,
        latest_df.select(*BUSINESS_KEY),
        target.parts_of(_with_calendar_columns(latest_df)),
    )
    joined_df = checkpoint_to_storage(
        _with_calendar_columns(
            null_safe_join(latest_df, existing_df, BUSINESS_KEY, "left")
        )
    )
    require_unique_keys(joined_df, "the target")
    changed_df = _apply_revisions(joined_df, version)
    is_new = col("sales_id").isNull()
    updates_df, (inserts_df, new_last_id) = changed_df.where(~is_new), stamped(
        changed_df.where(is_new), last_id
    )
    target.append(
        target.clustered(updates_df.unionByName(inserts_df)),
        updates_df.select("sales_id"),
        last_id=new_last_id,
    )

    outcome = when(col("sales_id") > last_id, INSERTED).when(
        col("revised_in") == version, UPDATED
    )
    merged_df = target.read().withColumn("outcome", outcome.otherwise(KEPT))
    counts = dict.fromkeys((INSERTED, UPDATED, KEPT), 0) | dict(
        merged_df.groupBy("outcome").count().collect()
    )
    logger.info("Merged revisions into %s: %s", target.path, counts)
    return MergeResult(merged_df, counts)


def _apply_revisions(joined_df: DataFrame, version: int) -> DataFrame:
    """Apply the revision in ``new`` where it is newer and return the changed rows. Rows without an ID are inserts."""
    published_at = col("new.published_at")
    revised_at = col("revised_at")
    wins_tiebreak = (published_at == revised_at) & (
        col("new.revision_id") > col("revision_id")
    )
    should_apply = (
        col("sales_id").isNull()
        | (published_at > coalesce(revised_at, "created_at"))
        | wins_tiebreak
    )
    updates = {
        "sales": col("new.sales"),
        "revision_id": col("new.revision_id"),
        "revised_at": published_at,
        "revised_in": lit(version),
    }
    return joined_df.where(should_apply).withColumns(updates)


def _with_calendar_columns(df: DataFrame) -> DataFrame:
    month = F.month(DATE)
    return df.withColumns(
        {
            "year": F.year(DATE).cast("smallint"),
            "month": month.cast("tinyint"),
            "month_name": month_name(month),
        }
    )


class AnnualTotals:
    """Materialized annual totals of ``published_df``, updated incrementally as revisions arrive.

    The published rows are never modified. The latest revision per key is stored alongside the totals, so a
    late-arriving revision cannot overwrite a newer one from an earlier increment.
    """

    def __init__(
        self, warehouse: Warehouse, published_df: DataFrame, name: str = "annual_totals"
    ) -> None:
        self.table = warehouse.install(name, _TOTALS_SCHEMA, BY_YEAR)
        self._in_force = warehouse.install(
            f"{name}_revisions", SALES_REVISIONS, BY_SALES_YEAR, BUSINESS_KEY
        )
        self._published = published_df

    def build(self) -> None:
        """Compute the initial totals from the published rows, unless already built."""
        step = IdempotentStep("build")
        if not self.table.has_applied(step):
            self.table.replace(
                self.table.clustered(_compute_annual_totals(self._published)), step=step
            )

    def apply(self, increment_name: str, revisions_df: DataFrame) -> None:
        """Recompute the series and years affected by ``revisions_df``, unless this increment was already applied.

        An increment is identified by its name and a checksum of its revision IDs, so it is reapplied if it has
        gained revisions.
        """
        checksum = revisions_df.agg(
            F.sum(xxhash64("revision_id").cast("decimal(38,0)"))
        ).first()[0]
        step = IdempotentStep(f"increment {increment_name} with checksum {checksum}")
        if self.table.has_applied(step):
            return
        self.build()
        years = upsert_latest(
            self._in_force, revisions_df, BUSINESS_KEY, REVISION_ORDER
        )
        keys = [*SERIES, "year"]
        affected_df = checkpoint_to_storage(
            _with_calendar_columns(revisions_df).select(*keys).distinct()
        )

        published_df = self._published.where(col("year").isin(*years))
        # Double the timestamps to leave room for a tiebreaker: a published row outranks a revision at the same time.
        versions_df = _select_ranked_versions(
            published_df, 2 * unix_micros("created_at") + 1
        ).unionByName(
            _select_ranked_versions(
                _with_calendar_columns(self._in_force.read(years)),
                2 * unix_micros("published_at"),
            )
        )
        latest_df = (
            salted_join(
                versions_df, affected_df, keys, [CODE, DATE], fan_out=SMALL_SALT_BUCKETS
            )
            .groupBy(*BUSINESS_KEY)
            .agg(max_by("sales", "rank").alias("sales"))
        )
        totals_df = (
            self.table.read(years)
            .join(affected_df, keys, "left_anti")
            .unionByName(_compute_annual_totals(latest_df))
        )
        self.table.replace(self.table.clustered(totals_df), years, step=step)

    def apply_by_year_received(self, revisions_df: DataFrame) -> None:
        """Backfill revisions in one increment per year received, oldest first."""
        self.build()
        received_year = F.year(to_utc_date("received_at"))
        for (year,) in sorted(revisions_df.select(received_year).distinct().collect()):
            self.apply(f"received in {year}", revisions_df.where(received_year == year))


def _select_ranked_versions(sales_df: DataFrame, rank: Column) -> DataFrame:
    return sales_df.select(*BUSINESS_KEY, "year", "sales", rank.alias("rank"))


def _compute_annual_totals(sales_df: DataFrame) -> DataFrame:
    by_year = drop_null_sales(sales_df).groupBy(
        *SERIES, F.year(DATE).cast("smallint").alias("year")
    )
    return by_year.agg(
        total("sales").alias("yearly_sales"), count("*").alias("value_count")
    )

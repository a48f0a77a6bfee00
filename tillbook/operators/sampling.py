"""Stratified sampling of sales values for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from tillbook.functions.ratios import ratio
from tillbook.operators.joins import SMALL_SALT_BUCKETS, salted_join
from tillbook.operators.ordering import with_row_numbers
from tillbook.operators.series import drop_null_sales
from tillbook.schema import AREA
from tillbook.storage import checkpoint_to_storage

STRATUM = (AREA, "year")

# Expected number of candidate rows, as a multiple of the required sample size.
_OVERSAMPLING_MARGIN = 2


def stratified_sample(sales: DataFrame, one_in_n: int = 50, seed: int = 0) -> DataFrame:
    """Sample exactly ``1 / one_in_n`` of the non-null sales rows, rounded up, from each area and year.

    Rows with the lowest hash of ``seed`` and ``sales_id`` are selected, so the sample does not depend on
    row order or partitioning. Only rows below a hash cutoff are shuffled, plus enough of each stratum's
    next-lowest rows to cover the largest shortfall of any stratum, which is computed in a first pass.
    """
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "sales_id"), 11) / 2.0**53
    hashed_rows = drop_null_sales(sales).select(
        "sales_id", *STRATUM, "sales", uniform_hash.alias("draw")
    )
    order_by = ["draw", "sales_id"]
    is_below_cutoff = col("draw") < _OVERSAMPLING_MARGIN / one_in_n
    quota = ceil(count("*") / one_in_n)
    strata = checkpoint_to_storage(
        hashed_rows.groupBy(*STRATUM).agg(
            count("*").alias("stratum_rows"),
            quota.alias("quota"),
            (quota - count_if(is_below_cutoff)).alias("shortfall"),
        )
    )
    max_shortfall = strata.agg(F.max("shortfall")).first()[0] or 0
    row_no = row_number().over(Window.partitionBy(*STRATUM).orderBy(*order_by))
    fallback_rows = (
        hashed_rows.where(~is_below_cutoff)
        .withColumn("place", row_no)
        .where(col("place") <= max_shortfall)
        .drop("place")
    )
    candidates = with_row_numbers(
        checkpoint_to_storage(
            hashed_rows.where(is_below_cutoff).unionByName(fallback_rows)
        ),
        STRATUM,
        order_by,
    )
    return (
        salted_join(
            candidates, strata, STRATUM, ["sales_id"], fan_out=SMALL_SALT_BUCKETS
        )
        .where(col("position") <= col("quota"))
        .select(
            "sales_id",
            *STRATUM,
            "sales",
            "stratum_rows",
            ratio("stratum_rows", "quota").alias("weight")
        )
    )

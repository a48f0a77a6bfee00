"""Clustering of series by seasonal profile."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    col,
    count,
    forall,
    lit,
    sqrt,
    zip_with,
)

from tillbook.functions.evaluation import pushdown_barrier
from tillbook.operators.joins import salted_join
from tillbook.operators.series import SERIES_TIMELINE, year_timelines
from tillbook.schema import SERIES
from tillbook.session import run_concurrently
from tillbook.storage import checkpoint_to_storage


@dataclass(frozen=True)
class Clustering:
    """Clustering result: ``members`` has one row per series, ``clusters`` has each cluster's size and mean profile."""

    members: DataFrame
    clusters: DataFrame


def compute_seasonal_profiles(sales: DataFrame) -> DataFrame:
    """Compute each month's share of annual sales per series, averaged over years with twelve positive values."""
    shares = [avg(col("months")[i] / col("year_sum")) for i in range(12)]
    return (
        year_timelines(sales)
        .withColumn(
            "months",
            pushdown_barrier(SERIES_TIMELINE.along(SERIES_TIMELINE.calendar())),
        )
        .where(forall("months", lambda value: value > 0))
        .withColumn(
            "year_sum", aggregate("months", lit(0.0), lambda acc, value: acc + value)
        )
        .groupBy(*SERIES)
        .agg(
            count("*").cast("int").alias("years_used"), array(*shares).alias("profile")
        )
    )


def cluster_seasonal_profiles(
    sales: DataFrame, n_clusters: int = 6, n_init: int = 3, seed: int = 0
) -> Clustering:
    """Run k-means on the output of ``compute_seasonal_profiles``, keeping the lowest-cost of ``n_init`` runs."""
    profiles = checkpoint_to_storage(
        compute_seasonal_profiles(sales).withColumn(
            "features", array_to_vector("profile")
        )
    )
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster_id", lit(0))
    else:
        kmeans = KMeans(
            k=n_clusters, initSteps=4, maxIter=100, tol=1e-5, predictionCol="cluster_id"
        )
        models = run_concurrently(
            sales.sparkSession,
            [
                partial(kmeans.fit, profiles, {kmeans.seed: seed + run})
                for run in range(n_init)
            ],
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles)

    mean_profile = array(*(avg(col("profile")[i]) for i in range(12)))
    clusters = checkpoint_to_storage(
        assignments.groupBy("cluster_id").agg(
            count("*").alias("size"), mean_profile.alias("mean_profile")
        )
    )
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) * (share - mean)
    )
    members = salted_join(
        assignments, clusters, ["cluster_id"], spread_by=SERIES
    ).select(
        *SERIES,
        "years_used",
        array_max("profile").alias("peak_share"),
        "cluster_id",
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, value: acc + value)).alias(
            "distance"
        ),
    )
    return Clustering(members, clusters)

"""Connected components, labelled by their smallest node id.

Near-duplicate graphs are mostly star-shaped already, so pointer jumping converges in a few iterations and needs
no backward pass, unlike the randomised contraction in ``tillbook.operators.components``.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
)

from tillbook.storage import stored


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component. Roots are omitted.

    In each iteration a node takes its smallest neighbour as its parent. The edge to the parent is redirected to the
    grandparent, and every other edge to the parents of its endpoints, so paths shrink geometrically. Join inputs
    are materialised, which lets adaptive query execution split partitions skewed by high-degree nodes.
    """
    updated_df = edges_df.toDF("first", "second").withColumn("changed", lit(True))
    while True:
        observation = Observation()
        graph_df = stored(
            _with_parents(updated_df).observe(
                observation, count_if("changed").alias("changes")
            ),
            "links",
        )
        current_edges_df = graph_df.where(col("root").isNotNull()).select(
            "node", "root"
        )
        if not observation.get.get("changes"):
            return current_edges_df
        parents_df = graph_df.where(col("root").isNull()).select("node", "parent")
        is_tree_edge = col("root") == col("parent")
        updated_df = (
            current_edges_df.join(parents_df, "node")
            .join(parents_df.toDF("root", "above"), "root", "left")
            .select(
                when(is_tree_edge, col("node")).otherwise(col("parent")).alias("first"),
                coalesce("above", "root").alias("second"),
                (~is_tree_edge | col("above").isNotNull()).alias("changed"),
            )
        )


def _with_parents(edges_df: DataFrame) -> DataFrame:
    """Return distinct edges from ``node`` to a smaller ``root``, plus a null-root row with each node's ``parent``."""
    min_id = least("first", "second")
    exploded_df = edges_df.where(col("first") != col("second")).select(
        greatest("first", "second").alias("node"),
        explode(array(min_id, lit(None))).alias("root"),
        min_id.alias("parent"),
        "changed",
    )
    return exploded_df.groupBy("node", "root").agg(
        F.min("parent").alias("parent"), F.max("changed").alias("changed")
    )

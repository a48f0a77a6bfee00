"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillbook.operators.joins import SMALL_SALT_BUCKETS, salted_join
from tillbook.storage import checkpoint_to_storage


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Assign a ``component`` to each ``node``, given undirected edges between ``node`` and ``other``.

    Each group is a separate graph, and nodes with no edge to another node are omitted. Each iteration
    merges a node into the node with the smallest hash among itself and its neighbours. This shrinks the
    graph by a constant factor on average, so even a long path takes O(log n) iterations.
    """
    remaining = _normalize_edges(edges, group_cols)
    mappings = []
    while not remaining.isEmpty():
        representatives = checkpoint_to_storage(
            _select_representatives(remaining, group_cols, seed=len(mappings))
        )
        mappings.append(representatives)
        merged = _relabel_nodes(
            remaining, "node", representatives, group_cols, spread_by="other"
        )
        remaining = _normalize_edges(
            _relabel_nodes(
                merged, "other", representatives, group_cols, spread_by="node"
            ),
            group_cols,
        )
    if not mappings:
        return remaining.withColumnRenamed("other", "component")
    # Later mappings are smaller, so composing them in reverse order processes each node once.
    components = mappings.pop()
    while mappings:
        components = _relabel_nodes(
            mappings.pop(), "component", components, group_cols, spread_by="node"
        )
    return checkpoint_to_storage(components)


def _normalize_edges(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    endpoints = [
        least("node", "other").alias("node"),
        greatest("node", "other").alias("other"),
    ]
    return checkpoint_to_storage(
        edges.where(col("node") != col("other"))
        .select(*group_cols, *endpoints)
        .distinct()
    )


def _select_representatives(
    edges: DataFrame, group_cols: Sequence[str], seed: int
) -> DataFrame:
    candidates = [
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("name"))
        for endpoint in ("node", "other")
    ]
    return (
        edges.select(
            *group_cols,
            least(*candidates).alias("best"),
            explode(array("node", "other")).alias("node")
        )
        .groupBy(*group_cols, "node")
        .agg(F.min("best")["name"].alias("component"))
    )


def _relabel_nodes(
    df: DataFrame,
    node_col: str,
    representatives: DataFrame,
    group_cols: Sequence[str],
    spread_by: str,
) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, if it has one."""
    mapping = representatives.select(
        *group_cols, col("node").alias(node_col), col("component").alias("_leader")
    )
    joined = salted_join(
        df, mapping, [*group_cols, node_col], [spread_by], "left", SMALL_SALT_BUCKETS
    )
    return joined.withColumn(node_col, coalesce("_leader", node_col)).drop("_leader")

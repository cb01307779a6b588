"""Connected components of a graph stored as an edge DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wakeline.storage.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), label each `node` with its `component`, the minimum reachable node ID.

    Each component's minimum node is omitted from the output. Alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until only stars
    remain. The iteration count grows with the logarithm of the longest path. Each node's minimum
    neighbour is aggregated and joined back, so a high-degree node's edges need not fit in one task.
    """
    links_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    links_df = materialize(links_df.distinct(), "components")
    while not _has_converged(links_df):
        links_df = materialize(_small_star(_large_star(links_df)), "components")
    return links_df.selectExpr("high AS node", "low AS component")


def _min_neighbours(links_df: DataFrame, join_key: str) -> DataFrame:
    return links_df.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )


def _large_star(links_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = links_df.join(
        materialize(_min_neighbours(links_df, "low"), "components"), "low", "left"
    )
    return joined_df.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    joined_df = links_df.join(_min_neighbours(links_df, "high"), "high")
    return joined_df.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(links_df: DataFrame) -> bool:
    by_node = links_df.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    ).groupBy("node")
    convergence_df = by_node.agg(
        expr("count(*) > 1 AND min(neighbour) < node AS unsettled")
    )
    return convergence_df.filter("unsettled").isEmpty()

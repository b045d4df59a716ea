"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge list never grows, and a
path of n edges converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.frames import MaterializationScope
from vitalake.operators.lookup import lookup_join


def connected_components(
    edges: DataFrame, scope: MaterializationScope | None = None
) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``component``, the minimum ID that it is connected to.

    ``edges`` has two columns of node IDs. The minimum node of each component has no row of its own. If ``scope`` is
    given, the result is valid only until that scope exits.
    """
    if scope is not None:
        return _contract_to_stars(edges, scope).toDF("node", "component")
    with MaterializationScope() as scope:
        return scope.keep(_contract_to_stars(edges, scope)).toDF("node", "component")


def _contract_to_stars(
    input_edges: DataFrame, scope: MaterializationScope
) -> DataFrame:
    src_col, dst_col = input_edges.columns
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = scope.save(edges.where("high != low").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = scope.save(_small_star(_large_star(edges)))
        scope.discard(previous_edges)
    return edges


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    joined_df = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()

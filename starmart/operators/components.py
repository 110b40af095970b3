"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter, and
the edge count never exceeds that of the input. Minima are computed with aggregations and joins, so
the neighbours of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import skew_join
from starmart.runtime import spool


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes and isolated nodes are omitted from the result.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    current_edges = spool(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(current_edges):
        current_edges = spool(_small_star(_large_star(current_edges)))
    return current_edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours_df = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return skew_join(edges, min_neighbours_df, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = skew_join(edges, _find_min_neighbours(edges), "node")
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has degree one."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, root, false) AS (id, links_down)"
    )
    nodes_df = endpoints_df.groupBy("id").agg(
        F.expr("bool_or(links_down) AND count(*) > 1 AS unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()

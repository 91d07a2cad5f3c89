"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, a chain's length roughly halves in each iteration, and a node's neighbours are
aggregated to their minimum rather than collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.sources import scratch


def connected_components(
    edges: DataFrame, materialize: scratch.Materialize = scratch.materialize
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node id in its component.

    ``edges`` has two columns of node ids. Roots and isolated nodes are omitted from the result.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a <> b")
    current_edges = materialize(
        non_loop_edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.expr("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()

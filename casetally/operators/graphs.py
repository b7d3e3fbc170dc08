"""Root finding and connected components on edge tables, in a logarithmic number of iterations.

Each iteration is materialized to scratch storage, so losing an executor requires recomputing at
most part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from casetally.operators.joins import null_safe_join
from casetally.sources.scratch import materialize


def find_roots(links: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping over ``(node, parent)`` links, one per node.

    Returns ``(node, root, depth)``, with nulls for nodes whose path leads into a cycle. Each
    iteration doubles the length of every unresolved path. Acyclic paths exist at every length up
    to the longest, so if an iteration resolves none, all remaining paths lead into cycles.
    """
    paths = links.selectExpr(
        "node", "parent AS reached", "1L AS depth", "false AS finished"
    )
    paths = materialize(paths, "walks")
    unresolved_count = paths.count()
    while unresolved_count:
        next_hops = paths.toDF("reached", "next_reached", "next_depth", "next_finished")
        extended = null_safe_join(
            paths.filter("NOT finished"), next_hops, ["reached"]
        ).selectExpr(
            "node",
            "coalesce(next_reached, reached) AS reached",
            "depth + coalesce(next_depth, 0) AS depth",
            "coalesce(next_finished, true) AS finished",
        )
        paths = materialize(paths.filter("finished").unionByName(extended), "walks")
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT finished").count()
        if unresolved_count == previous_count:
            break
    return paths.selectExpr(
        "node",
        "if(finished, reached, NULL) AS root",
        "if(finished, depth, NULL) AS depth",
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``(node, neighbour)`` links.

    Returns ``(node, component)`` for every linked node except the smallest in each component,
    which is the component ID. Large-star and small-star steps alternate until the graph is a star
    forest (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count
    never grows, and no step collects a node's adjacency list.
    """
    edges = links.filter("node != neighbour").select(
        greatest("node", "neighbour").alias("high"),
        least("node", "neighbour").alias("low"),
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.toDF("node", "component")


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its lowest neighbour, if it has a lower one."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    new_edges = null_safe_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its lowest neighbour."""
    joined = null_safe_join(edges, _lowest_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()

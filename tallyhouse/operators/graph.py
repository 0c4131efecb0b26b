"""Connected components and shortest paths in undirected graphs, given as edges ``(a, b)`` between bigint nodes.

Both operators run to convergence, regardless of path length, and materialize their state after each iteration.
Neighbours are aggregated rather than collected, so nodes of any degree are supported.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.sources.scratch import materialize, materialize_with_count

# Compact the visited nodes into one table once they span more than this many BFS level tables.
_MAX_LEVELS = 16


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("a", "b")
    reverse = struct(col("b").alias("a"), col("a").alias("b"))
    return edges.filter(col("a") != col("b")).select(inline(array(forward, reverse)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every non-root node. A component is identified by its root, the lowest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never increase the edge count and flatten paths in a logarithmic number of iterations.
    Edges point from the higher node ``a`` to the lower node ``b``.
    """
    directed_edges = materialize(
        _symmetrize_edges(edges).filter(col("a") > col("b")).distinct()
    )
    while True:
        neighbours = _symmetrize_edges(directed_edges)
        is_lower_neighbour = col("b") < col("a")
        nodes = neighbours.groupBy("a").agg(
            F.min("b").alias("lowest"),
            (bool_or(is_lower_neighbour) & (F.count("*") > 1)).alias("inner"),
        )
        # Leaves and local minima cause no updates. Once only those remain, the graph has converged to a set of stars.
        internal_nodes, internal_count = materialize_with_count(
            nodes.filter("inner").drop("inner")
        )
        if internal_count == 0:
            return directed_edges.toDF("node", "component")
        edges_with_min = lookup_join(
            directed_edges, internal_nodes.withColumnRenamed("a", "b"), "b", "left"
        )
        directed_edges = materialize(
            _small_star(edges_with_min.select("a", coalesce("lowest", "b").alias("b")))
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    edges_with_min = lookup_join(
        edges, edges.groupBy("a").agg(F.min("b").alias("lowest")), "a"
    )
    higher_node = when(col("b") == col("lowest"), col("a")).otherwise(col("b"))
    return edges_with_min.select(
        higher_node.alias("a"), col("lowest").alias("b")
    ).distinct()


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, hops, source)`` with the nearest source of each reachable node. Ties go to the lowest source.

    ``sources`` has a single column of distinct nodes. Runs a breadth-first search with one iteration per hop.
    """
    symmetric_edges = materialize(_symmetrize_edges(edges).distinct())
    initial_frontier = sources.toDF("node").select(
        "node", lit(0).alias("hops"), col("node").alias("source")
    )
    frontier, frontier_size = materialize_with_count(initial_frontier)
    levels = [frontier]
    for hops in count(1):
        if frontier_size == 0:
            return union_all(levels)
        if len(levels) > _MAX_LEVELS:
            levels = [materialize(union_all(levels))]
        candidates = lookup_join(
            symmetric_edges, frontier.select(col("node").alias("a"), "source"), "a"
        )
        nearest = candidates.groupBy(col("b").alias("node")).agg(
            lit(hops).alias("hops"), F.min("source").alias("source")
        )
        frontier, frontier_size = materialize_with_count(
            nearest.join(union_all(levels), "node", "left_anti")
        )
        levels.append(frontier)

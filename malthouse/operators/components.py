"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly halves
the length of every path without increasing the edge count, and no step collects a node's adjacency list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    when,
)

from malthouse.operators.joins import fits_broadcast, null_safe_join, salted_join
from malthouse.storage.scratch import scratch_table


def connected_components(
    edges: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node of its component. Root nodes have no row of their own."""
    oriented = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    current_edges = scratch_table(
        oriented.filter(col("node") != col("root")).distinct()
    )
    # The edge count never grows, so one size check covers all iterations.
    use_broadcast = fits_broadcast(current_edges)
    while not _is_star_forest(current_edges):
        current_edges = scratch_table(
            _small_star(
                _large_star(current_edges, use_broadcast), use_broadcast
            ).distinct()
        )
    return current_edges


def _with_min_neighbour(
    edges: DataFrame, join_key: str, use_broadcast: bool
) -> DataFrame:
    """Add ``lowest``, the minimum out-neighbour of each edge's ``join_key`` endpoint, or null if it has none."""
    min_neighbours = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )
    if use_broadcast:
        return null_safe_join(edges, broadcast(min_neighbours), [join_key], "left")
    return salted_join(
        edges,
        min_neighbours,
        [join_key],
        "left",
        spread="root" if join_key == "node" else "node",
    )


def _large_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Redirect each edge to its target's minimum out-neighbour, if there is one."""
    return _with_min_neighbour(edges, "root", use_broadcast).select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Keep only each node's edge to its minimum target, and connect its other targets to that minimum."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return _with_min_neighbour(edges, "node", use_broadcast).select(
        node.alias("node"), col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "value").groupBy("value")
    degrees = endpoints.agg(
        count("*").alias("links"), bool_or(col("end") == "node").alias("points")
    )
    return degrees.filter(col("points") & (col("links") > 1)).isEmpty()

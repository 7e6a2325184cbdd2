"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths shrink
geometrically. Each step is a min aggregation and a join, so the adjacency list of a high-degree
node is never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspan.sources.scratch import materialise


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("least")
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = edges.join(
        _min_neighbours(edges, "via"), F.col("low") == F.col("via"), "left"
    )
    is_changed = F.col("least").isNotNull()
    return joined.select(
        "high", F.coalesce("least", "low").alias("low"), is_changed.alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    is_unchanged = F.col("low") == F.col("least")
    return edges.join(
        _min_neighbours(edges, "via"), F.col("high") == F.col("via")
    ).select(
        F.when(is_unchanged, F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("least").alias("low"),
        (F.col("moved") | ~is_unchanged).alias("moved"),
    )


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Label each ``node`` connected to another with its ``component``, the smallest reachable node ID."""
    endpoints = (src_col, dst_col)
    canonical_edges = input_edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = materialise(
        canonical_edges.filter(F.col("high") > F.col("low")).distinct(), "links"
    )
    while True:
        edges = materialise(_distinct_edges(_small_star(_large_star(edges))), "links")
        if edges.filter("moved").isEmpty():
            break
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = edges.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    ).distinct()
    return members.unionByName(roots)

"""Connected components of a large graph with DataFrames (large-star / small-star).

The algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014), alternates two local steps until the edge set stops
changing: *large-star* links every neighbour above a node to the node's
smallest neighbour, and *small-star* links a node and its smaller
neighbours to the smallest of them. It needs O(log^2 n) rounds, each a few
joins and partial aggregates, and ends with every component as a star
around its smallest node.

Edges are kept once each as (hi, lo) with hi > lo. Each round's edges are
checkpointed to the shared checkpoint folder, which cuts the lineage and
lets a lost executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def canonical_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as distinct (hi, lo), hi > lo, self loops removed."""
    return (edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
            .where(F.col("hi") != F.col("lo")).distinct())


def _smallest_below(edges: DataFrame) -> DataFrame:
    """Per node with smaller neighbours: the smallest of them."""
    return edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))


def large_star(edges: DataFrame) -> DataFrame:
    mins = _smallest_below(edges)
    # Each edge (hi, lo) becomes (hi, m(lo)), m(lo) being lo's smallest neighbour or lo itself.
    joined = edges.join(mins, edges["lo"] == mins["node"], "left")
    return joined.select(F.col("hi"), F.coalesce(F.col("m"), F.col("lo")).alias("lo")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    mins = _smallest_below(edges)
    # Each node's smaller neighbours, and the node, are linked to the smallest of them.
    joined = edges.join(mins, edges["hi"] == mins["node"])
    moved = joined.select(F.col("lo").alias("hi"), F.col("m").alias("lo")).where(F.col("hi") != F.col("lo"))
    centre = mins.select(F.col("node").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(centre).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(nodes: DataFrame, node_col: str, edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every distinct node; component is the smallest node in its component."""
    current = canonical_edges(edges, a, b).checkpoint()
    before = _fingerprint(current)
    while True:
        current = small_star(large_star(current)).checkpoint()
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    centre = current.groupBy(F.col("hi").alias(node_col)).agg(F.min("lo").alias("component"))
    all_nodes = nodes.select(node_col).where(F.col(node_col).isNotNull()).distinct()
    return all_nodes.join(centre, node_col, "left").select(
        node_col, F.coalesce(F.col("component"), F.col(node_col)).alias("component"))

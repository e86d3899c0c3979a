"""Connected components of a graph that does not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link every neighbour to the node's smallest neighbour: larger neighbours, or the smaller ones and the node itself."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else edges
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    joined = both.join(least, "u")
    if large:
        linked = joined.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        linked = joined.select(F.col("v").alias("u"), F.col("least").alias("v")).union(least.select("u", F.col("least").alias("v")))
    return linked.where("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of `links` (a, b) with the smallest node it is connected to: node, component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until
    nothing changes, which takes a number of steps that grows with the square of
    the logarithm of the graph; every step is an aggregate and a join.  Links
    with a null end and loops are ignored.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    seen = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == seen:
            break
        seen = state
        edges = _star(_star(edges, large=True), large=False).checkpoint()
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

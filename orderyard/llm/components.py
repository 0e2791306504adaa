"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderyard.llm.storage import stored


def _towards_least(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Each edge with the least neighbour of its node; both sides are plain tables, so hubs can be split."""
    least = stored(edges.groupBy(node).agg(F.min(other).alias("least")), "least-neighbours")
    return edges.join(least, node)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b), which are longs; the component is its least node.

    Edges are moved, in turns, from every node's larger neighbours and from its
    smaller ones to its least neighbour, until each component is a star.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "component-edges")
    state = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(_towards_least(both, "a", "b").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct(), "component-edges")
        moved = _towards_least(large, "a", "b")
        edges = stored(moved.select("a", F.col("least").alias("b")).union(
            moved.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct(), "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())

"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``.

    A component is named by its smallest node. Large-star and small-star steps alternate
    until nothing changes: each points nodes at the smallest neighbour known so far. Only
    nodes with an edge to another node are returned.
    """
    links = _distinct(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    state = None
    while True:
        links = materialize(_small_star(_large_star(links)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a <> b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node at its smallest neighbour, or itself."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("far"))
    return _distinct(larger.join(least, "a").select(F.col("far").alias("a"),
                                                    F.least("m", "a").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _distinct(moved.union(least.select("a", F.col("m").alias("b"))))

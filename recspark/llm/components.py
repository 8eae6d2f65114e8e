"""Connected components of a graph given as a table of links, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node with a smaller one.

    ``links`` holds pairs ``a``, ``b``. Every round points the neighbours of a node
    at the smallest of them, first the larger ones, then the smaller ones,
    until nothing changes. Rounds grow with the logarithm of the graph's size,
    and each is checkpointed, so a lost executor costs one round at most.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = links.where(F.col("a") != F.col("b")).select(high.alias("a"), low.alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where(F.col("a") != F.col("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = small.where(F.col("a") != F.col("b")).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state

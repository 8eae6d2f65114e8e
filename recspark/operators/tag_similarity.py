"""Titles with similar tags, found by an exact set-similarity join.

Two titles score the number of tags they share, divided by the square root of the
product of their numbers of tags. Titles with equal tags are compared once, as one
set. Sets that are similar enough agree on one of their rarest tags, so only sets
that meet there and have fitting sizes are compared.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions.text import trim_control

DEFAULT_THRESHOLD = 0.6


def item_tag_sets(catalog: DataFrame, tags: DataFrame, item: str = "anime_id") -> DataFrame:
    """``(item, tags)``: the distinct tags of every catalog item, trimmed and in lower case, without empty ones."""
    clean = tags.select(F.col(item), F.lower(trim_control("tag")).alias("tag")).where(F.col("tag") != "")
    sets = clean.groupBy(item).agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    return catalog.select(item).distinct().join(sets, item)


def _similar_sets(sets: DataFrame, square: Fraction) -> DataFrame:
    """Pairs of different sets above the threshold, whose square is given: ``a``, ``b`` and ``score``."""
    top, bottom = square.numerator, square.denominator
    held = sets.select("set", F.size("tags").alias("n"), F.explode("tags").alias("tag"))
    holders = held.groupBy("tag").agg(F.count("*").alias("holders"))
    rarest = F.array_sort(F.collect_list(F.struct("holders", "tag")))
    # A partner shares more than n * square tags, so one of them is among the first n - floor(n * square).
    leading = (
        held.join(holders, "tag")
        .groupBy("set", "n")
        .agg(F.slice(rarest, F.lit(1), F.expr(f"n - cast(floor(n * {top} / {bottom}) as int)")).alias("first"))
        .join(sets, "set")
        .select("set", "n", "tags", F.explode("first.tag").alias("tag"))
    )
    common = "size(array_intersect(x.tags, y.tags))"
    sizes = f"least(x.n, y.n) * {bottom} > greatest(x.n, y.n) * {top}"
    similar = f"cast({common} as bigint) * {common} * {bottom} > cast(x.n as bigint) * y.n * {top}"
    return (
        leading.alias("x")
        .join(leading.alias("y"), F.expr(f"x.tag = y.tag AND x.set < y.set AND {sizes} AND {similar}"))
        .select(F.col("x.set").alias("a"), F.col("y.set").alias("b"), F.expr(f"{common} / sqrt(x.n * y.n)").alias("score"))
        .distinct()
    )


def tag_similar_items(
    catalog: DataFrame, tags: DataFrame, threshold: float = DEFAULT_THRESHOLD, item: str = "anime_id"
) -> DataFrame:
    """``(item, similar_id, score)`` for all ordered pairs of different catalog items that score above ``threshold``.

    The comparison is exact, so a pair at the threshold is left out. Items
    without tags are in no pair.
    """
    members = item_tag_sets(catalog, tags, item)
    sets = members.groupBy("tags").agg(F.min(item).alias("set"))
    members = members.join(sets, "tags").select("set", F.col(item).alias("id"))
    found = _similar_sets(sets, Fraction(str(threshold)) ** 2)
    both = found.union(found.select("b", "a", "score"))
    pairs = both.union(sets.select("set", "set", F.lit(1.0))) if threshold < 1 else both
    return (
        pairs.join(members.select(F.col("set").alias("a"), F.col("id").alias(item)), "a")
        .join(members.select(F.col("set").alias("b"), F.col("id").alias("similar_id")), "b")
        .where(F.col(item) != F.col("similar_id"))
        .select(item, "similar_id", "score")
    )

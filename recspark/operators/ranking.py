"""Best-first lists per key.

Ranking is a ``row_number`` window partitioned by the key and ordered by
score descending, then item ascending. With a limit ``k`` Spark plans a
``WindowGroupLimit`` that keeps only the first ``k`` rows of each key in every
map partition before the shuffle, so a key with millions of candidates still
moves at most ``k`` rows per partition. The ranked rows are then packed into
one ``array<struct<item, score>>`` per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(scored: DataFrame, key: str, item: str, score: str = "score", k: int | None = None) -> DataFrame:
    """Adds ``rank`` (1 = best) per key; with ``k``, keeps ranks up to ``k``."""
    w = Window.partitionBy(key).orderBy(F.col(score).desc(), F.col(item).asc())
    ranked = scored.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def collect_ranked(
    scored: DataFrame,
    key: str,
    item: str,
    score: str = "score",
    k: int | None = None,
    out_item: str | None = None,
    out_key: str | None = None,
    out_score: str = "score",
) -> DataFrame:
    """One row per key: ``recs`` lists its best items, score descending, ties by item.

    Keys without candidate rows get no row. ``k=None`` keeps every candidate.
    """
    out_item = out_item or item
    out_key = out_key or key
    if k is not None:
        candidates = rank_within(scored, key, item, score, k).select(
            key, F.struct(F.col("rank"), F.col(item).alias("i"), F.col(score).alias("s")).alias("_e")
        )
    else:
        candidates = scored.select(
            key,
            F.struct((-F.col(score)).alias("o"), F.col(item).alias("i"), F.col(score).alias("s")).alias("_e"),
        )
    packed = candidates.groupBy(key).agg(F.array_sort(F.collect_list("_e")).alias("_l"))
    return packed.select(
        F.col(key).alias(out_key),
        F.transform("_l", lambda e: F.struct(e["i"].alias(out_item), e["s"].alias(out_score))).alias("recs"),
    )


def flatten_ranked(lists: DataFrame, key: str, item: str) -> DataFrame:
    """Inverse of ``collect_ranked``: ``(key, rank, item, score)`` rows."""
    return lists.select(key, F.posexplode("recs").alias("pos", "e")).select(
        key, (F.col("pos") + 1).cast("int").alias("rank"), F.col("e")[item].alias(item), F.col("e")["score"].alias("score")
    )


def scores_above(scored: DataFrame, threshold: float = 0.0, score: str = "score") -> DataFrame:
    """Rows whose score is strictly above ``threshold`` (NaN and NULL never pass)."""
    return scored.where((F.col(score) > F.lit(threshold)) & ~F.isnan(score))

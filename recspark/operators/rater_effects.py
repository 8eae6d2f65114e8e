"""Title scores that allow for harsh and generous raters.

Every title and every user has an effect on top of the overall mean. The effects
minimize the squared errors of the ratings plus ``penalty`` times the squared
effects, so a title with few ratings stays near the mean. For given title effects
the best user effects follow directly; that leaves one linear equation per title,
solved by conjugate gradients. A step sums over the ratings twice, by user and by
title. Users are dealt into blocks that hold all their ratings as packed numbers, so
both sums are made inside one task, and only one number per title and block travels.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.operators.collaborative import default_blocks
from recspark.operators.statistics import SENTINEL
from recspark.sources.tables import read_table, write_table

_ACCURACY = 1e-10
_MOST_STEPS = 500


def scored_ratings(ratings: DataFrame, sentinel: float = SENTINEL) -> DataFrame:
    """Ratings that are finite numbers and not the sentinel."""
    return ratings.where((F.abs("rating") < F.lit(float("inf"))) & (F.col("rating") != F.lit(sentinel)))


def _sum(df: DataFrame, value: Column) -> float:
    return df.agg(F.sum(value)).first()[0] or 0.0


# A block's distinct titles in order and, for each of its ratings, the places of title and user and the number of repeats.
_BLOCK = "block int, titles binary, title binary, user binary, n binary"


def _pack(pairs: pa.Table) -> pa.Table:
    titles, title = np.unique(pairs["anime_id"].to_numpy(), return_inverse=True)
    user = pairs["user_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    columns = (titles, title.astype(np.int32), user.astype(np.int32), pairs["n"].to_numpy())
    packed = [pa.array([np.ascontiguousarray(c).tobytes()], pa.binary()) for c in columns]
    return pa.table([pairs["block"][:1], *packed], names=["block", "titles", "title", "user", "n"])


def _through_users(penalty: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For a block and its titles' ways: per title, the sum over its ratings of their users' penalized mean way."""

    def kernel(block: pa.Table, ways: pa.Table) -> pa.Table:
        kinds = {"titles": np.int64, "title": np.int32, "user": np.int32, "n": np.int64}
        titles, title, user, n = (np.frombuffer(block[c][0].as_buffer(), kind) for c, kind in kinds.items())
        way = np.zeros(len(titles))
        way[np.searchsorted(titles, ways["anime_id"].to_numpy())] = ways["way"].to_numpy()
        value = np.bincount(user, n * way[title]) / (np.bincount(user, n) + penalty)
        return pa.table({"anime_id": titles, "through": np.bincount(title, n * value[user])})

    return kernel


def adjusted_scores(ratings: DataFrame, work_root: str, penalty: float = 10.0) -> DataFrame:
    """``(anime_id, ratings, score)`` for every title with a scored rating.

    Repeated rows and re-ratings all count; scores are not clamped. Each step's state,
    one row per title, is written under ``work_root`` in place of the one before the last.
    """
    spark, used = ratings.sparkSession, scored_ratings(ratings)
    pairs = used.groupBy("user_id", "anime_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    write_table(pairs, work_root, "rating_pairs")
    pairs = read_table(spark, work_root, "rating_pairs")
    mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    blocks = default_blocks(pairs)
    pairs = pairs.withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int"))

    above = F.col("total") - F.col("n") * mean
    users = pairs.groupBy(F.col("user_id").alias("_user")).agg((F.sum(above) / (F.sum("n") + penalty)).alias("value"))
    joined = pairs.join(users, F.col("user_id").eqNullSafe(F.col("_user")))
    titles = joined.groupBy("anime_id").agg(
        F.sum("n").alias("ratings"),
        F.collect_set("block").alias("blocks"),
        F.sum(above - F.col("n") * F.col("value")).alias("left"),
    )
    weight = F.col("ratings") + penalty
    state = titles.where("anime_id IS NOT NULL").select("*", F.lit(0.0).alias("effect"), (F.col("left") / weight).alias("way"))
    write_table(state, work_root, "title_effects_start")
    state = read_table(spark, work_root, "title_effects_start")
    size = first = _sum(state, F.col("left") ** 2 / weight)
    packed = pairs.where("anime_id IS NOT NULL").groupBy("block").applyInArrow(_pack, _BLOCK)
    packed = packed.repartition(blocks, "block").persist()
    try:
        for step in range(_MOST_STEPS):
            if size <= _ACCURACY**2 * first:
                break
            ways = state.select(F.explode("blocks").alias("block"), "anime_id", "way")
            sums = packed.groupBy("block").cogroup(ways.groupBy("block"))
            through = sums.applyInArrow(_through_users(penalty), "anime_id bigint, through double")
            through = through.groupBy("anime_id").agg(F.sum("through").alias("through"))
            image = (weight * F.col("way") - F.col("through")).alias("image")
            name = f"title_effects_{step % 2}"
            write_table(state.join(through, "anime_id").select(*state.columns, image), work_root, name)
            state = read_table(spark, work_root, name)
            length = size / _sum(state, F.col("way") * F.col("image"))
            state = state.withColumns(
                {"effect": F.col("effect") + length * F.col("way"), "left": F.col("left") - length * F.col("image")}
            ).drop("image")
            before, size = size, _sum(state, F.col("left") ** 2 / weight)
            state = state.withColumn("way", F.col("left") / weight + (size / before) * F.col("way"))
        else:
            raise ArithmeticError(f"title effects did not settle in {_MOST_STEPS} steps")
    finally:
        packed.unpersist()
    return state.select("anime_id", "ratings", (F.lit(mean) + F.col("effect")).alias("score"))

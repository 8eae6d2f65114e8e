"""Exact top-k search by inner product with vector approximations.

Every vector component is placed in a cell of ``CELL`` neighbouring integers.
The cells alone bound a vector's score from above and below. A search reads the
exact vectors in the order of their upper bounds and stops once no bound is
left that reaches the kth best score, so most vectors are never read exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = 8
_STEP = 64


def scaled(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(scale)).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def best_in_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the query, number of the vector and score of each query's ``k`` best vectors in a block."""
    low = np.floor_divide(vectors, CELL) * CELL
    floor = queries.astype(np.float64) @ low.T.astype(np.float64)
    above = np.maximum(queries, 0).sum(1) * (CELL - 1)
    found = []
    for q in range(len(queries)):
        bound = floor[q] + above[q]
        bound[ids == query_ids[q]] = -np.inf
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > -np.inf]
        best, scores, at = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while at < len(order) and (len(best) < k or bound[order[at]] >= scores[-1]):
            read = order[at : at + max(_STEP, at)]
            best = np.concatenate([best, read])
            scores = np.concatenate([scores, vectors[read] @ queries[q]])
            top = np.lexsort((ids[best], -scores))[:k]
            best, scores, at = best[top], scores[top], at + len(read)
        found.append((np.full(len(best), q), best, scores))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, block_rows: int = 8192, query_rows: int = 4096
) -> DataFrame:
    """Each query's ``k`` highest inner products among all other rows, ties to the smaller ``vec_id``.

    ``vectors`` holds ``vec_id`` and ``embedding``, a list of integers; null
    and empty lists and null ids take no part, and vectors of different lengths are not compared.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Queries and
    rows meet block by block, so a task holds one block of each. Scores must fit
    64 bits, and components 53. Rows with equal ``vec_id`` count as one vector.
    """
    rows = vectors.where((F.size("embedding") > 0) & F.col("vec_id").isNotNull()).select(
        "vec_id", "embedding", F.size("embedding").alias("length")
    )
    rows = rows.dropDuplicates(["vec_id"])
    sizes = rows.agg(F.count("*").alias("n"), F.count_if(is_query).alias("queries")).first()
    row_blocks, query_blocks = math.ceil(sizes["n"] / block_rows) or 1, math.ceil(sizes["queries"] / query_rows) or 1

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    asked = rows.where(is_query).select("*", block(query_blocks).alias("qb")).select("*", every(row_blocks).alias("rb"))
    stored = rows.select("*", block(row_blocks).alias("rb")).select("*", every(query_blocks).alias("qb"))

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not len(queries) or not len(block):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        wide = queries["length"][0].as_py()
        query_ids, ids = queries["vec_id"].to_numpy(), block["vec_id"].to_numpy()
        matrices = [t["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, wide) for t in (queries, block)]
        q, v, score = best_in_block(matrices[0], query_ids, matrices[1], ids, k)
        return pa.table({"query_id": query_ids[q], "vec_id": ids[v], "score": score})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    keys = ["qb", "rb", "length"]
    return (
        asked.groupBy(*keys)
        .cogroup(stored.groupBy(*keys))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

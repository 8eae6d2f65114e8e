"""Similarity jobs over the embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recspark.operators.similarity import approx_similar_pairs, similar_items
from recspark.sources.tables import read_input

_USABLE = """usable AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND list_count(embedding) = len(embedding)
    AND NOT list_bool_or(list_transform(embedding, lambda x: isnan(x)))
    AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
), pairs AS (
  SELECT a.vec_id, b.vec_id AS item_id,
         list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))) AS score
  FROM usable a JOIN usable b ON a.vec_id <> b.vec_id AND len(a.v) = len(b.v)
)"""

SIMILAR_VECTORS_SQL = f"""WITH {_USABLE}
SELECT vec_id, list({{'item_id': item_id, 'score': score}} ORDER BY score DESC, item_id) AS recs
FROM pairs WHERE score > 0.6 GROUP BY vec_id"""

SIMILAR_VECTORS_TOP_K_SQL = f"""WITH {_USABLE}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, item_id) AS rk
  FROM pairs WHERE score > 0.6
)
SELECT vec_id, list({{'item_id': item_id, 'score': score}} ORDER BY rk) AS recs
FROM ranked WHERE rk <= 10 GROUP BY vec_id"""


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per vector, every other vector with cosine above 0.6, best first."""
    return similar_items(read_input(spark, root, "embeddings"), "vec_id", "embedding", threshold=0.6)


def similar_vectors_top_k(spark: SparkSession, root: str) -> DataFrame:
    """Per vector, its ten most similar other vectors above cosine 0.6."""
    return similar_items(read_input(spark, root, "embeddings"), "vec_id", "embedding", threshold=0.6, k=10)


def approx_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vector pairs above cosine 0.6 found through banded random-hyperplane buckets."""
    return approx_similar_pairs(read_input(spark, root, "embeddings"), "vec_id", "embedding", threshold=0.6)

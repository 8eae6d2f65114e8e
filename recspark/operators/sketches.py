"""Approximate per-title statistics with bounded error.

* distinct raters: Apache DataSketches HLL (``hll_sketch_agg``), whose
  sketches merge map-side, so a heavily rated title costs one small sketch
  per task; titles with few raters stay in the sketch's compact exact modes;
* median rating: Greenwald-Khanna quantile summaries (``percentile_approx``),
  whose rank error is at most ``1 / accuracy`` of the group size;
* heavily rated titles: per-title counts are combined map-side (the number of
  partial rows is bounded by titles per task, not ratings), then compared
  with the total through a scalar subquery over the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the distinct-count sketch's buckets: relative standard error about
# 1.04 / sqrt(2 ** 14) = 0.8%, so a 5% bound is more than six errors away.
DISTINCT_LG_K = 14
# Quantile accuracy: the rank error is at most n / accuracy, here 0.1% of a
# title's rows, ten times inside a 1% bound; larger values cost memory per title.
MEDIAN_ACCURACY = 1_000
# Smallest share of all rating rows that makes a title "heavily rated".
HEAVY_SHARE = 0.001


def approx_distinct_raters(ratings: DataFrame, lg_k: int = DISTINCT_LG_K, item: str = "anime_id") -> DataFrame:
    """``(item, raters)``: estimated distinct users per item."""
    sketch = F.hll_sketch_agg("user_id", lg_k)
    return ratings.groupBy(item).agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("raters"))


def approx_median_rating(ratings: DataFrame, accuracy: int = MEDIAN_ACCURACY, item: str = "anime_id") -> DataFrame:
    """``(item, median)``: a rating whose rank is within ``n / accuracy`` of the middle."""
    return ratings.groupBy(item).agg(F.percentile_approx("rating", 0.5, accuracy).cast("double").alias("median"))


def heavily_rated(ratings: DataFrame, min_share: float = HEAVY_SHARE, item: str = "anime_id") -> DataFrame:
    """``(item, count)`` for items holding at least ``min_share`` of all rating rows."""
    counts = ratings.groupBy(item).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("count") >= total * F.lit(min_share)).select(item, "count")

"""Approximate rating statistics with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recspark.operators import sketches as sk
from recspark.sources.tables import read_input


def approx_distinct_raters_per_anime(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct raters per title (HLL sketch)."""
    return sk.approx_distinct_raters(read_input(spark, root, "user_ratings"))


def approx_median_rating_per_anime(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median rating per title, within 1/1000 of its rows in rank."""
    return sk.approx_median_rating(read_input(spark, root, "user_ratings"))


def approx_top_rated_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles holding at least 0.1% of all rating rows, with their counts."""
    return sk.heavily_rated(read_input(spark, root, "user_ratings"))

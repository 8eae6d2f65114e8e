"""Rating statistics: counts, monthly counts, means and id sets.

Every aggregate is a plain ``groupBy`` so Spark combines partial results on
the map side before the shuffle; a title that holds a large share of all
ratings therefore costs one partial row per input partition, not a hot task.
The ``-1`` sentinel ("watched, not scored") counts everywhere unless a caller
drops it with ``drop_sentinel_ratings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions.time import year_month
from recspark.operators.ranking import collect_ranked

SENTINEL = -1.0


def drop_sentinel_ratings(ratings: DataFrame, sentinel: float = SENTINEL, rating: str = "rating") -> DataFrame:
    """Rows whose rating is not exactly the sentinel."""
    return ratings.where(F.col(rating) != F.lit(sentinel))


def rating_triples(ratings: DataFrame) -> DataFrame:
    """``(user_id, anime_id, rating)``; time dropped, duplicates kept."""
    return ratings.select("user_id", "anime_id", "rating")


def with_year_month(ratings: DataFrame, tz: str = "UTC", ts: str = "timestmp") -> DataFrame:
    """Adds the integer ``yearmonth`` of each rating on the clock of ``tz``."""
    return ratings.withColumn("yearmonth", year_month(ts, tz))


def rating_counts(ratings: DataFrame, item: str = "anime_id") -> DataFrame:
    """All-time rating rows per item: ``(item, count)``."""
    return ratings.groupBy(item).agg(F.count(F.lit(1)).alias("count"))


def monthly_rating_counts(ratings: DataFrame, tz: str = "UTC", item: str = "anime_id") -> DataFrame:
    """Rating rows per month and item: ``(yearmonth, item, count)``, every month kept."""
    return (
        ratings.select(year_month("timestmp", tz).alias("yearmonth"), F.col(item))
        .groupBy("yearmonth", item)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def average_ratings(ratings: DataFrame, item: str = "anime_id") -> DataFrame:
    """Arithmetic mean rating per item: ``(item, avg)``, no minimum count."""
    return ratings.groupBy(item).agg(F.avg("rating").alias("avg"))


def distinct_users(ratings: DataFrame) -> DataFrame:
    """The user ids that occur in the ratings."""
    return ratings.select("user_id").distinct()


def distinct_items(ratings: DataFrame, item: str = "anime_id") -> DataFrame:
    """The item ids that occur in the ratings."""
    return ratings.select(item).distinct()


def monthly_top_items(ratings: DataFrame, k: int = 10, tz: str = "UTC", item: str = "anime_id") -> DataFrame:
    """Per month, the ``k`` most-rated items: ``(yearmonth, recs)``, count descending, ties by item."""
    counts = monthly_rating_counts(ratings, tz, item)
    return collect_ranked(counts, "yearmonth", item, "count", k, out_score="count")


def user_activity(ratings: DataFrame, sentinel: float = SENTINEL) -> DataFrame:
    """Per user: rating rows, distinct items, mean of scored ratings, first and last time.

    The distinct count is planned by Spark as two aggregations (by user and
    item, then by user), so a very active user is reduced map-side first.
    """
    scored = F.when(F.col("rating") != F.lit(sentinel), F.col("rating"))
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.countDistinct("anime_id").alias("titles"),
        F.avg(scored).alias("scored_mean"),
        F.min("timestmp").alias("first_ts"),
        F.max("timestmp").alias("last_ts"),
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating of each item; of equally late ones the highest.

    Re-sent and superseded rows go, in whatever order they arrived.
    """
    latest = F.max(F.struct("timestmp", "rating")).alias("latest")
    return ratings.groupBy("user_id", "anime_id").agg(latest).select("user_id", "anime_id", "latest.rating", "latest.timestmp")


def rating_histogram(ratings: DataFrame, item: str = "anime_id") -> DataFrame:
    """Rating rows per ``(item, rating)`` value, the -1 sentinel included."""
    return ratings.groupBy(item, "rating").agg(F.count(F.lit(1)).alias("count"))

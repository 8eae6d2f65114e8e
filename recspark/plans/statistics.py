"""Rating statistics jobs and the statistics job that publishes them.

The statistics job checks its inputs, then writes four tables, each replacing
its earlier copy: all-time counts, UTC monthly counts, mean ratings and the
top titles per genre. Counts and means come from one aggregate over the
ratings, kept for both tables, so the large table is scanned twice (once for
months), not four times.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recspark import schemas
from recspark.operators import statistics as st
from recspark.operators.genres import genre_top_items as rank_genres
from recspark.operators.rater_effects import adjusted_scores
from recspark.plans.sql import year_month_utc, year_month_zone
from recspark.plans.workspace import output_root
from recspark.functions.sql import register_functions
from recspark.sources.tables import check_columns, read_input, read_table, register_views, write_table

RATING_COUNTS_SQL = "SELECT anime_id, count(*) AS count FROM user_ratings GROUP BY anime_id"

MONTHLY_RATING_COUNTS_SQL = f"""SELECT {year_month_utc('timestmp')} AS yearmonth, anime_id, count(*) AS count
FROM user_ratings GROUP BY ALL"""

MONTHLY_RATING_COUNTS_SHANGHAI_SQL = f"""SELECT {year_month_zone('timestmp', 'Asia/Shanghai')} AS yearmonth,
       anime_id, count(*) AS count
FROM user_ratings GROUP BY ALL"""

AVERAGE_RATINGS_SQL = "SELECT anime_id, avg(rating) AS avg FROM user_ratings GROUP BY anime_id"

AVERAGE_RATINGS_WITHOUT_SENTINEL_SQL = """SELECT anime_id, avg(rating) AS avg FROM user_ratings
WHERE rating <> -1 GROUP BY anime_id"""

RATINGS_WITH_YEAR_MONTH_SQL = f"""SELECT user_id, anime_id, rating, timestmp,
       {year_month_utc('timestmp')} AS yearmonth FROM user_ratings"""

RATINGS_WITHOUT_SENTINEL_SQL = """SELECT user_id, anime_id, rating, timestmp FROM user_ratings
WHERE rating <> -1"""

DISTINCT_USERS_SQL = "SELECT DISTINCT user_id FROM user_ratings"

DISTINCT_RATED_ANIME_SQL = "SELECT DISTINCT anime_id FROM user_ratings"

MONTHLY_TOP_ITEMS_SQL = f"""WITH m AS (
  SELECT {year_month_utc('timestmp')} AS yearmonth, anime_id, count(*) AS count FROM user_ratings GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY yearmonth ORDER BY count DESC, anime_id) AS rk FROM m
)
SELECT yearmonth, list({{'anime_id': anime_id, 'count': count}} ORDER BY rk) AS recs
FROM r WHERE rk <= 10 GROUP BY yearmonth"""

USER_ACTIVITY_SQL = """SELECT user_id, count(*) AS rating_rows, count(DISTINCT anime_id) AS titles,
       avg(CASE WHEN rating <> -1 THEN rating END) AS scored_mean,
       min(timestmp) AS first_ts, max(timestmp) AS last_ts
FROM user_ratings GROUP BY user_id"""

RATING_HISTOGRAM_SQL = "SELECT anime_id, rating, count(*) AS count FROM user_ratings GROUP BY anime_id, rating"

CURRENT_RATINGS_SQL = """SELECT user_id, anime_id, rating, timestmp FROM user_ratings
QUALIFY row_number() OVER (
  PARTITION BY user_id, anime_id ORDER BY timestmp DESC NULLS LAST, rating DESC NULLS LAST) = 1"""

# The monthly counts as Spark SQL over a named view, with the registered
# year_month function; DuckDB's reference is the plain monthly statement.
MONTHLY_COUNTS_SPARK_SQL = """SELECT year_month(timestmp, 'UTC') AS yearmonth, anime_id, count(*) AS count
FROM user_ratings GROUP BY 1, 2"""

STATISTICS_TABLES = ("rating_counts", "monthly_rating_counts", "average_ratings", "genre_top_items")


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "user_ratings").select("user_id", "anime_id", "rating", "timestmp")


def _publish(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    out = output_root(spark, root)
    write_table(df, out, name)
    return read_table(spark, out, name)


def rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return all-time rating rows per title."""
    return _publish(spark, root, "rating_counts", st.rating_counts(_ratings(spark, root)))


def monthly_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return rating rows per title per UTC month."""
    return _publish(spark, root, "monthly_rating_counts", st.monthly_rating_counts(_ratings(spark, root), "UTC"))


def monthly_rating_counts_shanghai(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows per title per month on the Asia/Shanghai clock."""
    return st.monthly_rating_counts(_ratings(spark, root), "Asia/Shanghai")


def average_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return the mean rating per title, -1 counted."""
    return _publish(spark, root, "average_ratings", st.average_ratings(_ratings(spark, root)))


def average_ratings_without_sentinel(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per title over scored ratings only."""
    return st.average_ratings(st.drop_sentinel_ratings(_ratings(spark, root)))


def ratings_with_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Every rating with its UTC month as yyyyMM."""
    return st.with_year_month(_ratings(spark, root), "UTC")


def ratings_without_sentinel(spark: SparkSession, root: str) -> DataFrame:
    """Every rating row except the -1 sentinel."""
    return st.drop_sentinel_ratings(_ratings(spark, root))


def distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """The users that occur in the ratings."""
    return st.distinct_users(_ratings(spark, root))


def distinct_rated_anime(spark: SparkSession, root: str) -> DataFrame:
    """The titles that occur in the ratings."""
    return st.distinct_items(_ratings(spark, root))


def monthly_rating_counts_sql(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts written in Spark SQL over a named view with the registered month function."""
    register_functions(spark)
    register_views(spark, user_ratings=_ratings(spark, root))
    return spark.sql(MONTHLY_COUNTS_SPARK_SQL)


def monthly_top_items(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month, the ten most-rated titles: the recent-popularity ranking."""
    return st.monthly_top_items(_ratings(spark, root), k=10)


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user: rating rows, distinct titles, mean scored rating, first and last rating time."""
    return st.user_activity(_ratings(spark, root))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows per title and rating value: the distribution behind each mean."""
    return st.rating_histogram(_ratings(spark, root))


def current_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The latest rating of each title by each user, without re-sent and superseded rows."""
    return st.current_ratings(_ratings(spark, root))


def run_statistics(
    catalog: DataFrame,
    tags: DataFrame,
    ratings: DataFrame,
    genres: DataFrame,
    out_root: str,
    k: int = 10,
    tz: str = "UTC",
) -> dict[str, str]:
    """Write the four statistics tables under ``out_root``; returns their paths.

    Inputs are checked for their required columns first, so a bad input
    fails the job before any table is replaced.
    """
    check_columns(catalog, T.StructType([schemas.ANIME["anime_id"]]), "catalog")
    check_columns(tags, schemas.ANIME_TAGS, "tags")
    check_columns(ratings, T.StructType([schemas.USER_RATINGS[c] for c in ("anime_id", "rating", "timestmp")]), "ratings")
    check_columns(genres, schemas.GENRE_NAMES, "genres")
    per_title = (
        ratings.groupBy("anime_id")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("rating").alias("avg"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        paths = {
            "rating_counts": write_table(per_title.select("anime_id", "count"), out_root, "rating_counts"),
            "monthly_rating_counts": write_table(st.monthly_rating_counts(ratings, tz), out_root, "monthly_rating_counts"),
            "average_ratings": write_table(per_title.select("anime_id", "avg"), out_root, "average_ratings"),
        }
        tops = rank_genres(catalog, tags, ratings, genres, k=k, averages=per_title.select("anime_id", "avg"))
        paths["genre_top_items"] = write_table(tops, out_root, "genre_top_items")
    finally:
        per_title.unpersist()
    return paths


def statistics_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the statistics job over a data folder and return the published genre lists."""
    out = output_root(spark, root)
    run_statistics(
        read_input(spark, root, "anime"),
        read_input(spark, root, "anime_tags"),
        _ratings(spark, root),
        read_input(spark, root, "genre_names"),
        out,
    )
    return read_table(spark, out, "genre_top_items")


def adjusted_title_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish title scores that allow for harsh and generous raters, replacing the earlier ones."""
    out = output_root(spark, root, "adjusted-scores")
    write_table(adjusted_scores(read_input(spark, root, "user_ratings"), f"{out}/work"), out, "adjusted_title_scores")
    return read_table(spark, out, "adjusted_title_scores")

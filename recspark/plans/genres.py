"""Genre jobs: matches, per-genre top lists and monthly counts per genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recspark.operators import genres as g
from recspark.plans.sql import PACKED_TITLES, genre_lists, trimmed, year_month_utc
from recspark.sources.tables import read_input

GENRE_MATCHES_SQL = f"""WITH {PACKED_TITLES}
SELECT g.genre, p.anime_id FROM packed p JOIN genre_names g ON contains(lower(p.genre), lower(g.genre))"""

GENRE_MATCHES_EXACT_SQL = f"""SELECT DISTINCT g.genre, t.anime_id
FROM anime_tags t JOIN genre_names g ON lower({trimmed('t.tag')}) = lower(g.genre)
WHERE t.anime_id IN (SELECT anime_id FROM anime)"""

_SCORES = """scores AS (
  SELECT t.anime_id, coalesce(m.avg, 0.0) AS score
  FROM (SELECT DISTINCT anime_id FROM anime) t
  LEFT JOIN (SELECT anime_id, avg(rating) AS avg FROM user_ratings {where} GROUP BY anime_id) m USING (anime_id)
)"""

GENRE_TOP_ITEMS_SQL = f"""WITH {PACKED_TITLES}, {_SCORES.format(where='')},
{genre_lists('scores')}"""

GENRE_TOP_ITEMS_WITHOUT_SENTINEL_SQL = f"""WITH {PACKED_TITLES}, {_SCORES.format(where='WHERE rating <> -1')},
{genre_lists('scores')}"""

GENRE_TOP_ITEMS_EXACT_SQL = f"""WITH packed AS (
  SELECT DISTINCT anime_id, lower({trimmed('tag')}) AS genre FROM anime_tags
  WHERE anime_id IN (SELECT anime_id FROM anime)
), {_SCORES.format(where='')},
{genre_lists('scores', match="p.genre = lower(g.genre)")}"""

MONTHLY_COUNTS_PER_GENRE_SQL = f"""WITH {PACKED_TITLES},
monthly AS (SELECT anime_id, {year_month_utc('timestmp')} AS yearmonth, count(*) AS n
            FROM user_ratings GROUP BY ALL)
SELECT g.genre, m.yearmonth, sum(m.n)::BIGINT AS count
FROM packed p JOIN genre_names g ON contains(lower(p.genre), lower(g.genre))
JOIN monthly m USING (anime_id)
GROUP BY g.genre, m.yearmonth"""


GENRE_POPULARITY_SQL = f"""WITH {PACKED_TITLES},
counts AS (SELECT anime_id, count(*) AS n FROM user_ratings GROUP BY anime_id)
SELECT g.genre, sum(c.n)::BIGINT AS count
FROM packed p JOIN genre_names g ON contains(lower(p.genre), lower(g.genre))
JOIN counts c USING (anime_id)
GROUP BY g.genre"""


def _inputs(spark: SparkSession, root: str):
    return (
        read_input(spark, root, "anime"),
        read_input(spark, root, "anime_tags"),
        read_input(spark, root, "user_ratings"),
        read_input(spark, root, "genre_names"),
    )


def genre_matches(spark: SparkSession, root: str) -> DataFrame:
    """(genre, title) pairs where the title's tag string contains the genre, ignoring case."""
    anime, tags, _, genres = _inputs(spark, root)
    return g.genre_matches(anime, tags, genres, g.SUBSTRING)


def genre_matches_exact(spark: SparkSession, root: str) -> DataFrame:
    """(genre, title) pairs where one of the title's tags equals the genre, ignoring case."""
    anime, tags, _, genres = _inputs(spark, root)
    return g.genre_matches(anime, tags, genres, g.EXACT)


def genre_top_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-rated titles per genre, substring genre matching, -1 counted."""
    anime, tags, ratings, genres = _inputs(spark, root)
    return g.genre_top_items(anime, tags, ratings, genres, k=10)


def genre_top_items_exact(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-rated titles per genre when a tag must equal the genre."""
    anime, tags, ratings, genres = _inputs(spark, root)
    return g.genre_top_items(anime, tags, ratings, genres, k=10, match=g.EXACT)


def genre_top_items_without_sentinel(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-rated titles per genre with -1 ratings left out of the means."""
    anime, tags, ratings, genres = _inputs(spark, root)
    return g.genre_top_items(anime, tags, ratings, genres, k=10, drop_sentinel=True)


def monthly_counts_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows per genre and UTC month over the titles matching each genre."""
    anime, tags, ratings, genres = _inputs(spark, root)
    return g.monthly_counts_per_genre(anime, tags, ratings, genres)


def genre_popularity(spark: SparkSession, root: str) -> DataFrame:
    """All-time rating rows per genre over the titles matching each genre."""
    anime, tags, ratings, genres = _inputs(spark, root)
    return g.genre_rating_counts(anime, tags, ratings, genres)

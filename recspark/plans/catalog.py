"""Catalog jobs: tag roll-up, enrichment, data-quality reports, upsert, search export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recspark.operators import catalog as cat
from recspark.operators import quality
from recspark.operators.merge import merge_catalog
from recspark.operators.statistics import average_ratings
from recspark.plans.sql import ROLLED_TAGS, classified_lines, ANIME_LINE_KINDS
from recspark.plans.workspace import output_root
from recspark.sources import lines as parse
from recspark.sources.search import export_search_documents, read_search_documents, search_documents
from recspark.sources.tables import read_input, read_table, write_table

TAG_ROLLUP_SQL = f"WITH {ROLLED_TAGS} SELECT anime_id, genre FROM rolled"

ENRICHED_CATALOG_SQL = f"""WITH {ROLLED_TAGS}
SELECT a.anime_id, a.name, a.anime_type, a.episodes, a.rating, a.members, r.genre
FROM anime a LEFT JOIN rolled r USING (anime_id)"""

CATALOG_WITH_AVERAGE_SQL = f"""WITH {ROLLED_TAGS},
means AS (SELECT anime_id, avg(rating) AS avg FROM user_ratings GROUP BY anime_id)
SELECT a.anime_id, a.name, a.anime_type, a.episodes, a.rating, a.members,
       coalesce(r.genre, 'null') AS genre, m.avg
FROM anime a LEFT JOIN rolled r USING (anime_id) LEFT JOIN means m USING (anime_id)"""

ORPHAN_TAGS_SQL = """SELECT anime_id, count(*) AS tag_rows FROM anime_tags
WHERE anime_id NOT IN (SELECT anime_id FROM anime) GROUP BY anime_id"""

ORPHAN_RATINGS_SQL = """SELECT anime_id, count(*) AS rating_rows FROM user_ratings
WHERE anime_id NOT IN (SELECT anime_id FROM anime) GROUP BY anime_id"""

UNRATED_TITLES_SQL = """SELECT DISTINCT anime_id FROM anime
WHERE anime_id NOT IN (SELECT anime_id FROM user_ratings)"""

REPEATED_CATALOG_IDS_SQL = """SELECT anime_id, sum(n)::BIGINT AS listings, count(*) AS versions
FROM (SELECT anime_id, name, anime_type, episodes, rating, members, count(*) AS n
      FROM anime GROUP BY ALL)
GROUP BY anime_id HAVING sum(n) >= 2"""

REPEATED_RATING_ROWS_SQL = """SELECT user_id, anime_id, rating, timestmp, count(*) AS copies
FROM user_ratings GROUP BY ALL HAVING count(*) >= 2"""

CATALOG_DELIVERY_MERGE_SQL = f"""WITH parsed AS (
  SELECT * FROM ({classified_lines('anime_lines', ANIME_LINE_KINDS)}) WHERE reason IS NULL
), latest AS (
  SELECT anime_id, arg_max({{'name': name, 'anime_type': anime_type, 'episodes': episodes,
                             'rating': rating, 'members': members}}, (file, line_no)) AS r
  FROM parsed GROUP BY anime_id
)
SELECT anime_id, name, anime_type, episodes, rating, members FROM anime
WHERE anime_id NOT IN (SELECT anime_id FROM latest)
UNION ALL
SELECT anime_id, r.name, r.anime_type, r.episodes, r.rating, r.members FROM latest"""


def tag_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Each tagged title's distinct trimmed tags packed into one sorted, pipe-joined string."""
    return cat.roll_up_tags(read_input(spark, root, "anime_tags"))


def enriched_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows with their packed tag string, NULL for untagged titles."""
    return cat.enrich_catalog(read_input(spark, root, "anime"), read_input(spark, root, "anime_tags"))


def catalog_with_average(spark: SparkSession, root: str) -> DataFrame:
    """Enriched catalog rows (missing genre as ``null``) with each title's mean rating."""
    anime = read_input(spark, root, "anime")
    enriched = cat.fill_missing_genre(cat.enrich_catalog(anime, read_input(spark, root, "anime_tags")))
    return cat.attach_average(enriched, average_ratings(read_input(spark, root, "user_ratings")))


def orphan_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tagged title ids that the catalog lacks, with their tag row counts."""
    return quality.orphan_tags(read_input(spark, root, "anime"), read_input(spark, root, "anime_tags"))


def orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rated title ids that the catalog lacks, with their rating row counts."""
    return quality.orphan_ratings(read_input(spark, root, "anime"), read_input(spark, root, "user_ratings"))


def unrated_titles(spark: SparkSession, root: str) -> DataFrame:
    """Catalog titles with no rating, which recommendations can never include."""
    return quality.unrated_titles(read_input(spark, root, "anime"), read_input(spark, root, "user_ratings"))


def repeated_catalog_ids(spark: SparkSession, root: str) -> DataFrame:
    """Catalog ids listed more than once: listings and distinct versions."""
    return quality.repeated_catalog_ids(read_input(spark, root, "anime").select(
        "anime_id", "name", "anime_type", "episodes", "rating", "members"))


def repeated_rating_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows occurring more than once, with their number of copies."""
    ratings = read_input(spark, root, "user_ratings").select("user_id", "anime_id", "rating", "timestmp")
    return quality.repeated_rows(ratings, "copies")


def catalog_delivery_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the delivered catalog export into the catalog and publish the merged table.

    Bad delivery lines are quarantined beside it; merging the same delivery
    again yields the same table.
    """
    out = output_root(spark, root)
    lines = read_input(spark, root, "anime_lines")
    merged = merge_catalog(read_input(spark, root, "anime"), parse.parse_anime_lines(lines))
    write_table(parse.rejected_lines(lines, parse.ANIME_LINES), out, "catalog_merge_rejected")
    write_table(merged, out, "merged_catalog")
    return read_table(spark, out, "merged_catalog")


def search_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the search export (one JSON document per title id) and read it back."""
    path = f"{output_root(spark, root)}/search_documents"
    docs = search_documents(read_input(spark, root, "anime"), read_input(spark, root, "anime_tags"))
    export_search_documents(docs, path)
    return read_search_documents(spark, path)



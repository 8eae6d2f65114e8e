"""Erase users who ask for it from the ratings and all that is derived from them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from recspark import schemas
from recspark.operators import statistics as st
from recspark.plans.storage import build_lookup_copy, write_once
from recspark.plans.workspace import output_root
from recspark.sources.replacing import finish_replacing, has_table, replace_tables
from recspark.sources.tables import file_version, input_path, read_input, read_table, write_table

USER_ERASURE_SQL = """SELECT anime_id, count(*) AS count, avg(rating) AS avg
FROM user_ratings WHERE user_id IS NULL OR user_id NOT IN (1, 2, 3) GROUP BY anime_id"""

# Tables with rows of single users; all others are computed from the ratings.
USER_TABLES = ("ratings", "user_recommendations")


def publish_derived(spark: SparkSession, out_root: str) -> None:
    """Write the lookup copies and the statistics of the table ``ratings``."""
    ratings = read_table(spark, out_root, "ratings", schemas.USER_RATINGS)
    for key in ("user_id", "anime_id"):
        build_lookup_copy(ratings, out_root, key)
    write_table(st.rating_counts(ratings), out_root, "rating_counts")
    write_table(st.monthly_rating_counts(ratings), out_root, "monthly_rating_counts")
    write_table(st.average_ratings(ratings), out_root, "average_ratings")


def erase_users(spark: SparkSession, out_root: str, user_ids: Iterable[int]) -> None:
    """Remove the users' ratings and lists under ``out_root`` and correct what derives from them.

    Unknown and repeated ids change nothing. A run that failed at any point can be
    repeated: the copies and statistics are always made anew from the ratings left.
    """
    finish_replacing(spark, out_root)
    erased = spark.createDataFrame([(int(u),) for u in set(user_ids)], "user_id bigint")
    held = [name for name in USER_TABLES if has_table(spark, out_root, name)]
    kept = {name: read_table(spark, out_root, name).join(erased, "user_id", "left_anti") for name in held}
    replace_tables(spark, out_root, kept)
    publish_derived(spark, out_root)


def user_erasure_job(spark: SparkSession, root: str, user_ids: Iterable[int] = (1, 2, 3)) -> DataFrame:
    """Erase users from the published tables and return the corrected count and mean of every title.

    The tables are published from the input once for each state of its files, with
    the recommendation lists where the model job has made some.
    """
    out = f"{output_root(spark, root, 'user-tables')}/{file_version(spark, input_path(root, 'user_ratings'))}"

    def publish() -> None:
        ratings = read_input(spark, root, "user_ratings").select(*schemas.USER_RATINGS.fieldNames())
        offline = output_root(spark, root, "offline")
        if has_table(spark, offline, "user_recommendations"):
            write_table(read_table(spark, offline, "user_recommendations"), out, "user_recommendations")
        write_table(ratings, out, "ratings")

    write_once(spark, f"{out}/complete", publish)
    erase_users(spark, out, user_ids)
    return read_table(spark, out, "rating_counts").join(read_table(spark, out, "average_ratings"), "anime_id")

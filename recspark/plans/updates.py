"""Deliveries of new ratings, added to the ratings table and its statistics without a full reload.

A ratings table is followed from a first state: its own files, with counts, sums and
monthly counts beside them. Every delivery adds a folder of rows and a new version of
the statistics, merged from the last version and the delivery alone. A version counts
once its last table is written, so a failed run leaves the version before it in place,
and the names of the files it took in are part of it, so no file is taken in twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from recspark import schemas
from recspark.operators.statistics import monthly_rating_counts
from recspark.plans.deliveries import PARSE_RATING_LINES_SQL
from recspark.plans.workspace import output_root
from recspark.sources import lines as parse
from recspark.sources.tables import file_version, input_path, read_checked, read_input, read_table, table_path, write_table

RATING_DELIVERY_UPDATE_SQL = f"""SELECT anime_id, count(*) AS count, avg(rating) AS avg
FROM (SELECT anime_id, rating FROM user_ratings
      UNION ALL SELECT anime_id, rating FROM ({PARSE_RATING_LINES_SQL}))
GROUP BY anime_id"""

VERSIONS = "versions"
STATISTICS = ("rating_counts", "average_ratings", "monthly_rating_counts")


def _versions(spark: SparkSession, out_root: str) -> list[Row]:
    """The finished versions in order, one for the first state and one per delivery."""
    try:
        return read_table(spark, out_root, VERSIONS).orderBy("number").collect()
    except AnalysisException:  # nothing is followed here yet
        return []


def _folder(out_root: str, version: Row) -> str:
    return f"{out_root}/{version.run}"


def _totals(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("anime_id").agg(
        F.count("*").alias("count"), F.count("rating").alias("rated"), F.sum("rating").alias("total")
    )


def _merged(last: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in last.columns if c not in keys]
    return last.unionByName(new).groupBy(*keys).agg(*sums)


def _publish(
    spark: SparkSession, out_root: str, run: str, number: int, ratings_path: str, totals: DataFrame, months: DataFrame
) -> None:
    """Write the statistics of a version and, last of all, the version itself."""
    folder = f"{out_root}/{run}"
    write_table(totals, folder, "rating_totals")
    written = read_table(spark, folder, "rating_totals")
    write_table(written.select("anime_id", "count"), folder, "rating_counts")
    write_table(written.select("anime_id", (F.col("total") / F.col("rated")).alias("avg")), folder, "average_ratings")
    write_table(months, folder, "monthly_rating_counts")
    version = spark.range(1).select(
        F.lit(number).cast("bigint").alias("number"), F.lit(run).alias("run"), F.lit(ratings_path).alias("ratings_path")
    )
    version.write.mode("append").parquet(table_path(out_root, VERSIONS))


def follow_ratings(spark: SparkSession, ratings_path: str, out_root: str) -> None:
    """Start to follow the ratings table at ``ratings_path``, unless ``out_root`` already does.

    The table is read once for its statistics and not copied.
    """
    if _versions(spark, out_root):
        return
    ratings = read_checked(spark, ratings_path, schemas.USER_RATINGS, "ratings")
    run = uuid.uuid4().hex
    write_table(spark.createDataFrame([], "file string"), f"{out_root}/{run}", "applied_files")
    _publish(spark, out_root, run, 0, ratings_path, _totals(ratings), monthly_rating_counts(ratings))


def apply_delivery(spark: SparkSession, rating_lines: DataFrame, out_root: str) -> int:
    """Add the good lines of all files not taken in before; returns the number of the current version.

    ``rating_lines`` holds ``file``, ``line_no`` and ``line``. Rejected lines go to the
    version's ``rejected_lines`` with their reasons. Work grows with the delivery and
    the number of titles, not with the ratings held so far.
    """
    versions = _versions(spark, out_root)
    if not versions:
        raise ValueError(f"{out_root} follows no ratings table yet")
    last, run = versions[-1], uuid.uuid4().hex
    applied = spark.read.parquet(*(table_path(_folder(out_root, v), "applied_files") for v in versions))
    fresh = rating_lines.join(applied, rating_lines["file"].eqNullSafe(applied["file"]), "left_anti")
    folder = f"{out_root}/{run}"
    write_table(parse.classify_lines(fresh, parse.RATING_LINES), folder, "parsed_lines")
    parsed = read_table(spark, folder, "parsed_lines")
    if parsed.isEmpty():
        return last.number
    good = parsed.where(F.col("reason").isNull()).select(*schemas.USER_RATINGS.fieldNames())
    bad = parsed.where(F.col("reason").isNotNull())
    path = write_table(good, folder, "ratings")
    write_table(bad.select("file", "line_no", "line", "reason"), folder, "rejected_lines")
    write_table(parsed.select("file").distinct(), folder, "applied_files")
    added, before = read_table(spark, folder, "ratings"), _folder(out_root, last)
    totals = _merged(read_table(spark, before, "rating_totals"), _totals(added), ["anime_id"])
    months = read_table(spark, before, "monthly_rating_counts")
    months = _merged(months, monthly_rating_counts(added), ["yearmonth", "anime_id"])
    _publish(spark, out_root, run, last.number + 1, path, totals, months)
    return last.number + 1


def current_statistics(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """One of ``STATISTICS`` as of the last finished version."""
    return read_table(spark, _folder(out_root, _versions(spark, out_root)[-1]), name)


def current_ratings_table(spark: SparkSession, out_root: str) -> DataFrame:
    """All ratings of the last finished version: the first state's and those of every delivery."""
    paths = [v.ratings_path for v in _versions(spark, out_root)]
    return spark.read.schema(schemas.USER_RATINGS).parquet(*paths)


def rating_delivery_update_job(spark: SparkSession, root: str) -> DataFrame:
    """Add the delivered ratings to the ratings and return the updated count and mean of every title.

    Ratings whose files have changed are followed from a new first state.
    """
    ratings = input_path(root, "user_ratings")
    out = f"{output_root(spark, root, 'rating-updates')}/{file_version(spark, ratings)}"
    follow_ratings(spark, ratings, out)
    apply_delivery(spark, read_input(spark, root, "rating_lines"), out)
    means = current_statistics(spark, out, "average_ratings")
    return current_statistics(spark, out, "rating_counts").join(means, "anime_id")

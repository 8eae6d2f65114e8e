"""Small made-up tables with the odd cases the jobs must handle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recspark import schemas

# (user, title, rating, epoch seconds): -1 sentinels, a re-rating, a 1970 clock,
# a title missing from the catalog (99) and a month boundary at 1262289600.
RATINGS = [
    (1, 1, 10.0, 1260759144),
    (2, 1, 8.0, 1262289600),
    (3, 1, -1.0, 1262304000),
    (1, 2, -1.0, 1213123),
    (2, 3, 9.0, 1260759144),
    (2, 3, 7.0, 1262304000),
    (3, 5, 8.0, 1262304000),
    (1, 6, 10.0, 1262304000),
    (3, 7, 6.0, 1262304000),
    (1, 99, 5.0, 1262304000),
]

# Repeated tag, case variants, an item without tags (6) and a tag of an unknown title (98).
TAGS = [
    (1, "Action"),
    (1, "Shoujo Ai"),
    (1, "Action"),
    (2, "Action"),
    (3, "action"),
    (3, "Shoujo"),
    (4, "Action"),
    (5, "Action"),
    (7, "Space"),
    (98, "Drama"),
]

GENRES = ["Action", "Shoujo", "Shoujo Ai", "Spacel", "Drama"]


def catalog(spark: SparkSession) -> DataFrame:
    rows = [(i, f"Title {i}", "TV", "12", "7.50", "100") for i in range(1, 8)]
    return spark.createDataFrame(rows, schemas.ANIME)


def ratings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RATINGS, schemas.USER_RATINGS)


def tags(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TAGS, schemas.ANIME_TAGS)


def genres(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(g,) for g in GENRES], schemas.GENRE_NAMES)


def lines(spark: SparkSession, rows: list[str], file: str = "delivery.csv") -> DataFrame:
    return spark.createDataFrame([(file, i + 1, line) for i, line in enumerate(rows)], schemas.DELIVERY_LINES)

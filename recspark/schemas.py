"""Declared schemas of the input and output tables."""

from __future__ import annotations

from pyspark.sql import types as T

ANIME = T.StructType(
    [
        T.StructField("anime_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("anime_type", T.StringType()),
        T.StructField("episodes", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("members", T.StringType()),
    ]
)

USER_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("anime_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestmp", T.LongType()),
    ]
)

ANIME_TAGS = T.StructType(
    [T.StructField("anime_id", T.LongType()), T.StructField("tag", T.StringType())]
)

GENRE_NAMES = T.StructType([T.StructField("genre", T.StringType())])

DELIVERY_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

# Named input tables of a data folder and the columns each must carry.
INPUT_TABLES = {
    "anime": ANIME,
    "user_ratings": USER_RATINGS,
    "anime_tags": ANIME_TAGS,
    "genre_names": GENRE_NAMES,
    "anime_lines": DELIVERY_LINES,
    "rating_lines": DELIVERY_LINES,
    "tag_lines": DELIVERY_LINES,
    "embeddings": EMBEDDINGS,
}


def ranked_list(id_col: str) -> T.ArrayType:
    """``array<struct<id_col bigint, score double>>``, best first."""
    return T.ArrayType(
        T.StructType(
            [T.StructField(id_col, T.LongType()), T.StructField("score", T.DoubleType())]
        )
    )

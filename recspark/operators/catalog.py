"""Catalog enrichment: packed tag strings attached to catalog rows.

A title's tag string joins its distinct tags, each trimmed of characters up to
U+0020, with ``|`` in ascending code-point order. Distinctness is exact: case
and Unicode normalization forms are kept apart and an empty tag is a tag.
Spark compares strings by their UTF-8 bytes, which orders them by code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions.text import trim_control

TAG_SEPARATOR = "|"
# Text that stands for "no tag" when a genre string must not be NULL.
MISSING_GENRE = "null"


def trimmed_tags(tags: DataFrame, item: str = "anime_id", tag: str = "tag") -> DataFrame:
    """``(item, tag)`` with each tag trimmed of characters up to U+0020."""
    return tags.select(F.col(item), trim_control(tag).alias("tag"))


def roll_up_tags(tags: DataFrame, item: str = "anime_id", tag: str = "tag") -> DataFrame:
    """One row per tagged item: ``(item, genre)``, the packed distinct tags.

    ``collect_set`` is combined map-side, so a frequently tagged item sends
    one small set per partition through the shuffle.
    """
    return (
        trimmed_tags(tags, item, tag)
        .groupBy(item)
        .agg(F.concat_ws(TAG_SEPARATOR, F.array_sort(F.collect_set("tag"))).alias("genre"))
    )


def enrich_catalog(catalog: DataFrame, tags: DataFrame, item: str = "anime_id") -> DataFrame:
    """Catalog rows, repeats kept, plus ``genre`` (NULL for untagged items).

    A left equi-join on the item id: tags of items missing from the catalog
    vanish. The rolled-up side has one row per item, so the join never
    multiplies catalog rows.
    """
    return catalog.join(roll_up_tags(tags, item), item, "left")


def fill_missing_genre(catalog: DataFrame, value: str = MISSING_GENRE) -> DataFrame:
    """Replace a NULL ``genre`` with a literal text."""
    return catalog.withColumn("genre", F.coalesce(F.col("genre"), F.lit(value)))


def catalog_titles(catalog: DataFrame, item: str = "anime_id") -> DataFrame:
    """The distinct item ids of the catalog."""
    return catalog.select(item).distinct()


def title_genres(catalog: DataFrame, tags: DataFrame, item: str = "anime_id") -> DataFrame:
    """One row per distinct catalog title with its tag string, ``null`` when untagged."""
    return fill_missing_genre(catalog_titles(catalog, item).join(roll_up_tags(tags, item), item, "left"))


def attach_average(catalog: DataFrame, averages: DataFrame, item: str = "anime_id") -> DataFrame:
    """Left join of per-item means; unrated items get a NULL ``avg``."""
    return catalog.join(averages, item, "left")

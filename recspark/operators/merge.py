"""Upsert of a delivered catalog export into the current catalog.

Delivered rows replace every earlier listing of their ids; ids not delivered
keep their rows unchanged (repeats included). When an id is delivered more
than once, the line with the greatest ``(file, line_no)`` wins. The winner is
picked with ``max_by``, an aggregate Spark combines map-side, so a heavily
re-delivered id never gathers its lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_FIELDS = ("name", "anime_type", "episodes", "rating", "members")


def latest_delivered(parsed: DataFrame, item: str = "anime_id", fields=CATALOG_FIELDS) -> DataFrame:
    """One row per delivered id: the fields of its latest good line."""
    latest = parsed.groupBy(item).agg(
        F.max_by(F.struct(*fields), F.struct("file", "line_no")).alias("_row")
    )
    return latest.select(item, *[F.col("_row")[f].alias(f) for f in fields])


def merge_catalog(current: DataFrame, parsed: DataFrame, item: str = "anime_id", fields=CATALOG_FIELDS) -> DataFrame:
    """Current rows of ids not delivered, plus the latest delivered row per id."""
    delivered = latest_delivered(parsed, item, fields)
    kept = current.select(item, *fields).join(delivered.select(item), item, "left_anti")
    return kept.unionByName(delivered)

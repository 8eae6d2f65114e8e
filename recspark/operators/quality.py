"""Data-quality reports: keys the tables do not enforce.

Nothing in the inputs is keyed: catalog ids repeat, rating rows repeat, and
tags and ratings name titles the catalog lacks. These reports count what the
joins and statistics would otherwise drop or count twice. Counts are reduced
per id before any join, so the large rating table is shuffled as partial
counts, not as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.operators.catalog import catalog_titles


def _orphans(rows: DataFrame, catalog: DataFrame, out: str, item: str) -> DataFrame:
    counts = rows.groupBy(item).agg(F.count(F.lit(1)).alias(out))
    return counts.join(catalog_titles(catalog, item), item, "left_anti")


def orphan_tags(catalog: DataFrame, tags: DataFrame, item: str = "anime_id") -> DataFrame:
    """``(item, tag_rows)`` for tagged ids missing from the catalog."""
    return _orphans(tags, catalog, "tag_rows", item)


def orphan_ratings(catalog: DataFrame, ratings: DataFrame, item: str = "anime_id") -> DataFrame:
    """``(item, rating_rows)`` for rated ids missing from the catalog."""
    return _orphans(ratings, catalog, "rating_rows", item)


def repeated_catalog_ids(catalog: DataFrame, item: str = "anime_id") -> DataFrame:
    """``(item, listings, versions)`` for ids listed more than once.

    ``versions`` counts distinct rows over all columns, NULL equal to NULL
    (grouping treats NULLs as one value).
    """
    versions = catalog.groupBy(*catalog.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(item)
        .agg(F.sum("_n").cast("bigint").alias("listings"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("listings") >= 2)
    )


def repeated_rows(df: DataFrame, out: str = "copies") -> DataFrame:
    """Distinct rows occurring twice or more, with their number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) >= 2)


def unrated_titles(catalog: DataFrame, ratings: DataFrame, item: str = "anime_id") -> DataFrame:
    """Catalog ids without any rating row: the model learns no factors for them,
    so they can never be recommended."""
    return catalog_titles(catalog, item).join(ratings.select(item).distinct(), item, "left_anti")

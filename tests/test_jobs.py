"""The publishing jobs: tables written, reruns idempotent, laws between tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from recspark.plans import  statistics
from recspark.sources.tables import read_table
from tests import fixtures


def _snapshot(spark, root, names):
    return {n: sorted(map(str, read_table(spark, root, n).collect())) for n in names}


def test_statistics_job_tables_agree(spark, scratch):
    ratings = fixtures.ratings(spark)
    statistics.run_statistics(fixtures.catalog(spark), fixtures.tags(spark), ratings, fixtures.genres(spark), scratch)
    first = _snapshot(spark, scratch, statistics.STATISTICS_TABLES)
    statistics.run_statistics(fixtures.catalog(spark), fixtures.tags(spark), ratings, fixtures.genres(spark), scratch)
    assert _snapshot(spark, scratch, statistics.STATISTICS_TABLES) == first
    counts = read_table(spark, scratch, "rating_counts")
    monthly = read_table(spark, scratch, "monthly_rating_counts").groupBy("anime_id").agg(F.sum("count").alias("m"))
    assert counts.join(monthly, "anime_id").where("m <> count").count() == 0
    assert counts.agg(F.sum("count")).first()[0] == len(fixtures.RATINGS)


def test_statistics_job_rejects_bad_inputs(spark, scratch):
    import pytest

    from recspark.sources.tables import SchemaMismatchError

    with pytest.raises(SchemaMismatchError, match="rating"):
        statistics.run_statistics(
            fixtures.catalog(spark), fixtures.tags(spark), fixtures.ratings(spark).drop("rating"), fixtures.genres(spark), scratch
        )

"""Users erased from published tables, against statistics of the ratings left."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recspark.operators import statistics as st
from recspark.plans import erasure
from recspark.sources.tables import read_table, write_table
from tests import fixtures

STATISTICS = {
    "rating_counts": st.rating_counts,
    "average_ratings": st.average_ratings,
    "monthly_rating_counts": st.monthly_rating_counts,
}


@pytest.fixture()
def published(spark, scratch):
    write_table(fixtures.ratings(spark), scratch, "ratings")
    lists = spark.createDataFrame([(1, [1]), (2, [2]), (3, [3])], "user_id bigint, recs array<bigint>")
    write_table(lists, scratch, "user_recommendations")
    return scratch


def rows(df):
    return sorted(map(tuple, df.collect()))


def assert_erased(spark, root, users):
    left = [r for r in fixtures.RATINGS if r[0] not in users]
    for name in ("ratings", "ratings_by_user_id", "ratings_by_anime_id"):
        assert rows(read_table(spark, root, name)) == sorted(left)
    remaining = fixtures.ratings(spark).where(~F.col("user_id").isin(users))
    for name, statistic in STATISTICS.items():
        assert rows(read_table(spark, root, name)) == rows(statistic(remaining))
    assert [r[0] for r in rows(read_table(spark, root, "user_recommendations"))] == [u for u in (1, 2, 3) if u not in users]


def test_erasing_in_turn_equals_erasing_at_once(spark, published):
    erasure.erase_users(spark, published, [1, 1, 500])
    assert_erased(spark, published, [1])
    erasure.erase_users(spark, published, [1, 3])
    assert_erased(spark, published, [1, 3])

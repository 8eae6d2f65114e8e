"""Deliveries added to a followed ratings table, against statistics computed anew."""

from __future__ import annotations

import pytest

from recspark import schemas
from recspark.operators import statistics as st
from recspark.plans import updates
from tests import fixtures

# Made-up deliveries; the second has a bad line and repeats a line of the first.
FIRST = ["7,1,9,1262304000", "7,500,-1,1262304000"]
SECOND = ["7,1,9,1262304000", "8,3,4.5,1213123", "8,x,4,1262304000"]


@pytest.fixture()
def followed(spark, scratch):
    fixtures.ratings(spark).write.parquet(f"{scratch}/ratings")
    updates.follow_ratings(spark, f"{scratch}/ratings", f"{scratch}/out")
    return f"{scratch}/out"


def rows(df):
    return sorted(map(tuple, df.collect()))


def assert_computed_anew(spark, out):
    ratings = updates.current_ratings_table(spark, out)
    for name, statistic in zip(updates.STATISTICS, (st.rating_counts, st.average_ratings, st.monthly_rating_counts), strict=True):
        assert rows(updates.current_statistics(spark, out, name)) == rows(statistic(ratings))
    return rows(ratings)


def test_statistics_equal_a_full_recompute(spark, followed):
    assert assert_computed_anew(spark, followed) == sorted(fixtures.RATINGS)
    updates.apply_delivery(spark, fixtures.lines(spark, FIRST, "first.csv"), followed)
    assert updates.apply_delivery(spark, fixtures.lines(spark, SECOND, "second.csv"), followed) == 2
    new = [(7, 1, 9.0, 1262304000), (7, 500, -1.0, 1262304000), (7, 1, 9.0, 1262304000), (8, 3, 4.5, 1213123)]
    assert assert_computed_anew(spark, followed) == sorted([*fixtures.RATINGS, *new])
    assert [r.reason for r in updates.current_statistics(spark, followed, "rejected_lines").collect()] == ["bad_number"]


def test_a_file_is_taken_in_once(spark, followed):
    updates.apply_delivery(spark, fixtures.lines(spark, FIRST, "first.csv"), followed)
    held = assert_computed_anew(spark, followed)
    both = fixtures.lines(spark, FIRST, "first.csv").union(fixtures.lines(spark, SECOND[1:2], "second.csv"))
    assert updates.apply_delivery(spark, both.where("file = 'first.csv'"), followed) == 1
    assert updates.apply_delivery(spark, both, followed) == 2
    assert assert_computed_anew(spark, followed) == sorted([*held, (8, 3, 4.5, 1213123)])


def test_a_failed_run_leaves_the_tables_and_can_be_repeated(spark, followed, monkeypatch):
    before = assert_computed_anew(spark, followed)
    write = updates.write_table

    def fail_late(df, root, name):
        if name == "monthly_rating_counts":
            raise OSError("disk full")
        return write(df, root, name)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(updates, "write_table", fail_late)
        updates.apply_delivery(spark, fixtures.lines(spark, FIRST, "first.csv"), followed)
    assert assert_computed_anew(spark, followed) == before
    assert updates.apply_delivery(spark, fixtures.lines(spark, FIRST, "first.csv"), followed) == 1
    assert len(assert_computed_anew(spark, followed)) == len(before) + 2


def test_only_a_followed_table_takes_deliveries(spark, scratch):
    with pytest.raises(ValueError):
        updates.apply_delivery(spark, spark.createDataFrame([], schemas.DELIVERY_LINES), f"{scratch}/none")

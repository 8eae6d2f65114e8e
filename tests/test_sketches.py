"""Approximate statistics against exact values, within their stated bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from recspark.operators import sketches as sk
from recspark.sources.tables import read_input


def test_distinct_raters_within_bound(spark, data_dir):
    ratings = read_input(spark, f"{data_dir}/sf0.01", "user_ratings")
    exact = {r.anime_id: r.n for r in ratings.groupBy("anime_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    approx = {r.anime_id: r.raters for r in sk.approx_distinct_raters(ratings).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(0.05 * n, 2), key


def test_median_rank_within_bound(spark, data_dir):
    ratings = read_input(spark, f"{data_dir}/sf0.01", "user_ratings")
    values = {}
    for r in ratings.select("anime_id", "rating").collect():
        values.setdefault(r.anime_id, []).append(r.rating)
    approx = {r.anime_id: r.median for r in sk.approx_median_rating(ratings).collect()}
    assert set(approx) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        positions = [j for j, v in enumerate(vals, start=1) if v == approx[key]]
        assert positions, key
        assert min(abs(j - n / 2) for j in positions) <= 0.01 * n + 1, key


def test_heavily_rated_titles(spark, data_dir):
    ratings = read_input(spark, f"{data_dir}/sf0.01", "user_ratings")
    total = ratings.count()
    exact = {r.anime_id: r["count"] for r in ratings.groupBy("anime_id").count().collect()}
    got = {r.anime_id: r["count"] for r in sk.heavily_rated(ratings).collect()}
    for key, n in exact.items():
        share = n / total
        if share >= 0.001:
            assert key in got
        if share < 0.0005:
            assert key not in got
    for key, n in got.items():
        assert abs(n - exact[key]) <= 0.0001 * total
    assert 1 in got

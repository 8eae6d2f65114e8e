from pyspark.sql import functions as F

from recspark.operators import statistics as st
from recspark.sources.tables import read_input
from tests import fixtures


def test_counts_means_and_months(spark):
    ratings = fixtures.ratings(spark)
    counts = {r.anime_id: r["count"] for r in st.rating_counts(ratings).collect()}
    assert counts == {1: 3, 2: 1, 3: 2, 5: 1, 6: 1, 7: 1, 99: 1}
    means = {r.anime_id: r.avg for r in st.average_ratings(ratings).collect()}
    assert means[1] == 17 / 3 and means[2] == -1.0 and means[3] == 8.0
    without = {r.anime_id: r.avg for r in st.average_ratings(st.drop_sentinel_ratings(ratings)).collect()}
    assert without[1] == 9.0 and 2 not in without
    monthly = {(r.yearmonth, r.anime_id): r["count"] for r in st.monthly_rating_counts(ratings).collect()}
    assert monthly[(200912, 1)] == 2 and monthly[(201001, 1)] == 1 and monthly[(197001, 2)] == 1
    shanghai = {(r.yearmonth, r.anime_id): r["count"] for r in st.monthly_rating_counts(ratings, "Asia/Shanghai").collect()}
    assert shanghai[(201001, 1)] == 2


def test_laws_on_real_ratings(spark, small_dir):
    ratings = read_input(spark, small_dir, "user_ratings")
    total = ratings.count()
    assert st.rating_counts(ratings).agg(F.sum("count")).first()[0] == total
    monthly = st.monthly_rating_counts(ratings).groupBy("anime_id").agg(F.sum("count").alias("m"))
    joined = monthly.join(st.rating_counts(ratings), "anime_id")
    assert joined.where(F.col("m") != F.col("count")).count() == 0
    assert st.drop_sentinel_ratings(ratings).count() == ratings.where("rating <> -1").count()


def test_year_month_keeps_every_row(spark, small_dir):
    ratings = read_input(spark, small_dir, "user_ratings")
    tagged = st.with_year_month(ratings)
    assert tagged.count() == ratings.count()
    assert tagged.where(F.col("yearmonth").isNull()).count() == 0


def test_current_ratings_keep_the_latest_whatever_the_order(spark):
    rows = [(1, 7, 9.0, 50), (1, 7, 4.0, 80), (1, 7, 6.0, 80), (1, 7, 6.0, 80), (1, 8, 5.0, 10), (2, 7, 3.0, 5), (2, 7, -1.0, 6)]
    ratings = spark.createDataFrame(rows, "user_id bigint, anime_id bigint, rating double, timestmp bigint")
    once = st.current_ratings(ratings)
    assert sorted(map(tuple, once.collect())) == [(1, 7, 6.0, 80), (1, 8, 5.0, 10), (2, 7, -1.0, 6)]
    assert sorted(st.current_ratings(once).collect()) == sorted(once.collect())

from pyspark.sql import functions as F

from recspark.operators import catalog as cat
from recspark.operators import quality
from tests import fixtures


def test_tag_rollup_sorts_distinct_tags_case_sensitively(spark):
    got = {r.anime_id: r.genre for r in cat.roll_up_tags(fixtures.tags(spark)).collect()}
    assert got[1] == "Action|Shoujo Ai"
    assert got[3] == "Shoujo|action"
    assert got[98] == "Drama"
    assert 6 not in got


def test_tag_rollup_keeps_unicode_forms_and_empty_tags(spark):
    composed, decomposed = "Rōnin", "Rōnin"
    df = spark.createDataFrame([(1, composed), (1, decomposed), (1, " \t"), (1, composed + " ")], "anime_id bigint, tag string")
    genre = cat.roll_up_tags(df).first().genre
    assert genre == "|".join(sorted(["", composed, decomposed]))


def test_enrich_keeps_rows_and_leaves_untagged_null(spark):
    catalog = fixtures.catalog(spark)
    doubled = catalog.unionByName(catalog.where("anime_id = 1"))
    got = cat.enrich_catalog(doubled, fixtures.tags(spark)).collect()
    assert len(got) == 8
    by_id = {}
    for r in got:
        by_id.setdefault(r.anime_id, set()).add(r.genre)
    assert by_id[6] == {None}
    assert 98 not in by_id
    filled = cat.fill_missing_genre(cat.enrich_catalog(catalog, fixtures.tags(spark)))
    assert filled.where("anime_id = 6").first().genre == "null"


def test_orphans_and_repeats(spark):
    catalog = fixtures.catalog(spark)
    assert [tuple(r) for r in quality.orphan_tags(catalog, fixtures.tags(spark)).collect()] == [(98, 1)]
    assert [tuple(r) for r in quality.orphan_ratings(catalog, fixtures.ratings(spark)).collect()] == [(99, 1)]
    relisted = catalog.unionByName(catalog.where("anime_id = 2")).unionByName(
        catalog.where("anime_id = 2").withColumn("members", F.lit("999"))
    )
    got = [tuple(r) for r in quality.repeated_catalog_ids(relisted).collect()]
    assert got == [(2, 3, 2)]
    ratings = fixtures.ratings(spark)
    repeats = quality.repeated_rows(ratings.unionByName(ratings.limit(1)), "copies").collect()
    assert len(repeats) == 1 and repeats[0].copies == 2

import pytest
from pyspark.sql import functions as F

from recspark import schemas
from recspark.sources.tables import SchemaMismatchError, read_checked, write_table
from tests import fixtures


def test_checked_scan_names_missing_and_mistyped_columns(spark, scratch):
    ratings = fixtures.ratings(spark)
    write_table(ratings.drop("timestmp"), scratch, "no_time")
    with pytest.raises(SchemaMismatchError, match="timestmp"):
        read_checked(spark, f"{scratch}/no_time", schemas.USER_RATINGS)
    write_table(ratings.withColumn("rating", F.col("rating").cast("string")), scratch, "text_rating")
    with pytest.raises(SchemaMismatchError, match="rating"):
        read_checked(spark, f"{scratch}/text_rating", schemas.USER_RATINGS)
    write_table(ratings.withColumn("extra", F.lit(1)), scratch, "extra")
    assert "extra" in read_checked(spark, f"{scratch}/extra", schemas.USER_RATINGS).columns

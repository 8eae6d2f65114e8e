"""Facts about the session's cluster that size partitions and blocks."""

from __future__ import annotations

from pyspark.sql import SparkSession


def parallelism(spark: SparkSession) -> int:
    """Cores available to the session (the shuffle width where that is unknown)."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))

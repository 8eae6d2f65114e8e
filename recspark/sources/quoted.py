"""Catalogs delivered as quoted comma-separated text.

Commas, doubled quotes and line breaks inside quotes belong to the value, and a
backslash is an ordinary character. Spark's CSV reader streams every file through
one task, since only reading from the start tells which line breaks lie inside
quotes; deliveries of many files are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark import schemas
from recspark.functions.text import to_bigint, trim_control

_OPTIONS = {"multiLine": True, "lineSep": "\n", "quote": '"', "escape": '"', "encoding": "UTF-8", "header": False}


def classify_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record's trimmed fields, with ``file``, ``record`` and ``reason`` (null for good ones).

    A record without six fields is ``too_few_fields``, one whose first is no integer
    ``bad_number``; later fields are ignored. Missing and empty values become empty
    texts. ``record`` holds the text of records whose number of fields is not six.
    """
    names = schemas.ANIME.fieldNames()
    schema = ", ".join(f"`{n}` string" for n in [*names, "record"])
    read = spark.read.options(**_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord="record")
    raw = read.schema(schema).csv(path).select("*", F.col("_metadata.file_name").alias("file"))
    outside = F.regexp_replace("record", '"[^"]*"', "")
    short = F.size(F.split(outside, ",")) < len(names)
    key = to_bigint(trim_control(names[0]))
    reason = F.when(F.col("record").isNotNull() & short, "too_few_fields").when(key.isNull(), "bad_number")
    texts = [F.coalesce(trim_control(n), F.lit("")).alias(n) for n in names[1:]]
    return raw.select("file", "record", reason.alias("reason"), key.alias(names[0]), *texts)

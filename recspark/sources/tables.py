"""Checked table scans and table sinks.

Tables are folders of Parquet files addressed as ``root/name``. Input tables
of a data folder are ``root/name.parquet``. Scans check that required columns
exist with the declared types and keep any extra columns; writes replace the
whole table so that reruns are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recspark import schemas
from recspark.cluster import parallelism


class SchemaMismatchError(ValueError):
    """A scanned table lacks a required column or carries it with another type."""


def check_columns(df: DataFrame, required: T.StructType, table: str = "table") -> DataFrame:
    """Fail with an error naming the column when ``df`` does not carry ``required``.

    Extra columns are allowed and kept; the frame is returned unchanged.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    for field in required.fields:
        if field.name not in have:
            raise SchemaMismatchError(f"{table}: required column '{field.name}' is missing")
        if have[field.name] != field.dataType:
            raise SchemaMismatchError(
                f"{table}: column '{field.name}' has type {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df


def read_checked(
    spark: SparkSession,
    path: str,
    required: T.StructType,
    table: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Scan a table and check its required columns (extra columns kept)."""
    df = spark.read.format(fmt).load(path)
    return check_columns(df, required, table or path)


def input_path(root: str, name: str) -> str:
    """Location of the named input table in a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def file_version(spark: SparkSession, path: str) -> str:
    """Identifies the state of a table's files by their names, sizes and times of change.

    Only the file listing is read, never the files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    mark = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0] or 0
    return f"{mark & (2**64 - 1):016x}"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a named input table of a data folder, checked against its schema."""
    return read_checked(spark, input_path(root, name), schemas.INPUT_TABLES[name], name)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> str:
    """Replace the table ``root/name`` with the rows of ``df``; returns its path."""
    path = table_path(root, name)
    df.write.format(fmt).mode("overwrite").save(path)
    return path


def read_table(
    spark: SparkSession, root: str, name: str, required: T.StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Scan the table ``root/name``; with ``required``, check its columns."""
    df = spark.read.format(fmt).load(table_path(root, name))
    return check_columns(df, required, name) if required is not None else df


def _range_count(df: DataFrame) -> int:
    """As many ranges as the input has splits (it grows with the data), at least one per core."""
    try:
        splits = df.rdd.getNumPartitions()
    except Exception:
        splits = 0
    return max(splits, parallelism(df.sparkSession))


def write_clustered(
    df: DataFrame,
    root: str,
    name: str,
    keys: Sequence[str],
    tiebreak: Sequence[str] = (),
    partitions: int | None = None,
) -> str:
    """Write a copy of ``df`` laid out for lookups by ``keys``.

    Rows are range-partitioned and sorted by the keys, so each file and each
    Parquet row group covers a narrow key range and a filter on the key skips
    the rest through min/max statistics. The ``tiebreak`` columns join the
    range bounds so that one very frequent key is spread over several files
    instead of landing in a single task.
    """
    order = [*keys, *tiebreak]
    n = partitions or _range_count(df)
    laid_out = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return write_table(laid_out, root, name)


def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Name DataFrames as temporary views so that SQL can query them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)

"""Running positions inside groups of any size, without a task that holds a whole group.

Rows of a group are ordered by a 64-bit hash. The top bits of the hash cut each
group into ``SLICES`` slices; the slices' totals give every slice its offset,
and a window numbers the rows of one slice only. A group holding a third of
all rows is therefore worked on by up to ``SLICES`` tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE_BITS = 12
SLICES = 1 << _SLICE_BITS


def _slice_of(order: Column) -> Column:
    return F.shiftrightunsigned(order, 64 - _SLICE_BITS).cast("int")


def slice_totals(df: DataFrame, group: str, order: Column, length: Column) -> DataFrame:
    """Summed ``length`` per group and slice: columns ``group``, ``_slice`` and ``_total``."""
    return df.groupBy(group, _slice_of(order).alias("_slice")).agg(F.sum(length).alias("_total"))


def with_positions(
    df: DataFrame, totals: DataFrame, group: str, order: str, length: str, name: str, ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``name``: the summed ``length`` of the rows before each row in its group.

    ``order`` names a column holding the 64-bit hash that ``totals`` was sliced
    by, ``group`` a column without nulls. Rows with equal hashes follow
    ``ties``; rows equal in those as well are interchangeable. What ``totals``
    holds besides comes along, so a fact about a group reaches its rows by
    slice and not in one task.
    """
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
    inside = (
        Window.partitionBy(group, "_slice").orderBy("_slice_order", *ties).rowsBetween(Window.unboundedPreceding, -1)
    )
    # Signed comparison orders one slice's hashes like unsigned: their top bits agree.
    return (
        df.withColumns({"_slice": _slice_of(F.col(order)), "_slice_order": F.col(order)})
        .withColumn("_inside", F.coalesce(F.sum(length).over(inside), F.lit(0)))
        .join(offsets, [group, "_slice"])
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_slice", "_slice_order", "_inside", "_offset")
    )

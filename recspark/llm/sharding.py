"""Weighted rendezvous sharding: stable shards for records, few moves when shards are added.

Every shard draws a pseudo-random arrival time for a record from a hash of the
record's key and the shard's number; the earliest arrival takes the record. A
shard's weight is the rate of its arrivals, so shards receive records in
proportion to their weights. The draws of the other shards stay the same when
one is added, so a record either keeps its shard or moves to the new one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.llm.positions import slice_totals, with_positions


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard, from 0, that takes the record with this key.

    The key is hashed as text, so an ``int`` and a ``bigint`` id agree. A null
    key counts as a key of its own.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    text = key.cast("string")

    def arrival(weight: Column, shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(text, shard), 11)
        return F.struct((-F.log((bits + F.lit(0.5)) * F.lit(2.0**-53)) / weight).alias("at"), shard.alias("shard"))

    return F.array_min(F.transform(F.array(*[F.lit(float(w)) for w in weights]), arrival))["shard"]


def shard_documents(
    documents: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    text: str = "text",
    added_weight: float = 1.0,
    overhead: int = 8,
) -> DataFrame:
    """Place every document in a shard and number the documents of each shard without gaps.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus ``overhead``),
    ``text_crc32``, ``shard``, ``slot`` (from 0 in each shard) and
    ``grown_shard``, the shard after one more of ``added_weight`` joins.

    A null text has no bytes and the checksum of the empty text. Repeated rows
    share a shard and get slots of their own. Other columns are not read, so
    their names cannot clash. An empty table gives an empty result.
    """
    spread = F.xxhash64(F.lit("slot"), F.col(key).cast("string"))
    keys = documents.select(F.col(key), rendezvous_shard(F.col(key), weights).alias("shard"))
    totals = slice_totals(keys, "shard", spread, F.lit(1))
    content = F.coalesce(F.col(text), F.lit(""))
    placed = documents.select(
        F.col(key),
        (F.octet_length(content) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), [*weights, added_weight]).alias("grown_shard"),
        spread.alias("_spread"),
        F.lit(1).alias("_one"),
    )
    return with_positions(placed, totals, "shard", "_spread", "_one", "slot", [key, "size", "text_crc32"]).select(
        key, "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )

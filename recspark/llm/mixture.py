"""Mix sources to target weights with Sainte-Lague quotas of equal blocks.

The mix holds as many words as all documents together and is written as
``shards`` shards of equal blocks. Blocks go to sources one by one, each to the
source with the highest quotient of its target and the odd number after its
blocks so far. Consecutive blocks of that order fill the shards, so every shard
gets whole blocks in nearly the target proportions. A block is a small part of
the smallest target, so every source comes near its own.

A source's documents stand in a seeded order, end to end, and its quota takes
blocks from the start of that order, beginning again when the source is used
up. Only the document at the end of the quota is taken in part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recspark.llm.positions import slice_totals, with_positions

WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def word_count(text: Column) -> Column:
    """Words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, white space kept."""
    return F.array_join(F.slice(F.split(text, _WORD_END), F.lit(1), n.cast("int")), "")


def _source_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[int], most_repeats: int) -> DataFrame:
    """Target words per source, from one row (``source``, ``source_size``) per source.

    Sources in code-point order, null last, weigh ``weights`` in turn. No target
    exceeds ``most_repeats`` times the source's size; what that cuts off is
    shared among the others by weight. Sorted by the level at which each source
    reaches its cap, the capped ones come first, which gives the common level
    of the others without iterating. The windows see one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    fill = Window.orderBy("_full_at", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    total, capped = F.sum("source_size").over(every), F.coalesce(F.sum("_cap").over(fill), F.lit(0))
    used = F.coalesce(F.sum("weight").over(fill), F.lit(0))
    return (
        sizes.withColumn("_rank", F.row_number().over(order) - 1)
        .withColumns({"weight": weight, "_cap": F.col("source_size") * most_repeats})
        .withColumn("_full_at", F.col("_cap") / F.col("weight"))
        .withColumn("total_size", total)
        .withColumn("_level", (total - capped) / (F.sum("weight").over(every) - used))
        .withColumn("_level", F.max("_level").over(every))
        .withColumn("target", F.least(F.col("_cap").cast("double"), F.col("_level") * F.col("weight")))
        .select("source", "source_size", "total_size", "weight", "target")
    )


def source_quotas(targets: DataFrame, shards: int, blocks_per_source: int) -> DataFrame:
    """Words of the mix per source: ``quota`` and ``shard_ends``, its words up to the end of each shard.

    Blocks are equal and hold whole words: as many as give the smallest target
    ``blocks_per_source`` blocks, at least one. A source's blocks differ from its
    exact share by at most half a block and its share of half the sources, so
    the blocks below that range are its own at once. Only those inside it are
    ranked: about five per source and shard, however many blocks there are.
    """
    every, shard = Window.partitionBy(), Window.partitionBy("_shard")
    ranked = shard.orderBy(F.desc("_quotient"), F.col("source").isNull(), "source")
    share = F.col("target") / F.col("total_size")
    open_blocks = (
        targets.where(F.col("target") > 0)
        .withColumn("_words", F.greatest(F.lit(1), F.floor(F.min("target").over(every) / blocks_per_source)))
        .withColumn("_range", share * F.count("*").over(every) / 2 + 1)
        .withColumn("_shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("_blocks", F.round(F.col("total_size") / F.col("_words") * F.col("_shard") / shards))
        .withColumn("_sure", F.greatest(F.lit(0), F.floor(share * F.col("_blocks") - F.col("_range"))))
        .withColumn("_left", F.col("_blocks") - F.sum("_sure").over(shard))
        .withColumn("_block", F.explode(F.sequence("_sure", F.ceil(share * F.col("_blocks") + F.col("_range")))))
        .withColumn("_quotient", F.col("target") / (2 * F.col("_block") + 1))
        .withColumn("_won", F.row_number().over(ranked) <= F.col("_left"))
    )
    ends = [
        (F.max(F.when(F.col("_shard") == s, F.col("_sure"))) + F.count_if((F.col("_shard") == s) & F.col("_won")))
        * F.first("_words")
        for s in range(1, shards + 1)
    ]
    return open_blocks.groupBy("source").agg(F.array(*ends).alias("shard_ends")).withColumn("quota", F.element_at("shard_ends", -1))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[int] = (1, 2, 3),
    most_repeats: int = 3,
    shards: int = 16,
    blocks_per_source: int = 100,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How much of every document the mix takes.

    Reads ``doc_id``, ``source``, ``text`` and the columns in ``keep``. Returns
    ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of its
    source), ``taken`` (words taken, repeats counted), ``copies`` (whole copies
    taken), ``part`` (first words of one further copy), ``mix_shard`` (the shard
    that its first taken word falls into, null if none is taken) and ``kept``, a
    struct of the ``keep`` columns.

    A null source is a source of its own; a null or empty text has size 0 and
    is taken 0 times. Repeated rows count each. An empty table gives an empty
    result. The order depends on ``seed`` and ``doc_id`` only, so reruns agree.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    sized = documents.select(
        "doc_id",
        "source",
        _source_key(F.col("source")).alias("_group"),
        word_count(F.col("text")).alias("size"),
        order.alias("_order"),
        F.struct(*keep).alias("kept") if keep else F.lit(None).cast("int").alias("kept"),
    )
    totals = slice_totals(sized, "_group", F.col("_order"), F.col("size"))
    sizes = totals.groupBy("_group").agg(F.sum("_total").alias("source_size"))
    source = F.when(F.col("_group") != "", F.expr("substring(_group, 2)"))
    targets = source_targets(sizes.select(source.alias("source"), "source_size"), weights, most_repeats)
    quotas = targets.select(_source_key(F.col("source")).alias("_group"), "source_size", "target").join(
        source_quotas(targets, shards, blocks_per_source).select(
            _source_key(F.col("source")).alias("_group"), "quota", "shard_ends"
        ),
        "_group",
        "left",
    )
    quota = F.least(F.coalesce(F.col("quota"), F.lit(0)), F.col("source_size") * most_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("_quota") / F.col("source_size"))).otherwise(0)
    left = F.col("_quota") - F.col("copies") * F.col("source_size") - F.col("_at")
    return (
        with_positions(sized, totals.join(quotas, "_group"), "_group", "_order", "size", "_at", ["doc_id", "size"])
        .withColumn("_quota", quota)
        .withColumn("copies", whole)
        .withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), left)))
        .withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))
        .withColumn(
            "mix_shard",
            F.when(
                F.col("taken") > 0,
                F.least(F.size(F.filter("shard_ends", lambda end: end <= F.col("_at"))), F.lit(shards - 1)),
            ),
        )
        .select("doc_id", "size", "source_size", "target", "taken", "copies", "part", "mix_shard", "kept")
    )


def mixed_documents(documents: DataFrame, **options: object) -> DataFrame:
    """The documents of the mix, one row per copy, with the columns of ``documents``.

    Further copies repeat the row; a document taken in part keeps its first
    words, and ``n_chars``, where there is such a column, follows its text.
    Documents without words leave the mix.
    """
    columns = documents.columns
    taken = mix_sources(documents, keep=columns, **options)
    text = F.col("kept")["text"]
    copies = F.array_repeat(text, F.col("copies").cast("int"))
    cut = F.when(F.col("part") >= F.col("size"), text).otherwise(first_words(text, F.col("part")))
    texts = F.when(F.col("part") > 0, F.concat(copies, F.array(cut))).otherwise(copies)
    rows = taken.where(F.col("taken") > 0).select("kept", F.explode(texts).alias("_text"))
    new = {"text": F.col("_text"), "n_chars": F.char_length("_text").cast("long")}
    return rows.select(*[new.get(c, F.col("kept")[c]).alias(c) for c in columns])

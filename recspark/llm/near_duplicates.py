"""Near-duplicate documents by MinHash with tensored banding.

Documents are compared by their sets of word shingles. Two small collections
of ``BANDS`` partial keys are computed from ``ROWS`` minimum hashes each, and every
pair of a key from the first and a key from the second forms the key of one
hash table. That gives ``BANDS`` squared tables for the hashing work of twice
``BANDS``. Documents that meet in a table are candidates, and links are confirmed
on the full sets.

Copies with equal sets are put together first. Then every key's documents are
compared with one pivot, at first the document that meets most others, which
joins large groups without comparing all pairs. A pivot leaves its key, and so
do keys whose documents are all in one group. What is left after the pivots is
settled exactly: two sets that are alike enough share one of their rarest
shingles, so only documents that do are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.llm.components import connected_components
from recspark.llm.words import Texts, find_words, mix, read_texts, slices, windows, within

BANDS = 8
ROWS = 3
_FACTORS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and the number of their text, in text order.

    A text with fewer than ``size`` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    words = find_words(texts)
    start, run = windows(words, size)
    count = words.counts(len(texts.lengths))
    whole = []
    for text in np.flatnonzero((count > 0) & (count < size)):
        first, last = np.searchsorted(words.text, [text, text + 1])
        value = np.array([last - first], np.uint64)
        for word in words.hash[first:last]:
            value = mix(value * np.uint64(3) + word)
        whole.append((value[0], text))
    hashes = np.concatenate([run, np.array([v for v, _ in whole], np.uint64)])
    text = np.concatenate([words.text[start], np.array([t for _, t in whole], np.int64)])
    _, once = np.unique(within(hashes, text), return_index=True)
    once = once[np.argsort(text[once], kind="stable")]
    return hashes[once], text[once]


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Size, two checksums and the partial keys of every document's set."""
    for batch in batches:
        for part in slices(batch):
            hashes, text = shingles(read_texts(part.column("text")), size)
            count = np.bincount(text, minlength=len(part))
            full = np.flatnonzero(count)
            keys = np.zeros((len(part), 2 * BANDS), np.uint64)
            sums = np.zeros((len(part), 2), np.uint64)
            if len(full):
                starts = (np.cumsum(count) - count)[full]
                for i, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(hashes * factor, starts)
                    keys[full, i // ROWS] = mix(keys[full, i // ROWS] + least)
                sums[full, 0] = np.add.reduceat(mix(hashes), starts)
                sums[full, 1] = np.add.reduceat(mix(hashes ^ np.uint64(0x5BF03635)), starts)
            flat = pa.array(keys.view(np.int64).ravel())
            ends = pa.array(np.arange(0, len(flat) + 1, 2 * BANDS, dtype=np.int32))
            columns = [part.column("doc_id"), pa.array(count), *(pa.array(sums[:, i].view(np.int64)) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.ListArray.from_arrays(ends, flat)], names=["doc_id", "n_shingles", "sum1", "sum2", "keys"]
            )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            hashes, text = shingles(read_texts(part.column("text")), size)
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(part)))]).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], names=["doc_id", "shingles"])


def _with_components(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``component``; a node outside all groups is its own."""
    found = nodes.join(groups.withColumnRenamed("node", "id"), "id", "left")
    return found.withColumn("component", F.coalesce("component", "id"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets share at least ``percent`` % of their union."""
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(first, "a").join(second, "b").where(common * 100 >= union * percent).select("a", "b").checkpoint()


def _unsettled(members: DataFrame) -> DataFrame:
    """``id``, ``component`` and ``seeks`` of documents that share a key with another component.

    In two documents of different components at least one is outside the key's
    largest component. Only those seek partners, so a large group is not
    compared with itself because of a few strangers.
    """
    parts = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    keys = parts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
    seeks = F.max(F.col("component") != F.col("main")).alias("seeks")
    return members.join(keys.where("parts > 1"), "key").groupBy("id", "component").agg(seeks)


def _rare_pairs(documents: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that can share ``percent`` % of their union, at least one of them seeking.

    With shingles in one common order, sets of ``n`` and ``m`` shingles that share
    ``c`` have one in common among the first ``n - c + 1`` and ``m - c + 1``. Rare
    shingles come first, so texts made from one template meet only where their own
    words agree.
    """
    held = documents.join(sets, documents["id"] == sets["doc_id"]).select(
        "id", "component", "seeks", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")
    )
    holders = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = (
        held.join(holders, "shingle", "left")
        .groupBy("id", "component", "seeks", "n")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("holders", F.lit(1)).alias("holders"), "shingle"))).alias("all"))
    )
    # Enough for the smallest possible partner; partners of at least the same size need only the leading ones.
    longest = F.expr(f"n - cast(ceil(n * {percent} / 100) as int) + 1")
    entries = (
        ranked.select("id", "component", "seeks", "n", F.posexplode(F.slice("all", F.lit(1), longest)).alias("place", "s"))
        .where("s.holders > 1")
        .select("id", "component", "seeks", "n", "place", F.col("s.shingle").alias("shingle"))
        .checkpoint()
    )
    leading = entries.where(f"place <= n - ceil(2 * n * {percent} / (100 + {percent}))")
    found = []
    for small, big in ((leading.where("seeks"), entries), (leading.where("NOT seeks"), entries.where("seeks"))):
        shared = f"ceil((x.n + y.n) * {percent} / (100 + {percent}))"
        fits = (
            "x.shingle = y.shingle AND x.component != y.component "
            f"AND x.n <= y.n AND x.n * 100 >= y.n * {percent} AND x.place <= x.n - {shared} AND y.place <= y.n - {shared}"
        )
        found.append(small.alias("x").join(big.alias("y"), F.expr(fits)))
    pairs = [f.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")) for f in found]
    return pairs[0].union(pairs[1]).distinct()


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 80, rounds: int = 1) -> DataFrame:
    """Group documents linked by shingle sets that share at least ``percent`` % of their union.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable over links. Words compare in lower case (A-Z). A document without
    words, or with a null text, is a group of its own. Rows with equal ``doc_id``
    should hold one text; each keeps its row, and one without ``doc_id`` is in no
    group. Other columns are not read. ``rounds`` is how often every key's documents
    are compared with a pivot before the rest is settled exactly; more rounds help
    only where large groups have no document that is like most of the others.
    """
    texts = documents.select("doc_id", "text")
    kinds = "doc_id bigint, n_shingles bigint, sum1 bigint, sum2 bigint, keys array<bigint>"
    sketches = texts.mapInArrow(lambda b: _sketch(b, size), kinds).checkpoint()
    same = ["n_shingles", "sum1", "sum2"]
    classes = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same, "keys").agg(F.min("doc_id").alias("id")).checkpoint()

    tables = classes.select(
        "id", "n_shingles", F.posexplode(F.slice("keys", 1, BANDS)).alias("i", "left"), F.slice("keys", BANDS + 1, BANDS).alias("r")
    ).select("id", "n_shingles", "i", "left", F.posexplode("r").alias("j", "right"))
    tables = tables.select("id", "n_shingles", F.xxhash64("i", "j", "left", "right").alias("key"))
    shared = tables.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = tables.join(shared, "key").checkpoint()
    weights = met.groupBy("id").agg(F.sum("n").alias("weight")).checkpoint()

    sets = texts.join(weights.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = sets.mapInArrow(lambda b: _sets(b, size), "doc_id bigint, shingles array<bigint>").checkpoint()

    spark = documents.sparkSession
    links = spark.createDataFrame([], "a bigint, b bigint")
    groups = spark.createDataFrame([], "node bigint, component bigint")
    left = met.select("key", "id", "n_shingles")
    for turn in range(rounds):
        order = -F.col("weight") if turn == 0 else F.xxhash64(F.lit(turn), "id")
        members = left.join(_with_components(weights.select("id", order.alias("order")), groups), "id")
        pivots = members.groupBy("key").agg(
            F.min(F.struct("order", "id", "n_shingles", "component")).alias("p"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
        )
        compared = members.join(pivots.where("low < high"), "key").where(F.col("id") != F.col("p.id"))
        compared = compared.select("key", "id", "n_shingles", "component", "p").checkpoint()
        small, big = F.least("n_shingles", "p.n_shingles"), F.greatest("n_shingles", "p.n_shingles")
        pairs = compared.where((F.col("component") != F.col("p.component")) & (small * 100 >= big * percent))
        new = _confirmed(pairs.select(F.col("id").alias("a"), F.col("p.id").alias("b")).distinct(), sets, percent)
        if not new.isEmpty():
            links = links.union(new)
            groups = connected_components(links).checkpoint()
        left = compared.select("key", "id", "n_shingles")

    unsettled = _unsettled(left.join(_with_components(weights.select("id"), groups), "id")).checkpoint()
    if not unsettled.isEmpty():
        new = _confirmed(_rare_pairs(unsettled, sets, percent), sets, percent)
        if not new.isEmpty():
            groups = connected_components(links.union(new)).checkpoint()

    named = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "id").alias("component_id")
    )
    return sketches.join(named, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def without_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """The rows of ``documents`` whose ``doc_id`` is the smallest of their group, one row each.

    Rows without ``doc_id`` stay.
    """
    groups = near_duplicate_groups(documents, **options)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    first = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(documents.columns)
    return first.union(documents.where(F.col("doc_id").isNull()))

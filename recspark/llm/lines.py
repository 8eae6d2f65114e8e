"""Drop lines that an earlier document already holds, with perfect-hash arrays in place of a join of lines.

The keys of lines that several documents hold are cut into shards. Each shard
becomes a minimal perfect hash with two arrays beside it: the keys' hashes,
which tell members from strangers, and the first document holding each. Hashes
of the documents' lines are sent to the shards and looked up there. The
``widespread`` most shared lines go to every task instead, so that no shard
receives a line from a large part of all documents.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.llm.words import IS_SPACE, LOWER, Lines, Texts, find_lines, hash_runs, mix, read_texts, slices, within

SHARD_KEYS = 50_000


class PerfectIndex:
    """Minimal perfect hash over distinct 64-bit keys, with the first document of each.

    Every level gives the keys a place in a bit array; those alone in their
    place stay, the others move to the next level. A key's slot is the number
    of set bits before its own.
    """

    def __init__(self, keys: np.ndarray, first: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, base = keys, 0
        while len(left):
            size = 2 * len(left) + 1
            place = self._place(left, len(self.levels), size)
            bits = np.bincount(place, minlength=size) == 1
            self.levels.append((bits, base + np.cumsum(bits) - bits))
            base += int(bits.sum())
            left = left[~bits[place]]
        self.fingerprints, self.first = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.int64)
        slot = self._slots(keys)
        self.fingerprints[slot], self.first[slot] = keys, first

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, open_ = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (bits, rank) in enumerate(self.levels):
            place = self._place(keys[open_], level, len(bits))
            hit = bits[place]
            slots[open_[hit]] = rank[place[hit]]
            open_ = open_[~hit]
        return slots

    def held_before(self, keys: np.ndarray, document: np.ndarray) -> np.ndarray:
        """Whether an earlier document than ``document`` holds the key; false for keys outside the index."""
        if not len(self.first):
            return np.zeros(len(keys), bool)
        slot = self._slots(keys)
        return (self.fingerprints[slot] == keys) & (self.first[slot] < document)


def _keys(texts: Texts, least: int) -> tuple[Lines, np.ndarray, np.ndarray]:
    """All lines, the numbers of those whose key has ``least`` code points, and the hashes of these keys."""
    lines, data = find_lines(texts), texts.data
    solid = np.flatnonzero(~IS_SPACE[data])
    first, last = np.searchsorted(solid, lines.start), np.searchsorted(solid, lines.end) - 1
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    number = np.flatnonzero(last >= first)
    start, end = solid[first[number]], solid[last[number]] + 1
    long = points[end] - points[start] >= least
    number, start, end = number[long], start[long], end[long]
    edge = np.zeros(len(data) + 1, np.int64)
    edge[start] += 1
    edge[end] -= 1
    return lines, number, hash_runs(LOWER[data[np.cumsum(edge[:-1]) > 0]], end - start)


def drop_repeated_lines(
    documents: DataFrame, least: int = 10, widespread: int = 10_000, counts: bool = False
) -> DataFrame:
    """``documents`` without the lines that a document with a smaller ``doc_id`` holds as well.

    Lines compare by their text without white space at the ends, A-Z in lower
    case; keys under ``least`` code points stay everywhere. All columns are
    kept, ``n_chars`` follows the new text, and ``counts`` adds ``n_lines``
    (before) and ``n_dropped``. A null or empty text is one empty line and comes
    back empty. Rows with equal ``doc_id`` count as one document; one
    without ``doc_id`` has no earlier documents and keeps all its lines. Keys
    compare by 64-bit hashes.
    """

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                lines, number, keys = _keys(read_texts(part.column("text")), least)
                row = lines.text[number]
                _, once = np.unique(within(keys, row), return_index=True)
                held = part.column("doc_id").take(pa.array(row[once]))
                yield pa.RecordBatch.from_arrays([pa.array(keys[once].view(np.int64)), held], names=["key", "doc_id"])

    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    held = texts.mapInArrow(list_keys, "key bigint, doc_id bigint")
    repeated = (
        held.groupBy("key")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("_last"), F.count("*").alias("holders"))
        .where(F.col("first") < F.col("_last"))
        .drop("_last")
        .checkpoint()
    )
    # A bounded number of keys, whatever the size of the corpus.
    common = repeated.orderBy(F.desc("holders"), "key").limit(widespread).toPandas()
    everywhere = PerfectIndex(common["key"].to_numpy(np.int64).view(np.uint64), common["first"].to_numpy(np.int64))
    shards = max(1, math.ceil(repeated.count() / SHARD_KEYS))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in list_keys(batches):
            keys = batch.column("key").to_numpy().view(np.uint64)
            yield batch.filter(pa.array(~everywhere.held_before(keys, np.full(len(keys), np.iinfo(np.int64).max))))

    def look_up(index: pa.Table, probes: pa.Table) -> pa.Table:
        shard = PerfectIndex(index["key"].to_numpy().view(np.uint64), index["first"].to_numpy())
        found = shard.held_before(probes["key"].to_numpy().view(np.uint64), probes["doc_id"].to_numpy())
        return probes.select(["doc_id", "key"]).filter(pa.array(found))

    drop = next(n for n in map("_drop{}".format, itertools.count()) if n not in documents.columns)
    shard = F.pmod("key", F.lit(shards)).alias("shard")
    probes = texts.mapInArrow(others, "key bigint, doc_id bigint")
    drops = (
        repeated.select(shard, "key", "first")
        .groupBy("shard")
        .cogroup(probes.select(shard, "key", "doc_id").groupBy("shard"))
        .applyInArrow(look_up, "doc_id bigint, key bigint")
        .groupBy("doc_id")
        .agg(F.collect_list("key").alias(drop))
    )

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _without(part, drop, everywhere, least, counts)

    added = ", n_lines bigint, n_dropped bigint" if counts else ""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields) + added
    joined = documents.join(drops, "doc_id", "left").select(*documents.columns, drop)
    return joined.mapInArrow(rewrite, schema)


def _without(part: pa.RecordBatch, drop: str, everywhere: PerfectIndex, least: int, counts: bool) -> pa.RecordBatch:
    """The rows of a batch with their repeated lines cut out; column ``drop`` lists the keys to cut."""
    texts = read_texts(part.column("text"))
    lines, number, keys = _keys(texts, least)
    row = lines.text[number]
    cut = part.column(drop).fill_null([])
    lengths = np.diff(cut.offsets.to_numpy())
    listed = within(cut.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(part)), lengths))
    gone = np.isin(within(keys, row), listed)
    before_all = np.iinfo(np.int64).min
    gone |= everywhere.held_before(keys, pc.fill_null(part.column("doc_id"), before_all).to_numpy()[row])
    dropped = np.zeros(len(lines.text), bool)
    dropped[number[gone]] = True
    # Each kept line brings the line feed before it, but for the first one kept in its text.
    kept = np.flatnonzero(~dropped)
    leading = np.ones(len(kept), bool)
    leading[1:] = lines.text[kept][1:] != lines.text[kept][:-1]
    data = texts.data.tobytes()
    start = np.where(leading, lines.start[kept], lines.start[kept] - 1)
    pieces: list[list[bytes]] = [[] for _ in range(len(part))]
    for text, a, b in zip(lines.text[kept].tolist(), start.tolist(), lines.end[kept].tolist(), strict=True):
        pieces[text].append(data[a:b])
    new = pa.array([b"".join(p) for p in pieces], pa.binary()).cast(pa.string())
    columns = {n: part.column(n) for n in part.schema.names if n != drop} | {"text": new}
    if "n_chars" in columns:
        columns["n_chars"] = pc.utf8_length(new).cast(columns["n_chars"].type)
    if counts:
        columns["n_lines"] = pa.array(np.bincount(lines.text, minlength=len(part)))
        columns["n_dropped"] = pa.array(np.bincount(lines.text[dropped], minlength=len(part)))
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

"""Cut out passages that an earlier document holds, by refining buckets of equal substrings.

Every position first falls into the bucket of its two bytes. Buckets are refined
by the bucket identifiers at later offsets: those of ``n`` bytes and the ones ``n``
further on give the buckets of ``2n`` bytes, up to whole passages. Identifiers are
64-bit hashes, so texts in different tasks agree on them without a global sort.

Only few buckets travel. Passages that start next to each other share the
smallest bucket of a shorter length inside them, their anchor, and such a run
travels as one row. Runs equal as a whole are settled at once. Where runs share
an anchor but differ, their passages are cut into runs again by longer anchors,
and single passages are compared only where these still differ. Runs travel as
packed bytes, 24 for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.llm.words import Texts, mix, read_texts, slices

ANCHORS = (16, 32, 42)
_BUCKET_ROWS = 500_000
_PACKED_RUNS = 500_000
_CROWD = 1_000
_SLICE_BYTES = 1 << 17
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ASKED, _COVERED, _OPEN = range(3)
_RUN = np.dtype([("whole", np.uint64), ("anchor", np.uint32), ("start", np.int32), ("doc", np.int64)])


def _refine(ids: np.ndarray, offset: int) -> np.ndarray:
    """Identifiers of longer substrings from those at each position and ``offset`` later."""
    longer = ids * _ODD
    longer[: max(len(ids) - offset, 0)] += ids[offset:]
    longer ^= longer >> np.uint64(32)
    return longer


def _passages(texts: Texts, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all passages, their text, their identifiers and the smallest ``anchor``-byte bucket in each."""
    ids, size, anchors = mix(texts.data.astype(np.uint64) + np.uint64(1)), 1, None
    for target in (anchor, length):
        while size < target:
            step = min(size, target - size)
            ids, size = _refine(ids, step), size + step
        anchors = ids if anchors is None else anchors
    least, span, wanted = anchors, 1, length - anchor + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least, np.concatenate([least[step:], np.zeros(min(step, len(least)), np.uint64)]))
        span += step
    text = np.repeat(np.arange(len(texts.lengths)), texts.lengths)
    start = np.flatnonzero(np.arange(len(text)) + length <= texts.offsets[1:][text])
    return start, text[start], ids[start], least[start]


def _begins(inside: np.ndarray, texts: Texts) -> np.ndarray:
    """First bytes of the stretches of marked bytes, none of which spans two texts."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = texts.offsets[:-1][texts.lengths > 0]
    begins[edges] = inside[edges]
    return begins


def _asked(batches: Iterator[pa.RecordBatch], length: int, anchor: int) -> Iterator[tuple]:
    """Held texts and their passages, only those starting in the listed ``spans`` where a batch has that column."""
    for batch in batches:
        chosen = "spans" in batch.schema.names
        for part in slices(batch.filter(batch.column("spans").is_valid()) if chosen else batch, size=_SLICE_BYTES):
            texts = read_texts(part.column("text"))
            if not chosen:
                yield part.column("doc_id"), texts, *_passages(texts, length, anchor)
                continue
            inside = _covered(part.column("spans"), texts, length)
            place = np.flatnonzero(inside)
            edges = np.append(np.flatnonzero(_begins(inside, texts)[place]), len(place))
            start, _, ids, least = _passages(Texts(texts.data[place], edges), length, anchor)
            start = place[start]
            wanted = _covered(part.column("spans"), texts, 1)[start]
            start, ids, least = start[wanted], ids[wanted], least[wanted]
            yield part.column("doc_id"), texts, start, np.searchsorted(texts.offsets, start, "right") - 1, ids, least


def _runs(batches: Iterator[pa.RecordBatch], length: int, anchor: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Packed runs of neighbouring passages with the same smallest anchor.

    The low 16 bits of ``whole`` hold the number of passages, the others a hash of
    all bytes. Anchors as long as a passage give every passage a run of its own.
    """
    longest = length if anchor < length else 1
    keys, held = [], []
    for doc, texts, start, text, ids, least in _asked(batches, length, anchor):
        if not len(start):
            continue
        new = np.ones(len(start), bool)
        new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (np.diff(start) != 1)
        first = np.flatnonzero(new)
        # The first and last passage of a run span all its bytes while the run is no longer than a passage.
        place = np.arange(len(start)) - np.repeat(first, np.diff(first, append=len(start)))
        first = np.flatnonzero(place % longest == 0)
        count = np.diff(first, append=len(start)).astype(np.uint64)
        whole = mix(mix(ids[first] * np.uint64(3) + ids[first + count.astype(np.int64) - 1]) + count)
        runs = np.zeros(len(first), _RUN)
        runs["whole"] = (whole & ~np.uint64(0xFFFF)) | count
        runs["anchor"] = least[first] & np.uint64(0xFFFFFFFF)
        runs["start"] = start[first] - texts.offsets[text[first]]
        runs["doc"] = doc.to_numpy()[text[first]]
        bucket = (least[first] >> np.uint64(32)) % np.uint64(buckets)
        keys.append((bucket << np.uint64(32)) | runs["anchor"])
        held.append(runs)
        if sum(map(len, held)) >= _PACKED_RUNS:
            yield _pack(np.concatenate(keys), np.concatenate(held), buckets)
            keys, held = [], []
    if held:
        yield _pack(np.concatenate(keys), np.concatenate(held), buckets)


def _judge(key: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order runs by ``key``, their anchor, and tell which of them an earlier document holds.

    Returns the order and, in that order, the number of each run's anchor and of
    its distinct run, whether an earlier document holds the whole run, and
    whether it is still open: runs of several documents share the anchor but differ.
    """
    order = np.lexsort((runs["doc"], runs["whole"], key))
    key, whole, doc = key[order], runs["whole"][order], runs["doc"][order]
    new_key, new_whole = np.ones((2, len(order)), bool)
    new_key[1:] = key[1:] != key[:-1]
    new_whole[1:] = new_key[1:] | (whole[1:] != whole[:-1])
    group, distinct = np.cumsum(new_key) - 1, np.cumsum(new_whole) - 1
    covered = doc > doc[new_whole][distinct]
    starts = np.flatnonzero(new_key)
    if not len(starts):
        return order, group, distinct, covered, covered
    several = np.bincount(group, new_whole) > 1
    several &= np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts)
    return order, group, distinct, covered, ~covered & several[group]


def _pack(key: np.ndarray, runs: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket with all its runs as bytes.

    What can be told from these runs alone is settled here and spread over all
    buckets by document, so that no bucket receives every copy of a frequent
    run. Of an anchor with more than ``_CROWD`` different runs, two witnesses tell
    its bucket that runs differ, and all of them stay open.
    """
    order, group, distinct, covered, open_ = _judge(key, runs)
    key, doc = key[order], runs["doc"][order]
    crowded = open_ & (np.bincount(group, ~covered)[group] > _CROWD)
    state = np.select([covered, crowded], [_COVERED, _OPEN], _ASKED)
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    once = np.diff(distinct, prepend=-1) > 0
    witness = np.flatnonzero(crowded & once & (distinct - distinct[starts][group] < 2))
    bucket = np.where(state == _ASKED, key >> np.uint64(32), doc.astype(np.uint64) % np.uint64(buckets))
    bucket = np.concatenate([bucket, key[witness] >> np.uint64(32)]).astype(np.int64)
    state = np.concatenate([state, np.full(len(witness), _ASKED)])
    place = np.concatenate([order, order[witness]])
    # Inside a row, runs of one document stay together, which compresses best.
    order = np.lexsort((place, state, bucket))
    bucket, state, runs = bucket[order], state[order], runs[place[order]]
    edge = np.flatnonzero(np.diff(bucket, prepend=-1) | np.diff(state, prepend=-1))
    ends = pa.py_buffer((np.append(edge, len(runs)) * _RUN.itemsize).astype(np.int32))
    packed = pa.Array.from_buffers(pa.binary(), len(edge), [None, ends, pa.py_buffer(runs.tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(bucket[edge]), pa.array(state[edge]), packed], names=["bucket", "state", "runs"])


def _settle(packed: pa.Table) -> pa.Table:
    """Runs that an earlier document holds as a whole, and those (``open``) to compare by longer anchors."""
    rows = list(zip(packed["state"].to_pylist(), packed["runs"].to_pylist(), strict=True))
    asked, covered, open_ = (
        np.frombuffer(b"".join(runs for state, runs in rows if state == wanted), _RUN)
        for wanted in (_ASKED, _COVERED, _OPEN)
    )
    order, _, _, gone, differ = _judge(asked["anchor"], asked)
    covered = np.concatenate([covered, asked[order[gone]]])
    found = np.concatenate([covered, open_, asked[order[differ]]])
    columns = {
        "doc_id": found["doc"].copy(),
        "start": found["start"].copy(),
        "length": (found["whole"] & np.uint64(0xFFFF)).astype(np.int32),
        "open": np.arange(len(found)) >= len(covered),
    }
    return pa.table(columns)


def cut_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte inside a ``length``-byte passage that also starts in a document with a smaller ``doc_id``.

    Passages overlap and are judged on the texts as given. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and ``kept``, the
    remaining bytes. A null text counts as empty and texts shorter than
    ``length`` stay whole; ``length`` lies between 33 and 65,535. Rows with equal ``doc_id`` should hold one text; rows
    without ``doc_id`` stay whole.
    Passages compare by 64-bit hashes. Other columns are not read.
    """
    if not 32 < length < 1 << 16:
        raise ValueError(f"passages of {length} bytes are not supported")
    texts = documents.select("doc_id", "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spans = F.collect_list(F.struct("start", "length")).alias("spans")

    def settle(asked: DataFrame, anchor: int) -> DataFrame:
        # A run is half as long as the stretch of anchors in a passage, on average.
        buckets = 2 * total // (_BUCKET_ROWS * (length - ANCHORS[0])) + 1
        runs = asked.mapInArrow(lambda b: _runs(b, length, anchor, buckets), "bucket bigint, state bigint, runs binary")
        return runs.groupBy("bucket").applyInArrow(_settle, "doc_id bigint, start int, length int, open boolean")

    def still_open(settled: DataFrame) -> DataFrame:
        # A left join like the last one, so that Spark shuffles the texts once for all.
        return texts.join(settled.where("open").groupBy("doc_id").agg(spans), "doc_id", "left")

    settled = settle(texts.where(F.col("doc_id").isNotNull()), ANCHORS[0]).checkpoint()
    removed = settled.where("NOT open")
    for anchor in (*(a for a in ANCHORS[1:] if a < length), length):
        settled = settle(still_open(settled), anchor)
        removed = removed.union(settled.where("NOT open"))
    removed = removed.groupBy("doc_id").agg(spans)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = read_texts(part.column("text"))
                gone = _covered(part.column("spans"), found, length)
                lost = found.sums(gone)
                ends = np.concatenate([[0], np.cumsum(found.lengths - lost)]).astype(np.int32)
                kept = pa.Array.from_buffers(
                    pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(found.data[~gone].tobytes())]
                )
                columns = [part.column("doc_id"), *map(pa.array, (found.lengths, lost, found.sums(_begins(gone, found)))), kept]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return texts.join(removed, "doc_id", "left").mapInArrow(cut, schema)


def _covered(spans: pa.ListArray, texts: Texts, length: int) -> np.ndarray:
    """Bytes inside the listed runs of passages, each passage being ``length`` bytes long."""
    listed = spans.fill_null([])
    flat = listed.flatten()
    text = np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy()))
    start = flat.field("start").to_numpy() + texts.offsets[text]
    edge = np.zeros(len(texts.data) + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + flat.field("length").to_numpy() + length - 1, -1)
    return np.cumsum(edge[:-1]) > 0

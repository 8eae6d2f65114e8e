"""Fill-in-the-middle documents, put together from sorted pieces.

A document is cut into prefix, middle and suffix at two places that a checksum of
its id picks. Its pieces, each a chunk of whole units (words or single
characters), are keyed by document and place in the output. Sorting inside hashed
partitions brings them into output order, where they stream into a checksum;
sorting the same pieces again by what the output says about them restores the
text. No step holds more than a batch of pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.llm.words import read_texts, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
CHUNK_BYTES = 8192
# Places of the rows that hold a document's counts and its output's checksum; pieces follow.
_FACTS, _OUTPUT, _PIECES = -2, -1, 0
# Which part of the original text follows each mark.
_PART = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 from a checksum of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"h{i + 1}") for i in range(4)]


def _form(plain_percent: int, spm_percent: int) -> Column:
    text = F.col("text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (F.col("h3") % 100 >= 100 - plain_percent)
    return F.when(plain, PLAIN).when(F.col("h4") % 100 < spm_percent, SPM).otherwise(PSM)


def _chunks(data: bytes, units: np.ndarray, start: int, end: int) -> list[bytes]:
    """The bytes from ``start`` to ``end`` in chunks of whole units; ``units`` lists where units start."""
    marks = np.searchsorted(units, np.arange(start + CHUNK_BYTES, end, CHUNK_BYTES))
    edges = [start, *np.unique(units[marks[marks < len(units)]]).tolist(), end]
    return [data[a:b] for a, b in zip(edges, edges[1:], strict=False) if a < b <= end]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row of counts for every document, and its pieces with their places in the output."""
    for batch in (part for whole in batches for part in slices(whole)):
        texts = read_texts(batch.column("text"))
        lead = (texts.data & 0xC0) != 0x80
        letter = _LETTER[texts.data]
        starts = lead.copy()
        starts[1:] &= ~(letter[1:] & letter[:-1])
        # A text begins a unit even where the text before it ended with a letter.
        starts[texts.offsets[:-1][texts.lengths > 0]] = True
        units = np.flatnonzero(starts)
        first = np.searchsorted(units, texts.offsets)
        chars = np.concatenate([[0], np.cumsum(lead)])
        data = texts.data.tobytes()
        row, place, pieces, counts = [], [], [], []
        for i, (form, h1, h2) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("form", "h1", "h2")), strict=True)):
            begin, end = int(texts.offsets[i]), int(texts.offsets[i + 1])
            own = units[first[i] : first[i + 1]]
            n = len(own)
            if form == PLAIN:
                counts.append((n, None, None))
                parts = _chunks(data, own, begin, end)
            else:
                a, b = (int(own[u]) if u < n else end for u in sorted((h1 % (n + 1), h2 % (n + 1))))
                counts.append((n, int(chars[a] - chars[begin]), int(chars[b] - chars[a])))
                spans = {PREFIX: (begin, a), SUFFIX: (b, end), MIDDLE: (a, b)}
                order = (PREFIX, SUFFIX, MIDDLE) if form == PSM else (SUFFIX, PREFIX, MIDDLE)
                parts = [p for mark in order for p in (mark.encode(), *_chunks(data, own, *spans[mark]))]
            row += [i] * len(parts)
            place += range(_PIECES, _PIECES + len(parts))
            pieces += parts
        facts = [*(batch.column(c) for c in ("doc_id", "text_hash", "form")), pa.array([_FACTS] * len(batch), pa.int64())]
        numbers = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)]
        yield pa.RecordBatch.from_arrays([*facts, pa.nulls(len(batch), pa.string()), *numbers], names=_COLUMNS)
        at = pa.array(row, pa.int32())
        keys = [batch.column(c).take(at) for c in ("doc_id", "text_hash", "form")]
        told = [pa.array(place, pa.int64()), pa.array(pieces, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays([*keys, *told, *[pa.nulls(len(at), pa.int64())] * 3], names=_COLUMNS)


_COLUMNS = ["doc_id", "text_hash", "form", "place", "piece", "n", "prefix_chars", "middle_chars"]
_TYPES = "text_hash bigint, form string, place bigint, piece string, n bigint, prefix_chars bigint, middle_chars bigint"


def cut_documents(documents: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Pieces of all ``documents``, in output order inside hashed partitions.

    Returns ``doc_id``, ``text_hash``, ``form``, ``place`` and ``piece``. Marks are pieces of
    their own. A row without a piece leads every document and holds its number of
    units ``n``, ``prefix_chars`` and ``middle_chars``. ``fill_in_middle`` explains the
    parameters and how odd rows are treated.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    drawn = documents.select("doc_id", text.alias("text"), *_draws(F.col("doc_id"), seed))
    ready = drawn.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _form(plain_percent, spm_percent).alias("form"), "h1", "h2", "text"
    )
    pieces = ready.mapInArrow(_cut, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {_TYPES}")
    return pieces.repartition("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash", "place")


def joined_texts(pieces: DataFrame) -> DataFrame:
    """``doc_id``, ``form`` and the whole output ``text`` of every document of ``cut_documents``."""
    ordered = F.array_sort(F.collect_set(F.when(F.col("place") >= _PIECES, F.struct("place", "piece"))))
    joined = pieces.groupBy("doc_id", "text_hash", "form").agg(
        F.array_join(F.transform(ordered, lambda p: p["piece"]), "").alias("text"),
        F.count_if(F.col("place") == _FACTS).cast("int").alias("copies"),
    )
    return joined.select("doc_id", "form", F.explode(F.array_repeat("text", F.col("copies"))).alias("text"))


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give every piece its place in the original text, and add a row with the checksum of the output.

    Only the marks in the output tell where a piece belongs. Repeated rows have
    equal pieces, which lie side by side; one of each is followed.
    """
    current, digest, last, part = None, hashlib.sha256(), _FACTS, 0

    for batch in batches:
        keys = zip(batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist(), strict=True)
        places = batch.column("place").to_pylist()
        pieces = batch.column("piece").cast(pa.binary()).to_pylist()
        forms = batch.column("form").to_pylist()
        keep, moved, done = [], [], []
        for i, (key, place, piece) in enumerate(zip(keys, places, pieces, strict=True)):
            if key != current:
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest, last, part = key, hashlib.sha256(), _FACTS, 0
            if place == _FACTS:
                keep.append(i)
                moved.append(_FACTS)
            elif place != last:
                last = place
                digest.update(piece)
                if forms[i] != PLAIN and piece in _PART:
                    part = _PART[piece]
                else:
                    keep.append(i)
                    moved.append((part << 32) + place)
        kept = batch.take(pa.array(keep, pa.int32()))
        yield kept.set_column(kept.schema.get_field_index("place"), "place", pa.array(moved, pa.int64()))
        if done:
            yield _checksums(done, batch.schema)
    if current:
        yield _checksums([(*current, digest.hexdigest())], batch.schema)


def _checksums(done: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = ("doc_id", "text_hash", "piece")
    rows = [dict(zip(columns, row, strict=True)) | {"place": _OUTPUT} for row in done]
    return pa.RecordBatch.from_pylist(rows, schema)


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and both checksums of every document, its pieces in the order of the original text."""
    current, facts, output, digest = None, [], None, hashlib.sha256()
    names = ["doc_id", "form", "n", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]

    def table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        types = [schema.field(c).type for c in names[:5]] + [pa.string()] * 2
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    for batch in batches:
        done = []
        columns = [batch.column(c).to_pylist() for c in _COLUMNS]
        for doc_id, text_hash, form, place, piece, *counts in zip(*columns, strict=True):
            if (doc_id, text_hash) != current:
                done += [(*f, output, digest.hexdigest()) for f in facts]
                current, facts, digest = (doc_id, text_hash), [], hashlib.sha256()
            if place == _FACTS:
                facts.append((doc_id, form, *counts))
            elif place == _OUTPUT:
                output = piece
            else:
                digest.update(piece.encode())
        yield table(done, batch.schema)
    if current:
        yield table([(*f, output, digest.hexdigest()) for f in facts], batch.schema)


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Rearrange every text for infilling, restore it from the result, and return the checksums of both.

    Returns ``doc_id``, ``form``, units ``n``, ``prefix_chars``, ``middle_chars``,
    ``output_sha256`` and ``restored_sha256``. ``joined_texts(cut_documents(...))`` gives the
    outputs themselves. A unit is a run of letters A to Z in either case or one
    other character. ``plain_percent`` of the documents stay as they are, and of
    the rest ``spm_percent`` put the suffix before the prefix.

    Texts that are null or empty or hold a mark stay plain, and have null
    ``prefix_chars`` and ``middle_chars`` like all plain ones. Rows without
    ``doc_id`` draw from an empty id. Repeated rows give repeated results. Other
    columns are not read.
    """
    pieces = cut_documents(documents, seed, plain_percent, spm_percent)
    schema = pieces.schema
    key = schema["doc_id"].dataType.simpleString()
    placed = pieces.mapInArrow(_follow, schema).sortWithinPartitions("doc_id", "text_hash", "place")
    return placed.mapInArrow(
        _restore,
        f"doc_id {key}, form string, n bigint, prefix_chars bigint, middle_chars bigint, "
        "output_sha256 string, restored_sha256 string",
    )

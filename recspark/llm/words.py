"""Words of a batch of texts as NumPy arrays, for operators that run on Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words are compared by 64-bit hashes, so a table of
words needs no strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _randoms(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


_WEIGHTS = _randoms(1 << 12)


def hash_runs(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte runs that lie end to end in ``data``; no run is empty.

    Each byte is multiplied with a random number of its place in the run, so two
    different runs agree with a chance below 2**-56.
    """
    if not len(lengths):
        return np.zeros(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    longest = int(lengths.max())
    weights = _WEIGHTS if longest <= len(_WEIGHTS) else _randoms(longest)
    sums = np.add.reduceat(weights[place] * (data.astype(np.uint64) + np.uint64(1)), starts)
    return mix(sums + lengths.astype(np.uint64))


@dataclass
class Texts:
    """UTF-8 bytes of texts laid end to end; text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per text of one value per byte."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def read_texts(column: pa.Array) -> Texts:
    """Bytes of a string column; a null counts as an empty text."""
    filled = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, ends, data = filled.buffers()
    if not len(filled) or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64))
    offsets = np.frombuffer(ends, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    return Texts(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, to bound the arrays made from them.

    A longer text is a slice of its own, never cut.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
    for start, end in zip(edges, edges[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


@dataclass
class Words:
    """Words in text order: byte ``start`` and ``end``, number of their text, and hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    def counts(self, texts: int) -> np.ndarray:
        return np.bincount(self.text, minlength=texts)


def find_words(texts: Texts, lower: bool = True) -> Words:
    """Words of every text, hashed in lower case (A-Z only) unless told otherwise."""
    inside = ~IS_SPACE[texts.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(inside))]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    data = (LOWER[texts.data] if lower else texts.data)[inside]
    return Words(start, end, np.searchsorted(texts.offsets, start, "right") - 1, hash_runs(data, end - start))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start word and hash of every run of ``size`` words that lies in one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    combined = words.hash[:n].copy()
    for i in range(1, size):
        combined = mix(combined * np.uint64(3)) + words.hash[i : i + n]
    start = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    return start, mix(combined[start])


@dataclass
class Lines:
    """Lines in text order: byte ``start`` and ``end`` (without the line feed) and number of their text."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def find_lines(texts: Texts) -> Lines:
    """Texts split at line feeds; an empty text is one empty line."""
    feeds = np.flatnonzero(texts.data == 10)
    start = np.sort(np.concatenate([texts.offsets[:-1], feeds + 1]))
    end = np.sort(np.concatenate([texts.offsets[1:], feeds]))
    return Lines(start, end, np.repeat(np.arange(len(texts.lengths)), texts.sums(texts.data == 10) + 1))


def within(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that agree only inside one text."""
    return mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))

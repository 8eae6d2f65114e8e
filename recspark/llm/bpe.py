"""Byte-pair encoding by speculation: guess tokens greedily, check their borders, merge only where a check fails.

A word's tokens are first guessed by taking the longest token at every
position. The guess is what merging would give exactly when no merge would
have crossed a border between neighbours, which is tested for all borders of
all new words at once. Words with a crossed border are merged step by step.
Words are encoded once per task and looked up afterwards.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from recspark.llm.words import slices

_END = "Ā"  # stands for the end-of-word mark; bytes are written as the characters U+0000 to U+00FF
_NEVER = np.iinfo(np.int64).max
_MOST_CACHED = 200_000


def _byte_characters() -> dict[str, str]:
    """The character that vocabulary files write for each byte, mapped to the byte: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class WordBpe:
    """A lower-casing word-level BPE vocabulary read from the JSON text of a tokenizer file."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        characters = _byte_characters()

        def inner(token: str) -> str:
            end = token.endswith(suffix) and token != suffix
            return "".join(characters[c] for c in (token[: -len(suffix)] if end else token)) + _END * end

        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = [""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for name, i in chain(vocabulary.items(), self.special.items()):
            self.names[i] = name
        size = len(self.names)
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.made = np.full(size, -1)  # the place in the merge list at which a token arises
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for place, (a, b) in enumerate(model["merges"]):
            first, second, token = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.merges[first, second] = place, token
            self.left[token], self.right[token], self.made[token] = first, second, place
        codes = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(codes)
        self.codes, self.places = codes[order], np.array([p for p, _ in self.merges.values()], np.int64)[order]
        ids = {inner(name): i for name, i in vocabulary.items() if name not in self.special}
        self.symbols = {name: i for name, i in ids.items() if self.made[i] < 0}
        self.ids = {name: i for name, i in ids.items() if i in self._reachable()}
        self.longest = max(map(len, self.ids))
        words = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(words)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.cache: dict[str, tuple[int, ...]] = {}

    def _reachable(self) -> set[int]:
        """Tokens that merging their own text arrives at; a guess may use no others."""
        if not hasattr(self, "_found"):
            made = np.flatnonzero(self.made >= 0)
            made = made[np.argsort(self.made[made])]
            holds = self.borders_hold(self.left[made], self.right[made], self.made[made])
            self._found = set(np.flatnonzero(self.made < 0).tolist())
            for token, ok in zip(made.tolist(), holds.tolist(), strict=True):
                if ok and int(self.left[token]) in self._found and int(self.right[token]) in self._found:
                    self._found.add(token)
        return self._found

    def _place(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Place of the merge of each pair in the merge list, or ``_NEVER``."""
        code = a * len(self.names) + b
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[at] == code, self.places[at], _NEVER)

    def borders_hold(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge crosses the border between tokens ``a`` and ``b`` before the merge at ``until``.

        Undoes the merges of both tokens, latest first. At every step the parts
        at the border exist together until one of them is merged away; a merge
        of the two that comes earlier would have crossed the border. Of equal
        merges the left one comes first.
        """
        holds = np.ones(len(a), bool)
        left_until = np.full(len(a), _NEVER) if until is None else until.copy()
        right_until = left_until.copy()
        row, x, y = np.arange(len(a)), a.copy(), b.copy()
        while len(row):
            place = self._place(x, y)
            crossed = (place < left_until) & (place <= right_until) & (place != _NEVER)
            holds[row[crossed]] = False
            x_made, y_made = self.made[x], self.made[y]
            go = ~crossed & ((x_made >= 0) | (y_made >= 0))
            undo_x = x_made > y_made
            left_until, right_until = np.where(undo_x, x_made, left_until)[go], np.where(undo_x, right_until, y_made)[go]
            x, y = np.where(undo_x, self.right[x], x)[go], np.where(undo_x, y, self.left[y])[go]
            row = row[go]
        return holds

    def guess(self, word: str) -> list[int]:
        """The longest token at every position; empty if that leads nowhere."""
        found, at, n = [], 0, len(word)
        while at < n:
            for end in range(min(n, at + self.longest), at, -1):
                if end != n - 1 and (token := self.ids.get(word[at:end])) is not None:
                    found.append(token)
                    at = end
                    break
            else:
                return []
        return found

    def merge(self, word: str) -> list[int]:
        """Exact merging: always the first merge of the list, leftmost first, in time n log n."""
        tokens = [self.symbols[c] for c in word[:-2]] + [self.symbols[word[-2:]]]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            if 0 <= i and after[i] < len(tokens):
                pair = tokens[i], tokens[after[i]]
                if pair in self.merges:
                    heapq.heappush(queue, (self.merges[pair][0], i, *pair, self.merges[pair][1]))

        for i in range(len(tokens)):
            offer(i)
        while queue:
            _, i, first, second, token = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != first or j >= len(tokens) or tokens[j] != second:
                continue
            tokens[i], tokens[j], after[i] = token, -1, after[j]
            if after[j] < len(tokens):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: Iterable[str]) -> None:
        """Put the tokens of new words into the cache."""
        new = list(words)
        inner = [w.encode("utf-8", "replace").decode("latin-1") + _END for w in new]
        guesses = [self.guess(w) for w in inner]
        flat = np.fromiter(chain.from_iterable(guesses), np.int64)
        word = np.repeat(np.arange(len(new)), [len(g) for g in guesses])
        inside = np.flatnonzero(word[1:] == word[:-1])
        failed = {i for i, g in enumerate(guesses) if not g}
        failed.update(word[inside[~self.borders_hold(flat[inside], flat[inside + 1])]].tolist())
        for i, w in enumerate(new):
            self.cache[w] = tuple(self.merge(inner[i]) if i in failed else guesses[i])

    def split(self, text: str) -> list[str]:
        """Words of a text in composed lower case; special tokens stand for themselves."""
        if "<|" not in text:
            return self._split(text)
        parts = self.specials.split(text)
        return list(chain.from_iterable([p] if p in self.special else self._split(p) for p in parts))

    def _split(self, text: str) -> list[str]:
        # Capital sigma becomes the same small letter wherever it stands.
        return self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of every text."""
        split = [self.split(t) for t in texts]
        if len(self.cache) > _MOST_CACHED:
            self.cache.clear()
        self.cache.update({name: (i,) for name, i in self.special.items()})
        self.encode_words(set(chain.from_iterable(split)) - self.cache.keys())
        return [list(chain.from_iterable(map(self.cache.__getitem__, words))) for words in split]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Tokens written out and joined by single spaces; the vocabulary defines no other way back."""
        names = pa.array(self.names).take(ids.values)
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names), " ")


@lru_cache(maxsize=1)
def _load(text: str) -> WordBpe:
    """The vocabulary and its cache of words, kept by a worker from task to task."""
    return WordBpe(text)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``token_ids`` and ``decoded``.

    ``tokenizer`` is the path of the tokenizer's JSON file, read here and sent
    to the tasks. A null text counts as empty and has no tokens. Repeated rows
    get equal results. Other columns are not read. What counts as a letter
    follows the Unicode tables of the installed ``regex`` package.
    """
    with open(tokenizer, encoding="utf-8") as file:
        text = file.read()
    # The size of the vocabulary file, whatever the documents hold.
    shared = documents.sparkSession.sparkContext.broadcast(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _load(shared.value)
        for batch in batches:
            for part in slices(batch):
                found = bpe.encode([t or "" for t in part.column("text").to_pylist()])
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1])))
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), ids, bpe.decode(ids)], names=["doc_id", "token_ids", "decoded"]
                )

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, token_ids array<int>, decoded string")

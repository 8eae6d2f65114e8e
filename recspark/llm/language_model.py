"""A hidden Markov language model over words, trained and scored on whole corpora.

Latent states emit symbols. The most frequent words are symbols of their own;
every other word belongs to the symbol of its ending, which emits it in
proportion to its count, with a share for unknown words as large as the
ending's number of distinct words (Witten-Bell). A word's part inside its
ending does not depend on the state, so the recursion over states runs where the
text is, and only rare words are joined with the table of counts.

Training repeats Baum-Welch: tasks sum the expected counts of their texts, and
the sums over all partitions give the next parameters. A text's probability
comes from the scaled forward recursion over its whole length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.llm.words import LOWER, find_words, mix, read_texts, slices

STATES = 8
OWN_SYMBOLS = 16_384
ENDINGS = 4_096
FREQUENT = 131_072
END = np.uint64(0x5F3759DF5F3759DF)  # the token after the last word of a text
_SEGMENT = 64


@dataclass
class Tokens:
    """Hashes, endings and text numbers of all tokens, each text closed by ``END``."""

    word: np.ndarray
    ending: np.ndarray
    text: np.ndarray
    lengths: np.ndarray


def _tokens(part: pa.RecordBatch) -> Tokens:
    texts = read_texts(part.column("text"))
    words, n = find_words(texts), len(part)
    last = LOWER[texts.data[words.end - 1]].astype(np.uint64)
    before = LOWER[texts.data[np.maximum(words.end - 2, words.start)]].astype(np.uint64)
    ending = (mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)).astype(np.int64)
    lengths = words.counts(n) + 1
    ends = np.cumsum(lengths) - 1
    place = np.ones(int(lengths.sum()), bool)
    place[ends] = False
    word, kind = np.full(len(place), END), np.zeros(len(place), np.int64)
    word[place], kind[place] = words.hash, ending
    return Tokens(word, kind, np.repeat(np.arange(n), lengths), lengths)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_tokens(part) for part in slices(batch)]
        if parts:
            word, first, n = np.unique(np.concatenate([p.word for p in parts]), return_index=True, return_counts=True)
            ending = np.concatenate([p.ending for p in parts])[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(word.view(np.int64)), pa.array(ending), pa.array(n)], names=["word", "ending", "n"]
            )


@dataclass
class Vocabulary:
    """Frequent words, sorted by hash, with their counts and symbols, and the totals of every ending."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray  # -1 for words without a symbol of their own
    ending_tokens: np.ndarray
    ending_words: np.ndarray
    tokens: int
    distinct: int

    def find(self, word: np.ndarray) -> np.ndarray:
        """Place of every word among the frequent ones, or -1."""
        if not len(self.words):
            return np.full(len(word), -1)
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        return np.where(self.words[at] == word, at, -1)

    def symbol(self, place: np.ndarray, ending: np.ndarray) -> np.ndarray:
        own = self.symbols[place] if len(self.symbols) else place
        return np.where((place >= 0) & (own >= 0), own, OWN_SYMBOLS + ending)


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Bounded tables from the counts of all words: at most ``FREQUENT`` words and ``ENDINGS`` totals."""
    level = F.floor(F.log2("n") * 64)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).toPandas()
    levels = levels.sort_values("level", ascending=False)
    fits = levels[levels["words"].cumsum() <= FREQUENT]["level"]
    chosen = counts.where(level >= (int(fits.min()) if len(fits) else 1 << 20)).toPandas()
    chosen = chosen.sort_values(["n", "word"], ascending=False, ignore_index=True)
    chosen["symbol"] = np.where(chosen.index < OWN_SYMBOLS, chosen.index, -1)
    sums = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    tokens, words = np.zeros(ENDINGS), np.zeros(ENDINGS)
    tokens[sums["ending"]], words[sums["ending"]] = sums["n"], sums["words"]
    total, distinct = int(tokens.sum()), int(words.sum())
    own = chosen[chosen["symbol"] >= 0]
    np.subtract.at(tokens, own["ending"].to_numpy(np.int64), own["n"].to_numpy(float))
    np.subtract.at(words, own["ending"].to_numpy(np.int64), 1.0)
    hashes = chosen["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    columns = (chosen[c].to_numpy(np.int64)[order] for c in ("n", "symbol"))
    return Vocabulary(hashes[order], *columns, tokens, np.maximum(words, 1), total, distinct)


@dataclass
class Parameters:
    """First-state, transition and emission probabilities; emissions are indexed by symbol, then state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _first_parameters(vocabulary: Vocabulary, seed: int) -> tuple[Parameters, np.ndarray]:
    usual = np.zeros(OWN_SYMBOLS + ENDINGS)
    own = vocabulary.symbols >= 0
    usual[vocabulary.symbols[own]] = vocabulary.counts[own]
    usual[OWN_SYMBOLS:] = vocabulary.ending_tokens + vocabulary.ending_words
    usual /= usual.sum()
    emit = usual[:, None] * np.exp(np.random.default_rng(seed).normal(size=(len(usual), STATES)))
    move = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(move, 0.9)
    return Parameters(np.full(STATES, 1 / STATES), move, emit / emit.sum(0)), usual


def expected_counts(symbol: np.ndarray, lengths: np.ndarray, p: Parameters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected emissions, transitions and first states of texts cut into segments of ``_SEGMENT`` tokens."""
    segments = -(-lengths // _SEGMENT)
    begin = (np.cumsum(segments) - segments) * _SEGMENT
    place = np.arange(len(symbol)) + np.repeat(begin - (np.cumsum(lengths) - lengths), lengths)
    none = len(p.emit)
    table = np.full(int(segments.sum()) * _SEGMENT, none)
    table[place] = symbol
    table = table.reshape(-1, _SEGMENT).T
    likely = np.vstack([p.emit, np.ones(STATES)])[table]
    forward, scale = np.empty_like(likely), np.empty(table.shape)
    state = np.broadcast_to(p.start, likely[0].shape)
    for t in range(_SEGMENT):
        state = (state if t == 0 else state @ p.move) * likely[t]
        scale[t] = state.sum(1)
        state = state / scale[t][:, None]
        forward[t] = state
    moves = np.zeros((STATES, STATES))
    after = np.ones_like(likely[0])
    emitted = np.empty_like(likely)
    for t in range(_SEGMENT - 1, -1, -1):
        emitted[t] = forward[t] * after
        ahead = likely[t] * after / scale[t][:, None]
        if t:
            real = table[t] != none
            moves += forward[t - 1][real].T @ ahead[real]
        after = ahead @ p.move.T
    flat = table.ravel()
    sums = [np.bincount(flat, emitted[..., k].ravel(), none + 1)[:none] for k in range(STATES)]
    return np.stack(sums, 1), moves * p.move, emitted[0].sum(0)


def train(documents: DataFrame, vocabulary: Vocabulary, rounds: int = 5, seed: int = 1) -> Parameters:
    """Baum-Welch over all ``documents``; every round sums one bounded table over the partitions."""
    parameters, usual = _first_parameters(vocabulary, seed)
    names = [f"s{k}" for k in range(STATES)]
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], p: Parameters = parameters) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(p.emit) + STATES + 1, STATES))
            for batch in batches:
                for part in slices(batch):
                    tokens = _tokens(part)
                    symbol = vocabulary.symbol(vocabulary.find(tokens.word), tokens.ending)
                    total += np.vstack(expected_counts(symbol, tokens.lengths, p))
            seen = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen), *(pa.array(total[seen, k]) for k in range(STATES))], names=["row", *names]
            )

        sums = documents.select("text").mapInArrow(expect, "row bigint, " + ", ".join(f"{n} double" for n in names))
        found: pd.DataFrame = sums.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
        total = np.zeros((len(usual) + STATES + 1, STATES))
        total[found["row"]] = found[names]
        emit = total[: len(usual)] + usual[:, None]
        move, start = total[len(usual) : -1] + 0.1, total[-1] + 0.1
        parameters = Parameters(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    return parameters


def log_likelihood(symbol: np.ndarray, lengths: np.ndarray, p: Parameters) -> np.ndarray:
    """Natural log probability of every text's symbols, by the scaled forward recursion over all of it."""
    order = np.argsort(-lengths, kind="stable")
    begin, size = (np.cumsum(lengths) - lengths)[order], lengths[order]
    running = len(order) - np.searchsorted(size[::-1], np.arange(int(size[0]) if len(size) else 0), "right")
    total, state = np.zeros(len(order)), np.broadcast_to(p.start, (len(order), STATES))
    for t, n in enumerate(running.tolist()):
        state = (state[:n] if t == 0 else state[:n] @ p.move) * p.emit[symbol[begin[:n] + t]]
        scale = state.sum(1)
        state = state / scale[:, None]
        total[:n] += np.log(scale)
    result = np.empty(len(order))
    result[order] = total
    return result


def score_documents(documents: DataFrame, held_out: Column, rounds: int = 5) -> DataFrame:
    """Train on the documents outside ``held_out`` and score every one.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one unigram) and ``score``,
    both as log10 probabilities of the whole text. Words compare in lower case
    (A-Z). A null or empty text has the end token alone. Repeated rows get equal
    results. Without training text all words are unknown.
    """
    marked = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = marked.where(~F.col("held_out")).select("text")
    counts = training.mapInArrow(_count, "word bigint, ending bigint, n bigint")
    counts = counts.groupBy("word", "ending").agg(F.sum("n").alias("n")).checkpoint()
    vocabulary = build_vocabulary(counts)
    parameters = train(training, vocabulary, rounds)
    # Tables of bounded size, sent once to every executor.
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, parameters))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, p = shared.value
        inside = v.ending_tokens + v.ending_words
        for batch in batches:
            for part in slices(batch, size=1 << 22):
                tokens = _tokens(part)
                place = v.find(tokens.word)
                symbol = v.symbol(place, tokens.ending)
                known = place >= 0
                n = np.where(known, v.counts[place] if len(v.counts) else 0, 0)
                base = np.log10(n + 1)
                shared_symbol = symbol >= OWN_SYMBOLS
                part_of = np.where(shared_symbol, np.log10(np.maximum(n, 1)) - np.log10(inside[tokens.ending]), 0)
                rare = np.flatnonzero(~known)
                lengths = np.bincount(tokens.text[rare], minlength=len(part))
                ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
                unknown = np.log10(v.ending_words[tokens.ending[rare]])

                def per_text(x: np.ndarray, text: np.ndarray = tokens.text, rows: int = len(part)) -> np.ndarray:
                    return np.bincount(text, x, rows)

                columns = {
                    "row": part.column("row"),
                    "n_tokens": pa.array(tokens.lengths),
                    "known": pa.array(per_text(known).astype(np.int64)),
                    "base": pa.array(per_text(base)),
                    "model": pa.array(
                        log_likelihood(symbol, tokens.lengths, p) / np.log(10) + per_text(part_of)
                    ),
                    "rare": pa.ListArray.from_arrays(ends, pa.array(tokens.word[rare].view(np.int64))),
                    "unknown": pa.ListArray.from_arrays(ends, pa.array(unknown.astype(np.float32))),
                    "doc_id": part.column("doc_id"),
                    "held_out": part.column("held_out"),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    key = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        "row bigint, n_tokens bigint, known bigint, base double, model double, rare array<bigint>, "
        f"unknown array<float>, doc_id {key}, held_out boolean"
    )
    # The checkpoint fixes the row numbers before they are used as a key.
    scored = marked.withColumn("row", F.monotonically_increasing_id()).mapInArrow(score, schema).checkpoint()
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("unknown").alias("unknown"))))
    seen = rare.join(counts.select("word", "n"), "word", "left")
    added = seen.groupBy("row").agg(
        F.count("n").alias("more"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_base"),
        F.sum(F.coalesce(F.log10("n"), "unknown")).alias("more_model"),
    )
    zero = F.lit(0)
    smoothing = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return scored.join(added, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more", zero)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero) - F.col("n_tokens") * smoothing).alias("base_score"),
        (F.col("model") + F.coalesce("more_model", zero)).alias("score"),
    )

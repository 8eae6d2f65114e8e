"""Quality rules: simple text measures and a likelihood ratio against trusted documents.

Runs of four bytes are hashed into ``BUCKETS`` buckets. Their counts over all
documents and over trusted ones give two multinomial distributions. A document
scores the mean log ratio of the two over its runs, so long and short texts
compare, and is kept when it reaches a threshold that nearly all trusted
documents reach by counts that they are not part of.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.llm.words import IS_SPACE, Texts, find_lines, find_words, hash_runs, read_texts, slices, windows, within

GRAM = 4
BUCKETS = 1 << 16
# Bits that stand for the ids of trusted documents, and how many of them Spark packs into one value.
ID_BITS = 1 << 27
_PART_BITS = 1 << 15
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
}


@dataclass(frozen=True)
class Rules:
    """Limits of the simple measures: fewest words, and most percent of words in repeated three-word runs."""

    least_words: int = 50
    most_repeat_percent: int = 50


@dataclass(frozen=True)
class QualityModel:
    """Log ratio (trusted over raw) per bucket, and the least mean ratio of a kept document."""

    ratios: np.ndarray
    threshold: float
    rules: Rules


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the run that starts at each byte, and whether the run lies inside one text."""
    n = len(texts.data)
    inside = np.ones(n, bool)
    for back in range(1, GRAM):
        inside[np.maximum(texts.offsets[1:] - back, texts.offsets[:-1])[texts.lengths > 0]] = False
    run = np.zeros(n, np.uint32)
    for i in range(min(GRAM, n)):
        run[: n - i] |= texts.data[i:].astype(np.uint32) << np.uint32(8 * i)
    return (run * np.uint32(0x9E3779B1)) >> np.uint32(16), inside


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The measures of every text; words and lines compare exactly, case included."""
    n, data = len(texts.lengths), texts.data
    words = find_words(texts, lower=False)
    inside = ~IS_SPACE[data]
    lines = find_lines(texts)
    word_bytes = np.concatenate([[0], np.cumsum(inside)])
    full = word_bytes[lines.end] > word_bytes[lines.start]
    lengths = lines.end - lines.start
    kept = data[data != 10][np.repeat(full, lengths)]
    text = lines.text[full]
    _, first = np.unique(within(hash_runs(kept, lengths[full]), text), return_index=True)
    start, run = windows(words, 3)
    _, group, count = np.unique(within(run, words.text[start]), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words.hash), bool)
    again = start[count[group] > 1]
    for i in range(3):
        repeated[again + i] = True
    return {
        "n_words": words.counts(n),
        "word_chars": texts.sums(inside & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.sums(_SYMBOL[data]),
        "n_dup_lines": np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n),
        "n_repeat_words": np.bincount(words.text[repeated], minlength=n),
    }


def passes_rules(measures: dict[str, np.ndarray], rules: Rules) -> np.ndarray:
    repeated = 100 * measures["n_repeat_words"] > rules.most_repeat_percent * measures["n_words"]
    return (measures["n_words"] >= rules.least_words) & ~repeated


def _score(texts: Texts, ratios: np.ndarray) -> np.ndarray:
    bucket, inside = _grams(texts)
    total = np.concatenate([[0.0], np.cumsum(np.where(inside, ratios[bucket], 0.0))])
    return (total[texts.offsets[1:]] - total[texts.offsets[:-1]]) / np.maximum(texts.lengths - GRAM + 1, 1)


def _log_ratios(good: np.ndarray, raw: np.ndarray) -> np.ndarray:
    return np.log((good + 1) / (good.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def _id_bits(df: DataFrame) -> DataFrame:
    """``df`` with ``_bit``, the place of its ``doc_id`` in a table of ``ID_BITS`` bits."""
    return df.withColumn("_bit", F.pmod(F.xxhash64(F.lit("bit"), F.col("doc_id").cast("string")), F.lit(ID_BITS)) + 1)


def with_known_ids(documents: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents whose id is in ``known``, with the other columns of ``known``.

    A table of bits, of one size however many ids there are, tells most other documents
    apart where they are read, so that their texts are not sent to the join.
    """
    marks = (
        _id_bits(known)
        .groupBy(F.bitmap_bucket_number("_bit").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("bits"))
    )
    bits = np.zeros((ID_BITS // _PART_BITS, _PART_BITS // 8), np.uint8)
    for part, found in marks.collect():  # 16 MB at most
        bits[part - 1] = np.frombuffer(found, np.uint8)
    bits = bits.reshape(-1)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("_bit").to_numpy() - 1
            marked = (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1
            yield batch.filter(pa.array(marked == 1))

    texts = _id_bits(documents.select("doc_id", "text"))
    # A merge join, since the known ids grow with the documents and would outgrow a broadcast.
    return texts.mapInArrow(likely, texts.schema).drop("_bit").join(known.hint("shuffle_merge"), "doc_id")


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs per ``part`` and bucket; ``part`` is 0, 1 or 2."""
    counts = np.zeros((3, BUCKETS), np.int64)
    for batch in batches:
        for piece in slices(batch):
            found = read_texts(piece.column("text"))
            bucket, inside = _grams(found)
            part = np.repeat(piece.column("part").to_numpy(), found.lengths)
            for i in range(3):
                counts[i] += np.bincount(bucket[inside & (part == i)], minlength=BUCKETS)
    part, bucket = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(bucket), pa.array(counts[part, bucket])], names=["part", "bucket", "n"])


def fit_quality_model(
    documents: DataFrame, trusted: DataFrame, lost_share: float = 0.005, rules: Rules | None = None
) -> QualityModel:
    """Learn the ratios and the threshold.

    ``trusted`` holds the ``doc_id`` of documents known to be good. The raw counts
    cover every document and the trusted counts every trusted one. For the threshold,
    a hash of the id deals the trusted documents into two halves, and each is scored by
    the counts of the half that it is not in; ``lost_share`` of them miss the threshold.
    Without trusted documents every ratio is 0 and the threshold lets all pass.
    """
    rules = rules or Rules()
    half = F.pmod(F.xxhash64(F.lit("trusted"), F.col("doc_id").cast("string")), F.lit(2)).cast("int")
    known = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
    texts = documents.select("doc_id", "text")

    def grams(of: DataFrame, part: Column) -> DataFrame:
        return of.select("text", part.alias("part")).mapInArrow(_count_grams, "part bigint, bucket bigint, n bigint")

    # Part 2 counts every document, parts 0 and 1 the halves of the trusted ones.
    found = grams(texts, F.lit(2)).unionByName(grams(with_known_ids(texts, known), half))
    summed = found.groupBy("part", "bucket").agg(F.sum("n").alias("n")).toPandas()  # three rows per bucket at most
    counts = np.zeros((3, BUCKETS))
    counts[summed["part"], summed["bucket"]] = summed["n"]
    good, raw = counts[:2], counts[2]
    if not good.any():
        return QualityModel(np.zeros(BUCKETS), -np.inf, rules)
    halves = [_log_ratios(g, raw) for g in good]

    def calibrate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = read_texts(part.column("text"))
                side = part.column("_half").to_numpy(zero_copy_only=False)
                scores = np.where(side == 0, _score(found, halves[1]), _score(found, halves[0]))
                passed = passes_rules(measure(found), rules)
                columns = [part.column("doc_id").filter(pa.array(passed)), pa.array(scores[passed])]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score"])

    # Scores are small beside texts, so these are joined with the trusted ids. Rounded
    # down to four digits they take few values, whose counts fit one task.
    key = documents.schema["doc_id"].dataType.simpleString()
    scores = texts.withColumn("_half", half).mapInArrow(calibrate, f"doc_id {key}, score double").join(known, "doc_id")
    rounded = scores.groupBy((F.floor(F.col("score") * 10_000) / 10_000).alias("score")).agg(F.count("*").alias("n"))
    reached = rounded.agg(F.percentile("score", lost_share, F.col("n"))).first()[0]
    return QualityModel(_log_ratios(good.sum(axis=0), raw), -np.inf if reached is None else reached, rules)


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The measures, ``base_failed``, ``score`` and ``kept`` of every document, after its ``doc_id``.

    A null or empty text has no words and fails the rules. Repeated rows get
    equal results. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = read_texts(part.column("text"))
                found, scores = measure(texts), _score(texts, model.ratios)
                passed = passes_rules(found, model.rules)
                columns = [*(found[m].astype(np.int64) for m in MEASURES), ~passed, scores]
                columns.append(passed & (scores >= model.threshold))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, columns)],
                    names=["doc_id", *MEASURES, "base_failed", "score", "kept"],
                )

    key = documents.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"{name} {kind}" for name, kind in MEASURES.items())
    schema = f"doc_id {key}, {fields}, base_failed boolean, score double, kept boolean"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def good_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``documents`` that pass the rules and the model, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = read_texts(part.column("text"))
                kept = passes_rules(measure(texts), model.rules) & (_score(texts, model.ratios) >= model.threshold)
                yield part.filter(pa.array(kept))

    return documents.mapInArrow(run, documents.schema)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled good and not toxic; a null label is neither."""
    return labels.where((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id")

"""Whitening of embeddings with exact cross-products from packed bits.

Every component is scaled to an integer. A batch shifts each dimension to start
at zero and packs every bit of it across the rows into 64-bit words. The number
of bits that two planes share, weighted with the planes' values, gives the
cross-products of all dimensions without rounding. Spark adds them up over the
batches, and they are centred as integers before the eigenvectors are taken, so
the covariance does not depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.llm.vector_search import usable

SCALE = 64
ORIGIN = 1_000_000
_SAFE = 1 << 62


def _number(largest: int) -> type:
    """64-bit integers where all results stay below ``largest``, Python's unbounded ones otherwise."""
    return np.int64 if largest < _SAFE else object


def to_integers(vectors: np.ndarray) -> np.ndarray:
    """``floor(SCALE * c) + ORIGIN`` of every component."""
    scaled = np.floor(vectors.astype(np.float64) * SCALE)
    if np.abs(scaled).max(initial=0) >= 1 << 53:
        raise ValueError("a component is too large to be scaled to an integer exactly")
    return scaled.astype(np.int64) + ORIGIN


def cross_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of integers, exact, from the bits that each two planes share."""
    rows, width = x.shape
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    bits = max(int(shifted.max()).bit_length(), 1)
    planes = [np.packbits((shifted >> np.uint64(b) & np.uint64(1)).astype(bool).T, axis=1) for b in range(bits)]
    packed = np.stack(planes, axis=1).reshape(width * bits, -1)
    words = np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)
    number = _number(rows << (2 * bits))
    weight = np.array([1 << b for b in range(bits)] * width, dtype=number)
    found = np.zeros((width, width), dtype=number)
    starts = np.arange(0, width * bits, bits)
    for plane in np.flatnonzero(words.any(axis=1)):
        shared = np.bitwise_count(words[plane] & words).sum(axis=1).astype(number)
        found[plane // bits] += weight[plane] * np.add.reduceat(weight * shared, starts)
    low, sums = low.astype(object), shifted.sum(axis=0, dtype=object)
    return found.astype(object) + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and integer matrix of the vectors of each length in a batch."""
    column = batch.column("embedding")
    lengths = np.diff(column.offsets.to_numpy())
    for width in np.unique(lengths):
        rows = np.flatnonzero(lengths == width)
        flat = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        yield rows, to_integers(flat.reshape(len(rows), width))


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cross-products of a task's vectors; a leading column of ones adds the sums and the number of rows."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, x in _matrices(batch):
            found = cross_products(np.insert(x, 0, 1, axis=1))
            totals[x.shape[1]] = totals.get(x.shape[1], 0) + found
    for width, products in totals.items():
        i, j = np.triu_indices(width + 1)
        values = pa.array(products[i, j].tolist(), pa.decimal128(38, 0))
        columns = [pa.array(np.full(len(i), width, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32))]
        yield pa.RecordBatch.from_arrays([*columns, values], names=["width", "i", "j", "product"])


@dataclass(frozen=True)
class Whitening:
    """What vectors of one length are whitened with."""

    rows: int
    sums: list[int]
    project: np.ndarray  # dimension by component, already divided by the component's deviation
    explained: np.ndarray
    identity_error: float


def _fit(products: np.ndarray, k: int) -> Whitening:
    rows, sums = int(products[0, 0]), products[0, 1:]
    centred = rows * products[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / rows**2).astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    real = values > max(values[0], 0) * len(values) * np.finfo(np.float64).eps
    values, vectors = values[real][:k], vectors[:, real][:, :k]
    project = vectors / np.sqrt(values)
    error = np.abs(project.T @ covariance @ project - np.eye(len(values))).max(initial=0)
    return Whitening(rows, [int(s) for s in sums], project, values / (np.trace(covariance) or 1), float(error))


def fit(vectors: DataFrame, k: int = 32) -> dict[int, Whitening]:
    """The whitening of the vectors of each length, from all rows of ``embedding``.

    Only the summed cross-products reach the driver, a table as wide and as long
    as a vector has dimensions, whatever the number of rows.
    """
    parts = vectors.mapInArrow(_scatter, "width int, i int, j int, product decimal(38,0)")
    found: dict[int, np.ndarray] = {}
    for width, i, j, product in parts.groupBy("width", "i", "j").agg(F.sum("product")).collect():
        table = found.setdefault(width, np.zeros((width + 1, width + 1), dtype=object))
        table[i, j] = table[j, i] = int(product)
    return {width: _fit(table, k) for width, table in found.items()}


def _whiten(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, list[int]]:
    """Whitened components, and the exact squared length of ``rows * x - sums``, of every row."""
    base = np.array([s // model.rows for s in model.sums], np.int64)
    rest = [s % model.rows for s in model.sums]
    near = x - base
    largest = (model.rows * (int(np.abs(near).max()) + 1)) ** 2 * len(rest)
    number = _number(largest)
    centred = near.astype(number) * model.rows - np.array(rest, dtype=number)
    return (centred / model.rows).astype(np.float64) @ model.project, (centred**2).sum(axis=1).tolist()


def whiten(vectors: DataFrame, k: int = 32) -> DataFrame:
    """Whitened ``embedding`` of every row of ``vectors``: uncorrelated components of variance one.

    Returns ``vec_id``, ``n`` (vectors fitted), ``deviation`` (``n`` squared times
    the squared distance from the mean, exact), ``whitened`` and ``explained``
    (each component's value, and its share of all variance), up to ``k``
    components by falling variance, and ``identity_error`` (how far the whitened
    components' covariance is from the identity).

    Vectors that are null or empty, or hold nulls or numbers that are not finite,
    take no part. Vectors of each length are fitted and whitened on their own.
    Directions without variance are left out, so equal vectors have no
    components. Repeated rows count as often as they occur; ids may be null and
    other columns are not read.
    """
    rows = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")) & (F.size("embedding") > 0))
    models = fit(rows.select("embedding"), k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _matrices(batch):
                model = models[x.shape[1]]
                whitened, deviation = _whiten(x, model)
                components = pa.array(np.arange(len(at) + 1, dtype=np.int32) * whitened.shape[1])
                columns = {
                    "vec_id": batch.column("vec_id").take(pa.array(at)),
                    "n": pa.array(np.full(len(at), model.rows)),
                    "deviation": pa.array(deviation, pa.decimal128(38, 0)),
                    "whitened": pa.ListArray.from_arrays(components, whitened.ravel()),
                    "explained": pa.ListArray.from_arrays(components, np.tile(model.explained, len(at))),
                    "identity_error": pa.array(np.full(len(at), model.identity_error)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    key = vectors.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(
        run,
        f"vec_id {key}, n bigint, deviation decimal(38,0), whitened array<double>, "
        "explained array<double>, identity_error double",
    )


def by_component(whitened: DataFrame) -> DataFrame:
    """One row per vector and component, numbered from 1.

    ``deviation`` becomes a 64-bit integer, null where it does not fit.
    """
    pair: Column = F.arrays_zip("whitened", "explained")
    return whitened.select("*", F.posexplode(pair).alias("at", "pair")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("bigint").alias("deviation"),
        "pair.whitened",
        "pair.explained",
        "identity_error",
    )

"""Whitening against direct computations with unbounded integers."""

from __future__ import annotations

import numpy as np
import pytest

from recspark.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n string, component string"


def scaled(vectors):
    return [[int(np.floor(float(c) * 64)) + 1_000_000 for c in v] for v in vectors]


@pytest.mark.parametrize("spread", [0, 1, 200, 1 << 40])
def test_cross_products_from_bits_are_exact(spread):
    rng = np.random.default_rng(1)
    x = rng.integers(-spread, spread + 1, (130, 5)) + 10**6
    want = [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j], strict=True)) for j in range(5)] for i in range(5)]
    assert whitening.cross_products(x).tolist() == want


def test_whitened_rows_match_a_direct_computation(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) / 3).astype(np.float32)
    vectors[7] = vectors[8]
    odd = [(1000, None), (1001, []), (1002, [1.0, None] * 3), (1003, [float("nan")] * 6), (1004, [float("-inf")] * 6)]
    rows = [(i, v.tolist(), "n", "c") for i, v in enumerate(vectors)] + [(i, v, None, None) for i, v in odd]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = whitening.by_component(whitening.whiten(df, k=4)).collect()
    assert len(found) == 400 * 4
    x = scaled(vectors)
    n, sums = len(x), [sum(c) for c in zip(*x, strict=True)]
    centred = np.array(x) - np.array(sums) / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    table = np.zeros((n, 4))
    for r in found:
        table[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums, strict=True))
        assert np.isclose(r.explained, values[r.component - 1] / values.sum(), rtol=1e-9)
    assert np.allclose(table.T @ table / n, np.eye(4), atol=1e-9)
    direction = np.linalg.lstsq(centred, table, rcond=None)[0] * np.sqrt(values[:4])
    assert np.allclose(covariance @ direction, direction * values[:4], atol=1e-6)


def test_each_length_is_whitened_on_its_own(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=2 + i % 2).tolist(), None, None) for i in range(60)]
    found = {r.vec_id: r for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {len(r.whitened) for i, r in found.items() if i % 2} == {3}
    assert {(r.n, len(r.whitened)) for i, r in found.items() if not i % 2} == {(30, 2)}


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25], None, None) for i in range(3)] + [(None, [0.5, 0.25], "a", "b")], SCHEMA)
    rows = whitening.whiten(same).collect()
    assert [(r.n, r.deviation, r.whitened) for r in rows] == [(4, 0, [])] * 4
    assert whitening.by_component(whitening.whiten(same)).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0


def test_long_sums_need_more_than_64_bits(spark):
    rows = [(i, [float(i % 2) * 2.0**40, float(i)], None, None) for i in range(10)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    x = scaled([r[1] for r in rows])
    sums = [sum(c) for c in zip(*x, strict=True)]
    assert {r.vec_id: int(r.deviation) for r in found} == {
        i: sum((10 * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for i, v in enumerate(x)
    }

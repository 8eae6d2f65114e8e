"""Adjusted title scores against the dense least-squares solution."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from recspark import schemas
from recspark.operators.rater_effects import _pack, _through_users, adjusted_scores


def direct(rows, penalty):
    used = [(u, i, r) for u, i, r, _ in rows if np.isfinite(r) and r != -1]
    names = sorted({("i", i) for _, i, _ in used} | {("u", u) for u, _, _ in used})
    place, mean = {n: k for k, n in enumerate(names)}, np.mean([r for *_, r in used])
    design = np.zeros((len(used), len(names)))
    for k, (u, i, _) in enumerate(used):
        design[k, place["i", i]] = design[k, place["u", u]] = 1
    right = design.T @ (np.array([r for *_, r in used]) - mean)
    effects = np.linalg.solve(design.T @ design + penalty * np.eye(len(names)), right)
    return {n[1]: mean + effects[k] for n, k in place.items() if n[0] == "i"}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    found = [(draw.randrange(1, 30), int(draw.random() ** 3 * 40), float(draw.randrange(1, 11)), 0) for _ in range(700)]
    odd = [(1, 90, -1.0, 0), (1, 91, float("nan"), 0), (2, 92, float("inf"), 0), (77, 93, 10.0, 0), *found[:5]]
    return found + odd


def test_scores_match_the_dense_solution(spark, scratch, rows):
    found = adjusted_scores(spark.createDataFrame(rows, schemas.USER_RATINGS), scratch).collect()
    assert {r.anime_id: r.score for r in found} == pytest.approx(direct(rows, 10), abs=1e-8)
    assert sum(r.ratings for r in found) == 706
    assert not {90, 91, 92} & {r.anime_id for r in found}


def test_no_scored_ratings_give_no_scores(spark, scratch):
    nothing = spark.createDataFrame([(1, 1, -1.0, 0)], schemas.USER_RATINGS)
    assert adjusted_scores(nothing, scratch).collect() == []


def test_a_step_needs_one_number_per_title_and_block():
    pairs = [(None, 8, 1), (None, 3, 2), (5, 3, 1), (5, 9, 4)]
    users, titles, n = (list(c) for c in zip(*pairs, strict=True))
    block = _pack(pa.table({"block": [1] * 4, "user_id": users, "anime_id": titles, "n": n}))
    way = {9: 0.5, 3: -1.0, 8: 2.0}
    found = _through_users(10.0)(block, pa.table({"anime_id": list(way), "way": list(way.values())}))
    mean = {u: sum(m * way[i] for v, i, m in pairs if v == u) / (10 + sum(m for v, _, m in pairs if v == u)) for u in users}
    direct_sums = {i: sum(m * mean[u] for u, j, m in pairs if j == i) for i in way}
    assert block.num_rows == 1 and found.num_rows == 3
    assert dict(zip(*found.to_pydict().values(), strict=True)) == pytest.approx(direct_sums)

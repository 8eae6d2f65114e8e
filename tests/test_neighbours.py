"""Similar titles by audience and by tags, against all pairs of small made-up tables."""

from __future__ import annotations

from itertools import combinations
from math import sqrt

import numpy as np
import pytest

from recspark import schemas
from recspark.operators.tag_similarity import tag_similar_items


def test_tag_similar_items_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    tags = [f"tag {i}" for i in range(12)]
    sets = {i: {tags[int(t)] for t in rng.zipf(1.5, rng.integers(1, 9)) % 12} for i in range(80)}
    # Three of five tags shared is exactly 0.6 and stays out.
    sets |= {100: set(tags[:5]), 101: set(tags[2:7]), 102: set(tags[:5])}
    rows = [(i, f"\t{t.upper()} " if i % 3 else t) for i, own in sets.items() for t in own] + [(100, " "), (999, "tag 1")]
    catalog = spark.createDataFrame([(i, "n", "t", "1", "1", "1") for i in [*sets, 100, 500]], schemas.ANIME)
    found = tag_similar_items(catalog, spark.createDataFrame(rows, schemas.ANIME_TAGS)).collect()
    want = {}
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if 25 * common**2 > 9 * len(sets[a]) * len(sets[b]):
            want[a, b] = want[b, a] = round(common / sqrt(len(sets[a]) * len(sets[b])), 12)
    assert len(found) == len(want) and (100, 101) not in want and want[100, 102] == 1
    assert {(r.anime_id, r.similar_id): round(r.score, 12) for r in found} == want

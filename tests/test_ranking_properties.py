"""Best-first lists against a direct Python ranking, with many ties."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recspark.operators.ranking import collect_ranked

_rows = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 30), st.sampled_from([-1.0, 0.0, 0.5, 2.0, 2.0, 7.25])),
    min_size=1,
    max_size=80,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow])
@given(_rows, st.sampled_from([None, 1, 3, 10]))
def test_lists_match_direct_ranking(spark, rows, k):
    df = spark.createDataFrame(rows, "key int, item bigint, score double")
    got = {r.key: [(e.item, e.score) for e in r.recs] for r in collect_ranked(df, "key", "item", "score", k).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        ranked = sorted(((item, score) for kk, item, score in rows if kk == key), key=lambda x: (-x[1], x[0]))
        want[key] = ranked if k is None else ranked[:k]
    assert got == want

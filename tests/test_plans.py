"""Physical plans of the table-level jobs: no row cross products, no per-row Python."""

from __future__ import annotations

import pytest

from recspark.plans import catalog, genres
NESTED_LOOP_ALLOWED = {"genre_matches", "genre_top_items", "monthly_counts_per_genre", "genre_popularity"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_lists_limit_before_the_shuffle(spark, small_dir):
    plan = _plan(genres.genre_top_items(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2

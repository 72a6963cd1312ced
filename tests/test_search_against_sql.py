"""The blocked exact search compared with an exhaustive DuckDB statement."""

from __future__ import annotations

import os

import pytest

from talefinder.plans import search
from talefinder.plans import search_sql as Q
from tests.conftest import bag, duck

CASES = [
    ("vector_top_k", Q.VECTOR_TOP_K_SQL),
    ("chunk_search", Q.CHUNK_SEARCH_SQL),
    ("hits_per_episode", Q.HITS_PER_EPISODE_SQL),
    ("hit_counts", Q.HIT_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_search_matches_sql(spark, data_dir, scale, name, sql):
    root = os.path.join(data_dir, scale)
    df = getattr(search, name)(spark, root)
    cols, expected = duck(root, sql)
    assert df.columns == cols
    got, exp = bag(df.collect()), bag(expected)
    assert got == exp, (list((got - exp).items())[:5], list((exp - got).items())[:5])

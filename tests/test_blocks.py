"""The exact search's blocks: independent of row order, bounded, and with bounded results."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd

from talefinder.operators import knn


def _blocks(spark, rows, n_blocks):
    df = spark.createDataFrame(rows, "filename string, chunk_id int, model string, dim int, vec array<float>")
    out = knn.item_blocks(df.coalesce(1), n_blocks).collect()
    return Counter((r.filename, r.chunk_id, tuple(r.vec), r.cblock) for r in out)


def test_same_rows_in_another_order_get_the_same_blocks(spark):
    rows = [("a.mp3", 0, "m", 2, [1.0, 0.0])] * 40
    rows += [("a.mp3", 1, "m", 2, [0.0, 1.0]), ("b.mp3", 0, "m", 2, [0.5, 0.5]), ("b.mp3", 0, "m", 2, [0.5, 0.6])]
    first = _blocks(spark, rows, 8)
    again = _blocks(spark, list(reversed(rows)), 8)
    assert first == again
    assert sum(first.values()) == len(rows)
    # Forty copies of one chunk spread over several blocks rather than one.
    assert len({b for (f, c, _, b) in first if (f, c) == ("a.mp3", 0)}) > 1


def test_ties_never_widen_a_cells_result():
    # Twenty thousand equal vectors: only the first five by file name and chunk come back.
    n = 20_000
    items = pd.DataFrame({"filename": [f"{i:05d}.mp3" for i in reversed(range(n))], "chunk_id": 0, "vec": [np.array([1.0, 0.0])] * n})
    asked = pd.DataFrame({"qid": [7, 8], "vec": [np.array([1.0, 1.0]), np.array([0.0, 0.0])]})
    for per_file in (False, True):
        got = knn._cell_scorer(5, 0, per_file)(asked, items)
        assert list(got["qid"]) == [7] * 5 and list(got["filename"]) == [f"{i:05d}.mp3" for i in range(5)]
        assert set(got["score"]) == {0.707107}


def test_a_file_across_slices_counts_once(monkeypatch):
    monkeypatch.setattr(knn, "ITEM_SLICE", 3)
    monkeypatch.setattr(knn, "QUERY_SLICE", 1)
    rng = np.random.default_rng(3)
    vectors, queries = rng.standard_normal((40, 4)), rng.standard_normal((5, 4))
    files = [f"{i // 7}.mp3" for i in range(40)]
    items = pd.DataFrame({"filename": files, "chunk_id": range(40), "vec": list(vectors)}).sample(frac=1, random_state=1)
    got = knn._cell_scorer(3, 0, True)(pd.DataFrame({"qid": range(5), "vec": list(queries)}), items)
    cosine = queries @ vectors.T / np.linalg.norm(queries, axis=1)[:, None] / np.linalg.norm(vectors, axis=1)
    for q in range(5):
        best = pd.Series(cosine[q]).groupby(files).max().round(6).sort_values(ascending=False)[:3]
        assert list(zip(best.index, best)) == [(r.filename, r.score) for r in got[got["qid"] == q].itertuples()]


def test_grid_bounds_blocks_and_fills_the_cluster():
    q, c = knn.grid(1_000_000, 10_000_000, 8)
    assert 1_000_000 / q <= knn.BLOCK_ROWS and 10_000_000 / c <= knn.BLOCK_ROWS
    q, c = knn.grid(6_000, 6_000, 8)
    assert (q, c) == (4, 4)
    assert knn.grid(1, 10, 8) == (1, 1) and knn.grid(0, 0, 8) == (1, 1)

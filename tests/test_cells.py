"""Scoring one cell of the exact search: later slices are filtered first, and nothing is lost by it."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from talefinder.operators import knn


@pytest.mark.parametrize("per_file", [True, False])
def test_filtered_slices_lose_nothing(monkeypatch, per_file):
    monkeypatch.setattr(knn, "ITEM_SLICE", 500)
    draw = np.random.default_rng(7)
    x = draw.normal(size=(4_000, 16)).astype(np.float32)
    x[3_000:3_050] = x[:50]  # copies under later names tie and come after
    q = np.concatenate([x[:200], draw.normal(size=(300, 16)).astype(np.float32)])
    names = np.array([f"f{i // 3:05d}" for i in range(len(x))], dtype=object)
    items = pd.DataFrame({"filename": names, "chunk_id": np.arange(len(x), dtype=np.int32), "vec": list(x)})
    dense = []  # slices that are scored in full
    monkeypatch.setattr(knn, "_best", lambda s, k, best=knn._best: (dense.append(s.shape), best(s, k))[1])
    got = knn._cell_scorer(5, 0, per_file)(pd.DataFrame({"qid": np.arange(len(q)), "vec": list(q)}), items)
    exact = q.astype(float) @ x.T.astype(float) / np.outer(*(np.linalg.norm(m.astype(float), axis=1) for m in (q, x)))
    want = pd.DataFrame({"qid": np.repeat(np.arange(len(q)), len(x)), "filename": np.tile(names, len(q)), "score": exact.ravel().round(6)})
    if per_file:
        want = want.groupby(["qid", "filename"], as_index=False)["score"].max()
    order = {"by": ["qid", "score", "filename"], "ascending": [True, False, True], "kind": "stable"}
    want = want.sort_values(**order).groupby("qid").head(5)
    got = got.sort_values(**order)
    assert got["filename"].tolist() == want["filename"].tolist()
    assert np.allclose(got["score"], want["score"], atol=1e-9)
    assert len(dense) == 1  # the first slice alone


def test_only_a_short_first_slice_is_scored_in_full(monkeypatch):
    monkeypatch.setattr(knn, "ITEM_SLICE", 512)
    draw, dense = np.random.default_rng(5), []
    monkeypatch.setattr(knn, "_best", lambda s, k, best=knn._best: (dense.append(s.shape), best(s, k))[1])
    x, q = draw.normal(size=(3_000, 16)), draw.normal(size=(100, 16))
    items = pd.DataFrame({"filename": "one.mp3", "chunk_id": np.arange(len(x)), "vec": list(x)})
    knn._cell_scorer(5, 0, False)(pd.DataFrame({"qid": np.arange(len(q)), "vec": list(q)}), items)
    assert dense == [(100, 64)]


def test_a_request_with_few_matches_is_filtered_like_others(monkeypatch):
    monkeypatch.setattr(knn, "ITEM_SLICE", 512)
    dense = []
    monkeypatch.setattr(knn, "_best", lambda s, k, best=knn._best: (dense.append(s.shape), best(s, k))[1])
    items = pd.DataFrame({"filename": [f"{i:04d}.mp3" for i in range(3_000)], "chunk_id": 0, "vec": [[1, 2]] * 2_999 + [[3, 4]]})
    got = knn._cell_scorer(5, 64, False)(pd.DataFrame({"qid": [1, 2], "vec": [[3], [9]]}), items)
    assert got[["qid", "filename", "score"]].values.tolist() == [[1, "2999.mp3", 0.707107]]
    assert len(dense) == 1

"""Hashed-token search compared with a brute force in Python."""

from __future__ import annotations

import math
import os

import pytest

from talefinder.operators import search as S
from talefinder.plans import search as plans
from talefinder.sources.tables import read_table
from tests.test_changefeed import py_latest, py_replay
from tests.test_functions import _py_buckets

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0                　"


def brute(queries, docs, k=5):
    out = {}
    doc_buckets = [(f, set(_py_buckets(t))) for f, t in docs if t is not None]
    for qid, qt in queries:
        qb = set(_py_buckets(qt))
        scored = []
        for f, db in doc_buckets:
            shared = len(qb & db)
            if shared:
                scored.append((round(shared / math.sqrt(len(qb) * len(db)), 6), f))
        scored.sort(key=lambda x: (-x[0], x[1].encode()))
        out[qid] = [(f, s) for s, f in scored[:k]]
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_search_text(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    ch = read_table(spark, root, "clean_changes")
    docs = [(r[0], r[3]) for r in py_latest(py_replay([tuple(x) for x in ch.collect()]))]
    req = read_table(spark, root, "search_requests")
    qs = [(r.query_id, r.query_text) for r in req.collect() if r.query_text.strip(WS)]
    exp = brute(qs, docs)
    got = {}
    for r in plans.search_episodes_text(spark, root).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.filename, r.score))
    for qid, hits in exp.items():
        mine = [(f, s) for _, f, s in sorted(got.get(qid, []))]
        assert mine == hits, qid


def test_answer_one_query_blank_and_case(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    ch = read_table(spark, root, "clean_changes")
    assert S.answer_one(spark, " 　\t", ch).count() == 0
    a = [tuple(r) for r in S.answer_one(spark, "A KIS MOZDONY", ch).collect()]
    b = [tuple(r) for r in S.answer_one(spark, "a kis mozdony", ch).collect()]
    assert a == b and 0 < len(a) <= 5
    assert [r[0] for r in a] == list(range(1, len(a) + 1))


def test_lexical_relevance(spark):
    import datetime as dt

    from talefinder.sources.tables import CHANGE_SCHEMA

    t0 = dt.datetime(2026, 2, 1)
    # Made-up clean transcripts and search requests for the test.
    changes = spark.createDataFrame(
        [("a.mp3", "1", "1", "a kis mozdony a ködben", t0, "insert", 1, t0), ("b.mp3", "1", "2", "egy híd", t0, "insert", 1, t0)],
        CHANGE_SCHEMA,
    )
    req = spark.createDataFrame([(1, t0, "kis mozdony", None, None)], "query_id long, asked_at timestamp, query_text string, query_embedding array<float>, model_id string")
    hits = spark.createDataFrame([(1, 1, "a.mp3", 0.9), (1, 2, "b.mp3", 0.5), (1, 3, "gone.mp3", 0.1)], "query_id long, rank int, filename string, score double")
    got = {r.filename: (r.coverage, r.relevant) for r in S.lexical_relevance(req, hits, changes).collect()}
    assert got == {"a.mp3": (1.0, True), "b.mp3": (0.0, False), "gone.mp3": (0.0, False)}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_chunk_index_matches_python(spark, data_dir, scale):
    import re

    root = os.path.join(data_dir, scale)
    ch = read_table(spark, root, "clean_changes")
    ws = "[" + re.escape(WS) + "]+"
    exp = []
    for f, _, _, text, _ in py_latest(py_replay([tuple(x) for x in ch.collect()])):
        if text is None:
            continue
        words = [w for w in re.split(ws, text) if w]
        for i, s in enumerate(range(0, max(len(words) - 32, 1), 96) if words else []):
            chunk = " ".join(words[s : s + 128])
            exp.append((f, i, chunk, tuple(_py_buckets(chunk))))
    got = [(r.filename, r.chunk_id, r.chunk_text, tuple(r.buckets)) for r in plans.chunk_index(spark, root).collect()]
    assert sorted(got, key=str) == sorted(exp, key=str)

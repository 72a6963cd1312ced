"""Change-feed replay compared with a row-by-row replay in Python."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from talefinder.operators import changefeed as CF
from talefinder.sources.tables import CHANGE_SCHEMA, read_table
from tests.conftest import bag


def py_replay(rows, upto=None):
    rows = sorted(set(rows), key=lambda r: r[6])
    if upto is not None:
        rows = [r for r in rows if r[6] <= upto]
    by_v = collections.defaultdict(list)
    for r in rows:
        by_v[r[6]].append(r)
    live = collections.Counter()
    for v in sorted(by_v):
        for r in by_v[v]:
            if r[5] in ("update_preimage", "delete") and live[r[:5]] > 0:
                live[r[:5]] -= 1
        for r in by_v[v]:
            if r[5] in ("insert", "update_postimage"):
                live[r[:5]] += 1
    return +live


def py_latest(live):
    best = {}
    for row in live:
        f, s, e, t, pa = row
        key = (pa is None, -(pa.timestamp() if pa else 0), t is None, (t or "").encode())
        if f not in best or key < best[f][0]:
            best[f] = (key, row)
    return collections.Counter(v[1] for v in best.values())


T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def handmade(spark):
    def r(f, t, ct, v, pa=T0):
        return (f, "1", "2", t, pa, ct, v, T0 + dt.timedelta(hours=v))

    rows = [
        r("a.mp3", "one", "insert", 1),
        r("a.mp3", "one", "insert", 1),  # replayed read of the same change
        r("a.mp3", "one", "update_preimage", 2),
        r("a.mp3", "two", "update_postimage", 2),
        r("b.mp3", None, "insert", 1),
        r("b.mp3", None, "delete", 3),
        r("b.mp3", None, "delete", 4),  # delete of a row no longer live
        r("b.mp3", None, "insert", 5),
        r("c.mp3", "x", "insert", 2),
        r("c.mp3", "x", "insert", 3),
        r("c.mp3", "x", "delete", 3),
        r("d.mp3", "y", "delete", 1),
    ]
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


@pytest.mark.parametrize("scale", ["handmade", "sf0.01", "odd"])
@pytest.mark.parametrize("upto", [None, 2, 2000])
def test_replay(spark, data_dir, scale, upto):
    ch = handmade(spark) if scale == "handmade" else read_table(spark, os.path.join(data_dir, scale), "clean_changes")
    rows = [tuple(x) for x in ch.collect()]
    expected = py_replay(rows, upto)
    got = collections.Counter(tuple(x) for x in CF.live_rows(ch, upto).collect())
    assert got == expected
    latest = collections.Counter(tuple(x) for x in CF.current_rows(ch, upto).collect())
    assert latest == py_latest(expected)


def test_handmade_states(spark):
    got = bag(CF.live_rows(handmade(spark)).collect())
    assert sorted(k[0] for k in got.elements()) == ["a.mp3", "b.mp3", "c.mp3"]


def test_changed_rows(spark, data_dir):
    ch = read_table(spark, os.path.join(data_dir, "sf0.01"), "clean_changes")
    rows = [tuple(x) for x in ch.collect()]
    old = {r[0]: r for r in py_latest(py_replay(rows, 2000))}
    new = {r[0]: r for r in py_latest(py_replay(rows, 3000))}
    exp = set()
    for f in set(old) | set(new):
        if f not in old:
            exp.add(new[f] + ("insert",))
        elif f not in new:
            exp.add(old[f] + ("delete",))
        elif old[f] != new[f]:
            exp.add(new[f] + ("update",))
    got = {tuple(x) for x in CF.changed_rows(ch, 2000, 3000).collect()}
    assert got == exp

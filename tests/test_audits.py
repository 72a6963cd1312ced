"""Audits of cleaning, index sync and search quality against plain Python."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pytest

from talefinder.plans import reports, search
from talefinder.sources.tables import read_table
from tests.conftest import bag


@pytest.fixture(params=["odd", "sf0.001"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_index_freshness(spark, root):
    changes = read_table(spark, root, "clean_changes").select("filename", "commit_version", "commit_timestamp").collect()
    commits, synced = defaultdict(set), defaultdict(set)
    for r in changes:
        commits[r.filename].add(r.commit_version)
    for r in read_table(spark, root, "chunk_vectors").select("filename", "version").collect():
        synced[r.filename].add(r.version)
    dated = sorted({(r.commit_version, r.commit_timestamp) for r in changes})
    at = lambda version: max(t for v, t in dated if v <= version)
    expected = []
    for name, versions in commits.items():
        by = {v: min((s for s in synced[name] if s >= v), default=None) for v in versions}
        waits = [(at(dated[-1][0] if s is None else s) - at(v)).total_seconds() / 3600 for v, s in by.items()]
        expected.append((name, len(by), sum(s is None for s in by.values()), max(waits)))
    assert bag(search.index_freshness(spark, root).collect()) == bag(expected)


def test_cleaning_audit(spark, root):
    names = reports.CHARACTER_NAMES
    tokens = lambda text: {"".join(t) for t in re.findall(r"[^\W_]+", text or "")}
    phrases = {r.phrase for r in read_table(spark, root, "noise_phrases").collect() if r.phrase is not None}
    inserts = defaultdict(set)
    for r in read_table(spark, root, "clean_changes").where("change_type = 'insert'").collect():
        inserts[r.filename, r.processed_at].add(tuple(r))
    expected = []
    for r in set(map(tuple, read_table(spark, root, "raw_transcripts").collect())):
        for clean in inserts.get((r[0], r[4]), ()) if r[4] else ():
            if clean[3] is None:
                continue
            left = sorted(p for p in phrases if p in clean[3])
            lost = sorted(n for n in names if n in tokens(r[3]) - tokens(clean[3]))
            if left or lost:
                expected.append((r[0], r[4], left, lost))
    assert bag(reports.cleaning_audit(spark, root).collect()) == bag(expected)


def test_judged_search_quality(spark, root):
    hits = search.chunk_search(spark, root).checkpoint()
    grades = defaultdict(lambda: defaultdict(list))
    for r in read_table(spark, root, "search_relevance_labels").collect():
        if r.relevance is not None:
            grades[r.query_id][r.filename].append(r.relevance)
    found = defaultdict(dict)
    for r in hits.collect():
        found[r.query_id][r.filename] = r["rank"]
    expected = []
    for query, judged in grades.items():
        mean = {name: sum(g) / len(g) for name, g in judged.items()}
        ideal = sum(g / math.log2(i + 2) for i, g in enumerate(sorted(mean.values(), reverse=True)[:5]))
        dcg = sum(mean.get(name, 0) / math.log2(rank + 1) for name, rank in found[query].items())
        expected.append((query, len(found[query]), len(found[query].keys() & mean.keys()), dcg / ideal if ideal else None))
    assert bag(search.judged_search_quality(spark, root, hits).collect()) == bag(expected)


def test_display_of_hits(spark, root):
    shown = {r.filename: r for r in search.build_index(spark, root).collect()}
    hits = search.search_episodes(spark, root).collect()
    plain = search.chunk_search(spark, root).collect()
    assert Counter((r.query_id, r["rank"], r.filename, r.score) for r in hits) == Counter(map(tuple, plain))
    for r in hits:
        if (row := shown.get(r.filename)) is None:
            assert r.heading is None and r.snippet is None
            continue
        series, episode = ("?" if x is None else x for x in (row.series, row.episode))
        text = row.transcript_text
        assert r.heading == f"{series}. sorozat, {episode}. rész"
        assert r.snippet == (text if text is None or len(text) <= 450 else text[:450] + "…")


def test_series_episode_gaps(spark, root):
    present = defaultdict(set)
    for r in read_table(spark, root, "raw_transcripts").collect():
        if all(re.fullmatch("[0-9]+", x or "") and len(str(int(x))) <= 9 for x in (r.series, r.episode)):
            present[int(r.series)].add(int(r.episode))
    expected = [(s, len(e), max(e), sorted(set(range(1, max(e) + 1)) - e)) for s, e in present.items()]
    assert bag(reports.series_episode_gaps(spark, root).collect()) == bag(expected)

"""Lost episodes, similar episodes, recurring phrases and index repair against plain Python, on tables with odd rows."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from talefinder.operators.phrases import recurring_phrases
from talefinder.plans import reports, search
from talefinder.sources.tables import read_table
from tests.test_text_search import WS


@pytest.fixture(params=["odd", "sf0.01"])
def root(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


def current(spark, root) -> dict:
    """Current index entries by file name."""
    rows, top, out = read_table(spark, root, "chunk_vectors").collect(), {}, defaultdict(list)
    for r in rows:
        top[r.filename] = max(top.get(r.filename, r.version), r.version)
    for r in rows:
        if r.version == top[r.filename] and not r.deleted:
            out[r.filename].append(r)
    return out


def usable(r) -> bool:
    v = r.embedding
    return r.model_id == "embed-m2" and v is not None and len(v) == 64 and None not in v and any(v)


def test_unsearchable_episodes(spark, root):
    table = lambda name: read_table(spark, root, name).collect()
    told = lambda text: bool((text or "").strip(WS))
    entries, raw, live = current(spark, root), defaultdict(list), {r.filename: r.transcript_text for r in search.build_index(spark, root).collect()}
    for r in table("raw_transcripts"):
        raw[r.filename].append(r.transcript_text)
    cleaned = {r.filename for r in table("clean_changes")}
    files = [(r.path.rsplit("/", 1)[-1], r.length) for r in table("audio_files") if r.path is not None]
    eligible = {n for n, length in files if n.endswith(".mp3") and n[0] not in "_." and (length or 0) > 0}

    def stage(n):
        if n not in eligible:
            return "skipped"
        if n not in raw:
            return "not_transcribed"
        if not any(map(told, raw[n])):
            return "no_text"
        if n not in cleaned:
            return "not_cleaned"
        if n not in live:
            return "deleted"
        return "text_lost" if not told(live[n]) else "bad_vectors" if n in entries else "not_indexed"

    episodes = {n for n, _ in files if n.lower().endswith(".mp3") and n[0] not in "_."}
    expected = {(n, stage(n)) for n in episodes if not any(map(usable, entries[n] if n in entries else []))}
    got = search.unsearchable_episodes(spark, root).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0


def test_similar_episodes(spark, root):
    sums = {}
    for name, rows in current(spark, root).items():
        vectors = [np.array(r.embedding, float) for r in rows if usable(r)]
        total = sum((v / np.linalg.norm(v) for v in vectors), np.zeros(64))
        if total.any():
            sums[name] = total / np.linalg.norm(total)
    names = sorted(sums)
    cosines = np.stack([sums[n] for n in names]) @ np.stack([sums[n] for n in names]).T
    got = defaultdict(list)
    for r in sorted(search.similar_episodes(spark, root).collect(), key=lambda r: r["rank"]):
        got[r.filename].append((r["rank"], r.similar_filename, r.score))
    assert sorted(got) == names
    for i, name in enumerate(names):
        best = sorted((-round(cosines[i, j], 6), other) for j, other in enumerate(names) if j != i)[:5]
        assert [rank for rank, _, _ in got[name]] == list(range(1, len(best) + 1)) and name not in {n for _, n, _ in got[name]}
        assert [s for _, _, s in got[name]] == pytest.approx([-s for s, _ in best], abs=1.1e-6)
        assert all(s == pytest.approx(cosines[i, names.index(n)], abs=1e-6) for _, n, s in got[name])


def plain_phrases(rows, known, share):
    upper = lambda word: all(unicodedata.category(c) == "Lu" for c in word)
    files, told = defaultdict(set), set()
    for name, text in rows:
        if not (text or "").strip(WS):
            continue
        told.add(name)
        lines = [x for x in (line.strip(WS) for line in text.split("\n")) if x]
        if len(lines) > 1:
            files["opening", lines[0]].add(name)
            files["closing", lines[-1]].add(name)
        for line in lines:
            run = []
            for word in [*re.split(f"[{WS}]+", line), "end"]:
                if upper(word):
                    run.append(word)
                    continue
                if len(run) > 1 and max(map(len, run)) > 1:
                    files["artefact", " ".join(run)].add(name)
                run = []
    return {(*k, len(n), any(p in k[1] for p in known)) for k, n in files.items() if len(n) >= 2 and len(n) >= share * len(told)}


def test_new_noise_phrases(spark, root):
    raw = [(r.filename, r.transcript_text) for r in read_table(spark, root, "raw_transcripts").collect()]
    known = [r.phrase for r in read_table(spark, root, "noise_phrases").collect() if r.phrase is not None]
    got = reports.new_noise_phrases(spark, root).collect()
    assert {tuple(r) for r in got} == plain_phrases(raw, known, 0.01) and got


def test_runs_of_upper_case_words(spark):
    # Made-up texts with runs at the ends of lines, across lines, in mixed words and beside odd white space.
    texts = ["AB CD e\nFG\nHI JK", "x ÁB　\tC D, EF", "A B\nAB CDe FG", "aAB CD EF", "ONE " * 5000 + "TWO", "  \n ", None, "A BC\n\n"]
    rows = [(f"{i}{copy}", t) for i, t in enumerate(texts) for copy in "ab"]
    got = recurring_phrases(spark.createDataFrame(rows, "filename string, transcript_text string"), spark.createDataFrame([("CD",)], "phrase string"))
    assert {tuple(r) for r in got.collect()} == plain_phrases(rows, ["CD"], 0.01)

"""Reports whose result SQL states badly, against plain Python over the test tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from talefinder.plans import reports, search
from talefinder.sources.tables import read_table
from tests.conftest import bag

SPACE = "".join(map(chr, [*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
DIMS = {"embed-m2": 64, "embed-m1": 48}


@pytest.fixture(params=["odd", "sf0.01"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def eligible(rows):
    return [r for r in rows if (n := r.path.rsplit("/", 1)[-1]).endswith(".mp3") and n[0] not in "._" and r.length > 0]


def current(chunks):
    top = {}
    for r in chunks:
        top[r.filename] = max(top.get(r.filename, r.version), r.version)
    return [r for r in chunks if r.version == top[r.filename] and not r.deleted], top


def live(changes):
    """Live copies of each row value after the whole feed."""
    rows, by = Counter(), defaultdict(list)
    for r in {tuple(r) for r in changes}:
        by[r[6]].append(r)
    for version in sorted(by):
        for r in by[version]:
            if r[5] in ("update_preimage", "delete") and rows[r[:5]]:
                rows[r[:5]] -= 1
        rows.update(r[:5] for r in by[version] if r[5] in ("insert", "update_postimage"))
    return +rows


def vector_fault(vector, dim):
    if vector is None or None in vector:
        return "null"
    if not any(vector):
        return "zero"
    if len(vector) != dim:
        return "dimension"
    return "not_unit" if abs(math.sqrt(sum(x * x for x in vector)) - 1) > 0.001 else None


def test_audio_with_equal_content(spark, root):
    groups = defaultdict(list)
    for r in eligible(read_table(spark, root, "audio_files").collect()):
        groups[bytes(r.content)].append(r.path)
    want = [(min(p), len(p), len(c), sorted(p)) for c, p in groups.items() if len(p) > 1]
    assert bag(reports.duplicate_audio_content(spark, root).collect()) == bag(want)


def test_numbers_claimed_twice_and_gaps(spark, root):
    raw = read_table(spark, root, "raw_transcripts").collect()
    plain = lambda n: re.sub("^0+(?=[0-9])", "", n)
    best, known = {}, defaultdict(set)
    for r in raw:
        at = r.processed_at or dt.datetime.min
        order = (-(at - dt.datetime(1, 1, 1)).total_seconds(), r.processed_at is None, r.transcript_text is None, (r.transcript_text or "").encode())
        if r.filename not in best or order < best[r.filename][0]:
            best[r.filename] = (order, r)
        numbers = [plain(n) for n in (r.series or "", r.episode or "")]
        if all(re.fullmatch("[0-9]{1,9}", n) for n in numbers):
            known[int(numbers[0])].add(int(numbers[1]))
    claims = defaultdict(list)
    for name, (_, r) in best.items():
        if not {r.series, r.episode} & {None, "unknown"}:
            claims[plain(r.series), plain(r.episode)].append(name)
    want = [(*k, len(v), sorted(v, key=str.encode)) for k, v in claims.items() if len(v) > 1]
    assert bag(reports.duplicate_episode_numbers(spark, root).collect()) == bag(want)
    want = [(s, len(e), max(e), [n for n in range(1, max(e) + 1) if n not in e]) for s, e in known.items()]
    assert bag(reports.series_episode_gaps(spark, root).collect()) == bag(want)


def test_index_reports(spark, root):
    chunks = read_table(spark, root, "chunk_vectors").collect()
    now, top = current(chunks)
    assert bag(search.compact_index(spark, root).collect()) == bag((r.filename, r.chunk_id, r.model_id, r.version, r.embedding) for r in now)
    faults = [(r.filename, r.chunk_id, r.version, vector_fault(r.embedding, DIMS[r.model_id]) if r.model_id in DIMS else "model") for r in chunks if not r.deleted]
    assert bag(search.vector_validation(spark, root).collect()) == bag(f for f in faults if f[3])
    per, redo = Counter(r.filename for r in now), Counter(r.filename for r in now if r.model_id != "embed-m2" or vector_fault(r.embedding, 64))
    assert bag(search.entries_needing_reembed(spark, root).collect()) == bag((f, top[f], per[f], n) for f, n in redo.items())

    changes = read_table(spark, root, "clean_changes").collect()
    alive, clean, indexed = Counter(), {}, {r.filename for r in now}
    for row, n in live(changes).items():
        alive[row[0]] += n
    for r in changes:
        clean[r.filename] = max(clean.get(r.filename, 0), r.commit_version)
    want = []
    for f in clean.keys() | top.keys():
        if alive[f]:
            status = "missing" if f not in top else "stale" if top[f] < clean[f] else "ok"
        else:
            status = "orphan" if f in indexed else "ok"
        want.append((f, status, clean.get(f), top.get(f)))
    assert bag(search.index_consistency(spark, root).collect()) == bag(want)

    kinds, versions = defaultdict(Counter), defaultdict(set)
    for r in {tuple(r) for r in changes}:
        kinds[r[0]][r[5]] += 1
        versions[r[0]].add(r[6])
    want = [(f, k["insert"], k["update_postimage"], k["delete"], min(versions[f]), max(versions[f]), alive[f]) for f, k in kinds.items()]
    assert bag(reports.transcript_history(spark, root).collect()) == bag(want)


def test_cleaning_shrinkage(spark, root):
    raw = {tuple(r) for r in read_table(spark, root, "raw_transcripts").collect()}
    clean = defaultdict(list)
    for r in {tuple(r) for r in read_table(spark, root, "clean_changes").where("change_type = 'insert' and processed_at is not null").collect()}:
        clean[r[0], r[4]].append(r[3])
    want = []
    for name, _, _, text, at in raw:
        for after in clean.get((name, at), ()):
            a, b = None if text is None else len(text.strip(SPACE)), None if after is None else len(after)
            ratio = b / a if a and b is not None else None
            want.append((name, at, a, b, ratio, (ratio is not None and ratio < 0.5) or (b is None and bool(a))))
    assert bag(reports.cleaning_shrinkage(spark, root).where("processed_at is not null").collect()) == bag(want)


def test_distinct_queries_a_day(spark, root):
    texts, requests = defaultdict(set), Counter()
    for r in read_table(spark, root, "search_requests").collect():
        if text := re.sub(f"[{re.escape(SPACE)}]+", " ", r.query_text.strip(SPACE).lower()):
            texts[r.asked_at.date()].add(text)
            requests[r.asked_at.date()] += 1
    got = {r.day: r for r in reports.distinct_query_count(spark, root).collect()}
    assert {d: r.requests for d, r in got.items()} == requests
    assert all(abs(r.distinct_texts - len(texts[d])) <= 0.05 * len(texts[d]) and r.distinct_texts <= r.requests for d, r in got.items())

"""Fingerprint and embedding groups against brute force over all pairs, on texts and vectors made up here."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from talefinder.llm import components, simhash, vectors


def groups_of(n, pairs):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            low = min(label[i], label[j])
            changed |= label[i] != low or label[j] != low
            label[i] = label[j] = low
    return label


def slow_simhash(text, width=3):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        text = text.replace(space, " ")
    words = [w for w in text.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, i) for i in range(501, 560)]
    links = chain + star + [(7, 7), (900, 901), (901, 900), (902, 901), (None, 3)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = {i: 100 for i in range(100, 141)} | {i: 500 for i in range(500, 560)} | {900: 900, 901: 900, 902: 900}
    assert got == want


def test_components_of_no_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_code_links_join_all_near_codes():
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(60)]
    codes = {b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) for b in base for _ in range(12)} | set(range(40))
    codes = np.array(sorted(c % 2**64 for c in codes), np.uint64)
    ordered, labels = simhash.link_codes(codes, 3)
    pairs = [(i, j) for i in range(len(ordered)) for j in range(i) if (int(ordered[i]) ^ int(ordered[j])).bit_count() <= 3]
    assert labels.tolist() == groups_of(len(ordered), pairs)


def test_crowded_nodes_lose_no_link(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    codes = sorted({centre ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(5))) for _ in range(300)})
    table = spark.createDataFrame([(c,) for c in codes], "code long")
    want = groups_of(len(codes), [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3])
    for crowd in (40, 4096):
        found = dict(map(tuple, components.connected_components(simhash.fingerprint_links(table, 3, crowd)).collect()))
        assert [found.get(c, c) for c in codes] == [codes[w] for w in want]


def test_fingerprints_and_groups(spark):
    rng = random.Random(1)
    words = ["Ab", "cÉ", "dog", "x", "Straße", "a b", "日本"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 200))) for _ in range(40)]
    texts += [t.upper() if t.isascii() else t + " end" for t in texts[:10]] + [None, "", " \n\t", "one", "ONE", "two words", " "]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "again"), (None, texts[4], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted(map(tuple, simhash.simhash_groups(docs).collect()), key=str)
    codes = [slow_simhash(t) for _, t, _ in rows]
    label = groups_of(len(rows), [(i, j) for i in range(len(rows)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3])
    least = {}
    for (i, *_), of in zip(rows, label):
        least[of] = min(least.get(of, 10**9), 10**9 if i is None else i)
    signed = [c - 2**64 if c >= 2**63 else c for c in codes]
    assert got == sorted(((r[0], c, least[of]) for r, c, of in zip(rows, signed, label)), key=str)
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_long_texts_are_hashed_in_slices(monkeypatch):
    text = " ".join(str(i * i % 97) for i in range(5000))
    whole = simhash.simhash(text, 3)
    monkeypatch.setattr(simhash, "SHINGLE_SLICE", 700)
    assert simhash.simhash(text, 3) == whole == (lambda c: c - 2**64 if c >= 2**63 else c)(slow_simhash(text))


def test_vector_groups(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((120, 32))
    vectors_ = [(c + rng.standard_normal(32) * rng.choice([0.05, 0.2, 0.4])).tolist() for c in centres for _ in range(4)]
    vectors_ += vectors_[:7] + [[0.0] * 32, None, [float("nan")] * 32, [None] + [1.0] * 31, [float("inf")] * 32, [1.0, 2.0], [2.0, 4.0], [3e-30, 0.0], [1e30, 0.0]]
    rows = [(i, v, 0) for i, v in enumerate(vectors_)] + [(None, vectors_[0], 1)]
    unit = [None if i is None or not v or None in v or not np.isfinite(v).all() or not any(v) else np.array(v) / max(map(abs, v)) for i, v, _ in rows]
    unit = [None if u is None else u / np.linalg.norm(u) for u in unit]
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if unit[i] is not None and unit[j] is not None and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9]
    label, links = groups_of(len(rows), pairs), np.bincount(np.array(pairs).ravel(), minlength=len(rows))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")
    for block in (20, 50, 8192):
        monkeypatch.setattr(vectors, "BLOCK", block)
        got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(table).collect()}
        assert len(got) == len(rows)
        found = sum(r["n_links"] for r in got.values())
        assert 0.97 * 2 * len(pairs) <= found <= 2 * len(pairs)
        assert all(got[i]["n_links"] <= links[i] for i in range(len(vectors_)))
        assert sum(got[i]["component_id"] == label[i] for i in range(len(vectors_))) >= 0.97 * len(vectors_)
        assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values() if r["vec_id"] is not None)
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_cells_bring_near_vectors_together_and_keep_dense_groups_whole():
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    spread, dense = unit(rng.standard_normal((4000, 48))), unit(1 + rng.standard_normal((2000, 48)) * 0.01)
    near = unit(spread + rng.standard_normal(spread.shape) * 0.06)
    assert np.einsum("ij,ij->i", spread, near).min() > 0.8
    cells = vectors.fit_cells(np.concatenate([spread, dense]), 6, 0.9, 0.98)
    assert (cells(spread) == cells(near)).any(axis=1).mean() > 0.98
    assert np.unique(cells(spread)[:, 0], return_counts=True)[1].max() < 1000
    assert (vectors.fit_cells(dense, 6, 0.9, 0.98)(dense) == 0).all()

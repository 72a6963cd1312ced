"""Sketches, packing, pieces, repeats and mixing against plain Python, on texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from talefinder.llm import jobs, mixing, packing, pieces, repeats, sketches

ODD = [None, "", " ", "a", "  two  spaces ", "\n\n", "ñ½ﬁ　x", "▁mark ▁", "a\0b", "🙂🙂 x", "\r\n a", "日本語テキスト 漢字", "w" * 3000]


def table(spark, rows, schema="doc_id long, text string, source string, key string, n int"):
    return spark.createDataFrame([(*r, *[None] * (5 - len(r))) for r in rows], schema)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    lines = [" ".join("".join(rng.choices("aeinrst", k=rng.randrange(1, 9))) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    return ["\n".join(rng.choices(lines, k=rng.randrange(1, 12))) for _ in range(60)] + ODD


def test_versions(spark, texts):
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(6, "same id"), (None, "no id")]
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
    got = defaultdict(list)
    for r in sketches.compare_with_edited(table(spark, rows)).collect():
        got[r["doc_id"]].append(r)
    assert sum(map(len, got.values())) == len(rows)
    for a, b in zip(order, order[1:] + order[:1]):
        key, text, after = rows[a][0], rows[a][1] or "", rows[b][1] or ""
        if 6 in (key, rows[b][0]):
            continue  # equal ids may come in either order
        r, half = got[key][0], len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        digests = [Counter(sketches._digests(t)) for t in (text, edited, after)]
        for name, other in (("near_edited", 1), ("near_next", 2)):
            total = digests[0].total() + digests[other].total()
            assert r[name] == pytest.approx(2 * (digests[0] & digests[other]).total() / total if total else 1)
        assert (r["fingerprint"] == r["edited_fingerprint"]) == (digests[0] == digests[1])
    assert sketches.compare_with_edited(table(spark, rows).limit(0)).count() == 0


def test_sketches_recover_the_differing_digests():
    old = "\n".join(f"paragraph {i}" for i in range(900))
    new = old.replace("paragraph 17\n", "").replace("paragraph 300", "changed") + "\nadded"
    a, b = sketches.Paragraphs([old]), sketches.Paragraphs([new])
    one = np.zeros(1, int)
    (gone, come), = sketches.differences(a, b, one, one)
    digest = lambda *lines: sorted(sketches._digests("\n".join(lines)))
    assert sorted(gone.tolist()) == digest("paragraph 17", "paragraph 300")
    assert sorted(come.tolist()) == digest("changed", "added")


def test_packed_rows_hold_all_texts(spark, texts):
    ranks = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    got = packing.pack_documents(table(spark, enumerate(texts)), ranks, width=64).collect()
    parts, end = defaultdict(dict), 50256
    for r in got:
        ids, place = np.frombuffer(r["token_ids"], "<u2"), np.frombuffer(r["positions"], "<u2")
        bounds = r["cumulative_lengths"]
        assert len(ids) == len(place) == 64 and (ids[bounds[-1] :] == end).all()
        for doc, start, a, b in zip(r["doc_ids"], r["starts"], bounds, bounds[1:]):
            parts[doc][start] = ids[a:b].tolist()
            assert place[a:b].tolist() == list(range(b - a))
    encode = packing.encoding(ranks)
    for i, text in enumerate(texts):
        whole = [t for _, part in sorted(parts[i].items()) for t in part]
        assert whole[-1] == end and encode.decode(whole[:-1]) == (text or "")
    assert packing.pack_documents(table(spark, []), ranks).count() == 0


def test_best_fit_takes_the_tightest_row():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 101, 500)
    free, want = [], []
    for i in np.argsort(-sizes, kind="stable"):
        fits = [f for f in free if f >= sizes[i]]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else 100) - sizes[i])
    rows = packing.best_fit(sizes, 100)
    assert sorted(i for r in rows for i in r) == list(range(500))
    assert sorted(100 - sizes[r].sum() for r in rows) == sorted(free)


def test_pieces_equal_the_models_own(spark, texts):
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = pieces.with_pieces(table(spark, enumerate(texts)), model, ids="ids", restored="key")
    assert docs.columns == ["doc_id", "text", "source", "n", "ids", "key"]
    for r in docs.withColumn("back", pieces.decode_column("ids", model)).collect():
        assert r["back"] == r["text"] and r["key"]
        if r["text"] is None:
            assert r["ids"] is None
        elif pieces.MARK not in r["text"]:
            assert r["ids"] == own.encode(r["text"])


def test_pieces_after_forgetting_words(monkeypatch, texts):
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    monkeypatch.setattr(pieces, "KEPT_WORDS", 50)
    codec, own = pieces.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in texts[:20]:
        assert codec.encode([text])[0].tolist() == own.encode(text)


@pytest.mark.parametrize("slice_bytes", [1 << 20, 700])
def test_repeats(spark, slice_bytes):
    rng = random.Random(8)
    word = lambda n: "".join(rng.choices("abcdé fgh", k=n))
    shared = [word(500), word(395), word(900)]
    texts = [word(rng.randrange(0, 900)) + rng.choice(shared) + word(rng.randrange(0, 900)) for _ in range(25)]
    texts += ["ab" * 700, "ab" * 300, word(2000), shared[0][:399], None, "", "x"]
    texts += [texts[3], texts[3][:700] + "!" + texts[3][701:], shared[2][100:600] * 2]
    rows = [*enumerate(texts), (5, texts[5])]
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    want = []
    for (key, _), d in zip(rows, data):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 399):
            if seen[d[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        want.append((key, len(d), kept, int((gone[1:] & ~gone[:-1]).sum() + gone[0])))
    got = [(r[0], r[1], bytes(r[2]), r[3]) for r in repeats.remove_repeats(table(spark, rows), slice_bytes=slice_bytes).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("pattern, size, removed", [("a", 500, 500), ("a", 400, 0), ("word ", 401, 0), ("word ", 405, 405), ("a line of some words, again\n", 655, 655)])
def test_a_lone_text_that_repeats_itself(spark, pattern, size, removed):
    before, after = "Before it.", "After it?"
    text = before + (pattern * size)[:size] + after
    kept = repeats.remove_repeats(table(spark, [(1, text), (2, "another text " + before)])).orderBy("doc_id").first()["kept"].decode()
    assert kept == (before + after if removed else text)


def test_no_texts_have_no_repeats(spark):
    assert repeats.remove_repeats(table(spark, [])).count() == 0


def slow_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        target |= {s: most * sizes[s] if s in full else level * weight[s] for s in (full or open_)}
        left -= sum(most * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def test_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRATUM", 100)
    rng = random.Random(6)
    rows = [(i, " x\t y\n" * rng.randrange(0, 60), rng.choice(["a", "a", "a", "é", "Z", "z", None, "b", "c"])) for i in range(1500)]
    rows += [(1, None, "a"), (None, "w w", "only"), (7, "", "empty")]
    docs = table(spark, rows)
    got = mixing.mix(docs).collect()
    size = lambda t: len((t or "").encode().split())
    sizes = Counter()
    for _, t, s in rows:
        sizes[s] += size(t)
    target, taken = slow_targets(sizes), Counter()
    assert len(got) == len(rows)
    for r in got:
        source = r["doc"]["source"]
        assert r["size"] == size(r["doc"]["text"]) and r["source_size"] == sizes[source]
        assert r["target"] == pytest.approx(target[source]) and 0 <= r["copies"] <= 2
        taken[source] += r["copies"] * r["size"]
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] + 120 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(7)).collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in got)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_tokenizer_folder_is_known():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])

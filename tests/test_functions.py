"""Edge cases of the column functions, checked on rows the tests build."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from talefinder.functions import embedding as E
from talefinder.functions import text as TX

NAMES = [
    ("Show, a mese S16E17 720p.mp3", "16", "17"),
    ("16_02.mp3", "16", "2"),
    ("s01e002.mp3", "1", "2"),
    ("S00E00.mp3", "0", "0"),
    ("3_4 S05E06.mp3", "5", "6"),
    ("S01E02E03.mp3", "1", "2"),
    ("2024_01_15.mp3", "2024", "1"),
    ("trains1e2.mp3", "1", "2"),
    ("x12_345y.mp3", "12", "345"),
    ("a.b.7_08.mp3", "7", "8"),
    ("S99999999999999999999E01.mp3", "99999999999999999999", "1"),
    ("S01 E02.mp3", "unknown", "unknown"),
    ("16-02.mp3", "unknown", "unknown"),
    ("intro.mp3", "unknown", "unknown"),
    ("S09E09/intro.mp3", "unknown", "unknown"),
    ("clip.1_2", "unknown", "unknown"),
    ("S١E٢.mp3", "unknown", "unknown"),
    ("file:/mnt/x/season 3/Show 04_05.mp3", "4", "5"),
    (".hidden_1_2", "1", "2"),
]


def test_episode_id(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in NAMES], "path string")
    got = {r.path: (r.s, r.e) for r in df.select("path", TX.episode_id("path").alias("x")).select("path", "x.series", "x.episode").toDF("path", "s", "e").collect()}
    for name, s, e in NAMES:
        assert got[name] == (s, e), name


def test_strip_every_whitespace_character(spark):
    rows = [(ch + "a b" + ch,) for ch in TX.WHITESPACE] + [("​a b﻿",), (None,), ("  ",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(TX.strip("t")).collect()]
    assert got == [None if r[0] is None else r[0].strip() for r in rows]


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet=st.sampled_from(list(TX.WHITESPACE) + list("ab ő😀​")), max_size=20))
def test_strip_matches_python(spark, s):
    got = spark.createDataFrame([(s,)], "t string").select(TX.strip("t")).first()[0]
    assert got == s.strip()


def test_snippet_lengths(spark):
    base = "ő😀" + "x" * 460
    rows = [(base[:n],) for n in (0, 449, 450, 451)] + [(None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(TX.snippet("t")).collect()]
    assert got[:3] == [base[:0], base[:449], base[:450]]
    assert got[3] == base[:450] + "…" and len(got[3]) == 451
    assert got[4] is None


def test_heading(spark):
    df = spark.createDataFrame([("16", "2"), (None, "3")], "s string, e string")
    got = [r[0] for r in df.select(TX.heading("s", "e")).collect()]
    assert got == ["16. sorozat, 2. rész", "?. sorozat, 3. rész"]


@pytest.mark.parametrize("n,chunks", [(0, 0), (1, 1), (128, 1), (129, 2), (224, 2), (225, 3)])
def test_word_windows_counts(spark, n, chunks):
    text = " ".join(f"w{i}" for i in range(n))
    df = spark.createDataFrame([(text,)], "t string").select(F.explode(E.word_windows("t")).alias("c"))
    rows = df.select("c.chunk_id", "c.chunk_text").collect()
    assert len(rows) == chunks
    words = text.split()
    for r in rows:
        assert r.chunk_text == " ".join(words[96 * r.chunk_id : 96 * r.chunk_id + 128])


def test_white_space_class_is_the_listed_set(spark):
    every = "".join(chr(c) for c in range(1, 0x10000) if not 0xD800 <= c <= 0xDFFF)
    df = spark.createDataFrame([(every,)], "t string").select(
        F.regexp_extract_all("t", F.lit(TX.WS_CLASS), F.lit(0)).alias("ws"),
        F.regexp_replace("t", F.lit(TX.NON_WS_CLASS), F.lit("")).alias("kept"),
    )
    row = df.first()
    assert "".join(row.ws) == TX.WHITESPACE
    assert row.kept == TX.WHITESPACE


def test_word_windows_odd_texts(spark):
    # Null and blank texts give no windows; words split on Unicode white
    # space (here U+3000, U+00A0 and U+001F) and nothing else.
    texts = [None, "", " \t\n ", "a\u3000b\u00a0c\u001fd", "x-y_z,  w"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(E.word_windows("t").alias("w"))
    got = [[(c.chunk_id, c.chunk_text) for c in r.w] for r in df.collect()]
    assert got == [[], [], [], [(0, "a b c d")], [(0, "x-y_z, w")]]


def _py_buckets(text: str, dim: int = 1024) -> list[int]:
    toks = re.findall(r"[^\W_]+", text.lower())
    return sorted({int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % dim for t in toks})


def test_token_buckets_match_python(spark):
    texts = ["A gőz, a GŐZ és a gőz!", "", "  ", "Pip 123 abc_def", "szia　világ"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(E.token_buckets("t")).collect()]
    assert got == [_py_buckets(t) for t in texts]


def test_known_bucket_value(spark):
    got = spark.createDataFrame([("gőz",)], "t string").select(
        F.conv(F.substring(F.md5("t"), 1, 8), 16, 10).cast("long")
    ).first()[0]
    assert got == 2492388332


def test_presence_vector(spark):
    df = spark.createDataFrame([([1, 5],), ([],), (None,)], "b array<int>").select(E.presence_vector("b", 8).alias("v"))
    got = [r.v for r in df.collect()]
    assert got[0] == [0.0, 1.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0]
    assert got[1] == [0.0] * 8
    assert got[2] is None


def test_chunk_transcripts_match_python(spark, data_dir):
    import os
    import re as _re

    from talefinder.plans import reports
    from talefinder.sources.tables import read_table

    root = os.path.join(data_dir, "odd")
    ws = "[" + _re.escape(TX.WHITESPACE) + "]+"
    exp = []
    for r in read_table(spark, root, "raw_transcripts").collect():
        if r.transcript_text is None:
            continue
        w = [x for x in _re.split(ws, r.transcript_text) if x]
        if not w:
            continue
        for i, s in enumerate(range(0, max(len(w) - 32, 1), 96)):
            exp.append((r.filename, r.processed_at, i, " ".join(w[s : s + 128])))
    got = [tuple(x) for x in reports.chunk_transcripts(spark, root).collect()]
    assert sorted(got, key=str) == sorted(exp, key=str)

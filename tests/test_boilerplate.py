"""Noise phrases in transcripts, against plain Python over the tables and a few made-up rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from talefinder.operators.transcripts import boilerplate_frequency, remove_boilerplate
from talefinder.sources.tables import read_table

SPACE = "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0                　"


def cleaned(text, phrases):
    if text is None:
        return None
    of = lambda kind: [p["phrase"] for p in phrases if p["kind"] == kind]
    lines = text.strip(SPACE).split("\n")
    if lines[0].strip(SPACE).startswith(tuple(of("opening"))):
        lines = lines[1:]
    if lines and lines[-1].strip(SPACE).startswith(tuple(of("closing"))):
        lines = lines[:-1]
    text = "\n".join(lines)
    for phrase in of("artefact"):
        text = re.sub(" ?" + re.escape(phrase), "", text)
    return text.strip(SPACE)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_noise_phrases(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    raw, table = read_table(spark, root, "raw_transcripts"), read_table(spark, root, "noise_phrases")
    phrases, rows = table.orderBy("phrase_id").collect(), raw.collect()
    got = Counter((r["filename"], r["transcript_text"]) for r in remove_boilerplate(raw, table).collect())
    assert got == Counter((r["filename"], cleaned(r["transcript_text"], phrases)) for r in rows)
    texts = [r["transcript_text"] for r in rows if r["transcript_text"] is not None]
    for r in boilerplate_frequency(raw, table).collect():
        phrase = next(p["phrase"] for p in phrases if p["phrase_id"] == r["phrase_id"])
        assert r["rows"] == sum(phrase in t for t in texts) and r["share"] == pytest.approx(r["rows"] / len(texts))


def test_phrases_are_taken_literally(spark):
    # Made-up phrases with pattern characters.
    table = spark.createDataFrame([(1, "artefact", r"A\E.*B"), (2, "artefact", "$1 (C)")], "phrase_id long, kind string, phrase string")
    raw = spark.createDataFrame([("a.mp3", None, r"x A\E.*B y $1 (C) AxxB")], "filename string, processed_at timestamp, transcript_text string")
    assert remove_boilerplate(raw, table).first()["transcript_text"] == "x y AxxB"

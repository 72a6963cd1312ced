"""The corpus pipeline over the small tables and a few rows made up here."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_over_odd_tables(spark, data_dir):
    docs = start = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/odd").checkpoint()
        assert docs.columns[: len(COLUMNS)] == start.columns, name
        sizes.append(docs.count())
    assert 0 < sizes[1] < sizes[0] < start.count() and sizes[2] == sizes[1] and sizes[4] == sizes[3]
    assert docs.columns == [*start.columns, "piece_ids"]


def test_one_row_of_each_group_stays(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text), (3, text.upper()), (3, text.upper()), (3, "something else altogether, with the same id"), (None, text), (9, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted((r["doc_id"], r["text"]) for r in kept.where("doc_id is not null").collect()) == [(3, text.upper()), (3, rows[3][1]), (8, "")]


def test_other_columns_pass_through_whatever_their_names(spark):
    names = ["row", "own", "first", "copies", "doc", "source_size", "target", "size", "draw", "key", "made"]
    letters = random.Random(6)
    words = ["".join(letters.choices("abcdefghij", k=6)) for _ in range(2000)]
    rows = [(i, " ".join(letters.sample(words, 40)), "en", None, 1, *range(len(names))) for i in range(12)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` int" for n in names))
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
    assert docs.columns[5:] == [*names, "piece_ids"]
    assert docs.count() and all(tuple(r)[5:-1] == tuple(range(len(names))) for r in docs.collect())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0

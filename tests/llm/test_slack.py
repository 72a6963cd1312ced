"""Packing by minimum bin slack: exact subset sums, gapless rows, ids equal to the tokenizer's."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from talefinder.llm import jobs, slack


def test_fullest_combination_is_exact():
    rng = random.Random(6)
    for _ in range(200):
        lengths, room = [rng.randrange(1, 30) for _ in range(rng.randrange(0, 9))], rng.randrange(0, 60)
        sums = {sum(some) for n in range(len(lengths) + 1) for some in itertools.combinations(lengths, n)}
        taken = slack.fullest(dict(Counter(lengths)), room)
        assert not Counter(taken) - Counter(lengths)
        assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= room)


def rows_of(packed, width):
    rows = defaultdict(list)
    for r in packed:
        rows[r["sequence_id"]].append((r["offset"], r["length"]))
    for row in rows.values():
        row.sort()
        assert row[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(row, row[1:])) and sum(row[-1]) <= width
    return rows


def test_every_piece_has_a_place(spark):
    rng = random.Random(7)
    lengths = [7] * 3000 + [rng.randrange(1, 65) for _ in range(3000)] + [64] * 50  # one length is half of all
    table = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "id long, length int, total string").repartition(5)
    packed = slack.pack(table, "id", width=64).collect()
    assert sorted((r["id"], r["length"]) for r in packed) == list(enumerate(lengths))
    assert len(rows_of(packed, 64)) <= 1.01 * sum(lengths) / 64
    again = slack.pack(table.repartition(3), "id", width=64).collect()
    assert {r["id"]: (r["sequence_id"], r["offset"]) for r in packed} == {r["id"]: (r["sequence_id"], r["offset"]) for r in again}
    assert slack.pack(table.where("false"), "id").count() == 0
    with pytest.raises(ValueError):
        slack.pack(table, "id", width=63)


def test_pieces_put_together_are_the_tokens_of_the_text(spark):
    words = random.Random(8).choices(["stone", " tree", "\n", " 42", "é", "<|endoftext|>", "  "], k=2000)
    texts = [None, "", " ", "a", "a b c", "".join(words), "again", "again", "word " * 40]
    table = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(texts)], "piece int, text string").withColumnRenamed("piece", "id")
    file = jobs.tokenizer_file("byte_bpe_50k.json")
    encode, found = Tokenizer.from_buffer(file).encode, defaultdict(list)
    pieces = slack.pack(slack.token_pieces(table, file, width=16, key="id"), "id", "piece", width=16)
    for r in pieces.orderBy(F.col("id"), "piece").collect():
        ids = np.frombuffer(r["token_ids"], "<u4").tolist()
        assert (r["piece"], r["length"]) == (len(found[r["id"]]), len(ids)) and (r["piece"] == 0 or len(ids) == 16)
        assert r["start"] == sum(map(len, found[r["id"]]))
        found[r["id"]].append(ids)
    assert {k: sum(v, []) for k, v in found.items()} == {
        i if i else None: encode(t or "", add_special_tokens=False).ids + [slack.END] for i, t in enumerate(texts)
    }

"""Token alignment against a walk along both token sequences, on texts made up here."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from talefinder.llm import alignment, jobs
from talefinder.llm.vocabulary import byte_encoding, byte_of_character

ODD = [
    None, "", " ", "a", "  two  spaces ", "\n\n", "ñ½ﬁ　x", "▁mark ▁", "a\0b", "🙂🙂 x", "\r\n a", "日本語テキスト 漢字", "<|endoftext|> <s> </s>",
    "w" * 5000, "-" * 9001 + "=-" * 300, " " * 3000, "the same text", "the same text", "don't I'LL it's",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("aeinrstéö", k=rng.randrange(1, 12))) for _ in range(80)]
    return ODD + [" ".join(rng.choices(words, k=rng.randrange(1, 300))) for _ in range(40)]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def walked(text, first, second):
    """Groups of both kinds of ids, cut wherever tokens of both end."""
    if not text:
        return []
    byte = byte_of_character()
    a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == b" " + text.encode():
        return []
    groups, here, ends, at = [], ([], []), [0, 0], [0, 0]
    while at[0] < len(a) or at[1] < len(b):
        kind = int(ends[0] > ends[1])
        token, spelled = (a, b)[kind][at[kind]]
        here[kind].append(token)
        ends[kind], at[kind] = ends[kind] + len(spelled), at[kind] + 1
        if ends[0] == ends[1]:
            groups.append(here)
            here = ([], [])
    return groups


def test_alignment(spark, texts, tokenizers):
    groups = [walked(t, *tokenizers) for t in texts]
    assert any(len(a) > 1 and len(b) > 1 for text in groups for a, b in text)
    links = [Counter(pair for a, b in text for pair in ((x, y) for x in a for y in b)) for text in groups]
    count = Counter(pair for text in links for pair in text)
    most: Counter = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    files = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, chunk string").repartition(3)
    got = alignment.with_pair_counts(alignment.aligned_texts(table, *files, key="id")).collect()
    assert len(got) == len(texts)
    for r in got:
        text, linked = groups[r["id"]], links[r["id"]]
        named = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in text)
        assert (r["groups"], r["n_groups"]) == (named, len(text))
        assert (r["n_a"], r["n_b"]) == (sum(len(a) for a, _ in text), sum(len(b) for _, b in text))
        assert r["n_links"] == linked.total()
        assert r["n_best"] == sum(n for pair, n in linked.items() if count[pair] == most[pair[0]])
        assert r["count_sum"] == sum(n * count[pair] for pair, n in linked.items())


def test_no_texts(spark):
    table = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    files = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    for rows, n in ((table, 2), (table.where("false"), 0)):
        got = alignment.with_pair_counts(alignment.aligned_texts(rows, *files, digest=True)).collect()
        assert [tuple(r)[1:] for r in got] == [(0, 0, 0, 0, "", 0, 0)] * n


def test_intervals_that_overlap_share_a_group():
    start, end = np.array([0, 4, 4, 9, 0, 7]), np.array([4, 7, 9, 10, 2, 8])
    assert alignment.coalesced(start, end).tolist() == [0, 1, 1, 2, 0, 1]
    assert alignment.coalesced(start[:0], end[:0]).tolist() == []


def test_byte_encoding_equals_the_tokenizer(texts):
    file = jobs.tokenizer_file("byte_bpe_50k.json")
    theirs, ours = Tokenizer.from_buffer(file), byte_encoding(file)
    for text in filter(None, texts):
        assert ours.encode(text, allowed_special="all") == theirs.encode(text, add_special_tokens=False).ids

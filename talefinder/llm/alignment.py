"""Alignment of two tokenizers over a corpus: which ids of one cover the text of which ids of the other.

Both token sequences of a text cover the same bytes. All tokens are sorted by
their start, with the furthest end so far beside them; where a start reaches it,
no token crosses and a new group begins. Every token of one kind in a group is
linked with every token of the other.

How many texts hold a pair of ids linked is counted in two steps: within a chunk
of texts first, so that a pair that nearly every text holds is shuffled once a
chunk. The counts come back to each chunk in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talefinder.llm.batches import hand_over_few
from talefinder.llm.held import held
from talefinder.llm.pieces import MARK, slices
from talefinder.llm.vocabulary import byte_encoding
from talefinder.session import new_work_dir

_ID_BITS = 32  # a pair is its first id, shifted, and its second


def coalesced(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each interval its group, from 0 in order of start: intervals that overlap, directly or through others, share one."""
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.empty(len(start), np.int64)
    group[order] = np.cumsum(np.r_[False, start[order][1:] >= reach[:-1]][: len(start)])
    return group


def _counted(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of ``times`` of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[new], np.add.reduceat(times[order], new) if len(new) else times[:0]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between one bound and the next."""
    return np.diff(np.r_[0, np.cumsum(values)][bounds])


class Aligner:
    """Encodes texts with a byte-level BPE file and a SentencePiece model, and groups their tokens."""

    def __init__(self, byte_file: bytes, piece_model: bytes):
        self.first, self.second = byte_encoding(byte_file), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.spelled = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        special = self.first.special_tokens_set
        ids = range(self.first.n_vocab)
        plain = set(ids) - {self.first.encode_single_token(t) for t in special}
        self.lengths = [np.array([len(self.first.decode_single_token_bytes(i)) if i in plain else 0 for i in ids]), np.array([*map(len, self.spelled)])]
        #: Every id as text with what may follow it: nothing, another id of its kind, the other kind, the next group.
        self.named = np.array([[f"{i}{mark}" for i in range(max(map(len, self.lengths)))] for mark in ("", ",", "|", ";")], object)

    def tokens(self, texts: Sequence[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both kinds for each text after a space; none if the text is null or empty, or one kind doesn't spell it."""
        first = [self.first.encode_ordinary(" " + t) if t else [] for t in texts]
        second = self.second.encode([t or "" for t in texts], num_threads=1)
        for i, text in enumerate(texts):
            if text:
                data = b" " + text.encode()
                if self.first.decode_bytes(first[i]) != data or b"".join(map(self.spelled.__getitem__, second[i])) != data:
                    first[i] = []
            if not first[i]:
                second[i] = []
        return first, second

    def align(self, texts: Sequence[str | None]) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray], list[str]]:
        """Of each text its figures; the linked pairs of all texts, with ``bounds`` between texts; the groups as text."""
        kinds = self.tokens(texts)
        ids = [np.fromiter(chain.from_iterable(kind), np.int64) for kind in kinds]
        ends = [np.cumsum(size[i]) for size, i in zip(self.lengths, ids)]
        group = coalesced(np.concatenate([e - size[i] for e, size, i in zip(ends, self.lengths, ids)]), np.concatenate(ends))
        groups = np.split(group, [len(ids[0])])
        n = [np.array([len(t) for t in kind], np.int64) for kind in kinds]
        bounds = [np.r_[0, np.cumsum(x)] for x in n]
        first_group = np.r_[groups[0], group.max(initial=-1) + 1][bounds[0]]  # no group crosses texts, and each holds both kinds

        # Equal ids in a group are taken together, so that a long run of few ids makes few pairs.
        (key_a, n_a), (key_b, n_b) = (_counted((g << _ID_BITS) | i, np.ones_like(i)) for g, i in zip(groups, ids))
        group_a, group_b = key_a >> _ID_BITS, key_b >> _ID_BITS
        in_group = np.bincount(group_b, minlength=first_group[-1])
        low, partners = (np.cumsum(in_group) - in_group)[group_a], in_group[group_a]
        one = np.repeat(np.arange(len(key_a)), partners)
        other = np.arange(len(one)) - np.repeat(np.cumsum(partners) - partners, partners) + np.repeat(low, partners)
        id_mask = (1 << _ID_BITS) - 1
        pairs, place = np.unique(((key_a[one] & id_mask) << _ID_BITS) | (key_b[other] & id_mask), return_inverse=True)
        text = np.repeat(np.arange(len(texts)), np.diff(first_group))[group_a][one]
        linked, times = _counted((text << _ID_BITS) | place, n_a[one] * n_b[other])
        links = {
            "bounds": np.searchsorted(linked >> _ID_BITS, np.arange(len(texts) + 1)), "place": linked & id_mask, "times": times,
            "pairs": pairs, "texts": np.bincount(linked & id_mask, minlength=len(pairs)),
        }
        figures = {"n_a": n[0], "n_b": n[1], "n_groups": np.diff(first_group), "n_links": _sums(times, links["bounds"])}
        return figures, links, self._named_groups(ids, groups, bounds)

    def _named_groups(self, ids: list[np.ndarray], groups: list[np.ndarray], bounds: list[np.ndarray]) -> list[str]:
        """Each text's groups, as in ``5,6|7;8|9,1``: ids of the first kind, then of the second."""
        place = np.concatenate([2 * groups[0], 2 * groups[1] + 1])
        order = np.argsort(place, kind="stable")
        place, ends = place[order], bounds[0] + bounds[1]
        mark = np.r_[np.where(place[1:] == place[:-1], 1, np.where(place[1:] >> 1 == place[:-1] >> 1, 2, 3)), 0][: len(place)]
        mark[ends[1:][np.diff(ends) > 0] - 1] = 0
        parts = self.named[mark, np.concatenate(ids)[order]].tolist()
        return ["".join(parts[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(values))


def aligned_texts(docs: DataFrame, byte_file: bytes, piece_model: bytes, key: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """Each text with the number of its tokens, groups and links, and its ``groups`` as text (or their SHA-256, as ``digest`` asks).

    A text is encoded after a space, without special tokens. One that is null or
    empty, or that the tokens of either kind don't spell, has no tokens: all its
    numbers are 0 and ``groups`` is empty. ``chunk``, ``place``, ``times``,
    ``pairs`` and ``texts`` hold the links for ``with_pair_counts``.
    """
    hand_over_few(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = held(("aligner", hash((byte_file, piece_model))), lambda: Aligner(byte_file, piece_model))
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            for part in slices(texts):
                figures, links, groups = own.align(texts[part])
                n, chunk = len(groups), chunk + 1
                if digest:
                    groups = [sha256(g.encode()).hexdigest() if g else "" for g in groups]
                whole = np.r_[0, np.full(n, len(links["pairs"]))]  # the first row has the chunk's pairs
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.slice(part.start, n), pa.array(np.full(n, chunk)), *map(pa.array, figures.values()), pa.array(groups, pa.string()),
                        *(_lists(links[c], links["bounds"]) for c in ("place", "times")), *(_lists(links[c], whole) for c in ("pairs", "texts")),
                    ],
                    ["key", "chunk", *figures, "groups", "place", "times", "pairs", "texts"],
                )

    lists = "place array<long>, times array<long>, pairs array<long>, texts array<long>"
    found = rows.mapInArrow(align, f"key long, chunk long, n_a long, n_b long, n_groups long, n_links long, groups string, {lists}")
    return found.withColumnRenamed("key", key)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, a, b, count, best)``: how many texts hold ids a and b linked, and whether no other b has a higher count with a."""
    pairs = aligned.select(F.explode(F.arrays_zip("pairs", "texts")).alias("x")).groupBy("x.pairs").agg(F.sum("x.texts").alias("count"))
    split = pairs.select(F.col("pairs").alias("pair"), F.shiftright("pairs", _ID_BITS).alias("a"), F.col("pairs").bitwiseAND((1 << _ID_BITS) - 1).alias("b"), "count")
    return split.join(split.groupBy("a").agg(F.max("count").alias("most")), "a").select("pair", "a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def _weighed(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    order = np.argsort(pairs["at"].to_numpy())  # places run from 0 without gaps
    count, best = (pairs[c].to_numpy()[order].astype(np.int64) for c in ("count", "best"))
    place, times = (texts[c].combine_chunks() for c in ("place", "times"))
    bounds = np.r_[0, np.cumsum(place.value_lengths())]
    place, times = (np.asarray(x.flatten(), np.int64) for x in (place, times))
    kept = texts.drop(["chunk", "place", "times"])
    return kept.append_column("n_best", pa.array(_sums(times * best[place], bounds))).append_column("count_sum", pa.array(_sums(times * count[place], bounds)))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """The rows of ``aligned_texts`` with ``count_sum``, the sum of the counts of a text's links, and ``n_best``, how many are their first id's best."""
    spark, path = aligned.sparkSession, f"{new_work_dir(aligned.sparkSession, 'alignment')}/texts"
    aligned.write.parquet(path)  # texts are encoded once
    aligned = spark.read.schema(aligned.schema).parquet(path)
    counts = pair_counts(aligned).select("pair", "count", "best")
    weights = aligned.select(F.col("chunk").alias("of"), F.posexplode("pairs").alias("at", "pair")).join(counts, "pair").drop("pair")
    texts = aligned.drop("pairs", "texts")
    kept = ", ".join(f"`{c}` {kind}" for c, kind in texts.drop("chunk", "place", "times").dtypes)
    return texts.groupBy("chunk").cogroup(weights.groupBy("of")).applyInArrow(_weighed, f"{kept}, n_best long, count_sum long")

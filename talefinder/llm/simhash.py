"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint bit is the majority of that bit over the hashes of a text's word
shingles. Fingerprints within a few differing bits link, and linked
fingerprints form groups.

Links are found in a hierarchical index over masked bit patterns. Its upper
nodes are patterns of exactly shared bits: split into ``distance + 2`` parts,
two fingerprints within ``distance`` bits share at least two whole parts, so
every pair meets below one of these nodes, and Spark deals the nodes out. Below
such a node, codes are sorted by Gray rank, which puts codes with few differing
bits side by side; runs of codes become nodes that hold the bits all of them
share. A search adds up the differences on its way down and drops a whole
node once they exceed the distance. A node with more codes than one task should
hold passes them on to narrower nodes (a part of the bits still open must agree
as well), so no pair is lost and no task grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from talefinder.llm.batches import hand_over_few
from talefinder.llm.components import connected_components, merge_labels
from talefinder.session import shared_dir

SHINGLE_SLICE = 1 << 16
FAN_OUT = 8
QUERY_SLICE = 256
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: str | None, width: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 if it has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < width:
        words, width = [b" ".join(words)], 1
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for start in range(0, total, SHINGLE_SLICE):
        part = words[start : start + SHINGLE_SLICE + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def simhash_column(text: Column | str, width: int = 3) -> Column:
    """Fingerprint of a text column: A-Z in lower case, words between ASCII white space."""

    @F.pandas_udf(LongType())
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in texts], dtype="int64")

    return fingerprint(text)


def hex_digits(fingerprint: Column | str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray order, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(pattern, shared bits) of the nodes, from the codes themselves up to a few top nodes."""
    every, any_ = codes, codes
    levels = [(codes, np.full(len(codes), ALL_BITS))]
    while len(every) > FAN_OUT:
        starts = np.arange(0, len(every), FAN_OUT)
        every, any_ = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(any_, starts)
        shared = ~(every ^ any_)
        levels.append((every & shared, shared))
    return levels


def link_codes(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(codes, labels): distinct codes by Gray rank, and for each the position of its group's first code."""
    codes = codes[np.argsort(gray_rank(codes))]
    levels, labels = _levels(codes), np.arange(len(codes))
    for start in range(0, len(codes), QUERY_SLICE):
        pattern, shared = levels[-1]
        query = np.repeat(np.arange(start, min(start + QUERY_SLICE, len(codes))), len(pattern))
        node = np.tile(np.arange(len(pattern)), len(query) // len(pattern))
        differing = np.bitwise_count((codes[query] ^ pattern[node]) & shared[node])
        for depth in range(len(levels) - 1, -1, -1):
            # A node whose codes all come before the query is left to their own searches.
            near = (differing <= distance) & ((node + 1) * FAN_OUT**depth > query)
            query, node, differing = query[near], node[near], differing[near]
            if depth:
                pattern, below = levels[depth - 1]
                child = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                query, known = np.repeat(query, FAN_OUT), np.repeat(levels[depth][1][node], FAN_OUT)
                differing, there = np.repeat(differing, FAN_OUT), child < len(pattern)
                query, known, differing, node = query[there], known[there], differing[there], child[there]
                differing = differing + np.bitwise_count((codes[query] ^ pattern[node]) & below[node] & ~known)
        merge_labels(labels, query, node)
    return codes, labels


def _parts(bits: list[int], n: int) -> list[int]:
    """Masks of n parts of these bit positions, as signed integers."""
    return [int(np.uint64(sum(1 << int(b) for b in part)).astype(np.int64)) for part in np.array_split(bits, n)]


def _linker(distance: int, crowd: int):
    """Links inside each node of a sorted partition, and the codes of crowded nodes to pass on."""

    def rows(codes: np.ndarray, to: np.ndarray | None, mask: int) -> pd.DataFrame:
        return pd.DataFrame({"code": codes.view(np.int64), "to": codes.view(np.int64) if to is None else to.view(np.int64), "mask": np.int64(mask)})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, key, crowded = [], None, False

        def close() -> Iterator[pd.DataFrame]:
            codes = np.concatenate(held) if held else np.empty(0, np.uint64)
            if crowded:
                yield rows(codes, None, key[0])
            elif len(codes) > 1:
                codes, labels = link_codes(codes, distance)
                moved = np.flatnonzero(labels != np.arange(len(codes)))
                if len(moved):
                    yield rows(codes[moved], codes[labels[moved]], 0)

        for batch in batches:
            mask, pattern = batch["mask"].to_numpy(), batch["pattern"].to_numpy()
            codes = batch["code"].to_numpy().view(np.uint64)
            cuts = np.flatnonzero((mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(codes)]
            # Nodes of one code link nothing; the first and last may go on in other batches.
            busy = (ends - starts > 1) | (starts == 0) | (ends == len(codes))
            for start, end in zip(starts[busy].tolist(), ends[busy].tolist()):
                if (here := (int(mask[start]), int(pattern[start]))) != key:
                    yield from close()
                    held, key, crowded = [], here, False
                held.append(codes[start:end])
                if crowded or sum(map(len, held)) > crowd:
                    crowded = True
                    yield from close()
                    held = []
        yield from close()

    return link


def fingerprint_links(codes: DataFrame, distance: int = 3, crowd: int = 4096) -> DataFrame:
    """Links ``(code, to)`` that join all fingerprints within ``distance`` bits of one another.

    ``codes`` has one column of distinct 64-bit integers. Copies of a link's
    ends are joined through other links, so a dense group costs links in
    proportion to its fingerprints, not to its pairs.
    """
    shared_dir(codes.sparkSession)
    if crowd < 1 << (distance + 2):
        raise ValueError(f"crowd must be at least {1 << (distance + 2)}: a node needs enough open bits to be split")
    name = codes.columns[0]
    roots = [int(np.int64(a | b)) for a, b in combinations(_parts(list(range(64)), distance + 2), 2)]
    keys = codes.select(F.col(name).alias("code"), F.explode(F.array(*map(F.lit, roots))).alias("mask"))

    @F.pandas_udf(ArrayType(LongType()))
    def narrower(masks: pd.Series) -> pd.Series:
        split = {m: [m | p for p in _parts([b for b in range(64) if not (m >> b) & 1], distance + 1)] for m in masks.unique().tolist()}
        return masks.map(split)

    found = None
    while True:
        keys = keys.withColumn("pattern", F.col("code").bitwiseAND(F.col("mask")))
        out = (
            keys.repartition("mask", "pattern")
            .sortWithinPartitions("mask", "pattern")
            .mapInPandas(_linker(distance, crowd), "code long, to long, mask long")
            .checkpoint()
        )
        links = out.where("mask = 0").select("code", "to")
        found = links if found is None else found.unionByName(links)
        crowded = out.where("mask != 0")
        if crowded.isEmpty():
            return found
        keys = crowded.select("code", F.explode(narrower("mask")).alias("mask"))


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, distance: int = 3) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    component_id is the smallest key reachable over links. Null and blank texts
    have fingerprint 0 and link like any other; a null key is never chosen as
    component_id unless its group has no other. Repeated rows each return one
    row; other columns of ``docs`` are not read. Empty in, empty out.
    """
    shared_dir(docs.sparkSession)
    hand_over_few(docs.sparkSession)
    signed = docs.select(F.col(key).alias("key"), simhash_column(F.col(text), width).alias("fingerprint")).checkpoint()
    firsts = signed.groupBy("fingerprint").agg(F.min("key").alias("first"))
    groups = connected_components(fingerprint_links(firsts.select("fingerprint"), distance))
    member = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = member.groupBy("component").agg(F.min("first").alias("component_id"))
    return signed.join(member.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        F.col("key").alias(key), "fingerprint", "component_id"
    )

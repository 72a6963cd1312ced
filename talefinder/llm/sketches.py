"""Document fingerprints that tell how two versions differ.

A fingerprint is an invertible Bloom lookup table of a text's paragraphs: each
paragraph's digest is added to a few cells, which hold a count, the sum of
digests and the sum of their checks. Subtracting one table from another leaves
only the paragraphs that differ, and peeling cells that hold a single digest
recovers them. A table too small for the difference fails to peel; the pair is
then compared again with tables four times as large, up to any size.

Long paragraphs count as pieces of 64 bytes from their start, so one changed
word does not make a whole long paragraph new.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 64
CELLS = 24  # of the stored fingerprint: three tables of 8
GROWTH = 4
SLICE_CHARS = 4_000_000
LAST = (1 << 63) - 1


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = x + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _digests(text: str) -> list[int]:
    lines = text.encode("utf-8", "surrogatepass").split(b"\n") if text else []
    return [xxhash.xxh64_intdigest(line[i : i + PIECE]) for line in lines for i in range(0, len(line) or 1, PIECE)]


class Paragraphs:
    """Paragraph digests of several texts, with repeats told apart."""

    def __init__(self, texts: Sequence[str]):
        each = [_digests(t) for t in texts]
        self.n = np.array([len(d) for d in each], np.int64)
        doc = np.repeat(np.arange(len(each)), self.n)
        digest = np.fromiter(chain.from_iterable(each), np.uint64, int(self.n.sum()))
        order = np.lexsort((digest, doc))
        self.doc, digest = doc[order], digest[order]
        place = np.arange(len(digest))
        new = np.r_[True, (digest[1:] != digest[:-1]) | (self.doc[1:] != self.doc[:-1])][: len(digest)]
        repeat = place - np.maximum.accumulate(np.where(new, place, 0))
        self.digest = np.where(repeat > 0, _mix(digest ^ repeat.astype(np.uint64), 7), digest)
        self.ends = np.r_[0, np.cumsum(self.n)]

    def of(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in docs, digest) of the chosen texts' paragraphs."""
        n = self.n[docs]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.ends[docs], n)
        return np.repeat(np.arange(len(docs)), n), self.digest[at]


class Tables:
    """One lookup table of ``cells`` cells for each of n texts, side by side."""

    def __init__(self, n: int, cells: int):
        self.cells, self.n = cells, n
        self.count, self.key, self.check = np.zeros(n * cells, np.int64), np.zeros(n * cells, np.uint64), np.zeros(n * cells, np.uint64)

    def add(self, doc: np.ndarray, digest: np.ndarray, sign: np.ndarray | int = 1) -> None:
        part, check = self.cells // 3, _mix(digest, 5)
        times = np.broadcast_to(np.asarray(sign, np.int64), digest.shape)
        wrap = times.view(np.uint64) if times.flags.c_contiguous else times.astype(np.uint64)
        for table in range(3):
            cell = doc * self.cells + table * part + (_mix(digest, table + 1) % np.uint64(part)).astype(np.int64)
            np.add.at(self.count, cell, times)
            np.add.at(self.key, cell, digest * wrap)
            np.add.at(self.check, cell, check * wrap)

    def minus(self, other: Tables) -> Tables:
        out = Tables(0, self.cells)
        out.n, out.count, out.key, out.check = self.n, self.count - other.count, self.key - other.key, self.check - other.check
        return out

    def rows(self, docs: np.ndarray) -> Tables:
        out = Tables(0, self.cells)
        out.n = len(docs)
        out.count, out.key, out.check = (x.reshape(-1, self.cells)[docs].ravel() for x in (self.count, self.key, self.check))
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, digest, sign) of all recovered paragraphs, and which texts came out whole. Empties the tables."""
        found, part = [], self.cells // 3
        while True:
            before = len(found)
            for table in range(3):
                # Within one of the three tables a digest has a single cell, so it is found once.
                view = self.count.reshape(-1, self.cells)[:, table * part : (table + 1) * part]
                doc, cell = np.nonzero(np.abs(view) == 1)
                cell = doc * self.cells + table * part + cell
                sign = self.count[cell]
                digest = np.where(sign > 0, self.key[cell], -self.key[cell])
                pure = np.where(sign > 0, self.check[cell], -self.check[cell]) == _mix(digest, 5)
                if pure.any():
                    found.append((doc[pure], digest[pure], sign[pure]))
                    self.add(doc[pure], digest[pure], -sign[pure])
            if len(found) == before:
                break
        left = (self.count != 0) | (self.key != 0) | (self.check != 0)
        whole = ~left.reshape(-1, self.cells).any(axis=1)
        empty = (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))
        return *(np.concatenate(x) for x in zip(*(found or [empty]))), whole

    def texts(self) -> list[str]:
        """Each table as text: 32-bit counts, 64-bit sums of digests, 32-bit sums of checks."""
        cell = np.dtype([("count", "<i4"), ("key", "<u8"), ("check", "<u4")])
        out = np.empty(len(self.count), cell)
        out["count"], out["key"], out["check"] = self.count, self.key, self.check & np.uint64(0xFFFFFFFF)
        return [base64.b85encode(row.tobytes()).decode() for row in out.reshape(-1, self.cells)]


def differences(a: Paragraphs, b: Paragraphs, left: np.ndarray, right: np.ndarray, tables: tuple[Tables, Tables] | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair (text left[i] of a, text right[i] of b): digests only in the first, only in the second."""
    out: list = [None] * len(left)
    open_, cells = np.arange(len(left)), CELLS
    while len(open_):
        if cells == CELLS and tables:
            difference = tables[0].rows(left).minus(tables[1].rows(right))
        else:
            first, second = Tables(len(open_), cells), Tables(len(open_), cells)
            first.add(*a.of(left[open_]))
            second.add(*b.of(right[open_]))
            difference = first.minus(second)
        doc, digest, sign, whole = difference.peel()
        order = np.argsort(doc, kind="stable")
        doc, digest, sign = doc[order], digest[order], sign[order]
        bounds = np.searchsorted(doc, np.arange(len(open_) + 1))
        for i in np.flatnonzero(whole).tolist():
            d, s = digest[bounds[i] : bounds[i + 1]], sign[bounds[i] : bounds[i + 1]]
            out[open_[i]] = (d[s > 0], d[s < 0])
        open_, cells = open_[~whole], cells * GROWTH
    return out


def likeness(a: Paragraphs, b: Paragraphs, left: np.ndarray, right: np.ndarray, tables: tuple[Tables, Tables] | None = None) -> np.ndarray:
    """Share of both texts' paragraphs that they have in common; 1 for two empty texts."""
    unlike = np.array([len(x) + len(y) for x, y in differences(a, b, left, right, tables)], float)
    return 1 - unlike / np.maximum(a.n[left] + b.n[right], 1)


def _compare(texts: list[str], following: list[str]) -> pd.DataFrame:
    """Fingerprints of each text and of its edited form, and how near they and the next text are."""
    half = [len(t) // 2 for t in texts]
    edited = [t[: len(t) - h] + f[:h] for t, f, h in zip(texts, following, half)]
    own, changed, after = Paragraphs(texts), Paragraphs(edited), Paragraphs(following)
    tables = []
    for p in (own, changed, after):
        tables.append(Tables(len(texts), CELLS))
        tables[-1].add(p.doc, p.digest)
    same = np.arange(len(texts))
    return pd.DataFrame({
        "n_chars": [len(t) for t in texts],
        "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited],
        "fingerprint": tables[0].texts(),
        "edited_fingerprint": tables[1].texts(),
        "near_edited": likeness(own, changed, same, same, (tables[0], tables[1])),
        "near_next": likeness(own, after, same, same, (tables[0], tables[2])),
    })


def _in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares each row with the next one of its sorted bucket; a bucket ends with its guest."""
    held: list[tuple] = []
    size = 0

    def flush() -> pd.DataFrame:
        pairs = [(a, b) for a, b in zip(held, held[1:]) if not a[2] and a[0] == b[0]]
        out = _compare([a[3] for a, _ in pairs], [b[3] for _, b in pairs])
        out.insert(0, "key", pd.array([a[1] for a, _ in pairs], dtype="Int64"))
        return out

    for batch in batches:
        keys = batch["key"].astype("Int64")
        for row in zip(batch["bucket"], (None if k is pd.NA else int(k) for k in keys), batch["guest"], batch["text"]):
            if row[2] and held and held[-1][2] and held[-1][0] == row[0]:
                continue  # the next bucket's first key is repeated; its first row counts
            held.append(row)
            size += len(row[3])
            if size > SLICE_CHARS:
                yield flush()
                held, size = held[-1:], len(row[3])
    if len(held) > 1:
        yield flush()


def compare_with_edited(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version, with their likeness.

    The edited version keeps the first half of a text (rounded up, in code
    points) and goes on with as much of the next document's start. Documents
    follow one another by ``key``, null last, and the last is followed by the
    first; rows with equal keys by a hash of their text. Null text is empty.
    A single document is followed by itself. Empty in, empty out.

    Texts are shuffled once, into ranges of keys; only the first rows of each
    range also go to the range before it.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    place = F.coalesce("key", F.lit(LAST))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(place.cast("double").alias("p")).approxQuantile("p", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    splits = [-float("inf"), *sorted({0.0, *cuts}), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="at", outputCol="bucket").transform(rows.withColumn("place", place).withColumn("at", F.col("place").cast("double")))
    # At most one row per range.
    firsts = sorted((r["bucket"], r["first"]) for r in dealt.groupBy("bucket").agg(F.min("place").alias("first")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    schema = "place long, into double"
    guests = dealt.where(F.col("place").isin(list(before))).join(F.broadcast(spark.createDataFrame(list(before.items()), schema)), "place")
    columns = ["bucket", "guest", "place", "key", "text"]
    every = dealt.withColumn("guest", F.lit(False)).select(columns).unionByName(
        guests.withColumn("bucket", F.col("into")).withColumn("guest", F.lit(True)).select(columns)
    )
    out = (
        every.repartition(ranges, "bucket")
        .sortWithinPartitions("bucket", "guest", "place", F.xxhash64("text"))
        .select("bucket", "key", "guest", "text")
        .mapInPandas(_in_order, "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    )
    return out.withColumnRenamed("key", key)

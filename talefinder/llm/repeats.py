"""Removal of passages that occur more than once anywhere in the corpus.

Every byte covered by a string of ``length`` bytes that also starts elsewhere is
removed. This is the equal-groups part of a suffix array whose suffixes are
ordered through ``length`` bytes only: a radix sort by most significant digits,
in which a group that is down to one suffix needs no further digits.

The digits get finer from pass to pass, and each pass keeps groups of two or
more. The first digit of a suffix is the least hash among the half-length
strings in its window: equal windows have equal ones, and neighbouring suffixes
mostly share it, so they are sorted as runs. The second digit is the run's whole
text. Only runs that share the first but not the second with others (the ends of
repeated passages) go on to the last digit, their single windows. Windows that
come again within one run (a short pattern said over and over) are found in the
text itself, when it is cut.

Digits are 64-bit hashes, computed by doubling over each text. Groups are formed
by Spark's shuffles; no group is gathered in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talefinder.llm.batches import hand_over_few
from talefinder.session import shared_dir

RUN = 256  # most suffixes in a run; runs cover contiguous bytes as long as it is below the length
SHORT = 64  # bytes of the strings that tell whether a text repeats itself closely
SLICE_BYTES = 1 << 20


def _join(head: np.ndarray, tail: np.ndarray, salt: int) -> np.ndarray:
    x = (head * np.uint64(0x9E3779B97F4A7C15 + 2 * salt)) ^ (tail + np.uint64(salt))
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def string_hashes(data: np.ndarray, length: int, known: dict[int, np.ndarray]) -> np.ndarray:
    """Hash of each ``length``-byte string of ``data``, from those of its two (overlapping) halves."""
    if length == 1:
        return data
    half = 1 << ((length - 1).bit_length() - 1)
    if half not in known:
        known[half] = string_hashes(data, half, known)
    h, n = known[half], len(data) - length + 1
    return _join(h[:n], h[length - half : length - half + n], length)


def _window_hashes(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(window hash, first digit) for each string of ``length`` bytes."""
    numbers, known, part = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), {}, length // 2
    least = string_hashes(numbers, part, known)
    full = string_hashes(numbers, length, known)
    width, need = 1, length - part + 1
    while 2 * width <= need:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return full, np.minimum(least[: len(full)], least[need - width : need - width + len(full)])


def _slices(text: str, length: int, size: int) -> Iterator[tuple[int, bytes]]:
    """The text's bytes in slices that overlap by one window less a byte, with their offsets."""
    data = text.encode("utf-8", "surrogatepass")
    for start in range(0, max(len(data) - length + 1, 0), size):
        yield start, data[start : start + size + length - 1]


def _runs(length: int, size: int, anchors_only: bool):
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text in zip(batch["key"], batch["text"]):
                for offset, data in _slices(text, length, size):
                    full, first = _window_hashes(data, length)
                    new = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
                    ends = np.r_[new[1:], len(first)]
                    if (ends - new > RUN).any():
                        new = np.concatenate([np.arange(a, b, RUN) for a, b in zip(new, ends)])
                        ends = np.r_[new[1:], len(first)]
                    anchor = first[new].view(np.int64)
                    if anchors_only:
                        out.append((anchor,))
                    else:
                        span = _join(full[new], full[ends - 1] + (ends - new).astype(np.uint64), 3).view(np.int64)
                        out.append((anchor, span, np.full(len(new), key, np.int64), (new + offset) * RUN + (ends - new - 1)))
                if sum(len(x[0]) for x in out[-64:]) > 100_000 or len(out) >= 4096:
                    yield pd.DataFrame(dict(zip(("anchor", "span", "key", "at"), map(np.concatenate, zip(*out)))))
                    out = []
            if out:
                yield pd.DataFrame(dict(zip(("anchor", "span", "key", "at"), map(np.concatenate, zip(*out)))))

    return runs


def _windows(length: int, size: int):
    """Single windows of the runs asked for: (hash, key, start)."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, runs in zip(batch["key"], batch["text"], batch["runs"]):
                runs = np.sort(np.asarray(runs, np.int64))
                start, n = runs // RUN, runs % RUN + 1
                for offset, data in _slices(text, length, size):
                    here = (start >= offset) & (start < offset + size)
                    if here.any():
                        full, _ = _window_hashes(data, length)
                        s, m = start[here] - offset, n[here]
                        at = np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m) + np.repeat(s, m)
                        yield pd.DataFrame({"hash": full[at].view(np.int64), "key": np.int64(key), "start": at + offset})

    return windows


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of a sorted stream whose hash occurs in more than one row."""
    held, before = None, None  # the last row so far, and the hash ahead of it
    for batch in batches:
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        h = batch["hash"].to_numpy()
        same = h[1:] == h[:-1]
        repeated = np.r_[before is not None and before == h[0], same] | np.r_[same, False]
        yield batch.loc[repeated[:-1].nonzero()[0], ["key", "start"]]
        held, before = batch.iloc[-1:], h[-2] if len(h) > 1 else before
    if held is not None and before is not None and before == held["hash"].iloc[0]:
        yield held[["key", "start"]]


def _own_repeats(text: str, length: int, size: int) -> Iterator[tuple[int, int]]:
    """[from, to) of the windows that come again within RUN bytes; others that come again in the same slice may be among them."""
    for offset, data in _slices(text, length, size):
        # Such windows overlap, so each short string in the first comes again as soon: one in every window is enough to tell.
        probes = range(0, len(data) - SHORT, length - SHORT + 1)
        if any(data.find(data[x : x + SHORT], x + 1, x + SHORT + RUN - 1) >= 0 for x in probes):
            full, _ = _window_hashes(data, length)
            order = np.argsort(full, kind="stable")
            same = full[order[1:]] == full[order[:-1]]
            at = np.sort(order[np.r_[same, False] | np.r_[False, same]])
            if len(at):
                new = np.flatnonzero(np.r_[True, np.diff(at) > 1])
                yield from zip((at[new] + offset).tolist(), (at[np.r_[new[1:], len(at)] - 1] + offset + length).tolist())


def _cut(text: Column, spans: Column, length: int, size: int) -> Column:
    """Struct of the bytes outside ``spans`` (arrays of [from, to) pairs) and the text's own close repeats, and the number of removed runs."""

    @F.pandas_udf("kept binary, n_spans long")
    def cut(texts: pd.Series, lists: pd.Series) -> pd.DataFrame:
        kept, n_spans = [], []
        for text, spans in zip(texts, lists):
            data, parts, end, n = text.encode("utf-8", "surrogatepass"), [], 0, 0
            found = [] if spans is None else [(s["from"], s["to"]) for s in spans]
            for start, to in sorted([*found, *_own_repeats(text, length, size)]):
                if start > end or not n:
                    parts.append(data[end:start])
                    n += 1
                end = max(end, to)
            kept.append(b"".join(parts) + data[end:])
            n_spans.append(n)
        return pd.DataFrame({"kept": kept, "n_spans": n_spans})

    return cut(text, spans)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``(key, n_bytes, kept, n_spans)`` for every row of ``docs``.

    ``kept`` holds the UTF-8 bytes of the text outside repeated strings (a
    character may be cut in two), ``n_spans`` counts the runs removed. Strings
    never cross texts, overlapping occurrences count, and all are judged on the
    input. Long texts are worked through in slices of ``slice_bytes``. Null text is empty; texts shorter than ``length`` stay whole. Equal
    rows are copies of one another like any other texts.
    """
    shared_dir(docs.sparkSession)
    hand_over_few(docs.sparkSession)
    if length <= RUN:
        raise ValueError(f"length must be above {RUN}")
    body = F.coalesce(text, F.lit(""))
    rows = docs.select(F.col(key).alias("id"), body.alias("text"), F.xxhash64(F.col(key), body).alias("key"))
    long_ = rows.where(F.octet_length("text") >= length).select("key", "text")
    common = long_.mapInPandas(_runs(length, slice_bytes, True), "anchor long").groupBy("anchor").count().where("count > 1").select("anchor")
    suspects = long_.mapInPandas(_runs(length, slice_bytes, False), "anchor long, span long, key long, at long").join(common, "anchor").checkpoint()

    spans = suspects.groupBy("anchor", "span").agg(F.count("*").alias("n"), F.min(F.struct("key", "at")).alias("one"))
    whole = suspects.join(spans.where("n > 1").select("anchor", "span"), ["anchor", "span"]).select(
        "key", F.floor(F.col("at") / RUN).alias("from"), (F.floor(F.col("at") / RUN) + F.col("at") % RUN + length).alias("to")
    )
    mixed = spans.groupBy("anchor").count().where("count > 1").select("anchor")
    asked = spans.join(mixed, "anchor").select("one.*").groupBy("key").agg(F.collect_list("at").alias("runs"))
    # Both joins below shuffle the same columns of the texts by the same key, so Spark does it once.
    windows = rows.join(asked, "key").select("key", "text", "runs", "id").mapInPandas(_windows(length, slice_bytes), "hash long, key long, start long")
    ends = (
        windows.repartition("hash").sortWithinPartitions("hash").mapInPandas(_repeated, "key long, start long")
        .groupBy("key", F.floor(F.col("start") / RUN)).agg(F.min("start").alias("from"), (F.max("start") + length).alias("to"))
        .select("key", "from", "to")
    )
    removed = whole.unionByName(ends).groupBy("key").agg(F.collect_set(F.struct("from", "to")).alias("spans"))
    return rows.join(removed, "key", "left").withColumn("cut", _cut(F.col("text"), F.col("spans"), length, slice_bytes)).select(
        F.col("id").alias(key), F.octet_length("text").cast("long").alias("n_bytes"), "cut.kept", "cut.n_spans"
    )

"""Packs token sequences into as few rows of fixed width as it can, by minimum bin slack over the whole corpus.

Rows are planned on lengths, not on texts. For each row, the longest piece left
goes in, and subset sums over the lengths still available find the fullest
combination for the rest of it. A combination is used as often as there are
pieces for it. There are at most as many lengths as a row has places, so the
plan is small at any corpus size; Spark counts the lengths, numbers the pieces
of each length and looks up their places in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talefinder.llm.batches import hand_over_few
from talefinder.llm.held import held
from talefinder.llm.places import numbered
from talefinder.llm.vocabulary import byte_encoding

END = 2


def fullest(available: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum is as near to ``room`` as it can be without passing it.

    Among equally full combinations, longer lengths are preferred. Bit ``s`` of a
    bitset says that some choice of the lengths so far sums to ``s``.
    """
    within, reached, before = (1 << room + 1) - 1, 1, []
    for length in sorted(available):
        if length > room:
            break
        before.append((length, reached))
        left, step = min(available[length], room // length), 1
        while left:  # 1, 2, 4, ... copies at once, and the rest
            step = min(step, left)
            reached |= reached << step * length & within
            left, step = left - step, 2 * step
    total, taken = reached.bit_length() - 1, {}
    for length, reached in reversed(before):
        for copies in range(min(available[length], total // length), -1, -1):
            if reached >> total - copies * length & 1:
                break
        if copies:
            taken[length], total = copies, total - copies * length
    return taken


def combinations(counts: dict[int, int], width: int) -> Iterator[tuple[dict[int, int], int]]:
    """(copies of each length, how many rows are filled that way) until all of ``counts`` is used up."""
    available = {length: n for length, n in counts.items() if n}
    while available:
        longest = max(available)
        rest = available | {longest: available[longest] - 1}
        taken = fullest(rest, width - longest)
        taken = {longest: taken.pop(longest, 0) + 1} | taken
        rows = min(available[length] // copies for length, copies in taken.items())
        for length, copies in taken.items():
            available[length] -= rows * copies
            if not available[length]:
                del available[length]
        yield taken, rows


def _layout(counts: dict[int, int], width: int) -> pd.DataFrame:
    """Stretches of the pieces of one length that go to equal places: the first piece's number, its row, its place, and copies a row."""
    used, first_row, out = dict.fromkeys(counts, 0), 0, []
    for taken, rows in combinations(counts, width):
        offset = 0
        for length, copies in taken.items():
            out.append((length, used[length], copies, first_row, offset))
            used[length] += rows * copies
            offset += copies * length
        first_row += rows
    return pd.DataFrame(out, columns=["length", "start", "copies", "row", "offset"], dtype="int64").sort_values(["length", "start"])


def pack(pieces: DataFrame, *order: str, width: int = 1024, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the row that each goes to and its first place there, without gaps.

    Lengths must lie between 1 and ``width``. Pieces of equal length are dealt
    out by ``order``, which should tell them apart if reruns are to agree. All
    columns pass through and are shuffled once. Only the number of pieces of each
    length, ``width`` numbers at most, comes to the driver.
    """
    rows = numbered(pieces.select(F.struct("*").alias("piece"), F.col(length).cast("long").alias("length"), *(F.col(c).alias(f"by_{c}") for c in order)), "length", *(f"by_{c}" for c in order))
    counts = {r["length"]: r["total"] for r in rows.select("length", "total").distinct().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= width:
        raise ValueError(f"lengths must lie between 1 and {width}")
    plan = _layout(counts, width)
    lengths, starts = plan["length"].to_numpy(), plan["start"].to_numpy()
    first = {int(n): int(at) for n, at in zip(*np.unique(lengths, return_index=True))}
    ends = {n: int(np.searchsorted(lengths, n, "right")) for n in first}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, at: pd.Series) -> pd.DataFrame:
        found = np.empty(len(length), np.int64)
        for n, some in at.groupby(length.to_numpy()):
            a, b = first[n], ends[n]
            found[some.index] = a + np.searchsorted(starts[a:b], some.to_numpy(), "right") - 1
        stretch = plan.iloc[found]
        row, copy = np.divmod(at.to_numpy() - stretch["start"].to_numpy(), stretch["copies"].to_numpy())
        return pd.DataFrame({"sequence_id": stretch["row"].to_numpy() + row, "offset": stretch["offset"].to_numpy() + copy * length.to_numpy()})

    return rows.withColumn("place", place("length", "at")).select("piece.*", "place.*")


def token_pieces(docs: DataFrame, byte_file: bytes, width: int = 1024, end: int = END, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text, followed by the id ``end``, in pieces of at most ``width``.

    ``byte_file`` is a byte-level BPE file of ``tokenizers``; special tokens in a
    text are read as such. Only longer texts are cut, so that all pieces but the
    first are full. Returns ``(key, piece, start, length, token_ids)``: the piece's
    number, how many ids come before it, and its ids as little-endian 32-bit
    numbers. Null text counts as empty.
    """
    hand_over_few(docs.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = held(("bytes", hash(byte_file)), lambda: byte_encoding(byte_file)).encode
        for batch in batches:
            out = []
            for at, text in enumerate(batch["text"]):
                ids = np.array(encode(text, allowed_special="all") + [end], "<u4")
                bounds = [0, *range((len(ids) - 1) % width + 1, len(ids) + 1, width)]
                out += [(at, n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            found = pd.DataFrame(out, columns=["at", "piece", "start", "length", "token_ids"])
            yield found.assign(key=batch["key"].to_numpy()[found.pop("at")])[["key", "piece", "start", "length", "token_ids"]]

    rows = docs.select(F.col(key).cast("string").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    found = rows.mapInPandas(cut, "key string, piece int, start long, length long, token_ids binary")
    return found.withColumn("key", F.col("key").cast(docs.schema[key].dataType)).withColumnRenamed("key", key)

"""Near-duplicate embeddings by collision counting on random projections.

Each vector is projected on many random lines. Two vectors at a small angle lie
close together on nearly all of them. For each vector, the number of lines is
counted on which another one falls into the window around it; pairs with enough
such collisions are checked by their exact cosine. Window and count follow from
the wanted recall, for pairs just at the threshold (closer ones collide more).

Spark deals the vectors into cells: a cell holds those that lie in the same half
of each of a few lines. One round of cells parts some pairs, so further rounds
with other lines follow until the wanted recall is reached, which is measured on
partners made at the threshold. The number of lines grows with the logarithm of
the number of vectors and cells keep their size, so the work grows far slower
than the number of pairs. Cells that are crowded nevertheless are compared in
blocks, whole.

Within a task, vectors are sorted along the first line, and only the stretch
within reach of a query can hold partners. Equal vectors are one vector with a
number of copies. A task returns counts and spanning links, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talefinder.llm.components import connected_components, merge_labels
from talefinder.session import shared_dir

LINES = 24
BLOCK = 8192  # vectors that a task compares with one another, or with as many others
SAMPLE = 4096  # vectors on which the halves of the lines and the number of rounds are fitted
QUERIES = 256
HALF_WINDOW = 1.5  # in standard deviations of the difference between two vectors at the threshold


def needed_collisions(lines: int, half_window: float, recall: float) -> int:
    """The largest count that a pair at the threshold reaches with probability ``recall`` or more."""
    p = math.erf(half_window / math.sqrt(2))
    missed, count = 0.0, 0
    while missed + (here := math.comb(lines, count) * p**count * (1 - p) ** (lines - count)) <= 1 - recall:
        missed, count = missed + here, count + 1
    return count


def unit_vectors(rows: pd.Series) -> np.ndarray:
    """Arrays of one length, scaled to norm 1."""
    vectors = np.stack(rows.to_numpy()).astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # no overflow or underflow in the norm
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_cells(some: np.ndarray, lines: int, cosine: float, recall: float) -> Callable[[np.ndarray], np.ndarray]:
    """A function from unit vectors to their cell in each round, fitted on ``some`` of them.

    Each line is cut at its median. Of three times as many lines as wanted, each
    round takes those that part the fewest vectors from a partner made at the
    threshold, and none that cuts through a dense group and parts a quarter.
    Rounds are added until ``recall`` of the vectors share a cell with theirs.
    """
    rng = np.random.default_rng(lines)
    aside = rng.standard_normal(some.shape)
    aside -= np.einsum("ij,ij->i", aside, some)[:, None] * some
    partners = cosine * some + math.sqrt(1 - cosine**2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    partners /= np.linalg.norm(partners, axis=1, keepdims=True)
    rounds, met = [], np.zeros(len(some), bool)
    while met.mean() < recall:
        along = rng.standard_normal((some.shape[1], 3 * lines))
        cuts = np.median(some @ along, axis=0)
        parted = (some @ along > cuts) != (partners @ along > cuts)
        best = np.argsort(parted.mean(axis=0))[:lines]
        best = best[parted[:, best].mean(axis=0) < 0.25]
        met |= ~parted[:, best].any(axis=1)
        rounds.append((along[:, best], cuts[best], 1 << np.arange(len(best))))
    return lambda vectors: np.stack([(vectors @ along > cuts) @ bits for along, cuts, bits in rounds], axis=1)


def near_pairs(left: np.ndarray, right: np.ndarray | None, cosine: float, recall: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i in left, j in right) of pairs with at least this cosine, some at a time; each pair once if right is None."""
    own = right is None
    right = left if own else right
    dim = left.shape[1]
    lines = np.random.default_rng(dim).standard_normal((dim, LINES))
    lines /= np.linalg.norm(lines, axis=0)
    spread = math.sqrt(2 * (1 - cosine) / dim)
    step = HALF_WINDOW * spread / 24  # a window is 24 steps to each side; 200 steps in all, so that differences can't wrap into it
    place = lambda x: np.clip(x / step + 100, 0, 200).astype(np.uint8)
    reach = math.sqrt(2 * (1 - cosine)) + 1e-9  # no pair at the threshold lies further apart on any line
    a, b = left @ lines, right @ lines
    by_a, by_b = np.argsort(a[:, 0]), np.argsort(b[:, 0])
    first_a, first_b, cells_a, cells_b = a[by_a, 0], b[by_b, 0], place(a[by_a]), np.ascontiguousarray(place(b[by_b]).T)
    need = needed_collisions(LINES, HALF_WINDOW, recall)
    for start in range(0, len(by_a), QUERIES):
        queries = slice(start, min(start + QUERIES, len(by_a)))
        lo = start if own else np.searchsorted(first_b, first_a[queries.start] - reach)
        hi = np.searchsorted(first_b, first_a[queries.stop - 1] + reach, "right")
        for at in range(lo, hi, 2048):
            stretch = slice(at, min(at + 2048, hi))
            count = np.zeros((queries.stop - queries.start, stretch.stop - stretch.start), np.uint8)
            for line in range(LINES):
                count += (cells_a[queries, line, None] - cells_b[line, None, stretch] + np.uint8(25)) <= 50
            i, j = np.nonzero(count >= need)
            i, j = i + queries.start, j + at
            if own:
                i, j = i[i < j], j[i < j]
            i, j = by_a[i], by_b[j]
            for part in range(0, len(i), 1 << 16):
                x, y = i[part : part + (1 << 16)], j[part : part + (1 << 16)]
                close = np.einsum("ij,ij->i", left[x], right[y]) >= cosine
                if close.any():
                    yield x[close], y[close]


def _compare(cosine: float, recall: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        vectors, cells, turn = unit_vectors(rows["vector"]), np.stack(rows["cells"].to_numpy()), int(rows["turn"].iloc[0])
        copies, links, labels = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64), np.arange(len(rows))
        low = rows["block"].to_numpy() == rows["low"].iloc[0]
        first, second = (labels.copy(), None) if rows["low"].iloc[0] == rows["high"].iloc[0] else (np.flatnonzero(low), np.flatnonzero(~low))
        if len(first) and (second is None or len(second)):
            for i, j in near_pairs(vectors[first], None if second is None else vectors[second], cosine, recall):
                i, j = first[i], (first if second is None else second)[j]
                new = ~(cells[i, :turn] == cells[j, :turn]).any(axis=1)  # others have met in an earlier round
                i, j = i[new], j[new]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                merge_labels(labels, i, j)
        some = np.flatnonzero(links)
        of = labels[some]
        return pd.DataFrame({
            "id": rows["id"].to_numpy()[some], "hash": rows["hash"].to_numpy()[some], "links": links[some],
            "to_id": rows["id"].to_numpy()[of], "to_hash": rows["hash"].to_numpy()[of],
        })

    return compare


def _cells(single: DataFrame, cosine: float, recall: float) -> Column:
    """The cells of column ``vector``, one per round; a single cell for a length that few vectors have."""
    sizes = {r["dim"]: r["n"] for r in single.groupBy(F.size("vector").alias("dim")).agg(F.count("*").alias("n")).collect()}
    fitted = {}
    for dim, n in sizes.items():
        if n > BLOCK:
            some = single.where((F.size("vector") == dim) & (F.pmod("hash", F.lit(max(n // SAMPLE, 1))) == 0)).select("vector").toPandas()
            fitted[dim] = fit_cells(unit_vectors(some["vector"]), math.ceil(math.log2(n / BLOCK)), cosine, recall)

    @F.pandas_udf("array<long>")
    def cells(vectors: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(vectors), dtype=object)
        for dim, places in vectors.groupby(vectors.map(len)).groups.items():
            if dim in fitted:
                out[places] = pd.Series(list(fitted[dim](unit_vectors(vectors[places]))), index=places)
        return out

    return cells("vector")


def near_duplicate_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9, recall: float = 0.99) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row of ``table``.

    n_links counts other rows linked directly, component_id is the smallest key
    reachable, and one row of each component is kept. Vectors that are null,
    zero, or hold null or non-finite parts, and rows with a null key, link with
    nothing. Vectors of different length never link. Empty in, empty out.
    """
    shared_dir(table.sparkSession)
    rows = table.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    usable = F.col("key").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    single = rows.where(usable).groupBy("vector").agg(F.min("key").alias("id"), F.count("*").alias("copies")).withColumn("hash", F.xxhash64("vector")).checkpoint()
    place = ["dim", "turn", "cell"]
    dealt = single.withColumn("cells", _cells(single, cosine, recall)).select("*", F.size("vector").alias("dim"), F.posexplode("cells").alias("turn", "cell"))
    crowded = dealt.groupBy(place).agg(F.ceil(F.count("*") / BLOCK).alias("n")).where("n > 1")
    blocks = dealt.join(crowded, place, "left").withColumn("n", F.coalesce("n", F.lit(1))).withColumn("block", F.pmod("hash", F.col("n")))
    pairs = blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1))).select(
        *place, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "hash", "copies", "vector", "cells"
    )
    found = pairs.groupBy(*place, "low", "high").applyInPandas(_compare(cosine, recall), "id long, hash long, links long, to_id long, to_hash long").checkpoint()
    groups = connected_components(found.select(F.struct("id", "hash").alias("a"), F.struct(F.col("to_id").alias("id"), F.col("to_hash").alias("hash")).alias("b")))
    counts = found.groupBy("id", "hash").agg(F.sum("links").alias("links"))
    known = (
        single.join(counts, ["id", "hash"], "left")
        .join(groups.select("node.*", F.col("component.id").alias("component")), ["id", "hash"], "left")
        .select(F.col("vector").alias("v"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    joined = rows.join(known, usable & (F.col("vector") == F.col("v")), "left")
    component = F.coalesce("component", "key")
    return joined.select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"),
    )

"""Exact top-k similarity search between a table of queries and a table of items.

Scoring every query against every item is the work of an exact search; the
question is how to spread it without ever materialising the pairs as rows.
Items are dealt into ``C`` blocks and queries into ``Q`` blocks. Each item is
sent to the ``Q`` cells of its column and each query to the ``C`` cells of its
row, and a ``cogroup`` hands every (query block, item block) cell to one pandas
task. The task scores the cell with numpy in slices of bounded size and keeps
exactly the ``k`` best items of each query, however many items tie. A short first
slice gives each query a score to beat, which rises from slice to slice; a
single-precision product finds the few pairs that can reach it, and only those are
scored exactly. A final window over those few candidates per query gives the ranking.

Block counts come from row counts and fixed block sizes, so every cell holds a
bounded number of rows whatever the table sizes, and no side is broadcast. Only
vectors of equal model and length ever meet, because both are part of the cell
key.

Scores are rounded before they are compared, and ties go to the smaller file
name, then chunk id. Cells and the final ranking order alike, so what a cell
drops could not have been ranked.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Executors run the scoring function without this package installed, so the
# function travels with its helpers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUND_DIGITS = 6
BLOCK_ROWS = 65_536
# Scored at a time: so many queries against so many items.
QUERY_SLICE, ITEM_SLICE = 1_024, 4_096
# The first slice is so many times shorter, since it is scored in full. Each later one is as long as all before it, up to ITEM_SLICE.
LEAD = 8
# Below this many rows a block is not worth a task of its own.
LEAST_ROWS = 64

# How far a single-precision cosine may lie from the rounded exact one, for each component.
SINGLE_ERROR = 2.0**-22

CANDIDATES = "qid long, filename string, chunk_id int, score double"


def _rounded(scores: np.ndarray) -> np.ndarray:
    """Half away from zero, as Spark's ``round`` does; in units of the last digit."""
    return np.copysign(np.floor(np.abs(scores) * 10**ROUND_DIGITS + 0.5), scores)


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``k`` highest scores; ties go to the lower column, NaN never counts."""
    width = scores.shape[1]
    # Whole numbers up to a million times the slice width: exact in a double, and all different within a row.
    order = np.where(np.isnan(scores), -np.inf, scores * width - np.arange(width))
    if width > k:
        columns = np.argpartition(order, width - k, axis=1)[:, width - k :]
    else:
        columns = np.broadcast_to(np.arange(width), scores.shape)
    rows = np.broadcast_to(np.arange(len(scores))[:, None], columns.shape)
    real = np.isfinite(np.take_along_axis(order, columns, axis=1))
    return rows[real], columns[real]


def _growing_slices(n: int) -> list[slice]:
    ends = [min(n, max(1, ITEM_SLICE // LEAD))]
    while ends[-1] < n:
        ends.append(min(n, ends[-1] + min(ends[-1], ITEM_SLICE)))
    return [slice(lo, hi) for lo, hi in zip([0, *ends], ends) if lo < hi]


def _raised(top: np.ndarray, row: np.ndarray, score: np.ndarray) -> np.ndarray:
    """``top`` (each row's highest scores, ascending) after at most as many more scores for each row."""
    order = np.argsort(row, kind="stable")
    row, more = row[order], np.full_like(top, -np.inf)
    more[row, np.arange(len(row)) - np.searchsorted(row, row)] = score[order]
    return np.sort(np.concatenate([top, more], axis=1), axis=1)[:, top.shape[1] :]


def _first_of_each(k: int, *keys: np.ndarray) -> np.ndarray:
    """Positions of the first ``k`` entries of each value of the first key, in the order of all keys."""
    order = np.lexsort(keys[::-1])
    first = keys[0][order]
    starts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]]) if len(first) else np.empty(0, int)
    place = np.arange(len(first)) - np.repeat(starts, np.diff(np.r_[starts, len(first)]))
    return order[place < k]


def _dense(vectors: np.ndarray, dim: int) -> np.ndarray:
    """0/1 matrix from arrays of occupied buckets."""
    m = np.zeros((len(vectors), dim), dtype=np.float32)
    for i, b in enumerate(vectors):
        if len(b):
            m[i, np.asarray(b, dtype=np.int64)] = 1.0
    return m


def _cell_scorer(k: int, presence_dim: int, per_file: bool):
    """The pandas function that scores one cell and returns each query's ``k`` best items or files."""

    def prepare(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if presence_dim:
            m = _dense(vectors, presence_dim)
            return m, m.sum(axis=1).astype(np.float64)
        m = np.stack(vectors).astype(np.float64)
        return m, np.sqrt(np.einsum("ij,ij->i", m, m))

    def similarity(queries: tuple, items: tuple) -> np.ndarray:
        (q, q_size), (x, x_size) = queries, items
        dot = (q @ x.T).astype(np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            if presence_dim:
                return np.where(dot > 0, dot / np.sqrt(q_size[:, None] * x_size), np.nan)
            return dot / (q_size[:, None] * x_size)  # a vector of length zero gives NaN

    def unit(vectors: tuple) -> np.ndarray:
        m, size = vectors
        with np.errstate(divide="ignore", invalid="ignore"):
            return (m / (np.sqrt(size) if presence_dim else size)[:, None]).astype(np.float32)

    def near(queries: tuple, items: tuple, units: tuple, floor: np.ndarray) -> tuple | None:
        """(row, column, exact score) of all pairs that may reach their query's ``floor``; None if they are many."""
        width = items[0].shape[1]
        least = floor / 10**ROUND_DIGITS
        if presence_dim:  # vectors that share a bucket have at least this cosine
            least = np.maximum(least, 1 / width)
        least = least - 10.0**-ROUND_DIGITS - SINGLE_ERROR * (width + 8)
        reach = units[0] @ units[1].T >= least.astype(np.float32)[:, None]
        if np.count_nonzero(reach) * width > 2 * reach.size:
            return None
        row, column = np.divmod(np.flatnonzero(reach), reach.shape[1])
        dot = np.einsum("ij,ij->i", queries[0][row], items[0][column]).astype(np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            q_size, x_size = queries[1][row], items[1][column]
            s = _rounded(dot / (np.sqrt(q_size * x_size) if presence_dim else q_size * x_size))
        real = (dot > 0) | (not presence_dim) & np.isfinite(s)
        return row[real], column[real], s[real]

    def score(queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values(["filename", "chunk_id"], kind="stable")
        files, chunks = items["filename"].to_numpy(dtype=object), items["chunk_id"].to_numpy()
        file_no = np.cumsum(np.r_[False, files[1:] != files[:-1]]) if len(files) else np.empty(0, int)
        slices = _growing_slices(len(items))
        vectors = items["vec"].to_numpy()
        found = []
        # Items outside, so that each slice of them is prepared once for all queries; winners so far are few.
        asked = queries["vec"].to_numpy() if slices else np.empty(0, object)
        parts = [slice(lo, min(lo + QUERY_SLICE, len(asked))) for lo in range(0, len(asked), QUERY_SLICE)]
        high = np.full((len(asked), k), -np.inf)  # each query's k best scores so far, the lowest of which is to be beaten
        ready_queries = None if presence_dim else [(q, unit(q)) for q in (prepare(asked[some]) for some in parts)]
        for part in slices:
            ready = prepare(vectors[part])
            ready_unit = unit(ready)
            starts = np.flatnonzero(np.r_[True, np.diff(file_no[part]) > 0])
            # A file that began in an earlier slice may be among the best already, and must not count twice.
            begun = file_no[part.start] if per_file and part.start and file_no[part.start] == file_no[part.start - 1] else -1
            for number, some in enumerate(parts):
                if ready_queries:
                    q, q_unit = ready_queries[number]
                else:
                    q = prepare(asked[some])
                    q_unit = unit(q)
                floor = high[some, 0]
                few = near(q, ready, (q_unit, ready_unit), floor) if part.start and (presence_dim or np.isfinite(floor).all()) else None
                if few:
                    row, column, best = few
                    if per_file:
                        once = _first_of_each(1, row * len(items) + file_no[part][column], -best)
                        row, column, best = row[once], column[once], best[once]
                    top = _first_of_each(k, row, -best, column)
                    row, at, best = row[top], part.start + column[top], best[top]
                else:
                    s = _rounded(similarity(q, ready))
                    if per_file:
                        s = np.fmax.reduceat(s, starts, axis=1)
                    row, column = _best(s, k)
                    at, best = part.start + (starts[column] if per_file else column), s[row, column]
                found.append((row + some.start, at, best))
                new = file_no[at] != begun
                high[some] = _raised(high[some], row[new], best[new])
        row, at, best = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 3
        if per_file:  # a file that lies in two slices counts once, by its better part
            once = _first_of_each(1, row * (len(items) + 1) + file_no[at], -best)
            row, at, best = row[once], at[once], best[once]
        top = _first_of_each(k, row, -best, at)
        row, at, best = row[top], at[top], best[top]
        return pd.DataFrame(
            {
                "qid": queries["qid"].to_numpy(dtype=np.int64)[row],
                "filename": files[at],
                "chunk_id": np.full(len(at), -1, np.int32) if per_file else chunks[at].astype(np.int32),
                "score": best / 10**ROUND_DIGITS,
            }
        )

    return score


def grid(n_queries: int, n_items: int, parallel: int, block_rows: int = BLOCK_ROWS) -> tuple[int, int]:
    """Number of query blocks and item blocks.

    No block exceeds ``block_rows``. While there are fewer than two cells for each
    task that could run at once, the side is split whose split copies fewer rows.
    """
    q, c = max(1, -(-n_queries // block_rows)), max(1, -(-n_items // block_rows))
    while q * c < 2 * parallel:
        costs = {
            "items": n_queries * c if n_items >= 2 * c * LEAST_ROWS else None,
            "queries": n_items * q if n_queries >= 2 * q * LEAST_ROWS else None,
        }
        costs = {side: cost for side, cost in costs.items() if cost is not None}
        if not costs:
            break
        if min(costs, key=costs.get) == "items":
            c *= 2
        else:
            q *= 2
    return q, c


def item_blocks(items: DataFrame, n_blocks: int) -> DataFrame:
    """``items`` with a ``cblock`` column in ``[0, n_blocks)``.

    Rows are numbered after a sort on their whole content, so a recomputed
    partition numbers them the same way (equal rows are interchangeable) and
    a retried task sends every item to the block it went to the first time.
    The number spreads repeated rows of one chunk over all blocks.
    """
    cols = ["filename", "chunk_id", "model", "dim"]
    return (
        items.sortWithinPartitions(F.xxhash64(*cols, "vec"), *cols, "vec")
        .withColumn("_r", F.monotonically_increasing_id())
        .withColumn("cblock", F.pmod(F.xxhash64("filename", "chunk_id", "_r"), F.lit(n_blocks)).cast("int"))
        .drop("_r")
    )


def usable(vec: str = "vec"):
    """Whether a vector can be compared: there, without null parts, and not all zero."""
    return F.col(vec).isNotNull() & ~F.exists(vec, lambda x: x.isNull()) & F.exists(vec, lambda x: x != 0)


def top_k_candidates(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    n_queries: int,
    n_items: int,
    presence_dim: int = 0,
    per_file: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """At most ``k`` candidates per query and cell, among them each query's top ``k``.

    ``queries`` has ``qid``, ``model`` and ``vec``; ``items`` has ``filename``,
    ``chunk_id``, ``model`` and ``vec``. ``n_queries`` and ``n_items`` are upper
    bounds of their row counts, such as those of the tables they come from.
    Vectors are compared by cosine; with ``presence_dim`` they are arrays of
    occupied buckets of a vector of that length, and only those sharing a
    bucket match. With ``per_file`` an item's score is the best of its file's
    chunks and a file counts once.

    Returns ``qid, filename, chunk_id, score`` with rounded scores; with
    ``per_file`` several cells may return the same file, merged by :func:`rank`.
    """
    dim = F.lit(presence_dim) if presence_dim else F.size("vec")
    q = queries.select("qid", "model", "vec").withColumn("dim", dim)
    it = items.select("filename", "chunk_id", "model", "vec").withColumn("dim", dim)
    if not presence_dim:
        q, it = q.where(usable()), it.where(usable())
    n_q, n_c = grid(n_queries, n_items, queries.sparkSession.sparkContext.defaultParallelism, block_rows)
    qx = q.withColumn("qblock", F.pmod(F.xxhash64("qid"), F.lit(n_q)).cast("int")).withColumn(
        "cblock", F.explode(F.sequence(F.lit(0), F.lit(n_c - 1)))
    )
    ix = item_blocks(it, n_c).withColumn("qblock", F.explode(F.sequence(F.lit(0), F.lit(n_q - 1))))
    keys = ["model", "dim", "qblock", "cblock"]
    return qx.groupBy(*keys).cogroup(ix.groupBy(*keys)).applyInPandas(_cell_scorer(k, presence_dim, per_file), CANDIDATES)


def rank(candidates: DataFrame, k: int, *, per_file: bool) -> DataFrame:
    """Final ranking: score descending, then file name (and chunk id).

    Returns ``qid, rank, filename, chunk_id, score``.
    """
    order = [F.desc("score"), F.asc("filename")]
    if per_file:
        candidates = candidates.groupBy("qid", "filename").agg(F.max("score").alias("score")).withColumn(
            "chunk_id", F.lit(None).cast("int")
        )
    else:
        order.append(F.asc("chunk_id"))
    w = Window.partitionBy("qid").orderBy(*order)
    r = candidates.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return r.select("qid", "rank", "filename", "chunk_id", "score")

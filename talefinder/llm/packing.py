"""Token ids packed into rows of fixed width, for training without padding waste.

Texts are encoded and packed best-fit decreasing: the longest pieces first, each
into the row whose free space fits it most tightly, found in a segment tree over
free space. Texts longer than a row are split without loss. Every task packs its
own texts, a bounded number of tokens at a time.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into stretches that are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW_TOKENS = 4_000_000


class FreeSpace:
    """Open rows by free space, in a segment tree of counts."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def put(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._change(free, 1)

    def _change(self, free: int, by: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """(free space, row) of the row with the least space that is at least ``size``."""
        count, node = self.count, size + self.leaves
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._change(free, -1)
        return free, self.rows[free].pop()


def best_fit(sizes: np.ndarray, width: int) -> list[list[int]]:
    """Rows of positions in ``sizes`` (each at most ``width``), none longer than ``width`` in sum."""
    rows: list[list[int]] = []
    space = FreeSpace(width)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        free, row = space.take(size) or (width, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        space.put(free - size, row)
    return rows


_encodings: dict[int, tiktoken.Encoding] = {}


def encoding(ranks: bytes) -> tiktoken.Encoding:
    if (key := hash(ranks)) not in _encodings:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encodings[key] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return _encodings[key]


def _packer(ranks: bytes, width: int, end: int, kind: str):
    def matrix_rows(keys: list, tokens: list[np.ndarray]) -> pd.DataFrame:
        parts = [(i, at) for i, t in enumerate(tokens) for at in range(0, len(t), width)]
        sizes = np.array([min(width, len(tokens[i]) - at) for i, at in parts], np.int64)
        out = []
        for row in best_fit(sizes, width):
            ids, place = np.full(width, end, kind), np.zeros(width, kind)
            bounds = np.r_[0, np.cumsum(sizes[row])]
            for item, a, b in zip(row, bounds[:-1].tolist(), bounds[1:].tolist()):
                i, at = parts[item]
                ids[a:b], place[a:b] = tokens[i][at : at + b - a], np.arange(b - a)
            out.append(([keys[parts[x][0]] for x in row], [parts[x][1] for x in row], bounds, ids.tobytes(), place.tobytes()))
        return pd.DataFrame(out, columns=["keys", "starts", "lengths", "token_ids", "positions"])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, keys, tokens, n = encoding(ranks).encode_ordinary, [], [], 0
        for batch in batches:
            for key, text in zip(batch["key"].astype("Int64"), batch["text"]):
                keys.append(None if key is pd.NA else int(key))
                tokens.append(np.array(encode(text) + [end], kind))
                n += len(tokens[-1])
                if n >= WINDOW_TOKENS:
                    yield matrix_rows(keys, tokens)
                    keys, tokens, n = [], [], 0
        if keys:
            yield matrix_rows(keys, tokens)

    return pack


def pack_documents(docs: DataFrame, ranks: bytes, width: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``width`` token ids that hold all texts of ``docs``.

    ``ranks`` is the content of a rank file (token and rank per line). An end
    id, the first free one, follows each text and fills unused space.

    - ``keys``, ``starts``: the text of each segment, and its first token's place in that text
    - ``cumulative_lengths``: segment bounds in the row, from 0 to the tokens in use
    - ``token_ids``: the ids as little-endian numbers, 2 bytes each (4 if ids or width need it);
      rows of a table put together are the id matrix
    - ``positions``: each id's place in its segment in the same form, from 0 again at each segment

    Null text counts as empty: a segment that holds the end id alone.
    """
    end = len(ranks.splitlines())
    kind = "<u2" if max(end, width) < 1 << 16 else "<u4"
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    packed = rows.mapInPandas(
        _packer(ranks, width, end, kind), "keys array<long>, starts array<long>, lengths array<int>, token_ids binary, positions binary"
    )
    return packed.withColumnsRenamed({"keys": f"{key}s", "lengths": "cumulative_lengths"})

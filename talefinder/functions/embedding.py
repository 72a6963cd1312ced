"""The offline hashed-token embedder, as Column expressions.

A text becomes the set of buckets its tokens fall in: tokens are maximal runs
of Unicode letters and digits in the lower-cased text, and a token's bucket is
the first eight hex digits of the MD5 of its UTF-8 bytes, read as a number,
modulo the dimension. The vector records presence, not counts, so the cosine
of two texts is ``shared / sqrt(n_a * n_b)``. This is lexical matching that
needs no model, and it is deterministic on every executor.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talefinder.functions.text import NON_WS_CLASS

# The presence-vector function runs on executors without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
DEFAULT_DIM = 1024


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """The tokens of a text as an array; null for null text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), F.lit(0))


def token_bucket(token: Column, dim: int = DEFAULT_DIM) -> Column:
    """Bucket of one token: first 8 hex digits of its MD5, modulo ``dim``."""
    return F.pmod(F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("long"), F.lit(dim)).cast("int")


def token_buckets(text: Column | str, dim: int = DEFAULT_DIM) -> Column:
    """Distinct occupied buckets of a text, ascending; empty without tokens."""
    distinct_tokens = F.array_distinct(tokens(text))
    return F.array_sort(F.array_distinct(F.transform(distinct_tokens, lambda t: token_bucket(t, dim))))


def presence_vector(buckets: Column | str, dim: int = DEFAULT_DIM) -> Column:
    """A ``dim``-long float array with 1.0 at each occupied bucket.

    Built per Arrow batch with numpy: a scatter into a zero matrix, which is
    handed over as it is, rather than ``dim`` interpreted lookups per row.
    """

    def dense(col: pa.Array) -> pa.Array:
        m = np.zeros((len(col), dim), dtype=np.float32)
        m[pc.list_parent_indices(col).to_numpy(), pc.list_flatten(col).to_numpy()] = 1.0
        bounds = pa.array(np.arange(len(col) + 1, dtype=np.int32) * dim)
        return pa.ListArray.from_arrays(bounds, pa.array(m.ravel()), mask=col.is_null())

    return F.arrow_udf(dense, T.ArrayType(T.FloatType()))(_col(buckets))


def count_vector(text: Column | str, dim: int, unit: bool = False) -> Column:
    """A ``dim``-long float array that counts the text's tokens per bucket, repeats included; null for null text.

    With ``unit`` it is brought to length 1, unless it is all zero.
    """

    def vector(buckets) -> np.ndarray:
        n = np.bincount(np.asarray(buckets, np.int64), minlength=dim)
        return (n / np.linalg.norm(n) if unit and n.any() else n).astype(np.float32)

    def counts(col: pd.Series) -> pd.Series:
        return pd.Series([None if b is None else vector(b) for b in col])

    return F.pandas_udf(counts, T.ArrayType(T.FloatType()))(F.transform(tokens(text), lambda t: token_bucket(t, dim)))


@dataclass(frozen=True)
class Embedder:
    """An embedding model for documents and queries alike.

    ``embed`` turns a text column into a column of float arrays; null text must
    give null and cost nothing. For a hosted model that is
    ``lambda text: inference.embed(text, HttpEmbedding(...))``. Vectors of a
    ``costly`` model are stored and used again for equal text.
    """

    model_id: str
    embed: Callable[[Column], Column]
    costly: bool = True


#: Models that need no service: which tokens a text holds, and how often.
HASHED_TOKENS = Embedder(f"hashed-presence-{DEFAULT_DIM}", lambda text: presence_vector(token_buckets(text)), costly=False)
TOKEN_COUNTS = Embedder("token-counts-64", lambda text: count_vector(text, 64), costly=False)


def word_windows(text: Column | str, size: int = 128, overlap: int = 32) -> Column:
    """Overlapping word windows of a text, as ``array<struct<chunk_id, chunk_text>>``.

    Words are maximal runs of non-white-space characters. With ``n`` words,
    window ``i`` joins words ``step*i`` to ``step*i + size - 1`` with single
    spaces, for every start below ``max(n - overlap, 1)``, where
    ``step = size - overlap``. No words, or null text, gives no windows.
    """
    step = size - overlap
    words = F.regexp_extract_all(_col(text), F.lit(NON_WS_CLASS + "+"), F.lit(0))

    def windows(w: Column) -> Column:
        n = F.size(w)
        starts = F.sequence(F.lit(0), F.greatest(n - overlap - 1, F.lit(0)), F.lit(step))
        each = F.transform(
            starts,
            lambda s, i: F.struct(
                i.cast("int").alias("chunk_id"),
                F.array_join(F.slice(w, s + 1, size), " ").alias("chunk_text"),
            ),
        )
        return F.when(n > 0, each).otherwise(F.array())

    # The text is split once and the words bound to a lambda variable: an
    # outer expression named inside a lambda is evaluated again for every
    # element, which would split the whole text once per window.
    return F.flatten(F.transform(F.array(words), windows))

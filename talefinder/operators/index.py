"""The embedding index: current entries, compaction, validation and consistency.

An index entry is ``(filename, chunk_id, embedding, model_id, version,
deleted)``. A file's current entries are those of its highest version, and a
tombstone (``deleted``) at that version means the file has none. Entries are
never updated in place; a sync appends a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talefinder.functions.embedding import DEFAULT_DIM, presence_vector, token_buckets, word_windows
from talefinder.functions.text import strip
from talefinder.operators.changefeed import current_rows, live_counts
from talefinder.operators.config import INDEX_MODEL, MODEL_DIMS
from talefinder.operators.requests import vector_problem

CHUNK_WORDS = 128
CHUNK_OVERLAP = 32


def current_entries(chunks: DataFrame) -> DataFrame:
    """Entries of each file's highest version that are not tombstones.

    The highest version per file is a grouped ``max`` (partial on every
    executor), joined back on ``(filename, version)``; a file with many
    entries spreads over its versions and chunks rather than one task.
    """
    top = chunks.groupBy("filename").agg(F.max("version").alias("version"))
    return chunks.join(top, ["filename", "version"]).where(~F.col("deleted"))


def compacted(chunks: DataFrame) -> DataFrame:
    """The index reduced to current, live entries."""
    return current_entries(chunks).select("filename", "chunk_id", "model_id", "version", "embedding")


def entry_problems(chunks: DataFrame, dims: dict[str, int] = MODEL_DIMS) -> DataFrame:
    """Live entries whose vector cannot be searched, with the first reason."""
    live = chunks.where(~F.col("deleted"))
    reason = vector_problem(F.col("embedding"), F.col("model_id"), dims, order="entry")
    return live.select("filename", "chunk_id", "version", reason.alias("reason")).where(F.col("reason").isNotNull())


def entries_needing_reembed(
    chunks: DataFrame, target_model: str = INDEX_MODEL, target_dim: int | None = None
) -> DataFrame:
    """Files with a current entry from an old model or with an unusable vector."""
    dim = target_dim if target_dim is not None else MODEL_DIMS[target_model]
    cur = current_entries(chunks)
    problem = vector_problem(F.col("embedding"), F.lit(target_model), {target_model: dim}, order="entry")
    redo = (F.col("model_id") != target_model) | problem.isNotNull()
    g = cur.groupBy("filename").agg(
        F.max("version").alias("version"),
        F.count("*").alias("chunks"),
        F.count(F.when(redo, 1)).alias("to_redo"),
    )
    return g.where(F.col("to_redo") > 0)


def index_consistency(chunks: DataFrame, changes: DataFrame) -> DataFrame:
    """Per file: ``missing``, ``stale``, ``orphan`` or ``ok`` against the clean table."""
    live = live_counts(changes).groupBy("filename").agg((F.sum("live_0") > 0).alias("has_live"))
    clean_v = changes.groupBy("filename").agg(F.max("commit_version").alias("clean_version"))
    top = chunks.groupBy("filename").agg(F.max("version").alias("index_version"))
    at_top = chunks.join(top.withColumnRenamed("index_version", "version"), ["filename", "version"])
    top_live = at_top.groupBy("filename").agg(F.max((~F.col("deleted")).cast("int")).alias("_top_live"))
    idx = top.join(top_live, "filename", "left")
    j = clean_v.join(live, "filename", "left").join(idx, "filename", "full_outer")
    has_live = F.coalesce(F.col("has_live"), F.lit(False))
    status = (
        F.when(has_live & F.col("index_version").isNull(), F.lit("missing"))
        .when(has_live & (F.col("index_version") < F.col("clean_version")), F.lit("stale"))
        .when(~has_live & (F.coalesce(F.col("_top_live"), F.lit(0)) == 1), F.lit("orphan"))
        .otherwise(F.lit("ok"))
    )
    return j.select("filename", status.alias("status"), "clean_version", "index_version")


def index_freshness(chunks: DataFrame, changes: DataFrame) -> DataFrame:
    """Per file, its commits, how many no index version reflects yet, and the longest wait in hours.

    A commit is reflected by the file's first index version at or above it. A
    version happened at the latest commit time up to it; commits still waiting
    are measured up to the feed's end.
    """
    commits = changes.select("filename", F.col("commit_version").alias("version")).distinct()
    synced = chunks.select("filename", "version").distinct()
    both = commits.withColumn("synced", F.lit(None).cast("long")).unionByName(synced.withColumn("synced", F.col("version")))
    later = Window.partitionBy("filename").orderBy("version").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    reflected = both.withColumn("by", F.min("synced").over(later)).where(F.col("synced").isNull())

    # One row per version, whatever the size of the tables.
    dated = changes.groupBy(F.col("commit_version").alias("version")).agg(F.max("commit_timestamp").alias("at"))
    versions = dated.unionByName(synced.select("version", F.lit(None).cast("timestamp").alias("at")).distinct())
    versions = versions.groupBy("version").agg(F.max("at").alias("at"))
    times = versions.select("version", F.max("at").over(Window.orderBy("version")).alias("at"))

    end = changes.agg(F.max("commit_timestamp").alias("end"))
    timed = (
        reflected.join(times, "version")
        .join(times.select(F.col("version").alias("by"), F.col("at").alias("by_at")), "by", "left")
        .crossJoin(F.broadcast(end))  # a single row
    )
    until = F.when(F.col("by").isNull(), F.col("end")).otherwise(F.col("by_at"))
    waited = (F.unix_micros(until) - F.unix_micros("at")) / 3_600_000_000
    return timed.groupBy("filename").agg(
        F.count("*").alias("commits"), F.count(F.when(F.col("by").isNull(), 1)).alias("pending"), F.max(waited).alias("delay_hours")
    )


def transcript_index(changes: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """One current clean row per file name with the number of buckets its text occupies."""
    rows = current_rows(changes)
    t = F.col("transcript_text")
    n = F.when(t.isNotNull(), F.size(token_buckets(t, dim))).cast("int")
    return rows.withColumn("n_buckets", n)


def chunk_rows(rows: DataFrame, size: int = CHUNK_WORDS, overlap: int = CHUNK_OVERLAP, keep: tuple[str, ...] = ("filename",)) -> DataFrame:
    """One row per word window of each text (``chunk_id``, ``chunk_text``)."""
    w = rows.where(F.col("transcript_text").isNotNull()).select(
        *keep, F.explode(word_windows("transcript_text", size, overlap)).alias("_w")
    )
    return w.select(*keep, F.col("_w.chunk_id").alias("chunk_id"), F.col("_w.chunk_text").alias("chunk_text"))


def chunk_index(changes: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Word windows of each current clean transcript with their occupied buckets."""
    rows = current_rows(changes)
    ch = chunk_rows(rows)
    return ch.withColumn("buckets", token_buckets("chunk_text", dim))


def embed_chunks(chunks: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Add the ``dim``-long presence vector of each chunk's text."""
    return chunks.withColumn("embedding", presence_vector(token_buckets("chunk_text", dim), dim))


def non_blank(rows: DataFrame) -> DataFrame:
    return rows.where(F.length(strip("transcript_text")) > 0)

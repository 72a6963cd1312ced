"""Repair of the chunk index: files whose entries are missing, outdated or unusable are embedded again.

Repairs are appended as entries of a higher version, or as a tombstone where a file
has nothing to index. Readers take each file's highest version, so they see a
file's old entries or its new ones, never both, and sound files stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talefinder.functions.embedding import Embedder
from talefinder.operators.index import chunk_index, current_entries, entries_needing_reembed
from talefinder.session import shared_dir
from talefinder.sources.tables import CHUNK_VECTOR_SCHEMA
from talefinder.streaming.tables import Table, append
from talefinder.streaming.vectors import with_vectors


def repairs_table(path: str) -> Table:
    """Where repairs are appended, in the columns of the index itself."""
    return Table(path, CHUNK_VECTOR_SCHEMA, required=("filename", "chunk_id", "version", "deleted"))


def broken_files(chunks: DataFrame, changes: DataFrame, wanted: DataFrame, model: str, dim: int) -> DataFrame:
    """``(filename, version)`` of files to repair, with the version that their new entries get.

    A file is broken if it has chunks to index (``wanted``) but no current entries
    or the other way round, if its latest commit is above its entries' version, or
    if an entry is of another model or can't be searched.
    """
    per_file = [
        wanted.groupBy("filename").agg(F.lit(True).alias("wanted")),
        current_entries(chunks).groupBy("filename").agg(F.max("version").alias("shown")),
        chunks.groupBy("filename").agg(F.max("version").alias("top")),
        changes.groupBy("filename").agg(F.max("commit_version").alias("commit")),
        entries_needing_reembed(chunks, model, dim).select("filename", F.lit(True).alias("unusable")),
    ]
    files = per_file[0]
    for more in per_file[1:]:
        files = files.join(more, "filename", "full_outer")
    broken = F.col("wanted").isNotNull() != F.col("shown").isNotNull()
    behind = F.coalesce(F.col("shown") < F.col("commit"), F.lit(False))
    due = files.where(broken | behind | F.col("unusable").isNotNull())
    return due.select("filename", F.greatest(F.col("top") + 1, "commit").alias("version"))


def repair_index(chunks: DataFrame, changes: DataFrame, repairs: Table, embedder: Embedder, dim: int, vectors: Table) -> DataFrame:
    """Append what is needed to ``repairs`` and return the current entries of both, with ``repaired``.

    ``chunks`` is the index, without ``repairs``. Only chunks of broken files reach the embedding model, and of
    a costly one only texts that the store ``vectors`` lacks.
    """
    spark = chunks.sparkSession
    shared_dir(spark)
    index = chunks.select(*repairs.columns).unionByName(repairs.read(spark))
    wanted = chunk_index(changes).where(F.size("buckets") > 0).select("filename", "chunk_id", "chunk_text").checkpoint()
    broken = broken_files(index, changes, wanted, embedder.model_id, dim).checkpoint()
    fresh = with_vectors(wanted.join(broken, "filename").checkpoint(), "chunk_text", embedder, vectors)
    gone = broken.join(wanted, "filename", "left_anti").select(
        "filename", "version", F.lit(0).alias("chunk_id"), F.lit(None).cast("array<float>").alias("embedding"), F.lit(True).alias("deleted")
    )
    entries = fresh.drop("chunk_text").withColumn("deleted", F.lit(False)).unionByName(gone)
    if not broken.isEmpty():
        append(repairs, entries.withColumn("model_id", F.lit(embedder.model_id)))
    both = chunks.withColumn("repaired", F.lit(False)).unionByName(repairs.read(spark).withColumn("repaired", F.lit(True)))
    return current_entries(both).select("filename", "chunk_id", "model_id", "embedding", "repaired")

"""Withdrawal: episodes whose audio was removed from the folder leave every table.

An episode is withdrawn when no file of its name is left anywhere in the folder.
Its clean rows are recorded as deletes in the change feed, its index entries get
tombstones, and the raw transcripts are written anew without its rows. What is
deleted follows from what the tables still hold, so a run that stopped midway is
finished by the next one, and a further run finds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talefinder.functions.text import file_name
from talefinder.operators.changefeed import live_counts
from talefinder.operators.index import current_entries
from talefinder.session import shared_dir
from talefinder.sources.tables import CHANGE_SCHEMA, CHUNK_VECTOR_SCHEMA, TRANSCRIPT_COLUMNS
from talefinder.streaming.tables import Table, transcript_table


@dataclass(frozen=True)
class WithdrawTables:
    """The raw rows that stay, and what to append to the change feed and to the index."""

    raw: Table
    changes: Table
    index: Table

    @staticmethod
    def at(root: str) -> WithdrawTables:
        root = root.rstrip("/")
        return WithdrawTables(
            raw=transcript_table(f"{root}/raw_transcripts"),
            changes=Table(f"{root}/clean_changes", CHANGE_SCHEMA, required=("filename",)),
            index=Table(f"{root}/chunk_vectors", CHUNK_VECTOR_SCHEMA, required=("filename",)),
        )


def withdraw(audio: DataFrame, raw: DataFrame, changes: DataFrame, chunks: DataFrame, out: WithdrawTables) -> DataFrame:
    """Withdraw removed episodes; returns what was deleted per file name.

    One row per file name that had anything to delete: its raw rows, its live
    clean rows and its current index entries. Names compare exactly.
    """
    shared_dir(audio.sparkSession)
    here = audio.select(file_name("path").alias("filename")).distinct().checkpoint()
    gone = lambda table: table.join(here, "filename", "left_anti")
    live = live_counts(gone(changes)).where("live_0 > 0").checkpoint()
    entries = gone(chunks.select("filename", "chunk_id", "model_id", "version", "deleted")).checkpoint()

    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    counted = (
        gone(raw.select("filename")).select("filename", one.alias("raw_rows"), none.alias("clean_rows"), none.alias("chunks"))
        .unionByName(live.select("filename", none.alias("raw_rows"), F.col("live_0").alias("clean_rows"), none.alias("chunks")))
        .unionByName(current_entries(entries).select("filename", none.alias("raw_rows"), none.alias("clean_rows"), one.alias("chunks")))
    )
    report = counted.groupBy("filename").agg(*[F.sum(c).alias(c) for c in ("raw_rows", "clean_rows", "chunks")]).checkpoint()

    last = max(changes.agg(F.max("commit_version")).first()[0] or 0, chunks.agg(F.max("version")).first()[0] or 0)
    most = live.agg(F.max("live_0")).first()[0] or 1
    # Equal changes of one version count once, so each copy of a row is deleted in a version of its own.
    deletes = live.select(
        *TRANSCRIPT_COLUMNS, F.lit("delete").alias("change_type"),
        F.explode(F.sequence(F.lit(last + 1), F.lit(last) + F.col("live_0"))).alias("commit_version"), F.current_timestamp().alias("commit_timestamp"),
    )
    indexed = current_entries(entries).select("filename").distinct()
    tombstones = entries.join(indexed, "filename", "left_semi").groupBy("filename", "model_id").agg(F.lit(0).alias("chunk_id")).select(
        "filename", "chunk_id", F.lit(None).alias("embedding"), "model_id", F.lit(last + most).alias("version"), F.lit(True).alias("deleted")
    )
    out.changes.write_part(deletes, f"withdrawn-{last:010d}")
    out.index.write_part(tombstones, f"withdrawn-{last:010d}")
    out.raw.write_part(raw.join(here, "filename", "left_semi"), 0)
    return report

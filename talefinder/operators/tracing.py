"""Where episodes get lost between the folder and the search box."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talefinder.functions.text import file_name, is_blank, is_eligible_audio
from talefinder.operators import knn
from talefinder.operators.changefeed import current_rows
from talefinder.operators.config import INDEX_MODEL, MODEL_DIMS
from talefinder.operators.index import current_entries


def searchable_entry(model: str = INDEX_MODEL, dim: int | None = None) -> Column:
    """Whether an index entry can be compared with requests of ``model``."""
    return (F.col("model_id") == model) & (F.size("embedding") == (dim or MODEL_DIMS[model])) & knn.usable("embedding")


def unsearchable_episodes(audio: DataFrame, raw: DataFrame, changes: DataFrame, chunks: DataFrame, model: str = INDEX_MODEL) -> DataFrame:
    """``(filename, stage)`` of every episode that no search can return: the first stage at which it dropped out.

    Each table states facts about file names, and all facts meet in one
    aggregation. Names are compared exactly, but an episode may end in ``.mp3`` of
    any case, so that wrongly named uploads are traced too.
    """
    name, text = file_name("path"), F.col("transcript_text")
    told = ~is_blank(text)

    def facts(rows: DataFrame, **found: Column) -> DataFrame:
        """The facts that hold for any row of a file name."""
        stated = F.array_compact(F.array(*[F.when(holds, F.lit(fact)) for fact, holds in found.items()]))
        return rows.select("filename", F.explode(stated).alias("fact"))

    always = F.lit(True)
    episode = F.lower("filename").endswith(".mp3") & ~F.substring("filename", 1, 1).isin("_", ".")
    known = (
        facts(audio.select(name.alias("filename"), "path", "length"), episode=episode, eligible=is_eligible_audio("path", "length"))
        .unionByName(facts(raw, transcribed=always, heard=told))
        .unionByName(facts(changes, cleaned=always))
        .unionByName(facts(current_rows(changes), live=always, text=told))
        .unionByName(facts(current_entries(chunks), indexed=always, searchable=searchable_entry(model)))
        .groupBy("filename").agg(F.collect_set("fact").alias("facts"))
    )
    lost_at = {
        "eligible": "skipped", "transcribed": "not_transcribed", "heard": "no_text", "cleaned": "not_cleaned",
        "live": "deleted", "text": "text_lost", "indexed": "not_indexed", "searchable": "bad_vectors",
    }
    stage = F.coalesce(*[F.when(~F.array_contains("facts", fact), F.lit(stage)) for fact, stage in lost_at.items()])
    lost = known.where(F.array_contains("facts", "episode") & ~F.array_contains("facts", "searchable"))
    return lost.select("filename", stage.alias("stage"))

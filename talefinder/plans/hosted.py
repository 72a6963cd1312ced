"""Jobs that call hosted models, configured through the session.

Endpoints are read from the session configuration
(``talefinder.speech.url``, ``talefinder.llm.url`` / ``talefinder.llm.model``,
``talefinder.embed.url`` / ``talefinder.embed.model``); tokens come from
environment variables on the executors. ``talefinder.model.concurrency``
bounds the tasks calling a model at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talefinder.functions.text import prompt
from talefinder.operators import inference
from talefinder.operators.index import chunk_index
from talefinder.operators.requests import searchable
from talefinder.operators.transcripts import CLEANING_INSTRUCTION
from talefinder.session import new_work_dir
from talefinder.sources.tables import read_table
from talefinder.streaming import ingest


def _conf(spark: SparkSession, key: str) -> str:
    value = spark.conf.get(key, None)
    if not value:
        raise RuntimeError(f"set {key} to the model endpoint")
    return value


def _concurrency(spark: SparkSession) -> int:
    return int(spark.conf.get("talefinder.model.concurrency", "8"))


def transcribe_with_speech_model(spark: SparkSession, root: str) -> DataFrame:
    """Transcribe the audio table with the hosted speech model; failures go to a side table."""
    backend = inference.HttpSpeech(url=_conf(spark, "talefinder.speech.url"))
    tables = ingest.IngestTables.at(new_work_dir(spark, "speech"))
    return ingest.transcribe_table(read_table(spark, root, "audio_files"), tables, backend, partitions=_concurrency(spark))


def rewrite_with_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Clean every raw transcript with the hosted language model."""
    backend = inference.HttpChat(url=_conf(spark, "talefinder.llm.url"), model=_conf(spark, "talefinder.llm.model"))
    raw = read_table(spark, root, "raw_transcripts").repartition(_concurrency(spark))
    answer = inference.rewrite(prompt("transcript_text", CLEANING_INSTRUCTION), backend)
    return raw.withColumn("transcript_text", answer.text)


def embed_with_hosted_model(spark: SparkSession, root: str) -> DataFrame:
    """Embed current transcript chunks and search texts with one hosted model."""
    url, model = _conf(spark, "talefinder.embed.url"), _conf(spark, "talefinder.embed.model")
    backend = inference.HttpEmbedding(url=url, model=model)
    n = _concurrency(spark)
    chunks = chunk_index(read_table(spark, root, "clean_changes")).select(
        F.lit("chunk").alias("kind"), "filename", "chunk_id", F.lit(None).cast("long").alias("query_id"), F.col("chunk_text").alias("text")
    )
    queries = searchable(read_table(spark, root, "search_requests")).select(
        F.lit("query").alias("kind"), F.lit(None).cast("string").alias("filename"), F.lit(None).cast("int").alias("chunk_id"), "query_id", F.col("query_text").alias("text")
    )
    both = chunks.unionByName(queries).repartition(n)
    return both.withColumn("embedding", inference.embed("text", backend)).withColumn("model_id", F.lit(model))

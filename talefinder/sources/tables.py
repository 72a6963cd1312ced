"""Schemas of the pipeline's tables and readers for them.

Each table is a Parquet dataset named ``<root>/<name>.parquet``. Readers state
the schema, so a scan never infers it and column pruning reaches the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSCRIPT_COLUMNS = ["filename", "series", "episode", "transcript_text", "processed_at"]

TRANSCRIPT_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("episode", T.StringType()),
        T.StructField("transcript_text", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

AUDIO_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

CHANGE_SCHEMA = T.StructType(
    TRANSCRIPT_SCHEMA.fields
    + [
        T.StructField("change_type", T.StringType()),
        T.StructField("commit_version", T.LongType()),
        T.StructField("commit_timestamp", T.TimestampType()),
    ]
)

CHUNK_VECTOR_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("chunk_id", T.IntegerType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("model_id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)

SEARCH_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("query_embedding", T.ArrayType(T.FloatType())),
        T.StructField("model_id", T.StringType()),
    ]
)

RELEVANCE_LABEL_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("relevance", T.IntegerType()),
    ]
)

MODEL_CALL_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("latency_ms", T.LongType()),
        T.StructField("error_text", T.StringType()),
    ]
)

NOISE_PHRASE_SCHEMA = T.StructType(
    [
        T.StructField("phrase_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("phrase", T.StringType()),
    ]
)

SCHEMAS = {
    "audio_files": AUDIO_SCHEMA,
    "raw_transcripts": TRANSCRIPT_SCHEMA,
    "clean_changes": CHANGE_SCHEMA,
    "chunk_vectors": CHUNK_VECTOR_SCHEMA,
    "search_requests": SEARCH_REQUEST_SCHEMA,
    "search_relevance_labels": RELEVANCE_LABEL_SCHEMA,
    "model_calls": MODEL_CALL_SCHEMA,
    "noise_phrases": NOISE_PHRASE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the pipeline's tables from ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table's Parquet data under ``root`` as a stream of appended files.

    The table is ``<name>.parquet``: a file, or a folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    local = path.removeprefix("file:")
    if local.startswith("/") and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.option("recursiveFileLookup", "true").parquet(path)

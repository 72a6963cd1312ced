"""Readers for the pipeline's tables and its episode audio folder."""

from talefinder.sources.audio import read_audio
from talefinder.sources.tables import SCHEMAS, TRANSCRIPT_COLUMNS, TRANSCRIPT_SCHEMA, read_table, stream_table

__all__ = ["SCHEMAS", "TRANSCRIPT_COLUMNS", "TRANSCRIPT_SCHEMA", "read_audio", "read_table", "stream_table"]

"""The episode folder as a DataFrame of files.

Spark's ``binaryFile`` source gives one row per file with ``path``,
``modificationTime``, ``length`` and ``content``. The same reader serves a
one-off backfill and an incremental stream; the stream remembers which files
it has committed in its checkpoint.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from talefinder.functions.text import is_eligible_audio
from talefinder.sources.tables import AUDIO_SCHEMA

# Files older than this are still new to a stream that has not seen them.
MAX_FILE_AGE = "36500d"


def literal_path(path: str) -> str:
    """A path that the file source takes as it is, although its name holds pattern characters."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_audio(
    spark: SparkSession,
    folder: str | list[str],
    *,
    streaming: bool = False,
    max_files: int | None = None,
    glob: str = "*.mp3",
) -> DataFrame:
    """Episode files under ``folder`` (sub-folders included).

    ``folder`` may also be a list of file paths; then only those files are
    opened, which is how failed files are read again without scanning the
    whole folder.

    Only names ending in ``.mp3`` exactly, not starting with ``_`` or ``.``,
    with at least one byte are returned. ``max_files`` bounds the files of a
    micro-batch when streaming.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("binaryFile")
        .schema(AUDIO_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
    )
    if streaming:
        reader = reader.option("maxFileAge", MAX_FILE_AGE)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.load(folder) if isinstance(folder, str) else reader.load(path=folder)
    return df.where(is_eligible_audio("path", "length"))

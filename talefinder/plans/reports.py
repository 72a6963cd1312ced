"""Batch jobs over the pipeline's tables, one function per report.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talefinder.operators import audio as A
from talefinder.operators import calls as C
from talefinder.operators import changefeed as CF
from talefinder.operators import phrases as P
from talefinder.operators import requests as R
from talefinder.operators import transcripts as TR
from talefinder.sources.tables import TRANSCRIPT_COLUMNS, read_table

DEFAULT_AS_OF_VERSION = 2000
DEFAULT_NEW_VERSION = 3000
# Characters whose names cleaning must keep.
CHARACTER_NAMES = [
    "Pip", "Rusty", "Marla", "Bolt", "Clover", "Hugo", "Tess", "Widget", "Barnaby", "Sprocket", "Juniper", "Ossie", "Fenwick", "Dotty",
]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Raw transcripts


def strip_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Every raw transcript with Unicode white space stripped from both ends."""
    return TR.stripped_text(_t(spark, root, "raw_transcripts"))


def cleaning_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The language-model prompt of every raw transcript."""
    return TR.cleaning_prompts(_t(spark, root, "raw_transcripts"))


def hit_display(spark: SparkSession, root: str) -> DataFrame:
    """Heading and snippet of every raw transcript, as a search hit shows them."""
    return TR.hit_display(_t(spark, root, "raw_transcripts"))


def empty_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Raw transcripts with null, empty or blank text."""
    return TR.empty_transcripts(_t(spark, root, "raw_transcripts"))


def transcript_text_stats(spark: SparkSession, root: str) -> DataFrame:
    """Characters, words and lines of every raw transcript."""
    return TR.text_stats(_t(spark, root, "raw_transcripts"))


def latest_transcript_per_file(spark: SparkSession, root: str) -> DataFrame:
    """The latest raw transcript of every file name."""
    return CF.latest_per_file(_t(spark, root, "raw_transcripts"))


def episode_number_drift(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose stored numbers disagree with the naming rule."""
    return TR.episode_number_drift(_t(spark, root, "raw_transcripts"))


def duplicate_episode_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Series-episode numbers claimed by several file names."""
    return TR.duplicate_episode_numbers(_t(spark, root, "raw_transcripts"))


def series_episode_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing episode numbers per series."""
    return TR.series_episode_gaps(_t(spark, root, "raw_transcripts"))


def series_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, files, unusable texts and mean length per series."""
    return TR.series_summary(_t(spark, root, "raw_transcripts"))


def remove_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Raw transcripts without disclaimer, credits and misheard fragments."""
    return TR.remove_boilerplate(_t(spark, root, "raw_transcripts"), _t(spark, root, "noise_phrases"))


def boilerplate_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each noise phrase occurs in raw transcripts."""
    return TR.boilerplate_frequency(_t(spark, root, "raw_transcripts"), _t(spark, root, "noise_phrases"))


def chunk_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Every raw transcript split into 128-word windows overlapping by 32 words."""
    from talefinder.operators.index import chunk_rows

    return chunk_rows(_t(spark, root, "raw_transcripts"), keep=("filename", "processed_at"))


def cleaning_shrinkage(spark: SparkSession, root: str) -> DataFrame:
    """Raw and cleaned lengths side by side, with suspicious losses flagged."""
    return TR.cleaning_shrinkage(_t(spark, root, "raw_transcripts"), _t(spark, root, "clean_changes"))


def cleaning_audit(spark: SparkSession, root: str, names: list[str] = CHARACTER_NAMES) -> DataFrame:
    """Clean transcripts that still hold noise phrases or lost character names."""
    return TR.cleaning_audit(_t(spark, root, "raw_transcripts"), _t(spark, root, "clean_changes"), _t(spark, root, "noise_phrases"), names)


def uncleaned_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows the cleaning stage has not produced a row for yet."""
    return TR.uncleaned(_t(spark, root, "raw_transcripts"), _t(spark, root, "clean_changes"))


# Clean table change feed


def apply_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """The current clean table rebuilt from its change feed."""
    return CF.live_rows(_t(spark, root, "clean_changes"))


def transcripts_as_of(spark: SparkSession, root: str, version: int = DEFAULT_AS_OF_VERSION) -> DataFrame:
    """The clean table as it stood after ``version``."""
    return CF.live_rows(_t(spark, root, "clean_changes"), version)


def changed_rows(
    spark: SparkSession, root: str, old_version: int = DEFAULT_AS_OF_VERSION, new_version: int = DEFAULT_NEW_VERSION
) -> DataFrame:
    """Inserted, updated and deleted file names between two versions."""
    return CF.changed_rows(_t(spark, root, "clean_changes"), old_version, new_version)


def change_feed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Inserts, updates and deletes per commit."""
    return CF.change_summary(_t(spark, root, "clean_changes"))


def transcript_history(spark: SparkSession, root: str) -> DataFrame:
    """Per file name, its clean transcript's change history and live rows."""
    return CF.file_history(_t(spark, root, "clean_changes"))


# Audio folder


def list_audio_files(spark: SparkSession, root: str) -> DataFrame:
    """Episode files an ingest run picks up, with size and checksum."""
    return A.list_audio_files(_t(spark, root, "audio_files"))


def skipped_audio_files(spark: SparkSession, root: str) -> DataFrame:
    """Folder files ingestion skips, and why."""
    return A.skipped_audio_files(_t(spark, root, "audio_files"))


def episode_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Series and episode numbers of every file path."""
    return A.episode_numbers(_t(spark, root, "audio_files"))


def duplicate_audio_content(spark: SparkSession, root: str) -> DataFrame:
    """Eligible files with byte-identical content."""
    return A.duplicate_audio_content(_t(spark, root, "audio_files"))


def duplicate_file_names(spark: SparkSession, root: str) -> DataFrame:
    """File names found at several eligible paths."""
    return A.duplicate_file_names(_t(spark, root, "audio_files"))


def untranscribed_files(spark: SparkSession, root: str) -> DataFrame:
    """Eligible files with no transcript of their name."""
    return A.untranscribed_files(_t(spark, root, "audio_files"), _t(spark, root, "raw_transcripts"))


def orphan_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Transcript names whose audio file is gone."""
    return A.orphan_transcripts(_t(spark, root, "raw_transcripts"), _t(spark, root, "audio_files"))


def transcription_delay(spark: SparkSession, root: str) -> DataFrame:
    """Hours from upload to first transcript per eligible file."""
    return A.transcription_delay(_t(spark, root, "audio_files"), _t(spark, root, "raw_transcripts"))


# Model call log


def calls_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Model calls and failures per file and stage."""
    return C.calls_per_file(_t(spark, root, "model_calls"))


def error_rates_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily calls, errors and error share per stage."""
    return C.error_rates_by_day(_t(spark, root, "model_calls"))


def latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 latency per stage."""
    return C.latency_quantiles(_t(spark, root, "model_calls"))


def poison_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose transcription keeps failing run after run."""
    return C.poison_files(_t(spark, root, "model_calls"))


def rate_limit_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, throttling, back-off and outcome per run and file."""
    return C.rate_limit_outcomes(_t(spark, root, "model_calls"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Files tried and transcribed, calls and throttling per run."""
    return C.run_summary(_t(spark, root, "model_calls"))


def retry_schedule_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each retry after a 429 waited its scheduled back-off."""
    return C.retry_schedule_check(_t(spark, root, "model_calls"))


def new_noise_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Disclaimers, credits and misheard fragments that recur across episodes, and whether cleaning knows them."""
    return P.recurring_phrases(_t(spark, root, "raw_transcripts"), _t(spark, root, "noise_phrases"))


# Search requests


def normalize_queries(spark: SparkSession, root: str) -> DataFrame:
    """Search texts stripped at both ends, blank ones dropped."""
    return R.normalize_queries(_t(spark, root, "search_requests"))


def popular_queries(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent normalised search texts."""
    return R.popular_queries(_t(spark, root, "search_requests"))


def distinct_query_count(spark: SparkSession, root: str) -> DataFrame:
    """Requests and approximate distinct texts per day."""
    return R.distinct_query_count(_t(spark, root, "search_requests"))


def embed_text(spark: SparkSession, root: str) -> DataFrame:
    """Hashed-token buckets of every non-blank search text."""
    return R.embed_text(_t(spark, root, "search_requests"))


def query_vector_validation(spark: SparkSession, root: str) -> DataFrame:
    """Search requests whose stored vector cannot be searched."""
    return R.query_vector_validation(_t(spark, root, "search_requests"))


__all__ = [n for n, v in list(globals().items()) if callable(v) and getattr(v, "__module__", None) == __name__ and not n.startswith("_")]

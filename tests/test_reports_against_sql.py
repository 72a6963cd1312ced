"""Report jobs compared with independent DuckDB statements of their results."""

from __future__ import annotations

import os

import pytest

from talefinder.plans import reports
from talefinder.plans import reports_sql as Q

from tests.conftest import bag, duck

CASES = [
    ("strip_whitespace", Q.STRIP_WHITESPACE_SQL),
    ("hit_display", Q.HIT_DISPLAY_SQL),
    ("empty_transcripts", Q.EMPTY_TRANSCRIPTS_SQL),
    ("transcript_text_stats", Q.TRANSCRIPT_TEXT_STATS_SQL),
    ("latest_transcript_per_file", Q.LATEST_TRANSCRIPT_PER_FILE_SQL),
    ("episode_numbers", Q.EPISODE_NUMBERS_SQL),
    ("skipped_audio_files", Q.SKIPPED_AUDIO_FILES_SQL),
    ("duplicate_file_names", Q.DUPLICATE_FILE_NAMES_SQL),
    ("untranscribed_files", Q.UNTRANSCRIBED_FILES_SQL),
    ("orphan_transcripts", Q.ORPHAN_TRANSCRIPTS_SQL),
    ("transcription_delay", Q.TRANSCRIPTION_DELAY_SQL),
    ("calls_per_file", Q.CALLS_PER_FILE_SQL),
    ("error_rates_by_day", Q.ERROR_RATES_BY_DAY_SQL),
    ("poison_files", Q.POISON_FILES_SQL),
    ("rate_limit_outcomes", Q.RATE_LIMIT_OUTCOMES_SQL),
    ("run_summary", Q.RUN_SUMMARY_SQL),
    ("retry_schedule_check", Q.RETRY_SCHEDULE_CHECK_SQL),
    ("normalize_queries", Q.NORMALIZE_QUERIES_SQL),
    ("popular_queries", Q.POPULAR_QUERIES_SQL),
    ("change_feed_summary", Q.CHANGE_FEED_SUMMARY_SQL),
    ("uncleaned_transcripts", Q.UNCLEANED_TRANSCRIPTS_SQL),
    ("query_vector_validation", Q.QUERY_VECTOR_VALIDATION_SQL),
    ("series_summary", Q.SERIES_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_dir, scale, name, sql):
    root = os.path.join(data_dir, scale)
    df = getattr(reports, name)(spark, root)
    cols, expected = duck(root, sql)
    assert df.columns == cols
    got = bag(df.collect())
    exp = bag(expected)
    assert got == exp, (got - exp, exp - got)

"""DuckDB SQL stating what some report jobs return, over the same tables.

Each constant is an independent statement of one job's result, used to test
the Spark job against it. Tables are views under their own names.
"""

# The 29 white-space characters of Python's str.strip(), as a DuckDB expression.
WS = (
    "(chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)"
    "||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)"
    "||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)"
    "||chr(8239)||chr(8287)||chr(12288))"
)
# The same set as an RE2 character class body.
WS_RE = r"\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

STRIP_WHITESPACE_SQL = f"""
SELECT filename, processed_at, trim(transcript_text, {WS}) AS transcript_text
FROM raw_transcripts
"""

HIT_DISPLAY_SQL = """
SELECT filename, processed_at,
       coalesce(series, '?') || '. sorozat, ' || coalesce(episode, '?') || '. rész' AS heading,
       CASE WHEN length(transcript_text) > 450 THEN substring(transcript_text, 1, 450) || '…'
            ELSE transcript_text END AS snippet
FROM raw_transcripts
"""

EMPTY_TRANSCRIPTS_SQL = f"""
SELECT filename, processed_at,
       CASE WHEN transcript_text IS NULL THEN 'null'
            WHEN transcript_text = '' THEN 'empty'
            ELSE 'blank' END AS problem
FROM raw_transcripts
WHERE transcript_text IS NULL OR trim(transcript_text, {WS}) = ''
"""

TRANSCRIPT_TEXT_STATS_SQL = f"""
SELECT filename, processed_at,
       CAST(length(transcript_text) AS BIGINT) AS n_chars,
       CAST(length(regexp_extract_all(transcript_text, '[^{WS_RE}]+')) AS BIGINT) AS n_words,
       CAST(CASE WHEN transcript_text IS NULL THEN NULL
                 WHEN transcript_text = '' THEN 0
                 ELSE length(transcript_text) - length(replace(transcript_text, chr(10), '')) + 1 END AS BIGINT) AS n_lines
FROM raw_transcripts
"""

LATEST_TRANSCRIPT_PER_FILE_SQL = """
SELECT filename, series, episode, transcript_text, processed_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY filename
    ORDER BY processed_at DESC NULLS LAST, transcript_text ASC NULLS LAST, series, episode) AS rn
  FROM raw_transcripts)
WHERE rn = 1
"""

_NAME = "regexp_extract(path, '[^/]*$')"
_STEM = f"coalesce(nullif(regexp_extract({_NAME}, '^(\\.*[^.].*)\\.[^.]*$', 1), ''), {_NAME})"

EPISODE_NUMBERS_SQL = f"""
WITH s AS (SELECT path, {_NAME} AS filename, {_STEM} AS stem FROM audio_files),
m AS (
  SELECT path, filename,
         regexp_extract(stem, '(?i)S([0-9]+)E([0-9]+)', 1) AS a1, regexp_extract(stem, '(?i)S([0-9]+)E([0-9]+)', 2) AS a2,
         regexp_extract(stem, '([0-9]+)_([0-9]+)', 1) AS b1, regexp_extract(stem, '([0-9]+)_([0-9]+)', 2) AS b2
  FROM s)
SELECT path, filename,
       CASE WHEN a1 <> '' THEN regexp_replace(a1, '^0+([0-9])', '\\1') WHEN b1 <> '' THEN regexp_replace(b1, '^0+([0-9])', '\\1') ELSE 'unknown' END AS series,
       CASE WHEN a1 <> '' THEN regexp_replace(a2, '^0+([0-9])', '\\1') WHEN b1 <> '' THEN regexp_replace(b2, '^0+([0-9])', '\\1') ELSE 'unknown' END AS episode
FROM m
"""

_ELIGIBLE = f"(NOT starts_with({_NAME}, '_') AND NOT starts_with({_NAME}, '.') AND ends_with({_NAME}, '.mp3') AND length > 0)"

SKIPPED_AUDIO_FILES_SQL = f"""
SELECT path,
       CASE WHEN starts_with({_NAME}, '_') OR starts_with({_NAME}, '.') THEN 'hidden'
            WHEN NOT ends_with({_NAME}, '.mp3') THEN 'not_mp3'
            ELSE 'empty' END AS reason
FROM audio_files WHERE NOT {_ELIGIBLE}
"""

DUPLICATE_FILE_NAMES_SQL = f"""
SELECT {_NAME} AS filename, count(*) AS n_paths, list_sort(list(path)) AS paths
FROM audio_files WHERE {_ELIGIBLE}
GROUP BY 1 HAVING count(*) >= 2
"""

UNTRANSCRIBED_FILES_SQL = f"""
SELECT path, {_NAME} AS filename, modificationTime, length
FROM audio_files a
WHERE {_ELIGIBLE} AND NOT EXISTS (SELECT 1 FROM raw_transcripts r WHERE r.filename = {_NAME})
"""

ORPHAN_TRANSCRIPTS_SQL = f"""
SELECT filename, count(*) AS rows, max(processed_at) AS last_processed_at
FROM raw_transcripts r
WHERE NOT EXISTS (SELECT 1 FROM audio_files a WHERE r.filename = regexp_extract(a.path, '[^/]*$'))
GROUP BY filename
"""

TRANSCRIPTION_DELAY_SQL = f"""
WITH f AS (SELECT filename, min(processed_at) AS first_processed_at FROM raw_transcripts GROUP BY filename)
SELECT a.path, a.modificationTime, f.first_processed_at,
       (epoch_us(f.first_processed_at) - epoch_us(a.modificationTime)) / 3600000000.0 AS delay_hours
FROM audio_files a JOIN f ON f.filename = regexp_extract(a.path, '[^/]*$')
WHERE {_ELIGIBLE}
"""

_CALLS = "(SELECT DISTINCT * FROM model_calls)"

CALLS_PER_FILE_SQL = f"""
SELECT filename, stage, count(*) AS calls, count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failures,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM {_CALLS} c WHERE filename IS NOT NULL GROUP BY filename, stage
"""

ERROR_RATES_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, stage, count(*) AS calls,
       count(*) FILTER (WHERE status IS NULL OR status <> 200) AS errors,
       (count(*) FILTER (WHERE status IS NULL OR status <> 200))::DOUBLE / count(*) AS error_share
FROM {_CALLS} c GROUP BY 1, 2
"""

POISON_FILES_SQL = f"""
SELECT filename, count(DISTINCT run_id) AS runs_failed, count(*) AS calls,
       min(requested_at) AS first_failure, max(requested_at) AS last_failure,
       (list(status ORDER BY requested_at DESC, attempt DESC))[1] AS last_status
FROM {_CALLS} c
WHERE stage = 'transcribe' AND filename IS NOT NULL
GROUP BY filename
HAVING count(*) FILTER (WHERE status = 200) = 0 AND count(DISTINCT run_id) >= 3
"""

RATE_LIMIT_OUTCOMES_SQL = f"""
WITH g AS (
  SELECT run_id, filename, CAST(count(*) AS INTEGER) AS attempts,
         CAST(count(*) FILTER (WHERE status = 429) AS INTEGER) AS throttled,
         (list(status ORDER BY requested_at DESC, attempt DESC))[1] AS last_status
  FROM {_CALLS} c WHERE stage = 'transcribe' GROUP BY run_id, filename)
SELECT run_id, filename, attempts, throttled, last_status,
       CASE WHEN last_status = 200 THEN 'ok'
            WHEN last_status = 429 AND attempts >= 5 THEN 'throttled_out'
            WHEN last_status = 429 THEN 'throttled'
            WHEN last_status IS NULL THEN 'timeout'
            ELSE 'error' END AS outcome,
       CAST(CASE WHEN attempts <= 1 THEN 0 WHEN attempts = 2 THEN 10 WHEN attempts = 3 THEN 40
                 WHEN attempts = 4 THEN 160 ELSE 460 END AS INTEGER) AS scheduled_wait_s
FROM g
"""

RUN_SUMMARY_SQL = f"""
SELECT run_id,
       count(DISTINCT filename) FILTER (WHERE stage = 'transcribe') AS files_tried,
       count(DISTINCT filename) FILTER (WHERE stage = 'transcribe' AND status = 200) AS files_ok,
       count(*) AS calls, count(*) FILTER (WHERE status = 429) AS throttled,
       min(requested_at) AS started_at, max(requested_at) AS ended_at
FROM {_CALLS} c GROUP BY run_id
"""

RETRY_SCHEDULE_CHECK_SQL = f"""
WITH c AS (
  SELECT *, lead(requested_at) OVER w AS next_at, lead(call_id) OVER w AS next_id
  FROM {_CALLS} x WHERE stage = 'transcribe'
  WINDOW w AS (PARTITION BY run_id, filename ORDER BY requested_at, attempt))
SELECT run_id, filename, attempt,
       (epoch_us(next_at) - (epoch_us(requested_at) + coalesce(latency_ms, 0) * 1000)) / 1000000.0 AS wait_s,
       CAST(CASE attempt WHEN 1 THEN 10 WHEN 2 THEN 30 WHEN 3 THEN 120 WHEN 4 THEN 300 END AS INTEGER) AS required_s,
       (epoch_us(next_at) - (epoch_us(requested_at) + coalesce(latency_ms, 0) * 1000)) / 1000000.0
         >= CASE attempt WHEN 1 THEN 10 WHEN 2 THEN 30 WHEN 3 THEN 120 WHEN 4 THEN 300 END AS ok
FROM c WHERE status = 429 AND next_id IS NOT NULL
"""

NORMALIZE_QUERIES_SQL = f"""
SELECT query_id, trim(query_text, {WS}) AS query_text FROM search_requests WHERE trim(query_text, {WS}) <> ''
"""

POPULAR_QUERIES_SQL = f"""
WITH n AS (
  SELECT regexp_replace(lower(trim(query_text, {WS})), '[{WS_RE}]+', ' ', 'g') AS query_norm, asked_at FROM search_requests),
g AS (SELECT query_norm, count(*) AS requests, min(asked_at) AS first_asked, max(asked_at) AS last_asked
      FROM n WHERE query_norm <> '' GROUP BY query_norm)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, query_norm ASC) AS INTEGER) AS rank, *
FROM g ORDER BY requests DESC, query_norm ASC LIMIT 20
"""

CHANGE_FEED_SUMMARY_SQL = """
SELECT commit_version, max(commit_timestamp) AS commit_timestamp,
       count(*) FILTER (WHERE change_type = 'insert') AS inserts,
       count(*) FILTER (WHERE change_type = 'update_postimage') AS updates,
       count(*) FILTER (WHERE change_type = 'delete') AS deletes
FROM (SELECT DISTINCT * FROM clean_changes) GROUP BY commit_version
"""

UNCLEANED_TRANSCRIPTS_SQL = """
SELECT DISTINCT filename, processed_at FROM raw_transcripts r
WHERE NOT EXISTS (SELECT 1 FROM clean_changes c
                  WHERE c.change_type = 'insert' AND c.filename = r.filename AND c.processed_at = r.processed_at)
"""

QUERY_VECTOR_VALIDATION_SQL = f"""
WITH q AS (
  SELECT query_id, query_embedding AS v, model_id,
         CASE model_id WHEN 'embed-m2' THEN 64 WHEN 'embed-m1' THEN 48 END AS dim
  FROM search_requests WHERE trim(query_text, {WS}) <> '')
SELECT query_id,
       CASE WHEN v IS NULL OR list_count(v) < length(v) THEN 'null'
            WHEN model_id IS NULL OR dim IS NULL THEN 'model'
            WHEN length(v) <> dim THEN 'dimension'
            WHEN list_bool_and(list_transform(v, lambda x: x = 0)) THEN 'zero'
            WHEN abs(sqrt(list_sum(list_transform(v, lambda x: x::DOUBLE * x::DOUBLE))) - 1) > 0.001 THEN 'not_unit'
            WHEN model_id <> 'embed-m2' THEN 'old_model' END AS reason
FROM q WHERE reason IS NOT NULL
"""

SERIES_SUMMARY_SQL = f"""
SELECT regexp_replace(series, '^0+([0-9])', '\\1') AS series, count(*) AS rows, count(DISTINCT filename) AS files,
       count(*) FILTER (WHERE transcript_text IS NULL OR trim(transcript_text, {WS}) = '') AS unusable,
       avg(length(transcript_text))::DOUBLE AS avg_chars
FROM raw_transcripts GROUP BY 1
"""

"""DuckDB SQL stating what the vector search jobs return, over the same tables.

An exhaustive statement: every comparable (request, current chunk) pair is
scored, then ranked. Used to test the blocked search against it.
"""

from talefinder.plans.reports_sql import WS

_PAIRS = f"""
WITH top AS (SELECT filename, max(version) AS v FROM chunk_vectors GROUP BY filename),
cur AS (
  SELECT c.filename, c.chunk_id, c.model_id, c.embedding AS e
  FROM chunk_vectors c JOIN top ON c.filename = top.filename AND c.version = top.v
  WHERE NOT c.deleted AND c.embedding IS NOT NULL AND list_count(c.embedding) = len(c.embedding)
    AND NOT list_bool_and(list_transform(c.embedding, lambda x: x = 0))),
q AS (
  SELECT query_id, model_id, query_embedding AS e FROM search_requests
  WHERE trim(query_text, {WS}) <> '' AND query_embedding IS NOT NULL AND list_count(query_embedding) = len(query_embedding)),
pairs AS (
  SELECT q.query_id, cur.filename, cur.chunk_id,
         round(list_sum(list_transform(range(1, len(q.e) + 1), lambda i: q.e[i]::DOUBLE * cur.e[i]::DOUBLE))
               / (sqrt(list_sum(list_transform(q.e, lambda x: x::DOUBLE * x::DOUBLE)))
                  * sqrt(list_sum(list_transform(cur.e, lambda x: x::DOUBLE * x::DOUBLE)))), 6) AS score
  FROM q JOIN cur ON q.model_id = cur.model_id AND len(q.e) = len(cur.e))
"""

VECTOR_TOP_K_SQL = (
    _PAIRS
    + """
SELECT query_id, CAST(rank AS INTEGER) AS rank, filename, score, chunk_id FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, filename, chunk_id) AS rank
  FROM pairs WHERE score IS NOT NULL AND NOT isnan(score))
WHERE rank <= 5
"""
)

CHUNK_SEARCH_SQL = (
    _PAIRS
    + """
, best AS (SELECT query_id, filename, max(score) AS score FROM pairs
           WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY query_id, filename)
SELECT query_id, CAST(rank AS INTEGER) AS rank, filename, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, filename) AS rank FROM best)
WHERE rank <= 5
"""
)

HITS_PER_EPISODE_SQL = f"""
SELECT filename, count(*) AS appearances, count(*) FILTER (WHERE rank = 1) AS top1
FROM ({CHUNK_SEARCH_SQL}) GROUP BY filename
"""

HIT_COUNTS_SQL = f"""
WITH h AS (SELECT query_id, count(*) AS n FROM ({CHUNK_SEARCH_SQL}) GROUP BY query_id)
SELECT r.query_id, CAST(coalesce(h.n, 0) AS INTEGER) AS hit_count, coalesce(h.n, 0) = 0 AS no_match
FROM search_requests r LEFT JOIN h ON r.query_id = h.query_id
WHERE trim(r.query_text, {WS}) <> ''
"""

"""Expected-result SQL (DuckDB dialect) for the final tables of the streaming jobs.

A streaming job's final table must equal the batch answer over everything
it read, whatever the batches; these statements give that batch answer over
the views ``messages`` and ``capture_runs``.
"""

from __future__ import annotations

from postlens.plans import analyses, authors, report
from postlens.plans.capture import _WORDS_SQL, ingest_sql


def _over_decoded(sql: str, source: str = "messages") -> str:
    body = sql.strip()
    head = f"WITH posts AS ({ingest_sql(source).strip()})"
    if body.upper().startswith("WITH "):
        return f"{head}, {body[5:]}"
    return f"{head} {body}"


STREAM_PARSE_POSTS_SQL = ingest_sql("messages")
STREAM_LANGUAGE_COUNTS_SQL = _over_decoded(analyses.LANGUAGE_COUNTS_SQL)
STREAM_COUNTRY_COUNTS_SQL = _over_decoded(analyses.COUNTRY_COUNTS_SQL)
STREAM_HASHTAG_COUNTS_SQL = _over_decoded(analyses.HASHTAG_COUNTS_SQL)
STREAM_MINUTE_COUNTS_SQL = _over_decoded(analyses.MINUTE_COUNTS_SQL)
STREAM_AUTHOR_COUNTS_SQL = _over_decoded(analyses.AUTHOR_POST_COUNTS_SQL)
STREAM_CLIENT_COUNTS_SQL = _over_decoded(analyses.CLIENT_COUNTS_SQL)
STREAM_VERIFIED_COUNTS_SQL = _over_decoded(analyses.VERIFIED_COUNTS_SQL)
STREAM_REPORT_SQL = _over_decoded(report.POST_REPORT_SQL)
STREAM_AUTHORS_BY_FRIENDS_SQL = _over_decoded(analyses.AUTHORS_BY_FRIENDS_SQL)
STREAM_PROFILE_HISTORY_SQL = _over_decoded(authors.AUTHOR_PROFILE_HISTORY_SQL)
STREAM_GEO_POINTS_SQL = _over_decoded(analyses.GEO_POINTS_SQL)
STREAM_AUTHOR_SNAPSHOT_SQL = _over_decoded(authors.AUTHOR_DIMENSION_SQL)

STREAM_DUPLICATE_FILTER_SQL = """
WITH p AS (
  SELECT json_extract_string(value, '$.id_str') AS id_str, run_id, msg_id, received_at FROM messages
  WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
)
SELECT id_str, run_id, msg_id FROM p WHERE id_str IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY received_at, msg_id) = 1
"""

_STORED = """
SELECT m.run_id, m.msg_id, m.value FROM @LINES@ m LEFT JOIN capture_runs r USING (run_id)
QUALIFY r.max_messages IS NULL
     OR row_number() OVER (PARTITION BY m.run_id ORDER BY m.received_at, m.msg_id) <= r.max_messages
"""

CAPTURE_STREAM_SQL = _STORED.replace("@LINES@", "messages")

_TRACKED = f"""
(SELECT m.* FROM messages m JOIN capture_runs r USING (run_id)
 WHERE json_valid(m.value) AND json_type(m.value::JSON) = 'OBJECT'
   AND json_extract_string(m.value, '$.text') IS NOT NULL
   AND len(list_filter(r.track, lambda p:
         len({_WORDS_SQL.format(x='p')}) > 0 AND
         list_has_all({_WORDS_SQL.format(x="json_extract_string(m.value, '$.text')")}, {_WORDS_SQL.format(x='p')}))) > 0)
"""

KEYWORD_CAPTURE_SQL = _STORED.replace("@LINES@", _TRACKED)

CAPTURE_PROGRESS_SQL = f"""
WITH s AS ({CAPTURE_STREAM_SQL.strip()}), c AS (SELECT run_id, COUNT(*) AS n FROM s GROUP BY run_id)
SELECT r.run_id, coalesce(c.n, 0) AS n_stored,
       CAST(coalesce(c.n, 0) AS DOUBLE) * 100.0 / CAST(r.max_messages AS DOUBLE) AS pct
FROM capture_runs r LEFT JOIN c USING (run_id)
"""

_FIRST_TRACKED_RUN = "(SELECT min(run_id) FROM capture_runs WHERE len(track) > 0)"

COLLECT_AND_REPORT_SQL = _over_decoded(
    report.POST_REPORT_SQL,
    source=f"(SELECT * FROM ({KEYWORD_CAPTURE_SQL.strip()}) WHERE run_id = {_FIRST_TRACKED_RUN})",
)

STREAM_DELETIONS_SQL = f"""
WITH p AS (
  SELECT json_extract_string(value, '$.id_str') AS id_str, {analyses.DUCKDB_POSTED_AT.format(c="json_extract_string(value, '$.created_at')")} AT TIME ZONE 'UTC' AS posted_at, received_at
  FROM messages WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT' AND json_extract_string(value, '$.id_str') IS NOT NULL
), n AS (
  SELECT json_extract_string(value, '$.delete.status.id_str') AS id_str, received_at AS deleted_at
  FROM messages WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT' AND json_extract_string(value, '$.id_str') IS NULL
)
SELECT id_str, min(deleted_at) AS deleted_at FROM p JOIN n USING (id_str)
WHERE deleted_at BETWEEN posted_at AND posted_at + INTERVAL 7 DAY AND received_at <= posted_at + INTERVAL 7 DAY GROUP BY id_str
"""

#: The whole feed under one cap of 10,000 messages.
FIRST_MESSAGES_SQL = "SELECT msg_id, value FROM messages ORDER BY received_at, msg_id LIMIT 10000"

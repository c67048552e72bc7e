"""Every job with an expected-result statement gives the same rows as DuckDB over the same tables."""

import pytest

from postlens import jobs
from postlens.plans import  feed, run_reports
from postlens.streaming import expected_sql as live
from tests.oracle import assert_same_rows, duck

STREAMING = {
    "stream_parse_posts": (jobs.stream_parse_posts, live.STREAM_PARSE_POSTS_SQL, False),
    "stream_language_counts": (jobs.stream_language_counts, live.STREAM_LANGUAGE_COUNTS_SQL, True),
    "stream_country_counts": (jobs.stream_country_counts, live.STREAM_COUNTRY_COUNTS_SQL, True),
    "stream_hashtag_counts": (jobs.stream_hashtag_counts, live.STREAM_HASHTAG_COUNTS_SQL, True),
    "stream_minute_counts": (jobs.stream_minute_counts, live.STREAM_MINUTE_COUNTS_SQL, False),
    "stream_author_counts": (jobs.stream_author_counts, live.STREAM_AUTHOR_COUNTS_SQL, True),
    "stream_client_counts": (jobs.stream_client_counts, live.STREAM_CLIENT_COUNTS_SQL, True),
    "stream_verified_counts": (jobs.stream_verified_counts, live.STREAM_VERIFIED_COUNTS_SQL, False),
    "stream_report": (jobs.stream_report, live.STREAM_REPORT_SQL, False),
    "stream_authors_by_friends": (jobs.stream_authors_by_friends, live.STREAM_AUTHORS_BY_FRIENDS_SQL, False),
    "stream_profile_history": (jobs.stream_profile_history, live.STREAM_PROFILE_HISTORY_SQL, False),
    "stream_deletions": (jobs.stream_deletions, live.STREAM_DELETIONS_SQL, False),
    "first_messages": (jobs.first_messages, live.FIRST_MESSAGES_SQL, False),
    "capture_file_report": (jobs.capture_file_report, live.STREAM_REPORT_SQL, False),
    "stream_geo_points": (jobs.stream_geo_points, live.STREAM_GEO_POINTS_SQL, False),
    "stream_author_snapshot": (jobs.stream_author_snapshot, live.STREAM_AUTHOR_SNAPSHOT_SQL, False),
    "stream_duplicate_filter": (jobs.stream_duplicate_filter, live.STREAM_DUPLICATE_FILTER_SQL, False),
    "capture_stream": (jobs.capture_stream, live.CAPTURE_STREAM_SQL, False),
    "keyword_capture": (jobs.keyword_capture, live.KEYWORD_CAPTURE_SQL, False),
    "capture_progress": (jobs.capture_progress, live.CAPTURE_PROGRESS_SQL, False),
    "collect_and_report": (jobs.collect_and_report, live.COLLECT_AND_REPORT_SQL, False),
    "stream_delivery_delays": (jobs.stream_delivery_delays, feed.DELIVERY_DELAYS_SQL, False),
}


@pytest.fixture(scope="module")
def cons(sf01, odd):
    return {"sf0.01": (sf01, duck(sf01)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("name", sorted(STREAMING))
def test_streaming_job_matches_expected_sql(spark, cons, name):
    job, sql, ordered = STREAMING[name]
    tables, con = cons["odd"]
    assert_same_rows(job(spark, tables), con, sql, ordered=ordered)

"""Ready-to-run jobs: each takes a session and the folder holding the stored
tables (``posts``, ``messages``, ``capture_runs`` as Parquet) and returns the
job's result as a DataFrame.

These are the entry points a scheduler or notebook calls; the functions they
wrap take DataFrames and can be reused on any source.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import client_label
from postlens.plans import analyses, approx, authors, breakdowns, capture, countries, feed, geo, partial_report, quality, report, run_health, run_reports as by_run, series, topics
from postlens.plans.archive import update_archive
from postlens.plans.dimension import merge_into_stored, write_partitioned_by_run
from postlens.plans.profile_history import read_history, stream_history, update_history
from postlens.schema import MESSAGE_SCHEMA
from postlens.session import new_work_dir
from postlens.sources.messages import decode_lines
from postlens.sources.paths import is_missing_path, read_parquet_or_empty
from postlens.sources.sinks import write_results
from postlens.sources.tables import read_posts_inferred as infer
from postlens.sources.tables import read_table, sql_over_posts
from postlens.streaming.capture import capture_progress as progress
from postlens.streaming.capture import capture_stream as start_capture
from postlens.streaming.capture import read_capture
from postlens.streaming.dedup import KEPT_SCHEMA, start_duplicate_filter
from postlens.streaming.deletions import DELETED, start_deletions
from postlens.streaming.live import (
    AUTHOR_SNAPSHOT_COLUMNS,
    COMPACT_EVERY,
    decoded,
    live_author_snapshot,
    live_table,
    read_live_table,
    start_change_log,
)
from postlens.streaming.report import read_part, start_parts
from postlens.streaming.source import run_by_arrival, run_to_end, stream_messages
from postlens.streaming.windows import minute_windows


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "capture_runs")


# --------------------------------------------------------------- analyses


def language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per language, largest first (the report's language table)."""
    return analyses.language_counts(_posts(spark, tables_dir))


def country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per tagged place country code ('' is a value), largest first."""
    return analyses.country_counts(_posts(spark, tables_dir))


def geo_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored point of every post with a coordinates struct, for the map."""
    return analyses.geo_points(_posts(spark, tables_dir))


def location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per profile location containing 'USA' (case-sensitive), largest first."""
    return analyses.location_counts(_posts(spark, tables_dir), "USA")


def author_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per author id, largest first: the most active authors."""
    return analyses.author_post_counts(_posts(spark, tables_dir))


def authors_by_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend count on each author's latest post(s), latest as the largest created_at text."""
    return analyses.authors_by_friends(_posts(spark, tables_dir), recency="text")


def authors_by_friends_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend count on each author's latest post(s), latest by posting time."""
    return analyses.authors_by_friends(_posts(spark, tables_dir), recency="time")


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per hashtag text, exact case and Unicode form, largest first."""
    return analyses.hashtag_counts(_posts(spark, tables_dir))


def minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per minute of day ('HH:mm'), days folded, in time order."""
    return analyses.minute_counts(_posts(spark, tables_dir))


def client_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per raw client source anchor, largest first."""
    return analyses.client_counts(_posts(spark, tables_dir))


def verified_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts by verified, unverified and unknown authors."""
    return analyses.verified_counts(_posts(spark, tables_dir))


# ----------------------------------------------------------------- series


def top_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used languages: the language bar chart series."""
    return series.top_languages(_posts(spark, tables_dir))


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent country codes: the country bar chart series."""
    return series.top_countries(_posts(spark, tables_dir))


def location_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten 'USA' locations with their share of those ten: the pie series."""
    return series.location_shares(_posts(spark, tables_dir))


def top_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten authors with most posts: the top-posters chart series."""
    return series.top_authors(_posts(spark, tables_dir))


def top_friend_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten rows of the friend ranking: the friends chart series."""
    return series.top_friend_authors(_posts(spark, tables_dir))


def hashtag_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten hashtags with their share of those ten: the hashtag pie series."""
    return series.hashtag_shares(_posts(spark, tables_dir))


def minute_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per minute of day with the minute as a decimal hour: the line chart series."""
    return series.minute_series(_posts(spark, tables_dir))


def top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent raw sources with their display label: the device chart series."""
    return series.top_clients(_posts(spark, tables_dir))


def verified_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per verified flag with each group's share of all posts."""
    return series.verified_shares(_posts(spark, tables_dir))


def client_counts_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw source with its post count and display label."""
    counts = analyses.client_counts(_posts(spark, tables_dir))
    return counts.select("source", client_label("source").alias("label"), "total_count").orderBy(
        F.col("total_count").desc(), "source"
    )


def client_label_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per display label, merging sources that share a label."""
    return breakdowns.client_label_totals(_posts(spark, tables_dir))


# -------------------------------------------------------------------- geo


def geo_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored point as longitude, latitude and its position on the map's Mercator plane."""
    return geo.geo_projection(_posts(spark, tables_dir))


def geo_view_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored points are in the map view, outside it, or incomplete."""
    return geo.geo_view_summary(_posts(spark, tables_dir))


def country_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place country: posts, posts carrying a point, and their share."""
    return geo.country_point_counts(_posts(spark, tables_dir))


def map_grid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points in view counted per 10-degree cell: a density layer."""
    return geo.map_grid_counts(_posts(spark, tables_dir))


# ---------------------------------------------------------------- authors


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: posts, distinct posts, first and last posting time, hashtags used."""
    return authors.author_activity(_posts(spark, tables_dir))


def author_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: posts, distinct clients, and the main client with its label and share of the posts."""
    return authors.author_clients(_posts(spark, tables_dir))


def author_friend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: friend count on the first and latest post and the change between them."""
    return authors.author_friend_changes(_posts(spark, tables_dir))


def author_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's latest stamp by text order and by real time, side by side."""
    return authors.author_last_seen(_posts(spark, tables_dir))


def author_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's full profile on their latest post(s) by posting time, ties kept."""
    return authors.author_latest_snapshot(_posts(spark, tables_dir))


def verified_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct authors per verified flag."""
    return authors.verified_authors(_posts(spark, tables_dir))


def author_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile versions (name, location, verified) per author with validity intervals, kept as a stored table.

    Later posts, older ones too, can be merged into the table by ``update_history``.
    """
    store = new_work_dir(spark, "author_profile_history")
    update_history(_posts(spark, tables_dir), store, 0)
    return read_history(spark, store)


def author_dimension_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the posts into an author table stored under the shared folder.

    A fresh table starts as an empty dimension; merging the same posts again
    later changes nothing.
    """
    table = new_work_dir(spark, "author_dimension")
    current = merge_into_stored(spark, _posts(spark, tables_dir), table)
    return current.select(*authors.DIMENSION_COLUMNS)


def country_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every post with its likely country, and count posts per country and what tells it."""
    table = new_work_dir(spark, "country_estimates")
    countries.estimate_countries(_posts(spark, tables_dir)).write.parquet(table)
    return countries.country_estimates(spark.read.parquet(table))


# ---------------------------------------------------------------- quality


def field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each field the report uses, posts that have it and posts that lack it."""
    return quality.field_coverage(_posts(spark, tables_dir))


def country_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with a country code, without one, and in all."""
    return quality.country_coverage(_posts(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids delivered more than once, with copies and distinct versions."""
    return quality.duplicate_deliveries(_posts(spark, tables_dir))


def distinct_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post table without exact repeats and without rows lacking an id."""
    return quality.distinct_posts(_posts(spark, tables_dir))


def post_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hashtag element of every post, with its position."""
    return breakdowns.post_hashtags(_posts(spark, tables_dir))


def language_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per language and country together."""
    return breakdowns.language_country_counts(_posts(spark, tables_dir))


def hashtag_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag occurrences per minute of day."""
    return breakdowns.hashtag_minute_counts(_posts(spark, tables_dir))


def minute_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per calendar minute, days kept apart."""
    return breakdowns.minute_timeline(_posts(spark, tables_dir))


# ---------------------------------------------------------------- approx


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct authors (HyperLogLog++, within a few percent)."""
    return approx.approx_distinct_authors(_posts(spark, tables_dir))


def approx_distinct_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct hashtag texts."""
    return approx.approx_distinct_hashtags(_posts(spark, tables_dir))


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used hashtags with estimated counts from a frequent-items sketch."""
    return approx.approx_top_hashtags(_posts(spark, tables_dir))


def approx_author_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of posts per author."""
    return approx.approx_author_activity_quantiles(_posts(spark, tables_dir))


# ------------------------------------------------- topics and campaigns


def hashtag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which hashtags are used together, in how many posts and how closely."""
    return topics.hashtag_pairs(_posts(spark, tables_dir))


def trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each posting day, the ten hashtags whose use rose most against the week before."""
    return topics.trending_hashtags(_posts(spark, tables_dir))


def copied_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts that several accounts posted as their own, a sign of coordinated campaigns."""
    return topics.copied_texts(_posts(spark, tables_dir))


def copy_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks of accounts that post the same texts as their own, directly or through others."""
    return topics.copy_networks(_posts(spark, tables_dir), new_work_dir(spark, "copy_networks"))


# ------------------------------------------------------- messages (batch)


def ingest_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every stored message and write the post table partitioned by run.

    Re-running replaces only the partitions of the runs present in the input.
    """
    target = new_work_dir(spark, "ingest_capture")
    decoded = capture.ingest_capture(_messages(spark, tables_dir))
    write_partitioned_by_run(decoded, target)
    return spark.read.schema(decoded.schema).parquet(target).select(*decoded.columns)


def capture_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run line account; broken lines are quarantined and runs needing attention flagged."""
    messages, runs = _messages(spark, tables_dir), _runs(spark, tables_dir)
    work = new_work_dir(spark, "capture_validation")
    kinds = capture.line_kinds(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        broken = kinds.where(F.col("kind") == "broken").select("msg_id", "run_id", "value")
        write_results(
            [
                (broken, f"{work}/quarantine"),
                (capture.run_flags(runs), f"{work}/run_flags"),
                (capture.capture_validation(messages, runs, kinds), f"{work}/account"),
            ]
        )
    finally:
        kinds.unpersist()
    return spark.read.parquet(f"{work}/account")


def capture_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected lines, unchanged, to a quarantine table and list them."""
    target = new_work_dir(spark, "capture_rejects")
    rejects = capture.capture_rejects(_messages(spark, tables_dir), with_value=True)
    rejects.write.mode("overwrite").partitionBy("reason").parquet(target)
    return spark.read.schema(rejects.schema).parquet(target).select("msg_id", "run_id", "reason")


def keyword_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose text matches 'rail strike' or 'open data', with the phrases matched."""
    return capture.keyword_matches(_posts(spark, tables_dir), list(capture.KEYWORD_MATCHES_PHRASES))


def keyword_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each run and tracked phrase, how many received posts match it."""
    return capture.keyword_match_counts(_messages(spark, tables_dir), _runs(spark, tables_dir))


def read_posts_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored lines as a JSON-lines capture, then read it with an inferred schema."""
    target = new_work_dir(spark, "capture_text")
    _messages(spark, tables_dir).select(F.col("value")).write.mode("overwrite").text(target)
    return infer(spark, target)


def posts_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer SQL over the post table registered as ``posts``."""
    return sql_over_posts(
        _posts(spark, tables_dir),
        "SELECT lang, COUNT(*) AS c FROM posts WHERE lang IS NOT NULL GROUP BY lang ORDER BY c DESC, lang",
    )


# ------------------------------------------------------------ feed health


def delivery_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: post lines and how long after posting they arrived."""
    return feed.delivery_delays(_messages(spark, tables_dir))


def stream_delivery_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery delays per run kept live over the arriving capture."""
    work = new_work_dir(spark, "stream_delivery_delays")
    agg = feed.delivery_delays(_message_stream(spark, tables_dir))
    run_to_end(
        start_change_log(agg, f"{work}/table", f"{work}/_checkpoint", keys=["run_id"], compact_every=COMPACT_EVERY)
    )
    return read_live_table(spark, f"{work}/table", ["run_id"], agg.schema).select(*agg.columns).orderBy(
        F.col("run_id")
    )


def arrival_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: lines received, active minutes, mean and peak lines per minute."""
    return feed.arrival_rate(_messages(spark, tables_dir))


def run_track_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: post texts received, how many match a tracked phrase of the run, and the share."""
    return feed.run_track_coverage(_messages(spark, tables_dir), _runs(spark, tables_dir))


def daily_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used hashtags of each UTC posting day, with their rank."""
    return breakdowns.daily_top_hashtags(_posts(spark, tables_dir))


def hashtag_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag: occurrences and distinct authors."""
    return feed.hashtag_authors(_posts(spark, tables_dir))


def capture_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of over 90 seconds in which a running capture received nothing."""
    return run_health.capture_outages(_messages(spark, tables_dir), _runs(spark, tables_dir))


def capture_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: posts received, posts the feed held back by its limit notices, and the share received."""
    account = new_work_dir(spark, "capture_completeness")
    lines = run_health.posts_and_limits(_messages(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run_health.capture_completeness(lines, _runs(spark, tables_dir)).write.parquet(account)
    finally:
        lines.unpersist()
    return spark.read.parquet(account)


def reach_by_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated authors that the runs of each tracked phrase reached together, from stored summaries of the runs."""
    folder = new_work_dir(spark, "run_reach")
    run_health.store_run_reach(_messages(spark, tables_dir), folder)
    return run_health.reach_by_phrase(_runs(spark, tables_dir), read_parquet_or_empty(spark, folder, "authors binary, run_id bigint"))


# ----------------------------------------------------------------- report


def post_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ten analyses, write each result and chart series to its folder, return their sizes."""
    out = new_work_dir(spark, "post_report")
    return report.post_report(_posts(spark, tables_dir), out)


def post_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post of all captures once, in the version received last, without deleted ones."""
    return update_archive(_messages(spark, tables_dir), new_work_dir(spark, "post_archive"))


def capture_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten-analysis report straight from capture files of plain JSON lines."""
    work = new_work_dir(spark, "capture_file_report")
    _messages(spark, tables_dir).select("value").write.text(f"{work}/captures")
    return report.report_capture_files(spark, f"{work}/captures", f"{work}/report")


def incremental_report(spark: SparkSession, tables_dir: str, first_before: int = 20240318000000) -> DataFrame:
    """One report over a growing set of runs: first those with an id below ``first_before``, then all.

    Returns the rows of each result after either call.
    """
    store, messages = new_work_dir(spark, "incremental_report"), _messages(spark, tables_dir)
    before = partial_report.result_sizes(by_run.add_runs(messages.where(F.col("run_id") < first_before), store))
    after = partial_report.result_sizes(by_run.add_runs(messages, store))
    return before.withColumnRenamed("n_rows", "n_rows_before").join(after, "analysis")


def run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten analyses for each capture run by itself, stored by run."""
    return by_run.report_by_run(_messages(spark, tables_dir), new_work_dir(spark, "run_reports"))


# -------------------------------------------------------------- streaming
#
# Each streaming job reads the stored ``messages`` table as a stream, runs
# until everything available is processed (``availableNow``), and returns the
# resulting table.  State, checkpoints and outputs go to a fresh folder under
# the session's shared checkpoint folder.


#: A backlog is worked off in micro-batches of about this size.
MAX_BATCH_BYTES = 16 << 30


#: Live minute windows take the feed in stretches of a week.
WEEK = 7 * 24 * 3600


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A pattern that only the table's own path matches: one file, or a folder of part files.
    table = f"{tables_dir}/messages.parque[t]"
    return stream_messages(spark, table, max_bytes_per_trigger=MAX_BATCH_BYTES)


def stream_parse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode arriving lines and append them to a post table partitioned by run."""
    work = new_work_dir(spark, "stream_parse_posts")
    rows = decoded(_message_stream(spark, tables_dir))
    query = (
        rows.writeStream.format("parquet")
        .partitionBy("run_id")
        .option("checkpointLocation", f"{work}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{work}/posts")
    )
    run_to_end(query)
    return spark.read.schema(rows.schema).parquet(f"{work}/posts").select(*rows.columns)


def _live_count_job(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    work = new_work_dir(spark, f"live_{kind}")
    agg, keys = live_table(decoded(_message_stream(spark, tables_dir)), kind)
    run_to_end(start_change_log(agg, f"{work}/table", f"{work}/_checkpoint", keys=keys, compact_every=COMPACT_EVERY))
    current = read_live_table(spark, f"{work}/table", keys, agg.schema)
    count_col = [c for c in agg.columns if c not in keys][0]
    return current.select(*agg.columns).orderBy(F.col(count_col).desc(), *[F.col(k).asc_nulls_first() for k in keys])


def stream_language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live posts per language over the arriving capture."""
    return _live_count_job(spark, tables_dir, "language")


def stream_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live posts per country over the arriving capture."""
    return _live_count_job(spark, tables_dir, "country")


def stream_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live hashtag occurrences over the arriving capture."""
    return _live_count_job(spark, tables_dir, "hashtag")


def stream_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live posts per minute of day over the arriving capture."""
    return _live_count_job(spark, tables_dir, "minute")


def stream_author_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live posts per author over the arriving capture."""
    return _live_count_job(spark, tables_dir, "author")


def stream_client_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live posts per client source over the arriving capture."""
    return _live_count_job(spark, tables_dir, "client")


def stream_verified_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live posts per verified flag over the arriving capture."""
    return _live_count_job(spark, tables_dir, "verified")


def _live_parts(spark: SparkSession, tables_dir: str, name: str, *parts: str) -> dict[str, DataFrame]:
    """Keep parts of the report current over the arriving capture; returns their tables."""
    work, posts = new_work_dir(spark, name), decoded(_message_stream(spark, tables_dir))
    run_to_end(start_parts(posts, f"{work}/parts", f"{work}/_checkpoint", parts))
    columns = decoded(_messages(spark, tables_dir).limit(0))
    return {part: read_part(spark, f"{work}/parts", part, columns) for part in parts}


def stream_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten-analysis report kept current while the capture arrives: rows of each of its tables."""
    return partial_report.result_sizes(partial_report.results(_live_parts(spark, tables_dir, "stream_report", *partial_report.PARTS)))


def stream_authors_by_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live friend ranking: friend count on each author's latest post(s), ties kept."""
    return partial_report.friend_ranking(_live_parts(spark, tables_dir, "stream_authors_by_friends", "friends")["friends"])


def stream_geo_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live map points: every stored point of the arriving capture."""
    return _live_parts(spark, tables_dir, "stream_geo_points", "points")["points"]


def stream_author_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The author dimension kept current from arriving posts."""
    work = new_work_dir(spark, "stream_author_snapshot")
    agg = live_author_snapshot(decoded(_message_stream(spark, tables_dir)))
    run_to_end(
        start_change_log(agg, f"{work}/table", f"{work}/_checkpoint", keys=["author_id"], compact_every=COMPACT_EVERY)
    )
    return read_live_table(spark, f"{work}/table", ["author_id"], agg.schema).select(*AUTHOR_SNAPSHOT_COLUMNS)


def stream_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored profile history kept correct while posts, late ones too, arrive."""
    work = new_work_dir(spark, "stream_profile_history")
    run_to_end(stream_history(decoded(_message_stream(spark, tables_dir)), f"{work}/history", f"{work}/_checkpoint"))
    return read_history(spark, f"{work}/history")


def stream_duplicate_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass each post on once, from its first arrival."""
    work = new_work_dir(spark, "stream_duplicate_filter")

    def start(lines: DataFrame) -> StreamingQuery:
        rows = decode_lines(lines, keep=("run_id", "msg_id", "received_at"))
        return start_duplicate_filter(rows, f"{work}/kept", f"{work}/_checkpoint")

    run_by_arrival(_messages(spark, tables_dir), start, f"{work}/arrived", MAX_BATCH_BYTES)
    return read_parquet_or_empty(spark, f"{work}/kept", KEPT_SCHEMA).select("id_str", "run_id", "msg_id")


def stream_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each received post that its author deleted, with the earliest notice that says so."""
    work = new_work_dir(spark, "stream_deletions")
    start = lambda lines: start_deletions(lines, f"{work}/deleted", f"{work}/_checkpoint")
    run_by_arrival(_messages(spark, tables_dir), start, f"{work}/arrived", MAX_BATCH_BYTES)
    return read_parquet_or_empty(spark, f"{work}/deleted", DELETED).select("id_str", "deleted_at")


def stream_minute_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live posts per event-time minute with a 10-minute watermark, open minutes included.

    The feed is taken a week at a time, so a post counts unless it arrives in a later
    week than one posted 10 minutes after it.
    """
    work, keys = new_work_dir(spark, "stream_minute_windows"), ["window_start", "window_end"]

    def start(lines: DataFrame) -> StreamingQuery:
        return start_change_log(minute_windows(decoded(lines)), f"{work}/table", f"{work}/_checkpoint", keys=keys, compact_every=COMPACT_EVERY)

    run_by_arrival(_messages(spark, tables_dir), start, f"{work}/arrived", seconds=WEEK)
    schema = minute_windows(decoded(_messages(spark, tables_dir))).schema
    return read_live_table(spark, f"{work}/table", keys, schema).select(*schema.names).orderBy("window_start")


def _run_capture(messages: DataFrame, runs: DataFrame, work: str, keywords: bool) -> str:
    """Run the collector over ``messages`` in order of arrival; returns the folder of its captures."""
    start = lambda lines: start_capture(lines, runs, f"{work}/captures", f"{work}/_checkpoint", keywords)
    run_by_arrival(messages, start, f"{work}/arrived", MAX_BATCH_BYTES)
    return f"{work}/captures"


def _stored_lines(spark: SparkSession, out: str) -> DataFrame:
    try:
        return read_capture(spark, out).select("run_id", "msg_id", "value")
    except Exception as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], MESSAGE_SCHEMA).select("run_id", "msg_id", "value")


def capture_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector: store each run's lines in arrival order up to its cap."""
    work = new_work_dir(spark, "capture_stream")
    return _stored_lines(spark, _run_capture(_messages(spark, tables_dir), _runs(spark, tables_dir), work, keywords=False))


def keyword_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector with keyword tracking: keep lines matching a phrase of their run, then cap."""
    work = new_work_dir(spark, "keyword_capture")
    return _stored_lines(spark, _run_capture(_messages(spark, tables_dir), _runs(spark, tables_dir), work, keywords=True))


def first_messages(spark: SparkSession, tables_dir: str, n: int = 10_000) -> DataFrame:
    """Collector with one cap for everything: the first ``n`` messages of the whole feed, of whatever run."""
    feed = _messages(spark, tables_dir).withColumn("run_id", F.lit(0).cast("bigint"))
    one_run = spark.range(1).select(
        F.lit(0).cast("bigint").alias("run_id"), F.lit("first_messages").alias("capture_name"), F.array().cast("array<string>").alias("track"), F.lit(n).cast("bigint").alias("max_messages")
    )
    out = _run_capture(feed, one_run, new_work_dir(spark, "first_messages"), keywords=False)
    return _stored_lines(spark, out).select("msg_id", "value")


def capture_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines per run against its cap, recorded after every batch."""
    runs = _runs(spark, tables_dir)
    out = _run_capture(_messages(spark, tables_dir), runs, new_work_dir(spark, "capture_progress"), keywords=False)
    return progress(spark, out, runs)


def collect_and_report(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Capture one run with keyword tracking and cap, decode it, and report on it.

    Without ``run_id`` the earliest run with a non-empty track is taken.
    """
    runs = _runs(spark, tables_dir)
    if run_id is None:
        run_id = runs.where(F.size("track") > 0).agg(F.min("run_id")).first()[0]
    one_run = runs.where(F.col("run_id") == F.lit(run_id))
    work = new_work_dir(spark, "collect_and_report")
    received = _messages(spark, tables_dir).where(F.col("run_id") == F.lit(run_id))
    out = _run_capture(received, one_run, work, keywords=True)
    try:
        lines = read_capture(spark, out)
    except Exception as err:
        if not is_missing_path(err):
            raise
        lines = spark.createDataFrame([], MESSAGE_SCHEMA)
    posts = decode_lines(lines, keep=("run_id", "msg_id"))
    posts.write.mode("overwrite").parquet(f"{work}/posts")
    return report.post_report(spark.read.parquet(f"{work}/posts"), f"{work}/report")

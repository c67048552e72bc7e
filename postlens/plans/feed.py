"""Feed health: how late posts arrive, how fast the feed runs, who uses each tag.

These views help run the collector: delivery delays tell how much lateness a
streaming watermark must allow; arrival rates show load per run; distinct
authors per hashtag separate broad topics from one account's spam.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import hashtag_texts, parse_created_at
from postlens.operators import keep_rows_where
from postlens.sources.messages import decode_lines, post_text

LATE_AFTER_S = 600
VERY_LATE_AFTER_S = 3600


def delivery_delays(messages: DataFrame) -> DataFrame:
    """Per run: post lines, and how long after posting they were received.

    ``delay_s`` is ``received_at`` minus the parsed ``created_at``, in seconds;
    lines whose time does not parse are left out.  Works on a stream too,
    where the aggregates are kept in the state store.
    """
    return delay_stats(decode_lines(messages, keep=("run_id", "received_at")))


def delay_stats(posts: DataFrame) -> DataFrame:
    """Delay aggregates per run over decoded post rows carrying ``received_at``."""
    posts = posts.where(F.col("id_str").isNotNull())
    delays = keep_rows_where(
        posts.select(
            "run_id",
            (F.unix_micros("received_at") - F.unix_micros(parse_created_at("created_at"))).alias("_us"),
        ),
        F.col("_us").isNotNull(),
    )
    delay_s = F.col("_us") / F.lit(1_000_000.0)
    return delays.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(delay_s > LATE_AFTER_S).alias("n_late_10m"),
        F.count_if(delay_s > VERY_LATE_AFTER_S).alias("n_late_1h"),
        F.max(delay_s).alias("max_delay_s"),
        # Mean from the exact integer sum, so it does not depend on summation order.
        (F.sum("_us") / F.count(F.lit(1)) / F.lit(1_000_000.0)).alias("mean_delay_s"),
    )


def arrival_rate(messages: DataFrame) -> DataFrame:
    """Per run: lines received, minutes with traffic, mean and peak lines per minute."""
    per_minute = (
        messages.select("run_id", F.date_trunc("minute", "received_at").alias("minute"))
        .groupBy("run_id", "minute")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_minute.groupBy("run_id").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).alias("active_minutes"),
        (F.sum("n") / F.count(F.lit(1))).alias("mean_per_minute"),
        F.max("n").alias("peak_per_minute"),
    )


def run_track_coverage(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: post texts received, how many match a tracked phrase of the run, and the share.

    The feed filters remotely; this measures how often a received post really
    carries a tracked phrase by the local word rule.
    """
    from postlens.functions import phrase_matches, word_list

    phrases = runs.select(
        "run_id",
        F.transform(F.coalesce("track", F.array().cast("array<string>")), lambda p: word_list(p)).alias("_p"),
    )
    texts = messages.select("run_id", post_text("value").alias("_text"))
    words = texts.withColumn("_w", word_list("_text"))
    joined = words.join(phrases, "run_id", "left")
    hit = F.coalesce(F.exists(F.col("_p"), lambda p: phrase_matches(F.col("_w"), p)), F.lit(False))
    per_run = joined.groupBy("run_id").agg(
        F.count("_text").alias("n_texts"),
        F.count_if(F.col("_text").isNotNull() & hit).alias("n_tracked"),
    )
    return runs.select("run_id").join(per_run, "run_id", "left").select(
        "run_id",
        F.coalesce("n_texts", F.lit(0)).alias("n_texts"),
        F.coalesce("n_tracked", F.lit(0)).alias("n_tracked"),
        F.try_divide(F.coalesce("n_tracked", F.lit(0)) * F.lit(100.0), F.col("n_texts").cast("double")).alias("pct"),
    )


def hashtag_authors(posts: DataFrame) -> DataFrame:
    """Per hashtag: occurrences and distinct authors using it, most authors first.

    The distinct count shuffles on (hashtag, author), so a tag one bot repeats
    millions of times spreads over many tasks.
    """
    uses = posts.select(
        F.explode(hashtag_texts("entities")).alias("hashtags"), F.col("user.id_str").alias("author")
    ).where(F.col("hashtags").isNotNull())
    return (
        uses.groupBy("hashtags")
        .agg(F.count(F.lit(1)).alias("count"), F.count_distinct("author").alias("n_authors"))
        .orderBy(F.col("n_authors").desc(), F.col("count").desc(), "hashtags")
    )


DELIVERY_DELAYS_SQL = """
WITH p AS (
  SELECT run_id, received_at, json_extract_string(value, '$.created_at') AS c FROM messages
  WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
    AND json_extract_string(value, '$.id_str') IS NOT NULL
), d AS (
  SELECT run_id,
         epoch_us(received_at) - epoch_us(CASE WHEN substring(c, 20, 7) = ' +0000 ' THEN
           try_strptime(substring(c, 5), '%b %d %H:%M:%S +0000 %Y') END) AS us
  FROM p
)
SELECT run_id, COUNT(*) AS n_posts, count_if(us / 1e6 > 600) AS n_late_10m,
       count_if(us / 1e6 > 3600) AS n_late_1h, max(us / 1e6) AS max_delay_s,
       sum(us) / COUNT(*) / 1e6 AS mean_delay_s
FROM d WHERE us IS NOT NULL GROUP BY run_id
"""

ARRIVAL_RATE_SQL = """
WITH m AS (
  SELECT run_id, date_trunc('minute', received_at) AS minute, COUNT(*) AS n FROM messages GROUP BY 1, 2
)
SELECT run_id, CAST(sum(n) AS BIGINT) AS n_lines, COUNT(*) AS active_minutes,
       sum(n) / COUNT(*) AS mean_per_minute, max(n) AS peak_per_minute
FROM m GROUP BY run_id
"""

HASHTAG_AUTHORS_SQL = """
WITH u AS (SELECT unnest(entities.hashtags).text AS hashtags, "user".id_str AS author FROM posts)
SELECT hashtags, COUNT(*) AS count, COUNT(DISTINCT author) AS n_authors FROM u
WHERE hashtags IS NOT NULL GROUP BY 1 ORDER BY n_authors DESC, count DESC, hashtags
"""

RUN_TRACK_COVERAGE_SQL = """
WITH t AS (
  SELECT run_id, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
                      THEN json_extract_string(value, '$.text') END AS text
  FROM messages
), w AS (
  SELECT t.run_id, t.text,
         list_filter(regexp_split_to_array(lower(t.text), '[^\\p{L}\\p{M}\\p{N}_]+'), lambda x: x <> '') AS tw,
         r.track
  FROM t LEFT JOIN capture_runs r USING (run_id)
), m AS (
  SELECT run_id, COUNT(text) AS n_texts,
         count_if(text IS NOT NULL AND len(list_filter(coalesce(track, []), lambda p:
            len(list_filter(regexp_split_to_array(lower(p), '[^\\p{L}\\p{M}\\p{N}_]+'), lambda x: x <> '')) > 0
            AND list_has_all(tw, list_filter(regexp_split_to_array(lower(p), '[^\\p{L}\\p{M}\\p{N}_]+'),
                                             lambda x: x <> '')))) > 0) AS n_tracked
  FROM w GROUP BY run_id
)
SELECT r.run_id, coalesce(n_texts, 0) AS n_texts, coalesce(n_tracked, 0) AS n_tracked,
       CAST(coalesce(n_tracked, 0) AS DOUBLE) * 100.0 / CAST(n_texts AS DOUBLE) AS pct
FROM capture_runs r LEFT JOIN m USING (run_id)
"""

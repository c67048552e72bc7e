"""Cross-tabs and derived tables over the report's dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import hashtag_texts, minute_of_day, parse_created_at, posting_day
from postlens.plans.analyses import DUCKDB_POSTED_AT


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """``id_str, hashtag``: a row per hashtag element; none for a null or empty list."""
    return posts.select("id_str", F.explode(hashtag_texts("entities")).alias("hashtag"))


def post_hashtags(posts: DataFrame) -> DataFrame:
    """One row per hashtag element of every post: ``id_str, position, hashtag``."""
    return posts.select("id_str", F.posexplode(F.col("entities.hashtags")).alias("position", "_h")).select(
        "id_str", F.col("position").cast("int").alias("position"), F.col("_h.text").alias("hashtag")
    )


def language_country_counts(posts: DataFrame) -> DataFrame:
    """Posts per (lang, country_code) where both are present."""
    pairs = posts.select("lang", F.col("place.country_code").alias("country_code")).where(
        F.col("lang").isNotNull() & F.col("country_code").isNotNull()
    )
    return (
        pairs.groupBy("lang", "country_code")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "lang", "country_code")
    )


def hashtag_minute_counts(posts: DataFrame) -> DataFrame:
    """Hashtag occurrences per minute of day; the null minute is kept."""
    uses = posts.select(
        minute_of_day("created_at").alias("time_in_hour"),
        F.explode(hashtag_texts("entities")).alias("hashtags"),
    ).where(F.col("hashtags").isNotNull())
    return (
        uses.groupBy("time_in_hour", "hashtags")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("time_in_hour").asc_nulls_first(), F.col("count").desc(), "hashtags")
    )


def minute_timeline(posts: DataFrame) -> DataFrame:
    """Posts per calendar minute (UTC), days kept apart; the unparsable group is kept."""
    minutes = posts.select(F.date_trunc("minute", parse_created_at("created_at")).alias("minute"))
    return (
        minutes.groupBy("minute")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("minute").asc_nulls_first())
    )


POST_HASHTAGS_SQL = """
SELECT id_str, CAST(g.i - 1 AS INT) AS position, entities.hashtags[g.i].text AS hashtag
FROM posts, LATERAL (SELECT unnest(range(1, len(entities.hashtags) + 1)) AS i) g
"""

LANGUAGE_COUNTRY_COUNTS_SQL = """
SELECT lang, place.country_code AS country_code, COUNT(*) AS count FROM posts
WHERE lang IS NOT NULL AND place.country_code IS NOT NULL
GROUP BY 1, 2 ORDER BY count DESC, lang, country_code
"""

HASHTAG_MINUTE_COUNTS_SQL = """
WITH h AS (
  SELECT substring(created_at, 12, 5) AS time_in_hour, unnest(entities.hashtags).text AS hashtags FROM posts
)
SELECT time_in_hour, hashtags, COUNT(*) AS count FROM h WHERE hashtags IS NOT NULL
GROUP BY 1, 2 ORDER BY time_in_hour NULLS FIRST, count DESC, hashtags
"""

MINUTE_TIMELINE_SQL = f"""
SELECT date_trunc('minute', {DUCKDB_POSTED_AT.format(c='created_at')}) AS minute, COUNT(*) AS count
FROM posts GROUP BY 1 ORDER BY minute NULLS FIRST
"""


def client_label_totals(posts: DataFrame) -> DataFrame:
    """Posts per client display label, merging sources that share a label.

    Rows are counted per raw source first, so the label is extracted once per
    distinct source rather than once per post.
    """
    from postlens.functions import client_label

    per_source = (
        posts.where(F.col("source").isNotNull()).groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_source.groupBy(client_label("source").alias("label"))
        .agg(F.sum("n").cast("bigint").alias("total_count"))
        .orderBy(F.col("total_count").desc(), F.col("label").asc_nulls_last())
    )


CLIENT_LABEL_TOTALS_SQL = """
SELECT nullif(regexp_extract(source, '(?s)^[^>]*>(.*?)</a>', 1), '') AS label, COUNT(*) AS total_count
FROM posts WHERE source IS NOT NULL GROUP BY 1 ORDER BY total_count DESC, label NULLS LAST
"""

CLIENT_COUNTS_LABELLED_SQL = """
SELECT source, nullif(regexp_extract(source, '(?s)^[^>]*>(.*?)</a>', 1), '') AS label,
       COUNT(*) AS total_count
FROM posts WHERE source IS NOT NULL GROUP BY source ORDER BY total_count DESC, source
"""


def daily_top_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags of each UTC posting day, with their rank.

    Counts are partial aggregates per (day, tag); the per-day ranking is a
    rank-limited window, so each task forwards at most ``k`` rows per day.
    Ties are broken by hashtag text.
    """
    from pyspark.sql import Window

    uses = posts.select(
        posting_day("created_at").alias("day"), F.explode(hashtag_texts("entities")).alias("hashtags")
    ).where(F.col("day").isNotNull() & F.col("hashtags").isNotNull())
    counts = uses.groupBy("day", "hashtags").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("day").orderBy(F.col("count").desc(), F.col("hashtags"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "hashtags", "count")
        .orderBy("day", "rank")
    )


DAILY_TOP_HASHTAGS_SQL = """
WITH u AS (
  SELECT CASE WHEN substring(created_at, 20, 7) = ' +0000 ' THEN
           CAST(try_strptime(substring(created_at, 5, 6) || ' ' || substring(created_at, 27, 4), '%b %d %Y') AS DATE)
         END AS day,
         unnest(entities.hashtags).text AS hashtags
  FROM posts
), c AS (
  SELECT day, hashtags, COUNT(*) AS count FROM u WHERE day IS NOT NULL AND hashtags IS NOT NULL GROUP BY 1, 2
)
SELECT day, CAST(rank AS INT) AS rank, hashtags, count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, hashtags) AS rank FROM c
) WHERE rank <= 10 ORDER BY day, rank
"""

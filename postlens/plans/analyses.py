"""The ten report analyses over a post table.

Each returns the complete result, sorted; ties are broken by key ascending.
Counts are of posts (rows), never of distinct people or devices, and keys are
compared exactly as stored: no trimming, case folding or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import minute_of_day
from postlens.operators import (
    count_by,
    count_values_by,
    latest_rows_per_key,
    select_fields,
    sort_by_key,
    sort_by_measure,
    where_contains,
    where_present,
)


def language_counts(posts: DataFrame) -> DataFrame:
    """Posts per non-null language, largest first (``lang, c``)."""
    return sort_by_measure(count_by(posts, "lang", "lang", count_name="c"), "c", "lang")


def country_counts(posts: DataFrame) -> DataFrame:
    """Posts per non-null place country code ('' is a value), largest first."""
    return sort_by_measure(
        count_by(posts, F.col("place.country_code"), "country_code"), "count", "country_code"
    )


def geo_points(posts: DataFrame) -> DataFrame:
    """The stored pair of every post whose ``coordinates`` struct is present.

    The filter is on the outer struct, so a null inner array survives; duplicates
    are kept and there is no order.
    """
    return select_fields(where_present(posts, "coordinates"), coordinates="coordinates.coordinates")


def location_counts(posts: DataFrame, contains: str = "USA") -> DataFrame:
    """Posts per profile location containing ``contains`` (case-sensitive), largest first."""
    kept = where_contains(posts, F.col("user.location"), contains)
    return sort_by_measure(count_by(kept, F.col("user.location"), "location"), "count", "location")


def author_post_counts(posts: DataFrame) -> DataFrame:
    """Posts per non-null author id, largest first (``COUNT(user.id_str)`` per id)."""
    author = F.col("user.id_str")
    counts = count_values_by(where_present(posts, author), author, "id_str", author)
    return sort_by_measure(counts, "count", "id_str")


def authors_by_friends(posts: DataFrame, recency: str = "text") -> DataFrame:
    """Friend count on each author's latest post(s), largest first, ties kept.

    ``recency="text"`` takes the latest post as the largest ``created_at`` text,
    which orders days by weekday name; ``"time"`` parses the posting instant.
    Authors are matched by id and shown by screen name.
    """
    from postlens.functions import parse_created_at

    if recency == "text":
        order = F.col("created_at")
    elif recency == "time":
        order = parse_created_at("created_at")
    else:
        raise ValueError("recency must be 'text' or 'time'")
    rows = posts.select(
        F.col("user.id_str").alias("_author"),
        order.alias("_order"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.friends_count").alias("friendsCount"),
    )
    latest = latest_rows_per_key(rows, "_author", "_order")
    return latest.select("screen_name", "friendsCount").orderBy(
        F.col("friendsCount").desc_nulls_last(), F.col("screen_name").asc_nulls_last()
    )


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Occurrences per non-null hashtag text, largest first; repeats in a post count."""
    from postlens.plans.breakdowns import explode_hashtags

    tags = explode_hashtags(posts).select(F.col("hashtag").alias("hashtags"))
    return sort_by_measure(count_by(tags, "hashtags", "hashtags"), "count", "hashtags")


def minute_counts(posts: DataFrame) -> DataFrame:
    """Posts per minute of day ('HH:mm'), days folded, in time order, null first."""
    counts = count_by(posts, minute_of_day("created_at"), "time_in_hour", keep_null=True)
    return sort_by_key(counts, "time_in_hour")


def client_counts(posts: DataFrame) -> DataFrame:
    """Posts per non-null raw client anchor, largest first."""
    return sort_by_measure(
        count_by(posts, "source", "source", count_name="total_count"), "total_count", "source"
    )


def verified_counts(posts: DataFrame) -> DataFrame:
    """Posts per verified flag: null, false, true."""
    counts = count_by(posts, F.col("user.verified"), "verified", keep_null=True)
    return sort_by_key(counts, "verified")


# Result folder names of the report, in report order, with their analyses.
REPORT_ANALYSES = (
    ("langs", language_counts),
    ("country", country_counts),
    ("GPS_locations", geo_points),
    ("Tweets_Distribution_in_USA", location_counts),
    ("people_tweets_most", author_post_counts),
    ("people_with_most_friends", authors_by_friends),
    ("hashtags_distribution", hashtag_counts),
    ("tweets_distributionPerMinute", minute_counts),
    ("devices", client_counts),
    ("verified_users", verified_counts),
)

# Expected-result SQL (DuckDB dialect) over a view ``posts``.
LANGUAGE_COUNTS_SQL = """
SELECT lang, COUNT(*) AS c FROM posts WHERE lang IS NOT NULL
GROUP BY lang ORDER BY c DESC, lang
"""

COUNTRY_COUNTS_SQL = """
SELECT place.country_code AS country_code, COUNT(*) AS count FROM posts
WHERE place.country_code IS NOT NULL GROUP BY 1 ORDER BY count DESC, country_code
"""

GEO_POINTS_SQL = """
SELECT coordinates.coordinates AS coordinates FROM posts WHERE coordinates IS NOT NULL
"""

LOCATION_COUNTS_SQL = """
SELECT "user".location AS location, COUNT(*) AS count FROM posts
WHERE contains("user".location, 'USA') GROUP BY 1 ORDER BY count DESC, location
"""

AUTHOR_POST_COUNTS_SQL = """
SELECT "user".id_str AS id_str, COUNT(*) AS count FROM posts
WHERE "user".id_str IS NOT NULL GROUP BY 1 ORDER BY count DESC, id_str
"""

AUTHORS_BY_FRIENDS_SQL = """
WITH m AS (
  SELECT "user".id_str AS a, max(created_at) AS t FROM posts
  WHERE "user".id_str IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
)
SELECT p."user".screen_name AS screen_name, p."user".friends_count AS friendsCount
FROM posts p JOIN m ON p."user".id_str = m.a AND p.created_at = m.t
ORDER BY friendsCount DESC NULLS LAST, screen_name NULLS LAST
"""

# Posting instant of a feed timestamp, weekday not checked.
DUCKDB_POSTED_AT = (
    "CASE WHEN substring({c}, 20, 7) = ' +0000 ' THEN "
    "try_strptime(substring({c}, 5), '%b %d %H:%M:%S +0000 %Y') END"
)

AUTHORS_BY_FRIENDS_TIME_SQL = f"""
WITH r AS (
  SELECT "user".id_str AS a, {DUCKDB_POSTED_AT.format(c='created_at')} AS t,
         "user".screen_name AS screen_name, "user".friends_count AS friendsCount
  FROM posts
), m AS (SELECT a, max(t) AS t FROM r WHERE a IS NOT NULL AND t IS NOT NULL GROUP BY a)
SELECT r.screen_name, r.friendsCount FROM r JOIN m ON r.a = m.a AND r.t = m.t
ORDER BY friendsCount DESC NULLS LAST, screen_name NULLS LAST
"""

HASHTAG_COUNTS_SQL = """
WITH h AS (SELECT unnest(entities.hashtags).text AS hashtags FROM posts)
SELECT hashtags, COUNT(*) AS count FROM h WHERE hashtags IS NOT NULL
GROUP BY 1 ORDER BY count DESC, hashtags
"""

MINUTE_COUNTS_SQL = """
SELECT substring(created_at, 12, 5) AS time_in_hour, COUNT(*) AS count FROM posts
GROUP BY 1 ORDER BY time_in_hour NULLS FIRST
"""

CLIENT_COUNTS_SQL = """
SELECT source, COUNT(*) AS total_count FROM posts WHERE source IS NOT NULL
GROUP BY 1 ORDER BY total_count DESC, source
"""

VERIFIED_COUNTS_SQL = """
SELECT "user".verified AS verified, COUNT(*) AS count FROM posts
GROUP BY 1 ORDER BY verified NULLS FIRST
"""

"""Chart series: the small tables behind each report chart.

A series is derived from its analysis inside Spark: a top ten (planned as a
map-side top-k), shares of those rows, a label or a decimal hour.  Shares of a
top ten use the ten rows as denominator, as the pie charts do.  The ``*_series``
functions take an analysis's result, so a stored one needs no second look at the posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import client_label, decimal_hour
from postlens.operators import sort_by_key, sort_by_measure, top_k, with_share
from postlens.plans import analyses


def language_series(counts: DataFrame, k: int = 10) -> DataFrame:
    return top_k(counts, "c", "lang", k=k)


def country_series(counts: DataFrame, k: int = 10) -> DataFrame:
    return top_k(counts, "count", "country_code", k=k)


def author_series(counts: DataFrame, k: int = 10) -> DataFrame:
    return top_k(counts, "count", "id_str", k=k)


def friend_series(ranking: DataFrame, k: int = 10) -> DataFrame:
    """First rows of the friend ranking; one author may fill several places."""
    return ranking.orderBy(F.col("friendsCount").desc_nulls_last(), F.col("screen_name").asc_nulls_last()).limit(k)


def location_series(counts: DataFrame, k: int = 10) -> DataFrame:
    top = top_k(counts, "count", "location", k=k)
    return sort_by_measure(with_share(top, "count"), "count", "location")


def hashtag_series(counts: DataFrame, k: int = 10) -> DataFrame:
    top = top_k(counts, "count", "hashtags", k=k)
    return sort_by_measure(with_share(top, "count"), "count", "hashtags")


def decimal_hour_series(counts: DataFrame) -> DataFrame:
    """Every minute of day with its decimal hour, in time order."""
    return sort_by_key(
        counts.select("time_in_hour", decimal_hour("time_in_hour").alias("hour"), "count"),
        "time_in_hour",
    )


def client_series(counts: DataFrame, k: int = 10) -> DataFrame:
    """Ten most frequent raw sources, labelled after ranking."""
    top = top_k(counts, "total_count", "source", k=k)
    return sort_by_measure(
        top.select("source", client_label("source").alias("label"), "total_count"),
        "total_count",
        "source",
    )


def verified_series(counts: DataFrame) -> DataFrame:
    """Posts per verified flag with each group's share of all posts."""
    return sort_by_key(with_share(counts, "count"), "verified")


def top_languages(posts: DataFrame, k: int = 10) -> DataFrame:
    return language_series(analyses.language_counts(posts), k)


def top_countries(posts: DataFrame, k: int = 10) -> DataFrame:
    return country_series(analyses.country_counts(posts), k)


def top_authors(posts: DataFrame, k: int = 10) -> DataFrame:
    return author_series(analyses.author_post_counts(posts), k)


def top_friend_authors(posts: DataFrame, k: int = 10) -> DataFrame:
    return friend_series(analyses.authors_by_friends(posts, recency="text"), k)


def location_shares(posts: DataFrame, contains: str = "USA", k: int = 10) -> DataFrame:
    return location_series(analyses.location_counts(posts, contains), k)


def hashtag_shares(posts: DataFrame, k: int = 10) -> DataFrame:
    return hashtag_series(analyses.hashtag_counts(posts), k)


def minute_series(posts: DataFrame) -> DataFrame:
    return decimal_hour_series(analyses.minute_counts(posts))


def top_clients(posts: DataFrame, k: int = 10) -> DataFrame:
    return client_series(analyses.client_counts(posts), k)


def verified_shares(posts: DataFrame) -> DataFrame:
    return verified_series(analyses.verified_counts(posts))


# Report folder name -> chart series of the result in it (all small: top tens, groups, minutes of day).
REPORT_SERIES = (
    ("langs", language_series),
    ("country", country_series),
    ("Tweets_Distribution_in_USA", location_series),
    ("people_tweets_most", author_series),
    ("people_with_most_friends", friend_series),
    ("hashtags_distribution", hashtag_series),
    ("tweets_distributionPerMinute", decimal_hour_series),
    ("devices", client_series),
    ("verified_users", verified_series),
)

TOP_LANGUAGES_SQL = """
SELECT lang, COUNT(*) AS c FROM posts WHERE lang IS NOT NULL
GROUP BY lang ORDER BY c DESC, lang LIMIT 10
"""

TOP_COUNTRIES_SQL = """
SELECT place.country_code AS country_code, COUNT(*) AS count FROM posts
WHERE place.country_code IS NOT NULL GROUP BY 1 ORDER BY count DESC, country_code LIMIT 10
"""

TOP_AUTHORS_SQL = """
SELECT "user".id_str AS id_str, COUNT(*) AS count FROM posts
WHERE "user".id_str IS NOT NULL GROUP BY 1 ORDER BY count DESC, id_str LIMIT 10
"""

TOP_FRIEND_AUTHORS_SQL = """
WITH m AS (
  SELECT "user".id_str AS a, max(created_at) AS t FROM posts
  WHERE "user".id_str IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
)
SELECT p."user".screen_name AS screen_name, p."user".friends_count AS friendsCount
FROM posts p JOIN m ON p."user".id_str = m.a AND p.created_at = m.t
ORDER BY friendsCount DESC NULLS LAST, screen_name NULLS LAST LIMIT 10
"""

LOCATION_SHARES_SQL = """
WITH t AS (
  SELECT "user".location AS location, COUNT(*) AS count FROM posts
  WHERE contains("user".location, 'USA') GROUP BY 1 ORDER BY count DESC, location LIMIT 10
)
SELECT location, count, CAST(count AS DOUBLE) * 100.0 / CAST(sum(count) OVER () AS DOUBLE) AS pct FROM t
ORDER BY count DESC, location
"""

HASHTAG_SHARES_SQL = """
WITH h AS (SELECT unnest(entities.hashtags).text AS hashtags FROM posts),
t AS (
  SELECT hashtags, COUNT(*) AS count FROM h WHERE hashtags IS NOT NULL
  GROUP BY 1 ORDER BY count DESC, hashtags LIMIT 10
)
SELECT hashtags, count, CAST(count AS DOUBLE) * 100.0 / CAST(sum(count) OVER () AS DOUBLE) AS pct FROM t
ORDER BY count DESC, hashtags
"""

MINUTE_SERIES_SQL = """
WITH m AS (
  SELECT substring(created_at, 12, 5) AS time_in_hour, COUNT(*) AS count FROM posts GROUP BY 1
)
SELECT time_in_hour,
       CASE WHEN regexp_full_match(time_in_hour, '[0-9]{2}:[0-9]{2}')
            THEN CAST(substring(time_in_hour, 1, 2) AS INT) + CAST(substring(time_in_hour, 4, 2) AS INT) / CAST(60.0 AS DOUBLE)
       END AS hour,
       count
FROM m ORDER BY time_in_hour NULLS FIRST
"""

TOP_CLIENTS_SQL = """
WITH t AS (
  SELECT source, COUNT(*) AS total_count FROM posts WHERE source IS NOT NULL
  GROUP BY 1 ORDER BY total_count DESC, source LIMIT 10
)
SELECT source,
       nullif(regexp_extract(source, '(?s)^[^>]*>(.*?)</a>', 1), '') AS label,
       total_count
FROM t ORDER BY total_count DESC, source
"""

VERIFIED_SHARES_SQL = """
SELECT "user".verified AS verified, COUNT(*) AS count,
       CAST(COUNT(*) AS DOUBLE) * 100.0 / CAST(sum(COUNT(*)) OVER () AS DOUBLE) AS pct
FROM posts GROUP BY 1 ORDER BY verified NULLS FIRST
"""

"""A likely country for every post, as few carry a place tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FREQUENT_KEYS = 1000


def _code() -> Column:
    return F.nullif("post.place.country_code", F.lit(""))


def _main_codes(posts: DataFrame, key: Column) -> DataFrame:
    """Each ``key`` with its number of posts and the most frequent country code among them, ties to the smaller code."""
    counts = posts.where(key.isNotNull()).groupBy(key.alias("key"), _code().alias("code")).agg(F.count(F.lit(1)).alias("n"))
    tagged = F.when(F.col("code").isNotNull(), F.struct(-F.col("n"), "code"))
    return counts.groupBy("key").agg(F.sum("n").alias("n_posts"), F.min(tagged)["code"].alias("main"))


def _look_up(rows: DataFrame, codes: DataFrame, key: Column) -> DataFrame:
    """``rows`` with ``found``, the main code of their ``key``, wherever ``country`` is null.

    The most frequent keys go to every task.  Any other key has at most a thousandth of
    the posts, so its posts can meet in one task; rows without a key to look up are dealt
    out by their number.
    """
    frequent = codes.orderBy(F.desc("n_posts"), "key").limit(FREQUENT_KEYS).select("key", F.struct("main").alias("frequent"))
    # Only what needs a country looks for one.
    rows = rows.withColumn("key", F.when(F.col("country").isNull(), key)).join(F.broadcast(frequent), "key", "left")
    rare = F.col("key").isNotNull() & F.col("frequent").isNull()
    rows = rows.withColumns({"dealt": F.when(rare, F.xxhash64("key")).otherwise(F.col("number")), "key": F.when(rare, F.col("key")), "frequent": F.col("frequent.main")})
    others = codes.where(F.col("main").isNotNull()).select("key", F.xxhash64("key").alias("dealt"), F.col("main").alias("rare"))
    return rows.join(others, ["key", "dealt"], "left").withColumn("found", F.coalesce("frequent", "rare")).drop("key", "dealt", "frequent", "rare")


def estimate_countries(posts: DataFrame) -> DataFrame:
    """Every post with its likely country and what tells it (``country_code, basis`` after the post's own columns).

    The basis is the post's own ``tag``, else the country its ``author`` tags most, else
    the one tagged most from the profile's ``location``; both columns are null if none
    is known.  No task gets all posts of a hot author or location.
    """
    packed = posts.select(F.struct("*").alias("post"))
    rows = packed.select("post", _code().alias("country"), F.monotonically_increasing_id().alias("number"))
    rows = rows.withColumn("basis", F.when(F.col("country").isNotNull(), "tag"))
    for name, key in (("author", F.col("post.user.id_str")), ("location", F.nullif("post.user.location", F.lit("")))):
        rows = _look_up(rows, _main_codes(packed, key), key)
        rows = rows.withColumns({"country": F.coalesce("country", "found"), "basis": F.coalesce("basis", F.when(F.col("found").isNotNull(), name))}).drop("found")
    return rows.select("post.*", F.col("country").alias("country_code"), "basis")


def country_estimates(estimated: DataFrame) -> DataFrame:
    """Posts per likely country and basis (``country_code, basis, n_posts``), one row with nulls for posts without any."""
    return estimated.groupBy("country_code", "basis").agg(F.count(F.lit(1)).alias("n_posts"))


# Expected result (DuckDB) over a view ``posts``.

COUNTRY_ESTIMATES_SQL = """
WITH p AS (SELECT nullif(place.country_code, '') AS code, "user".id_str AS author, nullif("user".location, '') AS location FROM posts),
a AS (SELECT author, code AS by_author FROM p WHERE code IS NOT NULL AND author IS NOT NULL GROUP BY author, code
      QUALIFY row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, code) = 1),
l AS (SELECT location, code AS by_location FROM p WHERE code IS NOT NULL AND location IS NOT NULL GROUP BY location, code
      QUALIFY row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, code) = 1)
SELECT coalesce(code, by_author, by_location) AS country_code,
       CASE WHEN code IS NOT NULL THEN 'tag' WHEN by_author IS NOT NULL THEN 'author' WHEN by_location IS NOT NULL THEN 'location' END AS basis,
       count(*) AS n_posts
FROM p LEFT JOIN a USING (author) LEFT JOIN l USING (location) GROUP BY ALL
"""

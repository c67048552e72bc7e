"""Topics and campaigns: hashtags used together, hashtags on the rise, texts that several accounts post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import hashtag_texts, parse_created_at, word_list
from postlens.operators import connected_components
from postlens.plans.analyses import DUCKDB_POSTED_AT


def _distinct_tags() -> Column:
    """The different hashtags of a post in code point order; null and empty lists give none."""
    tags = F.filter(hashtag_texts("entities"), lambda tag: tag.isNotNull())
    return F.array_sort(F.array_distinct(tags))


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Hashtags used in one post (``tag_a, tag_b, n_posts, closeness``), however rare.

    ``closeness`` is the share of posts with either tag that have both.  Pairs are made
    inside each row and counted in each task before the shuffle; a post with n tags
    costs n(n-1)/2 pairs, as many as it adds to the result.
    """
    tagged = posts.select(_distinct_tags().alias("tags")).where(F.size("tags") > 0)
    firsts = tagged.where(F.size("tags") > 1).select("tags", F.posexplode("tags").alias("place", "tag_a"))
    later = F.slice("tags", F.col("place") + 2, F.size("tags"))
    both = firsts.select("tag_a", F.explode(later).alias("tag_b")).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_posts"))
    single = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    of = lambda side: single.select(F.col("tag").alias(f"tag_{side}"), F.col("n").alias(f"n_{side}"))
    closeness = F.col("n_posts") / (F.col("n_a") + F.col("n_b") - F.col("n_posts"))
    return both.join(of("a"), "tag_a").join(of("b"), "tag_b").select("tag_a", "tag_b", "n_posts", closeness.alias("closeness"))


def trending_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per posting day, the ``k`` hashtags used most above their daily mean of the seven days before.

    Days are UTC dates and count even if a hashtag, or any, is missing on them.  Rises are
    compared as whole numbers (seven times the count less the week's), so nothing is
    rounded; ties go to the smaller hashtag.  The first seven days after the earliest
    post have no full week before them and get no rows.
    """
    dated = posts.select(F.floor(F.unix_seconds(parse_created_at("created_at")) / 86400).cast("int").alias("day"), hashtag_texts("entities").alias("tags"))
    uses = dated.select("day", F.explode("tags").alias("hashtags")).where("day is not null and hashtags is not null")
    daily = uses.groupBy("hashtags", "day").agg(F.count(F.lit(1)).alias("count"))
    week = Window.partitionBy("hashtags").orderBy("day").rangeBetween(-7, -1)
    counted = daily.withColumn("week_before", F.coalesce(F.sum("count").over(week), F.lit(0)))
    rise = 7 * F.col("count") - F.col("week_before")
    first_day = dated.agg(F.min("day")).scalar()
    rising = counted.withColumn("rise", rise).where((F.col("rise") > 0) & (F.col("day") >= first_day + 7))
    ranked = rising.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(F.col("rise").desc(), "hashtags")))
    return ranked.where(F.col("rank") <= k).select(F.date_from_unix_date("day").alias("day"), "rank", "hashtags", "count", "week_before").orderBy("day", "rank")


def _shared_texts(posts: DataFrame) -> DataFrame:
    """Posts of texts that another account may have posted too (``author, id_str, created_at, words``).

    Texts are the same if their lower-cased words are; open reposts (``RT @``) and texts
    without words don't count.  Only each hash's smallest and largest author travel, so
    different texts with one hash can come along: callers compare the words themselves.
    """
    own = posts.where(F.col("id_str").isNotNull() & F.col("user.id_str").isNotNull() & ~F.col("text").startswith("RT @"))
    rows = own.select(F.col("user.id_str").alias("author"), "id_str", "created_at", F.array_join(word_list("text"), " ").alias("words")).where("words <> ''")
    hashed = rows.withColumn("hash", F.xxhash64("words"))
    shared = hashed.groupBy("hash").agg(F.min("author").alias("a"), F.max("author").alias("b")).where("a <> b").select("hash")
    return hashed.join(shared, "hash", "left_semi").drop("hash")


def copied_texts(posts: DataFrame) -> DataFrame:
    """Texts that two accounts or more posted as their own (``words, n_authors, n_posts, first_post_at, last_post_at``)."""
    at = parse_created_at("created_at")
    found = _shared_texts(posts).groupBy("words").agg(
        F.countDistinct("author").alias("n_authors"), F.countDistinct("id_str").alias("n_posts"), F.min(at).alias("first_post_at"), F.max(at).alias("last_post_at")
    )
    return found.where("n_authors > 1")


def copy_networks(posts: DataFrame, folder: str) -> DataFrame:
    """Accounts tied by posting the same texts, directly or through others (``author_id, network_id, n_authors, n_texts``).

    A text ties each of its authors to the smallest one only, so a text of a million
    accounts costs a million links, not their pairs.  The links and each pass over
    them are written below ``folder``.  ``network_id`` is the network's smallest author.
    """
    posted = _shared_texts(posts).select("words", "author").distinct()
    copied = posted.groupBy("words").agg(F.min("author").alias("first"), F.max("author").alias("last")).where("first <> last")
    posted.join(copied, "words").select("author", "first").write.parquet(f"{folder}/ties")
    ties = posts.sparkSession.read.parquet(f"{folder}/ties")
    stars = connected_components(ties.select(F.col("author").alias("a"), F.col("first").alias("b")), f"{folder}/links")
    texts = ties.groupBy("author").agg(F.count(F.lit(1)).alias("n_texts"))
    members = texts.join(stars.withColumnRenamed("node", "author"), "author", "left").select(
        F.col("author").alias("author_id"), F.coalesce("root", "author").alias("network_id"), "n_texts"
    )
    sizes = stars.groupBy(F.col("root").alias("network_id")).agg((F.count(F.lit(1)) + 1).alias("n_authors"))
    return members.join(sizes, "network_id").select("author_id", "network_id", "n_authors", "n_texts")


# Expected results (DuckDB) over a view ``posts``.

_TAGS = "list_sort(list_distinct(list_filter(list_transform(entities.hashtags, lambda h: h.text), lambda t: t IS NOT NULL)))"

HASHTAG_PAIRS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS post, {_TAGS} AS tags FROM posts),
t AS (SELECT post, unnest(tags) AS tag FROM p), n AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
b AS (SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS n_posts FROM t x JOIN t y ON x.post = y.post AND x.tag < y.tag GROUP BY ALL)
SELECT tag_a, tag_b, n_posts, n_posts::DOUBLE / (a.n + c.n - n_posts) AS closeness
FROM b JOIN n a ON a.tag = tag_a JOIN n c ON c.tag = tag_b
"""

_POSTED_AT = DUCKDB_POSTED_AT.format(c="created_at")

TRENDING_HASHTAGS_SQL = f"""
WITH p AS (SELECT CAST({_POSTED_AT} AS DATE) AS day, entities FROM posts),
u AS (SELECT day, unnest(entities.hashtags).text AS hashtags FROM p WHERE day IS NOT NULL),
d AS (SELECT day, hashtags, count(*) AS count FROM u WHERE hashtags IS NOT NULL GROUP BY ALL),
w AS (SELECT a.day, a.hashtags, a.count, CAST(coalesce(sum(b.count), 0) AS BIGINT) AS week_before
      FROM d a LEFT JOIN d b ON a.hashtags = b.hashtags AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY 7 * count - week_before DESC, hashtags) AS rank, hashtags, count, week_before
FROM w WHERE 7 * count > week_before AND day >= (SELECT min(day) + 7 FROM p) QUALIFY rank <= 10 ORDER BY day, rank
"""

_OWN_TEXTS = f"""
  SELECT "user".id_str AS author, id_str, {_POSTED_AT} AS t,
         array_to_string(list_filter(regexp_split_to_array(lower(text), '[^\\p{{L}}\\p{{M}}\\p{{N}}_]+'), lambda w: w <> ''), ' ') AS words
  FROM posts WHERE id_str IS NOT NULL AND "user".id_str IS NOT NULL AND text IS NOT NULL AND NOT starts_with(text, 'RT @')
"""

COPIED_TEXTS_SQL = f"""
WITH r AS ({_OWN_TEXTS})
SELECT words, count(DISTINCT author) AS n_authors, count(DISTINCT id_str) AS n_posts, min(t) AS first_post_at, max(t) AS last_post_at
FROM r WHERE words <> '' GROUP BY words HAVING count(DISTINCT author) > 1
"""

COPY_NETWORKS_SQL = f"""
WITH RECURSIVE r AS (SELECT DISTINCT author, words FROM ({_OWN_TEXTS}) WHERE words <> ''),
t AS (SELECT author, min(author) OVER w AS a, max(author) OVER w AS b FROM r WINDOW w AS (PARTITION BY words)),
e AS (SELECT author AS x, a AS y FROM t WHERE a <> b UNION SELECT a, author FROM t WHERE a <> b),
reach AS (SELECT x, y FROM e UNION SELECT reach.x, e.y FROM reach JOIN e ON reach.y = e.x),
n AS (SELECT x AS author_id, min(y) AS network_id, count(*) AS n_authors FROM reach GROUP BY x)
SELECT n.*, (SELECT count(*) FROM t WHERE t.author = author_id AND a <> b) AS n_texts FROM n
"""

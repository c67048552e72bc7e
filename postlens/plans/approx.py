"""Approximate summaries computed in one bounded-memory pass.

* distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation;
* the top hashtags use Spark's frequent-items sketch (``approx_top_k``), whose
  count error is a small fraction of the total occurrences;
* activity quantiles use ``percentile_approx`` over per-author counts.

Each sketch is built per task and merged, so memory per task is fixed
whatever the data size or skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import hashtag_texts

DISTINCT_RSD = 0.01
TOP_K_TRACKED = 10000
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000


def approx_distinct_authors(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return posts.agg(
        F.approx_count_distinct(F.col("user.id_str"), rsd).cast("double").alias("n_authors")
    )


def approx_distinct_hashtags(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    tags = posts.select(F.explode(hashtag_texts("entities")).alias("tag"))
    return tags.agg(F.approx_count_distinct("tag", rsd).cast("double").alias("n_hashtags"))


def approx_top_hashtags(posts: DataFrame, k: int = 10, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """The ``k`` most used hashtags with estimated counts."""
    tags = posts.select(F.explode(hashtag_texts("entities")).alias("tag")).where(F.col("tag").isNotNull())
    top = tags.agg(
        F.call_function("approx_top_k", F.col("tag"), F.lit(k), F.lit(tracked)).alias("top")
    )
    items = top.select(F.explode("top").alias("e"))
    fields = items.schema["e"].dataType.fieldNames()
    return items.select(
        F.col(f"e.{fields[0]}").alias("hashtags"), F.col(f"e.{fields[1]}").cast("bigint").alias("est_count")
    )


def approx_author_activity_quantiles(posts: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of posts per author (median, p90, p99 by default)."""
    per_author = (
        posts.where(F.col("user.id_str").isNotNull())
        .groupBy(F.col("user.id_str"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    q = per_author.agg(
        F.percentile_approx("c", list(quantiles), accuracy).alias("v")
    )
    values = F.coalesce(F.col("v"), F.array_repeat(F.lit(None).cast("bigint"), len(quantiles)))
    return q.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"), values.alias("posts"))
        ).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.posts").cast("bigint").alias("posts"))


APPROX_DISTINCT_AUTHORS_EXACT_SQL = """
SELECT CAST(COUNT(DISTINCT "user".id_str) AS DOUBLE) AS n_authors FROM posts
"""

APPROX_DISTINCT_HASHTAGS_EXACT_SQL = """
SELECT CAST(COUNT(DISTINCT t) AS DOUBLE) AS n_hashtags
FROM (SELECT unnest(entities.hashtags).text AS t FROM posts)
"""

"""Data-quality views of a post table: coverage, repeats and clean copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators import coverage_totals
from postlens.schema import POST_COLUMNS

# Field paths the report reads, in the order they are listed.
COVERAGE_FIELDS = (
    "id_str",
    "created_at",
    "text",
    "lang",
    "source",
    "user.id_str",
    "user.screen_name",
    "user.location",
    "user.friends_count",
    "user.verified",
    "place.country_code",
    "coordinates.coordinates",
    "entities.hashtags",
)


def field_coverage(posts: DataFrame, fields=COVERAGE_FIELDS) -> DataFrame:
    """Per field path: rows with a value, rows without, and all rows.

    One scan computes every count; the one-row result is then unpivoted.  A null
    parent struct makes the field missing; '' and an empty list are present.
    """
    counts = posts.agg(
        F.count(F.lit(1)).alias("n_total"),
        *[F.count(F.col(f)).alias(f"p{i}") for i, f in enumerate(fields)],
    )
    stacked = counts.select(
        "n_total",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"p{i}").alias("n_present")) for i, f in enumerate(fields)])
        ).alias("c"),
    )
    return stacked.select(
        F.col("c.field").alias("field"),
        F.col("c.n_present").alias("n_present"),
        (F.col("n_total") - F.col("c.n_present")).alias("n_missing"),
        F.col("n_total"),
    )


def country_coverage(posts: DataFrame) -> DataFrame:
    """Posts with a country code, without one, and in all (one row)."""
    return coverage_totals(posts, F.col("place.country_code"))


def duplicate_deliveries(posts: DataFrame) -> DataFrame:
    """Post ids seen in two or more rows, with their row and distinct-version counts.

    Versions are compared by value, nested fields, nulls and empty lists
    included; copies inside a task are combined before the shuffle.
    """
    keyed = posts.where(F.col("id_str").isNotNull()).select("id_str", F.struct(*POST_COLUMNS).alias("_row"))
    versions = keyed.groupBy("id_str", "_row").agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("id_str").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_id.where(F.col("n_rows") >= 2)


def distinct_posts(posts: DataFrame) -> DataFrame:
    """The post table without exact repeats and without rows lacking an id."""
    return posts.where(F.col("id_str").isNotNull()).select(*POST_COLUMNS).dropDuplicates()


_DUCK_FIELD = {
    "user.id_str": '"user".id_str',
    "user.screen_name": '"user".screen_name',
    "user.location": '"user".location',
    "user.friends_count": '"user".friends_count',
    "user.verified": '"user".verified',
}

FIELD_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, COUNT({_DUCK_FIELD.get(f, f)}) AS n_present, "
    f"COUNT(*) - COUNT({_DUCK_FIELD.get(f, f)}) AS n_missing, COUNT(*) AS n_total FROM posts"
    for f in COVERAGE_FIELDS
)

COUNTRY_COVERAGE_SQL = """
SELECT COUNT(place.country_code) AS n_present, COUNT(*) - COUNT(place.country_code) AS n_missing,
       COUNT(*) AS n_total FROM posts
"""

DUPLICATE_DELIVERIES_SQL = """
WITH v AS (
  SELECT id_str, posts AS r, COUNT(*) AS n FROM posts WHERE id_str IS NOT NULL GROUP BY ALL
)
SELECT id_str, sum(n) AS n_rows, COUNT(*) AS n_versions FROM v GROUP BY id_str HAVING sum(n) >= 2
"""

DISTINCT_POSTS_SQL = """
SELECT DISTINCT * FROM posts WHERE id_str IS NOT NULL
"""

"""The batch report: ten analyses over one post table, each saved to its folder.

Each analysis reads only the columns it needs, so over a Parquet table every
scan is pruned to a few leaves; nothing is cached, which keeps the report
working when the table is far larger than cluster memory.  Pass
``persist=True`` for a JSON capture, which would otherwise be parsed ten times.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.plans.analyses import REPORT_ANALYSES
from postlens.plans.geo import geo_projection
from postlens.plans.series import REPORT_SERIES
from postlens.schema import REPORT_FIELDS, require_fields
from postlens.sources.sinks import write_results


def post_report(
    posts: DataFrame, out_dir: str, persist: bool = False, series: bool = True, parallel_jobs: int = 4
) -> DataFrame:
    """Write the ten complete results (and chart series) under ``out_dir``.

    Each result replaces only its own folder ``out_dir/<analysis>``; the ten
    chart series go to ``out_dir/series/<analysis>`` (small ones as a single
    file, the map points in parallel files) and are made from the written
    results, so each analysis reads the posts once.  Writes are independent
    Spark jobs and are submitted ``parallel_jobs`` at a time, so small results
    do not leave the cluster idle.  Returns one row per analysis with the row
    count of its written result, read back from the folders.
    """
    require_fields(posts, REPORT_FIELDS)
    spark = posts.sparkSession
    src = posts.persist(StorageLevel.MEMORY_AND_DISK) if persist else posts
    out = out_dir.rstrip("/")
    try:
        write_results([(analysis(src), f"{out}/{name}") for name, analysis in REPORT_ANALYSES], parallel_jobs)
    finally:
        if persist:
            src.unpersist()
    if series:
        made = {name: make(spark.read.parquet(f"{out}/{name}")) for name, make in REPORT_SERIES}
        # Top tens leave one task in order; these two are sorted by their key.
        by_key = {name: [F.col(made[name].columns[0]).asc_nulls_first()] for name in ("tweets_distributionPerMinute", "verified_users")}
        tasks = [(table, f"{out}/series/{name}", True, by_key.get(name)) for name, table in made.items()]
        # The map series has one row per stored point, so it is written in parallel.
        points = spark.read.parquet(f"{out}/GPS_locations").select(F.struct("coordinates").alias("coordinates"))
        tasks.append((geo_projection(points), f"{out}/series/GPS_locations"))
        write_results(tasks, parallel_jobs)
    parts = [
        spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("analysis"), F.col("n_rows")
        )
        for name, _ in REPORT_ANALYSES
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def report_capture_files(spark, capture_path, out_dir: str) -> DataFrame:
    """Report straight from JSON-lines capture files (a path, glob or list of paths).

    The capture is read once under the fixed post schema and kept while the
    ten analyses run, since JSON would otherwise be parsed for each of them.
    """
    from postlens.sources.tables import read_posts

    return post_report(read_posts(spark, capture_path), out_dir, persist=True)


def report_row_counts(posts: DataFrame) -> DataFrame:
    """Row counts of the ten complete results, computed without writing them."""
    parts = [
        analysis(posts).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("analysis"), F.col("n_rows")
        )
        for name, analysis in REPORT_ANALYSES
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _report_sql() -> str:
    from postlens.plans import analyses as A

    parts = [
        ("langs", A.LANGUAGE_COUNTS_SQL),
        ("country", A.COUNTRY_COUNTS_SQL),
        ("GPS_locations", A.GEO_POINTS_SQL),
        ("Tweets_Distribution_in_USA", A.LOCATION_COUNTS_SQL),
        ("people_tweets_most", A.AUTHOR_POST_COUNTS_SQL),
        ("people_with_most_friends", A.AUTHORS_BY_FRIENDS_SQL),
        ("hashtags_distribution", A.HASHTAG_COUNTS_SQL),
        ("tweets_distributionPerMinute", A.MINUTE_COUNTS_SQL),
        ("devices", A.CLIENT_COUNTS_SQL),
        ("verified_users", A.VERIFIED_COUNTS_SQL),
    ]
    return " UNION ALL ".join(
        f"SELECT '{name}' AS analysis, COUNT(*) AS n_rows FROM ({sql.strip()})" for name, sql in parts
    )


# Row counts of the ten complete results (DuckDB dialect, view ``posts``).
POST_REPORT_SQL = _report_sql()

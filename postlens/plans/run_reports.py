"""Stored reports over a growing set of capture runs.

``add_runs`` keeps one report over all runs given so far; ``report_by_run`` keeps the
same ten analyses for each run by itself.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators import latest_rows_per_key
from postlens.plans.analyses import REPORT_ANALYSES
from postlens.plans.capture import ingest_sql
from postlens.plans.partial_report import PARTS, entries, results
from postlens.plans.report import POST_REPORT_SQL
from postlens.sources.calls import last_call, new_folder, record_call
from postlens.sources.messages import decode_lines
from postlens.sources.sinks import write_results

def add_runs(messages: DataFrame, store: str) -> dict[str, DataFrame]:
    """Add the complete runs in ``messages`` to the report kept in ``store``; returns its ten results.

    Runs that the report already covers are left alone and their messages not decoded
    again, so a repeated call changes nothing.  Each call writes the parts and results of
    all runs so far to a folder of its own and then records it in one small file: a call
    that breaks off before leaves the earlier report valid and can be repeated.  Only
    results are merged, never earlier messages.  Messages without a run are left out.
    One writer at a time may use a store.
    """
    spark, last = messages.sparkSession, last_call(messages.sparkSession, store)
    known = list(last.run_ids) if last else []
    fresh = messages.where(~F.col("run_id").isin(known)) if known else messages.where("run_id is not null")
    # One id per collector run: few, however many messages they hold.
    run_ids = [row.run_id for row in fresh.select("run_id").distinct().collect()]
    if run_ids or not last:
        folder = new_folder(store)
        posts = decode_lines(fresh).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            added = {name: reduce(posts) for name, (reduce, _) in PARTS.items()}
            if last:
                added = {name: PARTS[name][1](spark.read.parquet(f"{last.folder}/parts/{name}").unionByName(part)) for name, part in added.items()}
            write_results([(part, f"{folder}/parts/{name}") for name, part in added.items()])
        finally:
            posts.unpersist()
        whole = {name: spark.read.parquet(f"{folder}/parts/{name}") for name in PARTS}
        write_results([(table, f"{folder}/{name}") for name, table in results(whole).items()])
        record_call(spark, store, last, folder, sorted(known + run_ids))
    else:
        folder = last.folder
    return {name: spark.read.parquet(f"{folder}/{name}") for name, _ in REPORT_ANALYSES}


def run_results(posts: DataFrame) -> DataFrame:
    """The ten analyses of every run by itself, as rows of one table (``run_id, analysis, item, n, lon, lat``).

    ``posts`` are decoded with their ``run_id``.  Counting analyses give the grouped
    value and its count, the friend ranking each latest row's name and friend count,
    map points their longitude and latitude.
    """
    nothing = F.lit(None).cast("double")
    counted = entries(posts, "run_id").groupBy("run_id", "analysis", F.col("key").alias("item")).agg(F.count(F.lit(1)).alias("n"))
    author = F.when(F.col("user.id_str").isNotNull(), F.struct("run_id", "user.id_str"))
    rows = posts.select("run_id", author.alias("author"), "created_at", F.col("user.screen_name").alias("item"), F.col("user.friends_count").alias("n"))
    friends = latest_rows_per_key(rows, "author", "created_at").select("run_id", F.lit("people_with_most_friends").alias("analysis"), "item", "n")
    pair = F.col("coordinates.coordinates")
    points = posts.where("coordinates is not null").select("run_id", F.lit("GPS_locations").alias("analysis"), F.get(pair, F.lit(0)).alias("lon"), F.get(pair, F.lit(1)).alias("lat"))
    named = counted.unionByName(friends).withColumns({"lon": nothing, "lat": nothing})
    return named.unionByName(points, allowMissingColumns=True).select("run_id", "analysis", "item", "n", "lon", "lat")


def report_by_run(messages: DataFrame, out_dir: str) -> DataFrame:
    """Write every run's ten results to ``out_dir/run_id=.../analysis=...`` and return them.

    Only the folders of runs in ``messages`` are replaced.
    """
    posts = decode_lines(messages, keep=("run_id",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = run_results(posts)
        found.repartition("run_id", "analysis").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "analysis").parquet(out_dir)
    finally:
        posts.unpersist()
    return messages.sparkSession.read.schema(found.schema).parquet(out_dir).select(found.columns)


# Expected results (DuckDB) over the view ``messages``.

_EARLY, _ALL = (f"WITH posts AS ({ingest_sql(source).strip()}) {POST_REPORT_SQL}" for source in ("(SELECT * FROM messages WHERE run_id < 20240318000000)", "messages"))

#: After the runs with ids below 20240318000000, then after all.
INCREMENTAL_REPORT_SQL = f"SELECT analysis, b.n_rows AS n_rows_before, a.n_rows FROM ({_EARLY}) b JOIN ({_ALL}) a USING (analysis)"

_COUNTED = {
    "langs": "lang",
    "country": "place.country_code",
    "Tweets_Distribution_in_USA": "CASE WHEN contains(\"user\".location, 'USA') THEN \"user\".location END",
    "people_tweets_most": '"user".id_str',
    "devices": "source",
    "hashtags_distribution": "tag",
}
_BY_VALUE = " UNION ALL ".join(
    f"SELECT run_id, '{name}' AS analysis, {key} AS item, count(*) AS n, NULL::DOUBLE AS lon, NULL::DOUBLE AS lat FROM {'tags' if key == 'tag' else 'p'} WHERE {key} IS NOT NULL GROUP BY ALL"
    for name, key in _COUNTED.items()
)

RUN_REPORTS_SQL = f"""
WITH p AS ({ingest_sql().strip()}), tags AS (SELECT run_id, unnest(entities.hashtags).text AS tag FROM p)
{_BY_VALUE}
UNION ALL SELECT run_id, 'tweets_distributionPerMinute', substring(created_at, 12, 5), count(*), NULL, NULL FROM p GROUP BY ALL
UNION ALL SELECT run_id, 'verified_users', "user".verified::VARCHAR, count(*), NULL, NULL FROM p GROUP BY ALL
UNION ALL SELECT run_id, 'GPS_locations', NULL, NULL, coordinates.coordinates[1], coordinates.coordinates[2] FROM p WHERE coordinates IS NOT NULL
UNION ALL SELECT run_id, 'people_with_most_friends', "user".screen_name, "user".friends_count, NULL, NULL FROM (
  SELECT * FROM p WHERE "user".id_str IS NOT NULL AND created_at IS NOT NULL
  QUALIFY created_at = max(created_at) OVER (PARTITION BY run_id, "user".id_str))
"""

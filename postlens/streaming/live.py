"""Live result tables: stateful streaming aggregations kept as change logs.

A live table is a grouped aggregation over the decoded stream.  Spark keeps
the running aggregate in its checkpointed state store; every micro-batch emits
only the keys it changed (update mode), which ``foreachBatch`` logs into that
batch's own folder.  Replaying a batch after a failure rewrites the same
folder, so counts stay exact across restarts.  The current table is the
latest logged row per key (``postlens.sources.changelog.current_rows``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import hashtag_texts, minute_of_day
from postlens.plans.authors import DIMENSION_COLUMNS, author_candidates, choose_snapshots
from postlens.sources.changelog import compact, current_rows, init_snapshots, write_changes
from postlens.sources.messages import decode_lines


def decoded(messages: DataFrame) -> DataFrame:
    """Nested post rows of a (streaming) message source: blank lines skipped,
    non-posts all null, redeliveries kept."""
    return decode_lines(messages, keep=("run_id", "msg_id"))


def live_counts(posts: DataFrame, key: Column, name: str, count_name: str = "count", keep_null: bool = False) -> DataFrame:
    """Running ``COUNT(*)`` per value of ``key`` over a streaming post table."""
    rows = posts.select(key.alias(name))
    if not keep_null:
        rows = rows.where(F.col(name).isNotNull())
    return rows.groupBy(name).agg(F.count(F.lit(1)).alias(count_name))


def live_hashtag_counts(posts: DataFrame) -> DataFrame:
    tags = posts.select(F.explode(hashtag_texts("entities")).alias("hashtags"))
    return live_counts(tags, F.col("hashtags"), "hashtags")


# Batches between compactions of a live table's change log.
COMPACT_EVERY = 100

# name -> (key expression, output key name, count name, keep null group)
LIVE_COUNTS = {
    "language": (lambda: F.col("lang"), "lang", "c", False),
    "country": (lambda: F.col("place.country_code"), "country_code", "count", False),
    "minute": (lambda: minute_of_day("created_at"), "time_in_hour", "count", True),
    "author": (lambda: F.col("user.id_str"), "id_str", "count", False),
    "client": (lambda: F.col("source"), "source", "total_count", False),
    "verified": (lambda: F.col("user.verified"), "verified", "count", True),
}


def live_table(posts: DataFrame, kind: str) -> tuple[DataFrame, list[str]]:
    """The streaming aggregation of a live count table and its key columns."""
    if kind == "hashtag":
        return live_hashtag_counts(posts), ["hashtags"]
    key, name, count_name, keep_null = LIVE_COUNTS[kind]
    return live_counts(posts, key(), name, count_name, keep_null), [name]


def start_change_log(
    agg: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
    keys: list[str] | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, logging each batch's changed rows.

    With ``keys`` and ``compact_every``, every ``compact_every``-th batch also
    folds the log into a snapshot, so reading the current table stays cheap
    however long the stream runs.  A replayed batch rewrites the same folders.
    """
    schema = agg.schema
    init_snapshots(agg.sparkSession, table_path, schema)

    def log_batch(changed: DataFrame, batch_id: int) -> None:
        write_changes(changed, table_path, batch_id)
        if keys and compact_every and (batch_id + 1) % compact_every == 0:
            compact(changed.sparkSession, table_path, keys, schema)

    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(log_batch)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_live_table(spark: SparkSession, table_path: str, keys: list[str], schema) -> DataFrame:
    """Current rows of a live table (latest logged value per key)."""
    return current_rows(spark, table_path, keys, schema)


def live_author_snapshot(posts: DataFrame) -> DataFrame:
    """Streaming author dimension: per author the snapshot that sorts first.

    The grouped minimum over the snapshot order never moves back, so a late
    post can never replace a later snapshot.
    """
    return choose_snapshots(author_candidates(posts))


AUTHOR_SNAPSHOT_COLUMNS = DIMENSION_COLUMNS

"""Pass each post on once, keeping its first arrival.

A post id's first arrival is the smallest ``(received_at, msg_id)`` among its
copies.  The stream is grouped by id with a running minimum of the arrival
kept in Spark's checkpointed state store, plus the micro-batch timestamps at
which the id was first and last seen (``current_timestamp()`` is fixed per
micro-batch and reused when a batch is replayed).  An id is new in a batch
exactly when both timestamps are equal, and only new ids are appended to the
kept table.  Copies inside one batch are combined before the shuffle, so the
earliest wins whatever the batch sizes; a copy in a later batch is never
passed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def first_arrivals(posts: DataFrame) -> DataFrame:
    """Streaming aggregation: per post id, its first arrival and when it was first/last seen."""
    rows = posts.where(F.col("id_str").isNotNull()).select(
        "id_str",
        F.struct("received_at", "msg_id", "run_id").alias("arrival"),
        F.current_timestamp().alias("seen_at"),
    )
    return rows.groupBy("id_str").agg(
        F.min("arrival").alias("first"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )


def new_ids(changed: DataFrame) -> DataFrame:
    """Of a batch's changed ids, those seen for the first time in this batch."""
    return changed.where(F.col("first_seen") == F.col("last_seen")).select(
        "id_str", F.col("first.run_id").alias("run_id"), F.col("first.msg_id").alias("msg_id")
    )


def start_duplicate_filter(posts: DataFrame, kept_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each post id once, from its first arrival, to ``kept_path/batch_id=N``."""
    base = kept_path.rstrip("/")

    def pass_new(changed: DataFrame, batch_id: int) -> None:
        new_ids(changed).write.mode("overwrite").parquet(f"{base}/batch_id={int(batch_id)}")

    writer = (
        first_arrivals(posts)
        .writeStream.outputMode("update")
        .foreachBatch(pass_new)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


KEPT_SCHEMA = "id_str string, run_id bigint, msg_id bigint"

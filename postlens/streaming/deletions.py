"""Posts that their authors deleted, reported once each while the capture runs.

Posts and delete notices are two streams joined on the post's id.  A notice counts for
seven days after the post, and a post may arrive that late too, so both sides carry a
watermark and Spark forgets a post or notice once no partner can come any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import parse_created_at
from postlens.operators import keep_rows_where
from postlens.plans.archive import deleted_ids
from postlens.sources.messages import decode_lines
from postlens.sources.paths import read_parquet_or_empty

#: How long after a post its lines and notices count.
SPAN = "168 hours"
DELETED = "id_str string, deleted_at timestamp"


def deletions(messages: DataFrame) -> DataFrame:
    """Every notice that hits a post line: ``id_str, deleted_at``."""
    lines = decode_lines(messages, keep=("received_at",)).select("id_str", parse_created_at("created_at").alias("posted_at"), "received_at")
    span = F.expr(f"interval {SPAN}")
    in_time = F.col("id_str").isNotNull() & (F.col("received_at") <= F.col("posted_at") + span)
    posts = keep_rows_where(lines, in_time).select("id_str", "posted_at").withWatermark("posted_at", SPAN)
    notices = deleted_ids(messages, "received_at").select(F.col("id_str").alias("post"), F.col("received_at").alias("deleted_at")).withWatermark("deleted_at", "0 seconds")
    hit = (F.col("id_str") == F.col("post")) & (F.col("deleted_at") >= F.col("posted_at")) & (F.col("deleted_at") <= F.col("posted_at") + span)
    return posts.join(notices, hit).select("id_str", "deleted_at")


def start_deletions(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each deleted post to ``table`` once, with its earliest notice; ``messages`` must come in order of arrival.

    A replayed batch writes its own folder again.
    """

    def append(hits: DataFrame, batch_id: int) -> None:
        told = read_parquet_or_empty(hits.sparkSession, table, f"{DELETED}, batch_id int").where(F.col("batch_id") < batch_id)
        first = hits.groupBy("id_str").agg(F.min("deleted_at").alias("deleted_at"))
        first.join(told, "id_str", "left_anti").write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    writer = deletions(messages).writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()

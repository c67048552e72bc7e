"""One clean archive of posts from all captures, without those that their authors deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.plans.capture import ingest_sql
from postlens.schema import POST_COLUMNS
from postlens.sources.calls import last_call, new_folder, record_call
from postlens.sources.messages import decode_lines, whole_object

_ID = T.StructField("id_str", T.StringType())
#: A delete notice names a post in ``delete.status.id_str`` and has no id of its own.
NOTICE = T.StructType([_ID, T.StructField("delete", T.StructType([T.StructField("status", T.StructType([_ID]))]))])

COLUMNS = ["id_str", "run_id", "msg_id", *[c for c in POST_COLUMNS if c != "id_str"]]


def deleted_ids(messages: DataFrame, *keep: str) -> DataFrame:
    """The post that each delete notice names (``id_str``), with the columns ``keep``."""
    # Only a few lines mention a deletion; the rest aren't parsed.
    told = messages.where(F.col("value").contains("delete")).select(*keep, whole_object("value", NOTICE).alias("notice"))
    named = told.select(*keep, F.inline(F.array(F.struct("notice.id_str", F.col("notice.delete.status.id_str").alias("post")))))
    return named.where("id_str is null and post is not null").select(F.col("post").alias("id_str"), *keep)


def _last_received(posts: DataFrame) -> DataFrame:
    """Of each post's copies the one received last, whole."""
    others = F.struct(*[c for c in posts.columns if c != "id_str"])
    return posts.groupBy("id_str").agg(F.max_by(others, F.struct("received_at", "msg_id")).alias("last")).select("id_str", "last.*")


def update_archive(messages: DataFrame, store: str) -> DataFrame:
    """Merge ``messages`` into the archive kept in ``store``; returns it, one row per post.

    Posts are kept in the version received last, and never if any message so far tells of
    their deletion, whichever came first.  The ids of deleted posts are stored too, so
    that later copies stay out.  The archive is written anew from itself and the new
    messages alone; a call that breaks off changes nothing, a repeated one neither.
    """
    spark, last = messages.sparkSession, last_call(messages.sparkSession, store)
    posts = decode_lines(messages, keep=("run_id", "msg_id", "received_at")).where("id_str is not null")
    gone = deleted_ids(messages)
    if last:
        posts = posts.unionByName(spark.read.parquet(f"{last.folder}/posts"))
        gone = gone.unionByName(spark.read.parquet(f"{last.folder}/deleted"))
    folder = new_folder(store)
    gone.distinct().write.parquet(f"{folder}/deleted")
    gone = spark.read.parquet(f"{folder}/deleted")
    _last_received(posts.join(gone, "id_str", "left_anti")).write.parquet(f"{folder}/posts")
    record_call(spark, store, last, folder)
    return spark.read.parquet(f"{folder}/posts").select(COLUMNS)


# Expected result (DuckDB) over the view ``messages``.
POST_ARCHIVE_SQL = f"""
WITH p AS ({ingest_sql().strip()}), d AS (
  SELECT json_extract_string(value, '$.delete.status.id_str') AS id_str FROM messages
  WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT' AND json_extract_string(value, '$.id_str') IS NULL
)
SELECT {', '.join(f'p."{c}"' for c in COLUMNS)} FROM p JOIN messages m USING (run_id, msg_id)
WHERE p.id_str IS NOT NULL AND p.id_str NOT IN (SELECT id_str FROM d WHERE id_str IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY p.id_str ORDER BY m.received_at DESC, p.msg_id DESC) = 1
"""

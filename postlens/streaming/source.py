"""Streaming sources of raw collector messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.schema import MESSAGE_SCHEMA


def stream_messages(
    spark: SparkSession,
    landing_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded source of raw messages (``msg_id, run_id, received_at, value``).

    ``landing_dir`` is a folder where the feed lands Parquet files;
    ``file_glob`` restricts the files read (for example one stored table).
    Files are taken oldest first.  Bound each micro-batch with
    ``max_files_per_trigger`` or ``max_bytes_per_trigger`` (whole files, at
    least one per batch) so a backlog is worked off in batches of known size.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.parquet(landing_dir)


def run_by_arrival(messages: DataFrame, start: Callable[[DataFrame], StreamingQuery], folder: str, max_bytes: int | None = None, seconds: int | None = None) -> None:
    """Stream stored messages in order of arrival ``(received_at, msg_id)``, whatever files hold them.

    Messages are written once below ``folder`` in slices that follow each other in
    time: of about ``max_bytes`` stored bytes, or of so many ``seconds``.  ``start`` is
    called with the stream of each slice in turn and must use one checkpoint for all,
    so every slice is a micro-batch of the same query.
    """
    if seconds:
        rows = messages.withColumn("slice", F.floor(F.unix_seconds("received_at") / seconds))
        rows = rows.repartition("slice", F.pmod("msg_id", F.lit(16)))
    else:
        files = messages.select("_metadata.file_path", "_metadata.file_size").distinct()
        size = files.agg(F.sum("file_size")).first()[0] or 0
        ranges = 16  # of each slice, to be written side by side
        rows = messages.repartitionByRange(max(1, -(-size // max_bytes)) * ranges, "received_at", "msg_id")
        rows = rows.withColumn("slice", F.floor(F.spark_partition_id() / ranges))
    rows.write.partitionBy("slice").parquet(folder)
    spark = messages.sparkSession
    found = spark.read.schema("slice bigint").parquet(folder).select("slice").distinct().orderBy(F.col("slice").asc_nulls_first()).collect()
    for row in found:
        name = "__HIVE_DEFAULT_PARTITION__" if row["slice"] is None else row["slice"]
        # A pattern: with a plain path Spark would look for earlier slices below this one.
        run_to_end(start(stream_messages(spark, f"{folder}/slice={{{name}}}")))


def stream_text_lines(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Unbounded source of raw lines from JSON-lines capture files.

    Gives ``value`` (the line, unchanged) and ``source_file``; ``run_id`` and
    ``msg_id`` are null because plain capture files do not carry them.  Feed
    the result to ``decode_lines`` or the live tables like a message stream.
    """
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.text(landing_dir)
    return lines.select(
        F.lit(None).cast("bigint").alias("msg_id"),
        F.lit(None).cast("bigint").alias("run_id"),
        F.lit(None).cast("timestamp").alias("received_at"),
        "value",
        F.col("_metadata.file_path").alias("source_file"),
    )


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, at most ``timeout_s`` seconds if given; raise its error if it failed."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if timeout_s and not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
    return query

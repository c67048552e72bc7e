"""The collector: store each run's raw lines, in arrival order, up to the run's cap.

Messages arrive as a stream.  Each micro-batch is handled by ``foreachBatch``:

1. the stored count of every run so far is read from the progress table;
2. lines of uncapped runs pass whole; lines of capped runs are kept in order of
   arrival ``(received_at, msg_id)`` up to the run's remaining room (lines are
   counted per second first, and only those of the second in which the room
   ends are ranked);
3. stored lines are written, value unchanged, to the run's capture folder
   ``capture_name=<name>/batch_id=<N>``, and the new running counts to
   ``_progress/batch_id=<N>``.

A replayed batch rewrites exactly its own folders from the same previous
counts, so a stop and restart at any point neither loses nor doubles a line,
and no run ever stores more than its cap.

With keyword tracking, a line is kept only when it is a JSON object whose
top-level ``text`` matches a tracked phrase of its run; runs with an empty
track store nothing and are listed in ``_rejected_runs``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import phrase_matches, word_list
from postlens.operators import keep_rows_where
from postlens.sources.messages import post_text
from postlens.sources.paths import is_missing_path

PROGRESS_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("n_stored", T.LongType())]
)


def take_first(stream: DataFrame, n: int) -> DataFrame:
    """Let at most ``n`` rows of a stream through, in total over all batches and restarts.

    A streaming ``limit`` keeps its count in the checkpointed state.  Which rows
    pass inside a batch is not ordered; ``capture_stream`` caps each run in
    arrival order instead.
    """
    return stream.limit(int(n))


def capture_name_of(run_id) -> F.Column:
    """Default capture name of a run without a runs-table row."""
    return F.concat(F.lit("file_"), F.col(run_id).cast("string"), F.lit(".txt"))


def read_progress(spark: SparkSession, out_dir: str, before_batch: int | None = None) -> DataFrame:
    """Stored lines per run after the last batch (or the last batch before ``before_batch``).

    Every batch writes the full running counts, so the previous batch's folder
    alone holds them; older folders are read only if it is missing.
    """
    path = f"{out_dir.rstrip('/')}/_progress"
    if before_batch is not None and before_batch > 0:
        try:
            return spark.read.schema(PROGRESS_SCHEMA).parquet(f"{path}/batch_id={before_batch - 1}")
        except Exception as err:
            if not is_missing_path(err):
                raise
    try:
        log = spark.read.parquet(path)
    except Exception as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    if before_batch is not None:
        log = log.where(F.col("batch_id") < before_batch)
    return log.groupBy("run_id").agg(F.max_by("n_stored", "batch_id").alias("n_stored"))


def capture_files(out_dir: str, capture_name: str) -> str:
    """Folder holding one run's capture files (every batch, any format)."""
    return f"{out_dir.rstrip('/')}/capture_name={capture_name}"


def read_capture(spark: SparkSession, out_dir: str, capture_name: str | None = None) -> DataFrame:
    """Stored lines (``run_id, msg_id, received_at, value``) of one capture or of all."""
    base = out_dir.rstrip("/")
    df = spark.read.parquet(base).where(F.col("capture_name").isNotNull())
    if capture_name is not None:
        df = df.where(F.col("capture_name") == capture_name)
    return df.select("run_id", "msg_id", "received_at", "value")


def tracked_phrases(runs: DataFrame) -> DataFrame:
    """Per run, the word lists of its tracked phrases."""
    return runs.select(
        "run_id",
        F.transform(F.coalesce(F.col("track"), F.array().cast("array<string>")), lambda p: word_list(p)).alias(
            "_phrases"
        ),
    )


def keep_tracked(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines whose post text matches any tracked phrase of their own run."""
    phrases = tracked_phrases(runs)
    # A null text gives null words and so never matches; no separate null
    # filter, which Spark would evaluate by parsing each line a second time.
    texts = messages.withColumn("_text", post_text("value"))
    joined = texts.join(phrases, "run_id").withColumn("_w", word_list("_text"))
    hit = F.exists(F.col("_phrases"), lambda p: phrase_matches(F.col("_w"), p))
    return keep_rows_where(joined, hit).drop("_text", "_phrases", "_w")


def _timed(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_second", F.coalesce(F.unix_seconds("received_at"), F.lit(-(1 << 62))))


def room_ends(lines: DataFrame) -> DataFrame:
    """The second of arrival in which each run's ``room`` ends, and how many lines of it still fit.

    Runs whose lines all fit, or that have no ``room``, have no row.
    """
    seconds = _timed(lines).where(F.col("room").isNotNull()).groupBy("run_id", "_second")
    seconds = seconds.agg(F.count(F.lit(1)).alias("_n"), F.max("room").alias("room"))
    so_far = F.sum("_n").over(Window.partitionBy("run_id").orderBy("_second").rowsBetween(Window.unboundedPreceding, 0))
    full = seconds.withColumn("_left", F.col("room") - so_far + F.col("_n")).where(F.col("_left") < F.col("_n"))
    return full.groupBy("run_id").agg(F.min("_second").alias("_end"), F.min_by("_left", "_second").alias("_left"))


def first_lines(lines: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """The first ``room`` lines of each run by arrival (all if ``room`` is null), without gathering a run in one task.

    Seconds of arrival before the one in which a run's room ends are kept whole,
    later ones are dropped, and only the lines of that second are ranked.
    ``ends`` is ``room_ends(lines)``, read twice: pass it cached to find it once.
    """
    # One row per run at most.  Spark can't know that before it has counted, and
    # would send every line through a shuffle for the join.
    placed = _timed(lines).join(F.broadcast(room_ends(lines) if ends is None else ends), "run_id", "left")
    whole = placed.where(F.col("_end").isNull() | (F.col("_second") < F.col("_end")))
    order = Window.partitionBy("run_id").orderBy("received_at", "msg_id")
    cut = placed.where(F.col("_second") == F.col("_end")).withColumn("_place", F.row_number().over(order))
    return whole.select(lines.columns).unionByName(cut.where(F.col("_place") <= F.col("_left")).select(lines.columns))


def _store_batch(
    batch: DataFrame, batch_id: int, runs: DataFrame, out_dir: str, keywords: bool, fmt: str = "parquet"
) -> None:
    spark = batch.sparkSession
    base = out_dir.rstrip("/")
    lines = batch.select("msg_id", "run_id", "received_at", "value")
    if keywords:
        lines = keep_tracked(lines, runs)
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        caps = runs.select("run_id", "capture_name", "max_messages")
        prev = read_progress(spark, base, before_batch=batch_id)
        room = (
            runs.select("run_id", "max_messages")
            .join(prev, "run_id", "left")
            .select("run_id", (F.col("max_messages") - F.coalesce("n_stored", F.lit(0))).alias("room"))
        )
        enriched = lines.join(caps, "run_id", "left").join(room, "run_id", "left")
        waiting = enriched.where(F.col("room").isNull() | (F.col("room") > 0))
        ends = room_ends(waiting).repartition(1).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Counted before the lines are written: scans that start side by side
            # would each read and match the batch again to fill the cache of lines.
            ends.count()
            stored = first_lines(waiting, ends).select(
                "run_id",
                "msg_id",
                "received_at",
                "value",
                F.coalesce(F.col("capture_name"), capture_name_of("run_id")).alias("capture_name"),
                F.lit(int(batch_id)).alias("batch_id"),
            )
            lines_out = stored if fmt == "parquet" else stored.select("value", "capture_name", "batch_id")
            (
                lines_out.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("capture_name", "batch_id")
                .format(fmt)
                .save(base)
            )
        finally:
            ends.unpersist()
        # What was stored follows from the lines received and the room for them
        # (``least`` passes over a null room), so the stored lines aren't read again.
        added = waiting.groupBy("run_id").agg(F.least(F.count(F.lit(1)), F.max("room")).alias("added"))
        totals = (
            prev.join(added, "run_id", "full")
            .select(
                "run_id",
                (F.coalesce("n_stored", F.lit(0)) + F.coalesce("added", F.lit(0))).cast("bigint").alias("n_stored"),
            )
        )
        totals.coalesce(1).write.mode("overwrite").parquet(f"{base}/_progress/batch_id={int(batch_id)}")
    finally:
        lines.unpersist()


def capture_stream(
    messages: DataFrame,
    runs: DataFrame,
    out_dir: str,
    checkpoint: str,
    keywords: bool = False,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start the collector over a streaming message source.

    ``runs`` (``run_id, capture_name, track, max_messages``) is a small static
    table.  Returns the running query; captures land under ``out_dir``.
    ``fmt="parquet"`` keeps each line's run, id and arrival time;
    ``fmt="text"`` writes plain JSON-lines capture files (one line per
    message, unchanged) that ``read_posts`` and ``report_capture_files`` read.
    """
    if fmt not in ("parquet", "text"):
        raise ValueError("fmt must be 'parquet' or 'text'")
    base = out_dir.rstrip("/")
    if keywords:
        rejected = runs.where(F.coalesce(F.size("track"), F.lit(0)) <= 0).select("run_id", "capture_name")
        rejected.write.mode("overwrite").parquet(f"{base}/_rejected_runs")
    runs = runs.select("run_id", "capture_name", "track", "max_messages")
    write_manifest(runs, base)
    # An empty progress version to start from, so reads never hit a missing folder.
    spark = runs.sparkSession
    spark.createDataFrame([], PROGRESS_SCHEMA).write.mode("ignore").parquet(f"{base}/_progress/batch_id=-1")

    def store(batch: DataFrame, batch_id: int) -> None:
        _store_batch(batch, batch_id, runs, out_dir, keywords, fmt)

    writer = messages.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def write_manifest(runs: DataFrame, out_dir: str) -> None:
    """Record each run's capture folder, so readers find captures with no manual step."""
    base = out_dir.rstrip("/")
    runs.select(
        "run_id",
        "capture_name",
        F.concat(F.lit(f"{base}/capture_name="), F.col("capture_name")).alias("capture_path"),
    ).write.mode("overwrite").parquet(f"{base}/_manifest")


def read_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """``run_id, capture_name, capture_path`` of every run the collector was started for."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/_manifest")


def capture_progress(spark: SparkSession, out_dir: str, runs: DataFrame) -> DataFrame:
    """Final stored count of every run and its share of the cap (null when uncapped)."""
    prev = read_progress(spark, out_dir)
    return runs.select("run_id", "max_messages").join(prev, "run_id", "left").select(
        "run_id",
        F.coalesce("n_stored", F.lit(0)).cast("bigint").alias("n_stored"),
        F.try_divide(F.coalesce("n_stored", F.lit(0)) * F.lit(100.0), F.col("max_messages").cast("double")).alias(
            "pct"
        ),
    )


def progress_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running count of every run after each batch: ``batch_id, run_id, n_stored``."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/_progress").select("batch_id", "run_id", "n_stored")

"""Posts per event-time minute with a watermark.

Event time is the parsed ``created_at``.  The watermark is the latest event
time seen minus the allowed lateness.  In append mode a window leaves once, when
the watermark passes its end; in update mode open windows leave after every
micro-batch that changes them.  A post whose event time is behind the watermark of
the previous micro-batch is dropped.  Posts within the lateness are always
counted; later ones are dropped from the batch after the watermark passes
them (Spark's guarantee is one-sided: late data may still be counted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import parse_created_at
from postlens.operators import keep_rows_where


def minute_windows(posts: DataFrame, lateness: str = "10 minutes", width: str = "1 minute") -> DataFrame:
    timed = keep_rows_where(
        posts.select(parse_created_at("created_at").alias("event_time")), F.col("event_time").isNotNull()
    )
    counted = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", width))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counted.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "count"
    )

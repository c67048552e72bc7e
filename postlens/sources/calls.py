"""Stored results that repeated calls replace as a whole.

Every call writes to a folder of its own and then records it in one small file.  Until
that file is there, readers and later calls see the results of the call before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from postlens.sources.paths import read_parquet_or_empty

CALLS = "call bigint, folder string, run_ids array<bigint>"


def last_call(spark: SparkSession, store: str) -> Row | None:
    """The newest complete call: its number, its folder and the runs it covers, if it says so."""
    return read_parquet_or_empty(spark, f"{store}/calls", CALLS).orderBy(F.col("call").desc()).first()


def new_folder(store: str) -> str:
    return f"{store}/call-{uuid.uuid4().hex[:12]}"


def record_call(spark: SparkSession, store: str, last: Row | None, folder: str, run_ids: list[int] | None = None) -> None:
    """Make ``folder`` the current results of ``store``, after those of ``last``."""
    call = (last.call + 1 if last else 0, folder, run_ids)
    spark.createDataFrame([call], CALLS).coalesce(1).write.mode("append").parquet(f"{store}/calls")

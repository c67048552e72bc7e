"""Where jobs keep their state: the session's shared checkpoint folder.

Streaming checkpoints, capture folders and other written tables must live on
storage every executor can reach.  The cluster names that folder in
``spark.checkpoint.dir``; jobs read it from the session and never fall back to
a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            # No SparkContext on this client (Spark Connect): only the conf counts.
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder, unique to this run of ``name``."""
    return f"{shared_dir(spark)}/postlens/{name}-{uuid.uuid4().hex[:12]}"

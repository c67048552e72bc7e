"""Batch readers for post captures and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlens.schema import POST_SCHEMA
from postlens.sources.messages import decode_lines


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored Parquet table named ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored Parquet table; columns are pruned and filters pushed at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_posts(spark: SparkSession, path, schema: StructType | None = POST_SCHEMA) -> DataFrame:
    """Scan a JSON-lines capture into nested post rows.

    With the post schema (the default) lines are decoded by the rules of
    ``decode_lines``: every non-blank line gives a row, and one that isn't a complete
    post - a notice, a cut-off line, an object with more behind it - an all-null row.
    Another schema reads any JSON lines; ``None`` infers it at the cost of a full pass.
    """
    if schema == POST_SCHEMA:
        return decode_lines(spark.read.text(path), keep=())
    reader = spark.read.option("mode", "PERMISSIVE")
    return (reader.schema(schema) if schema is not None else reader).json(path)


def read_posts_inferred(spark: SparkSession, path, sampling_ratio: float = 1.0) -> DataFrame:
    """Scan a JSON-lines capture with the schema inferred from the lines themselves."""
    return (
        spark.read.option("mode", "PERMISSIVE")
        .option("samplingRatio", sampling_ratio)
        .json(path)
    )


def sql_over_posts(posts: DataFrame, query: str, view: str = "posts") -> DataFrame:
    """Register ``posts`` under ``view`` and answer ``query`` over it."""
    posts.createOrReplaceTempView(view)
    return posts.sparkSession.sql(query)

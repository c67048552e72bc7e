"""Reading folders that a job may not have written yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def is_missing_path(err: Exception) -> bool:
    """True when ``err`` says a folder does not exist or holds no data files yet."""
    text = str(err)
    return "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet data at ``path``, or an empty DataFrame of ``schema`` if nothing is there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], schema)

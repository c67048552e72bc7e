"""Grouped and global aggregates.

Every grouped count here is a hash aggregate with a map-side partial step, so a
hot key (one language, one bot author) is combined inside each task before the
shuffle and never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.filters import where_missing, where_present


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by(df: DataFrame, key, name: str, count_name: str = "count", keep_null: bool = False) -> DataFrame:
    """``COUNT(*)`` per value of ``key`` (a column, nested field or expression).

    Rows whose key is null are dropped unless ``keep_null``; then they form one group.
    """
    src = df.select(_col(key).alias(name))
    if not keep_null:
        src = where_present(src, name)
    return src.groupBy(name).agg(F.count(F.lit(1)).alias(count_name))


def count_values_by(df: DataFrame, key, name: str, col, count_name: str = "count") -> DataFrame:
    """``COUNT(col)``: non-null values of ``col`` per group."""
    return df.groupBy(_col(key).alias(name)).agg(F.count(_col(col)).alias(count_name))


def missing_count(df: DataFrame, col, count_name: str = "count") -> DataFrame:
    """Rows where ``col`` is null; one row even on empty input."""
    return where_missing(df, col).agg(F.count(F.lit(1)).alias(count_name))


def coverage_totals(df: DataFrame, col) -> DataFrame:
    """``n_present, n_missing, n_total`` in one pass; one row even on empty input."""
    c = _col(col)
    return df.agg(
        F.count(c).alias("n_present"),
        F.count_if(c.isNull()).alias("n_missing"),
        F.count(F.lit(1)).alias("n_total"),
    )


def max_per_key(df: DataFrame, key, col, key_name: str = "key", value_name: str = "max_value") -> DataFrame:
    """Grouped ``MAX``."""
    return df.groupBy(_col(key).alias(key_name)).agg(F.max(_col(col)).alias(value_name))


def with_share(df: DataFrame, value: str, total: Column | None = None, name: str = "pct") -> DataFrame:
    """Each row's percentage of ``total`` (by default the sum of ``value`` over the rows given).

    Meant for small inputs such as a top ten or a handful of groups: the default
    total is a window over the whole input, which runs in one task.
    """
    denom = total if total is not None else F.sum(F.col(value)).over(Window.partitionBy())
    return df.withColumn(name, F.try_divide(F.col(value) * F.lit(100.0), denom.cast("double")))

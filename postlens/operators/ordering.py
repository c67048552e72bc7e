"""Sorts and top-k.  Ties are broken by the given keys so results are repeatable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _asc(c) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def sort_by_measure(df: DataFrame, measure: str, *ties) -> DataFrame:
    """Global sort: ``measure`` descending (nulls last), then ``ties`` ascending."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[_asc(t) for t in ties])


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Global ascending sort on a key, nulls first."""
    return df.orderBy(F.col(key).asc_nulls_first())


def top_k(df: DataFrame, measure: str, *ties, k: int = 10) -> DataFrame:
    """First ``k`` rows by ``measure`` descending; planned as a map-side top-k
    (``TakeOrderedAndProject``), so only ``k`` rows per task are shuffled."""
    return sort_by_measure(df, measure, *ties).limit(k)

"""Row filters.  Plain column predicates, so Catalyst pushes them to the scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def where_present(df: DataFrame, col) -> DataFrame:
    """``IS NOT NULL`` on a column, nested field or struct (a null parent is null)."""
    return df.where(_col(col).isNotNull())


def where_missing(df: DataFrame, col) -> DataFrame:
    """``IS NULL``; true for a null leaf and for a null parent struct."""
    return df.where(_col(col).isNull())


def where_contains(df: DataFrame, col, text: str) -> DataFrame:
    """Case-sensitive substring match; ``%`` and ``_`` in ``text`` are literal."""
    return df.where(_col(col).contains(F.lit(text)))


def keep_rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, evaluated over ``df``'s columns as computed.

    A plain ``where`` over a computed column is pushed below the projection
    that computes it, and Spark then evaluates the column's expression again in
    the filter.  Emitting each kept row through a generator keeps one
    evaluation: use this when the columns ``condition`` reads are expensive.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    return df.select(F.inline(F.when(condition, F.array(row)))).select(*cols)

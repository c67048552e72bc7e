"""Relational building blocks shared by the analyses."""

from postlens.operators.aggregates import (
    count_by,
    count_values_by,
    coverage_totals,
    max_per_key,
    missing_count,
    with_share,
)
from postlens.operators.components import connected_components
from postlens.operators.filters import keep_rows_where, where_contains, where_missing, where_present
from postlens.operators.ordering import sort_by_key, sort_by_measure, top_k

__all__ = [
    "connected_components",
    "count_by",
    "count_values_by",
    "coverage_totals",
    "keep_rows_where",
    "max_per_key",
    "missing_count",
    "sort_by_key",
    "sort_by_measure",
    "top_k",
    "where_contains",
    "where_missing",
    "where_present",
    "with_share",
]

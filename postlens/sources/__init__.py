"""Readers, decoders and writers."""

from postlens.sources.messages import classify_lines, decode_lines, line_kind, post_text
from postlens.sources.tables import (
    read_posts,
    read_posts_inferred,
    read_table,
    sql_over_posts,
    table_path,
)

__all__ = [
    "classify_lines",
    "decode_lines",
    "line_kind",
    "post_text",
    "read_posts",
    "read_posts_inferred",
    "read_table",
    "sql_over_posts",
    "table_path",
]

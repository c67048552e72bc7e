"""Column expressions, all built from Spark's own functions (no Python UDFs)."""

from postlens.functions.geo import (
    grid_cell,
    in_map_view,
    latitude,
    lon_lat,
    longitude,
    mercator_x,
    mercator_y,
)
from postlens.functions.text import (
    client_label,
    decimal_hour,
    hashtag_texts,
    minute_of_day,
    parse_created_at,
    phrase_matches,
    posting_day,
    word_list,
)

__all__ = [
    "client_label",
    "decimal_hour",
    "grid_cell",
    "hashtag_texts",
    "in_map_view",
    "latitude",
    "lon_lat",
    "longitude",
    "mercator_x",
    "mercator_y",
    "minute_of_day",
    "parse_created_at",
    "phrase_matches",
    "posting_day",
    "word_list",
]

"""Map layers: projected points, view summary, a density grid and per-country point coverage."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import grid_cell, in_map_view, latitude, lon_lat, longitude, mercator_x, mercator_y
from postlens.functions.geo import VIEW_LAT_LIMIT, VIEW_LON_LIMIT
from postlens.operators import where_present


def _points(posts: DataFrame) -> DataFrame:
    return where_present(posts, "coordinates").select(lon_lat("coordinates.coordinates").alias("point")).select("point.lon", "point.lat")


def project_mercator(
    df: DataFrame, lon: str = "lon", lat: str = "lat", lat_ts: float = 20.0, lat_limit: float = VIEW_LAT_LIMIT
) -> DataFrame:
    """Adds ``in_view, x, y``: the Mercator position of every point (true scale at
    ``lat_ts``, view of +-``lat_limit`` by +-180 degrees); out-of-view points
    keep their row with ``in_view`` false and null ``x, y``."""
    inside = F.coalesce(
        F.col(lon).between(-VIEW_LON_LIMIT, VIEW_LON_LIMIT) & F.col(lat).between(-lat_limit, lat_limit),
        F.lit(False),
    )
    return df.withColumn("in_view", inside).select(
        "*",
        F.when(F.col("in_view"), mercator_x(lon, lat_ts)).alias("x"),
        F.when(F.col("in_view"), mercator_y(lat, lat_ts, lat_limit)).alias("y"),
    )


def geo_projection(posts: DataFrame) -> DataFrame:
    """Every stored point as ``lon, lat`` and its Mercator position when in view."""
    return project_mercator(_points(posts)).select("lon", "lat", "in_view", "x", "y")


def geo_view_summary(posts: DataFrame) -> DataFrame:
    """How many stored points are in view, outside it, or incomplete (one row)."""
    pair = F.col("coordinates.coordinates")
    stored = posts.where(F.col("coordinates").isNotNull()).select(
        (pair.isNull() | (F.size(pair) < 2)).alias("incomplete"),
        in_map_view(longitude(pair), latitude(pair)).alias("in_view"),
    )
    return stored.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(~F.col("incomplete") & F.col("in_view")).alias("n_in_view"),
        F.count_if(~F.col("incomplete") & ~F.col("in_view")).alias("n_out_of_view"),
        F.count_if(F.col("incomplete")).alias("n_incomplete"),
    )


def map_grid_counts(posts: DataFrame, cell_deg: int = 10) -> DataFrame:
    """Points in view per ``cell_deg``-degree cell."""
    pts = _points(posts).where(in_map_view("lon", "lat"))
    cells = pts.select(
        grid_cell("lon", cell_deg, VIEW_LON_LIMIT).alias("cell_lon"),
        grid_cell("lat", cell_deg, VIEW_LAT_LIMIT).alias("cell_lat"),
    )
    return cells.groupBy("cell_lon", "cell_lat").agg(F.count(F.lit(1)).alias("n_points")).orderBy(
        "cell_lon", "cell_lat"
    )


# The same double constants Spark uses: scale, degrees-to-radians factor and
# the Mercator ordinate of the view's lower edge.
_K = 6370997.0 * math.cos(math.radians(20.0))
_DEG = 0.017453292519943295
_G_FLOOR = math.log(math.tan(math.pi / 4 + math.radians(-80.0) / 2))

_DUCK_LON = "coordinates.coordinates[1]"
_DUCK_LAT = "coordinates.coordinates[2]"

def country_point_counts(posts: DataFrame) -> DataFrame:
    """Per place country: posts, posts carrying a point, and their share.

    Tells which countries the map of points actually represents.  A post
    carries a point when its ``coordinates`` struct is present, the same test
    the map uses.  Largest countries first, ties by code.
    """
    has_point = F.col("coordinates").isNotNull()
    counts = (
        posts.where(F.col("place.country_code").isNotNull())
        .groupBy(F.col("place.country_code").alias("country_code"))
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(has_point).alias("n_with_point"))
    )
    share = F.col("n_with_point").cast("double") / F.col("n_posts").cast("double")
    return counts.select("country_code", "n_posts", "n_with_point", share.alias("point_share")).orderBy(
        F.col("n_posts").desc(), "country_code"
    )


GEO_PROJECTION_SQL = f"""
WITH p AS (
  SELECT {_DUCK_LON} AS lon, {_DUCK_LAT} AS lat FROM posts WHERE coordinates IS NOT NULL
), v AS (
  SELECT lon, lat, coalesce(lon BETWEEN -180 AND 180 AND lat BETWEEN -80 AND 80, false) AS in_view FROM p
)
SELECT lon, lat, in_view,
  CASE WHEN in_view THEN {_K!r} * (lon * {_DEG!r} + {math.pi!r}) END AS x,
  CASE WHEN in_view THEN {_K!r} * (ln(tan({math.pi / 4!r} + lat * {_DEG!r} / 2)) - {_G_FLOOR!r}) END AS y
FROM v
"""

GEO_VIEW_SUMMARY_SQL = f"""
WITH p AS (
  SELECT coordinates.coordinates IS NULL OR len(coordinates.coordinates) < 2 AS incomplete,
         coalesce({_DUCK_LON} BETWEEN -180 AND 180 AND {_DUCK_LAT} BETWEEN -80 AND 80, false) AS in_view
  FROM posts WHERE coordinates IS NOT NULL
)
SELECT COUNT(*) AS n_points,
       count_if(NOT incomplete AND in_view) AS n_in_view,
       count_if(NOT incomplete AND NOT in_view) AS n_out_of_view,
       count_if(incomplete) AS n_incomplete
FROM p
"""

MAP_GRID_COUNTS_SQL = f"""
WITH p AS (
  SELECT {_DUCK_LON} AS lon, {_DUCK_LAT} AS lat FROM posts WHERE coordinates IS NOT NULL
), v AS (SELECT * FROM p WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -80 AND 80)
SELECT CAST(CASE WHEN lon = 180 THEN 170 ELSE floor(lon / 10) * 10 END AS INT) AS cell_lon,
       CAST(CASE WHEN lat = 80 THEN 70 ELSE floor(lat / 10) * 10 END AS INT) AS cell_lat,
       COUNT(*) AS n_points
FROM v GROUP BY 1, 2 ORDER BY 1, 2
"""

COUNTRY_POINT_COUNTS_SQL = """
SELECT place.country_code AS country_code, CAST(count(*) AS BIGINT) AS n_posts,
       CAST(count_if(coordinates IS NOT NULL) AS BIGINT) AS n_with_point,
       CAST(count_if(coordinates IS NOT NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS point_share
FROM posts WHERE place.country_code IS NOT NULL GROUP BY 1 ORDER BY n_posts DESC, country_code
"""

"""Map expressions: point coordinates, the map view and its Mercator plane.

The world map spans longitudes -180 to 180 and latitudes -80 to 80 on a
Mercator projection with true scale at 20 degrees.  Positions are metres from
the view's lower-left corner on a sphere of radius 6,370,997 m.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6370997.0
TRUE_SCALE_LAT = 20.0
VIEW_LAT_LIMIT = 80.0
VIEW_LON_LIMIT = 180.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def longitude(pair) -> Column:
    """First element of a stored ``[longitude, latitude]`` pair; null if absent."""
    return F.get(_col(pair), 0)


def latitude(pair) -> Column:
    """Second element of a stored pair; null if absent."""
    return F.get(_col(pair), 1)


def lon_lat(pair) -> Column:
    """A stored pair as ``struct(lon, lat)``; a short or null array gives nulls, never an error."""
    return F.struct(longitude(pair).alias("lon"), latitude(pair).alias("lat"))


def in_map_view(lon, lat) -> Column:
    """True when both values exist and lie inside the map view, else false."""
    lo, la = _col(lon), _col(lat)
    inside = (
        lo.between(-VIEW_LON_LIMIT, VIEW_LON_LIMIT)
        & la.between(-VIEW_LAT_LIMIT, VIEW_LAT_LIMIT)
    )
    return F.coalesce(inside, F.lit(False))


def _scale(lat_ts: float) -> float:
    return EARTH_RADIUS_M * math.cos(math.radians(lat_ts))


def _g(phi: Column) -> Column:
    return F.log(F.tan(F.lit(math.pi / 4) + phi / 2))


def mercator_x(lon, lat_ts: float = TRUE_SCALE_LAT) -> Column:
    return F.lit(_scale(lat_ts)) * (F.radians(_col(lon)) + F.lit(math.pi))


def mercator_y(lat, lat_ts: float = TRUE_SCALE_LAT, lat_limit: float = VIEW_LAT_LIMIT) -> Column:
    g_floor = math.log(math.tan(math.pi / 4 + math.radians(-lat_limit) / 2))
    return F.lit(_scale(lat_ts)) * (_g(F.radians(_col(lat))) - F.lit(g_floor))


def grid_cell(value, size: int, upper: float) -> Column:
    """Lower edge of the ``size``-degree cell holding ``value``; the upper edge
    of the view belongs to the last cell."""
    v = _col(value)
    cell = (F.floor(v / size) * size).cast("int")
    return F.when(v == F.lit(upper), F.lit(int(upper) - size)).otherwise(cell)

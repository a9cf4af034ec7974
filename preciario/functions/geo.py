"""Spherical distance and the grid cells that turn a radius search into an equi-join.

Spark has no spatial index, and a distance-only join condition plans as a
nested loop. Instead every store falls in one fixed-degree cell, every
request lists the cells its search circle can touch, and the two sides join
on the cell; the exact haversine distance then filters the candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from preciario import rules

DEFAULT_CELL_DEG = 0.1
_EPS_DEG = 1e-9


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2, earth_radius_m: float = rules.EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    s_lat = F.sin((p2 - p1) / 2)
    s_lon = F.sin(F.radians(_col(lon2) - _col(lon1)) / 2)
    a = s_lat * s_lat + F.cos(p1) * F.cos(p2) * s_lon * s_lon
    return F.lit(2.0 * earth_radius_m) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def valid_point(lon, lat) -> Column:
    """Both coordinates present, not NaN and within the globe's ranges."""
    lon, lat = _col(lon), _col(lat)
    return (
        lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)
        & lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
    )


def cell_columns(cell_deg: float = DEFAULT_CELL_DEG) -> int:
    return int(math.ceil(360.0 / cell_deg))


def point_cell(lon, lat, cell_deg: float = DEFAULT_CELL_DEG) -> tuple[Column, Column]:
    """(cell_lat, cell_lon) of a point; longitude 180 shares the cell of -180."""
    cell_lat = F.floor((_col(lat) + 90.0) / cell_deg)
    cell_lon = F.pmod(F.floor((_col(lon) + 180.0) / cell_deg), F.lit(cell_columns(cell_deg)))
    return cell_lat, cell_lon


def covering_cells(
    lon,
    lat,
    radius_m: float = rules.RADIUS_M,
    cell_deg: float = DEFAULT_CELL_DEG,
    earth_radius_m: float = rules.EARTH_RADIUS_M,
) -> tuple[Column, Column]:
    """Arrays of cell rows and cell columns covering a circle around a point.

    The latitude band is the circle's angular radius; the longitude half-width
    is the exact extent of a spherical cap, so it widens towards the poles. A
    circle that reaches a pole takes every longitude, and the longitude range
    wraps at the antimeridian.
    """
    lon, lat = _col(lon), _col(lat)
    ang = radius_m / earth_radius_m
    dlat = math.degrees(ang) + _EPS_DEG
    lat_lo, lat_hi = lat - dlat, lat + dlat
    polar = (lat_hi >= 90.0) | (lat_lo <= -90.0)
    ratio = F.least(F.lit(1.0), F.lit(math.sin(ang)) / F.cos(F.radians(lat)))
    dlon = F.degrees(F.asin(ratio)) + _EPS_DEG
    ncols = cell_columns(cell_deg)
    rows = F.sequence(
        F.floor((F.greatest(lat_lo, F.lit(-90.0)) + 90.0) / cell_deg),
        F.floor((F.least(lat_hi, F.lit(90.0)) + 90.0) / cell_deg),
    )
    wide = polar | (dlon >= 180.0)
    first = F.when(wide, F.lit(0)).otherwise(F.floor((lon - dlon + 180.0) / cell_deg))
    last = F.when(wide, F.lit(ncols - 1)).otherwise(F.floor((lon + dlon + 180.0) / cell_deg))
    cols = F.transform(F.sequence(first, last), lambda c: F.pmod(c, F.lit(ncols)))
    return rows, F.array_distinct(cols)

"""Planar geometry on (latitude, longitude) in degrees.

Distances are Euclidean on degrees, as the reports define them; distances to
drive use points on the sphere.  Grid cells index points for nearest-neighbour and radius joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounding box of the feed query: latitude 47-55 N, longitude 6-15 E, edges included.
GERMANY = (47.0, 55.0, 6.0, 15.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(lat1, lon1, lat2, lon2) -> Column:
    dlat = _col(lat1) - _col(lat2)
    dlon = _col(lon1) - _col(lon2)
    return dlat * dlat + dlon * dlon


def distance(lat1, lon1, lat2, lon2) -> Column:
    return F.sqrt(squared_distance(lat1, lon1, lat2, lon2))


EARTH_RADIUS_KM = 6371.0


def unit_vector(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """The point on the unit sphere at a latitude and longitude in degrees."""
    lat, lon = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def cell(c: Column | str, size: float) -> Column:
    """Grid index of a coordinate for square cells of ``size`` degrees."""
    return F.floor(_col(c) / F.lit(size)).cast("long")


def within_bounds(lat: Column | str, lon: Column | str, bounds=GERMANY) -> Column:
    lat_lo, lat_hi, lon_lo, lon_hi = bounds
    return _col(lat).between(lat_lo, lat_hi) & _col(lon).between(lon_lo, lon_hi)


def zone_point(coordinates: Column | str) -> tuple[Column, Column]:
    """(latitude, longitude) of a ``[longitude, latitude]`` pair.

    Only lists of exactly two non-NULL numbers give a point; anything else
    gives NULLs.  ``get`` is used because ``[]`` raises out of range in ANSI
    mode.
    """
    coords = _col(coordinates)
    ok = (F.size(coords) == 2) & F.get(coords, 0).isNotNull() & F.get(coords, 1).isNotNull()
    lat = F.when(ok, F.get(coords, 1))
    lon = F.when(ok, F.get(coords, 0))
    return lat, lon

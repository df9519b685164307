"""Reverse geocoding: each point's nearest gazetteer place.

The gazetteer (``places``: place_id, lat, lon, name, admin1, cc) is given
explicitly.  It is never pre-filtered by country: a point near a border must
snap to the foreign place when that is nearest, and is then dropped by the
country filter.  Points repeat across sweeps, so only distinct points are
geocoded and the answer is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugscope.operators.nearest import nearest

PLACE_COLUMNS = ["place_id", "name", "admin1", "cc"]


def geocode_points(points: DataFrame, places: DataFrame, lat: str = "latitude",
                   lon: str = "longitude") -> DataFrame:
    """Distinct non-NULL points with their nearest place (ties to lowest place_id).

    Columns: latitude, longitude, place_id, city, state, country, distance.
    """
    distinct = (points.select(F.col(lat).alias("latitude"), F.col(lon).alias("longitude"))
                .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                .distinct())
    found = nearest(distinct, places, key=["latitude", "longitude"],
                    rank=["place_id"], carry=["name", "admin1", "cc"])
    return found.select("latitude", "longitude", "place_id",
                        F.col("name").alias("city"), F.col("admin1").alias("state"),
                        F.col("cc").alias("country"), "distance")


def attach_places(df: DataFrame, places: DataFrame, lat: str = "latitude",
                  lon: str = "longitude") -> DataFrame:
    """Adds city, state, country of the nearest place; NULL coordinates give NULLs."""
    return join_places(df, geocode_points(df, places, lat, lon), lat, lon)


def join_places(df: DataFrame, geocoded: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Adds city, state, country from the result of :func:`geocode_points`."""
    found = geocoded.select(
        F.col("latitude").alias("_glat"), F.col("longitude").alias("_glon"),
        "city", "state", "country")
    cond = (F.col(lat) == F.col("_glat")) & (F.col(lon) == F.col("_glon"))
    return df.join(found, on=cond, how="left").drop("_glat", "_glon")

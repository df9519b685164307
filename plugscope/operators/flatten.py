"""Flattening landed zone pages: zones -> stations -> services (plugs).

Zone order (``zone_pos``) and station order (``station_pos``) inside a page
are kept: together with sweep and page they order occurrences, for example
to decide which occurrence of a station is inserted first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugscope.functions.geometry import GERMANY, within_bounds, zone_point
from plugscope.operators.geocode import geocode_points, join_places
from plugscope.sources.zone_pages import ZONES


def zone_occurrences(landings: DataFrame) -> DataFrame:
    """One row per zone of each landing: sweep_ts, page, fetched_at, zone_pos, zone."""
    return landings.select("sweep_ts", "page", "fetched_at",
                           F.posexplode(ZONES).alias("zone_pos", "zone"))


def with_point(zones: DataFrame) -> DataFrame:
    """Adds latitude and longitude from the zone's ``[longitude, latitude]`` pair."""
    lat, lon = zone_point(F.col("zone.coordinates"))
    return zones.withColumn("latitude", lat).withColumn("longitude", lon)


def placed_zones(landings: DataFrame, places: DataFrame, bounds=GERMANY,
                 country: str | None = "DE") -> DataFrame:
    """Zones with a valid point inside ``bounds``, geocoded, of ``country``.

    The bounding-box filter runs before the nearest-place join, as the feed
    query's own bounds did, so the join sees only candidate points.  The
    points come from a scan of the coordinates alone; their places are small
    and join one scan of the zones, which are never copied.
    """
    inside = F.col("latitude").isNotNull() & within_bounds("latitude", "longitude", bounds)
    lat, lon = zone_point(F.col("coordinates"))
    points = (landings.select(F.explode(f"{ZONES}.coordinates").alias("coordinates"))
              .select(lat.alias("latitude"), lon.alias("longitude")).where(inside))
    zones = (with_point(zone_occurrences(landings)).where(inside)
             .select("sweep_ts", "page", "fetched_at", "zone_pos", "latitude", "longitude",
                     F.struct(F.col("zone.id").alias("id"), F.col("zone.stations").alias("stations"))
                     .alias("zone")))
    placed = join_places(zones, geocode_points(points, places))
    if country is not None:
        placed = placed.where(F.col("country") == F.lit(country))
    return placed


def station_occurrences(zones: DataFrame) -> DataFrame:
    """One row per station listed under each zone (stations without services kept)."""
    return (zones.select("sweep_ts", "page", "fetched_at", "zone_pos", "latitude", "longitude",
                         "city", "state", "country",
                         F.posexplode("zone.stations").alias("station_pos", "station"))
            .withColumn("sid", F.col("station.id"))
            .withColumn("status", F.col("station.status")))


def station_rows(stations: DataFrame) -> DataFrame:
    """Station-table columns plus the sweep time ``ts`` and occurrence order."""
    return stations.select("sid", "country", "city", "state", "latitude", "longitude", "status",
                           F.col("sweep_ts").alias("ts"), "page", "zone_pos", "station_pos")


def service_rows(stations: DataFrame) -> DataFrame:
    """One plug-history row per service: the service's id and status with the
    attributes of its first plug (NULL when it lists none); ``ts`` is the sweep time."""
    services = stations.select("sweep_ts", "sid", F.explode("station.services").alias("service"))
    first = F.get(F.col("service.plugs"), 0)
    return services.select(
        F.col("service.id").alias("pid"),
        F.col("service.status").alias("plug_status"),
        first.getField("current").alias("current"),
        first.getField("power").alias("power"),
        first.getField("plugFormat").alias("format"),
        F.col("sid").alias("station_id"),
        F.col("sweep_ts").alias("ts"),
    )

"""Spatial reports between gazetteer places and stored stations.

Stored stations are distinct ids, each at the least (latitude, longitude)
among its rows.  Distances are Euclidean in degrees.  Nearest and radius
searches use the grid joins of :mod:`plugscope.operators.nearest`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope.functions.calendar import in_utc_days
from plugscope.functions.geometry import EARTH_RADIUS_KM, cell
from plugscope.functions.status import AVAILABLE
from plugscope.operators.geocode import attach_places
from plugscope.operators.nearest import nearest, nearest_on_sphere, with_any_on_sphere, with_any_within, within_radius
from plugscope.plans.reports import REPORT_AS_OF
from plugscope.session import ensure_checkpoint_dir
from plugscope.sources.tables import read_table

WITHIN_RADIUS = 0.1   # degrees, stations near a place
GAP_RADIUS = 0.2      # degrees, a place without a station this close is a gap
GRID_CELL = 0.25      # degrees, density map cells
SAME_SITE = 0.005     # degrees, stations of two feeds at one site
TRIP_START = (52.52, 13.405)   # latitude and longitude of the middle of Berlin
CAR_RANGE_KM = 150.0


def stored_station_points(station: DataFrame) -> DataFrame:
    """One point per stored sid: the least (latitude, longitude) among its rows."""
    return (station.groupBy("sid").agg(F.min(F.struct("latitude", "longitude")).alias("p"))
            .select("sid", F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude")))


def german_places(places: DataFrame) -> DataFrame:
    return places.where(F.col("cc") == F.lit("DE"))


def _nearest_station(places: DataFrame, station: DataFrame) -> DataFrame:
    pts = german_places(places).select("place_id", F.col("lat").alias("latitude"),
                                       F.col("lon").alias("longitude"))
    return nearest(pts, stored_station_points(station), key=["place_id"],
                   target_lat="latitude", target_lon="longitude", rank=["sid"])


def nearest_station_per_place(spark: SparkSession, root: str) -> DataFrame:
    """Each German place's nearest stored station (ties to the least sid) and distance."""
    found = _nearest_station(read_table(spark, root, "places"), read_table(spark, root, "station"))
    return found.where(F.col("sid").isNotNull()).select("place_id", "sid", "distance")


def stations_within_radius(spark: SparkSession, root: str, radius: float = WITHIN_RADIUS) -> DataFrame:
    """Number of stored stations within ``radius`` of each German place."""
    places = german_places(read_table(spark, root, "places"))
    stations = stored_station_points(read_table(spark, root, "station"))
    pts = places.select("place_id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    pairs = within_radius(pts, stations, radius, key=["place_id"], target_lat="latitude",
                          target_lon="longitude", carry=["sid"])
    counts = pairs.groupBy("place_id").agg(F.count(F.lit(1)).alias("stations"))
    return (places.select("place_id", "name").join(counts, "place_id", "left")
            .select("place_id", "name", F.coalesce("stations", F.lit(0)).cast("long").alias("stations")))


def coverage_gaps(spark: SparkSession, root: str, radius: float = GAP_RADIUS) -> DataFrame:
    """German places without a stored station within ``radius``, with the
    distance to the nearest one (NULL when there are no stations).

    A radius join first rules out the covered places; the nearest-station
    search then runs only for the gaps.
    """
    places = german_places(read_table(spark, root, "places"))
    stations = stored_station_points(read_table(spark, root, "station"))
    pts = places.select("place_id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    covered = with_any_within(pts, stations, radius, key=["place_id"], target_lat="latitude", target_lon="longitude")
    gaps = pts.join(covered, "place_id", "left_anti")
    found = nearest(gaps, stations, key=["place_id"], target_lat="latitude", target_lon="longitude",
                    rank=["sid"])
    return (places.select("place_id", "name", "admin1")
            .join(found.select("place_id", F.col("distance").alias("nearest_distance")), "place_id", "inner"))


def station_density_grid(spark: SparkSession, root: str, size: float = GRID_CELL) -> DataFrame:
    """Stored stations per grid cell (south-west corner) for density maps."""
    station = read_table(spark, root, "station")
    return (station.groupBy(cell("latitude", size).alias("i"), cell("longitude", size).alias("j"))
            .agg(F.count_distinct("sid").alias("stations"), F.count(F.lit(1)).alias("rows"))
            .select((F.col("i") * F.lit(size)).alias("cell_lat"), (F.col("j") * F.lit(size)).alias("cell_lon"),
                    "stations", "rows"))


def free_and_busy(plug: DataFrame, as_of) -> DataFrame:
    """(sid, free): stations that had a plug on the UTC date ``as_of``, judged by
    each plug's last reading of that day; free if one of them was available."""
    last = (plug.where(in_utc_days("ts", as_of, as_of)).groupBy("pid")
            .agg(F.max(F.struct("ts", "station_id", "plug_status")).alias("last")))
    return last.groupBy(F.col("last.station_id").alias("sid")).agg(
        F.max(F.coalesce(F.col("last.plug_status") == AVAILABLE, F.lit(False))).alias("free"))


def nearest_free(station: DataFrame, plug: DataFrame, as_of) -> DataFrame:
    """Each busy station with the nearest free one, however far, and the
    great-circle distance to it in km (NULLs if no station is free)."""
    points = stored_station_points(station).join(free_and_busy(plug, as_of), "sid").checkpoint()
    free = points.where("free").select(F.col("sid").alias("free_sid"), "latitude", "longitude")
    found = nearest_on_sphere(points.where(~F.col("free")), free, key=["sid"], rank=["free_sid"])
    return found.select("sid", "free_sid", (F.col("distance") * EARTH_RADIUS_KM).alias("distance_km"))


def nearest_free_station(spark: SparkSession, root: str) -> DataFrame:
    """For every station without a free plug the nearest one that has one."""
    ensure_checkpoint_dir(spark)
    return nearest_free(read_table(spark, root, "station"), read_table(spark, root, "plug"), REPORT_AS_OF)


def merged_register(station: DataFrame, legacy: DataFrame, places: DataFrame, radius: float = SAME_SITE) -> DataFrame:
    """One register of the stations of both feeds, with up-to-date places.

    A legacy station within ``radius`` degrees of a stored one is the same site
    and gives no row of its own; the stored one is then of source 'both'.
    """
    def positions(df: DataFrame, sid: str) -> DataFrame:
        known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        return (df.groupBy(F.col(sid).cast("string").alias("station_id"))
                .agg(F.min(F.when(known, F.struct("latitude", "longitude"))).alias("p"))
                .select("station_id", "p.latitude", "p.longitude"))

    stored, old = positions(station, "sid"), positions(legacy, "id")
    sides = {"key": ["station_id"], "target_lat": "latitude", "target_lon": "longitude"}
    both = with_any_within(stored, old, radius, **sides).withColumn("source", F.lit("both"))
    known = with_any_within(old, stored, radius, **sides)
    rows = (stored.join(both, "station_id", "left").withColumn("source", F.coalesce("source", F.lit("current")))
            .unionByName(old.join(known, "station_id", "left_anti").withColumn("source", F.lit("legacy"))).checkpoint())
    return attach_places(rows, places).select("station_id", "source", "latitude", "longitude", "city", "state", "country")


def merge_station_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Stations of the current and the deprecated feed, each site listed once."""
    ensure_checkpoint_dir(spark)
    return merged_register(*(read_table(spark, root, t) for t in ("station", "legacy_pages", "places")))


def charging_stops(station: DataFrame, places: DataFrame, start: tuple[float, float] = TRIP_START,
                   range_km: float = CAR_RANGE_KM) -> DataFrame:
    """Each German place with the fewest charging stops on the way there from
    ``start`` (latitude, longitude); NULL if no number of stops is enough.

    The trip grows by one leg at a time: stations and places within range of the
    stations reached last are reached next.  A point is settled when first reached,
    so each leg looks only at what is left, and there are as many legs as the
    longest trip has.
    """
    spark = station.sparkSession
    ensure_checkpoint_dir(spark)
    targets = german_places(places).select("place_id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    sites = stored_station_points(station).select(F.lit(None).cast("long").alias("place_id"), "latitude", "longitude").distinct()
    left = targets.unionByName(sites).checkpoint()
    last = spark.createDataFrame([start], "latitude DOUBLE, longitude DOUBLE")
    reached: list[DataFrame] = []
    while not last.isEmpty():
        found = with_any_on_sphere(left, last, range_km / EARTH_RADIUS_KM, key=left.columns).checkpoint()
        reached.append(found.where(F.col("place_id").isNotNull()).select("place_id", F.lit(len(reached)).cast("long").alias("stops")))
        last = found.where(F.col("place_id").isNull()).select("latitude", "longitude")
        left = left.join(found.withColumnsRenamed({c: f"_{c}" for c in left.columns}),
                         F.col("place_id").eqNullSafe(F.col("_place_id")) & (F.col("latitude") == F.col("_latitude"))
                         & (F.col("longitude") == F.col("_longitude")), "left_anti").checkpoint()
    stops = reached[0]
    for leg in reached[1:]:
        stops = stops.unionByName(leg)
    return german_places(places).select("place_id", "name").join(stops, "place_id", "left")


def fewest_charging_stops(spark: SparkSession, root: str) -> DataFrame:
    """How many charging stops an electric car needs from Berlin to every German place."""
    return charging_stops(read_table(spark, root, "station"), read_table(spark, root, "places"))


# ---------------------------------------------------------------- the same results in plain SQL (brute force)

_STORED_AND_PLACES = """
WITH stored AS (
  SELECT sid, latitude, longitude FROM (
    SELECT sid, latitude, longitude, row_number() OVER (PARTITION BY sid ORDER BY latitude, longitude) AS r
    FROM station) x WHERE r = 1),
de AS (SELECT * FROM places WHERE cc = 'DE'),
pairs AS (
  SELECT de.place_id, de.name, de.admin1, s.sid,
         (de.lat - s.latitude) * (de.lat - s.latitude) + (de.lon - s.longitude) * (de.lon - s.longitude) AS d2
  FROM de CROSS JOIN stored s)
"""

NEAREST_STATION_SQL = _STORED_AND_PLACES + """
SELECT place_id, sid, sqrt(d2) AS distance FROM (
  SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY d2, sid) AS r FROM pairs) x WHERE r = 1
"""

STATIONS_WITHIN_RADIUS_SQL = _STORED_AND_PLACES + """
SELECT de.place_id, de.name,
       CAST((SELECT count(*) FROM pairs p WHERE p.place_id = de.place_id AND sqrt(p.d2) <= 0.1) AS BIGINT) AS stations
FROM de
"""

COVERAGE_GAPS_SQL = _STORED_AND_PLACES + """
SELECT de.place_id, de.name, de.admin1,
       (SELECT sqrt(min(d2)) FROM pairs p WHERE p.place_id = de.place_id) AS nearest_distance
FROM de
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.place_id = de.place_id AND sqrt(p.d2) <= 0.2)
"""

STATION_DENSITY_SQL = """
SELECT 0.25 * floor(latitude / 0.25) AS cell_lat, 0.25 * floor(longitude / 0.25) AS cell_lon,
       CAST(count(DISTINCT sid) AS BIGINT) AS stations, CAST(count(*) AS BIGINT) AS rows
FROM station GROUP BY ALL
"""

NEAREST_FREE_SQL = """
WITH stored AS (
  SELECT sid, latitude, longitude FROM (
    SELECT sid, latitude, longitude, row_number() OVER (PARTITION BY sid ORDER BY latitude, longitude) AS r
    FROM station) x WHERE r = 1),
last AS (
  SELECT station_id AS sid, plug_status FROM (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY ts DESC, station_id DESC, plug_status DESC NULLS LAST) AS r
    FROM plug WHERE CAST(timezone('UTC', ts) AS DATE) = DATE '2024-02-14') y WHERE r = 1),
state AS (
  SELECT stored.*, free FROM stored JOIN (
    SELECT sid, bool_or(coalesce(plug_status = 'AVAILABLE', false)) AS free FROM last GROUP BY sid) f USING (sid)),
pairs AS (
  SELECT b.sid, f.sid AS free_sid,
         2 * 6371 * asin(sqrt(pow(sin(radians(b.latitude - f.latitude) / 2), 2)
           + cos(radians(b.latitude)) * cos(radians(f.latitude)) * pow(sin(radians(b.longitude - f.longitude) / 2), 2))) AS km
  FROM (SELECT * FROM state WHERE NOT free) b LEFT JOIN (SELECT * FROM state WHERE free) f ON true)
SELECT sid, free_sid, km AS distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY sid ORDER BY round(km, 9), free_sid) AS r FROM pairs) z WHERE r = 1
"""

MERGED_REGISTER_SQL = """
WITH stored AS (
  SELECT sid AS station_id, min((latitude, longitude)) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS p
  FROM station GROUP BY sid),
old AS (
  SELECT CAST(id AS VARCHAR) AS station_id,
         min((latitude, longitude)) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS p
  FROM legacy_pages GROUP BY id),
matched AS (
  SELECT s.station_id AS sid, o.station_id AS old_id FROM stored s JOIN old o
    ON sqrt((s.p[1] - o.p[1]) * (s.p[1] - o.p[1]) + (s.p[2] - o.p[2]) * (s.p[2] - o.p[2])) <= 0.005),
r AS (
  SELECT station_id, CASE WHEN station_id IN (SELECT sid FROM matched) THEN 'both' ELSE 'current' END AS source, p FROM stored
  UNION ALL SELECT station_id, 'legacy', p FROM old WHERE station_id NOT IN (SELECT old_id FROM matched))
SELECT station_id, source, latitude, longitude, city, state, country FROM (
  SELECT station_id, source, p[1] AS latitude, p[2] AS longitude,
         CASE WHEN p IS NOT NULL THEN name END AS city, CASE WHEN p IS NOT NULL THEN admin1 END AS state,
         CASE WHEN p IS NOT NULL THEN cc END AS country,
         row_number() OVER (PARTITION BY source, station_id ORDER BY
           (p[1] - lat) * (p[1] - lat) + (p[2] - lon) * (p[2] - lon), place_id) AS r
  FROM r CROSS JOIN places) x WHERE r = 1
"""

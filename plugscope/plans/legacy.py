"""The deprecated station feed: load, normalise and compare with the current feed.

Legacy stations are one per id, from the earliest (fetched_at, page, row
order) landing.  The feed has no country filter: foreign stations are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope import schemas
from plugscope.functions.arrays import size_or_zero
from plugscope.functions.text import speed_kw, upper_trimmed
from plugscope.operators.geocode import attach_places
from plugscope.operators.nearest import within_radius
from plugscope.plans.spatial import stored_station_points
from plugscope.session import ensure_checkpoint_dir, new_work_dir
from plugscope.sources import tables
from plugscope.sources.legacy_pages import (OCCURRENCE_ORDER, first_occurrences, latest_occurrences,
                                            missing_pages, read_legacy_pages)
from plugscope.sources.tables import read_table

MATCH_RADIUS = 0.005  # degrees


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_legacy_pages(spark, tables.table_path(root, "legacy_pages"))


def legacy_stations(chosen: DataFrame, places: DataFrame) -> DataFrame:
    """Legacy station rows: id, nearest place (NULL without coordinates), utilization."""
    placed = attach_places(chosen, places)
    return placed.select(F.col("id").alias("sid"), F.col("country").alias("country_code"),
                         "city", "state", "utilization")


def legacy_connectors(chosen: DataFrame) -> DataFrame:
    """One row per distinct connector id, from its first listing among the
    chosen occurrences (occurrence order, then list position)."""
    listed = chosen.select("id", *OCCURRENCE_ORDER, F.posexplode("connectors").alias("pos", "c"))
    rows = listed.select(F.col("c.id").alias("cid"), F.col("c.speed").alias("speed"),
                         F.col("c.powerType").alias("power_type"), F.col("id").alias("station_id"),
                         *OCCURRENCE_ORDER, "pos")
    return tables.first_per_key(rows, ["cid"], [F.col(c) for c in [*OCCURRENCE_ORDER, "pos"]]).select(
        *schemas.CONNECTOR_COLUMNS)


def ingest_legacy(spark: SparkSession, pages: DataFrame, places: DataFrame, warehouse: str) -> DataFrame:
    """Loads legacy pages into ``legacy_station`` and ``connector`` in ``warehouse``.

    Only ids not stored yet are appended, so re-running adds no rows.
    """
    ensure_checkpoint_dir(spark)
    wh = warehouse.rstrip("/")
    chosen = first_occurrences(pages).checkpoint(eager=True)
    stations = legacy_stations(chosen, places)
    connectors = legacy_connectors(chosen)
    for name, df, key in (("legacy_station", stations, "sid"), ("connector", connectors, "cid")):
        if tables.warehouse_has(spark, wh, name):
            df = tables.not_stored(df, tables.read_warehouse_table(spark, wh, name), [key])
        tables.save_rows(df, name, wh)
    return stations


def ingest_legacy_feed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Loads landed legacy pages into legacy_station and connector tables and
    returns the legacy_station rows."""
    pages = _pages(spark, root)
    places = read_table(spark, root, "places")
    return ingest_legacy(spark, pages, places, warehouse or new_work_dir(spark, "legacy-load"))


def missing_legacy_pages(spark: SparkSession, root: str) -> DataFrame:
    """Legacy feed pages that never landed."""
    return missing_pages(_pages(spark, root))


def legacy_latest_stations(spark: SparkSession, root: str) -> DataFrame:
    """Latest landing of each legacy station, with its connector count and landings."""
    latest = latest_occurrences(_pages(spark, root))
    return latest.select("id", "utilization", "latitude", "longitude",
                         size_or_zero("connectors").alias("connector_count"), "fetched_at",
                         "occurrences")


def legacy_speed_kw(spark: SparkSession, root: str) -> DataFrame:
    """Legacy connectors with speed text parsed to kW and power type upper-cased."""
    conns = legacy_connectors(first_occurrences(_pages(spark, root)))
    return conns.select("cid", "station_id", "speed", speed_kw("speed").alias("speed_kw"),
                        upper_trimmed("power_type").alias("power_type"))


def legacy_connector_mix(spark: SparkSession, root: str) -> DataFrame:
    """Legacy connectors counted by normalised power type and speed in kW."""
    return (legacy_speed_kw(spark, root).groupBy("power_type", "speed_kw")
            .agg(F.count(F.lit(1)).alias("connectors"), F.count_distinct("station_id").alias("stations")))


def legacy_utilization_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Mean legacy utilization per geocoded country and city."""
    chosen = first_occurrences(_pages(spark, root))
    st = legacy_stations(chosen, read_table(spark, root, "places"))
    return (st.groupBy(F.col("country_code").alias("country"), "city")
            .agg(F.count(F.lit(1)).alias("stations"), F.avg("utilization").alias("avg_utilization")))


def legacy_vs_current_match(spark: SparkSession, root: str, radius: float = MATCH_RADIUS) -> DataFrame:
    """Each legacy station matched to the nearest stored station within ``radius``."""
    chosen = first_occurrences(_pages(spark, root)).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    stored = stored_station_points(read_table(spark, root, "station"))
    pairs = within_radius(chosen.select(F.col("id").alias("legacy_id"), "latitude", "longitude"),
                          stored, radius, key=["legacy_id"], target_lat="latitude",
                          target_lon="longitude", carry=["sid"])
    best = pairs.groupBy("legacy_id").agg(F.min(F.struct("distance", "sid")).alias("b"))
    return best.select("legacy_id", "b.sid", "b.distance")


# ---------------------------------------------------------------- the same results in plain SQL (brute force)

_LEGACY_CHOSEN = """
WITH numbered AS (SELECT *, row_number() OVER () AS landing_row FROM legacy_pages),
chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, page, landing_row) AS r
                 FROM numbered) x WHERE r = 1)
"""

_LEGACY_PLACED = _LEGACY_CHOSEN + """,
placed AS (
  SELECT c.id, c.utilization, n.cc, n.name, n.admin1 FROM chosen c LEFT JOIN (
    SELECT * FROM (
      SELECT c2.id, pl.cc, pl.name, pl.admin1,
             row_number() OVER (PARTITION BY c2.id ORDER BY
               (c2.latitude - pl.lat) * (c2.latitude - pl.lat) + (c2.longitude - pl.lon) * (c2.longitude - pl.lon),
               pl.place_id) AS r
      FROM chosen c2 CROSS JOIN places pl
      WHERE c2.latitude IS NOT NULL AND c2.longitude IS NOT NULL) y WHERE r = 1) n ON c.id = n.id)
"""

LEGACY_STATIONS_SQL = _LEGACY_PLACED + """
SELECT id AS sid, cc AS country_code, name AS city, admin1 AS state, utilization FROM placed
"""

LEGACY_UTILIZATION_PER_CITY_SQL = _LEGACY_PLACED + """
SELECT cc AS country, name AS city, CAST(count(*) AS BIGINT) AS stations, avg(utilization) AS avg_utilization
FROM placed GROUP BY ALL
"""

MISSING_LEGACY_PAGES_SQL = """
WITH n AS (SELECT max(x_total_count) AS n FROM legacy_pages)
SELECT page FROM (SELECT CAST(unnest(range(1, CAST(ceil(n / 100) AS BIGINT) + 1)) AS BIGINT) AS page
                  FROM n WHERE n > 0) e
WHERE page NOT IN (SELECT page FROM legacy_pages)
"""

LEGACY_LATEST_SQL = """
WITH numbered AS (SELECT *, row_number() OVER () AS landing_row FROM legacy_pages)
SELECT id, utilization, latitude, longitude, CAST(coalesce(len(connectors), 0) AS BIGINT) AS connector_count,
       fetched_at, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page DESC, landing_row DESC) AS r,
         CAST(count(*) OVER (PARTITION BY id) AS BIGINT) AS occurrences
  FROM numbered) x WHERE r = 1
"""

_LEGACY_CONNECTORS = _LEGACY_CHOSEN + """,
listed AS (
  SELECT id AS station_id, fetched_at, page, landing_row, unnest(connectors) AS c,
         unnest(range(len(connectors))) AS pos FROM chosen),
conn AS (
  SELECT * FROM (SELECT c.id AS cid, station_id, c.speed AS speed, c.powerType AS power_type,
                        row_number() OVER (PARTITION BY c.id ORDER BY fetched_at, page, landing_row, pos) AS r
                 FROM listed) x WHERE r = 1),
norm AS (
  SELECT cid, station_id, speed,
         CASE WHEN regexp_matches(speed, '^\\s*([0-9]+(\\.[0-9]+)?|\\.[0-9]+)\\s*[kK][wW]\\s*$')
              THEN CAST(regexp_extract(speed, '^\\s*([0-9]+(\\.[0-9]+)?|\\.[0-9]+)\\s*[kK][wW]\\s*$', 1) AS DOUBLE)
         END AS speed_kw,
         upper(regexp_replace(power_type, '^\\s+|\\s+$', '', 'g')) AS power_type
  FROM conn)
"""

LEGACY_SPEED_KW_SQL = _LEGACY_CONNECTORS + """
SELECT cid, station_id, speed, speed_kw, power_type FROM norm
"""

LEGACY_CONNECTOR_MIX_SQL = _LEGACY_CONNECTORS + """
SELECT power_type, speed_kw, CAST(count(*) AS BIGINT) AS connectors,
       CAST(count(DISTINCT station_id) AS BIGINT) AS stations
FROM norm GROUP BY ALL
"""

LEGACY_MATCH_SQL = _LEGACY_CHOSEN + """,
stored AS (
  SELECT sid, latitude, longitude FROM (
    SELECT sid, latitude, longitude, row_number() OVER (PARTITION BY sid ORDER BY latitude, longitude) AS r
    FROM station) x WHERE r = 1),
pairs AS (
  SELECT c.id AS legacy_id, s.sid,
         sqrt((c.latitude - s.latitude) * (c.latitude - s.latitude)
              + (c.longitude - s.longitude) * (c.longitude - s.longitude)) AS distance
  FROM chosen c CROSS JOIN stored s WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL)
SELECT legacy_id, sid, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY legacy_id ORDER BY distance, sid) AS r FROM pairs
  WHERE distance <= 0.005) x WHERE r = 1
"""

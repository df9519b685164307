"""Loading landed zone pages: station snapshots, new stations and plug history.

Every job here starts from the same steps:

1. per (sweep_ts, page) keep the earliest-fetched landing with data
   (error bodies count as missing pages);
2. take each zone's point (``coordinates`` is ``[longitude, latitude]``),
   keep points inside the feed's bounding box;
3. geocode the distinct points to their nearest gazetteer place and keep
   zones placed in Germany;
4. flatten zones into station occurrences and services into plug rows, with
   the sweep time as reading time.

``ingest_zones`` runs the whole load into a warehouse folder: it appends new
stations once (the first occurrence wins, stored rows are never changed),
and rewrites the sweeps' partitions of ``station_history`` and ``plug``
(partitioned by reading date and sweep), so replaying a sweep adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope.functions.calendar import in_utc_days, utc_date
from plugscope.functions.geometry import GERMANY
from plugscope.operators.flatten import (placed_zones, service_rows, station_occurrences,
                                         station_rows)
from plugscope.session import ensure_checkpoint_dir, new_work_dir
from plugscope.sources import tables
from plugscope.sources.tables import first_per_key, insert_new, read_table
from plugscope import schemas
from plugscope.sources.zone_pages import landing_index, read_zone_pages, resume_from, usable_landings

STATION_ORDER = ["ts", "page", "zone_pos", "station_pos"]
# Day of the current-station snapshot report.
CURRENT_AS_OF = dt.date(2024, 2, 17)


def load_sources(spark: SparkSession, root: str,
                 fields: str = schemas.ZONE_LOAD_FIELDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Landed pages (only the given zone fields), the gazetteer and the landing index."""
    path = tables.table_path(root, "zone_pages")
    return (read_zone_pages(spark, path, zone_fields=fields, errors=False),
            read_table(spark, root, "places"), landing_index(spark, path))


def station_snapshots(pages: DataFrame, places: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """One geocoded row per station occurrence (the station history), with
    ``ts`` = sweep time and the occurrence order (page, zone_pos, station_pos)."""
    return station_rows(station_occurrences(placed_zones(usable_landings(pages, index), places)))


def plug_readings(pages: DataFrame, places: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """One plug-history row per service occurrence under a kept zone."""
    return service_rows(station_occurrences(placed_zones(usable_landings(pages, index), places)))


def per_sweep_snapshots(snapshots: DataFrame) -> DataFrame:
    """One occurrence per (sid, sweep): lowest page, then zone and station position."""
    return first_per_key(snapshots, ["sid", "ts"],
                         [F.col("page"), F.col("zone_pos"), F.col("station_pos")])


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per sid its latest occurrence: latest sweep, then lowest page, zone, station position."""
    return first_per_key(snapshots, ["sid"],
                         [-F.unix_micros("ts"), F.col("page"), F.col("zone_pos"), F.col("station_pos")])


def new_stations(snapshots: DataFrame, station: DataFrame | None) -> DataFrame:
    """Station rows to add: ids not stored yet, from their first occurrence."""
    first = insert_new(snapshots.select(*STATION_ORDER, "sid", "country", "city", "state",
                                        "latitude", "longitude", "status"),
                       ["sid"], [F.col(c) for c in STATION_ORDER], station)
    return first.select(*schemas.STATION_COLUMNS)


def ingest_zones(spark: SparkSession, pages: DataFrame, places: DataFrame, warehouse: str,
                 stored_station: DataFrame | None = None,
                 index: DataFrame | None = None, country: str | None = "DE",
                 bounds=GERMANY) -> dict[str, DataFrame]:
    """Loads pages into ``warehouse``: station (new ids only), station_history and plug.

    Zones inside ``bounds`` whose nearest place lies in ``country`` are kept
    (``country=None`` keeps every country).  The new stations come from the
    history just written, so pages are decoded once for stations and once for
    plugs.  Returns the three tables as they are stored now.  Also records ``missing_pages`` (error bodies and absent pages) of the loaded
    sweeps; ``index`` is the landing index used to choose page landings.
    """
    from plugscope.plans.pages import missing_zone_pages_of

    ensure_checkpoint_dir(spark)
    wh = warehouse.rstrip("/")
    zones = placed_zones(usable_landings(pages, index), places, bounds, country).select(
        "sweep_ts", "page", "zone_pos", "latitude", "longitude", "city", "state", "country",
        F.col("zone.stations").alias("stations"))
    occ = (zones.select("sweep_ts", "page", "zone_pos", "latitude", "longitude", "city", "state",
                        "country", F.posexplode("stations").alias("station_pos", "station"))
           .withColumn("sid", F.col("station.id")).withColumn("status", F.col("station.status")))
    history = station_rows(occ)
    plugs = service_rows(occ)

    sweep_key = F.unix_seconds("ts")
    tables.write_partitions(history.withColumn("dt", utc_date("ts")).withColumn("sweep", sweep_key),
                            f"{wh}/station_history", ["dt", "sweep"])
    stored = stored_station
    if tables.warehouse_has(spark, wh, "station"):
        known = tables.read_warehouse_table(spark, wh, "station")
        stored = known if stored is None else stored.select("sid").unionByName(known.select("sid"))
    sweeps = (index if index is not None else pages).select(F.unix_seconds("sweep_ts").alias("sweep")).distinct()
    loaded = tables.read_warehouse_table(spark, wh, "station_history").join(sweeps, "sweep", "left_semi")
    tables.save_rows(new_stations(loaded, stored), "station", wh)
    tables.write_partitions(plugs.withColumn("dt", utc_date("ts")).withColumn("sweep", sweep_key),
                            f"{wh}/plug", ["dt", "sweep"])
    missing = missing_zone_pages_of(index if index is not None else pages)
    _replace_missing(spark, missing, index if index is not None else pages, f"{wh}/missing_pages")
    return {
        "station": tables.read_warehouse_table(spark, wh, "station"),
        "station_history": tables.read_warehouse_table(spark, wh, "station_history"),
        "plug": tables.read_warehouse_table(spark, wh, "plug"),
    }


def _replace_missing(spark: SparkSession, missing: DataFrame, loaded: DataFrame, path: str) -> None:
    """Stores the missing pages of the loaded sweeps, of which there may be none
    left, beside those of other sweeps."""
    sweep = F.unix_seconds("sweep_ts").alias("sweep")
    rows = missing.select("*", sweep)
    stored = tables.read_written(spark, path, ", ".join(f"`{n}` {t}" for n, t in rows.dtypes))
    others = stored.join(loaded.select(sweep).distinct(), "sweep", "left_anti").select(*rows.columns)
    tables.replace_table(others.unionByName(rows).checkpoint(), path, ["sweep"])


# ---------------------------------------------------------------- jobs of (spark, root)

def ingest_zone_sweeps(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Loads all landed zone pages into station, station_history and plug
    tables in ``warehouse`` (a new folder below the shared folder by default)
    and returns the plug rows of the loaded sweeps."""
    pages, places, index = load_sources(spark, root)
    warehouse = warehouse or new_work_dir(spark, "zone-load")
    loaded = ingest_zones(spark, pages, places, warehouse, read_table(spark, root, "station"), index)
    sweeps = index.select(F.unix_seconds("sweep_ts").alias("sweep")).distinct()
    return (loaded["plug"].join(sweeps, on="sweep", how="left_semi")
            .select(*schemas.PLUG_COLUMNS))


def zone_station_snapshots(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Flattens landed zone pages into one geocoded station row per station
    occurrence (the station history), written partitioned by sweep date."""
    pages, places, index = load_sources(spark, root, schemas.ZONE_STATION_FIELDS)
    snaps = station_snapshots(pages, places, index)
    out = new_work_dir(spark, "station-history") if warehouse is None else f"{warehouse}/station_history"
    tables.write_partitions(snaps.withColumn("dt", utc_date("ts")), out, ["dt"])
    return tables.read_written(spark, out, f"{schemas.STATION_TABLE_DDL}, ts TIMESTAMP")


def current_station_status(spark: SparkSession, root: str,
                           as_of: dt.date | str = CURRENT_AS_OF) -> DataFrame:
    """Current stations: the latest geocoded snapshot of each station seen on ``as_of``."""
    pages, places, index = load_sources(spark, root, schemas.ZONE_STATION_FIELDS)
    day = in_utc_days("sweep_ts", as_of, as_of)
    snaps = station_snapshots(pages.where(day), places, index.where(day))
    return latest_snapshots(snaps).select(*schemas.STATION_COLUMNS, "ts")


def insert_new_stations(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Station rows a zone load must add (ids the station table lacks), from
    their first occurrence; they are appended to the warehouse's station
    table, and a second run adds nothing."""
    pages, places, index = load_sources(spark, root, schemas.ZONE_STATION_FIELDS)
    stored = read_table(spark, root, "station")
    ensure_checkpoint_dir(spark)
    added = new_stations(station_snapshots(pages, places, index), stored).checkpoint(eager=True)
    wh = warehouse or new_work_dir(spark, "station-insert")
    known = stored
    if tables.warehouse_has(spark, wh, "station"):
        known = stored.select("sid").unionByName(tables.read_warehouse_table(spark, wh, "station").select("sid"))
    tables.save_rows(tables.not_stored(added, known, ["sid"]), "station", wh)
    return added


def resume_zone_ingest(spark: SparkSession, root: str, resume: int = 2) -> DataFrame:
    """Plug rows of a load that starts at page ``resume`` in every sweep."""
    pages, places, index = load_sources(spark, root)
    return plug_readings(resume_from(pages, resume), places, resume_from(index, resume))


def station_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """When each landed station was first and last seen, in how many sweeps,
    and whether the station table already holds it."""
    pages, places, index = load_sources(spark, root, schemas.ZONE_STATION_FIELDS)
    snaps = per_sweep_snapshots(station_snapshots(pages, places, index))
    seen = snaps.groupBy("sid").agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                                    F.count(F.lit(1)).alias("sweeps_seen"))
    stored = read_table(spark, root, "station").select("sid").distinct().withColumn("stored", F.lit(True))
    return (seen.join(stored, "sid", "left")
            .select("sid", "first_seen", "last_seen", "sweeps_seen",
                    F.coalesce("stored", F.lit(False)).alias("stored")))


def station_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per station: landed sweeps, status changes between consecutive sweeps
    (NULL equals NULL) and the latest status."""
    from pyspark.sql import Window
    pages, places, index = load_sources(spark, root, schemas.ZONE_STATION_FIELDS)
    snaps = per_sweep_snapshots(station_snapshots(pages, places, index)).select("sid", "ts", "status")
    w = Window.partitionBy("sid").orderBy("ts")
    prev = F.lag("status").over(w)
    first = F.row_number().over(w) == 1
    marked = snaps.withColumn("changed", (~first & ~prev.eqNullSafe(F.col("status"))).cast("long"))
    return marked.groupBy("sid").agg(
        F.count(F.lit(1)).alias("sweeps"),
        F.sum("changed").cast("long").alias("changes"),
        F.max(F.struct("ts", "status")).getField("status").alias("last_status"))


def station_table_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored stations against their latest landed snapshot: status, position
    and geocoded city changes."""
    pages, places, index = load_sources(spark, root, schemas.ZONE_STATION_FIELDS)
    latest = latest_snapshots(station_snapshots(pages, places, index)).select(
        "sid", F.col("status").alias("current_status"), F.col("latitude").alias("cur_lat"),
        F.col("longitude").alias("cur_lon"), F.col("city").alias("cur_city"))
    stored = read_table(spark, root, "station")
    j = stored.join(latest, "sid", "inner")
    return j.select(
        "sid", F.col("status").alias("stored_status"), "current_status",
        (~F.col("status").eqNullSafe(F.col("current_status"))).alias("status_changed"),
        (~F.col("latitude").eqNullSafe(F.col("cur_lat")) | ~F.col("longitude").eqNullSafe(F.col("cur_lon"))).alias("moved"),
        (~F.col("city").eqNullSafe(F.col("cur_city"))).alias("city_changed"))


def current_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Station status summary on fresh data: each landed station counted once
    with the status of its latest snapshot (latest sweep, then lowest page,
    zone and station position), plus a 'total' row.  The stored station table
    keeps the status of a station's first load; this report does not."""
    from plugscope.plans.reports import status_summary
    pages, places, index = load_sources(spark, root, schemas.ZONE_STATION_FIELDS)
    latest = latest_snapshots(station_snapshots(pages, places, index))
    return status_summary(latest)


def _current_per_region(spark: SparkSession, root: str, region: str) -> DataFrame:
    from plugscope.plans.reports import stations_per_region
    pages, places, index = load_sources(spark, root, schemas.ZONE_STATION_FIELDS)
    return stations_per_region(latest_snapshots(station_snapshots(pages, places, index)), region)


def current_stations_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Stations per city over each landed station's latest snapshot: centroid,
    available, charging and total stations and current utilization."""
    return _current_per_region(spark, root, "city")


def current_stations_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Stations per state over each landed station's latest snapshot."""
    return _current_per_region(spark, root, "state")


def geocode_zone_points(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct zone point of every landing with its nearest place
    (no bounds or country filter)."""
    from plugscope.functions.geometry import zone_point
    from plugscope.operators.geocode import geocode_points
    from plugscope.sources.zone_pages import ZONES
    pages = read_zone_pages(spark, tables.table_path(root, "zone_pages"),
                            zone_fields=schemas.ZONE_POINT_FIELDS, errors=False)
    places = read_table(spark, root, "places")
    zones = pages.where(F.col("data").isNotNull()).select(F.explode(ZONES).alias("zone"))
    lat, lon = zone_point(F.col("zone.coordinates"))
    return geocode_points(zones.select(lat.alias("latitude"), lon.alias("longitude")), places)


def utilization_per_city_current(spark: SparkSession, root: str,
                                 as_of: dt.date | str = CURRENT_AS_OF) -> DataFrame:
    """Trailing-day plug usage per city from fresh data: stored and landed
    readings, joined to each landed station's latest snapshot."""
    from plugscope.plans.reports import average_utilization

    pages, places, index = load_sources(spark, root)
    stations = latest_snapshots(station_snapshots(pages, places, index)).select(*schemas.STATION_COLUMNS)
    landed = plug_readings(pages, places, index).select(*schemas.PLUG_COLUMNS)
    readings = read_table(spark, root, "plug").select(*schemas.PLUG_COLUMNS).unionByName(landed)
    return average_utilization(stations, readings, "city", 1, as_of)


# ---------------------------------------------------------------- the same results in plain SQL (brute force)
# The SQL below states the same results without the grid join: every point is
# compared with every place.  Tests run it on DuckDB over the same tables.

ZONE_LANDINGS_SQL = """
landing AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sweep_ts, page ORDER BY fetched_at) AS landing_rank
    FROM zone_pages WHERE data IS NOT NULL {page_filter}) l
  WHERE landing_rank = 1
),
zones AS (
  SELECT sweep_ts, page, unnest(data.findChargingZones.chargingZones) AS zone,
         unnest(range(len(data.findChargingZones.chargingZones))) AS zone_pos
  FROM landing
),
pts AS (
  SELECT *, zone.coordinates[2] AS latitude, zone.coordinates[1] AS longitude FROM zones
  WHERE len(zone.coordinates) = 2 AND zone.coordinates[1] IS NOT NULL AND zone.coordinates[2] IS NOT NULL
    AND zone.coordinates[2] BETWEEN 47 AND 55 AND zone.coordinates[1] BETWEEN 6 AND 15
),
nearest AS (
  SELECT latitude, longitude, name AS city, admin1 AS state, cc AS country FROM (
    SELECT p.latitude, p.longitude, pl.name, pl.admin1, pl.cc,
           row_number() OVER (PARTITION BY p.latitude, p.longitude ORDER BY
             (p.latitude - pl.lat) * (p.latitude - pl.lat) + (p.longitude - pl.lon) * (p.longitude - pl.lon),
             pl.place_id) AS place_rank
    FROM (SELECT DISTINCT latitude, longitude FROM pts) p CROSS JOIN places pl) r
  WHERE place_rank = 1
),
kept AS (
  SELECT pts.*, n.city, n.state, n.country FROM pts JOIN nearest n USING (latitude, longitude)
  WHERE n.country = 'DE'
),
occ AS (
  SELECT sweep_ts, page, zone_pos, latitude, longitude, city, state, country,
         unnest(zone.stations) AS st, unnest(range(len(zone.stations))) AS station_pos
  FROM kept
)
"""

_SNAPSHOTS = "WITH " + ZONE_LANDINGS_SQL.format(page_filter="")
_SERVICES = """
SELECT s.id AS pid, s.status AS plug_status, s.plugs[1].current AS current,
       s.plugs[1].power AS power, s.plugs[1].plugFormat AS format, station_id, ts
FROM (SELECT st.id AS station_id, sweep_ts AS ts, unnest(st.services) AS s FROM occ) x
"""

ZONE_PLUG_ROWS_SQL = _SNAPSHOTS + _SERVICES
RESUMED_PLUG_ROWS_SQL = "WITH " + ZONE_LANDINGS_SQL.format(page_filter="AND page >= 2") + _SERVICES

STATION_SNAPSHOTS_SQL = _SNAPSHOTS + """
SELECT st.id AS sid, country, city, state, latitude, longitude, st.status AS status, sweep_ts AS ts FROM occ
"""

NEW_STATIONS_SQL = _SNAPSHOTS + """
SELECT sid, country, city, state, latitude, longitude, status FROM (
  SELECT st.id AS sid, country, city, state, latitude, longitude, st.status AS status,
         row_number() OVER (PARTITION BY st.id ORDER BY sweep_ts, page, zone_pos, station_pos) AS r
  FROM occ WHERE st.id NOT IN (SELECT sid FROM station)) x
WHERE r = 1
"""

CURRENT_STATIONS_SQL = _SNAPSHOTS + """
SELECT sid, country, city, state, latitude, longitude, status, ts FROM (
  SELECT st.id AS sid, country, city, state, latitude, longitude, st.status AS status, sweep_ts AS ts,
         row_number() OVER (PARTITION BY st.id ORDER BY sweep_ts DESC, page, zone_pos, station_pos) AS r
  FROM occ WHERE CAST(timezone('UTC', sweep_ts) AS DATE) = DATE '2024-02-17') x
WHERE r = 1
"""

_PER_SWEEP = _SNAPSHOTS + """,
per_sweep AS (
  SELECT * FROM (
    SELECT st.id AS sid, sweep_ts, st.status AS status, latitude, longitude, city,
           row_number() OVER (PARTITION BY st.id, sweep_ts ORDER BY page, zone_pos, station_pos) AS r
    FROM occ) x WHERE r = 1
)
"""

STATION_VERSIONS_SQL = _SNAPSHOTS + """,
per_sweep AS (
  SELECT * FROM (
    SELECT st.id AS sid, sweep_ts, city, state, latitude, longitude, st.status AS status,
           row_number() OVER (PARTITION BY st.id, sweep_ts ORDER BY page, zone_pos, station_pos) AS r
    FROM occ WHERE st.id IS NOT NULL) x WHERE r = 1),
marked AS (
  SELECT *, lag((city, state, latitude, longitude, status)) OVER w IS DISTINCT FROM (city, state, latitude, longitude, status)
            OR row_number() OVER w = 1 AS starts
  FROM per_sweep WINDOW w AS (PARTITION BY sid ORDER BY sweep_ts))
SELECT sid, city, state, latitude, longitude, status, sweep_ts AS valid_from,
       lead(sweep_ts) OVER (PARTITION BY sid ORDER BY sweep_ts) AS valid_to
FROM marked WHERE starts
"""

STATION_FIRST_SEEN_SQL = _PER_SWEEP + """
SELECT s.sid, min(sweep_ts) AS first_seen, max(sweep_ts) AS last_seen,
       CAST(count(*) AS BIGINT) AS sweeps_seen,
       bool_or(s.sid IN (SELECT sid FROM station)) AS stored
FROM per_sweep s GROUP BY s.sid
"""

STATION_STATUS_CHANGES_SQL = _PER_SWEEP + """
SELECT sid, CAST(count(*) AS BIGINT) AS sweeps,
       CAST(count(*) FILTER (WHERE prev_rank IS NOT NULL AND prev_status IS DISTINCT FROM status) AS BIGINT) AS changes,
       arg_max(status, sweep_ts) AS last_status
FROM (SELECT *, lag(status) OVER (PARTITION BY sid ORDER BY sweep_ts) AS prev_status,
             lag(1) OVER (PARTITION BY sid ORDER BY sweep_ts) AS prev_rank FROM per_sweep) x
GROUP BY sid
"""

STATUS_CHANGE_EVENTS_SQL = _PER_SWEEP + """
SELECT sid, sweep_ts, prev_status AS old_status, status AS new_status
FROM (SELECT *, lag(status) OVER (PARTITION BY sid ORDER BY sweep_ts) AS prev_status,
             lag(1) OVER (PARTITION BY sid ORDER BY sweep_ts) AS prev_rank FROM per_sweep) x
WHERE prev_rank IS NOT NULL AND prev_status IS DISTINCT FROM status
"""

STATION_TABLE_DRIFT_SQL = _SNAPSHOTS + """,
latest AS (
  SELECT * FROM (
    SELECT st.id AS sid, st.status AS status, latitude, longitude, city,
           row_number() OVER (PARTITION BY st.id ORDER BY sweep_ts DESC, page, zone_pos, station_pos) AS r
    FROM occ) x WHERE r = 1
)
SELECT s.sid, s.status AS stored_status, l.status AS current_status,
       s.status IS DISTINCT FROM l.status AS status_changed,
       (s.latitude IS DISTINCT FROM l.latitude OR s.longitude IS DISTINCT FROM l.longitude) AS moved,
       s.city IS DISTINCT FROM l.city AS city_changed
FROM station s JOIN latest l ON s.sid = l.sid
"""

GEOCODED_POINTS_SQL = """
WITH z AS (
  SELECT unnest(data.findChargingZones.chargingZones) AS zone FROM zone_pages WHERE data IS NOT NULL
),
p AS (
  SELECT DISTINCT zone.coordinates[2] AS latitude, zone.coordinates[1] AS longitude FROM z
  WHERE len(zone.coordinates) = 2 AND zone.coordinates[1] IS NOT NULL AND zone.coordinates[2] IS NOT NULL
)
SELECT latitude, longitude, place_id, city, state, country, distance FROM (
  SELECT p.latitude, p.longitude, pl.place_id, pl.name AS city, pl.admin1 AS state, pl.cc AS country,
         sqrt((p.latitude - pl.lat) * (p.latitude - pl.lat) + (p.longitude - pl.lon) * (p.longitude - pl.lon)) AS distance,
         row_number() OVER (PARTITION BY p.latitude, p.longitude ORDER BY
           (p.latitude - pl.lat) * (p.latitude - pl.lat) + (p.longitude - pl.lon) * (p.longitude - pl.lon),
           pl.place_id) AS r
  FROM p CROSS JOIN places pl) x
WHERE r = 1
"""

CURRENT_STATUS_SUMMARY_SQL = _SNAPSHOTS + """,
latest AS (
  SELECT * FROM (
    SELECT st.id AS sid, st.status AS status,
           row_number() OVER (PARTITION BY st.id ORDER BY sweep_ts DESC, page, zone_pos, station_pos) AS r
    FROM occ) x WHERE r = 1
)
SELECT status, CAST(count(*) AS BIGINT) AS station_number FROM latest GROUP BY status
UNION ALL
SELECT 'total' AS status, CAST(count(sid) AS BIGINT) AS station_number FROM latest
"""

_CURRENT_PER_REGION_SQL = _SNAPSHOTS + """,
latest AS (
  SELECT * FROM (
    SELECT st.id AS sid, st.status AS status, latitude, longitude, city, state,
           row_number() OVER (PARTITION BY st.id ORDER BY sweep_ts DESC, page, zone_pos, station_pos) AS r
    FROM occ) x WHERE r = 1
)
SELECT {region}, avg(latitude) AS latitude, avg(longitude) AS longitude,
       CAST(count(*) FILTER (WHERE status = 'AVAILABLE') AS BIGINT) AS available_station,
       CAST(count(*) FILTER (WHERE status = 'CHARGING') AS BIGINT) AS charging_station,
       CAST(count(*) AS BIGINT) AS total_station,
       CAST(count(*) FILTER (WHERE status = 'CHARGING') AS DOUBLE) / count(*) AS cur_utilization
FROM latest GROUP BY {region}
"""
CURRENT_STATIONS_PER_CITY_SQL = _CURRENT_PER_REGION_SQL.format(region="city")
CURRENT_STATIONS_PER_STATE_SQL = _CURRENT_PER_REGION_SQL.format(region="state")

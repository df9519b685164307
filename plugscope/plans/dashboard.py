"""From landed pages to the dashboards' reports in one job.

A refresh loads the landed zone pages into the stored tables, computes the six
reports from stored and loaded rows, and saves them as a new version.  Readers
take the newest version named in the ``versions`` table, which gets its row only
when all six reports are written: they see the old set or the new one, never
parts of both, and a refresh that stops halfway changes nothing for them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope import schemas
from plugscope.plans import ingest
from plugscope.plans.reports import (REPORT_DAYS, station_plug_usage, stations_per_region, status_summary,
                                     usage_per_region)
from plugscope.session import new_work_dir
from plugscope.sources.tables import read_table, read_written

# Each report with the columns that label and count its rows.
REPORTS = {
    "available_station": ("status", "station_number"),
    "station_per_city": ("city", "total_station"),
    "station_per_state": ("state", "total_station"),
    "ev_plug_usage": ("s_id", "total_plug"),
    "average_utilization_per_city": ("city", "avg_total_plug"),
    "average_utilization_per_state": ("state", "avg_total_plug"),
}
_VERSIONS_DDL = "version STRING, published_at TIMESTAMP"


def save_reports(spark: SparkSession, station: DataFrame, plug: DataFrame, folder: str, days: int = REPORT_DAYS,
                 as_of: dt.date | str | None = None) -> str:
    """Saves the six reports over ``station`` and ``plug`` as a new version below
    ``folder`` and makes it the current one; returns the version's name.

    The readings are scanned once: the regional reports add up the saved usage
    per station.
    """
    base = folder.rstrip("/")
    now = dt.datetime.now(dt.timezone.utc)
    version = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def save(name: str, report: DataFrame) -> DataFrame:
        path = f"{base}/{version}/{name}"
        report.write.parquet(path)
        return spark.read.schema(report.schema).parquet(path)

    usage = save("ev_plug_usage", station_plug_usage(plug, days, as_of))
    save("available_station", status_summary(station))
    for region in ("city", "state"):
        save(f"station_per_{region}", stations_per_region(station, region))
        save(f"average_utilization_per_{region}", usage_per_region(station, usage, region))
    published = spark.createDataFrame([(version, now)], _VERSIONS_DDL)
    published.coalesce(1).write.mode("append").parquet(f"{base}/versions")
    return version


def current_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The newest complete set of reports below ``folder`` by name, none before
    the first refresh.  Any session that reaches the folder can read them."""
    base = folder.rstrip("/")
    newest = read_written(spark, f"{base}/versions", _VERSIONS_DDL).agg(F.max("version")).first()[0]
    return {name: spark.read.parquet(f"{base}/{newest}/{name}") for name in REPORTS} if newest else {}


def refresh(spark: SparkSession, pages: DataFrame, places: DataFrame, station: DataFrame, plug: DataFrame,
            warehouse: str, days: int = REPORT_DAYS, as_of: dt.date | str | None = None,
            index: DataFrame | None = None) -> dict[str, DataFrame]:
    """Loads ``pages`` into ``warehouse`` beside the stored ``station`` and ``plug``
    rows and saves the reports over both below ``<warehouse>/reports``.

    Running it again on the same pages adds no rows and replaces the reports.
    """
    loaded = ingest.ingest_zones(spark, pages, places, warehouse, station, index)
    stations = station.select(*schemas.STATION_COLUMNS).unionByName(loaded["station"].select(*schemas.STATION_COLUMNS))
    readings = plug.select(*schemas.PLUG_COLUMNS).unionByName(loaded["plug"].select(*schemas.PLUG_COLUMNS))
    reports = f"{warehouse.rstrip('/')}/reports"
    save_reports(spark, stations, readings, reports, days, as_of)
    return current_reports(spark, reports)


def refresh_dashboard_reports(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Loads the landed pages, saves the six reports for other sessions and
    returns every report row as (report, label, total)."""
    pages, places, index = ingest.load_sources(spark, root)
    saved = refresh(spark, pages, places, read_table(spark, root, "station"), read_table(spark, root, "plug"),
                    warehouse or new_work_dir(spark, "dashboard"), REPORT_DAYS, ingest.CURRENT_AS_OF, index)
    rows = [saved[name].select(F.lit(name).alias("report"), F.col(label).alias("label"), F.col(total).alias("total"))
            for name, (label, total) in REPORTS.items()]
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out


# ---------------------------------------------------------------- the same result in plain SQL

REPORT_ROWS_SQL = "WITH " + ingest.ZONE_LANDINGS_SQL.format(page_filter="") + """,
landed AS (
  SELECT st.id AS sid, city, state, st.status AS status, st.services AS services, sweep_ts, page, zone_pos, station_pos
  FROM occ),
stations AS (
  SELECT sid, city, state, status FROM station
  UNION ALL
  SELECT sid, city, state, status FROM (
    SELECT *, row_number() OVER (PARTITION BY sid ORDER BY sweep_ts, page, zone_pos, station_pos) AS r
    FROM landed WHERE sid NOT IN (SELECT sid FROM station)) x WHERE r = 1),
readings AS (
  SELECT pid, station_id, plug_status, ts FROM plug
  UNION ALL
  SELECT s.id, sid, s.status, sweep_ts FROM (SELECT sid, sweep_ts, unnest(services) AS s FROM landed) y),
usage AS (
  SELECT s_id, sum(reporting) AS total FROM (
    SELECT pid, max(station_id) AS s_id, CASE WHEN 2 * count(plug_status) >= count(*) THEN 1 ELSE 0 END AS reporting
    FROM readings WHERE ts >= TIMESTAMPTZ '2024-02-16 00:00:00+00' GROUP BY pid) v
  GROUP BY s_id),
used AS (SELECT s.*, u.total FROM stations s LEFT JOIN usage u ON s.sid = u.s_id)
SELECT 'available_station' AS report, status AS label, CAST(count(*) AS BIGINT) AS total FROM stations GROUP BY status
UNION ALL SELECT 'available_station', 'total', count(*) FROM stations
UNION ALL SELECT 'station_per_city', city, count(*) FROM stations GROUP BY city
UNION ALL SELECT 'station_per_state', state, count(*) FROM stations GROUP BY state
UNION ALL SELECT 'ev_plug_usage', s_id, CAST(total AS BIGINT) FROM usage
UNION ALL SELECT 'average_utilization_per_city', city, CAST(sum(total) AS BIGINT) FROM used GROUP BY city
UNION ALL SELECT 'average_utilization_per_state', state, CAST(sum(total) AS BIGINT) FROM used GROUP BY state
"""

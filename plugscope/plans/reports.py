"""The dashboard reports: station status, stations per region and trailing
plug utilization per region, and publishing them as named views.

Regions are ``city`` or ``state``, compared exactly (namesakes in different
states merge in the per-city reports).  Statuses compare exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope.functions.status import AVAILABLE, CHARGING, count_status
from plugscope.operators.votes import plug_usage, plug_votes, trailing_days
from plugscope.session import new_work_dir
from plugscope.sources.tables import read_table

REGIONS = ("city", "state")
# Window of the dated report jobs on the landed data set (the library
# functions default to today's date).
REPORT_AS_OF = dt.date(2024, 2, 14)
REPORT_DAYS = 1


def _region(region: str) -> str:
    if region not in REGIONS:
        raise ValueError(f"region must be one of {REGIONS}, got {region!r}")
    return region


# ---------------------------------------------------------------- status summary

def status_summary(station: DataFrame) -> DataFrame:
    """Stations per exact status (NULL its own group) plus a 'total' row.

    The total counts rows with a non-NULL ``sid``; it is present even for an
    empty table.
    """
    per_status = station.groupBy("status").agg(F.count(F.lit(1)).alias("station_number"))
    total = station.agg(F.count("sid").alias("station_number")).select(
        F.lit("total").alias("status"), "station_number")
    return per_status.unionByName(total)


def station_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count stored stations per status, plus a total row; published as view
    ``available_station``."""
    out = status_summary(read_table(spark, root, "station"))
    out.createOrReplaceTempView("available_station")
    return out


STATION_STATUS_SUMMARY_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS station_number FROM station GROUP BY status
UNION ALL
SELECT 'total' AS status, CAST(count(sid) AS BIGINT) AS station_number FROM station
"""


# ---------------------------------------------------------------- stations per region

def stations_per_region(station: DataFrame, region: str) -> DataFrame:
    """Centroid, available/charging/total station rows and current utilization
    per region, largest region first."""
    region = _region(region)
    return (station.groupBy(region).agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        count_status("status", AVAILABLE).alias("available_station"),
        count_status("status", CHARGING).alias("charging_station"),
        F.count(F.lit(1)).alias("total_station"))
        .withColumn("cur_utilization",
                    F.try_divide(F.col("charging_station").cast("double"), F.col("total_station")))
        .orderBy(F.desc("total_station"), F.asc_nulls_last(region)))


def stations_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Per city: centroid, station counts by status and current utilization;
    published as view ``station_per_city``."""
    out = stations_per_region(read_table(spark, root, "station"), "city")
    out.createOrReplaceTempView("station_per_city")
    return out


def stations_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state: centroid, station counts by status and current utilization;
    published as view ``station_per_state``."""
    out = stations_per_region(read_table(spark, root, "station"), "state")
    out.createOrReplaceTempView("station_per_state")
    return out


STATIONS_PER_REGION_SQL = """
SELECT {region}, avg(latitude) AS latitude, avg(longitude) AS longitude,
       CAST(count(*) FILTER (WHERE status = 'AVAILABLE') AS BIGINT) AS available_station,
       CAST(count(*) FILTER (WHERE status = 'CHARGING') AS BIGINT) AS charging_station,
       CAST(count(*) AS BIGINT) AS total_station,
       CAST(count(*) FILTER (WHERE status = 'CHARGING') AS DOUBLE) / count(*) AS cur_utilization
FROM station GROUP BY {region} ORDER BY total_station DESC
"""
STATIONS_PER_CITY_SQL = STATIONS_PER_REGION_SQL.format(region="city")
STATIONS_PER_STATE_SQL = STATIONS_PER_REGION_SQL.format(region="state")


# ---------------------------------------------------------------- plug usage and utilization

def station_plug_usage(plug: DataFrame, days: int = REPORT_DAYS,
                       as_of: dt.date | str | None = None) -> DataFrame:
    """Per station id, plugs mostly available, charging and reporting in the
    window: UTC days ``as_of - days`` onwards (``as_of`` defaults to today)."""
    return plug_usage(plug_votes(trailing_days(plug, days, as_of)))


def average_utilization(station: DataFrame, plug: DataFrame, region: str, days: int = REPORT_DAYS,
                        as_of: dt.date | str | None = None) -> DataFrame:
    """Centroid and summed plug usage per region; utilization = charging / reporting.

    Usage is aggregated per station before the join, so the join sees one row
    per station id; stations without readings keep NULL usage; readings of
    unknown stations are dropped by the left join.
    """
    return usage_per_region(station, station_plug_usage(plug, days, as_of), region)


def usage_per_region(station: DataFrame, usage: DataFrame, region: str) -> DataFrame:
    """Centroid and summed plug usage per region, from the usage per station."""
    region = _region(region)
    joined = station.join(usage, station["sid"] == usage["s_id"], "left")
    return (joined.groupBy(region).agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.sum("available_plug").cast("long").alias("avg_available_plug"),
        F.sum("charging_plug").cast("long").alias("avg_charging_plug"),
        F.sum("total_plug").cast("long").alias("avg_total_plug"))
        .withColumn("avg_utilization",
                    F.try_divide(F.col("avg_charging_plug").cast("double"), F.col("avg_total_plug")))
        .orderBy(F.desc_nulls_last("avg_total_plug"), F.asc_nulls_last(region)))


def plug_usage_per_station(spark: SparkSession, root: str) -> DataFrame:
    """Per station, plugs mostly available, charging and reporting over the
    trailing day; published as view ``ev_plug_usage``."""
    out = station_plug_usage(read_table(spark, root, "plug"), REPORT_DAYS, REPORT_AS_OF)
    out.createOrReplaceTempView("ev_plug_usage")
    return out


def utilization_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Per city: centroid and trailing-day plug usage by majority vote;
    published as view ``average_utilization_per_city``."""
    out = average_utilization(read_table(spark, root, "station"), read_table(spark, root, "plug"), "city",
                              REPORT_DAYS, REPORT_AS_OF)
    out.createOrReplaceTempView("average_utilization_per_city")
    return out


def utilization_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state: centroid and trailing-day plug usage by majority vote;
    published as view ``average_utilization_per_state``."""
    out = average_utilization(read_table(spark, root, "station"), read_table(spark, root, "plug"), "state",
                              REPORT_DAYS, REPORT_AS_OF)
    out.createOrReplaceTempView("average_utilization_per_state")
    return out


PLUG_USAGE_SQL = """
SELECT s_id,
       CAST(sum(available_plug) AS BIGINT) AS available_plug,
       CAST(sum(charging_plug) AS BIGINT) AS charging_plug,
       CAST(sum(total_plug) AS BIGINT) AS total_plug
FROM (
  SELECT pid, max(station_id) AS s_id,
         CASE WHEN 2 * count(*) FILTER (WHERE plug_status = 'AVAILABLE') >= count(*) THEN 1 ELSE 0 END AS available_plug,
         CASE WHEN 2 * count(*) FILTER (WHERE plug_status = 'CHARGING') >= count(*) THEN 1 ELSE 0 END AS charging_plug,
         CASE WHEN 2 * count(plug_status) >= count(*) THEN 1 ELSE 0 END AS total_plug
  FROM plug
  WHERE ts >= TIMESTAMPTZ '2024-02-13 00:00:00+00'
  GROUP BY pid
) v GROUP BY s_id
"""

UTILIZATION_PER_REGION_SQL = """
WITH usage AS ({usage})
SELECT {region}, avg(latitude) AS latitude, avg(longitude) AS longitude,
       CAST(sum(available_plug) AS BIGINT) AS avg_available_plug,
       CAST(sum(charging_plug) AS BIGINT) AS avg_charging_plug,
       CAST(sum(total_plug) AS BIGINT) AS avg_total_plug,
       CAST(sum(charging_plug) AS DOUBLE) / nullif(sum(total_plug), 0) AS avg_utilization
FROM station LEFT JOIN usage ON station.sid = usage.s_id
GROUP BY {region} ORDER BY avg_total_plug DESC NULLS LAST
"""
UTILIZATION_PER_CITY_SQL = UTILIZATION_PER_REGION_SQL.format(usage=PLUG_USAGE_SQL, region="city")
UTILIZATION_PER_STATE_SQL = UTILIZATION_PER_REGION_SQL.format(usage=PLUG_USAGE_SQL, region="state")


# ---------------------------------------------------------------- publishing

def publish_views(spark: SparkSession, station: DataFrame, plug: DataFrame, days: int = REPORT_DAYS,
                  as_of: dt.date | str | None = None, save_to: str | None = None) -> dict[str, DataFrame]:
    """Creates or replaces the six report views; with ``save_to`` also writes
    each as a Parquet table there, for readers outside this session."""
    views = {
        "available_station": status_summary(station),
        "station_per_city": stations_per_region(station, "city"),
        "station_per_state": stations_per_region(station, "state"),
        "ev_plug_usage": station_plug_usage(plug, days, as_of),
        "average_utilization_per_city": average_utilization(station, plug, "city", days, as_of),
        "average_utilization_per_state": average_utilization(station, plug, "state", days, as_of),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        if save_to:
            df.write.mode("overwrite").parquet(f"{save_to.rstrip('/')}/{name}")
    return views


def publish_report_views(spark: SparkSession, root: str, save_to: str | None = None) -> DataFrame:
    """Publishes the six reports, as views and as Parquet tables below ``save_to``
    (by default a new folder below the shared folder), where dashboards in
    other sessions read them; returns, per report, its name and row count."""
    save_to = save_to or new_work_dir(spark, "reports")
    views = publish_views(spark, read_table(spark, root, "station"), read_table(spark, root, "plug"),
                          REPORT_DAYS, REPORT_AS_OF, save_to)
    counts = [spark.read.parquet(f"{save_to.rstrip('/')}/{name}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("view"), "rows") for name in views]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- lookup

LOOKUP_SID = "5e2b1d000000000000000000"


def lookup(spark: SparkSession, station: DataFrame, sid: str) -> DataFrame:
    """Stored rows of one station, the id bound as a named SQL parameter."""
    return spark.sql("SELECT * FROM {station} WHERE sid = :sid", args={"sid": sid}, station=station)


def lookup_station(spark: SparkSession, root: str, sid: str = LOOKUP_SID) -> DataFrame:
    """Fetches the stored rows of one station by id (named parameter)."""
    return lookup(spark, read_table(spark, root, "station"), sid)

LOOKUP_STATION_SQL = f"SELECT * FROM station WHERE sid = '{LOOKUP_SID}'"

"""Analytics over the plug-reading history, alone or joined to stored stations.

Readings join stations on ``sid = station_id`` exactly; a reading counts once
per matching station row and readings of unknown stations are left out.
Joined reports first aggregate readings per ``station_id`` (and the report's
own keys such as day or hour), then join the small per-station aggregate to
the station table, then aggregate per region: a station holding a large
share of all readings is collapsed map-side before any shuffle, and the join
input grows with stations x days, not with readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plugscope.functions.calendar import in_utc_days, utc_date, utc_hour
from plugscope.functions.status import CHARGING, FAULTY_PLUG_STATUSES, count_status, is_status
from plugscope.operators.ordered import dealt
from plugscope.sources.tables import read_table

LAST_WEEK = (dt.date(2024, 2, 8), dt.date(2024, 2, 14))
PREVIOUS_WEEK = (dt.date(2024, 2, 1), dt.date(2024, 2, 7))
TOP_K = 20


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "plug"), read_table(spark, root, "station")


def readings_by_station(plug: DataFrame, keys: list[str]) -> DataFrame:
    """Per (station_id, keys...): readings and charging readings."""
    return plug.groupBy("station_id", *keys).agg(
        F.count(F.lit(1)).alias("readings"), count_status("plug_status", CHARGING).alias("charging"))


def to_stations(per_station: DataFrame, station: DataFrame, region_cols: list[str]) -> DataFrame:
    """Joins a per-station aggregate to every matching station row."""
    st = station.select(F.col("sid").alias("station_id"), *region_cols)
    return per_station.join(st, "station_id", "inner")


def charging_share(readings: str = "readings", charging: str = "charging"):
    return F.try_divide(F.col(charging).cast("double"), F.col(readings))


def _region_counts(plug: DataFrame, station: DataFrame, region: str, keys: list[str]) -> DataFrame:
    """Readings and charging readings per (region, keys...): aggregated per
    station first, then joined to the station rows, then summed per region."""
    per_station = readings_by_station(plug, keys)
    joined = to_stations(per_station, station, [region])
    return joined.groupBy(region, *keys).agg(
        F.sum("readings").cast("long").alias("readings"), F.sum("charging").cast("long").alias("charging"))


def daily_utilization_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Daily charging share of readings per city over the whole history."""
    plug, station = _tables(spark, root)
    out = _region_counts(plug.withColumn("day", utc_date("ts")), station, "city", ["day"])
    return out.select("city", "day", "readings", "charging", charging_share().alias("charging_share"))


def hourly_utilization_profile(spark: SparkSession, root: str) -> DataFrame:
    """Charging share by UTC hour of day per state."""
    plug, station = _tables(spark, root)
    out = _region_counts(plug.withColumn("hour", utc_hour("ts")), station, "state", ["hour"])
    return out.select("state", "hour", "readings", "charging", charging_share().alias("charging_share"))


def busiest_hour_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Per city, the UTC hour with the highest charging share (ties to the lowest hour)."""
    plug, station = _tables(spark, root)
    hourly = _region_counts(plug.withColumn("hour", utc_hour("ts")), station, "city", ["hour"])
    hourly = hourly.withColumn("share", charging_share())
    best = hourly.groupBy("city").agg(F.max(F.struct(
        "share", (-F.col("hour")).alias("neg_hour"), "hour", "readings")).alias("b"))
    return best.select("city", F.col("b.hour").alias("busiest_hour"), F.col("b.share").alias("share"),
                       F.col("b.readings").alias("readings"))


def daily_active_plugs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reporting plugs and readings per state and UTC day."""
    plug, station = _tables(spark, root)
    per = (plug.withColumn("day", utc_date("ts"))
           .groupBy("station_id", "day", "pid").agg(F.count(F.lit(1)).alias("readings")))
    joined = to_stations(per, station, ["state"])
    per_plug = joined.groupBy("state", "day", "pid").agg(F.sum("readings").alias("readings"))
    return per_plug.groupBy("state", "day").agg(
        F.count(F.lit(1)).alias("active_plugs"), F.sum("readings").cast("long").alias("readings"))


def moving_avg_city_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day trailing charging share per city for each day with readings."""
    plug, station = _tables(spark, root)
    daily = _region_counts(plug.withColumn("day", utc_date("ts")), station, "city", ["day"])
    w = (Window.partitionBy("city").orderBy(F.unix_date("day").cast("long")).rangeBetween(-6, 0))
    return daily.select(
        "city", "day",
        F.sum("readings").over(w).cast("long").alias("readings_7d"),
        F.sum("charging").over(w).cast("long").alias("charging_7d"),
    ).withColumn("share_7d", charging_share("readings_7d", "charging_7d"))


def week_over_week_state_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Each state's charging share in the last week against the week before."""
    plug, station = _tables(spark, root)
    prev = in_utc_days("ts", *PREVIOUS_WEEK)
    last = in_utc_days("ts", *LAST_WEEK)
    weeks = (plug.where(prev | last)
             .withColumn("week", F.when(last, F.lit(2)).otherwise(F.lit(1))))
    counts = _region_counts(weeks, station, "state", ["week"])
    agg = counts.groupBy("state").agg(
        F.sum(F.when(F.col("week") == 1, F.col("readings"))).alias("r1"),
        F.sum(F.when(F.col("week") == 1, F.col("charging"))).alias("c1"),
        F.sum(F.when(F.col("week") == 2, F.col("readings"))).alias("r2"),
        F.sum(F.when(F.col("week") == 2, F.col("charging"))).alias("c2"))
    return agg.select("state", charging_share("r1", "c1").alias("share_prev"),
                      charging_share("r2", "c2").alias("share_last")).withColumn(
        "change", F.col("share_last") - F.col("share_prev"))


def utilization_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Stations, readings and charging readings per (state, city), per state and overall."""
    plug, station = _tables(spark, root)
    per_station = readings_by_station(plug, [])
    rows = station.select("sid", "state", "city").join(
        per_station.withColumnRenamed("station_id", "sid"), "sid", "left")
    agg = rows.rollup("state", "city").agg(
        F.count_distinct("sid").alias("stations"),
        F.coalesce(F.sum("readings"), F.lit(0)).cast("long").alias("readings"),
        F.coalesce(F.sum("charging"), F.lit(0)).cast("long").alias("charging"),
        F.grouping("state").alias("gs"), F.grouping("city").alias("gc"))
    level = (F.when(F.col("gs") == 1, F.lit("all"))
             .when(F.col("gc") == 1, F.lit("state")).otherwise(F.lit("city")))
    return agg.select(level.alias("level"), "state", "city", "stations", "readings", "charging")


def power_mix_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plugs and readings per state, current type and power rating."""
    plug, station = _tables(spark, root)
    per = plug.groupBy("station_id", "current", "power", "pid").agg(F.count(F.lit(1)).alias("readings"))
    joined = to_stations(per, station, ["state"])
    per_plug = joined.groupBy("state", "current", "power", "pid").agg(F.sum("readings").alias("readings"))
    return per_plug.groupBy("state", "current", "power").agg(
        F.count(F.lit(1)).alias("plugs"), F.sum("readings").cast("long").alias("readings"))


def station_uptime_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of each station's readings that were not faulty."""
    plug = read_table(spark, root, "plug")
    faulty = F.col("plug_status").isNull() | F.col("plug_status").isin(*FAULTY_PLUG_STATUSES)
    return (plug.groupBy("station_id", utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(faulty).cast("long").alias("faulty"))
            .withColumn("uptime_share", F.lit(1.0) - F.col("faulty") / F.col("readings")))


def top_busy_stations(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` stations with the most charging readings in the last week."""
    plug = read_table(spark, root, "plug").where(in_utc_days("ts", *LAST_WEEK))
    per = readings_by_station(plug, [])
    top = per.orderBy(F.desc("charging"), F.asc("station_id")).limit(k)
    w = Window.orderBy(F.desc("charging"), F.asc("station_id"))
    return top.select(F.row_number().over(w).alias("rank"), "station_id", "charging", "readings",
                      charging_share().alias("charging_share"))


def orphan_plug_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose station id no station row holds, per station id."""
    plug, station = _tables(spark, root)
    per = plug.groupBy("station_id", "pid").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    known = station.select(F.col("sid").alias("station_id")).distinct()
    orphans = per.join(known, "station_id", "left_anti")
    return orphans.groupBy("station_id").agg(
        F.sum("readings").cast("long").alias("readings"), F.count(F.lit(1)).alias("plugs"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def latest_plug_rows(plug: DataFrame) -> DataFrame:
    """Per pid its latest row: greatest ts, then station_id, then plug_status (NULL least).

    Spark finds the greatest of rows with texts by sorting, so the readings are dealt
    out first: by plug and month, which leaves little to bring together.
    """
    plug = dealt(plug.withColumn("month", F.trunc("ts", "month")), "pid", "month")
    payload = ["current", "power", "format"]
    best = plug.groupBy("pid").agg(F.max(F.struct("ts", "station_id", "plug_status", *payload)).alias("b"))
    return best.select("pid", "b.plug_status", *[F.col(f"b.{c}") for c in payload], "b.station_id",
                       F.col("b.ts").alias("last_ts"))


def plug_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """The latest known status and attributes of every plug."""
    return latest_plug_rows(read_table(spark, root, "plug"))


def city_charging_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Installed capacity per city from each plug's latest reading."""
    plug, station = _tables(spark, root)
    latest = latest_plug_rows(plug)
    joined = to_stations(latest, station, ["city"])
    return joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("plugs"),
        F.count_if(is_status("current", "DC")).cast("long").alias("dc_plugs"),
        F.sum("power").alias("total_kw"), F.max("power").alias("max_kw"))


def plug_station_moves(spark: SparkSession, root: str) -> DataFrame:
    """Plugs reported under two or more stations: first, latest and credited station."""
    plug = read_table(spark, root, "plug")
    per = plug.groupBy("pid", "station_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    agg = per.groupBy("pid").agg(
        F.count(F.lit(1)).alias("stations"),
        F.max(F.struct((-F.unix_micros("first_ts")).alias("t"), "station_id")).getField("station_id")
        .alias("first_station"),
        F.max(F.struct("last_ts", "station_id")).getField("station_id").alias("latest_station"),
        F.max("station_id").alias("credited_station"))
    return agg.where(F.col("stations") >= 2)


def city_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """City names used for places in two or more states."""
    station = read_table(spark, root, "station").where(F.col("city").isNotNull())
    return (station.groupBy("city").agg(F.count_distinct("state").alias("states"),
                                        F.count(F.lit(1)).alias("stations"))
            .where(F.col("states") >= 2))


def rank_cities_in_state(spark: SparkSession, root: str) -> DataFrame:
    """Cities ranked within their state by stored station rows (dense rank)."""
    station = read_table(spark, root, "station")
    counts = station.groupBy("state", "city").agg(F.count(F.lit(1)).alias("stations"))
    w = Window.partitionBy("state").orderBy(F.desc("stations"))
    return counts.withColumn("rank", F.dense_rank().over(w))


def stations_per_city_folded(spark: SparkSession, root: str) -> DataFrame:
    """Stations per city with names folded (case, accents, Unicode form and
    surrounding spaces ignored).  Only distinct names go through the folding
    function; the result is joined back."""
    from plugscope.functions.status import AVAILABLE
    from plugscope.functions.text import fold_name
    station = read_table(spark, root, "station")
    names = station.select("city").where(F.col("city").isNotNull()).distinct()
    folded = names.withColumn("folded", fold_name("city"))
    rows = station.join(folded, "city", "left")
    return rows.groupBy("folded").agg(
        F.min("city").alias("city"),
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
        count_status("status", AVAILABLE).alias("available_station"),
        count_status("status", CHARGING).alias("charging_station"),
        F.count(F.lit(1)).alias("total_station"))


def station_groups_by_shared_plugs(spark: SparkSession, root: str) -> DataFrame:
    """Stations grouped into connected components through plugs reported
    under more than one of them (for example re-registered sites)."""
    from plugscope.operators.components import station_components
    return station_components(read_table(spark, root, "plug"))


# ---------------------------------------------------------------- the same results in plain SQL
# Plain joins and aggregates over the raw tables (no pre-aggregation).

_JOINED = """
WITH j AS (
  SELECT p.*, s.city, s.state, s.sid FROM plug p JOIN station s ON s.sid = p.station_id)
"""

DAILY_UTILIZATION_SQL = _JOINED + """
SELECT city, CAST(timezone('UTC', ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE plug_status = 'CHARGING') AS BIGINT) AS charging,
       count(*) FILTER (WHERE plug_status = 'CHARGING') / count(*) AS charging_share
FROM j GROUP BY ALL
"""

HOURLY_PROFILE_SQL = _JOINED + """
SELECT state, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE plug_status = 'CHARGING') AS BIGINT) AS charging,
       count(*) FILTER (WHERE plug_status = 'CHARGING') / count(*) AS charging_share
FROM j GROUP BY ALL
"""

BUSIEST_HOUR_SQL = _JOINED + """,
h AS (SELECT city, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS readings,
             count(*) FILTER (WHERE plug_status = 'CHARGING') / count(*) AS share
      FROM j GROUP BY ALL)
SELECT city, hour AS busiest_hour, share, readings FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY share DESC, hour) AS r FROM h) x WHERE r = 1
"""

DAILY_ACTIVE_PLUGS_SQL = _JOINED + """
SELECT state, CAST(timezone('UTC', ts) AS DATE) AS day, CAST(count(DISTINCT pid) AS BIGINT) AS active_plugs,
       CAST(count(*) AS BIGINT) AS readings
FROM j GROUP BY ALL
"""

MOVING_AVG_SQL = _JOINED + """,
d AS (SELECT city, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS readings,
             count(*) FILTER (WHERE plug_status = 'CHARGING') AS charging FROM j GROUP BY ALL)
SELECT a.city, a.day, CAST(sum(b.readings) AS BIGINT) AS readings_7d, CAST(sum(b.charging) AS BIGINT) AS charging_7d,
       sum(b.charging) / sum(b.readings) AS share_7d
FROM d a JOIN d b ON a.city IS NOT DISTINCT FROM b.city AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.city, a.day
"""

WEEK_OVER_WEEK_SQL = _JOINED + """,
w AS (SELECT state,
             count(*) FILTER (WHERE CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-07') AS r1,
             count(*) FILTER (WHERE CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-07'
                              AND plug_status = 'CHARGING') AS c1,
             count(*) FILTER (WHERE CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2024-02-08' AND DATE '2024-02-14') AS r2,
             count(*) FILTER (WHERE CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2024-02-08' AND DATE '2024-02-14'
                              AND plug_status = 'CHARGING') AS c2
      FROM j GROUP BY state)
SELECT state, c1 / nullif(r1, 0) AS share_prev, c2 / nullif(r2, 0) AS share_last,
       c2 / nullif(r2, 0) - c1 / nullif(r1, 0) AS change
FROM w WHERE r1 + r2 > 0
"""

UTILIZATION_ROLLUP_SQL = """
WITH r AS (SELECT s.sid, s.state, s.city, p.plug_status, p.pid IS NOT NULL AS is_reading
           FROM station s LEFT JOIN plug p ON s.sid = p.station_id)
SELECT CASE WHEN grouping(state) = 1 THEN 'all' WHEN grouping(city) = 1 THEN 'state' ELSE 'city' END AS level,
       state, city, CAST(count(DISTINCT sid) AS BIGINT) AS stations,
       CAST(count(*) FILTER (WHERE is_reading) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE is_reading AND plug_status = 'CHARGING') AS BIGINT) AS charging
FROM r GROUP BY ROLLUP (state, city)
"""

POWER_MIX_SQL = _JOINED + """
SELECT state, current, power, CAST(count(DISTINCT pid) AS BIGINT) AS plugs, CAST(count(*) AS BIGINT) AS readings
FROM j GROUP BY ALL
"""

STATION_UPTIME_SQL = """
SELECT station_id, CAST(timezone('UTC', ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE plug_status IS NULL OR plug_status IN ('OUT_OF_ORDER', 'UNKNOWN')) AS BIGINT) AS faulty,
       1 - count(*) FILTER (WHERE plug_status IS NULL OR plug_status IN ('OUT_OF_ORDER', 'UNKNOWN')) / count(*) AS uptime_share
FROM plug GROUP BY ALL
"""

TOP_BUSY_STATIONS_SQL = """
SELECT CAST(r AS INTEGER) AS rank, station_id, charging, readings, charging / readings AS charging_share FROM (
  SELECT station_id, CAST(count(*) FILTER (WHERE plug_status = 'CHARGING') AS BIGINT) AS charging,
         CAST(count(*) AS BIGINT) AS readings,
         row_number() OVER (ORDER BY count(*) FILTER (WHERE plug_status = 'CHARGING') DESC, station_id) AS r
  FROM plug WHERE CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2024-02-08' AND DATE '2024-02-14' GROUP BY station_id) x
WHERE r <= 20
"""

ORPHAN_READINGS_SQL = """
SELECT station_id, CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT pid) AS BIGINT) AS plugs,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM plug WHERE station_id NOT IN (SELECT sid FROM station) GROUP BY station_id
"""

PLUG_LATEST_SQL = """
SELECT pid, plug_status, current, power, format, station_id, ts AS last_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY pid ORDER BY ts DESC, station_id DESC, plug_status DESC NULLS LAST,
                               current DESC NULLS LAST, power DESC NULLS LAST, format DESC NULLS LAST) AS r
  FROM plug) x WHERE r = 1
"""

CITY_CAPACITY_SQL = """
WITH latest AS (""" + PLUG_LATEST_SQL + """)
SELECT s.city, CAST(count(*) AS BIGINT) AS plugs, CAST(count(*) FILTER (WHERE l.current = 'DC') AS BIGINT) AS dc_plugs,
       sum(l.power) AS total_kw, max(l.power) AS max_kw
FROM latest l JOIN station s ON s.sid = l.station_id GROUP BY s.city
"""

PLUG_MOVES_SQL = """
WITH f AS (SELECT pid, station_id, row_number() OVER (PARTITION BY pid ORDER BY ts, station_id DESC) AS r FROM plug),
l AS (SELECT pid, station_id, row_number() OVER (PARTITION BY pid ORDER BY ts DESC, station_id DESC) AS r FROM plug)
SELECT p.pid, CAST(count(DISTINCT p.station_id) AS BIGINT) AS stations,
       any_value(f.station_id) AS first_station, any_value(l.station_id) AS latest_station,
       max(p.station_id) AS credited_station
FROM plug p JOIN f ON f.pid = p.pid AND f.r = 1 JOIN l ON l.pid = p.pid AND l.r = 1
GROUP BY p.pid HAVING count(DISTINCT p.station_id) >= 2
"""

CITY_COLLISIONS_SQL = """
SELECT city, CAST(count(DISTINCT state) AS BIGINT) AS states, CAST(count(*) AS BIGINT) AS stations
FROM station WHERE city IS NOT NULL GROUP BY city HAVING count(DISTINCT state) >= 2
"""

RANK_CITIES_SQL = """
SELECT state, city, CAST(count(*) AS BIGINT) AS stations,
       CAST(dense_rank() OVER (PARTITION BY state ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM station GROUP BY state, city
"""

# Brute force on purpose: every pair of stations sharing a plug, then the
# transitive closure; the job itself propagates labels over (plug, station) edges.
STATION_GROUPS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT a.station_id AS s, b.station_id AS t FROM plug a JOIN plug b ON a.pid = b.pid),
reach(s, t) AS (
  SELECT s, t FROM edges
  UNION
  SELECT r.s, e.t FROM reach r JOIN edges e ON r.t = e.s)
SELECT s AS station_id, min(t) AS group_id, CAST(count(DISTINCT t) AS BIGINT) AS group_size
FROM reach GROUP BY s
"""

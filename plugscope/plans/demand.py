"""Demand for charging: loads, session lengths, what outages cost, and how well
the deprecated feed's utilization figures held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope.functions.calendar import MICROS_PER_HOUR, day_start, utc_date
from plugscope.functions.status import CHARGING, OUT_OF_ORDER, count_status, is_status
from plugscope.operators.nearest import nearest
from plugscope.operators.ordered import status_periods
from plugscope.operators.timeline import last_before, running_totals
from plugscope.plans.reports import REPORT_AS_OF
from plugscope.plans.spatial import SAME_SITE, stored_station_points
from plugscope.session import ensure_checkpoint_dir
from plugscope.sources.tables import read_table

SWEEP_HOURS = 6
AUDIT_REACH = 24 * MICROS_PER_HOUR


def up_to(plug: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Readings dated (UTC) up to ``as_of``; later ones are misdated."""
    return plug.where(F.col("ts") < day_start(as_of, -1))


def cities_of(station: DataFrame) -> DataFrame:
    """The distinct cities (NULL is one) each station id is stored under."""
    return station.select(F.col("sid").alias("station_id"), "city").distinct()


# ---------------------------------------------------------------- loads

def watts(power: str) -> Column:
    """A plug's power in whole watts.  The feed mixes kW and, above 1000, watts;
    missing and senseless values count as no load."""
    power = F.col(power)
    return F.when(F.isnan(power) | ~(power > 0), 0).otherwise(
        F.coalesce(F.round(F.when(power > 1000, power).otherwise(power * 1000)), F.lit(0))).cast("long")


def peak_loads(station: DataFrame, plug: DataFrame) -> DataFrame:
    """Per city the six-hour sweep with the highest summed load of charging plugs
    (ties: the earliest).  A plug counts once a sweep, with its greatest load."""
    hours = F.lit(SWEEP_HOURS * MICROS_PER_HOUR)
    us = F.unix_micros("ts")
    per_plug = (plug.where(is_status("plug_status", CHARGING)).groupBy("pid", (us - F.pmod(us, hours)).alias("sweep"))
                .agg(F.max("station_id").alias("station_id"), F.max(watts("power")).alias("load")))
    per_station = per_plug.groupBy("station_id", "sweep").agg(F.sum("load").alias("load"), F.count(F.lit(1)).alias("plugs"))
    per_city = (per_station.join(cities_of(station), "station_id").groupBy("city", "sweep")
                .agg(F.sum("load").alias("load"), F.sum("plugs").alias("plugs")))
    best = F.max(F.struct("load", -F.col("sweep"), "plugs")).alias("best")
    return per_city.groupBy("city").agg(best).select(
        "city", F.timestamp_micros(-F.col("best.col2")).alias("peak_start"), F.col("best.load").alias("peak_watts"),
        F.col("best.plugs").alias("charging_plugs"))


def peak_charging_load_per_city(spark: SparkSession, root: str) -> DataFrame:
    """The highest simultaneous charging load of each city and when it occurred."""
    return peak_loads(read_table(spark, root, "station"), read_table(spark, root, "plug"))


# ---------------------------------------------------------------- sessions

def session_durations(station: DataFrame, plug: DataFrame) -> DataFrame:
    """Charging sessions per city and UTC day of their start, with the median and
    90th percentile of their hours.  A session lasts until the plug's next reading;
    the last one of a plug may still run and counts without a duration."""
    hours = (F.unix_micros("next_ts") - F.unix_micros("start_ts")) / F.lit(MICROS_PER_HOUR)
    sessions = status_periods(plug, CHARGING).select("station_id", utc_date("start_ts").alias("day"), hours.alias("hours"))
    return (sessions.join(cities_of(station), "station_id").groupBy("city", "day")
            .agg(F.count(F.lit(1)).alias("sessions"), F.percentile("hours", F.lit(0.5)).alias("median_hours"),
                 F.percentile("hours", F.lit(0.9)).alias("p90_hours")))


def charging_session_durations_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Charging sessions per city and day with their typical and long durations."""
    return session_durations(read_table(spark, root, "station"), up_to(read_table(spark, root, "plug"), REPORT_AS_OF))


# ---------------------------------------------------------------- outages

def outage_impact(plug: DataFrame) -> DataFrame:
    """Every outage of a plug with the charging at its station meanwhile.

    No outage is paired with sessions.  Along each station's time, the sessions
    begun and ended so far, and the sums of those times, give the charging time up
    to any moment; an outage takes the difference between its end and its start.
    """
    def ends(*kinds: tuple[str, int, int, int]) -> Column:
        """Both ends of a period as (us, turn, begun, ended).  ``turn`` orders what
        happens at one moment: ends of sessions, outages, starts of sessions."""
        return F.array(*(F.struct(F.col(c).alias("us"), F.lit(turn).alias("turn"), F.lit(begun).alias("begun"),
                                  F.lit(ended).alias("ended")) for c, turn, begun, ended in kinds))

    big = "decimal(38,0)"
    outage = is_status("plug_status", OUT_OF_ORDER)
    periods = status_periods(plug, CHARGING, OUT_OF_ORDER).select(
        "pid", "station_id", "plug_status", F.unix_micros("start_ts").alias("a"),
        F.unix_micros(F.coalesce("next_ts", "last_ts")).alias("b")).checkpoint()
    moments = F.when(outage, ends(("a", 1, 0, 0), ("b", 1, 0, 0))).otherwise(ends(("a", 2, 1, 0), ("b", 0, 0, 1)))
    # Only outages are reported, so the ends of sessions need not say whose they are.
    whose = [F.when(outage, F.col(c)).alias(c) for c in ("pid", "a", "b")]
    line = (periods.where(outage | (F.col("a") < F.col("b"))).select("station_id", *whose, F.inline(moments))
            .withColumn("time", ((F.col("ended") - F.col("begun")) * F.col("us").cast(big)).cast(big)))
    totals = running_totals(line, "station_id", ["turn"], ["begun", "ended", "time"]).where(F.col("turn") == 1)
    charged = (F.col("begun") - F.col("ended")) * F.col("us").cast(big) + F.col("time")
    # Totals only grow, so the greatest belongs to the outage's end.
    both = totals.groupBy("pid", "station_id", "a", "b").agg(
        (F.max("begun") - F.min("ended")).alias("sessions"), (F.max(charged) - F.min(charged)).alias("us"))
    return both.select("pid", "station_id", F.timestamp_micros("a").alias("outage_start"), F.timestamp_micros("b").alias("outage_end"),
                       F.when(F.col("a") < F.col("b"), F.col("sessions")).otherwise(0).alias("sessions"),
                       (F.col("us").cast("double") / F.lit(MICROS_PER_HOUR)).alias("charging_hours"))


def plug_outage_impact(spark: SparkSession, root: str) -> DataFrame:
    """For every outage of a plug, how much charging went on at its station."""
    ensure_checkpoint_dir(spark)
    return outage_impact(up_to(read_table(spark, root, "plug"), REPORT_AS_OF))


# ---------------------------------------------------------------- the deprecated feed's figures

def utilization_audit(legacy: DataFrame, station: DataFrame, plug: DataFrame, radius: float = SAME_SITE) -> DataFrame:
    """Each legacy record near a stored station with the share of that station's
    plugs that were charging when it was fetched, by each plug's last reading of
    the 24 hours before.  A plug counts only where it was last seen."""
    rows = legacy.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    at = ["latitude", "longitude"]
    # Cells just larger than the radius: stations farther away do not matter.
    sites = (nearest(rows.select(*at).distinct(), stored_station_points(station), key=at, rank=["sid"],
                     target_lat="latitude", target_lon="longitude", levels=[radius * (1.0 + 1e-6)])
             .where(F.col("distance") <= radius).select(*at, "sid"))
    records = rows.join(sites, at).withColumn("us", F.unix_micros("fetched_at")).select(
        F.col("id").alias("legacy_id"), "fetched_at", "us", "sid", F.col("utilization").alias("reported")).checkpoint()
    day = F.floor(F.col("us") / F.lit(AUDIT_REACH))
    asked = records.select("sid", "us", F.explode(F.array(day, day - 1)).alias("day")).distinct()
    # Of the history only the few days that the search reaches are looked at.
    facts = (plug.select("pid", F.unix_micros("ts").alias("us"), "station_id", "plug_status").withColumn("day", day)
             .join(F.broadcast(asked.select("day").distinct()), "day", "left_semi")
             .select("pid", "us", F.struct("us", "station_id", "plug_status").alias("fact")))
    # Only plugs seen at the station in these days can count there.
    seen = facts.select("pid", F.col("fact.station_id").alias("sid"), day.alias("day")).distinct()
    asks = asked.join(seen, ["sid", "day"]).select("sid", "us", "pid").distinct()
    found = last_before(asks.select("pid", "us").distinct(), facts, "pid", AUDIT_REACH)
    counts = (found.select("us", F.col("fact.station_id").alias("sid"), F.col("fact.plug_status").alias("plug_status"))
              .groupBy("sid", "us").agg(F.count(F.lit(1)).alias("plugs"), count_status("plug_status", CHARGING).alias("charging")))
    return (records.join(counts, ["sid", "us"], "left").na.fill(0, ["plugs", "charging"])
            .select("legacy_id", "fetched_at", "sid", "reported", "plugs", "charging",
                    F.try_divide(F.col("charging").cast("double"), F.col("plugs")).alias("observed")))


def legacy_utilization_audit(spark: SparkSession, root: str) -> DataFrame:
    """The deprecated feed's utilization beside what the plugs showed at that time."""
    ensure_checkpoint_dir(spark)
    return utilization_audit(*(read_table(spark, root, t) for t in ("legacy_pages", "station", "plug")))


# ---------------------------------------------------------------- the same results in plain SQL

PEAK_LOAD_SQL = """
WITH c AS (
  SELECT pid, floor(epoch_us(ts) / 21600000000) AS sweep, max(station_id) AS station_id,
         max(CASE WHEN power > 0 AND NOT isnan(power) THEN round(CASE WHEN power > 1000 THEN power ELSE power * 1000 END) ELSE 0 END) AS load
  FROM plug WHERE plug_status = 'CHARGING' GROUP BY ALL),
l AS (
  SELECT city, sweep, sum(load) AS load, count(*) AS plugs
  FROM c JOIN (SELECT DISTINCT sid, city FROM station) s ON sid = station_id GROUP BY ALL)
SELECT city, to_timestamp(sweep * 21600) AS peak_start, CAST(load AS BIGINT) AS peak_watts, CAST(plugs AS BIGINT) AS charging_plugs
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY load DESC, sweep) AS r FROM l) x WHERE r = 1
"""

_PERIODS = """
WITH d AS (SELECT DISTINCT pid, plug_status, current, power, format, station_id, ts FROM plug
           WHERE ts < TIMESTAMPTZ '2024-02-15 00:00:00+00'),
o AS (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY ts, plug_status NULLS FIRST, station_id) AS n FROM d),
g AS (SELECT *, n - row_number() OVER (PARTITION BY pid, plug_status ORDER BY n) AS run FROM o),
p AS (SELECT pid, plug_status, arg_min(station_id, n) AS station_id, min(ts) AS a, max(ts) AS z, max(n) AS n
      FROM g WHERE plug_status IN ('CHARGING', 'OUT_OF_ORDER') GROUP BY pid, plug_status, run),
periods AS (SELECT p.*, o.ts AS next_ts FROM p LEFT JOIN o ON o.pid = p.pid AND o.n = p.n + 1)
"""

SESSION_DURATIONS_SQL = _PERIODS + """
SELECT city, CAST(timezone('UTC', a) AS DATE) AS day, CAST(count(*) AS BIGINT) AS sessions,
       quantile_cont((epoch_us(next_ts) - epoch_us(a)) / 3600000000, 0.5) AS median_hours,
       quantile_cont((epoch_us(next_ts) - epoch_us(a)) / 3600000000, 0.9) AS p90_hours
FROM periods JOIN (SELECT DISTINCT sid, city FROM station) s ON sid = station_id
WHERE plug_status = 'CHARGING' GROUP BY ALL
"""

OUTAGE_IMPACT_SQL = _PERIODS + """,
i AS (SELECT *, epoch_us(a) AS s, epoch_us(coalesce(next_ts, z)) AS e, coalesce(next_ts, z) AS b FROM periods)
SELECT x.pid, x.station_id, x.a AS outage_start, x.b AS outage_end, CAST(count(y.pid) AS BIGINT) AS sessions,
       coalesce(sum(least(x.e, y.e) - greatest(x.s, y.s)) FILTER (WHERE y.pid IS NOT NULL), 0) / 3600000000 AS charging_hours
FROM (SELECT * FROM i WHERE plug_status = 'OUT_OF_ORDER') x LEFT JOIN (SELECT * FROM i WHERE plug_status = 'CHARGING') y
  ON x.station_id = y.station_id AND least(x.e, y.e) > greatest(x.s, y.s)
GROUP BY ALL
"""

UTILIZATION_AUDIT_SQL = """
WITH stored AS (SELECT sid, min((latitude, longitude)) AS p FROM station GROUP BY sid),
l AS (SELECT *, row_number() OVER () AS row FROM legacy_pages WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
near AS (
  SELECT * FROM (
    SELECT l.*, sid, sqrt((latitude - p[1]) * (latitude - p[1]) + (longitude - p[2]) * (longitude - p[2])) AS d,
           row_number() OVER (PARTITION BY row ORDER BY
             (latitude - p[1]) * (latitude - p[1]) + (longitude - p[2]) * (longitude - p[2]), sid) AS r
    FROM l CROSS JOIN stored) x WHERE r = 1 AND d <= 0.005),
last AS (
  SELECT * FROM (
    SELECT f, station_id, plug_status,
           row_number() OVER (PARTITION BY f, pid ORDER BY ts DESC, station_id DESC, plug_status DESC NULLS LAST) AS r
    FROM plug JOIN (SELECT DISTINCT fetched_at AS f FROM near) m ON ts BETWEEN f - INTERVAL 24 HOUR AND f) y WHERE r = 1)
SELECT near.id AS legacy_id, fetched_at, sid, any_value(utilization) AS reported, CAST(count(f) AS BIGINT) AS plugs,
       CAST(count(*) FILTER (WHERE plug_status = 'CHARGING') AS BIGINT) AS charging,
       count(*) FILTER (WHERE plug_status = 'CHARGING') / nullif(count(f), 0) AS observed
FROM near LEFT JOIN last ON f = fetched_at AND station_id = sid
GROUP BY near.row, near.id, fetched_at, sid
"""

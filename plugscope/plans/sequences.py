"""Sequence reports over each plug's readings: transitions, charging
sessions and plugs stuck on one status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope.functions.calendar import in_utc_days
from plugscope.functions.status import AVAILABLE, CHARGING
from plugscope.operators.ordered import status_runs, transition_counts
from plugscope.operators.sequences import distinct_readings
from plugscope.plans.history import LAST_WEEK
from plugscope.sources.tables import read_table

STUCK_MIN_READINGS = 8


def plug_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often plugs move from one raw status to another between consecutive
    readings (range-partitioned scan: a plug with many readings spans tasks)."""
    per_plug = transition_counts(read_table(spark, root, "plug"))
    return per_plug.groupBy("from_status", "to_status").agg(
        F.sum("n").cast("long").alias("transitions"), F.count(F.lit(1)).alias("plugs"))


def charging_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive charging readings of each plug (range-partitioned scan)."""
    return status_runs(read_table(spark, root, "plug"), CHARGING)


def detect_stuck_plugs(spark: SparkSession, root: str) -> DataFrame:
    """Plugs whose status stayed the same, and not available, for the whole last week."""
    week = distinct_readings(read_table(spark, root, "plug").where(in_utc_days("ts", *LAST_WEEK)))
    agg = week.groupBy("pid").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("plug_status").alias("with_status"),
        F.min("plug_status").alias("lo"), F.max("plug_status").alias("hi"),
        F.max("station_id").alias("station_id"))
    stuck = ((F.col("readings") >= STUCK_MIN_READINGS) & (F.col("with_status") == F.col("readings"))
             & (F.col("lo") == F.col("hi")) & (F.col("lo") != F.lit(AVAILABLE)))
    return agg.where(stuck).select("pid", F.col("lo").alias("status"), "readings", "station_id")


# ---------------------------------------------------------------- the same results in plain SQL

_ORDERED = """
WITH d AS (SELECT DISTINCT pid, plug_status, current, power, format, station_id, ts FROM plug),
o AS (SELECT *, lag(plug_status) OVER w AS prev_status, row_number() OVER w AS n
      FROM d WINDOW w AS (PARTITION BY pid ORDER BY ts, plug_status NULLS FIRST, station_id))
"""

STATUS_TRANSITIONS_SQL = _ORDERED + """
SELECT prev_status AS from_status, plug_status AS to_status, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT pid) AS BIGINT) AS plugs
FROM o WHERE n > 1 GROUP BY ALL
"""

CHARGING_RUNS_SQL = """
WITH d AS (SELECT DISTINCT pid, plug_status, current, power, format, station_id, ts FROM plug),
o AS (SELECT *, sum(CASE WHEN plug_status = 'CHARGING' THEN 0 ELSE 1 END) OVER (
        PARTITION BY pid ORDER BY ts, plug_status NULLS FIRST, station_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM d)
SELECT pid, min(ts) AS start_ts, max(ts) AS end_ts, CAST(count(*) AS BIGINT) AS readings
FROM o WHERE plug_status = 'CHARGING' GROUP BY pid, run
"""

STUCK_PLUGS_SQL = """
WITH d AS (SELECT DISTINCT pid, plug_status, current, power, format, station_id, ts FROM plug
           WHERE CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2024-02-08' AND DATE '2024-02-14')
SELECT pid, min(plug_status) AS status, CAST(count(*) AS BIGINT) AS readings, max(station_id) AS station_id
FROM d GROUP BY pid
HAVING count(*) >= 8 AND count(plug_status) = count(*) AND min(plug_status) = max(plug_status)
   AND min(plug_status) <> 'AVAILABLE'
"""

EVENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT pid, plug_status, current, power, format, station_id, ts FROM plug
           WHERE plug_status = 'CHARGING'),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 7 HOUR THEN 1 ELSE 0 END AS brk
      FROM e WINDOW w AS (PARTITION BY pid ORDER BY ts)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY pid ORDER BY ts, brk DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT pid, min(ts) AS start_ts, max(ts) AS end_ts, CAST(count(*) AS BIGINT) AS events
FROM s GROUP BY pid, session
"""

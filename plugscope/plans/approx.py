"""Approximate reports built on mergeable sketches.

Sketches are built per partial group and merged, so memory per group stays
bounded however many readings a station or state holds:

* distinct plugs: Theta sketches per station, unioned per state;
* distinct plugs of any period: one stored sketch per state and day, unioned on
  request;
* power quantiles: ``percentile_approx`` (Greenwald-Khanna summaries);
* heavy hitters: ``approx_top_k`` (frequent-items sketch).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope.functions.calendar import day_start, utc_date
from plugscope.plans.reports import REPORT_AS_OF
from plugscope.session import new_work_dir
from plugscope.sources.tables import read_table, read_written, write_partitions

# Theta sketch size: 2^14 entries, relative standard error about 0.8%;
# exact while a sketch holds fewer distinct values.
THETA_LG_ENTRIES = 14
QUANTILE_ACCURACY = 10_000
# Heavy hitters: report stations whose estimated count is at least
# HEAVY_SHARE of all readings.  With 65,536 tracked items the sketch's count
# error stays near 1e-4 * N, far inside 0.001 * N, so every station with
# 1% of readings passes and none with 0.5% does.  Smaller shares track more
# items, and the sketch is asked for all stations that can hold such a share.
HEAVY_SHARE = 0.0075
TOP_K_TRACKED = 65_536
MAX_TRACKED, MAX_ITEMS = 1_000_000, 100_000
SUMMARY_DDL = "state STRING, sketch BINARY, day DATE"
MONTH_DAYS = 30


def approx_distinct_plugs_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reporting plugs and exact readings per state."""
    plug, station = read_table(spark, root, "plug"), read_table(spark, root, "station")
    per_station = plug.groupBy("station_id").agg(
        F.theta_sketch_agg("pid", THETA_LG_ENTRIES).alias("sketch"), F.count(F.lit(1)).alias("readings"))
    joined = per_station.join(station.select(F.col("sid").alias("station_id"), "state"), "station_id")
    return joined.groupBy("state").agg(
        F.theta_sketch_estimate(F.theta_union_agg("sketch", THETA_LG_ENTRIES)).cast("long").alias("approx_plugs"),
        F.sum("readings").cast("long").alias("readings"))


def approx_power_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of plug power per current type."""
    plug = read_table(spark, root, "plug").where(F.col("power").isNotNull())
    q = F.percentile_approx("power", [0.5, 0.95], QUANTILE_ACCURACY)
    return (plug.groupBy("current").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("current", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def approx_top_stations(spark: SparkSession, root: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Heavy-hitter stations by readings, found in one bounded-memory pass.

    ``share``: least part of all readings, 0.00002 or more.
    """
    items = math.ceil(1.5 / share)
    if items > MAX_ITEMS:
        raise ValueError(f"share must be at least {1.5 / MAX_ITEMS}")
    tracked = min(MAX_TRACKED, max(TOP_K_TRACKED, 100 * items))
    plug = read_table(spark, root, "plug")
    sketch = F.expr(f"approx_top_k(station_id, {items}, {tracked})")
    top = plug.agg(sketch.alias("top"), F.count(F.lit(1)).alias("n"))
    found = top.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("station_id"), F.col("t.count").cast("long").alias("est_readings"), "n")
    return (found.where(F.col("est_readings") >= F.col("n") * F.lit(share))
            .select("station_id", "est_readings",
                    (F.col("est_readings") / F.col("n")).alias("est_share")))


def store_daily_plugs(plug: DataFrame, station: DataFrame, path: str) -> None:
    """Stores one sketch of the reporting plugs per state and UTC day of ``plug``
    in ``path``.  Only the days that ``plug`` holds are written; a day must come
    whole.  A plug is active in each distinct state its station is stored under."""
    per_station = plug.groupBy("station_id", utc_date("ts").alias("day")).agg(
        F.theta_sketch_agg("pid", THETA_LG_ENTRIES).alias("sketch"))
    states = station.select(F.col("sid").alias("station_id"), "state").distinct()
    summaries = (per_station.join(states, "station_id").groupBy("state", "day")
                 .agg(F.theta_union_agg("sketch", THETA_LG_ENTRIES).alias("sketch")))
    write_partitions(summaries, path, ["day"])


def active_plugs(summaries: DataFrame, first, last) -> DataFrame:
    """Estimated distinct plugs per state that reported from day ``first`` to day
    ``last``, from the stored summaries alone."""
    return (summaries.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("state")
            .agg(F.theta_sketch_estimate(F.theta_union_agg("sketch", THETA_LG_ENTRIES)).cast("long").alias("active_plugs")))


def trailing_active_plugs(summaries: DataFrame, days: int, last) -> DataFrame:
    """Estimated distinct plugs per state and day over the ``days`` days that end
    with it, for every day up to ``last`` with an active plug in that time."""
    reached = summaries.select("state", "sketch", F.explode(F.sequence(
        F.col("day"), F.least(F.date_add("day", days - 1), F.lit(last).cast("date")))).alias("day"))
    return reached.groupBy("state", "day").agg(
        F.theta_sketch_estimate(F.theta_union_agg("sketch", THETA_LG_ENTRIES)).cast("long").alias("active_plugs"))


def monthly_active_plugs(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Estimated plugs per state and day that reported in the last 30 days, from
    daily summaries stored in ``path`` (by default below the shared folder)."""
    path = path or new_work_dir(spark, "daily-plugs")
    readings = read_table(spark, root, "plug").where(F.col("ts") < day_start(REPORT_AS_OF, -1))
    store_daily_plugs(readings, read_table(spark, root, "station"), path)
    return trailing_active_plugs(read_written(spark, path, SUMMARY_DDL), MONTH_DAYS, REPORT_AS_OF)

"""Majority-vote plug usage over a trailing window.

For each plug (``pid``) the readings in the window vote: the plug counts as
available, charging or reporting when at least half of its readings say so
(rounding a share of one half up, so an even split counts for both sides).
A plug belongs to the greatest station id among its readings.  Per-station
sums of the flags are the station's plug usage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugscope.functions.calendar import day_start
from plugscope.functions.status import AVAILABLE, CHARGING, count_status


def trailing_days(plug: DataFrame, days: int = 1, as_of: dt.date | str | None = None) -> DataFrame:
    """Readings dated (UTC) on or after ``as_of - days``; no upper bound.

    The bound is a timestamp literal, so Parquet skips row groups by ``ts``;
    with a ``dt`` partition column the same bound prunes partitions.
    """
    if not isinstance(days, int) or days < 0:
        raise ValueError("days must be a non-negative integer")
    start = day_start(as_of, days)
    out = plug.where(F.col("ts") >= start)
    if "dt" in plug.columns:
        out = out.where(F.col("dt") >= F.to_date(start))
    return out


def plug_votes(readings: DataFrame) -> DataFrame:
    """Per pid: 0/1 flags available, charging, total and its station ``s_id``."""
    n = F.count(F.lit(1))
    return (readings.groupBy("pid").agg(
        n.alias("n"),
        count_status("plug_status", AVAILABLE).alias("a"),
        count_status("plug_status", CHARGING).alias("c"),
        F.count("plug_status").alias("t"),
        F.max("station_id").alias("s_id"))
        .select("pid", "s_id",
                (2 * F.col("a") >= F.col("n")).cast("long").alias("available_plug"),
                (2 * F.col("c") >= F.col("n")).cast("long").alias("charging_plug"),
                (2 * F.col("t") >= F.col("n")).cast("long").alias("total_plug")))


def plug_usage(votes: DataFrame) -> DataFrame:
    """Per station id: sums of the plug flags."""
    return votes.groupBy("s_id").agg(
        F.sum("available_plug").cast("long").alias("available_plug"),
        F.sum("charging_plug").cast("long").alias("charging_plug"),
        F.sum("total_plug").cast("long").alias("total_plug"))

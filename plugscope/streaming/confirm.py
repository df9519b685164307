"""Plug readings matched with the landed sweep that should confirm them.

Readings and zone pages are one stream, so a single checkpoint holds the progress of
both.  Rows are kept by slices of time as long as a sweep may follow its readings.
A batch works out again only the slices that its rows can change, from their own
and the next slice's rows, and replaces them.  Nothing is ever too late to be
matched, a replayed batch changes nothing, and no batch reads the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope import schemas
from plugscope.functions.calendar import MICROS_PER_HOUR
from plugscope.operators.timeline import last_before
from plugscope.session import ensure_checkpoint_dir, new_work_dir
from plugscope.sources.tables import read_written, write_partitions
from plugscope.sources.zone_pages import ZONES
from plugscope.streaming.jobs import _finish, _plug_stream, table_stream

REACH_US = 12 * MICROS_PER_HOUR   # how long after a reading a sweep may confirm it
ZONE_SERVICE_IDS = "stations ARRAY<STRUCT<id: STRING, services: ARRAY<STRUCT<id: STRING>>>>"
PAGES_DDL = f"{schemas.LANDING_DDL}, {schemas.zone_page_body_ddl(ZONE_SERVICE_IDS, False)}"
_SEEN_DDL = "pid STRING, station_id STRING, us BIGINT, listed BOOLEAN, slice BIGINT, batch BIGINT"
_CONFIRMED_DDL = "pid STRING, station_id STRING, ts TIMESTAMP, confirmed_at TIMESTAMP, same_station BOOLEAN"


def _slice(us: str) -> Column:
    return F.floor(F.col(us) / F.lit(REACH_US))


def listed_services(pages: DataFrame) -> DataFrame:
    """(pid, station_id, ts): the services on landed pages by sweep.  A page with data
    gives at least one row, if need be without a pid."""
    stations = (pages.where(F.col("data").isNotNull()).select("sweep_ts", F.explode_outer(f"{ZONES}.stations").alias("s"))
                .select("sweep_ts", F.explode_outer("s").alias("s")))
    return stations.select(F.explode_outer("s.services.id").alias("pid"), F.col("s.id").alias("station_id"),
                           F.col("sweep_ts").alias("ts"))


def confirmations(readings: DataFrame, listed: DataFrame) -> DataFrame:
    """Each distinct reading (pid, station_id, us) that a sweep follows in time, with
    the first such sweep that lists its plug, and whether under the same station.

    ``listed`` has the same columns; rows without a pid only tell that a sweep landed.
    """
    # The few sweeps, each beside the readings of its own slice and the one before.
    sweeps = listed.select(F.col("us").alias("sweep")).distinct().select(
        "sweep", F.explode(F.array(_slice("sweep"), _slice("sweep") - 1)).alias("at"))
    follows = (F.col("sweep") > F.col("us")) & (F.col("sweep") <= F.col("us") + REACH_US)
    due = (readings.select("pid", "station_id", "us").distinct()
           .join(sweeps, (_slice("us") == F.col("at")) & follows, "left_semi"))
    # Counted backwards, the first sweep after a reading is the last one before it.
    services = listed.where(F.col("pid").isNotNull()).select("pid", "station_id", "us").distinct()
    back = (-F.col("us")).alias("us")
    facts = services.select("pid", back).distinct().withColumn("fact", F.struct("us"))
    first = last_before(due.select("pid", (back - 1).alias("us")).distinct(), facts, "pid", REACH_US - 1)
    found = due.join(first.select("pid", (-F.col("us") - 1).alias("us"), (-F.col("fact.us")).alias("sweep")), ["pid", "us"])
    same = services.select("pid", "station_id", F.col("us").alias("sweep"), F.lit(True).alias("same"))
    return (found.join(same, ["pid", "station_id", "sweep"], "left")
            .select("pid", "station_id", F.timestamp_micros("us").alias("ts"), F.timestamp_micros("sweep").alias("confirmed_at"),
                    F.when(F.col("sweep").isNotNull(), F.coalesce("same", F.lit(False))).alias("same_station")))


def run_confirmations(readings: DataFrame, pages: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Keeps ``out/confirmed`` in step with both streams; see :func:`confirmed_readings`."""
    spark = readings.sparkSession
    ensure_checkpoint_dir(spark)
    base = out.rstrip("/")
    columns = ["pid", "station_id", F.unix_micros("ts").alias("us")]
    rows = (readings.select(*columns, F.lit(False).alias("listed"))
            .unionByName(listed_services(pages).select(*columns, F.lit(True).alias("listed"))))

    def load(batch: DataFrame, batch_id: int) -> None:
        write_partitions(batch.withColumns({"slice": _slice("us"), "batch": F.lit(batch_id)}), f"{base}/seen",
                         ["listed", "slice", "batch"])
        seen = read_written(spark, f"{base}/seen", _SEEN_DDL)
        new = seen.where(F.col("batch") == batch_id).select("listed", "slice").distinct().collect()
        changed = sorted({r.slice for r in new} | {r.slice - 1 for r in new if r.listed})
        if not changed:
            return
        following = sorted({s + i for s in changed for i in (0, 1)})
        result = confirmations(seen.where(~F.col("listed") & F.col("slice").isin(changed)),
                               seen.where(F.col("listed") & F.col("slice").isin(following)))
        write_partitions(result.withColumn("slice", F.floor(F.unix_micros("ts") / F.lit(REACH_US))), f"{base}/confirmed", ["slice"])

    writer = rows.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="6 hours")).start()


def confirmed_readings(spark: SparkSession, out: str) -> DataFrame:
    """Readings that a sweep followed, with the sweep that listed their plug again.

    ``confirmed_at`` is NULL where the plug vanished from the feed; ``same_station`` is
    false where it came back under another station.
    """
    return read_written(spark, f"{out.rstrip('/')}/confirmed", _CONFIRMED_DDL)


def stream_confirm_readings(spark: SparkSession, root: str) -> DataFrame:
    """Continuously matches stored readings with the landed sweep that follows them."""
    work = new_work_dir(spark, "confirm-readings")
    _finish(run_confirmations(_plug_stream(spark, root), table_stream(spark, root, "zone_pages", PAGES_DDL),
                              f"{work}/out", f"{work}/checkpoint"))
    return confirmed_readings(spark, f"{work}/out")


# ---------------------------------------------------------------- the same result in plain SQL

CONFIRMED_READINGS_SQL = """
WITH pages AS (SELECT epoch_us(sweep_ts) AS sweep, data FROM zone_pages WHERE data IS NOT NULL),
zones AS (SELECT sweep, unnest(data.findChargingZones.chargingZones) AS zone FROM pages),
stations AS (SELECT sweep, unnest(zone.stations) AS station FROM zones),
services AS (SELECT sweep, station.id AS station_id, unnest(station.services) AS service FROM stations),
listed AS (SELECT DISTINCT sweep, station_id, service.id AS pid FROM services),
due AS (
  SELECT DISTINCT pid, station_id, ts, epoch_us(ts) AS us FROM plug
  WHERE EXISTS (SELECT 1 FROM (SELECT DISTINCT sweep FROM pages) s WHERE sweep > epoch_us(ts) AND sweep <= epoch_us(ts) + 43200000000)),
found AS (
  SELECT d.pid, d.station_id, d.ts, min(l.sweep) AS sweep
  FROM due d LEFT JOIN listed l ON l.pid = d.pid AND l.sweep > d.us AND l.sweep <= d.us + 43200000000 GROUP BY ALL)
SELECT f.pid, f.station_id, f.ts, make_timestamptz(f.sweep) AS confirmed_at,
       CASE WHEN f.sweep IS NOT NULL THEN l.pid IS NOT NULL END AS same_station
FROM found f LEFT JOIN listed l ON l.pid = f.pid AND l.station_id = f.station_id AND l.sweep = f.sweep
"""

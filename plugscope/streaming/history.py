"""Histories that streams keep: station versions, status changes and silent plugs.

Both write what changed in a batch to ``batch=<id>`` and read, for each station or
plug, the rows of the newest batch that has it.  A batch so costs what it changes,
a replayed batch replaces its own rows, and no stored row is ever rewritten.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from plugscope import schemas
from plugscope.functions.calendar import MICROS_PER_HOUR, as_date, day_start, utc_midnight
from plugscope.operators.flatten import placed_zones, station_occurrences, station_rows
from plugscope.plans.ingest import per_sweep_snapshots
from plugscope.plans.reports import REPORT_AS_OF
from plugscope.session import ensure_checkpoint_dir, new_work_dir
from plugscope.sources.tables import read_table, read_written, write_partitions
from plugscope.sources.zone_pages import for_sweeps, usable_landings
from plugscope.streaming.jobs import (Table, _finish, _landed, _now, _plug_stream, _zone_stream, changed_keys,
                                      touched_sweeps, with_keys)


def newest_per(log: DataFrame, key: str) -> DataFrame:
    """The rows of each key's newest batch."""
    newest = log.groupBy(F.col(key).alias("_key")).agg(F.max("batch").alias("_batch"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("batch") == F.col("_batch"))
    return log.join(newest, same, "left_semi").drop("batch")


def _start(writer, available_now: bool):
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="6 hours")).start()


# ---------------------------------------------------------------- station versions

VALUES = "city STRING, state STRING, latitude DOUBLE, longitude DOUBLE, status STRING"
STATUS = "status STRING"


def _names(values: str) -> list[str]:
    return StructType.fromDDL(values).names


def version_starts(snapshots: DataFrame, values: str = VALUES) -> DataFrame:
    """(sid, values, valid_from): snapshots (sid, ts, values) that differ from the
    station's one before, NULL equal to NULL."""
    now = F.struct(*_names(values))
    before = F.lag(now).over(Window.partitionBy("sid").orderBy("ts"))
    return (snapshots.withColumn("before", before)
            .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(now))
            .select("sid", *_names(values), F.col("ts").alias("valid_from")))


def _version_log(spark: SparkSession, out: str, values: str) -> DataFrame:
    return read_written(spark, f"{out}/versions", f"sid STRING, {values}, valid_from TIMESTAMP, batch BIGINT")


def station_versions_of(spark: SparkSession, out: str) -> DataFrame:
    """The stored versions of every station with their validity periods; the
    current version has no end.  Stations without an id are left out."""
    following = F.lead("valid_from").over(Window.partitionBy("sid").orderBy("valid_from"))
    known = _version_log(spark, out, VALUES).where(F.col("sid").isNotNull())
    return newest_per(known, "sid").withColumn("valid_to", following)


def run_station_versions(stream: DataFrame, landed: Table, places: Table, out: str, checkpoint: str,
                         available_now: bool = True, index: Table | None = None, values: str = VALUES):
    """Keeps versions of every station in ``out`` as sweeps land; a version ends
    when one of ``values`` (names and types) changes.

    A batch rebuilds the snapshots of its sweeps.  If they are newer than all others,
    they are compared with each station's current version.  A page that lands late
    changes the snapshots of its own stations, and only their versions are worked
    out again.  Snapshots are stored last, so a batch that was cut off starts over.
    """
    spark = stream.sparkSession
    ensure_checkpoint_dir(spark)
    base, names = out.rstrip("/"), _names(values)

    def load(batch: DataFrame, batch_id: int) -> None:
        sweeps = touched_sweeps(batch)
        if not sweeps:
            return
        pages = for_sweeps(_now(landed), sweeps)
        idx = None if index is None else for_sweeps(_now(index), sweeps)
        rows = station_rows(station_occurrences(placed_zones(usable_landings(pages, idx), _now(places))))
        fresh = per_sweep_snapshots(rows).select("sid", "ts", *names).checkpoint()
        history = read_written(spark, f"{base}/snapshots", f"sid STRING, ts TIMESTAMP, {values}, sweep BIGINT").drop("sweep")
        touched = F.col("ts").isin(sweeps)
        newest = history.agg(F.max("ts")).first()[0]
        known = newest_per(_version_log(spark, base, values).where(F.col("batch") < batch_id), "sid")
        if newest is None or history.where(F.col("ts") >= F.lit(min(sweeps))).isEmpty():
            current = known.groupBy("sid").agg(F.max(F.struct("valid_from", *names)).alias("v")).select(
                "sid", F.col("v.valid_from").alias("ts"), *(F.col(f"v.{c}").alias(c) for c in names))
            added = version_starts(current.unionByName(fresh), values).where(F.col("valid_from").isin(sweeps)).checkpoint()
            changed = with_keys(known, added, "sid").unionByName(added)
        else:
            moved = changed_keys(history.where(touched), fresh, "sid").checkpoint()
            changed = version_starts(with_keys(history.where(~touched).unionByName(fresh), moved, "sid"), values)
        changed = changed.checkpoint()
        if not changed.isEmpty():
            changed.write.mode("overwrite").parquet(f"{base}/versions/batch={batch_id}")
        write_partitions(fresh.withColumn("sweep", F.unix_seconds("ts")), f"{base}/snapshots", ["sweep"])

    return _start(stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint), available_now)


def station_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every landed station as versions with validity periods, for reports as of
    any past sweep."""
    work = new_work_dir(spark, "station-versions")
    landed, index = _landed(spark, root, schemas.ZONE_STATION_FIELDS)
    _finish(run_station_versions(_zone_stream(spark, root), landed, lambda: read_table(spark, root, "places"),
                                 f"{work}/out", f"{work}/checkpoint", index=index))
    return station_versions_of(spark, f"{work}/out")


def status_changes_of(spark: SparkSession, out: str) -> DataFrame:
    """Where a station's status differs from the sweep before, from the versions
    that :func:`run_station_versions` keeps of the status alone."""
    along = Window.partitionBy("sid").orderBy("valid_from")
    return (newest_per(_version_log(spark, out, STATUS), "sid")
            .select("sid", F.col("valid_from").alias("sweep_ts"), F.lag("status").over(along).alias("old_status"),
                    F.col("status").alias("new_status"), F.row_number().over(along).alias("version"))
            .where("version > 1").drop("version"))


def stream_station_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Continuously emits a row whenever a landed station's status differs
    from its previous sweep."""
    work = new_work_dir(spark, "status-changes")
    landed, index = _landed(spark, root, schemas.ZONE_STATION_FIELDS)
    _finish(run_station_versions(_zone_stream(spark, root), landed, lambda: read_table(spark, root, "places"),
                                 f"{work}/out", f"{work}/checkpoint", index=index, values=STATUS))
    return status_changes_of(spark, f"{work}/out")


# ---------------------------------------------------------------- silent plugs

SWEEP_US = 6 * MICROS_PER_HOUR
MISSED = 2   # sweeps in a row without a reading that make a plug silent
_SPAN_DDL = "pid STRING, first_us BIGINT, last_us BIGINT"


def joined_spans(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of presence, joined where fewer than MISSED sweeps lie between them."""
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    opens = np.append(True, first[1:] // SWEEP_US - last[:-1] // SWEEP_US > MISSED)
    return first[opens], last[np.append(np.flatnonzero(opens)[1:] - 1, len(last) - 1)]


def plug_presence(readings: DataFrame) -> DataFrame:
    """Per plug, all its spans of presence whenever they change.  The spans are the
    plug's state in the query's checkpoint; a late reading may join two of them."""
    def update(key, frames, state):
        spans = [np.array(part, np.int64) for part in state.get] if state.exists else [np.empty(0, np.int64)] * 2
        before = spans
        for frame in frames:
            us = frame["us"].to_numpy()
            spans = joined_spans(np.append(spans[0], us), np.append(spans[1], us))
        if all(np.array_equal(a, b) for a, b in zip(before, spans)):
            return
        state.update(tuple(part.tolist() for part in spans))
        yield pd.DataFrame({"pid": key[0], "first_us": spans[0], "last_us": spans[1]})

    return readings.select("pid", F.unix_micros("ts").alias("us")).groupBy("pid").applyInPandasWithState(
        update, outputStructType=_SPAN_DDL, stateStructType="first ARRAY<BIGINT>, last ARRAY<BIGINT>", outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout)


def run_plug_presence(readings: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Stores the changed plugs' spans of presence below ``out`` after every batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch_id}")

    return _start(plug_presence(readings).writeStream.outputMode("update").foreachBatch(write)
                  .option("checkpointLocation", checkpoint), available_now)


def silent_plugs(spark: SparkSession, out: str, now: dt.datetime) -> DataFrame:
    """Alerts at the time ``now``: silences of at least two whole sweeps.

    A silence is open until its plug returns.  It shows as soon as its second sweep
    has passed, whether or not the plug is heard of again.
    """
    spans = newest_per(read_written(spark, out, f"{_SPAN_DDL}, batch BIGINT"), "pid")
    back = F.lead("first_us").over(Window.partitionBy("pid").orderBy("first_us"))
    raised = (F.floor(F.col("last_us") / F.lit(SWEEP_US)) + 1 + MISSED) * SWEEP_US
    return (spans.select("pid", "last_us", back.alias("back"), raised.alias("raised"))
            .where(F.timestamp_micros("raised") <= F.lit(now))
            .select("pid", F.timestamp_micros("last_us").alias("last_seen"), F.timestamp_micros("raised").alias("raised_at"),
                    F.timestamp_micros("back").alias("returned_at")))


def stream_silent_plugs(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of plugs that missed two sweeps in a row, cleared when they return."""
    work = new_work_dir(spark, "silent-plugs")
    readings = _plug_stream(spark, root).where(F.col("ts") < day_start(REPORT_AS_OF, -1))
    _finish(run_plug_presence(readings, f"{work}/out", f"{work}/checkpoint"))
    return silent_plugs(spark, f"{work}/out", utc_midnight(as_date(REPORT_AS_OF) + dt.timedelta(days=1)))


# ---------------------------------------------------------------- the same results in plain SQL

SILENT_PLUGS_SQL = """
WITH s AS (
  SELECT pid, CAST(floor(epoch_us(ts) / 21600000000) AS BIGINT) AS sweep, min(ts) AS first, max(ts) AS last
  FROM plug WHERE ts < TIMESTAMPTZ '2024-02-15 00:00:00+00' GROUP BY ALL),
n AS (SELECT *, lead(sweep) OVER w AS next_sweep, lead(first) OVER w AS next_first FROM s WINDOW w AS (PARTITION BY pid ORDER BY sweep))
SELECT pid, last AS last_seen, to_timestamp((sweep + 3) * 21600) AS raised_at, next_first AS returned_at
FROM n WHERE coalesce(next_sweep, CAST(epoch(TIMESTAMPTZ '2024-02-15 00:00:00+00') AS BIGINT) // 21600) - sweep > 2
"""

"""Data-quality jobs on the plug history: de-duplication, quarantine,
retention, status spellings and sampling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope import schemas
from plugscope.functions.calendar import day_start, utc_date
from plugscope.functions.status import VALID_PLUG_STATUSES, canonical_status
from plugscope.operators.ordered import tasks_for
from plugscope.session import new_work_dir
from plugscope.sources import tables
from plugscope.sources.tables import read_table

QUARANTINE_AS_OF = dt.date(2024, 2, 14)
RETAIN_AS_OF = dt.date(2024, 2, 14)
RETAIN_DAYS = 30
MAX_POWER_KW = 1000.0
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240214


def dedupe(plug: DataFrame) -> DataFrame:
    """Exact repeated rows removed (all seven columns, NULLs equal).

    Tasks get a stretch of time each.  Repeats meet there, and each task has few
    reading dates, so the result can be written by date as it is.
    """
    rows = plug.select(*schemas.PLUG_COLUMNS)
    return rows.repartitionByRange(tasks_for(rows), "ts", "pid").distinct()


def dedupe_plug_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Removes exact repeated plug rows and writes the history partitioned by
    reading date; returns the written rows."""
    out = out or new_work_dir(spark, "plug-dedup")
    (dedupe(read_table(spark, root, "plug")).withColumn("dt", utc_date("ts")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(out))
    return tables.read_written(spark, out, schemas.PLUG_TABLE_DDL)


def quarantine_reason(as_of: dt.date = QUARANTINE_AS_OF):
    """First failing check of a reading: 'status', 'future', 'power' or NULL."""
    horizon = day_start(as_of + dt.timedelta(days=2))
    status_ok = F.coalesce(F.col("plug_status").isin(*VALID_PLUG_STATUSES), F.lit(False))
    power_ok = F.coalesce((F.col("power") > 0) & (F.col("power") <= F.lit(MAX_POWER_KW)), F.lit(False))
    return (F.when(~status_ok, F.lit("status"))
            .when(F.col("ts") > horizon, F.lit("future"))
            .when(~power_ok, F.lit("power")))


def quarantine(plug: DataFrame, as_of: dt.date = QUARANTINE_AS_OF) -> DataFrame:
    return plug.withColumn("reason", quarantine_reason(as_of))


def quarantine_plug_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Splits plug history into clean readings and quarantined ones with the
    reason; writes both tables and returns the quarantined rows."""
    out = (out or new_work_dir(spark, "plug-quarantine")).rstrip("/")
    marked = quarantine(read_table(spark, root, "plug")).withColumn("dt", utc_date("ts"))
    kind = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    # One pass over the history writes both tables: kind=clean and kind=quarantine.
    (tables.rebalanced(marked.withColumn("kind", kind), ["kind", "dt"])
     .write.mode("overwrite").partitionBy("kind", "dt").parquet(out))
    written = tables.read_written(spark, out, f"{schemas.PLUG_TABLE_DDL}, reason STRING, kind STRING")
    return written.where("kind = 'quarantine'").select(*schemas.PLUG_COLUMNS, "reason")


def retain_days(plug: DataFrame, days: int = RETAIN_DAYS, as_of: dt.date | str | None = None) -> DataFrame:
    """Readings dated (UTC) on or after ``as_of - days``; later rows stay."""
    return plug.where(F.col("ts") >= day_start(as_of, days))


def retain_plug_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keeps the last 30 days of plug history and writes them as the retained
    table partitioned by date.  ``out`` may hold an earlier history: its older
    dates are removed."""
    out = out or new_work_dir(spark, "plug-retained")
    kept = retain_days(read_table(spark, root, "plug"), RETAIN_DAYS, RETAIN_AS_OF)
    tables.replace_table(kept.withColumn("dt", utc_date("ts")), out, ["dt"])
    return tables.read_written(spark, out, schemas.PLUG_TABLE_DDL)


def status_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Raw status spellings in plug and station with counts and canonical form."""
    plug = read_table(spark, root, "plug").select(F.lit("plug").alias("source"), F.col("plug_status").alias("raw"))
    station = read_table(spark, root, "station").select(F.lit("station").alias("source"), F.col("status").alias("raw"))
    counts = plug.unionByName(station).groupBy("source", "raw").agg(F.count(F.lit(1)).alias("rows"))
    canon = canonical_status("raw")
    return counts.select("source", "raw", "rows", canon.alias("canonical"),
                         (F.col("raw").isNotNull() & (F.col("raw") != canon)).alias("differs"))


def sample_plug_readings(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                         seed: int = SAMPLE_SEED) -> DataFrame:
    """A uniform Bernoulli sample of plug readings (each row kept independently)."""
    return read_table(spark, root, "plug").sample(withReplacement=False, fraction=fraction, seed=seed)


# ---------------------------------------------------------------- the same results in plain SQL

DEDUPED_READINGS_SQL = """
SELECT DISTINCT pid, plug_status, current, power, format, station_id, ts FROM plug
"""

QUARANTINED_READINGS_SQL = """
SELECT * FROM (
  SELECT pid, plug_status, current, power, format, station_id, ts,
         CASE WHEN plug_status IS NULL OR plug_status NOT IN ('AVAILABLE', 'CHARGING', 'OUT_OF_ORDER', 'UNKNOWN')
                THEN 'status'
              WHEN ts > TIMESTAMPTZ '2024-02-16 00:00:00+00' THEN 'future'
              WHEN power IS NULL OR power <= 0 OR power > 1000 THEN 'power' END AS reason
  FROM plug) x WHERE reason IS NOT NULL
"""

RETAINED_READINGS_SQL = """
SELECT pid, plug_status, current, power, format, station_id, ts FROM plug
WHERE ts >= TIMESTAMPTZ '2024-01-15 00:00:00+00'
"""

STATUS_SPELLINGS_SQL = """
WITH raw AS (SELECT 'plug' AS source, plug_status AS raw FROM plug
             UNION ALL SELECT 'station' AS source, status AS raw FROM station)
SELECT source, raw, CAST(count(*) AS BIGINT) AS rows,
       upper(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')) AS canonical,
       raw IS NOT NULL AND raw <> upper(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')) AS differs
FROM raw GROUP BY source, raw
"""

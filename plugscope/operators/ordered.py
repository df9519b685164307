"""Sequence scans: status transitions and runs over each plug's readings.

A window over a plug sorts its whole history in one task.  That suits most plugs,
but not one with a large share of all readings.  The readings of such busy plugs
are dealt by plug and day: windows see one day of one plug, and only the ends of
the days are then joined up along the plug.  Exact repeats meet in one task either
way, where they are dropped without a shuffle of their own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugscope.functions.calendar import utc_date

SEQ_COLUMNS = ["pid", "ts", "plug_status", "station_id", "current", "power", "format"]
PERIOD_COLUMNS = SEQ_COLUMNS[:4]
ROWS_PER_TASK = 500_000
BUSY_PARTS = 50
MOST_BUSY = 1000
FIRST_DAY = "0001-01-01"


def _order(columns: Sequence[str] = SEQ_COLUMNS):
    """The sequence order, then the remaining columns to make it complete."""
    return [F.col("ts").asc(), *(F.col(c).asc_nulls_first() for c in columns[2:])]


def tasks_for(rows: DataFrame, count: int | None = None) -> int:
    """Tasks that get about ROWS_PER_TASK of ``rows`` each, and at least one for each core.
    The rows are counted unless their ``count`` is given.

    Left to itself Spark sizes tasks by their compressed bytes.  Readings compress so
    well that a task would then sort many millions of them.
    """
    count = rows.count() if count is None else count
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(count / ROWS_PER_TASK))


def tasks_and_busy(rows: DataFrame, key: str) -> tuple[int, Column]:
    """Tasks for ``rows``, and whether ``key`` is busy, so that its time must be cut up.

    All rows of a key can lie in one task while they are at most one of BUSY_PARTS of a
    task's share.  Busy keys are few and are listed by value; if there are more than
    MOST_BUSY, every key counts as busy.  The one with the most rows always does: with an
    empty list the cuts would be a constant, and Spark would deal the rows a second time.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    top = (counts.select(F.col(key).alias("key"), "n", counts.agg(F.sum("n")).scalar().alias("total"))
           .orderBy(F.desc("n")).limit(MOST_BUSY + 1).collect())
    total = top[0].total if top else 0
    tasks = tasks_for(rows, total)
    busy = [r.key for r in top if r.n * tasks * BUSY_PARTS > total] or [r.key for r in top[:1]]
    if len(busy) > MOST_BUSY:
        return tasks, F.lit(True)
    return tasks, F.coalesce(F.col(key).isin([b for b in busy if b is not None]), F.lit(None in busy))


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many tasks as they need."""
    return rows.repartition(tasks_for(rows), *keys)


def daily_sequences(readings: DataFrame, tasks: int | None = None, busy: Column | None = None,
                    columns: Sequence[str] = SEQ_COLUMNS) -> DataFrame:
    """Distinct readings (by ``columns``), dealt to ``tasks``, or to as many as they need, by plug and ``day``.

    That is the UTC day for ``busy`` plugs, or for all if it is not given; the readings of
    other plugs stay together and have none (NULL).
    """
    day = utc_date("ts")
    if busy is not None:
        # Readings without a time come before all others.
        day = F.when(busy, F.coalesce(day, F.to_date(F.lit(FIRST_DAY))))
    rows = readings.select(*columns, day.alias("day"))
    return rows.repartition(tasks or tasks_for(readings), "pid", "day").distinct()


ALONG_PLUG = ["pid", "edge", "inside"]


def _by_edge(rows: DataFrame, edge: Column, tasks: int) -> DataFrame:
    """``rows`` dealt to ``tasks`` by ALONG_PLUG: those that are an ``edge`` of a day
    together for each plug, the others, which lie ``inside`` a day, by plug and day."""
    return (rows.withColumn("edge", edge).withColumn("inside", F.when(~F.col("edge"), F.col("day")))
            .repartition(tasks, *ALONG_PLUG))


def transition_counts(readings: DataFrame) -> DataFrame:
    """Per (pid, from_status, to_status): transitions ``n`` between consecutive
    distinct readings (exact repeats count once)."""
    tasks, busy = tasks_and_busy(readings, "pid")
    day = Window.partitionBy("pid", "day").orderBy(*_order())
    seen = daily_sequences(readings, tasks, busy).select(
        "pid", "day", F.lag("plug_status").over(day).alias("from_status"), F.col("plug_status").alias("to_status"),
        (F.row_number().over(day) == 1).alias("opens"), F.lead(F.lit(1)).over(day).isNull().alias("closes"))
    counts = _by_edge(seen.groupBy(*seen.columns).agg(F.count(F.lit(1)).alias("n")), F.col("opens") | F.col("closes"), tasks)
    # The row before a day's first is the last of the plug's day before.
    before = F.lag(F.struct("to_status")).over(Window.partitionBy(*ALONG_PLUG).orderBy("day", "closes"))
    joined = counts.withColumn("before", before).where(~F.col("opens") | F.col("before").isNotNull())
    start = F.when(F.col("opens"), F.col("before.to_status")).otherwise(F.col("from_status"))
    return joined.groupBy("pid", start.alias("from_status"), "to_status").agg(F.sum("n").cast("long").alias("n"))


def status_runs(readings: DataFrame, status: str) -> DataFrame:
    """Maximal runs of consecutive distinct readings with ``status`` per pid:
    pid, start_ts, end_ts, readings (exact repeats count once)."""
    tasks, busy = tasks_and_busy(readings, "pid")
    hit = F.coalesce(F.col("plug_status") == status, F.lit(False))
    whole_day = Window.partitionBy("pid", "day")
    so_far = whole_day.orderBy(*_order()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    other = (~hit).cast("long")
    seen = daily_sequences(readings, tasks, busy).select(
        "pid", "day", F.when(hit, F.col("ts")).alias("ts"), hit.alias("hit"),
        F.sum(other).over(so_far).alias("breaks"), F.sum(other).over(whole_day).alias("day_breaks"))
    # One row for each run of a day, and one for the day's end.
    closes = F.col("breaks") == F.col("day_breaks")
    parts = (seen.groupBy("pid", "day", "breaks", "day_breaks")
             .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count_if("hit").alias("readings"))
             .where((F.col("readings") > 0) | closes))
    along = Window.partitionBy(*ALONG_PLUG).orderBy("day", "breaks")
    goes_on = (F.col("breaks") == 0) & (F.lag("readings", 1, 0).over(along) > 0)
    numbered = _by_edge(parts, (F.col("breaks") == 0) | closes, tasks).withColumn("new", (~goes_on).cast("long")).withColumn(
        "run", F.sum("new").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy(*ALONG_PLUG, "run")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 F.sum("readings").cast("long").alias("readings"))
            .where(F.col("readings") > 0).select("pid", "start_ts", "end_ts", "readings"))


def status_periods(readings: DataFrame, *statuses: str) -> DataFrame:
    """Maximal runs of consecutive distinct readings with one of ``statuses`` per pid,
    from their first reading to the plug's next one after the run.

    Columns: pid, plug_status, station_id (of the first reading), start_ts, next_ts (NULL
    if the plug reports nothing after the run) and last_ts (the plug's last reading).
    """
    readings = readings.where(F.col("pid").isNotNull())
    tasks, busy = tasks_and_busy(readings, "pid")
    whole_day = Window.partitionBy("pid", "day")
    day = whole_day.orderBy(*_order(PERIOD_COLUMNS))
    status = F.struct("plug_status")   # never NULL itself, unlike the status
    # Readings that differ in other columns alone follow each other and change no period.
    rows = daily_sequences(readings, tasks, busy, PERIOD_COLUMNS).select(
        "*", F.lag(status).over(day).alias("before"), F.lead(F.lit(1)).over(day).isNull().alias("closes"))
    opens = F.col("before").isNull()
    changes = ~opens & ~F.col("before").eqNullSafe(status)
    # Where runs start, seen from their own day; the first row of a day may go on with a run.
    seen = (rows.where(opens | changes | F.col("closes"))
            .withColumns({"opens": opens, "changes": changes, "day_end": F.max("ts").over(whole_day)}))
    starts = seen.where(F.col("opens") | F.col("changes")).withColumn("next_here", F.lead("ts").over(day))
    # What the other days of a busy plug add: one row for each day.
    along = Window.partitionBy("pid").orderBy("day")
    back = Window.partitionBy("pid").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (seen.where(F.col("day").isNotNull()).groupBy("pid", "day").agg(
                F.min(F.when(F.col("opens"), F.col("ts"))).alias("first_ts"), F.max(F.when(F.col("opens"), status)).alias("first"),
                F.max(F.when(F.col("closes"), status)).alias("last"), F.max("ts").alias("day_end"),
                F.min(F.when(F.col("changes"), F.col("ts"))).alias("change")).repartition(tasks, "pid")
            .withColumn("goes_on", F.coalesce(F.lag("last").over(along).eqNullSafe(F.col("first")), F.lit(False)))
            .withColumn("change", F.when(F.col("goes_on"), F.col("change")).otherwise(F.col("first_ts")))
            .select("pid", "day", "goes_on", F.max("day_end").over(Window.partitionBy("pid")).alias("last_ts"),
                    F.last("change", True).over(back).alias("next_day")))
    return (starts.where(F.col("plug_status").isin(*statuses) & F.col("ts").isNotNull()).join(days, ["pid", "day"], "left")
            .where(F.col("changes") | ~F.coalesce("goes_on", F.lit(False)))
            .select("pid", "plug_status", "station_id", F.col("ts").alias("start_ts"),
                    F.coalesce("next_here", "next_day").alias("next_ts"), F.coalesce("last_ts", "day_end").alias("last_ts")))

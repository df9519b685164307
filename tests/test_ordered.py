"""Sequence scans against a brute-force scan, with one plug holding most rows
so that its history spans many partitions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from plugscope.operators import ordered
from plugscope.operators.ordered import status_runs, transition_counts

STATUSES = ["AVAILABLE", "CHARGING", "CHARGING", None, "OUT_OF_ORDER", "charging"]


def _made_up_readings(seed: int):
    # Made-up readings: plug "hot" has most rows; equal timestamps and NULL statuses included.
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for pid, n in (("hot", 600), ("a", 7), ("b", 1), ("c", 40)):
        for _ in range(n):
            ts = base + dt.timedelta(hours=6 * rnd.randrange(200))
            rows.append((pid, ts, rnd.choice(STATUSES), rnd.choice(["s1", "s2"])))
    return sorted(set(rows), key=lambda r: (r[0], r[1], (r[2] is not None, r[2] or ""), r[3]))


def _brute(rows):
    pairs, runs = {}, []
    for prev, cur in zip(rows, rows[1:]):
        if prev[0] == cur[0]:
            key = (cur[0], prev[2], cur[2])
            pairs[key] = pairs.get(key, 0) + 1
    current = None
    for i, r in enumerate(rows):
        hit = r[2] == "CHARGING"
        same = i > 0 and rows[i - 1][0] == r[0]
        if hit and current is not None and same and rows[i - 1][2] == "CHARGING":
            current[2] = r[1]
            current[3] += 1
        elif hit:
            current = [r[0], r[1], r[1], 1]
            runs.append(current)
    return pairs, sorted(tuple(x) for x in runs)


@pytest.mark.parametrize("parts", [1, 50])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_scans_match_brute_force(spark, monkeypatch, seed, parts):
    monkeypatch.setattr(ordered, "BUSY_PARTS", parts)   # at 1 only the plug "hot" is busy
    rows = _made_up_readings(seed)
    schema = "pid STRING, ts TIMESTAMP, plug_status STRING, station_id STRING"
    # Exact repeats of some rows: the scans must count them once.
    df = spark.createDataFrame(rows + rows[::5], schema).select(
        "*", F.lit("AC").alias("current"), F.lit(22.0).alias("power"), F.lit(None).cast("string").alias("format"))
    want_pairs, want_runs = _brute(rows)
    got_pairs = {(r["pid"], r["from_status"], r["to_status"]): r["n"]
                 for r in transition_counts(df).collect()}
    assert got_pairs == want_pairs
    got_runs = sorted((r["pid"], r["start_ts"].astimezone(dt.timezone.utc), r["end_ts"].astimezone(dt.timezone.utc),
                       r["readings"]) for r in status_runs(df, "CHARGING").collect())
    assert got_runs == want_runs


def test_hot_plug_spans_partitions(spark):
    rows = _made_up_readings(4)
    df = spark.createDataFrame(rows, "pid STRING, ts TIMESTAMP, plug_status STRING, station_id STRING").select(
        "*", F.lit("AC").alias("current"), F.lit(22.0).alias("power"), F.lit("CABLE").alias("format"))
    from plugscope.operators.ordered import daily_sequences
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would be put together
    try:
        parts = (daily_sequences(df).where(F.col("pid") == "hot")
                 .select(F.spark_partition_id().alias("p")).distinct().count())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert parts >= 3


def test_only_busy_plugs_are_cut_into_days(spark, monkeypatch):
    monkeypatch.setattr(ordered, "BUSY_PARTS", 1)
    df = spark.createDataFrame(_made_up_readings(4), "pid STRING, ts TIMESTAMP, plug_status STRING, station_id STRING").select(
        "*", F.lit("AC").alias("current"), F.lit(22.0).alias("power"), F.lit("CABLE").alias("format"))
    tasks, busy = ordered.tasks_and_busy(df, "pid")
    days = {r.pid: r.days for r in ordered.daily_sequences(df, tasks, busy).groupBy("pid").agg(F.count_distinct("day").alias("days")).collect()}
    assert days.pop("hot") > 40 and days == {"a": 0, "b": 0, "c": 0}


@pytest.mark.parametrize("parts", [0.01, 50])
def test_readings_without_plug_time_or_status(spark, monkeypatch, parts):
    monkeypatch.setattr(ordered, "BUSY_PARTS", parts)
    at = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 10)]
    rows = [("a", t, "AVAILABLE") for t in at] + [
        (None, at[0], "AVAILABLE"), (None, at[1], "CHARGING"), ("n", None, "CHARGING"), ("n", at[0], "CHARGING"), ("n", at[8], None), ("n", at[8], None)]
    df = spark.createDataFrame(rows, "pid STRING, ts TIMESTAMP, plug_status STRING").select(
        "*", *(F.lit(None).cast("string").alias(c) for c in ("station_id", "current", "power", "format")))
    assert {tuple(r) for r in transition_counts(df).collect()} == {
        ("a", "AVAILABLE", "AVAILABLE", 8), (None, "AVAILABLE", "CHARGING", 1), ("n", "CHARGING", "CHARGING", 1), ("n", "CHARGING", None, 1)}
    assert {(r.pid, r.start_ts.astimezone(dt.timezone.utc), r.readings) for r in status_runs(df, "CHARGING").collect()} == {(None, at[1], 1), ("n", at[0], 2)}


def test_expand_range_spreads_chunks(spark):
    from plugscope.operators.ranges import expand_range
    df = spark.createDataFrame([("a", 25), ("b", 0), ("c", 7), ("d", None)], "k STRING, n BIGINT")
    got = sorted(tuple(r) for r in expand_range(df, "n", "i", keys=["k"], chunk=4).collect())
    assert got == sorted([("a", i) for i in range(1, 26)] + [("c", i) for i in range(1, 8)])

"""The work of one task stays bounded, however many rows a table has."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from plugscope import schemas
from plugscope.operators import nearest, ordered
from plugscope.plans import demand, history, quality

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
POINT = "sid STRING, latitude DOUBLE, longitude DOUBLE"


@pytest.fixture()
def readings(spark, monkeypatch):
    """300 made-up readings of 10 plugs, of which a task may have 20."""
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 20)
    statuses = ["CHARGING", "CHARGING", "OUT_OF_ORDER", None]
    rows = [(f"p{i % 10}", statuses[i // 10 % 4], "AC", 11.0, None, "s", START + dt.timedelta(hours=i)) for i in range(300)]
    return spark.createDataFrame(rows, schemas.PLUG_TABLE_DDL)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_audit_searches_no_farther_than_a_site(spark, readings, monkeypatch):
    asked = []
    search = nearest.nearest
    monkeypatch.setattr(demand, "nearest", lambda *a, **k: asked.append(k["levels"]) or search(*a, **k))
    legacy = spark.createDataFrame([(1, 0.5, 50.0, 8.0, None, 1, START + dt.timedelta(hours=9), 2),
                                    (2, 0.5, 10.0, 8.0, None, 1, START, 2)], schemas.LEGACY_PAGES_DDL)
    station = spark.createDataFrame([("s", "DE", "X", "S", 50.005, 8.0, None)], schemas.STATION_TABLE_DDL)
    got = demand.utilization_audit(legacy, station, readings, radius=0.0051).collect()
    assert [(r.legacy_id, r.plugs, r.charging) for r in got] == [(1, 10, 10)]
    assert max(asked[0]) < 0.0052


def test_targets_of_a_cell_come_in_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_LENGTH", 4)
    block = spark.range(10).select(F.lit(0).alias("_c0"), F.lit(0).alias("_c1"), (F.col("id") / 10).alias("_t0"), F.lit(0.5).alias("_t1"))
    assert sorted(len(r["_near"]) for r in nearest._lists(block, ["_c0", "_c1"]).collect()) == [2, 4, 4]


def test_few_points_are_searched_by_many_tasks(spark, capsys):
    points = spark.createDataFrame([("a", 50.0, 8.0)], POINT)
    found = nearest.nearest(points, points.withColumnRenamed("sid", "near"), key=["sid"], rank=["near"], target_lat="latitude",
                            target_lon="longitude", levels=[512.0])
    assert "REPARTITION_BY_NUM" in _plan(found, capsys)


def test_nearest_on_the_sphere_among_stations_at_one_point(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_LENGTH", 4)
    free = spark.createDataFrame([(f"f{i:02}", 50.0 + i // 20, 8.0) for i in range(60)], POINT).withColumnRenamed("sid", "free_sid")
    busy = spark.createDataFrame([("a", 50.1, 8.0), ("b", 51.9, 8.0), ("c", -50.0, 8.0)], POINT)
    found = nearest.nearest_on_sphere(busy, free, key=["sid"], rank=["free_sid"]).collect()
    assert {r.sid: r.free_sid for r in found} == {"a": "f00", "b": "f40", "c": "f00"}


@pytest.mark.parametrize("scan", [ordered.transition_counts, lambda r: ordered.status_runs(r, "CHARGING"), lambda r: ordered.status_periods(r, "CHARGING"), history.latest_plug_rows, quality.dedupe])
def test_readings_are_dealt_by_number(readings, capsys, scan):
    plan = _plan(scan(readings), capsys)
    assert ", 15), REPARTITION_BY_NUM" in plan, plan


@pytest.mark.parametrize("scan", [ordered.transition_counts, lambda r: ordered.status_runs(r, "CHARGING"), lambda r: ordered.status_periods(r, "CHARGING")])
def test_days_are_joined_up_by_as_many_tasks(readings, capsys, scan):
    by_number = re.findall(r"hashpartitioning\(([^()]*), 15\), REPARTITION_BY_NUM", _plan(scan(readings), capsys))
    assert {re.sub(r"#\d+", "", keys) for keys in by_number} in ({"pid, day", "pid, edge, inside"}, {"pid, day", "pid"})


def test_duplicates_are_dropped_in_one_shuffle(readings, capsys):
    assert _plan(quality.dedupe(readings.unionByName(readings)), capsys).count("Exchange") == 1
    assert quality.dedupe(readings.unionByName(readings)).count() == 300


def test_periods_of_two_statuses_in_one_pass(readings):
    both = ordered.status_periods(readings, "CHARGING", "OUT_OF_ORDER")
    each = [ordered.status_periods(readings, s) for s in ("CHARGING", "OUT_OF_ORDER")]
    assert both.count() == 10 * 15
    assert both.exceptAll(each[0].unionByName(each[1])).isEmpty()


def test_capacity_looks_at_dealt_readings(spark, readings, capsys, tmp_path):
    readings.write.parquet(f"{tmp_path}/plug.parquet")
    station = spark.createDataFrame([("s", "DE", "X", "S", 50.0, 8.0, None)], schemas.STATION_TABLE_DDL)
    station.write.parquet(f"{tmp_path}/station.parquet")
    got = history.city_charging_capacity(spark, str(tmp_path))
    assert ", 15), REPARTITION_BY_NUM" in _plan(got, capsys)
    assert [tuple(r) for r in got.collect()] == [("X", 10, 0, 110.0, 11.0)]

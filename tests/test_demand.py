"""Loads, sessions, outages and the legacy audit against plain SQL, on stored and
on made-up readings with ties, gaps and a busy station."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from plugscope import schemas
from plugscope.operators import ordered
from plugscope.operators.ordered import status_periods
from plugscope.plans import demand
from tests.compare import check_against_sql
from tests.conftest import duck

CASES = [
    (demand.peak_charging_load_per_city, demand.PEAK_LOAD_SQL),
    (demand.charging_session_durations_per_city, demand.SESSION_DURATIONS_SQL),
    (demand.plug_outage_impact, demand.OUTAGE_IMPACT_SQL),
    (demand.legacy_utilization_audit, demand.UTILIZATION_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    check_against_sql(job(spark, root), duck(root), sql)


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory, sf001):
    """A made-up history: few plugs, most at one station, that change all the time."""
    r, root = random.Random(8), str(tmp_path_factory.mktemp("busy"))
    start = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    stations = ["a"] * 8 + ["b", "c"]
    rows = [(f"p{r.randrange(12)}", r.choice(["CHARGING"] * 3 + ["OUT_OF_ORDER"] * 2 + ["AVAILABLE", None]), "AC",
             r.choice([22.0, 11000.0, None, float("nan"), -1.0]), None, r.choice(stations),
             start + dt.timedelta(hours=r.randrange(13 * 24))) for _ in range(4000)]
    spark.createDataFrame(rows, schemas.PLUG_TABLE_DDL).write.parquet(f"{root}/plug.parquet")
    sites = [("a", "DE", "X", "S", 50.0, 8.0, None), ("a", "DE", None, "S", 50.0, 8.0, None), ("b", "DE", "X", "S", 50.001, 8.0, None)]
    spark.createDataFrame(sites, schemas.STATION_TABLE_DDL).write.parquet(f"{root}/station.parquet")
    fetched = [(i, r.random(), 50.0 + r.choice([0, 0.0004, 0.0006, 0.3]), r.choice([8.0, None]), None, 1,
                start + dt.timedelta(hours=r.randrange(15 * 24)), 9) for i in range(60)]
    spark.createDataFrame(fetched, schemas.LEGACY_PAGES_DDL).write.parquet(f"{root}/legacy_pages.parquet")
    return root


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_busy_station(spark, busy, job, sql):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("plug", "station", "legacy_pages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{busy}/{t}.parquet/*.parquet')")
    check_against_sql(job(spark, busy), con, sql)


def test_period_without_a_later_reading_is_open(spark):
    at = [dt.datetime(2024, 1, d, h) for d, h in ((1, 6), (1, 12), (3, 0), (9, 0))]
    rows = [("p", s, None, None, None, "s", t) for s, t in zip(["AVAILABLE", "CHARGING", "CHARGING", "CHARGING"], at)]
    got = status_periods(spark.createDataFrame(rows, schemas.PLUG_TABLE_DDL), "CHARGING").collect()
    assert [(g.start_ts, g.next_ts, g.last_ts) for g in got] == [(at[1], None, at[3])]


@pytest.mark.parametrize("parts", [0.01, 1, 50])
def test_periods_do_not_depend_on_how_plugs_are_dealt(spark, busy, monkeypatch, parts):
    # Made-up gaps: readings without a plug, a time or a station.
    plug = spark.read.parquet(f"{busy}/plug.parquet").withColumns({
        "pid": F.when(F.hash("ts", "pid") % 9 != 0, F.col("pid")), "station_id": F.when(F.hash("pid", "ts") % 7 != 0, F.col("station_id")),
        "ts": F.when(F.hash("pid", "ts", "plug_status") % 50 != 0, F.col("ts"))}).localCheckpoint()
    monkeypatch.setattr(ordered, "MOST_BUSY", 0)
    by_day = status_periods(plug, "CHARGING", "OUT_OF_ORDER").localCheckpoint()
    monkeypatch.setattr(ordered, "MOST_BUSY", 1000)
    monkeypatch.setattr(ordered, "BUSY_PARTS", parts)
    got = status_periods(plug, "CHARGING", "OUT_OF_ORDER").localCheckpoint()
    assert got.count() == by_day.count() > 1000
    assert got.exceptAll(by_day).isEmpty()
    assert got.where("pid IS NULL OR start_ts IS NULL").isEmpty()


def test_periods_read_only_what_they_need(spark, busy, capsys):
    status_periods(spark.read.parquet(f"{busy}/plug.parquet"), "CHARGING").explain()
    plan = capsys.readouterr().out
    assert "station_id" in plan and "power" not in plan and "format#" not in plan

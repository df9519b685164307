"""The dashboard reports: plain SQL on DuckDB over the data sets and a hand-worked
golden case with ties, window edges, NULLs, a zero denominator and orphans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plugscope.plans import reports
from tests.compare import assert_same_rows, check_against_sql, rows_of
from tests.conftest import duck

CASES = [
    (reports.station_status_summary, reports.STATION_STATUS_SUMMARY_SQL),
    (reports.stations_per_city, reports.STATIONS_PER_CITY_SQL),
    (reports.stations_per_state, reports.STATIONS_PER_STATE_SQL),
    (reports.plug_usage_per_station, reports.PLUG_USAGE_SQL),
    (reports.utilization_per_city, reports.UTILIZATION_PER_CITY_SQL),
    (reports.utilization_per_state, reports.UTILIZATION_PER_STATE_SQL),
    (reports.lookup_station, reports.LOOKUP_STATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd", "sf0001"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    check_against_sql(job(spark, root), duck(root), sql)


def test_regional_reports_are_ordered(spark, sf001):
    rows = reports.utilization_per_city(spark, sf001).collect()
    totals = [r["avg_total_plug"] for r in rows]
    non_null = [t for t in totals if t is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert all(t is None for t in totals[len(non_null):])
    totals = [r["total_station"] for r in reports.stations_per_state(spark, sf001).collect()]
    assert totals == sorted(totals, reverse=True)


@pytest.fixture(scope="module")
def golden(spark):
    station = spark.createDataFrame(
        [("s1", "DE", "A", "X", 48.0, 9.0, "AVAILABLE"),
         ("s2", "DE", "A", "X", 49.0, 10.0, "CHARGING"),
         ("s3", "DE", "A", "Y", 53.0, 11.0, "OFFLINE"),   # same city name in another state
         ("s4", "DE", "B", "Y", 52.0, 13.0, None),
         ("s5", "DE", "C", "Z", 50.0, 8.0, "AVAILABLE")],  # no reading inside the window
        "sid STRING, country STRING, city STRING, state STRING, latitude DOUBLE, longitude DOUBLE, status STRING")

    def t(s):
        return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)

    plug = spark.createDataFrame(
        [("p1", "AVAILABLE", "s1", t("2024-01-29 00:00:00")),   # first instant of the window
         ("p1", "CHARGING", "s1", t("2024-01-30 06:00:00")),    # 50/50: counts as both
         ("p2", "CHARGING", "s2", t("2024-01-29 06:00:00")),
         ("p2", "CHARGING", "s2", t("2024-01-29 12:00:00")),
         ("p2", "AVAILABLE", "s1", t("2024-01-30 06:00:00")),   # moved; the greatest id (s2) wins
         ("p3", "OFFLINE", "s3", t("2024-01-31 06:00:00")),     # after as_of: still counted
         ("p4", None, "s4", t("2024-01-30 06:00:00")),          # zero denominator
         ("p5", "CHARGING", "s5", t("2024-01-28 23:59:59")),    # one second too old
         ("p6", "CHARGING", "s9", t("2024-01-30 06:00:00"))],   # orphan: lost in the left join
        "pid STRING, plug_status STRING, station_id STRING, ts TIMESTAMP")
    return station, plug


def _rows(df):
    return rows_of(df.collect(), df.columns)


def test_golden_status_summary(golden):
    station, _ = golden
    got = _rows(reports.status_summary(station))
    want = [("AVAILABLE", 2), ("CHARGING", 1), ("OFFLINE", 1), (None, 1), ("total", 5)]
    assert_same_rows(got, want, ["status", "station_number"])


def test_golden_stations_per_region(golden):
    station, _ = golden
    cols = ["r", "lat", "lon", "a", "c", "t", "u"]
    assert_same_rows(_rows(reports.stations_per_region(station, "city")),
                     [("A", 50.0, 10.0, 1, 1, 3, 1 / 3), ("B", 52.0, 13.0, 0, 0, 1, 0.0),
                      ("C", 50.0, 8.0, 1, 0, 1, 0.0)], cols)
    assert_same_rows(_rows(reports.stations_per_region(station, "state")),
                     [("X", 48.5, 9.5, 1, 1, 2, 0.5), ("Y", 52.5, 12.0, 0, 0, 2, 0.0),
                      ("Z", 50.0, 8.0, 1, 0, 1, 0.0)], cols)


def test_golden_plug_usage(golden):
    _, plug = golden
    got = _rows(reports.station_plug_usage(plug, days=1, as_of=dt.date(2024, 1, 30)))
    want = [("s1", 1, 1, 1), ("s2", 0, 1, 1), ("s3", 0, 0, 1), ("s4", 0, 0, 0), ("s9", 0, 1, 1)]
    assert_same_rows(got, want, ["s_id", "a", "c", "t"])


def test_golden_average_utilization(golden):
    station, plug = golden
    cols = ["r", "lat", "lon", "a", "c", "t", "u"]
    city = reports.average_utilization(station, plug, "city", 1, dt.date(2024, 1, 30))
    assert_same_rows(_rows(city), [("A", 50.0, 10.0, 1, 2, 3, 2 / 3), ("B", 52.0, 13.0, 0, 0, 0, None),
                                   ("C", 50.0, 8.0, None, None, None, None)], cols, ordered=True)
    state = reports.average_utilization(station, plug, "state", 1, dt.date(2024, 1, 30))
    assert_same_rows(_rows(state), [("X", 48.5, 9.5, 1, 2, 2, 1.0), ("Y", 52.5, 12.0, 0, 0, 1, 0.0),
                                    ("Z", 50.0, 8.0, None, None, None, None)], cols, ordered=True)


def test_empty_station_table_gives_total_row(spark, golden):
    station, _ = golden
    got = _rows(reports.status_summary(station.where(F.lit(False))))
    assert got == [("total", 0)]


def test_region_must_be_city_or_state(golden):
    station, _ = golden
    with pytest.raises(ValueError):
        reports.stations_per_region(station, "city; DROP TABLE station")


def test_trailing_window_prunes_by_timestamp(spark, sf001):
    plan = reports.utilization_per_city(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_publish_creates_the_six_views(spark, sf001):
    out = {r["view"]: r["rows"] for r in reports.publish_report_views(spark, sf001).collect()}
    assert set(out) == {"available_station", "station_per_city", "station_per_state", "ev_plug_usage",
                        "average_utilization_per_city", "average_utilization_per_state"}
    for name in out:
        assert spark.table(name).count() == out[name]


def test_default_window_is_today(spark, golden):
    # Made-up readings relative to today: one yesterday, one two days ago.
    import datetime as _dt
    today = _dt.datetime.now(_dt.timezone.utc).replace(hour=12, minute=0, second=0, microsecond=0)
    plug = spark.createDataFrame(
        [("p1", "CHARGING", "s1", today - _dt.timedelta(days=1)),
         ("p2", "CHARGING", "s2", today - _dt.timedelta(days=2))],
        "pid STRING, plug_status STRING, station_id STRING, ts TIMESTAMP")
    got = {r["s_id"] for r in reports.station_plug_usage(plug, days=1).collect()}
    assert got == {"s1"}


def test_publish_views_saves_tables(spark, golden, tmp_path):
    station, plug = golden
    views = reports.publish_views(spark, station, plug, 1, dt.date(2024, 1, 30), save_to=str(tmp_path))
    for name, df in views.items():
        assert spark.read.parquet(str(tmp_path / name)).count() == df.count()


def test_published_reports_outlive_the_session(spark, sf0001, tmp_path):
    published = {r["view"]: r["rows"] for r in reports.publish_report_views(spark, sf0001, str(tmp_path)).collect()}
    other = spark.newSession()
    assert len(published) == 6
    assert published == {name: other.read.parquet(f"{tmp_path}/{name}").count() for name in published}

"""Column functions and the nearest-neighbour join against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from plugscope.functions.calendar import utc_date, utc_hour
from plugscope.functions.text import fold_name_py, speed_kw
from plugscope.operators.nearest import nearest, within_radius


def test_utc_calendar_matches_python(spark):
    rnd = random.Random(11)
    base = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up instants around the epoch, day edges and far dates.
    stamps = [base + dt.timedelta(microseconds=rnd.randrange(-10**15, 10**15)) for _ in range(300)]
    stamps += [base, base - dt.timedelta(microseconds=1), dt.datetime(2024, 2, 14, 23, 59, 59, 999999,
                                                                      tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts TIMESTAMP")
    got = df.select(F.unix_micros("ts").alias("us"), utc_date("ts").alias("d"), utc_hour("ts").alias("h")).collect()
    for r in got:
        instant = base + dt.timedelta(microseconds=r["us"])
        assert r["d"] == instant.date()
        assert r["h"] == instant.hour


def test_speed_kw_parsing(spark):
    cases = {"22kW": 22.0, "22 kW": 22.0, " 50kw ": 50.0, "11.5 KW": 11.5, "unknown": None, "kW": None,
             "22kWh": None, "ca. 22 kW": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "speed STRING")
    got = {r["speed"]: r["kw"] for r in df.select("speed", speed_kw("speed").alias("kw")).collect()}
    assert got == cases


def test_fold_name():
    assert fold_name_py(" Düsseldorf ") == "dusseldorf"
    assert fold_name_py("ＭÜNSTER") == "munster"   # full-width letters fold too
    assert fold_name_py(None) is None


def _brute_nearest(points, targets):
    out = {}
    for pid, plat, plon in points:
        best = min(((plat - tl) ** 2 + (plon - tn) ** 2, tid) for tid, tl, tn in targets)
        out[pid] = (best[1], math.sqrt(best[0]))
    return out


@pytest.mark.parametrize("seed", [5, 6])
def test_nearest_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    # Made-up targets: a dense cluster, a sparse spread, exact duplicates (ties).
    targets = [(i, 50 + rnd.random(), 10 + rnd.random()) for i in range(60)]
    targets += [(100 + i, rnd.uniform(-60, 70), rnd.uniform(-170, 170)) for i in range(15)]
    targets += [(200, targets[0][1], targets[0][2]), (201, targets[5][1], targets[5][2])]
    points = [(i, rnd.uniform(49, 52), rnd.uniform(9, 12)) for i in range(150)]
    points += [(1000 + i, rnd.uniform(-80, 80), rnd.uniform(-179, 179)) for i in range(20)]
    points += [(2000, targets[0][1], targets[0][2])]   # exactly on a tied pair
    pdf = spark.createDataFrame(points, "pid BIGINT, latitude DOUBLE, longitude DOUBLE")
    tdf = spark.createDataFrame(targets, "tid BIGINT, lat DOUBLE, lon DOUBLE")
    got = {r["pid"]: (r["tid"], r["distance"]) for r in nearest(pdf, tdf, key=["pid"], rank=["tid"]).collect()}
    want = _brute_nearest(points, targets)
    assert got.keys() == want.keys()
    for k, (tid, d) in want.items():
        assert got[k][0] == tid and math.isclose(got[k][1], d, rel_tol=1e-12, abs_tol=1e-12)


def test_nearest_without_targets(spark):
    pdf = spark.createDataFrame([(1, 50.0, 10.0)], "pid BIGINT, latitude DOUBLE, longitude DOUBLE")
    tdf = spark.createDataFrame([], "tid BIGINT, lat DOUBLE, lon DOUBLE")
    assert [tuple(r) for r in nearest(pdf, tdf, key=["pid"], rank=["tid"]).collect()] == [(1, None, None)]


def test_within_radius_matches_brute_force(spark):
    rnd = random.Random(9)
    targets = [(i, 50 + rnd.random(), 10 + rnd.random()) for i in range(200)]
    points = [(i, 50 + rnd.random(), 10 + rnd.random()) for i in range(50)]
    pdf = spark.createDataFrame(points, "pid BIGINT, latitude DOUBLE, longitude DOUBLE")
    tdf = spark.createDataFrame(targets, "tid BIGINT, lat DOUBLE, lon DOUBLE")
    got = sorted((r["pid"], r["tid"]) for r in within_radius(pdf, tdf, 0.1, key=["pid"], carry=["tid"]).collect())
    want = sorted((p, t) for p, pl, pn in points for t, tl, tn in targets
                  if math.sqrt((pl - tl) ** 2 + (pn - tn) ** 2) <= 0.1)
    assert got == want


def test_cluster_settings():
    from plugscope.session import cluster_settings
    conf = cluster_settings(1000, 8)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(conf["spark.sql.shuffle.partitions"]) == 24000
    assert conf["spark.sql.session.timeZone"] == "UTC"

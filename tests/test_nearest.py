"""Searches on the sphere and for any neighbour, against every pair."""

from __future__ import annotations

import math
import random

import pytest

from plugscope.operators.nearest import nearest_on_sphere, with_any_within

POINT = "sid STRING, latitude DOUBLE, longitude DOUBLE"


def _angle(a, b):
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("count", [1, 40, 400])
def test_nearest_on_the_sphere(spark, count):
    r = random.Random(count)

    def around(n):
        """Points anywhere, by the poles and on both sides of the date line."""
        kinds = [lambda: (r.uniform(-90, 90), r.uniform(-180, 180)), lambda: (r.choice((-1, 1)) * r.uniform(89, 90), r.uniform(-180, 180)),
                 lambda: (r.uniform(-1, 1), r.choice((-1, 1)) * r.uniform(179, 180))]
        return [r.choice(kinds)() for _ in range(n)]

    points, targets = around(60), around(count)
    got = nearest_on_sphere(
        spark.createDataFrame([(f"p{i}", *p) for i, p in enumerate(points)], POINT),
        spark.createDataFrame([(f"t{i}", *t) for i, t in enumerate(targets)], POINT).withColumnRenamed("sid", "target"),
        key=["sid"], rank=["target"]).collect()
    assert len(got) == len(points)
    for row in got:
        p = points[int(row.sid[1:])]
        assert math.isclose(row.distance, min(_angle(p, t) for t in targets), abs_tol=1e-8)
        assert math.isclose(row.distance, _angle(p, targets[int(row.target[1:])]), abs_tol=1e-8)


def test_no_targets_give_nulls(spark):
    found = nearest_on_sphere(spark.createDataFrame([("a", 50.0, 8.0)], POINT),
                              spark.createDataFrame([], POINT).withColumnRenamed("sid", "target"), key=["sid"], rank=["target"])
    assert list(map(tuple, found.collect())) == [("a", None, None)]


def test_many_neighbours_give_one_row(spark):
    site = spark.createDataFrame([(f"s{i}", 50.0 + i % 7 * 1e-4, 8.0) for i in range(1000)], POINT)
    points = spark.createDataFrame([("near", 50.004, 8.0), ("far", 50.1, 8.0), ("edge", 49.995, 8.0), ("none", None, 8.0)], POINT)
    found = with_any_within(points, site, 0.005, key=["sid"], target_lat="latitude", target_lon="longitude")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan
    want = [k for k, lat in (("near", 50.004), ("edge", 49.995)) if min(abs(lat - 50.0 - i * 1e-4) for i in range(7)) <= 0.005]
    assert sorted(r.sid for r in found.collect()) == sorted(want)

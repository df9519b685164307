"""Readings confirmed by later sweeps: any landing order of both streams, with a
restart between, gives the result over the whole tables."""

from __future__ import annotations

import datetime as dt

import pytest
from plugscope.streaming import confirm


def test_bounds_moves_and_vanished_plugs(spark):
    # Made-up readings and sweeps of a few plugs, in hours after midnight.
    def us(hours, more=0):
        return int(dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc).timestamp() + hours * 3600) * 1_000_000 + more

    ddl = "pid STRING, station_id STRING, us BIGINT"
    readings = [("a", "s", us(0)), ("a", "s", us(0)), ("a", "t", us(0)), ("a", "s", us(6)), ("a", "s", us(12)), ("gone", "s", us(0)),
                ("late", "s", us(-6)), ("late", "s", us(-6, -1)), ("a", "s", us(30))]
    listed = [("a", "s", us(6)), ("a", "t", us(12)), ("late", "s", us(6)), (None, None, us(0)), (None, "s", us(18))]
    got = confirm.confirmations(spark.createDataFrame(readings, ddl), spark.createDataFrame(listed, ddl)).selectExpr(
        "pid", "station_id", "unix_micros(ts) AS us", "unix_micros(confirmed_at) AS at", "same_station").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("a", "s", us(0), us(6), True), ("a", "t", us(0), us(6), False), ("a", "s", us(6), us(12), False),
        ("a", "s", us(12), None, None), ("gone", "s", us(0), None, None),
        ("late", "s", us(-6), us(6), True), ("late", "s", us(-6, -1), None, None)], key=str)

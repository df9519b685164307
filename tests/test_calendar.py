"""UTC days and hours do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from plugscope.plans import history, ingest, sequences


def _norm(rows):
    return sorted(str(tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r))
                  for r in rows)


def test_reports_ignore_session_time_zone(spark, sf0001):
    jobs = [history.daily_utilization_per_city, history.hourly_utilization_profile,
            ingest.current_station_status, sequences.detect_stuck_plugs]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([_norm(job(spark, sf0001).collect()) for job in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
    assert any(results[0])

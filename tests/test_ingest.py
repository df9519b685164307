"""Zone-feed jobs against brute-force SQL on DuckDB."""

from __future__ import annotations

import pytest

from plugscope.plans import ingest
from tests.compare import check_against_sql
from tests.conftest import duck

CASES = [
    (ingest.ingest_zone_sweeps, ingest.ZONE_PLUG_ROWS_SQL),
    (ingest.resume_zone_ingest, ingest.RESUMED_PLUG_ROWS_SQL),
    (ingest.zone_station_snapshots, ingest.STATION_SNAPSHOTS_SQL),
    (ingest.insert_new_stations, ingest.NEW_STATIONS_SQL),
    (ingest.current_station_status, ingest.CURRENT_STATIONS_SQL),
    (ingest.station_first_seen, ingest.STATION_FIRST_SEEN_SQL),
    (ingest.station_status_changes, ingest.STATION_STATUS_CHANGES_SQL),
    (ingest.station_table_drift, ingest.STATION_TABLE_DRIFT_SQL),
    (ingest.geocode_zone_points, ingest.GEOCODED_POINTS_SQL),
    (ingest.current_status_summary, ingest.CURRENT_STATUS_SUMMARY_SQL),
    (ingest.current_stations_per_city, ingest.CURRENT_STATIONS_PER_CITY_SQL),
    (ingest.current_stations_per_state, ingest.CURRENT_STATIONS_PER_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    check_against_sql(job(spark, root), duck(root), sql)

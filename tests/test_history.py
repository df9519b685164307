"""Plug-history, quality and sequence jobs against plain SQL on DuckDB."""

from __future__ import annotations

import pytest

from plugscope.plans import history, quality, sequences
from tests.compare import check_against_sql
from tests.conftest import duck

CASES = [
    (history.daily_utilization_per_city, history.DAILY_UTILIZATION_SQL),
    (history.hourly_utilization_profile, history.HOURLY_PROFILE_SQL),
    (history.busiest_hour_per_city, history.BUSIEST_HOUR_SQL),
    (history.daily_active_plugs, history.DAILY_ACTIVE_PLUGS_SQL),
    (history.moving_avg_city_utilization, history.MOVING_AVG_SQL),
    (history.week_over_week_state_utilization, history.WEEK_OVER_WEEK_SQL),
    (history.utilization_rollup, history.UTILIZATION_ROLLUP_SQL),
    (history.power_mix_per_state, history.POWER_MIX_SQL),
    (history.station_uptime_daily, history.STATION_UPTIME_SQL),
    (history.top_busy_stations, history.TOP_BUSY_STATIONS_SQL),
    (history.orphan_plug_readings, history.ORPHAN_READINGS_SQL),
    (history.plug_latest_status, history.PLUG_LATEST_SQL),
    (history.city_charging_capacity, history.CITY_CAPACITY_SQL),
    (history.plug_station_moves, history.PLUG_MOVES_SQL),
    (history.city_name_collisions, history.CITY_COLLISIONS_SQL),
    (history.rank_cities_in_state, history.RANK_CITIES_SQL),
    (history.station_groups_by_shared_plugs, history.STATION_GROUPS_SQL),
    (quality.dedupe_plug_readings, quality.DEDUPED_READINGS_SQL),
    (quality.quarantine_plug_readings, quality.QUARANTINED_READINGS_SQL),
    (quality.retain_plug_history, quality.RETAINED_READINGS_SQL),
    (quality.status_spellings, quality.STATUS_SPELLINGS_SQL),
    (sequences.plug_status_transitions, sequences.STATUS_TRANSITIONS_SQL),
    (sequences.charging_sessions, sequences.CHARGING_RUNS_SQL),
    (sequences.detect_stuck_plugs, sequences.STUCK_PLUGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    check_against_sql(job(spark, root), duck(root), sql)

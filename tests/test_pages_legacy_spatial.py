"""Landing, legacy-feed and spatial jobs against brute-force SQL on DuckDB."""

from __future__ import annotations

import pytest

from plugscope.plans import ingest, legacy, pages, spatial
from plugscope.sources.zone_pages import read_zone_pages
from tests.compare import check_against_sql
from tests.conftest import duck

CASES = [
    (pages.read_zone_pages_report, pages.PAGE_ENVELOPES_SQL),
    (pages.latest_zone_pages, pages.LATEST_LANDINGS_SQL),
    (pages.late_zone_pages, pages.LATE_LANDINGS_SQL),
    (pages.missing_zone_pages, pages.MISSING_SWEEP_PAGES_SQL),
    (pages.sweep_completeness, pages.SWEEP_COMPLETENESS_SQL),
    (pages.zones_on_two_pages, pages.ZONES_ON_TWO_PAGES_SQL),
    (pages.zone_review_stats, pages.ZONE_REVIEW_STATS_SQL),
    (pages.zone_vehicle_access, pages.ZONE_VEHICLE_ACCESS_SQL),
    (legacy.ingest_legacy_feed, legacy.LEGACY_STATIONS_SQL),
    (legacy.legacy_utilization_per_city, legacy.LEGACY_UTILIZATION_PER_CITY_SQL),
    (legacy.missing_legacy_pages, legacy.MISSING_LEGACY_PAGES_SQL),
    (legacy.legacy_latest_stations, legacy.LEGACY_LATEST_SQL),
    (legacy.legacy_speed_kw, legacy.LEGACY_SPEED_KW_SQL),
    (legacy.legacy_connector_mix, legacy.LEGACY_CONNECTOR_MIX_SQL),
    (legacy.legacy_vs_current_match, legacy.LEGACY_MATCH_SQL),
    (spatial.nearest_station_per_place, spatial.NEAREST_STATION_SQL),
    (spatial.stations_within_radius, spatial.STATIONS_WITHIN_RADIUS_SQL),
    (spatial.coverage_gaps, spatial.COVERAGE_GAPS_SQL),
    (spatial.station_density_grid, spatial.STATION_DENSITY_SQL),
    (spatial.nearest_free_station, spatial.NEAREST_FREE_SQL),
    (spatial.merge_station_feeds, spatial.MERGED_REGISTER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    check_against_sql(job(spark, root), duck(root), sql)


def test_landing_without_its_body_is_refused(spark, sf0001, tmp_path):
    landed = spark.read.parquet(f"{sf0001}/zone_pages.parquet")
    landed.drop("data").write.parquet(f"{tmp_path}/pages")
    with pytest.raises(ValueError, match="data"):
        read_zone_pages(spark, f"{tmp_path}/pages")


def test_station_reports_read_no_services(spark, sf0001):
    plan = ingest.current_status_summary(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "stations" in plan and "services" not in plan

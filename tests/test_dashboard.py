"""The dashboard refresh: same rows as plain SQL, all six reports or none."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plugscope.plans import dashboard, ingest
from plugscope.sources.tables import read_table, read_warehouse_table
from tests.compare import check_against_sql
from tests.conftest import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_rows(spark, request, which):
    root = request.getfixturevalue(which)
    check_against_sql(dashboard.refresh_dashboard_reports(spark, root), duck(root), dashboard.REPORT_ROWS_SQL)


def test_a_second_run_adds_no_rows_and_replaces_the_reports(spark, sf0001, tmp_path):
    wh = str(tmp_path)

    def run():
        rows = sorted(map(str, dashboard.refresh_dashboard_reports(spark, sf0001, wh).collect()))
        return rows, [read_warehouse_table(spark, wh, t).count() for t in ("station", "plug")]

    first = run()
    version = spark.read.parquet(f"{wh}/reports/versions").count()
    assert run() == first and version == 1
    assert spark.read.parquet(f"{wh}/reports/versions").count() == 2


def test_other_sessions_read_whole_sets_only(spark, sf0001, tmp_path):
    station, plug = read_table(spark, sf0001, "station"), read_table(spark, sf0001, "plug")
    folder = f"{tmp_path}/reports"
    assert dashboard.current_reports(spark, folder) == {}
    dashboard.save_reports(spark, station, plug, folder, 1, ingest.CURRENT_AS_OF)
    other = spark.newSession()
    before = {n: df.count() for n, df in dashboard.current_reports(other, folder).items()}
    assert set(before) == set(dashboard.REPORTS) and before["station_per_city"] > 0
    # A refresh that fails after its first report leaves the old set in place.
    broken = station.withColumn("status", F.raise_error(F.lit("stopped halfway")).cast("string"))
    with pytest.raises(Exception, match="stopped halfway"):
        dashboard.save_reports(spark, broken, plug, folder, 1, ingest.CURRENT_AS_OF)
    assert {n: df.count() for n, df in dashboard.current_reports(other, folder).items()} == before

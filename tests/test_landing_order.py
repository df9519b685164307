"""Pages that land after a load has begun, tables that shrink, and jobs without rows."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from plugscope import schemas
from plugscope.plans import ingest, models, quality, reports
from plugscope.sources import tables
from plugscope.sources.zone_pages import read_zone_pages
from tests.compare import check_against_sql
from tests.conftest import duck


def test_pages_that_have_landed_are_no_longer_missing(spark, sf001, tmp_path):
    pages = read_zone_pages(spark, f"{sf001}/zone_pages.parquet")
    places = tables.read_table(spark, sf001, "places")
    first = pages.agg(F.min("sweep_ts")).first()[0]
    whole = pages.where(F.col("sweep_ts") == first)

    def missing():
        rows = tables.read_written(spark, f"{tmp_path}/missing_pages", "sweep_ts TIMESTAMP, page BIGINT").where(
            F.col("sweep_ts") == first)
        return {r["page"] for r in rows.collect()}

    ingest.ingest_zones(spark, whole.where("page <> 1"), places, str(tmp_path))
    before = missing()
    ingest.ingest_zones(spark, whole, places, str(tmp_path))
    assert 1 in before and missing() == before - {1}


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_retention_removes_older_dates(spark, sf0001, tmp_path, mode):
    out, before = f"{tmp_path}/plug", spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        quality.dedupe_plug_readings(spark, sf0001, out)
        assert any(d < "dt=2024-01-10" for d in os.listdir(out) if d.startswith("dt="))
        quality.retain_plug_history(spark, sf0001, out)
        assert min(d for d in os.listdir(out) if d.startswith("dt=")) == "dt=2024-01-15"
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_current_utilization_uses_stored_and_landed_readings(spark, sf001, tmp_path):
    pages, places, index = ingest.load_sources(spark, sf001)
    ingest.latest_snapshots(ingest.station_snapshots(pages, places, index)).coalesce(1).write.parquet(f"{tmp_path}/s")
    con = duck(sf001)
    con.execute(f"CREATE TABLE fresh AS {ingest.ZONE_PLUG_ROWS_SQL}")
    con.execute(f"CREATE VIEW readings AS SELECT {', '.join(schemas.PLUG_COLUMNS)} FROM plug UNION ALL "
                f"SELECT {', '.join(schemas.PLUG_COLUMNS)} FROM fresh")
    usage = reports.PLUG_USAGE_SQL.replace("FROM plug", "FROM readings").replace("2024-02-13", "2024-02-16")
    check_against_sql(ingest.utilization_per_city_current(spark, sf001), con, f"""
        SELECT city, avg(latitude) AS latitude, avg(longitude) AS longitude,
               CAST(sum(available_plug) AS BIGINT) AS avg_available_plug, CAST(sum(charging_plug) AS BIGINT) AS avg_charging_plug,
               CAST(sum(total_plug) AS BIGINT) AS avg_total_plug,
               CASE WHEN sum(total_plug) > 0 THEN sum(charging_plug) / sum(total_plug) END AS avg_utilization
        FROM read_parquet('{tmp_path}/s/*.parquet') s LEFT JOIN ({usage}) u ON u.s_id = s.sid GROUP BY city""")


def test_forecast_covers_the_same_days_for_every_city(spark, sf0001):
    days = models.forecast_city_utilization(spark, sf0001).groupBy("city").agg(
        F.min("day").cast("string").alias("a"), F.max("day").cast("string").alias("b"), F.count("*").alias("n")).collect()
    assert {(r["a"], r["b"], r["n"]) for r in days} == {("2024-02-15", "2024-02-21", 7)}

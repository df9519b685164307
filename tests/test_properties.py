"""Jobs without an exact SQL statement: checked against brute force, exact
counts, accuracy laws or round trips."""

from __future__ import annotations

import math
import os
import tempfile
import unicodedata

import pytest
from pyspark.sql import functions as F

from plugscope import schemas
from plugscope.functions.text import fold_name_py
from plugscope.plans import approx, history, ingest, legacy, models, pages, quality, spatial
from plugscope.sources.tables import read_table
from tests.conftest import duck


def test_approx_distinct_within_bounds(spark, sf001, odd):
    for root in (sf001, odd):
        got = {r["state"]: (r["approx_plugs"], r["readings"])
               for r in approx.approx_distinct_plugs_per_state(spark, root).collect()}
        exact = duck(root).execute(
            "SELECT s.state, count(DISTINCT p.pid), count(*) FROM plug p JOIN station s ON s.sid = p.station_id "
            "GROUP BY s.state").fetchall()
        assert len(got) == len(exact)
        for state, n, readings in exact:
            est, r = got[state]
            assert r == readings
            if n < 100:
                assert est == n
            else:
                assert abs(est - n) <= 0.05 * n


def _exact_active(root, days):
    return duck(root).execute(f"""
        WITH a AS (SELECT DISTINCT pid, state, CAST(timezone('UTC', ts) AS DATE) AS day FROM plug JOIN station ON sid = station_id
                   WHERE ts < TIMESTAMPTZ '2024-02-15 00:00:00+00')
        SELECT state, CAST(day + n AS DATE), count(DISTINCT pid) FROM a, (SELECT CAST(unnest(range({days})) AS INTEGER) AS n) r
        WHERE day + n <= DATE '2024-02-14' GROUP BY ALL""").fetchall()


def test_monthly_active_plugs(spark, sf001, odd):
    for root in (sf001, odd):
        exact = {(state, day): n for state, day, n in _exact_active(root, 30)}
        got = {(r.state, r.day): r.active_plugs for r in approx.monthly_active_plugs(spark, root).collect()}
        assert got.keys() == exact.keys()
        assert all(abs(got[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


def test_summaries_answer_other_periods_and_take_new_days(spark, sf001, tmp_path):
    path, station, plug = str(tmp_path / "daily"), read_table(spark, sf001, "station"), read_table(spark, sf001, "plug")
    day = F.to_date("ts")
    approx.store_daily_plugs(plug.where(day <= "2024-02-09"), station, path)
    files = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.startswith("part")}
    approx.store_daily_plugs(plug.where(day == "2024-02-10"), station, path)
    after = {f for _, _, names in os.walk(path) for f in names if f.startswith("part")}
    assert files.keys() < after
    summaries = spark.read.schema(approx.SUMMARY_DDL).parquet(path)
    got = {r.state: r.active_plugs for r in approx.active_plugs(summaries, "2024-02-08", "2024-02-10").collect()}
    want = dict(duck(sf001).execute("""SELECT state, count(DISTINCT pid) FROM plug JOIN station ON sid = station_id
        WHERE CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2024-02-08' AND DATE '2024-02-10' GROUP BY state""").fetchall())
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= max(2, 0.05 * n) for k, n in want.items())
    plan = approx.active_plugs(summaries, "2024-02-08", "2024-02-10")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_power_quantiles_rank_error(spark, odd):
    con = duck(odd)
    for r in approx.approx_power_quantiles(spark, odd).collect():
        cond = "current IS NULL" if r["current"] is None else f"current = '{r['current']}'"
        values = sorted(v for (v,) in con.execute(f"SELECT power FROM plug WHERE power IS NOT NULL AND {cond}").fetchall())
        n = len(values)
        assert r["readings"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            lo = values.index(got) + 1
            hi = len(values) - values[::-1].index(got)
            # some rank of the value lies within 0.01 n of q n
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_hitters(spark, sf001):
    con = duck(sf001)
    n = con.execute("SELECT count(*) FROM plug").fetchone()[0]
    true = dict(con.execute("SELECT station_id, count(*) FROM plug GROUP BY 1").fetchall())
    got = {r["station_id"]: r for r in approx.approx_top_stations(spark, sf001).collect()}
    for sid, c in true.items():
        if c >= 0.01 * n:
            assert sid in got
    for sid, r in got.items():
        assert true[sid] >= 0.005 * n
        assert abs(r["est_readings"] - true[sid]) <= 0.001 * n
        assert math.isclose(r["est_share"], r["est_readings"] / n)


def test_sample_size_and_membership(spark, sf001):
    df = quality.sample_plug_readings(spark, sf001)
    n = read_table(spark, sf001, "plug").count()
    k = df.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    plug = read_table(spark, sf001, "plug")
    extra = df.exceptAll(plug)
    assert extra.count() == 0


def test_station_groups_match_union_find(spark, odd):
    pairs = duck(odd).execute("SELECT DISTINCT pid, station_id FROM plug").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_pid = {}
    for pid, sid in pairs:
        find(sid)
        if pid in by_pid:
            a, b = find(by_pid[pid]), find(sid)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_pid[pid] = sid
    members = {}
    for sid in parent:
        members.setdefault(find(sid), []).append(sid)
    want = {sid: (min(m), len(m)) for m in members.values() for sid in m}
    got = {r["station_id"]: (r["group_id"], r["group_size"])
           for r in history.station_groups_by_shared_plugs(spark, odd).collect()}
    assert got == want


def test_folded_city_laws(spark, odd):
    assert fold_name_py("  München ") == fold_name_py("MÜNCHEN") == "munchen"
    assert fold_name_py(unicodedata.normalize("NFD", "Köln")) == fold_name_py("koln")
    rows = history.stations_per_city_folded(spark, odd).collect()
    station = duck(odd).execute("SELECT city, status FROM station").fetchall()
    want = {}
    for city, status in station:
        key = fold_name_py(city)
        cnt = want.setdefault(key, [None, 0, 0, 0])
        if city is not None and (cnt[0] is None or city < cnt[0]):
            cnt[0] = city
        cnt[1] += status == "AVAILABLE"
        cnt[2] += status == "CHARGING"
        cnt[3] += 1
    got = {r["folded"]: [r["city"], r["available_station"], r["charging_station"], r["total_station"]]
           for r in rows}
    assert got == want


def test_predict_next_charging_auc(spark, sf001):
    scored = models.predict_next_charging(spark, sf001)
    labels = duck(sf001).execute(
        "SELECT pid, epoch_us(ts), bool_or(plug_status = 'CHARGING') FROM plug "
        "WHERE CAST(ts AS DATE) BETWEEN DATE '2024-02-08' AND DATE '2024-02-14' AND plug_status IS NOT NULL "
        "GROUP BY 1, 2").fetchall()
    truth = {(p, t): y for p, t, y in labels}
    rows = scored.select("pid", F.unix_micros("ts").alias("t"), "p_charging").collect()
    assert len(rows) == len(truth)
    pairs = [(r["p_charging"], truth[(r["pid"], r["t"])]) for r in rows]
    assert all(0.0 <= p <= 1.0 for p, _ in pairs)
    pos = sorted(p for p, y in pairs if y)
    neg = sorted(p for p, y in pairs if not y)
    # AUC by counting ordered pairs (ties count one half)
    import bisect
    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p))
               for p in pos)
    auc = wins / (len(pos) * len(neg))
    assert auc >= 0.70, auc


def test_kmeans_assigns_every_station(spark, sf001):
    out = models.station_clusters_kmeans(spark, sf001)
    n = read_table(spark, sf001, "station").select("sid").distinct().count()
    assert out.count() == n
    assert out.select("cluster").distinct().count() <= models.CLUSTERS


def test_forecast_covers_next_week(spark, sf001):
    out = models.forecast_city_utilization(spark, sf001)
    per_city = out.groupBy("city").count().collect()
    assert per_city and all(r["count"] == models.FORECAST_DAYS for r in per_city)
    assert out.where("forecast_share < 0 OR forecast_share > 1").count() == 0


def test_ingest_replay_adds_nothing(spark, sf0001):
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    first = ingest.ingest_zone_sweeps(spark, sf0001, warehouse=wh).count()
    stations = spark.read.parquet(f"{wh}/station").count()
    history_rows = spark.read.parquet(f"{wh}/station_history").count()
    second = ingest.ingest_zone_sweeps(spark, sf0001, warehouse=wh).count()
    assert first == second
    assert spark.read.parquet(f"{wh}/station").count() == stations
    assert spark.read.parquet(f"{wh}/station_history").count() == history_rows
    assert sorted(os.listdir(f"{wh}/plug"))[0].startswith("dt=")
    assert os.path.isdir(f"{wh}/missing_pages")


def test_insert_new_stations_twice(spark, sf001):
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    added = ingest.insert_new_stations(spark, sf001, warehouse=wh).count()
    assert spark.read.parquet(f"{wh}/station").count() == added
    ingest.insert_new_stations(spark, sf001, warehouse=wh)
    assert spark.read.parquet(f"{wh}/station").count() == added


def test_legacy_rerun_adds_nothing(spark, odd):
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    legacy.ingest_legacy_feed(spark, odd, warehouse=wh)
    counts = [spark.read.parquet(f"{wh}/{t}").count() for t in ("legacy_station", "connector")]
    legacy.ingest_legacy_feed(spark, odd, warehouse=wh)
    assert [spark.read.parquet(f"{wh}/{t}").count() for t in ("legacy_station", "connector")] == counts
    conn = spark.read.parquet(f"{wh}/connector")
    assert conn.select("cid").distinct().count() == conn.count()


def test_read_fails_on_schema_mismatch(spark):
    # Made-up page whose page number is text: the declared schema must reject it.
    path = tempfile.mkdtemp(prefix="bad-", dir="/tmp") + "/pages"
    spark.createDataFrame([("sweep=1/page-1.json", "one")], "file_name STRING, page STRING").write.parquet(path)
    from plugscope.sources.zone_pages import read_zone_pages
    with pytest.raises(Exception):
        read_zone_pages(spark, path).collect()


def test_json_landing_round_trip(spark):
    # Made-up landing folder with one page in the feed's JSON layout.
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    os.makedirs(f"{root}/sweep=1707955200")
    with open(f"{root}/sweep=1707955200/page-1.json", "w") as f:
        f.write('{"data": {"findChargingZones": {"totalCount": 3, "hasNextPage": false, "chargingZones": ['
                '{"id": "z1", "coordinates": [9.2, 48.8], "stations": [{"id": "s1", "status": "AVAILABLE",'
                ' "services": [{"id": "v1", "status": "CHARGING", "plugs": [{"id": "x1", "current": "AC",'
                ' "power": 22, "plugFormat": "SOCKET"}, {"id": "x2", "current": "DC", "power": 50}]},'
                ' {"id": "v2", "status": "AVAILABLE", "plugs": []}]}, {"id": "s2", "status": "CHARGING",'
                ' "services": []}]}, {"id": "z2", "coordinates": [7.74, 48.58], "stations": [{"id": "s3",'
                ' "status": "AVAILABLE", "services": []}]}]}}}')
    from plugscope.sources.zone_pages import read_zone_pages
    pages_df = read_zone_pages(spark, root, fmt="json")
    env = pages.page_envelope(pages_df).collect()[0]
    assert (env["page"], env["total_count"], env["zone_count"], env["is_error"]) == (1, 3, 2, False)
    places = spark.createDataFrame([(1, 48.78, 9.18, "Stuttgart", "BW", "DE"), (2, 48.57, 7.81, "Kehl", "BW", "DE"),
                                    (3, 48.58, 7.75, "Strasbourg", "Alsace", "FR")], schemas.PLACES_DDL)
    plugs = sorted(tuple(r) for r in ingest.plug_readings(pages_df, places).drop("ts").collect())
    assert plugs == [("v1", "CHARGING", "AC", 22.0, "SOCKET", "s1"), ("v2", "AVAILABLE", None, None, None, "s1")]
    snaps = sorted(r["sid"] for r in ingest.station_snapshots(pages_df, places).collect())
    assert snaps == ["s1", "s2"]


def test_retained_history_has_no_old_dates(spark, sf001):
    out = tempfile.mkdtemp(prefix="ret-", dir="/tmp") + "/retained"
    quality.retain_plug_history(spark, sf001, out=out)
    days = sorted(d for d in os.listdir(out) if d.startswith("dt="))
    assert days and days[0] >= "dt=2024-01-15"


def test_nearest_join_stays_an_equi_join(spark, sf001):
    found = spatial.nearest_station_per_place(spark, sf001)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_null_connector_id_inserted_once(spark):
    # Made-up legacy landing: one station whose connector list holds a NULL id and a repeated id.
    import datetime as _dt
    fetched = _dt.datetime(2024, 2, 15, tzinfo=_dt.timezone.utc)
    pages_df = spark.createDataFrame(
        [(7, 0.5, 48.8, 9.2, [(None, "22kW", "AC"), (70, "50 kw", "dc"), (70, "50 kw", "dc")], 1, fetched, 1,
          "landing", 0)],
        schemas.LEGACY_PAGES_DDL + ", landing_file STRING, landing_row BIGINT")
    places = spark.createDataFrame([(1, 48.78, 9.18, "Stuttgart", "BW", "DE")], schemas.PLACES_DDL)
    wh = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    legacy.ingest_legacy(spark, pages_df, places, wh)
    legacy.ingest_legacy(spark, pages_df, places, wh)
    conn = sorted((r["cid"] is None, r["cid"]) for r in spark.read.parquet(f"{wh}/connector").collect())
    assert conn == [(False, 70), (True, None)]
    assert spark.read.parquet(f"{wh}/legacy_station").count() == 1


def test_legacy_json_landing(spark):
    # Made-up legacy pages: top-level arrays of stations, one file per page.
    root = tempfile.mkdtemp(prefix="legacy-", dir="/tmp")
    with open(f"{root}/page-1.json", "w") as f:
        f.write('[{"id": 1, "utilization": 0.25, "latitude": 48.8, "longitude": 9.2, "connectors": ['
                '{"id": 10, "speed": "22kW", "powerType": "AC"}, {"id": 11, "speed": "50kW", "powerType": "DC"}]},'
                ' {"id": 2, "utilization": 1, "latitude": 48.58, "longitude": 7.74, "connectors": []}]')
    from plugscope.sources.legacy_pages import first_occurrences, read_legacy_pages
    pages_df = read_legacy_pages(spark, root, fmt="json")
    assert pages_df.count() == 2
    places = spark.createDataFrame([(1, 48.78, 9.18, "Stuttgart", "BW", "DE"), (2, 48.57, 7.81, "Kehl", "BW", "DE"),
                                    (3, 48.58, 7.75, "Strasbourg", "Alsace", "FR")], schemas.PLACES_DDL)
    chosen = first_occurrences(pages_df)
    st = sorted(tuple(r) for r in legacy.legacy_stations(chosen, places).collect())
    assert st == [(1, "DE", "Stuttgart", "BW", 0.25), (2, "FR", "Strasbourg", "Alsace", 1.0)]
    conn = sorted(tuple(r) for r in legacy.legacy_connectors(chosen).collect())
    assert conn == [(10, "22kW", "AC", 1), (11, "50kW", "DC", 1)]


def test_save_rows_rejects_unknown_tables(spark):
    from plugscope.sources.tables import save_rows
    df = spark.createDataFrame([(1,)], "x INT")
    with pytest.raises(ValueError):
        save_rows(df, "stations", tempfile.mkdtemp(prefix="wh-", dir="/tmp"))

"""Reports on the landing itself: page envelopes, repeated, late and missing
pages, sweep completeness, page drift and zone attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope import schemas
from plugscope.functions.arrays import size_or_zero
from plugscope.functions.calendar import whole_seconds_between
from plugscope.operators.ranges import expand_range
from plugscope.sources import tables
from plugscope.sources.zone_pages import (LANDING_ORDER, PAGE_SIZE, ZONES, page_envelope,
                                          read_zone_pages)

LATE_AFTER = dt.timedelta(hours=1)


def _pages(spark: SparkSession, root: str, zone_fields: str | None = schemas.ZONE_DDL) -> DataFrame:
    """Landed pages decoding only ``zone_fields`` of each zone (None: envelope only)."""
    return read_zone_pages(spark, tables.table_path(root, "zone_pages"), zone_fields=zone_fields,
                           errors=zone_fields == schemas.ZONE_DDL)


def read_zone_pages_report(spark: SparkSession, root: str) -> DataFrame:
    """Each landed page decoded with the full declared schema (a mismatch
    fails the read): identity, feed totals, zone count and whether it is an
    error body."""
    return page_envelope(_pages(spark, root))


def latest_zone_pages(spark: SparkSession, root: str) -> DataFrame:
    """The landing used per (sweep_ts, page): the earliest-fetched one with data,
    and how many landings (error bodies included) the page had."""
    pages = _pages(spark, root, None)
    landings = pages.groupBy("sweep_ts", "page").agg(F.count(F.lit(1)).alias("landings"))
    winners = (pages.where(F.col("data").isNotNull())
               .groupBy("sweep_ts", "page")
               .agg(F.min(F.struct(*LANDING_ORDER, "file_name")).alias("w"))
               .select("sweep_ts", "page", F.col("w.file_name").alias("file_name"),
                       F.col("w.fetched_at").alias("fetched_at")))
    return winners.join(landings, ["sweep_ts", "page"], "inner").select(
        "sweep_ts", "page", "file_name", "fetched_at", "landings")


def late_zone_pages(spark: SparkSession, root: str, lag: dt.timedelta = LATE_AFTER) -> DataFrame:
    """Landings fetched more than ``lag`` after their sweep started."""
    pages = _pages(spark, root, None)
    lag_us = int(lag.total_seconds() * 1_000_000)
    late = F.unix_micros("fetched_at") - F.unix_micros("sweep_ts") > F.lit(lag_us)
    return pages.where(late).select(
        "file_name", "sweep_ts", "page", "fetched_at",
        whole_seconds_between("sweep_ts", "fetched_at").alias("delay_seconds"),
        F.col("data").isNull().alias("is_error"))


def missing_zone_pages_of(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per sweep with data: pages 1..ceil(n / page_size) without a data landing,
    n the greatest totalCount the sweep reported."""
    data_rows = pages.where(F.col("data").isNotNull())
    totals = (data_rows.groupBy("sweep_ts")
              .agg(F.ceil(F.max("data.findChargingZones.totalCount") / F.lit(page_size)).alias("pages")))
    expected = expand_range(totals, "pages", "page", keys=["sweep_ts"])
    landed = data_rows.select("sweep_ts", "page").distinct()
    return expected.join(landed, ["sweep_ts", "page"], "left_anti")


def missing_zone_pages(spark: SparkSession, root: str) -> DataFrame:
    """The pages each landed sweep lacks (error bodies count as missing)."""
    return missing_zone_pages_of(_pages(spark, root, None))


def sweep_completeness(spark: SparkSession, root: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per sweep: expected, landed, failed and repeated pages, and zones seen."""
    pages = _pages(spark, root, schemas.ZONE_ID_FIELDS)
    has_data = F.col("data").isNotNull()
    per_page = pages.groupBy("sweep_ts").agg(
        F.max(F.when(has_data, F.col("data.findChargingZones.totalCount"))).alias("n"),
        F.count_distinct(F.when(has_data, F.col("page"))).alias("landed_pages"),
        F.count_if(~has_data).alias("error_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("page").alias("pages"),
        F.sum(F.when(has_data, size_or_zero(ZONES))).alias("zone_occurrences"))
    zones = (pages.where(has_data).select("sweep_ts", F.explode(ZONES).alias("zone"))
             .select("sweep_ts", F.col("zone.id").alias("zone_id"))
             .groupBy("sweep_ts").agg(F.count_distinct("zone_id").alias("distinct_zones")))
    return (per_page.join(zones, "sweep_ts", "left")
            .select("sweep_ts",
                    F.ceil(F.col("n") / F.lit(page_size)).cast("long").alias("expected_pages"),
                    F.col("landed_pages").cast("long"),
                    F.col("error_rows").cast("long"),
                    (F.col("rows") - F.col("pages")).cast("long").alias("repeated_rows"),
                    F.coalesce(F.col("zone_occurrences"), F.lit(0)).cast("long").alias("zone_occurrences"),
                    F.coalesce(F.col("distinct_zones"), F.lit(0)).cast("long").alias("distinct_zones")))


def zones_on_two_pages(spark: SparkSession, root: str) -> DataFrame:
    """Zones that page drift placed on two or more pages of one sweep."""
    pages = _pages(spark, root, schemas.ZONE_ID_FIELDS).where(F.col("data").isNotNull())
    occ = (pages.select("sweep_ts", "page", F.explode(ZONES).alias("zone"))
           .select("sweep_ts", "page", F.col("zone.id").alias("zone_id")).distinct())
    return (occ.groupBy("sweep_ts", "zone_id").agg(
        F.count(F.lit(1)).alias("pages"), F.min("page").alias("first_page"), F.max("page").alias("last_page"))
        .where(F.col("pages") >= 2))


def latest_zone_versions(pages: DataFrame) -> DataFrame:
    """Each zone id once, from its latest landing: latest sweep, then lowest page,
    earliest fetch, first position (over landings with data).  Carries the
    zone fields the pages were read with."""
    occ = (pages.where(F.col("data").isNotNull())
           .select("sweep_ts", "page", "fetched_at", F.posexplode(ZONES).alias("zone_pos", "zone")))
    fields = [f for f in occ.schema["zone"].dataType.fieldNames() if f != "id"]
    order = F.struct(F.unix_micros("sweep_ts").alias("s"), (-F.col("page")).alias("p"),
                     (-F.unix_micros("fetched_at")).alias("f"), (-F.col("zone_pos")).alias("z"))
    best = F.max(F.struct(order.alias("o"), *[F.col(f"zone.{f}").alias(f) for f in fields])).alias("b")
    return (occ.groupBy(F.col("zone.id").alias("zone_id")).agg(best)
            .select("zone_id", *[F.col(f"b.{f}").alias(f) for f in fields]))


def zone_review_stats(spark: SparkSession, root: str) -> DataFrame:
    """Review totals and mean comment length of each zone, from its latest landing."""
    z = latest_zone_versions(_pages(spark, root, schemas.ZONE_REVIEW_FIELDS))
    comments = F.filter(F.transform(F.col("reviews.reviews"), lambda r: r.getField("comment")),
                        lambda c: c.isNotNull())
    lengths = F.aggregate(comments, F.lit(0).cast("long"), lambda acc, c: acc + F.char_length(c).cast("long"))
    n_comments = size_or_zero(comments)
    return z.select(
        "zone_id",
        F.col("reviews.totalCount").alias("review_total"),
        size_or_zero("reviews.reviews").alias("comments"),
        F.when(n_comments > 0, lengths / n_comments).alias("avg_comment_chars"))


def zone_vehicle_access(spark: SparkSession, root: str) -> DataFrame:
    """Landed zones counted by public access and sorted vehicle-type list."""
    z = latest_zone_versions(_pages(spark, root, schemas.ZONE_ACCESS_FIELDS))
    types = F.when(F.col("vehicleTypes").isNotNull(),
                   F.array_join(F.array_sort("vehicleTypes"), ","))
    return (z.select(F.col("isPublic").alias("is_public"), types.alias("vehicle_types"))
            .groupBy("is_public", "vehicle_types").agg(F.count(F.lit(1)).alias("zones")))


# ---------------------------------------------------------------- the same results in plain SQL

PAGE_ENVELOPES_SQL = """
SELECT file_name, sweep_ts, page, fetched_at,
       data.findChargingZones.totalCount AS total_count,
       data.findChargingZones.hasNextPage AS has_next_page,
       CAST(len(data.findChargingZones.chargingZones) AS BIGINT) AS zone_count,
       data IS NULL AS is_error
FROM zone_pages
"""

LATEST_LANDINGS_SQL = """
WITH d AS (
  SELECT sweep_ts, page, file_name, fetched_at,
         row_number() OVER (PARTITION BY sweep_ts, page ORDER BY fetched_at, file_name) AS r
  FROM zone_pages WHERE data IS NOT NULL),
l AS (SELECT sweep_ts, page, count(*) AS landings FROM zone_pages GROUP BY sweep_ts, page)
SELECT d.sweep_ts, d.page, d.file_name, d.fetched_at, CAST(l.landings AS BIGINT) AS landings
FROM d JOIN l USING (sweep_ts, page) WHERE r = 1
"""

LATE_LANDINGS_SQL = """
SELECT file_name, sweep_ts, page, fetched_at,
       CAST(floor((epoch_us(fetched_at) - epoch_us(sweep_ts)) / 1000000) AS BIGINT) AS delay_seconds,
       data IS NULL AS is_error
FROM zone_pages WHERE epoch_us(fetched_at) - epoch_us(sweep_ts) > 3600000000
"""

MISSING_SWEEP_PAGES_SQL = """
WITH s AS (SELECT sweep_ts, max(data.findChargingZones.totalCount) AS n FROM zone_pages
           WHERE data IS NOT NULL GROUP BY sweep_ts),
e AS (SELECT sweep_ts, CAST(unnest(range(1, CAST(ceil(n / 50) AS BIGINT) + 1)) AS BIGINT) AS page
      FROM s WHERE n > 0)
SELECT sweep_ts, page FROM e
WHERE NOT EXISTS (SELECT 1 FROM zone_pages z WHERE z.data IS NOT NULL AND z.sweep_ts = e.sweep_ts
                  AND z.page = e.page)
"""

SWEEP_COMPLETENESS_SQL = """
WITH p AS (
  SELECT sweep_ts,
         max(CASE WHEN data IS NOT NULL THEN data.findChargingZones.totalCount END) AS n,
         count(DISTINCT CASE WHEN data IS NOT NULL THEN page END) AS landed_pages,
         count(*) FILTER (WHERE data IS NULL) AS error_rows,
         count(*) - count(DISTINCT page) AS repeated_rows,
         sum(CASE WHEN data IS NOT NULL THEN coalesce(len(data.findChargingZones.chargingZones), 0) ELSE 0 END)
           AS zone_occurrences
  FROM zone_pages GROUP BY sweep_ts),
z AS (SELECT sweep_ts, count(DISTINCT zone.id) AS distinct_zones FROM (
        SELECT sweep_ts, unnest(data.findChargingZones.chargingZones) AS zone FROM zone_pages
        WHERE data IS NOT NULL) x GROUP BY sweep_ts)
SELECT p.sweep_ts, CAST(ceil(n / 50) AS BIGINT) AS expected_pages, CAST(landed_pages AS BIGINT) AS landed_pages,
       CAST(error_rows AS BIGINT) AS error_rows, CAST(repeated_rows AS BIGINT) AS repeated_rows,
       CAST(zone_occurrences AS BIGINT) AS zone_occurrences,
       CAST(coalesce(distinct_zones, 0) AS BIGINT) AS distinct_zones
FROM p LEFT JOIN z USING (sweep_ts)
"""

ZONES_ON_TWO_PAGES_SQL = """
WITH o AS (SELECT DISTINCT sweep_ts, page, zone.id AS zone_id FROM (
             SELECT sweep_ts, page, unnest(data.findChargingZones.chargingZones) AS zone FROM zone_pages
             WHERE data IS NOT NULL) x)
SELECT sweep_ts, zone_id, CAST(count(*) AS BIGINT) AS pages, min(page) AS first_page, max(page) AS last_page
FROM o GROUP BY sweep_ts, zone_id HAVING count(*) >= 2
"""

_LATEST_ZONES = """
WITH o AS (
  SELECT sweep_ts, page, fetched_at, unnest(data.findChargingZones.chargingZones) AS zone,
         unnest(range(len(data.findChargingZones.chargingZones))) AS pos
  FROM zone_pages WHERE data IS NOT NULL),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zone.id ORDER BY sweep_ts DESC, page, fetched_at, pos) AS r
                 FROM o) x WHERE r = 1)
"""

ZONE_REVIEW_STATS_SQL = _LATEST_ZONES + """
SELECT zone.id AS zone_id, zone.reviews.totalCount AS review_total,
       CAST(coalesce(len(zone.reviews.reviews), 0) AS BIGINT) AS comments,
       list_avg(list_transform(list_filter(zone.reviews.reviews, lambda c: c.comment IS NOT NULL),
                               lambda c: length(c.comment))) AS avg_comment_chars
FROM latest
"""

ZONE_VEHICLE_ACCESS_SQL = _LATEST_ZONES + """
SELECT zone.isPublic AS is_public,
       CASE WHEN zone.vehicleTypes IS NULL THEN NULL
            ELSE array_to_string(list_sort(zone.vehicleTypes), ',') END AS vehicle_types,
       CAST(count(*) AS BIGINT) AS zones
FROM latest GROUP BY ALL
"""

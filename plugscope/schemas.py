"""Declared schemas of the landed feeds and the stored tables.

Landed pages are always read with these schemas (never inferred), so a type
change in the feed fails the read instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

PLUG_DDL = (
    "id STRING, status STRING, name STRING, current STRING, power DOUBLE, plugFormat STRING"
)
SERVICE_DDL = f"id STRING, name STRING, status STRING, plugs ARRAY<STRUCT<{PLUG_DDL}>>"
STATION_DDL = f"id STRING, name STRING, status STRING, services ARRAY<STRUCT<{SERVICE_DDL}>>"
ZONE_DDL = (
    "id STRING, name STRING, description STRING, status STRING, coordinates ARRAY<DOUBLE>, "
    "vehicleTypes ARRAY<STRING>, isPtP BOOLEAN, isPublic BOOLEAN, "
    "reviews STRUCT<reviews: ARRAY<STRUCT<id: STRING, comment: STRING>>, totalCount: BIGINT>, "
    f"stations ARRAY<STRUCT<{STATION_DDL}>>"
)
ZONE_PAGE_BODY_DDL = (
    f"data STRUCT<findChargingZones: STRUCT<chargingZones: ARRAY<STRUCT<{ZONE_DDL}>>, "
    "totalCount: BIGINT, hasNextPage: BOOLEAN>>, errors ARRAY<STRUCT<message: STRING>>"
)
# One landed response of the current feed, with its landing attributes.
ZONE_PAGES_DDL = (
    "file_name STRING, sweep_ts TIMESTAMP, page BIGINT, fetched_at TIMESTAMP, " + ZONE_PAGE_BODY_DDL
)

# Narrow zone schemas: a read declares only the fields its job uses, so the
# Parquet scan skips the rest (descriptions, reviews, names, plug ids...).
ZONE_LOAD_FIELDS = (
    "id STRING, coordinates ARRAY<DOUBLE>, stations ARRAY<STRUCT<id: STRING, status: STRING, "
    "services: ARRAY<STRUCT<id: STRING, status: STRING, "
    "plugs: ARRAY<STRUCT<current: STRING, power: DOUBLE, plugFormat: STRING>>>>>>"
)
ZONE_STATION_FIELDS = (
    "id STRING, coordinates ARRAY<DOUBLE>, stations ARRAY<STRUCT<id: STRING, status: STRING>>"
)
ZONE_ID_FIELDS = "id STRING"
ZONE_POINT_FIELDS = "id STRING, coordinates ARRAY<DOUBLE>"
ZONE_REVIEW_FIELDS = (
    "id STRING, reviews STRUCT<reviews: ARRAY<STRUCT<id: STRING, comment: STRING>>, totalCount: BIGINT>"
)
ZONE_ACCESS_FIELDS = "id STRING, vehicleTypes ARRAY<STRING>, isPublic BOOLEAN"
LANDING_DDL = "file_name STRING, sweep_ts TIMESTAMP, page BIGINT, fetched_at TIMESTAMP"


def zone_page_body_ddl(zone_fields: str | None = ZONE_DDL, errors: bool = True) -> str:
    """Body of a zone page; ``zone_fields=None`` keeps only the envelope totals."""
    zones = "" if zone_fields is None else f"chargingZones: ARRAY<STRUCT<{zone_fields}>>, "
    ddl = f"data STRUCT<findChargingZones: STRUCT<{zones}totalCount: BIGINT, hasNextPage: BOOLEAN>>"
    return ddl + (", errors ARRAY<STRUCT<message: STRING>>" if errors else "")


CONNECTOR_DDL = "id BIGINT, speed STRING, powerType STRING"
LEGACY_ELEMENT_DDL = (
    "id BIGINT, utilization DOUBLE, latitude DOUBLE, longitude DOUBLE, "
    f"connectors ARRAY<STRUCT<{CONNECTOR_DDL}>>"
)
# One station element of a legacy page, with its landing attributes.
LEGACY_PAGES_DDL = (
    LEGACY_ELEMENT_DDL + ", page BIGINT, fetched_at TIMESTAMP, x_total_count BIGINT"
)

PLACES_DDL = "place_id BIGINT, lat DOUBLE, lon DOUBLE, name STRING, admin1 STRING, cc STRING"
STATION_TABLE_DDL = (
    "sid STRING, country STRING, city STRING, state STRING, latitude DOUBLE, "
    "longitude DOUBLE, status STRING"
)
PLUG_TABLE_DDL = (
    "pid STRING, plug_status STRING, current STRING, power DOUBLE, format STRING, "
    "station_id STRING, ts TIMESTAMP"
)
LEGACY_STATION_DDL = "sid BIGINT, country_code STRING, city STRING, state STRING, utilization DOUBLE"
CONNECTOR_TABLE_DDL = "cid BIGINT, speed STRING, power_type STRING, station_id BIGINT"

STATION_COLUMNS = ["sid", "country", "city", "state", "latitude", "longitude", "status"]
PLUG_COLUMNS = ["pid", "plug_status", "current", "power", "format", "station_id", "ts"]
LEGACY_STATION_COLUMNS = ["sid", "country_code", "city", "state", "utilization"]
CONNECTOR_COLUMNS = ["cid", "speed", "power_type", "station_id"]


def schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)

"""Landed responses of the current (zone) feed.

A sweep fetches every page of the feed; each response is landed as one file
``<root>/sweep=<epoch seconds>/page-<n>.json``, or collected into a Parquet
table with one row per landed file.  Pages may be missing, fail (a GraphQL
error body parses with ``data = NULL``), land twice, or arrive late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope import schemas
from plugscope.functions.arrays import size_or_null

ZONES = "data.findChargingZones.chargingZones"
PAGE_SIZE = 50  # zones per page of the current feed

LANDING_ORDER = ["fetched_at", "landing_file", "landing_row"]


def read_zone_pages(spark: SparkSession, path: str, fmt: str = "parquet",
                    zone_fields: str | None = schemas.ZONE_DDL, errors: bool = True) -> DataFrame:
    """Decode landed pages with a declared nested schema.

    ``fmt="parquet"`` reads a table of landed pages; ``fmt="json"`` reads the
    landing folder directly, deriving ``sweep_ts`` and ``page`` from the file
    name and ``fetched_at`` from the file's modification time.  The read
    fails on malformed input, a type mismatch or a table that lacks a declared
    column instead of guessing.

    ``zone_fields`` declares which zone fields to decode (default: all of
    them); jobs pass the few they use so the scan skips the rest, and
    ``None`` reads only the envelope (the landing index).  Two identity
    columns, ``landing_file`` and ``landing_row``, tell repeated landings
    apart and give a stable order among exact copies.
    """
    body = schemas.zone_page_body_ddl(zone_fields, errors)
    if fmt == "parquet":
        _require_columns(spark, path, schemas.schema(f"{schemas.LANDING_DDL}, {body}").names)
        df = (spark.read.schema(f"{schemas.LANDING_DDL}, {body}").parquet(path)
              .withColumn("landing_file", F.col("_metadata.file_path"))
              .withColumn("landing_row", F.col("_metadata.row_index")))
    elif fmt == "json":
        raw = (spark.read.schema(f"{body}, sweep BIGINT")
               .option("multiLine", True).option("mode", "FAILFAST").json(path))
        df = from_json_landing(raw)
    else:
        raise ValueError(f"unknown landing format {fmt!r}")
    return df


def _require_columns(spark: SparkSession, path: str, names: list[str]) -> None:
    """Raises ValueError when landed files lack a column, which a read with a
    declared schema would fill with NULLs."""
    try:
        stored = spark.read.parquet(path).columns
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return  # no file has landed yet
    if missing := [n for n in names if n not in stored]:
        raise ValueError(f"{path} lacks the columns {missing}")


def from_json_landing(raw: DataFrame) -> DataFrame:
    """Landing columns of JSON pages read from ``<root>/sweep=<epoch>/page-<n>.json``.

    ``sweep`` is the partition column Spark reads from the folder name, so a
    filter on it prunes whole sweep folders; ``page`` comes from the file
    name and ``fetched_at`` from the file's modification time.
    """
    file_path = F.col("_metadata.file_path")
    return raw.select(
        F.regexp_extract(file_path, r"(sweep=\d+/page-\d+\.json)$", 1).alias("file_name"),
        F.timestamp_seconds("sweep").alias("sweep_ts"),
        F.regexp_extract(file_path, r"page-(\d+)\.json$", 1).cast("long").alias("page"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        *[c for c in ("data", "errors") if c in raw.columns],
        file_path.alias("landing_file"),
        F.lit(0).cast("long").alias("landing_row"),
        "sweep",
    )


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def for_sweeps(landed: DataFrame, sweeps: list) -> DataFrame:
    """Landings of the given sweeps (UTC-aware instants).  Filters the ``sweep`` folder
    column when the landing has one (pruning folders), else ``sweep_ts``
    (pushed to Parquet as an IN filter)."""
    if "sweep" in landed.columns:
        epochs = [int((t - _EPOCH) // dt.timedelta(seconds=1)) for t in sweeps]
        return landed.where(F.col("sweep").isin(epochs))
    return landed.where(F.col("sweep_ts").isin(sweeps))


def landing_index(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landing identity and envelope totals only: reads no zone data."""
    return read_zone_pages(spark, path, fmt, zone_fields=None, errors=False)


def page_envelope(pages: DataFrame) -> DataFrame:
    """One row per landed page: identity, feed totals and zone count."""
    env = F.col("data.findChargingZones")
    return pages.select(
        "file_name", "sweep_ts", "page", "fetched_at",
        env.getField("totalCount").alias("total_count"),
        env.getField("hasNextPage").alias("has_next_page"),
        size_or_null(env.getField("chargingZones")).alias("zone_count"),
        F.col("data").isNull().alias("is_error"),
    )


def resume_from(pages: DataFrame, page: int) -> DataFrame:
    """Skips pages numbered below ``page`` in every sweep (batch resume)."""
    return pages.where(F.col("page") >= F.lit(page))


def usable_landings(pages: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """One landing per (sweep_ts, page): the earliest-fetched one with data.

    Error bodies never win.  The winner is chosen on the landing index (the
    narrow envelope read; ``pages`` itself when no index is given) and the
    pages are semi-joined to it by landing identity, so the page bodies are
    not shuffled for the choice; the winner list has one small row per page
    and is broadcast by adaptive execution when it is small.
    """
    keys = index if index is not None else pages
    winners = (keys.where(F.col("data").isNotNull())
               .groupBy("sweep_ts", "page")
               .agg(F.min(F.struct(*LANDING_ORDER)).alias("w"))
               .select("sweep_ts", "page", *[F.col(f"w.{c}").alias(c) for c in LANDING_ORDER]))
    return (pages.where(F.col("data").isNotNull())
            .join(winners, on=["sweep_ts", "page", *LANDING_ORDER], how="left_semi"))

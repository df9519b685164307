"""Landed responses of the deprecated (legacy) station feed.

Each page is a JSON array of station elements; landed, it becomes one row per
element with the page number, fetch time and the feed's reported total.  The
same station can land on two pages (drift) or twice (re-fetch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope import schemas
from plugscope.operators.ranges import expand_range
from plugscope.sources.tables import first_per_key

PAGE_SIZE = 100  # stations per page of the legacy feed

# Order of occurrences: fetch time, page number, then position in the landing.
OCCURRENCE_ORDER = ["fetched_at", "page", "landing_file", "landing_row"]


def read_legacy_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Decode landed legacy pages with the declared schema (fails on mismatch).

    ``fmt="json"`` reads ``page-<n>.json`` files holding a top-level array;
    Spark yields one row per element.  ``x_total_count`` is then unknown.
    """
    if fmt == "parquet":
        return (spark.read.schema(schemas.LEGACY_PAGES_DDL).parquet(path)
                .withColumn("landing_file", F.col("_metadata.file_path"))
                .withColumn("landing_row", F.col("_metadata.row_index")))
    if fmt == "json":
        body = (spark.read.schema(schemas.LEGACY_ELEMENT_DDL)
                .option("multiLine", True).option("mode", "FAILFAST").json(path))
        file_path = F.col("_metadata.file_path")
        return body.select(
            "*",
            F.regexp_extract(file_path, r"page-(\d+)\.json$", 1).cast("long").alias("page"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.lit(None).cast("long").alias("x_total_count"),
            file_path.alias("landing_file"),
            F.monotonically_increasing_id().alias("landing_row"),
        )
    raise ValueError(f"unknown landing format {fmt!r}")


def first_occurrences(pages: DataFrame) -> DataFrame:
    """One row per station id: its earliest (fetched_at, page, row order) landing."""
    cols = ["id", "utilization", "latitude", "longitude", "connectors", *OCCURRENCE_ORDER]
    return first_per_key(pages.select(*cols), ["id"], [F.col(c) for c in OCCURRENCE_ORDER])


def latest_occurrences(pages: DataFrame) -> DataFrame:
    """One row per station id: its latest landing, plus how often it landed."""
    order = F.struct(*[F.col(c) for c in OCCURRENCE_ORDER])
    payload = ["utilization", "latitude", "longitude", "connectors", "fetched_at"]
    return (pages.groupBy("id")
            .agg(F.max(F.struct(order.alias("o"), *[F.col(c) for c in payload])).alias("b"),
                 F.count("*").alias("occurrences"))
            .select("id", *[F.col(f"b.{c}").alias(c) for c in payload], "occurrences"))


def missing_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Pages 1..ceil(n / page_size) that never landed, n the greatest reported total."""
    total = pages.agg(F.ceil(F.max("x_total_count") / F.lit(page_size)).alias("pages"))
    expected = expand_range(total, "pages", "page")
    landed = pages.select("page").distinct()
    return expected.join(landed, on="page", how="left_anti")

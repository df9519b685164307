"""Stored tables: read, append, insert-if-new and partitioned history writes.

Tables live as Parquet folders.  A data set root holds ``<name>.parquet``;
a warehouse folder written by the loaders holds ``<name>/`` folders, history
tables partitioned by reading date ``dt``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plugscope import schemas

TABLE_DDL = {
    "places": schemas.PLACES_DDL,
    "station": schemas.STATION_TABLE_DDL,
    "plug": schemas.PLUG_TABLE_DDL,
    "zone_pages": schemas.ZONE_PAGES_DDL,
    "legacy_pages": schemas.LEGACY_PAGES_DDL,
    "legacy_station": schemas.LEGACY_STATION_DDL,
    "connector": schemas.CONNECTOR_TABLE_DDL,
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a data set root (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a stored table with its declared schema."""
    reader = spark.read
    if name in TABLE_DDL:
        reader = reader.schema(TABLE_DDL[name])
    return reader.parquet(table_path(root, name))


def read_warehouse_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Scan a table written by the loaders into ``warehouse``."""
    path = f"{warehouse.rstrip('/')}/{name}"
    if name == "station_history":
        return read_written(spark, path, f"{schemas.STATION_TABLE_DDL}, ts TIMESTAMP, page BIGINT, zone_pos INT, "
                                         "station_pos INT, dt DATE, sweep BIGINT")
    if name == "plug":
        return read_written(spark, path, f"{schemas.PLUG_TABLE_DDL}, dt DATE, sweep BIGINT")
    if name == "station":
        return read_written(spark, path, schemas.STATION_TABLE_DDL)
    return spark.read.parquet(path)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a table that a job has written to ``path``, none if the job had
    none to write: such a write leaves no files, or not even the folder."""
    try:
        return spark.read.schema(schema).parquet(path).select(*StructType.fromDDL(schema).names)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def warehouse_has(spark: SparkSession, warehouse: str, name: str) -> bool:
    """Whether the loaders have written table ``name`` into ``warehouse``."""
    try:
        spark.read.parquet(f"{warehouse.rstrip('/')}/{name}").schema
    except AnalysisException:
        return False
    return True


def append_rows(df: DataFrame, columns: Sequence[str], path: str,
                partition_by: Sequence[str] = ()) -> None:
    """Bulk append of a fixed column list (the loaders' insert)."""
    out = df.select(*columns, *[c for c in partition_by if c not in columns])
    if partition_by:
        out = rebalanced(out, partition_by)
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Fixed column lists of the tables the loaders write.
TABLE_COLUMNS = {
    "station": schemas.STATION_COLUMNS,
    "station_history": [*schemas.STATION_COLUMNS, "ts"],
    "plug": schemas.PLUG_COLUMNS,
    "legacy_station": schemas.LEGACY_STATION_COLUMNS,
    "connector": schemas.CONNECTOR_COLUMNS,
}


def save_rows(df: DataFrame, table: str, warehouse: str, partition_by: Sequence[str] = ()) -> None:
    """Appends ``df`` to a loader table in ``warehouse`` with the table's
    fixed column list; an unknown table name raises ``ValueError``."""
    if table not in TABLE_COLUMNS:
        raise ValueError(f"unknown table {table!r}")
    append_rows(df, TABLE_COLUMNS[table], f"{warehouse.rstrip('/')}/{table}", partition_by)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key: the least by ``order`` (columns or expressions).

    Implemented as ``min(struct(order..., row...))`` in a grouped aggregate, so
    partial aggregation collapses hot keys before the shuffle.
    """
    payload = [c for c in df.columns if c not in keys]
    order_fields = [o.alias(f"_o{i}") if not isinstance(o, str) else F.col(o).alias(f"_o{i}")
                    for i, o in enumerate(order)]
    best = F.min(F.struct(*order_fields, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def not_stored(df: DataFrame, stored_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``stored_keys`` (NULL keys compare
    equal, so a row with a NULL key is inserted once, not on every run)."""
    other = stored_keys.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).distinct()
    cond = None
    for i, k in enumerate(keys):
        c = df[k].eqNullSafe(other[f"_k{i}"])
        cond = c if cond is None else cond & c
    return df.join(other, on=cond, how="left_anti")


def insert_new(df: DataFrame, keys: Sequence[str], order: Sequence, stored: DataFrame | None,
               stored_keys: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` whose key is not stored yet, the first per key by ``order``.

    Stored rows are never changed: re-running with the same input adds nothing.
    """
    first = first_per_key(df, keys, order)
    if stored is None:
        return first
    stored_keys = list(stored_keys or keys)
    known = stored.select(*[F.col(s).alias(k) for s, k in zip(stored_keys, keys)])
    return not_stored(first, known, list(keys))


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Groups rows by the output partition before a partitioned write.

    The ``rebalance`` hint lets adaptive execution coalesce small partitions
    and split a skewed one (a day holding a large share of readings), so each
    output partition gets few files and no single task writes a hot day.
    """
    return df.hint("rebalance", *partition_by)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replaces a whole partitioned table: partitions that ``df`` lacks go,
    whatever overwrite mode the session has."""
    (rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).parquet(path))


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Dynamic partition overwrite: replaces only the partitions ``df`` holds.

    Replaying the same input rewrites the same partitions, so loads are
    idempotent.
    """
    (rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))

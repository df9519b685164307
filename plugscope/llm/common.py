"""Helpers shared by the corpus operators: stored intermediates and text slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plugscope.session import new_work_dir

SLICE_BYTES = 4 << 20


def read_corpus(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The corpus table ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that later
    steps neither recompute it nor depend on the executors that made it."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores before it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name in taken:
            name = f"_{name}"
        out.append(name)
    return out


def utf8(column: str):
    """A text column as its UTF-8 bytes, which Arrow hands to Python undecoded."""
    return F.col(column).cast("string").cast("binary")


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts) runs of a binary Arrow column, each of about ``limit``
    bytes, so that splitting texts into words needs bounded memory.  Null is b""."""
    first, held, size = 0, [], 0
    for row, value in enumerate(column):
        text = value.as_py() or b""
        held.append(text)
        size += len(text)
        if size >= limit:
            yield first, held
            first, held, size = row + 1, [], 0
    if held:
        yield first, held


def annotated(docs: DataFrame, text_col: str, measure: Callable[..., list[pa.Array]], schema: str,
              keep: Sequence[str] | None = None, using: Sequence[str] = ()) -> DataFrame:
    """``docs`` with columns that ``measure(texts, *using columns)`` derives from each text.

    Rows pass through one Python stage as they are: nothing is shuffled, and
    repeated rows and null keys need no care.  ``keep`` names the columns of
    ``docs`` to return (all by default); a column of ``docs`` that has the name
    of a new one gives way to it.  ``using`` names further columns that
    ``measure`` gets as lists.
    """
    added = list(T.StructType.fromDDL(schema).names)
    taken = {name.lower() for name in added}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            more = [batch.column(2 + i).to_pylist() for i in range(len(using))]
            for first, texts in text_slices(batch.column(1)):
                rows = slice(first, first + len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *measure(texts, *(m[rows] for m in more))],
                    ["_row", *added])

    def named(c: str):
        return F.col(f"`{c}`")

    # A constant stands in where no column is kept: Arrow has no empty structs.
    row = F.struct(*(named(c) for c in kept)) if kept else F.struct(F.lit(0).alias("_none"))
    taken_in = docs.select(row.alias("_row"), named(text_col).cast("string").cast("binary").alias("_text"),
                           *(named(c).alias(f"_u{i}") for i, c in enumerate(using)))
    out = taken_in.mapInArrow(scan, T.StructType(
        [T.StructField("_row", taken_in.schema["_row"].dataType), *T.StructType.fromDDL(schema).fields]))
    return out.select(*(F.col("_row").getField(c).alias(c) for c in kept), *added)

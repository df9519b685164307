"""Array helpers that behave the same whatever the ANSI / legacy settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def size_or_zero(c: Column | str) -> Column:
    """Number of elements; 0 for a NULL array."""
    arr = _col(c)
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("long")


def size_or_null(c: Column | str) -> Column:
    """Number of elements; NULL for a NULL array."""
    arr = _col(c)
    return F.when(arr.isNotNull(), F.size(arr)).cast("long")

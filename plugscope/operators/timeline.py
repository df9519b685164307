"""Looking along time: the last fact before a moment, and running totals.

Both cut each key's time into slices that tasks handle on their own; only one
row per slice is then carried along the key.  A station or plug with a large
share of all readings is so spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugscope.functions.calendar import MICROS_PER_DAY
from plugscope.operators.ordered import tasks_and_busy


def last_before(asks: DataFrame, facts: DataFrame, key: str, within: int) -> DataFrame:
    """For each ask the greatest fact of its key from ``within`` microseconds before
    it up to its own time, both included; NULL if there is none.

    ``asks`` has ``key`` and ``us``; ``facts`` also ``fact``, a struct whose first
    field is ``us``.  Returns key, us, fact; the key must not be NULL.
    """
    at = F.floor(F.col("us") / F.lit(within)).alias("slice")
    kind = facts.schema["fact"].dataType
    rows = (asks.select(key, "us", at, F.lit(1).alias("asks"), F.lit(None).cast(kind).alias("fact"))
            .unionByName(facts.select(key, "us", at, F.lit(0).alias("asks"), "fact")))
    so_far = Window.partitionBy(key, "slice").orderBy("us", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = rows.withColumn("here", F.max("fact").over(so_far)).where(F.col("asks") == 1)
    # A slice is as long as the search reaches back, so one earlier slice is enough.
    earlier = facts.groupBy(key, (at + 1).alias("slice")).agg(F.max("fact").alias("earlier"))
    reached = F.when(F.col("earlier.us") >= F.col("us") - within, F.col("earlier"))
    return here.join(earlier, [key, "slice"], "left").select(key, "us", F.coalesce("here", reached).alias("fact"))


def running_totals(rows: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``rows`` with each of ``values`` summed over the key's rows up to this one, in
    the order of ``us`` and then ``order``.  Rows without a key or time are left out.

    Only the time of busy keys is cut into slices; the others have a single one, NULL.
    """
    rows = rows.where(F.col(key).isNotNull() & F.col("us").isNotNull())
    tasks, busy = tasks_and_busy(rows, key)
    sliced = rows.withColumn("slice", F.when(busy, F.floor(F.col("us") / F.lit(MICROS_PER_DAY))))
    so_far = Window.partitionBy(key, "slice").orderBy("us", *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    along = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (sliced.where(F.col("slice").isNotNull()).groupBy(key, "slice").agg(*(F.sum(v).alias(v) for v in values))
               .select(key, "slice", *(F.sum(v).over(along).alias(f"_{v}") for v in values)))
    inside = sliced.repartition(tasks, key, "slice").withColumns({v: F.sum(v).over(so_far) for v in values})
    return (inside.join(carried, [key, "slice"], "left")
            .withColumns({v: F.col(v) + F.coalesce(f"_{v}", F.lit(0)) for v in values}).select(*rows.columns))

"""Connected components of stations linked through shared plugs.

A plug reported under several stations links each of them to the least one,
so a plug seen everywhere adds as many links as stations, not all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugscope.operators.graph import connected_components


def station_components(pairs: DataFrame) -> DataFrame:
    """station_id, group_id (least station id of its component), group_size."""
    pairs = pairs.select("pid", "station_id").distinct()
    least = pairs.groupBy("pid").agg(F.min("station_id").alias("least"))
    roots = connected_components(pairs.join(least, "pid"), "station_id", "least")
    groups = (pairs.select("station_id").distinct().join(roots, F.col("station_id") == F.col("node"), "left")
              .select("station_id", F.coalesce("root", "station_id").alias("group_id")))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("station_id", "group_id", "group_size")

"""Connected components of an undirected graph given as an edge table.

Alternating star contraction: every node hangs its larger neighbours on its
least neighbour, then every node hangs itself and its smaller neighbours on
the least of them.  Long chains halve with each pass, so the number of passes
grows with the logarithm of the longest chain.  Every pass is stored in the
checkpoint folder; a lost executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugscope.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", "root").union(edges.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("_least"))
    return (both.join(least, "node").where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("node", "_least").alias("root")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("_least"))
    smaller = (edges.join(least, "node").where(F.col("root") != F.col("_least"))
               .select(F.col("root").alias("node"), F.col("_least").alias("root")))
    return smaller.union(least).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root): for each node with a link, the least node it can reach.

    Roots themselves are not listed.  Links with a null end and links of a
    node to itself are ignored; repeated links and either direction are fine.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = (edges.where(F.col(left) != F.col(right))
               .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
               .distinct().checkpoint())
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state[0] == 0 or state == seen:
            return current
        seen = state
        current = _small_star(_large_star(current)).checkpoint()

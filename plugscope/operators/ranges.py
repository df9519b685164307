"""Number ranges generated on many tasks.

``sequence(1, n)`` builds the whole array in one row, so a large ``n`` (the
pages of a big feed) would be generated by one task.  Here the range is cut
into chunks first; chunks are spread over tasks by a shuffle and each is
expanded there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 10_000


def expand_range(df: DataFrame, count_col: str, out_col: str, keys: Sequence[str] = (),
                 chunk: int = CHUNK) -> DataFrame:
    """For each row of ``df``: one row per number 1..``count_col`` (none for
    counts below 1), with ``keys`` carried along."""
    n = F.col(count_col).cast("long")
    chunks = (df.where(n >= 1)
              .select(*keys, n.alias("_n"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long")))
                      .alias("_c")))
    spread = chunks.repartition(*[F.col(k) for k in keys], F.col("_c"))
    first = F.col("_c") * chunk + 1
    last = F.least(F.col("_n"), (F.col("_c") + 1) * chunk)
    return spread.select(*keys, F.explode(F.sequence(first, last)).alias(out_col))

"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are).  The exponent is bisected until the
weights reach a target entropy, or until the smallest source is repeated as
often as allowed.  The weights are then realised as passes over the sources:
in every pass the blocks of a source come in another random order, and the
last, partial pass stops where the source's token budget is used up.

The outcome of the planning is one row for each source, so documents find
their number of copies without a shuffle; only the final deal into mixed
blocks moves them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plugscope.llm.common import read_corpus, stored

#: Blocks of all sources together, in which a partial pass is budgeted.
SOURCE_BLOCKS = 10_000
#: Primes above SOURCE_BLOCKS.  Stepping through a source's blocks by one of them
#: meets every block once, in another order for each.
STEPS = [10007, 10009, 10037, 10039, 10061, 10067, 10069, 10079, 10091, 10093, 10099, 10103]
#: Exponents tried in one scan of the source totals, and scans.
POINTS, SCANS = 31, 5


def token_estimate(text_col: str) -> Column:
    """Tokens of a text at four bytes each, and one for its end."""
    return F.ceil(F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) / 4) + 1


def _bisect(reached: Callable[[list[float]], list[bool]]) -> float:
    """The least exponent in [0, 1] for which ``reached`` holds, which it does
    from there on; many points are tested at a time."""
    low, high = 0.0, 1.0
    for _ in range(SCANS):
        points = [low + (high - low) * i / (POINTS + 1) for i in range(1, POINTS + 1)]
        first = next((i for i, ok in enumerate(reached(points)) if ok), POINTS)
        low, high = ([low, *points][first], [*points, high][first])
    return high


def mixing_exponent(totals: DataFrame, max_repeats: float, entropy: float | None) -> float:
    """The exponent for source totals ``tokens``.

    ``entropy``: the target, as a share (0 to 1) of that of equal weights;
    without one, the smallest source may come ``max_repeats`` times as often
    as the largest.
    """
    n, least, most = totals.agg(F.count("tokens"), F.min("tokens"), F.max("tokens")).first()
    if n < 2 or least == most:
        return 1.0
    if entropy is None:
        return _bisect(lambda points: [(most / least) ** (1 - a) <= max_repeats for a in points])

    def low_enough(points: list[float]) -> list[bool]:
        relative = F.col("tokens") / F.lit(most)
        row = totals.agg(*(f for a in points for f in (F.sum(F.pow(relative, F.lit(a))),
                                                       F.sum(F.pow(relative, F.lit(a)) * F.log(relative))))).first()
        return [math.log(row[2 * i]) - a * row[2 * i + 1] / row[2 * i] <= entropy * math.log(n)
                for i, a in enumerate(points)]

    return _bisect(low_enough)


def _budget_plan(sizes: DataFrame, max_repeats: float, entropy: float | None, budget: int | None,
                 seed: int) -> DataFrame:
    """(source, blocks, passes, rest_share, cut_block, cut_doc): full passes and
    where the partial one ends, for each source."""
    totals = stored(sizes.groupBy("source").agg(F.sum("tokens").cast("double").alias("tokens")), "mixing-totals")
    exponent = mixing_exponent(totals, max_repeats, entropy)
    raised = F.pow("tokens", F.lit(exponent))
    weight_sum, most_diluted, everything = totals.agg(
        F.sum(raised), F.max(F.col("tokens") / raised), F.sum("tokens")).first()
    if weight_sum is None:
        weight_sum = most_diluted = everything = 1.0
    spend = float(budget) if budget is not None else weight_sum * most_diluted
    quota = raised / weight_sum * spend
    passes = F.floor(quota / F.col("tokens") + 1e-9)
    plan = totals.select(
        "source", passes.alias("passes"), F.greatest(quota - passes * F.col("tokens"), F.lit(0.0)).alias("rest"),
        F.ceil(F.col("tokens") * SOURCE_BLOCKS / everything).alias("blocks"), "tokens")
    plan = stored(plan, "mixing-plan")

    placed = (sizes.withColumnRenamed("source", "_s").join(plan.drop("tokens"), F.col("_s").eqNullSafe(F.col("source")))
              .withColumn("block", _block_place(F.col("passes"), seed)).select("source", "rest", "block", "doc", "tokens"))
    running = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = (placed.groupBy("source", "rest", "block").agg(F.sum("tokens").alias("tokens"))
              .withColumn("upto", F.sum("tokens").over(running)).where(F.col("upto") > F.col("rest")))
    cuts = stored(filled.groupBy("source").agg(F.min(F.struct("block", (F.col("upto") - F.col("tokens")).alias("before")))
                                               .alias("cut")).select("source", "cut.*"), "mixing-cuts")
    by_doc = Window.partitionBy("source").orderBy("doc").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    edge = (placed.withColumnRenamed("source", "_s").withColumnRenamed("block", "_b")
            .join(cuts, F.col("_s").eqNullSafe(F.col("source")) & (F.col("_b") == F.col("block")))
            .withColumn("upto", F.col("before") + F.sum("tokens").over(by_doc))
            .where(F.col("upto") <= F.col("rest")).groupBy("source").agg(F.max("doc").alias("cut_doc")))
    ends = cuts.select("source", F.col("block").alias("cut_block")).alias("c").join(
        edge.alias("e"), F.col("c.source").eqNullSafe(F.col("e.source")), "left").select("c.source", "cut_block", "cut_doc")
    return stored(plan.alias("p").join(ends.alias("n"), F.col("p.source").eqNullSafe(F.col("n.source")), "left").select(
        "p.source", "blocks", "passes", (F.col("rest") / F.col("tokens")).alias("rest_share"), "cut_block", "cut_doc"),
        "mixing-ends").withColumn("spend", F.lit(spend))


def _block_place(mix_pass: Column, seed: int) -> Column:
    """The place, from 0, that a pass gives a document's block among the ``blocks`` of
    its source.  A document's block follows from its hash ``doc``."""
    step = F.element_at(F.array(*map(F.lit, STEPS)), (F.pmod(mix_pass + seed, F.lit(len(STEPS))) + 1).cast("int"))
    start = F.pmod(F.xxhash64(mix_pass, F.lit(seed)), F.col("blocks"))
    return F.pmod(F.pmod("doc", "blocks") * step + start, F.col("blocks"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_repeats: float = 2.0, entropy: float | None = None, budget: int | None = None,
                seed: int = 17, block_tokens: int = 1 << 20) -> DataFrame:
    """``docs`` mixed: rows repeated or left out to meet the source weights.

    Adds ``mix_pass`` (0 for a row's first copy) and ``mix_block``; every block
    holds about ``block_tokens`` tokens with all sources at their weights, its
    rows lie together and in random order.  Without a ``budget`` in tokens it
    is the least with which every document comes at least once.  Rows without
    a source form one source.  Null and empty texts count one token.  Rows
    equal in id and text are taken or left together.  Columns of ``docs`` named
    as the added ones are replaced.  An empty table stays empty.
    """
    own = [c for c in docs.columns if c.lower() not in ("mix_pass", "mix_block")]
    source, doc = F.col(f"`{source_col}`"), F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    sizes = stored(docs.select(source.alias("source"), doc.alias("doc"), token_estimate(f"`{text_col}`").alias("tokens")),
                   "mixing-sizes")
    plan = _budget_plan(sizes, max_repeats, entropy, budget, seed)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in own)).alias("row"), source.alias("_s"), doc.alias("doc"))
    place = _block_place(F.col("passes"), seed)
    more = (place < F.col("cut_block")) | ((place == F.col("cut_block")) & (F.col("doc") <= F.col("cut_doc")))
    copies = F.col("passes") + F.when(more, 1).otherwise(0)
    dealt = (rows.join(plan, F.col("_s").eqNullSafe(F.col("source")))
             .withColumn("mix_pass", F.explode(F.when(copies > 0, F.sequence(F.lit(0).cast("bigint"), copies - 1)))))
    # The blocks of a pass follow one another, and a partial pass ends in its last one.
    chance = F.pmod(F.xxhash64("doc", "mix_pass", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    come = F.when(F.col("mix_pass") < F.col("passes"), F.col("blocks")).otherwise((F.col("cut_block") + 1) / F.col("rest_share"))
    at = (F.col("mix_pass") + (_block_place(F.col("mix_pass"), seed) + chance) / come) / (F.col("passes") + F.col("rest_share"))
    block = F.floor(at * F.ceil(F.col("spend") / block_tokens))
    return (dealt.withColumn("mix_block", block).withColumn("_order", F.xxhash64("doc", "mix_pass"))
            .repartition("mix_block").sortWithinPartitions("mix_block", "_order")
            .select(*(F.col("row").getField(c).alias(c) for c in own), F.col("mix_pass").cast("int").alias("mix_pass"),
                    "mix_block"))


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents in mixed blocks; small sources come up to twice."""
    return mix_sources(read_corpus(spark, root, "documents"))

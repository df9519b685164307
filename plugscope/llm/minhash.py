"""MinHash near-duplicates: documents whose word shingles overlap enough.

One hash per shingle fills all bins of a sketch (one-permutation hashing): the
sorted hashes fall into equal ranges, and each range keeps its least.  An empty
bin borrows from the first filled one in an order of its own (optimal
densification), so texts of a few words are found as surely as long ones.
Bins are taken together in bands, and texts that agree in a band share a
bucket.  Every bucket is a star: its members are compared with its centre, not
with each other.  Only where that leaves a bucket in several groups are the texts
outside the largest one compared with all others, inside tasks that share out the
work.  Links count only when the full shingle sets confirm them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope.llm.common import read_corpus, stored, text_slices, utf8
from plugscope.operators.graph import connected_components

# Two texts that share 80 % of their shingles miss each other in all bands once
# in two million times: (1 - 0.8 ** ROWS) ** BANDS.
BANDS = 48
ROWS = 6
LEAST_PERCENT = 80
PART_SHINGLES = 1_000_000   # shingles on either side of one comparison task
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    """64-bit numbers scattered over the whole range (the SplitMix64 finisher)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_hashes(text: bytes, shingle: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``shingle`` words (of all its
    words, if it has fewer).  Words are runs of anything but ASCII white space,
    A-Z lower-cased; without words the result is empty."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs = runs * _ODD + single[i:len(single) - width + 1 + i]
    return np.unique(_mixed(runs))


class Sketcher:
    """Turns sorted shingle hashes into one bucket key per band."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS):
        self.shape, bins = (bands, rows), bands * rows
        self.edges = np.array([(i << 64) // bins for i in range(bins)], np.uint64)
        self.order = _mixed(np.arange(bins * bins, dtype=np.uint64)).reshape(bins, bins)
        self.weights = _mixed(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        self.band = _mixed(np.arange(bands, dtype=np.uint64) + _ODD)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(hashes, self.edges)
        filled = starts < np.append(starts[1:], len(hashes))
        least = hashes[np.minimum(starts, len(hashes) - 1)]
        if not filled.all():
            full, empty = np.flatnonzero(filled), np.flatnonzero(~filled)
            least[empty] = least[full[self.order[np.ix_(empty, full)].argmin(axis=1)]]
        return _mixed((least.reshape(self.shape) * self.weights).sum(axis=1, dtype=np.uint64) + self.band)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    flat = np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def sketches(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, node, size, keys) for every row: ``node`` stands for the text, ``size``
    is its number of distinct shingles, ``keys`` its bucket in each band (none
    without words)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher()
        for batch in batches:
            sizes, keys = [], []
            for _, texts in text_slices(batch.column(2)):
                for text in texts:
                    hashes = shingle_hashes(text, shingle)
                    sizes.append(len(hashes))
                    keys.append(sketcher.keys(hashes) if len(hashes) else hashes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), _lists(keys)],
                ["id", "node", "size", "keys"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), _node(text_col), utf8(text_col).alias("text")).mapInArrow(
        scan, f"id {kind}, node BIGINT, size BIGINT, keys ARRAY<BIGINT>")


def _node(text_col: str):
    return F.xxhash64(F.col(text_col).cast("string")).alias("node")


def shingle_sets(docs: DataFrame, nodes: DataFrame, text_col: str, shingle: int) -> DataFrame:
    """(node, hashes): the shingle sets of the texts named in ``nodes``, once each."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), _lists([shingle_hashes(t, shingle) for t in texts])],
                    ["node", "hashes"])

    texts = docs.select(_node(text_col), utf8(text_col).alias("text")).join(nodes, "node", "left_semi")
    return texts.dropDuplicates(["node"]).mapInArrow(scan, "node BIGINT, hashes ARRAY<BIGINT>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose full sets share at least ``percent`` of their union."""
    both = (pairs.join(sets.select(F.col("node").alias("b"), F.col("hashes").alias("of_b")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("of_a")), "a")
            .select("a", "b", F.size("of_a").cast("long").alias("size_a"), F.size("of_b").alias("size_b"),
                    F.size(F.array_intersect("of_a", "of_b")).alias("common")))
    return both.where(100 * F.col("common") >= percent * (F.col("size_a") + F.col("size_b") - F.col("common"))).select("a", "b")


def _stars(shared: DataFrame, percent: int) -> DataFrame:
    """(a, b): each text with the least centre of its buckets, if their sizes
    allow the similarity."""
    possible = 100 * F.least("size", "centre_size") >= percent * F.greatest("size", "centre_size")
    return (shared.where((F.col("node") != F.col("centre")) & possible)
            .groupBy(F.col("node").alias("b")).agg(F.min("centre").alias("a")))


def _in_several_groups(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, size, root, family) of the texts in buckets that hold more than one
    group; texts that such buckets connect are a family."""
    rooted = shared.select("key", "node", "size").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = (rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("node").alias("centre"))
               .where(F.col("low") != F.col("high")).select("key", "centre"))
    members = stored(rooted.join(several, "key").select("node", "size", "root", "centre").distinct(), "minhash-open")
    families = connected_components(members, "node", "centre").select("node", F.col("root").alias("family"))
    return (members.select("node", "size", "root").distinct().join(families, "node", "left")
            .withColumn("family", F.coalesce("family", "node")))


def _comparisons(members: DataFrame) -> DataFrame:
    """(family, ask, among, node, root, asks): texts dealt to comparisons.

    Texts outside their family's largest group ask, and all texts are asked.  Both
    sides are split into parts of about PART_SHINGLES, so a large family is spread
    over many tasks, and a few stray texts cost one pass over their family.
    """
    per_root = members.groupBy("family", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    largest = per_root.groupBy("family").agg(F.max(F.struct("n", "root", "size")).alias("most"), F.sum("size").alias("all"))
    parts = largest.select("family", F.col("most.root").alias("largest"),
                           F.ceil((F.col("all") - F.col("most.size")) / PART_SHINGLES).alias("asking"),
                           F.ceil(F.col("all") / PART_SHINGLES).alias("asked"))
    dealt = members.join(parts, "family")

    def copies(asks: bool, own: str, other: str, names: list[str]) -> DataFrame:
        return dealt.where(F.col("root") != F.col("largest") if asks else F.lit(True)).select(
            "family", F.pmod(F.xxhash64("node"), F.col(own)).alias(names[0]),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(names[1]), "node", "root", F.lit(asks).alias("asks"))

    return copies(True, "asking", "asked", ["ask", "among"]).unionByName(copies(False, "asked", "asking", ["among", "ask"]))


def links_between_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) links that connect all groups of a family that any two of its texts link."""

    def scan(table: pa.Table) -> pa.Table:
        node, root, asks = (table.column(c).to_numpy() for c in ("node", "root", "asks"))
        hashes = table.column("hashes").combine_chunks()
        ends, codes = hashes.offsets.to_numpy(), np.unique(hashes.flatten().to_numpy(), return_inverse=True)[1]
        asked = np.flatnonzero(~asks)
        sizes = np.diff(ends)
        flat = np.concatenate([codes[ends[i]:ends[i + 1]] for i in asked])
        starts = np.concatenate(([0], sizes[asked].cumsum()[:-1]))
        has = np.zeros(len(codes), np.int32)
        # A link joins two groups, so there are fewer links than groups, however many texts are alike.
        group = np.unique(root, return_inverse=True)[1]
        links: list[tuple[int, int]] = []
        for i in np.flatnonzero(asks):
            own = codes[ends[i]:ends[i + 1]]
            has[own] = 1
            common = np.add.reduceat(has[flat], starts)
            has[own] = 0
            near = asked[(100 + percent) * common >= percent * (sizes[i] + sizes[asked])]
            others, first = np.unique(group[near], return_index=True)
            new = others != group[i]
            if new.any():
                links += [(int(node[i]), int(node[at])) for at in near[first[new]]]
                group[np.isin(group, others[new])] = group[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return (_comparisons(members).join(sets, "node").groupBy("family", "ask", "among")
            .applyInArrow(scan, "a BIGINT, b BIGINT"))


def text_groups(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, root) of every text that is linked to another.

    ``shared`` has a row (key, node, size, centre, centre_size) for each text in a
    bucket with others.  Each text first meets one centre.  Where buckets then still
    hold several groups, their texts are compared inside tasks, which yield one link
    between two groups instead of all pairs.
    """
    groups = connected_components(confirmed(_stars(shared, percent), sets, percent), "a", "b")
    members = stored(_in_several_groups(shared, groups), "minhash-families")
    more = links_between_groups(members, sets, percent)
    return connected_components(more.union(groups.select("root", "node")), "a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 5, percent: int = LEAST_PERCENT) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two texts are linked when their sets of ``shingle``-word runs share at least
    ``percent`` (80 or more) of their union; ``component_id`` is the least id
    reachable over links.  Null, empty and blank texts have no shingles and stay
    alone, each under its own id.  Repeated rows stay repeated, in one group; a
    row with a null id is grouped, and a group of such rows alone has a null
    ``component_id``.  Other columns of ``docs`` are not read.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must lie between {LEAST_PERCENT} and 100")
    rows = stored(sketches(docs, id_col, text_col, shingle), "minhash")
    buckets = (rows.where(F.col("size") > 0).dropDuplicates(["node"])
               .select("node", "size", F.explode("keys").alias("key")))
    stars = (buckets.groupBy("key").agg(F.min(F.struct("node", "size")).alias("least"), F.max("node").alias("last"))
             .where(F.col("least.node") != F.col("last"))
             .select("key", F.col("least.node").alias("centre"), F.col("least.size").alias("centre_size")))
    shared = stored(buckets.join(stars, "key"), "minhash-buckets")
    sets = stored(shingle_sets(docs, shared.select("node").distinct(), text_col, shingle), "minhash-sets")
    groups = text_groups(shared, sets, percent)
    texts = rows.groupBy("node").agg(F.min("id").alias("first_id")).join(groups, "node", "left").select(
        "node", "first_id", F.coalesce("root", "node").alias("root"))
    least = texts.groupBy("root").agg(F.min("first_id").alias("least_id"))
    named = texts.join(least, "root").select("node", "least_id")
    return rows.join(named, "node").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("least_id")).otherwise(F.col("id")).alias("component_id"))


def near_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document by its word pairs, and whether it
    is the one to keep of its group."""
    groups = near_duplicate_groups(read_corpus(spark, root, "documents"), shingle=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))

"""SimHash near-duplicates: fingerprints, links within a few bits, groups.

Two 64-bit fingerprints at most four bits apart differ by at most one bit in
one of three segments.  So each fingerprint is indexed under every segment
with every one of its bits wildcarded (64 keys); rows that share a key are
compared by their whole fingerprints.  Only distinct fingerprints are indexed,
and a key with many of them yields a spanning set of links instead of all
pairs, so groups of copies cost in proportion to their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope.llm.common import free_names, read_corpus, stored, text_slices, utf8
from plugscope.operators.graph import connected_components

SEED = 42
BITS = 64
SMALL_GROUP = 4


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 without words.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  Each
    run of ``shingle`` words (all words, if fewer) votes with its XXH64; a bit
    is set when more than half of the votes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.fromiter(map(len, words), np.int64, len(words)).cumsum() + np.arange(len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle:
        starts, ends = starts[:1 - shingle or None], ends[shingle - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    pieces = map(joined.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    votes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(votes), 1 << 16):
        part = votes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(votes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, text_hash, fingerprint) for every row of ``docs``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text, shingle) for _, texts in text_slices(batch.column(1)) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(marks, pa.int64())],
                                             ["id", "text_hash", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"), F.xxhash64(text_col).alias("h")).mapInArrow(
        scan, f"id {kind}, text_hash BIGINT, fingerprint BIGINT")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fewest segments of which one has at most one
    of ``max_bits`` differences."""
    count = max_bits // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def one_wildcard_keys(column: str, max_bits: int) -> list:
    """For each bit, the segment around it with that bit cleared, as (bit, value)."""
    keys = []
    for first, width in _segments(max_bits):
        value = F.shiftrightunsigned(F.col(column), first).bitwiseAND(F.lit((1 << width) - 1))
        keys += [F.struct(F.lit(first + bit).cast("tinyint").alias("bit"),
                          value.bitwiseAND(F.lit(((1 << width) - 1) & ~(1 << bit))).alias("value"))
                 for bit in range(width)]
    return keys


def spanning_links(marks: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within ``max_bits`` that connect all of ``marks`` that such links
    can connect.  A mark leaves the pool once reached, so a dense group takes a
    few passes over it."""
    pool = marks
    frontier: list = []
    while len(pool):
        if not frontier:
            frontier, pool = [pool[0]], pool[1:]
        near = np.bitwise_count(pool ^ (mark := frontier.pop())) <= max_bits
        if near.any():
            found, pool = pool[near], pool[~near]
            yield np.full(len(found), mark), found
            frontier.extend(found)


def _links_of(keys: np.ndarray, marks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows sorted by key, all rows of a key present."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    left, right = [marks[:0]], [marks[:0]]
    group = np.repeat(np.where(sizes <= SMALL_GROUP, np.arange(len(sizes)), -1), sizes)
    for step in range(1, SMALL_GROUP):
        a, b = marks[:-step], marks[step:]
        near = (group[:-step] == group[step:]) & (group[step:] >= 0) & (np.bitwise_count(a ^ b) <= max_bits)
        left.append(a[near])
        right.append(b[near])
    for i in np.flatnonzero(sizes > SMALL_GROUP):
        for a, b in spanning_links(marks[starts[i]:starts[i] + sizes[i]], max_bits):
            left.append(a)
            right.append(b)
    return np.concatenate(left), np.concatenate(right)


def near_links(marks: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) pairs of distinct fingerprints at most ``max_bits`` apart that
    connect the same groups as all such pairs would.  ``marks``: a column
    ``fingerprint`` without repeats."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links(keys, values):
            a, b = _links_of(keys, values, max_bits)
            return pa.RecordBatch.from_arrays(
                [pa.array(side.view(np.int64)) for side in (np.minimum(a, b), np.maximum(a, b))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys, values = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            values = values.view(np.uint64)  # numpy counts the bits of a signed number's absolute value
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (held and held[0][0][0] != keys[-1]):
                whole = [*held, (keys[:last], values[:last])]
                yield links(*(np.concatenate([part[i] for part in whole]) for i in (0, 1)))
                held = []
            held.append((keys[last:], values[last:]))
        if held:
            yield links(*(np.concatenate([part[i] for part in held]) for i in (0, 1)))

    keyed = (marks.select("fingerprint", F.explode(F.array(*one_wildcard_keys("fingerprint", max_bits))).alias("k"))
             .select(F.shiftleft(F.col("k.bit").cast("bigint"), 33).bitwiseOR(F.col("k.value")).alias("key"), "fingerprint"))
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(scan, "a BIGINT, b BIGINT").distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprints of all rows, and (fingerprint, root, component_id)."""
    if not 2 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 2 and 7")
    marks = stored(fingerprints(docs, id_col, text_col, shingle), "simhash")
    firsts = marks.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(near_links(firsts.select("fingerprint"), max_bits), "a", "b")
    rooted = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marks, rooted.join(least, "root").select("fingerprint", "root", "component_id")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(id, fingerprint BIGINT, component_id) for every row of ``docs``.

    ``component_id`` is the least id reachable over links of fingerprints at
    most ``max_bits`` (2 to 7) apart.  Null and empty texts have fingerprint 0
    and are linked like any other.  Repeated rows stay repeated, in one group;
    a row with a null id is grouped, and a group of such rows alone has a null
    ``component_id``.  Other columns of ``docs`` are not read.
    """
    marks, groups = _grouped(docs, id_col, text_col, shingle, max_bits)
    return marks.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` from each near-duplicate group, that with the least id.

    Ids may be null or repeat: such rows are told apart by their texts, and of
    fully tied rows one stays.
    """
    marks, groups = _grouped(docs, id_col, text_col, shingle, max_bits)
    rows = marks.groupBy("fingerprint", "id", "text_hash").agg(F.count(F.lit(1)).alias("n"))
    own_hash, kept_id, kept_hash, copies = free_names(docs, "text_hash", "kept_id", "kept_hash", "copies")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash", "n")
    chosen = stored(rows.join(groups, "fingerprint").groupBy("root").agg(F.min(order).alias("k"))
                    .select(F.col("k.id").alias(kept_id), F.col("k.text_hash").alias(kept_hash), F.col("k.n").alias(copies)),
                    "simhash-kept")
    own = docs.columns
    kept = docs.withColumn(own_hash, F.xxhash64(text_col)).join(
        chosen, (F.col(own_hash) == F.col(kept_hash)) & F.col(id_col).eqNullSafe(F.col(kept_id)), "left_semi")
    if not chosen.where(F.col(copies) > 1).isEmpty():
        kept = kept.dropDuplicates([id_col, own_hash])
    return kept.select(*(F.col(f"`{c}`") for c in own))


def near_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, its fingerprint as 16 hex digits."""
    groups = near_duplicate_groups(read_corpus(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

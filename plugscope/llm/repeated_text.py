"""Exact removal of long passages that occur more than once in a corpus.

In a suffix array cut off at the threshold length, suffixes that are equal so
far are the repeated windows.  They are found by radix passes from the most
significant digit, and a window that is alone after any pass is done:

1. The first digit is a short gram.  To keep the shuffle small, windows share
   one: each window is filed under the least gram within it (its anchor), so
   equal windows meet whatever surrounds them, and a run of windows is one row.
2. Runs whose whole text occurs again are repeated throughout.  This settles
   copies in proportion to their number.
3. Only runs that share an anchor with different ones send their bytes.  Their
   windows are sorted by the hash of their first half, then by the second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope.llm.common import annotated, free_names, read_corpus, stored, text_slices, utf8

GRAM = 32
#: Runs under one anchor that a task compares; the windows of larger groups
#: are counted one by one instead.
TOGETHER = 10_000
#: Bytes of runs sorted at a time, and bits of a place within a slice.
SORTED_BYTES, PLACE_BITS = 1 << 19, 24
#: Bytes hashed at a time, also of a single text; the hashes take many times as much.
SLICE = 1 << 20
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring pieces to that of both together."""
    mixed = (left ^ (left >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + right
    return mixed ^ (mixed >> np.uint64(29))


def piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each place, by doubling."""
    power, step, whole, done = _BYTES[data], 1, None, 0
    while True:
        if size & step:
            n = len(data) - done - step + 1
            whole = power if whole is None else _join(whole[:n], power[done:done + n])
            done += step
        if done == size:
            return whole
        power = _join(power[:-step], power[step:])
        step *= 2


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, values.max(), values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n - width + 1], behind[width - 1:n])


def window_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text, first, last, gram) of runs of windows with the same anchor."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    grams = piece_hashes(data, GRAM)
    mask = np.uint64((1 << PLACE_BITS) - 1)
    runs = []
    # Among equal grams the first counts; places are kept within PLACE_BITS.
    for low in range(0, len(data) - length + 1, 1 << 23):
        part = grams[low:low + (1 << 23) + length - GRAM]
        placed = (part & ~mask) | np.arange(len(part), dtype=np.uint64)
        runs.append((least_in_window(placed, length - GRAM + 1) & mask).astype(np.int64)[:1 << 23] + low)
    anchors = np.concatenate(runs)
    text = np.searchsorted(bounds, np.arange(len(anchors)), side="right") - 1
    inside = np.arange(len(anchors)) + length <= bounds[text + 1]
    place = np.flatnonzero(inside)
    if not len(place):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    new = np.concatenate(([True], (anchors[place[1:]] != anchors[place[:-1]]) | (text[place[1:]] != text[place[:-1]])))
    starts = np.flatnonzero(new)
    first, last = place[starts], place[np.append(starts[1:], len(place)) - 1]
    owner = text[first]
    return owner, first - bounds[owner], last - bounds[owner], grams[anchors[first]].view(np.int64)


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """(id, text_hash, gram, whole, first, last) for all runs of all texts."""
    def runs_of(texts: list[bytes], batch: pa.RecordBatch, row: int, offset: int) -> pa.RecordBatch:
        """The runs of ``texts``, which stand from ``row`` on and from ``offset`` on in their rows."""
        owner, first, last, gram = window_runs(texts, length)
        whole = [xxhash.xxh3_64_intdigest(texts[t][a:b + length]) for t, a, b in
                 zip(owner.tolist(), first.tolist(), last.tolist())]
        at = pa.array(owner + row)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(at), batch.column(1).take(at), pa.array(gram),
             pa.array(np.array(whole, np.uint64).view(np.int64)), pa.array(first + offset, pa.int32()),
             pa.array(last + offset, pa.int32())],
            ["id", "text_hash", "gram", "whole", "first", "last"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = SLICE + length - 1  # holds the windows that start in one slice
        for batch in batches:
            for row, texts in text_slices(batch.column(2), SLICE):
                yield runs_of([t[:piece] for t in texts], batch, row, 0)
                # Only the last text of a slice can be longer than one.
                for at in range(SLICE, len(texts[-1]) - length + 1, SLICE):
                    yield runs_of([texts[-1][at:at + piece]], batch, row + len(texts) - 1, at)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text_hash", "text").mapInArrow(
        scan, f"id {kind}, text_hash BIGINT, gram BIGINT, whole BIGINT, first INT, last INT")


def _windows(rows: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    """(row, window start in its run, first digit, second digit) of all windows
    of (gram, first, bytes) rows; the first digit includes the gram."""
    data = np.frombuffer(b"".join(r[2] for r in rows), np.uint8)
    sizes = np.fromiter((len(r[2]) for r in rows), np.int64, len(rows))
    counts = sizes - length + 1
    row = np.repeat(np.arange(len(rows)), counts)
    at = np.arange(len(row)) - np.repeat(counts.cumsum() - counts, counts)
    place = at + (sizes.cumsum() - sizes)[row]
    half = length // 2
    grams = np.fromiter((r[0] for r in rows), np.int64, len(rows)).view(np.uint64)
    return (row, at, _join(piece_hashes(data, half)[place], grams[row]), piece_hashes(data, length - half)[place + half])


def _alike(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def repeated_windows(rows: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, window start in its run) of the windows that occur again, by two
    digit passes."""
    row, at, first, second = _windows(rows, length)
    kept = np.flatnonzero(_alike(first))
    kept = kept[_alike(_join(first[kept], second[kept]))]
    return row[kept], at[kept]


def _compare(open_runs: DataFrame, length: int) -> DataFrame:
    """(id, text_hash, begin, end) of repeated bytes among runs that share a gram."""
    schema = f"id {open_runs.schema['id'].dataType.simpleString()}, text_hash BIGINT, begin INT, end INT"

    def ranges(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        row, at = repeated_windows([r[2:] for r in rows], length)
        new = np.concatenate(([True], (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)))[:len(row)]
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(row))[:len(starts)] - 1
        own = [rows[i] for i in row[starts].tolist()]
        base = np.array([r[3] for r in own], np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in own], kind), pa.array([r[1] for r in own], pa.int64()),
             pa.array(base + at[starts], pa.int32()), pa.array(base + at[ends] + length, pa.int32())],
            ["id", "text_hash", "begin", "end"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, group, kind = [], 0, None, None
        for batch in batches:
            kind = batch.column(0).type
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[2] != group and size >= SORTED_BYTES:
                    yield ranges(held, kind)
                    held, size = [], 0
                group = row[2]
                held.append(row)
                size += len(row[4])
        if held:
            yield ranges(held, kind)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                rows = list(zip(*(part.column(i).to_pylist() for i in (2, 3, 4))))
                row, at, first, second = _windows(rows, length)
                begin = np.array([r[1] for r in rows], np.int64)[row] + at
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(begin, pa.int32()),
                     pa.array(begin + length, pa.int32()), pa.array(first.view(np.int64)), pa.array(second.view(np.int64))],
                    ["id", "text_hash", "begin", "end", "d1", "d2"])

    columns = ["id", "text_hash", "gram", "first", "bytes"]
    few = (open_runs.where(F.col("n_runs") <= TOGETHER).select(*columns).repartition("gram").sortWithinPartitions("gram")
           .mapInArrow(scan, schema))
    if open_runs.where(F.col("n_runs") > TOGETHER).isEmpty():
        return few
    windows = open_runs.where(F.col("n_runs") > TOGETHER).select(*columns).mapInArrow(spread, schema + ", d1 BIGINT, d2 BIGINT")
    again = windows.groupBy("d1", "d2").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return few.union(windows.join(again, ["d1", "d2"], "left_semi").select("id", "text_hash", "begin", "end"))


CUT = "n_bytes BIGINT, removed ARRAY<STRUCT<begin: BIGINT, end: BIGINT>>, remaining BINARY"


def cut_ranges(texts: list[bytes], ranges: list[list | None]) -> list[pa.Array]:
    """Each text without the union of its ranges."""
    removed, remaining = [], []
    for text, found in zip(texts, ranges):
        spans: list[list[int]] = []
        for begin, end in sorted((r["begin"], r["end"]) for r in found or ()):
            if spans and begin <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([begin, end])
        bounds = [0, *(x for s in spans for x in s), len(text)]
        remaining.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
        removed.append([{"begin": a, "end": b} for a, b in spans])
    return [pa.array([len(t) for t in texts], pa.int64()),
            pa.array(removed, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), pa.array(remaining, pa.binary())]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with n_bytes, removed and remaining.

    ``removed`` are the maximal byte ranges covered by strings of ``length``
    UTF-8 bytes (64 or more) that also start elsewhere in the corpus, in the
    same text or another; ``remaining`` is the rest, as bytes.  A range may end
    within a character.  Null texts are empty, and shorter texts stay whole.
    Of repeated rows with long texts nothing remains, as each repeats the
    others.  Ids may be null or repeat.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} or more")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text_col).alias("text_hash"), utf8(text_col).alias("text"))
    runs = stored(_runs(texts, length), "repeats-runs")
    wholes = runs.groupBy("gram", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "text_hash", "first", "last")).alias("one"))
    wholes = stored(wholes, "repeats-wholes")
    shared = wholes.groupBy("gram").agg(F.count(F.lit(1)).alias("n_runs"))

    copied = runs.join(wholes.where("n > 1").select("gram", "whole"), ["gram", "whole"], "left_semi").select(
        "id", "text_hash", F.col("first").alias("begin"), (F.col("last") + length).alias("end"))

    ends = wholes.join(shared.where("n_runs > 1"), "gram").select(
        "gram", "n_runs", F.col("one.id").alias("_id"), F.col("one.text_hash").alias("_hash"), "one.first", "one.last")
    with_bytes = stored(texts.join(ends, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))).select(
        "id", "text_hash", "gram", "first", F.expr(f"substring(text, first + 1, last - first + {length})").alias("bytes"),
        "n_runs"), "repeats-open")

    its_id, its_hash, ranges = free_names(docs, "range_id", "range_hash", "ranges")
    found = (copied.union(_compare(with_bytes, length)).groupBy("id", "text_hash")
             .agg(F.collect_list(F.struct("begin", "end")).alias(ranges))
             .select(F.col("id").alias(its_id), F.col("text_hash").alias(its_hash), ranges))
    marked = docs.join(found, F.col(f"`{id_col}`").eqNullSafe(F.col(its_id)) & (F.xxhash64(text_col) == F.col(its_hash)), "left")
    return annotated(marked, text_col, cut_ranges, CUT, list(docs.columns if keep is None else keep), [ranges])


def repeated_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, bytes and ranges removed as repeats, digest of the rest."""
    cut = remove_repeats(read_corpus(spark, root, "documents").select("doc_id", "text"), keep=["doc_id"])
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("remaining")).alias("n_removed"),
                      F.size("removed").cast("bigint").alias("n_spans"), F.sha2("remaining", 256).alias("kept_sha256"))

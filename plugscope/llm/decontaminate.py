"""Benchmark decontamination: which documents repeat passages of benchmark items.

A passage is a window of consecutive item words.  A document that holds a
window holds each of the window's short word runs (shingles), so it is enough
to look for the rarest one: shingles are counted over all documents, every
window is indexed under its rarest shingle only, and a document is searched
for those.  A hit fixes where the window would have to start; if it fits in
there, all its words are compared.

The index of a benchmark block travels to the tasks; a benchmark larger than
one block is worked through block by block over the same documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope.llm.common import annotated, read_corpus, stored, text_slices, utf8

#: Benchmark text of one block; it also keeps three word numbers within 63 bits.
BLOCK_BYTES = 8 << 20
SHINGLE = 3
#: Candidate places compared at a time.
COMPARED = 1 << 16

_KEPT = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_FOLD = bytes(c if c in _KEPT else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of digits, ASCII letters (lower-cased) and non-ASCII characters."""
    return text.translate(_FOLD).split()


class WindowIndex:
    """The distinct windows of a block of items, by length, and who holds them."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                holders.setdefault(tuple(ids[at:at + window]), set()).add(item)
        self.base = len(self.numbers) + 1
        self.windows = {}
        self.holders = {}
        for n in sorted({len(w) for w in holders}):
            own = [w for w in holders if len(w) == n]
            self.windows[n] = np.array(own, np.int32)
            self.holders[n] = [sorted(holders[w], key=str) for w in own]
        self.anchors: dict[int, tuple[np.ndarray, ...]] = {}

    def codes(self, ids: np.ndarray, size: int) -> np.ndarray:
        """One number for each run of ``size`` words; 0 where one is unknown."""
        n = max(0, ids.shape[-1] - size + 1)
        code = np.zeros((*ids.shape[:-1], n), np.int64)
        known = np.ones(code.shape, bool)
        for i in range(size):
            part = ids[..., i:i + n]
            code = code * self.base + part
            known &= part > 0
        return np.where(known, code, 0)

    def shingles(self) -> dict[int, np.ndarray]:
        """By shingle size, the sorted codes of all shingles of the windows."""
        found: dict[int, list] = {}
        for n, windows in self.windows.items():
            found.setdefault(min(n, SHINGLE), []).append(np.unique(self.codes(windows, min(n, SHINGLE))))
        return {size: np.unique(np.concatenate(parts)) for size, parts in found.items()}

    def choose_anchors(self, seen: dict[tuple[int, int], int]) -> None:
        """Indexes every window under its shingle that documents hold least."""
        for n, windows in self.windows.items():
            size = min(n, SHINGLE)
            codes = self.codes(windows, size)
            values, where = np.unique(codes, return_inverse=True)
            counts = np.array([seen.get((size, int(v)), 0) for v in values], np.int64)
            offset = counts[where.reshape(codes.shape)].argmin(axis=1)
            anchor = codes[np.arange(len(codes)), offset]
            order = np.argsort(anchor, kind="stable")
            keys, starts = np.unique(anchor[order], return_index=True)
            self.anchors[n] = keys, np.append(starts, len(order)), order, offset[order]

    def numbered(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of the texts, a 0 after each, and where each text starts."""
        lists = [words_of(t) for t in texts]
        for words in lists:
            words.append(b"")
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        ids = np.fromiter(map(self.numbers.get, chain.from_iterable(lists), repeat(0)), np.int32, int(sizes.sum()))
        return ids, np.concatenate(([0], sizes.cumsum()))

    def matches(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(window length, starts in ``ids``, window rows) of all occurrences."""
        for n, (keys, starts, rows, offsets) in self.anchors.items():
            codes = self.codes(ids, min(n, SHINGLE))
            at = np.searchsorted(keys, codes)
            places = np.flatnonzero((codes > 0) & (keys[np.minimum(at, len(keys) - 1)] == codes))
            firsts, sizes = starts[at[places]], starts[at[places] + 1] - starts[at[places]]
            ends = sizes.cumsum()
            for low in range(0, int(ends[-1]) if len(ends) else 0, COMPARED):
                k = np.arange(low, min(low + COMPARED, int(ends[-1])))
                place = np.searchsorted(ends, k, side="right")
                entry = firsts[place] + k - (ends[place] - sizes[place])
                begin = places[place] - offsets[entry]
                fits = (begin >= 0) & (begin + n <= len(ids))
                begin, row = begin[fits], rows[entry[fits]]
                same = (ids[begin[:, None] + np.arange(n)] == self.windows[n][row]).all(axis=1)
                yield n, begin[same], row[same]


def _shingle_counts(docs: DataFrame, text_col: str, index: WindowIndex) -> dict[tuple[int, int], int]:
    """How often all documents hold each shingle of the index."""
    known = index.shingles()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(codes), np.int64) for size, codes in known.items()}
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                ids, _ = index.numbered(texts)
                for size, codes in known.items():
                    here = index.codes(ids, size)
                    here = here[here > 0]
                    at = np.minimum(np.searchsorted(codes, here), len(codes) - 1)
                    totals[size] += np.bincount(at[codes[at] == here], minlength=len(codes))
        for size, codes in known.items():
            some = totals[size] > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(some.sum(), size, np.int32)), pa.array(codes[some]), pa.array(totals[size][some])],
                ["size", "code", "n"])

    counts = (docs.select(utf8(text_col).alias("t")).mapInArrow(scan, "size INT, code BIGINT, n BIGINT")
              .groupBy("size", "code").agg(F.sum("n").alias("n")))
    return {(r["size"], r["code"]): r["n"] for r in counts.collect()}


def _search(index: WindowIndex, texts: list[bytes], earlier: list | None = None) -> list[pa.Array]:
    ids, bounds = index.numbered(texts)
    edges = np.zeros(len(ids) + 1, np.int64)
    items: list[set] = [set() for _ in texts]
    for n, begin, row in index.matches(ids):
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + n, -1)
        doc = np.searchsorted(bounds, begin, side="right") - 1
        for d, w in np.unique(np.stack([doc, row]), axis=1).T.tolist():
            items[d].update(index.holders[n][w])
    hit = edges.cumsum()[:-1] > 0
    if earlier is not None:
        for d, (runs, before) in enumerate(earlier):
            items[d].update(before)
            for a, b in runs:
                hit[bounds[d] + a:bounds[d] + b] = True
    change = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    first, last = change[::2], change[1::2]
    doc = np.searchsorted(bounds, first, side="right") - 1
    runs: list[list] = [[] for _ in texts]
    for d, a, b in zip(doc.tolist(), (first - bounds[doc]).tolist(), (last - bounds[doc]).tolist()):
        runs[d].append({"first": a, "end": b})
    return [pa.array(np.diff(bounds) - 1, pa.int64()),
            pa.array(runs, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
            pa.array([sorted(i, key=lambda x: (x is None, x or "")) for i in items], pa.list_(pa.string()))]


FOUND = "n_words BIGINT, hit_runs ARRAY<STRUCT<first: BIGINT, end: BIGINT>>, items ARRAY<STRING>"


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                            keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with n_words, hit_runs and items.

    ``hit_runs`` are the word ranges covered by any window of ``window``
    consecutive item words; an item with fewer words is one window.  ``items``
    are the ids (as strings, sorted) of items with a window in the document.
    Null and empty texts have no words and no hits, on either side.  Repeated
    items count once by id; items without an id count as one, null, id.  An
    empty benchmark hits nothing.
    """
    items = benchmark.select(F.col(f"`{item_col}`").cast("string").alias("item"), utf8(item_text_col).alias("words"))
    total = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    part = F.pmod(F.xxhash64("item", "words"), F.lit(blocks))
    out, kept = docs, list(docs.columns if keep is None else keep)
    for block in range(blocks):
        rows = items.where(part == block).collect() if blocks > 1 else items.collect()
        index = WindowIndex([(r["item"], bytes(r["words"] or b"")) for r in rows], window)
        index.choose_anchors(_shingle_counts(docs, text_col, index))
        last = block == blocks - 1
        if block == 0:
            def measure(texts, index=index):
                return _search(index, texts)
            using = []
        else:
            def measure(texts, runs, before, index=index):
                return _search(index, texts, [([(r["first"], r["end"]) for r in rs], b) for rs, b in zip(runs, before)])
            using = ["hit_runs", "items"]
        out = annotated(out, text_col, measure, FOUND, kept if last else list(dict.fromkeys([*kept, text_col])), using)
        if not last:
            out = stored(out, "decontaminate")
    return out


def benchmark_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items hit."""
    found = find_benchmark_passages(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"),
                                    keep=["doc_id"])
    hit = F.aggregate("hit_runs", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["first"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))

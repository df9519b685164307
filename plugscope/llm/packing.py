"""Packed token sequences for training.

Documents become token ids of a public byte-level vocabulary.  A document
longer than a sequence is cut into pieces that cover all its tokens; pieces
are then packed into sequences by best fit decreasing: the longest piece goes
to the fullest sequence that still has room, found in a segment tree over
the free capacities.  Sequences are written as binary rows of ids, with the
cumulative lengths of their segments and positions that restart in each.

Packing works on blocks of rows as they are read, so memory is bounded and
no text is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope.llm.common import read_corpus, text_slices, utf8

#: How the vocabulary's authors split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space within or at the end of white space belongs to a longer piece.
_SPACES = re.compile(r"\s (?:\s|\Z)")
#: White space is encoded in pieces of this length, as the tokenizer fails on a very long run.
LONG_BLANK = 5000
_LONG_BLANK = re.compile(rf"(\s{{{LONG_BLANK}}})")
#: Words remembered by a task, and the longest that is.
REMEMBERED, LONGEST = 1 << 19, 64
#: Tokens packed together.
BLOCK_TOKENS = 4 << 20


def load_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of lines ``<base64 token> <id>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}


class Encoder(dict):
    """Text to little-endian ids; remembers the ids of words, as most recur."""

    def __init__(self, ranks: dict[bytes, int], kind: str):
        super().__init__()
        self.coding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.kind = kind

    def plain(self, text: str) -> bytes:
        pieces = _LONG_BLANK.split(text) if len(text) > LONG_BLANK else [text]
        return b"".join(np.array(self.coding.encode_ordinary(piece), self.kind).tobytes() for piece in pieces)

    def __missing__(self, word: str) -> bytes:
        ids = self.plain(word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The same ids as of the text in one piece: a split never spans the
        start of a space before a word."""
        if _SPACES.search(text):
            return self.plain(text)
        first, *rest = text.split(" ")
        return self.plain(first) + b"".join([self[" " + word] for word in rest])


class Capacities:
    """Open sequences by free capacity, in a segment tree over capacities."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, free: int, sequence: int) -> None:
        self.open[free].append(sequence)
        self._count(free, 1)

    def _count(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """(free, sequence) with the least free capacity of ``need`` or more."""
        node = need + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                node += not self.counts[node]
        free = node - self.leaves
        self._count(free, -1)
        return free, self.open[free].pop()


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Piece numbers of each sequence, packed by best fit decreasing."""
    room, packed = Capacities(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        free, sequence = room.take(lengths[piece]) or (capacity, len(packed))
        if sequence == len(packed):
            packed.append([])
        packed[sequence].append(piece)
        if free > lengths[piece]:
            room.add(free - lengths[piece], sequence)
    return packed


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 2048) -> DataFrame:
    """Packed sequences of ``length`` token ids.

    Columns: ``tokens`` and ``positions`` (binary, little-endian, ``length``
    numbers of ``id_bytes`` and 4 bytes, or 2 where they fit), ``n_tokens``,
    ``cu_seqlens`` (0, then the end of each segment), ``doc_ids`` and
    ``doc_offsets`` (for each segment its document and the place of its first
    token there).  The end-of-text id, one past the vocabulary, closes each
    document and pads the row after ``n_tokens``; joined by offset, the
    segments of a document give back its tokens, and they its text.

    ``vocabulary`` is a file of byte-level ranks that the calling process can
    read.  Null and empty texts are a lone end-of-text.  Repeated rows are
    packed each; rows with a null id too, though their pieces can't be told
    apart.  An empty table gives no sequences.
    """
    ranks = load_ranks(vocabulary)
    end = max(ranks.values()) + 1
    id_kind = "<u2" if end < 1 << 16 else "<u4"
    at_kind = "<u2" if length <= 1 << 16 else "<u4"
    width = np.dtype(id_kind).itemsize
    close = np.array([end], id_kind).tobytes()
    id_type = docs.schema[id_col].dataType.simpleString()
    steps = np.arange(length, dtype=at_kind)

    def pack(pieces: list[tuple[object, int, bytes]], arrow_id: pa.DataType) -> Iterator[pa.RecordBatch]:
        packed = best_fit([len(ids) // width for _, _, ids in pieces], length)
        for low in range(0, len(packed), 1024):
            columns: list[list] = [[] for _ in range(7)]
            for row in packed[low:low + 1024]:
                members = [pieces[i] for i in row]
                ends = np.cumsum([len(ids) // width for _, _, ids in members])
                tokens = b"".join(ids for _, _, ids in members)
                bounds = [0, *ends.tolist()]
                places = b"".join(steps[:b - a].tobytes() for a, b in zip(bounds, [*bounds[1:], length]))
                for column, value in zip(columns, (tokens + close * (length - bounds[-1]), places, width, bounds[-1],
                                                   bounds, [m[0] for m in members], [m[1] for m in members])):
                    column.append(value)
            kinds = (pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(arrow_id),
                     pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["tokens", "positions", "id_bytes", "n_tokens", "cu_seqlens", "doc_ids",
                                              "doc_offsets"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces, held, kind = Encoder(ranks, id_kind), [], 0, None
        for batch in batches:
            ids, kind = batch.column(0).to_pylist(), batch.column(0).type
            for first, texts in text_slices(batch.column(1)):
                for doc, text in zip(ids[first:], texts):
                    tokens = encoder.encode(text.decode("utf-8", "replace")) + close
                    for at in range(0, len(tokens), length * width):
                        pieces.append((doc, at // width, tokens[at:at + length * width]))
                    held += len(tokens) // width
                    if held >= BLOCK_TOKENS:
                        yield from pack(pieces, kind)
                        pieces, held = [], 0
        if pieces:
            yield from pack(pieces, kind)

    return docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text")).mapInArrow(
        scan, f"tokens BINARY, positions BINARY, id_bytes INT, n_tokens INT, cu_seqlens ARRAY<INT>, "
              f"doc_ids ARRAY<{id_type}>, doc_offsets ARRAY<BIGINT>")


def default_vocabulary() -> str:
    """The multilingual byte-level vocabulary in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed sequences of 2,048 ids."""
    return pack_documents(read_corpus(spark, root, "documents"), default_vocabulary())

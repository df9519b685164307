"""Spelling variants: words that differ by one letter, grouped under the usual form.

All words lie in a trie of their beginnings and in one of their endings.  A word
with one letter skipped is a pair of nodes: the beginning before the letter and
the ending after it.  Two words that differ in one letter share such a pair, and
a word with a letter more shares one with the shorter word split in two.  So
neighbours meet by equality of two whole numbers, and a pair joins at most as
many words as the alphabet has letters.

A node's number follows from its letters and their places, so each word is
numbered on its own and no table of nodes has to be built or looked up.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugscope.llm.common import stored, text_slices, utf8

LETTERS = "A-Za-zÀ-ÿ"
_HELD_WORDS = 200_000     # distinct words a task counts before it passes them on
_HELD_LETTERS = 1 << 20   # letters whose nodes are numbered at once
# How a word comes to a pair of nodes: by skipping a letter, by skipping the first
# letter of a run of equal ones, or by being split.
SKIPPED, SKIPPED_FIRST, SPLIT = 0, 1, 2


def word_counts(docs: DataFrame, text_col: str, min_letters: int) -> DataFrame:
    """(word, n): runs of letters of all texts, A-Z lower-cased, with their number."""
    runs = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows():
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                for text in texts:
                    counts.update(runs.findall(text.lower().decode("utf-8", "replace")))
                    if len(counts) >= _HELD_WORDS:
                        yield rows()
                        counts.clear()
        yield rows()

    return (docs.select(utf8(text_col).alias("text")).mapInArrow(scan, "word STRING, n BIGINT")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _numbers(letters: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit number for each letter at its place."""
    h = letters.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + places.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(29))


def node_pairs_of(word: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(prefix node, suffix node, kind) for each letter of ``word`` skipped and
    each place where it can be split."""
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32)
    places = np.arange(len(letters))
    # nodes[i]: the beginning of i letters; ends[i]: the ending from letter i on.
    nodes = np.concatenate(([0], _numbers(letters, places).cumsum(dtype=np.uint64))).astype(np.uint64)
    ends = np.concatenate(([0], _numbers(letters[::-1], places).cumsum(dtype=np.uint64))).astype(np.uint64)[::-1]
    opens = np.ones(len(letters), bool)
    opens[1:] = letters[1:] != letters[:-1]
    return (np.concatenate((nodes[:-1], nodes)), np.concatenate((ends[1:], ends)),
            np.concatenate((np.where(opens, SKIPPED_FIRST, SKIPPED), np.full(len(nodes), SPLIT))))


def node_pairs(words: DataFrame) -> DataFrame:
    """(prefix, suffix, kind, id) for every word of ``words`` (id, word)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows():
            parts = [np.concatenate(part) for part in zip(*held)]
            return pa.RecordBatch.from_arrays(
                [pa.array(parts[0].view(np.int64)), pa.array(parts[1].view(np.int64)),
                 pa.array(parts[2].astype(np.int8)), pa.array(parts[3])], ["prefix", "suffix", "kind", "id"])

        for batch in batches:
            for number, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                prefix, suffix, kind = node_pairs_of(word)
                held.append((prefix, suffix, kind, np.full(len(kind), number, np.int64)))
                size += len(word)
                if size >= _HELD_LETTERS:
                    yield rows()
                    held, size = [], 0
        if held:
            yield rows()

    return words.select("id", "word").mapInArrow(scan, "prefix BIGINT, suffix BIGINT, kind TINYINT, id BIGINT")


def near_words(words: DataFrame) -> DataFrame:
    """(id, near_id) for every two words of ``words`` (id, word) that differ by one
    inserted, deleted or replaced letter, in both directions.

    Words that differ in one place share one pair of skipped letters, and skipping
    only the first of equal letters keeps a longer word from meeting a shorter one
    twice.  The letters themselves confirm each link.
    """
    members = (node_pairs(words).groupBy("prefix", "suffix")
               .agg(F.collect_list(F.struct("kind", "id")).alias("met")).where(F.size("met") > 1).select("met"))
    each = members.select(F.explode("met").alias("one"), "met").select("one", F.explode("met").alias("other"))
    replaced = (F.col("one.kind") != SPLIT) & (F.col("other.kind") != SPLIT) & (F.col("one.id") != F.col("other.id"))
    inserted = (F.least("one.kind", "other.kind") == SKIPPED_FIRST) & (F.greatest("one.kind", "other.kind") == SPLIT)
    links = each.where(replaced | inserted).select(F.col("one.id").alias("id"), F.col("other.id").alias("near_id"))
    return (links.join(words.select("id", "word"), "id")
            .join(words.select(F.col("id").alias("near_id"), F.col("word").alias("near")), "near_id")
            .where(F.levenshtein("word", "near", 1) == 1).select("id", "near_id"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(id, root_id): where following ``forms`` (id, form_id) from each id ends.
    Every pass doubles the steps taken; chains must not be circular."""
    reached = stored(forms.select("id", F.col("form_id").alias("root_id")), "spelling-roots")
    while True:
        further = reached.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        if reached.join(further, "root_id", "left_semi").isEmpty():
            return reached
        reached = stored(reached.join(further, "root_id", "left").select(
            "id", F.coalesce("next_id", "root_id").alias("root_id")), "spelling-roots")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3,
                      times: int = 2) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word of ``docs`` with at
    least ``min_letters`` letters and ``min_count`` occurrences.

    ``n_near`` counts the words one letter away.  ``form`` is the most frequent of
    them (ties: the first in code-point order) if it occurs at least ``times`` (2
    or more) as often as the word, else null; ``root`` is where the chain of forms
    ends, the word itself if it has none.  Null and empty texts have no words;
    repeated rows count again.  Other columns are not read.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or chains of forms may not end")
    counted = word_counts(docs, text_col, min_letters).where(F.col("n") >= min_count)
    words = stored(counted.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "spelling-words")
    near = words.select(F.col("id").alias("near_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    best = (near_words(words).join(near, "near_id").groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("form_n"), "form", "near_id")).alias("best")))
    usual = -F.col("best.col1") >= times * F.col("n")
    found = stored(words.join(best, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.col1")).alias("form_n"), F.when(usual, F.col("best.near_id")).alias("form_id")),
        "spelling-forms")
    roots = (last_forms(found.where(F.col("form_id").isNotNull()))
             .join(words.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id"))
    return found.join(roots.select("id", "root"), "id", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))

"""Quality rules by distribution divergence.

A document's histograms of character classes and of common words are compared
with those of its language by Jensen-Shannon distance.  The references are
gathered from all documents of the language, each weighing the same, so no
long document dominates them.  Short documents scatter widely around their
language, so a distance counts only from a minimum length on.  One very large
distance of character classes is enough; smaller ones must coincide with
unusual common words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope.llm.common import annotated, free_names, read_corpus, stored, text_slices, utf8

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = """
the of and to in a is that for it was on with as be by this are from an
der die und das den von zu mit ist im des ein nicht eine auf sich für dem auch es
de la le et les des en du un que une est pour dans qui par pas sur plus au
el los que las del una por con no se su para al lo como más pero sus
""".split()

#: ASCII symbols that running text rarely holds.
SYMBOLS = b"#*$%&|<>"
WINDOW = 8

SPACE, LOWER, UPPER, DIGIT, STOP, SYMBOL, OTHER, WIDE, REST = range(9)


def _classes() -> np.ndarray:
    kind = np.full(256, OTHER)
    kind[[0x20, *range(0x09, 0x0E)]] = SPACE
    kind[0x61:0x7B] = LOWER
    kind[0x41:0x5B] = UPPER
    kind[0x30:0x3A] = DIGIT
    kind[list(b".,;:?'\"()-")] = STOP
    kind[list(SYMBOLS)] = SYMBOL
    kind[0x80:0xC0] = REST  # bytes within a character count with its first
    kind[0xC0:] = WIDE
    return kind.astype(np.int64)


CLASSES = _classes()
_WORD_NUMBER = {w.encode(): i for i, w in enumerate(dict.fromkeys(COMMON_WORDS), 1)}
N_WORDS = len(_WORD_NUMBER) + 1
#: Languages whose sums a task holds before it hands them on.
HELD_LANGUAGES = 10_000


def histograms(text: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of character classes, and of other and each common word."""
    classes = np.zeros(REST + 1, np.int64)
    for at in range(0, len(text), 1 << 20):
        classes += np.bincount(CLASSES[np.frombuffer(text, np.uint8, min(1 << 20, len(text) - at), at)], minlength=REST + 1)
    numbers = np.fromiter(map(_WORD_NUMBER.get, words, repeat(0)), np.int64, len(words))
    return classes, np.bincount(numbers, minlength=N_WORDS)


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that the text holds twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    mixed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    window = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        window = (window ^ (window >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + mixed[i:i + n]
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((edges.cumsum() > 0).sum())


def shannon_distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance (0 to 1) of a histogram and a distribution."""
    p, q = counts / max(1, counts.sum()), reference
    m = (p + q) / 2
    part = [np.sum(x[x > 0] * np.log2(x[x > 0] / m[x > 0])) for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(part) / 2)))


def language_references(docs: DataFrame, text_col: str, lang_col: str, least_docs: int = 10) -> DataFrame:
    """(language, reference) of every language with ``least_docs`` documents or more.

    A reference is the mean histogram of character classes, followed by that of
    common words.  Fewer documents say too little about their language.
    """
    size = 1 + REST + 1 + N_WORDS

    def batch_of(sums: dict[str | None, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))],
                                          ["language", "sums"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str | None, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for first, texts in text_slices(batch.column(0)):
                for lang, text in zip(langs[first:], texts):
                    if words := text.split():
                        both = [h / h.sum() for h in histograms(text, words)]
                        total = sums.setdefault(lang, np.zeros(size))
                        total += np.concatenate(([1], *both))
            if len(sums) > HELD_LANGUAGES:
                yield batch_of(sums)
                sums = {}
        yield batch_of(sums)

    total = F.array(*(F.sum(F.col("sums")[i]) for i in range(size))).alias("sums")
    languages = stored(docs.select(utf8(text_col).alias("t"), F.col(f"`{lang_col}`").cast("string").alias("l"))
                       .mapInArrow(scan, "language STRING, sums ARRAY<DOUBLE>").groupBy("language").agg(total), "quality-languages")
    n = F.col("sums")[0]
    known = languages.where(F.col("language").isNotNull() & (n >= least_docs))
    means = F.transform(F.slice("sums", 2, size - 1), lambda v: v / n).alias("reference")
    return stored(known.select("language", means), "quality-references")


MEASURES = """n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
              base_failed BOOLEAN, class_distance DOUBLE, word_distance DOUBLE, kept BOOLEAN"""


def judge_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_words: int = 20,
                    class_limit: float = 0.32, both_limits: tuple[float, float] = (0.15, 0.25),
                    min_class_words: int = 40, min_common_words: int = 80, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with the measures and the verdict ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or over 30 % of the words
    in repeated windows.  Otherwise a document is rejected when its character
    classes lie further than ``class_limit`` from its language, or its
    character classes and its common words further than ``both_limits``.
    Distances are null below ``min_class_words`` and ``min_common_words`` words.
    They are also null where a language has too few documents for a reference:
    another language's letters and words say nothing about its own.  Documents
    without a language have no distances for the same reason.  Null and empty texts
    have no words and fail.  Repeated rows are judged alike.
    """
    language, reference = free_names(docs, "its_language", "its_reference")
    references = language_references(docs, text_col, lang_col).toDF(language, reference)
    beside = docs.join(references, F.col(f"`{lang_col}`").cast("string") == F.col(language), "left")

    def measure(texts: list[bytes], references: list[list[float] | None]) -> list[pa.Array]:
        rows = []
        for text, reference in zip(texts, references):
            words = text.split()
            classes, common = histograms(text, words)
            lines = [line for line in text.split(b"\n") if line and not line.isspace()]
            repeated, n = repeated_window_words(words), len(words)
            failed = n < min_words or 100 * repeated > 30 * n
            by_class = by_word = None
            if n and reference:
                means = np.array(reference)
                by_class = shannon_distance(classes, means[:REST + 1]) if n >= min_class_words else None
                by_word = shannon_distance(common, means[REST + 1:]) if n >= min_common_words else None
            far = ((by_class or 0) > class_limit
                   or (by_class or 0) > both_limits[0] and (by_word or 0) > both_limits[1])
            rows.append((n, int(classes[:REST].sum() - classes[SPACE]), int(classes[SYMBOL]), len(lines) - len(set(lines)),
                         repeated, failed, by_class, by_word, not failed and not far))
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]
        return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]

    return annotated(beside, text_col, measure, MEASURES, docs.columns if keep is None else keep, [reference])


def quality_rules_report(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_documents(read_corpus(spark, root, "documents"), keep=["doc_id"])

"""Quality scores of documents by a small trained network.

Words get vectors by random indexing: every word has a fixed sparse random
vector, and a word's meaning is the sum of those of its neighbours over the
training texts.  A document pools its words' vectors.  A two-layer network
scores it, and one temperature, fitted on rows kept aside, makes the
scores probabilities.

Training sees a bounded sample of labelled rows; vectors and pooling run on
the executors, and only pooled vectors and the vocabulary reach the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope.llm.common import annotated, read_corpus, stored, text_slices, utf8

#: Runs of letters (ASCII or not), of digits, and of other signs.
tokens_of = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+").findall
DIMENSIONS, NONZERO, REACH = 64, 4, 2
POOLED = 2 * DIMENSIONS + 2
VOCABULARY, HIDDEN = 20_000, 16
#: Labelled rows to train on at most, whatever the size of the corpus.
TRAINING_ROWS = 10_000
PARTS = 8


def _shape(token: bytes) -> bytes:
    """What stands for a rare token: its kind, case and rough length."""
    if token.isdigit():
        return b" digits"
    if not (token[0] >= 0x80 or token.isalpha()):
        return b" sign" + token[-1:]
    kind = b" upper" if token.isupper() and len(token) > 1 else b" title" if token[:1].isupper() else b" lower"
    return kind + (b" long" if len(token) > 12 else b"")


class Vocabulary(dict):
    """Token to number; rare tokens share the number of their shape."""

    def __init__(self, tokens: list[bytes]):
        super().__init__((t, i) for i, t in enumerate(tokens, 1))
        self.size = len(tokens) + 1

    def __reduce__(self):
        return Vocabulary, (sorted((t for t, i in self.items() if i < self.size), key=self.get),)

    def __missing__(self, token: bytes) -> int:
        return self.get(_shape(token), 0)

    def numbers(self, text: bytes) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens_of(text)), np.int32)


def index_vectors(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The sparse random vector of every word, as places and signs."""
    random = np.random.default_rng(seed)
    return random.integers(0, DIMENSIONS, (size, NONZERO)), random.choice([-1.0, 1.0], (size, NONZERO))


def build_vocabulary(texts: DataFrame) -> Vocabulary:
    """The most frequent tokens and shapes of a table with the bytes ``text``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                tokens = Counter(chain.from_iterable(map(tokens_of, part)))
                counts.update(tokens)
                for token, n in tokens.items():
                    counts[_shape(token)] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                         ["token", "n"])

    counts = texts.select("text").mapInArrow(scan, "token BINARY, n BIGINT").groupBy("token").agg(F.sum("n").alias("n"))
    return Vocabulary([bytes(r["token"]) for r in counts.orderBy(F.desc("n"), "token").limit(VOCABULARY).collect()])


def word_vectors(texts: DataFrame, vocabulary: Vocabulary, seed: int) -> np.ndarray:
    """Random-indexing vectors of unit length, gathered from all ``texts``."""
    size = vocabulary.size

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors(size, seed)
        sums = np.zeros(size * DIMENSIONS)

        def meet(words: np.ndarray, neighbours: np.ndarray) -> None:
            at = words[:, None].astype(np.int64) * DIMENSIONS + places[neighbours]
            sums[:] += np.bincount(at.ravel(), signs[neighbours].ravel(), minlength=len(sums))

        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                ids = np.concatenate([np.append(vocabulary.numbers(t), 0) for t in part])
                for step in range(1, REACH + 1):
                    meet(ids[:-step], ids[step:])
                    meet(ids[step:], ids[:-step])
        yield pa.RecordBatch.from_arrays([pa.array([sums.astype(np.float32).tobytes()], pa.binary())], ["sums"])

    total = np.zeros((size, DIMENSIONS), np.float32)
    for row in texts.select("text").repartition(PARTS).mapInArrow(scan, "sums BINARY").toLocalIterator():
        total += np.frombuffer(row["sums"], np.float32).reshape(total.shape)
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-6)


def pooled(texts: list[bytes], vocabulary: Vocabulary, vectors: np.ndarray) -> np.ndarray:
    """For each text the mean vector of its words, that of its distinct words,
    and the shares of words that are distinct and that repeat the one before;
    zero without words."""
    out = np.zeros((len(texts), POOLED), np.float32)
    for i, text in enumerate(texts):
        if tokens := tokens_of(text):
            n = len(tokens)
            used, seen = np.unique(np.fromiter(map(vocabulary.__getitem__, tokens), np.int32, n), return_counts=True)
            known = vectors[used]
            out[i] = np.concatenate((seen.astype(np.float32) @ known / n, known.mean(axis=0),
                                     [len(set(tokens)) / n, sum(map(eq, tokens[1:], tokens)) / n]))
    return out


class Network:
    """Two layers and a temperature, trained by gradient descent with momentum (Adam)."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, seed: int, rounds: int = 400):
        random = np.random.default_rng(seed)
        aside = random.random(len(labels)) < 0.2
        if aside.all() or not aside.any():
            aside = np.zeros(len(labels), bool)
        x, y = inputs[~aside], labels[~aside]
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = (x - self.mean) / self.scale
        weights = [random.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                   random.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(1)]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        for t in range(1, rounds + 1):
            hidden = np.tanh(x @ weights[0] + weights[1])
            error = (_sigmoid(hidden @ weights[2] + weights[3]) - y) / len(y)
            back = np.outer(error, weights[2]) * (1 - hidden**2)
            slopes = [x.T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2],
                      error.sum(keepdims=True)]
            for w, g, (m, v) in zip(weights, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.02 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        self.weights, self.temperature = weights, 1.0
        if aside.any():
            margins, kept = self.margins(inputs[aside]), labels[aside]
            choices = np.geomspace(0.25, 8, 60)
            self.temperature = min(choices, key=lambda c: np.logaddexp(0, np.where(kept == 1, -1, 1) * margins / c).mean())

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        hidden = np.tanh((inputs - self.mean) / self.scale @ self.weights[0] + self.weights[1])
        return hidden @ self.weights[2] + self.weights[3]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margins(inputs) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


class QualityModel:
    """Vocabulary, word vectors and network; ``score(texts)`` gives probabilities."""

    def __init__(self, samples: DataFrame, seed: int = 11):
        """``samples``: the columns ``text`` (bytes) and ``label`` (0 or 1)."""
        self.vocabulary = build_vocabulary(samples)
        self.vectors = word_vectors(samples, self.vocabulary, seed)
        vocabulary, vectors = self.vocabulary, self.vectors

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, texts in text_slices(batch.column(0)):
                    rows = [v.tobytes() for v in pooled(texts, vocabulary, vectors)]
                    yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(texts)), pa.array(rows, pa.binary())],
                                                     ["label", "vector"])

        rows = samples.select("text", F.col("label").cast("int").alias("label")).mapInArrow(
            scan, "label INT, vector BINARY").orderBy("vector", "label").collect()
        labels = np.array([r["label"] for r in rows], np.float64)
        inputs = np.array([np.frombuffer(r["vector"], np.float32) for r in rows]).reshape(len(rows), POOLED)
        self.network = Network(inputs, labels, seed) if len(rows) else None

    def score(self, texts: list[bytes]) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), 0.5)
        return self.network.probabilities(pooled(texts, self.vocabulary, self.vectors))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, label) of about ``rows`` labelled documents at most, chosen by a hash of the id."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).alias("label"))
    share = rows / max(rows, known.count())
    known = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return stored(docs.select(F.col(id_col).alias("_d"), utf8(text_col).alias("text"))
                  .join(known, F.col("_d") == F.col("_id")).select("text", "label"), "quality-sample")


def held_out(id_col: str):
    """Every fifth document by CRC-32 of its id; such rows are never trained on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", least: float = 0.3,
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``score`` (0 to 1, higher is better)
    and ``predicted`` (1 from ``least`` on).

    Null and empty texts have the score of a text without known words.  A
    model without training rows scores 0.5.  Columns named as the new ones
    are replaced.
    """
    def measure(texts: list[bytes]) -> list[pa.Array]:
        scores = model.score(texts).astype(np.float64)
        return [pa.array(scores), pa.array((scores >= least).astype(np.int32))]

    return annotated(docs, text_col, measure, "score DOUBLE, predicted INT", keep)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, trained on labels outside the held-out fifth."""
    docs = read_corpus(spark, root, "documents")
    labels = read_corpus(spark, root, "labels").where(~held_out("doc_id"))
    model = QualityModel(labelled_sample(docs, labels, "doc_id", "text", "quality"))
    scored = score_quality(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")

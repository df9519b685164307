"""Embedding whitening: uncorrelated components of equal variance.

Entries are held as whole numbers, so sums over any number of rows, in any
order, come out exactly the same.  For the scatter matrix each batch is cut
into bit planes: one bit of one dimension over all rows, packed into 64-bit
words.  The product sum of two dimensions is then the number of common bits of
each pair of their planes, weighted by the planes' powers of two.  Totals are
centred as whole numbers, and only the finished covariance becomes floating
point for the eigenvectors.  The driver sees one row per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plugscope.llm.common import read_corpus

SCALE = 1024.0       # steps per unit of an entry
OFFSET = 100_000
_LARGEST = 2.0 ** 52  # entries are held within this many steps
_LIMB = 40           # bits of a total carried in each column of the totals


def usable_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has entries, all finite, and the usual length (the most
    frequent one, the longer of equally frequent)."""
    vector = F.col(f"`{vector_col}`")
    finite = rows.where((F.size(vector) > 0) & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))))
    usual = (finite.groupBy(F.size(vector).alias("length")).agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("n"), F.desc("length")).first())
    return finite.where(F.size(vector) == (usual["length"] if usual else 0))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix of 64-bit whole numbers."""
    flat = pc.cast(vectors.flatten(), pa.float64()).to_numpy(zero_copy_only=False)
    steps = np.clip(np.floor(SCALE * flat), -_LARGEST, _LARGEST).astype(np.int64) + OFFSET
    return steps.reshape(len(vectors), -1)


def product_sums(y: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of y[i] * y[j] for non-negative whole numbers, as
    Python integers: bit planes across the rows, met by AND and popcount."""
    dims, bits = y.shape[1], max(int(y.max()).bit_length(), 1)
    padded = np.zeros((dims, -(-len(y) // 64) * 64), np.int64)
    padded[:, :len(y)] = y.T
    planes = np.stack([np.packbits(((padded >> b) & 1).astype(np.uint8), axis=1).view(np.uint64) for b in range(bits)])
    flat = planes.reshape(bits * dims, -1)
    by_weight = np.zeros((2 * bits - 1, dims, dims), np.int64)
    for b in range(bits):
        for i in range(dims):
            common = np.bitwise_count(planes[b, i] & flat[b * dims:]).sum(axis=1, dtype=np.int64).reshape(-1, dims)
            by_weight[2 * b, i] += common[0]
            # The other order of two different planes is the transposed entry.
            by_weight[2 * b + 1:b + bits, i] += common[1:]
            by_weight[2 * b + 1:b + bits, :, i] += common[1:]
    return sum(by_weight[s].astype(object) << s for s in range(2 * bits - 1))


def scatter(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums and product sums of whole numbers of either sign."""
    low = x.min(axis=0)
    shifted = (x - low).sum(axis=0).astype(object)
    low, n = low.astype(object), len(x)
    products = product_sums(x - x.min(axis=0)) + np.outer(low, shifted) + np.outer(shifted, low) + n * np.outer(low, low)
    return shifted + n * low, products


@dataclass
class Whitening:
    """What whitening needs of all vectors: their number, exact sums per
    dimension, eigenvalues (falling) and unit eigenvectors (as columns)."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Rows of whole numbers as whitened components."""
        return self.centred(x).astype(np.float64) / self.n @ self.components / np.sqrt(self.eigenvalues)

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Exactly n times each entry's distance from its mean."""
        sums = np.array(self.sums, object)
        bound = self.n * max(int(np.abs(x).max(initial=0)), 1) + max(map(abs, self.sums))
        return self.n * x - sums.astype(np.int64) if bound < 1 << 62 else self.n * x.astype(object) - sums


def _totals(vectors: DataFrame, vector_col: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, exact sums and exact product sums."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            if batch.num_rows:
                s, p = scatter(whole_numbers(batch.column(0)))
                n, sums, products = n + batch.num_rows, sums + s, products + p
        if not n:
            return
        dims = len(sums)
        i, j = np.triu_indices(dims)
        values = [n, *sums, *products[i, j]]
        limbs = [[v >> (k * _LIMB) & ((1 << _LIMB) - 1) for v in values] for k in range(3)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(values)), pa.int32()), *(pa.array(limb, pa.int64()) for limb in limbs),
             pa.array([v >> (3 * _LIMB) for v in values], pa.int64())], ["at", "l0", "l1", "l2", "l3"])

    parts = vectors.select(F.col(f"`{vector_col}`")).mapInArrow(scan, "at INT, l0 BIGINT, l1 BIGINT, l2 BIGINT, l3 BIGINT")
    rows = sorted(parts.groupBy("at").agg(*(F.sum(f"l{k}").alias(f"l{k}") for k in range(4))).collect())
    if not rows:
        return 0, np.empty(0, object), np.empty((0, 0), object)
    n, *values = [sum(r[k + 1] << (k * _LIMB) for k in range(4)) for r in rows]
    dims = int((np.sqrt(9 + 8 * len(values)) - 3) / 2)
    products = np.empty((dims, dims), object)
    i, j = np.triu_indices(dims)
    products[i, j] = products[j, i] = values[dims:]
    return n, np.array(values[:dims], object), products


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", most: int = 8) -> Whitening | None:
    """Principal components of all ``vectors`` (see :func:`usable_vectors`), at
    most ``most``; None without rows.  Directions without variance are left out,
    as nothing can scale them to one."""
    n, sums, products = _totals(vectors, vector_col)
    if not n:
        return None
    covariance = ((n * products - np.outer(sums, sums)) / n ** 2).astype(np.float64)
    values, columns = np.linalg.eigh(covariance)
    values, columns = values[::-1][:most], columns[:, ::-1][:, :most]
    trace = covariance.trace()
    keep = values > trace * len(sums) * np.finfo(np.float64).eps
    return Whitening(n, [int(s) for s in sums], values[keep], columns[:, keep], values[keep] / (trace or 1.0))


def identity_error(vectors: DataFrame, vector_col: str, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity: the
    largest absolute entry of their difference, measured over all rows."""
    size = len(model.eigenvalues)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products = np.zeros(size), np.zeros((size, size))
        for batch in batches:
            w = model.whitened(whole_numbers(batch.column(0))) if batch.num_rows else np.zeros((0, size))
            sums, products = sums + w.sum(axis=0), products + w.T @ w
        both = np.concatenate([sums, products.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(both)), pa.int32()), pa.array(both)], ["at", "total"])

    parts = vectors.select(F.col(f"`{vector_col}`")).mapInArrow(scan, "at INT, total DOUBLE")
    means = np.array([r[1] for r in sorted(parts.groupBy("at").agg(F.sum("total")).collect())]) / model.n
    covariance = means[size:].reshape(size, size) - np.outer(means[:size], means[:size])
    return float(np.abs(covariance - np.eye(size)).max(initial=0.0))


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 8) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error): a row
    for each usable vector and each of its first ``most`` components.

    The model is fitted on all usable vectors.  Rows without a usable vector
    (null, empty, of an unusual length, or with entries that are null or not
    finite) give no row; repeated rows count and stay; ids may be null or
    repeat.  ``deviation`` is the exact sum over dimensions of (n * entry - sum)
    squared; ``explained`` the component's share of all variance.  Equal vectors
    have no variance and give no rows.  Other columns are not read.
    """
    vectors = usable_vectors(rows, vector_col)
    model = fit_whitening(vectors, vector_col, most)
    kind = T.StructType([T.StructField(id_col, rows.schema[id_col].dataType),
                         *T.StructType.fromDDL("component INT, n BIGINT, deviation DECIMAL(38,0), whitened DOUBLE, "
                                               "explained DOUBLE, identity_error DOUBLE").fields])
    if model is None or not len(model.eigenvalues):
        return rows.sparkSession.createDataFrame([], kind)
    error, size = identity_error(vectors, vector_col, model), len(model.eigenvalues)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = whole_numbers(batch.column(1))
            centred = model.centred(x)
            if centred.dtype != object and int(np.abs(centred).max()) ** 2 * centred.shape[1] >= 1 << 63:
                centred = centred.astype(object)
            deviation = (centred * centred).sum(axis=1)
            each = np.repeat(np.arange(len(x)), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), model.n)),
                 pa.array(deviation.tolist(), pa.decimal128(38, 0)).take(pa.array(each)),
                 pa.array(model.whitened(x).ravel()), pa.array(np.tile(model.explained, len(x))),
                 pa.array(np.full(len(each), error))], kind.names)

    return vectors.select(F.col(f"`{id_col}`"), F.col(f"`{vector_col}`")).mapInArrow(scan, kind)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first eight whitened components of every embedding.  ``deviation`` is
    null where it outgrows a BIGINT."""
    return whiten(read_corpus(spark, root, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))

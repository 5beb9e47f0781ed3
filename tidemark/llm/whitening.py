"""Whitening embeddings: uncorrelated components of unit variance.

The centred vectors are the rows of a matrix X that stays spread over the
cluster. Golub-Kahan-Lanczos bidiagonalisation takes one product Xv and one
product X'u a step, both in one pass over the rows, and makes every new vector
orthogonal to all earlier ones. The singular values and vectors of the small
bidiagonal matrix then give the components and their deviations. A left vector
u has an entry for every row, so it is never stored: it is X times a vector of
few entries, and each task works out its own part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import staged
from tidemark.session import ship_package

COMPONENTS = 16
#: Directions with less than this share of the largest deviation count as constant.
LEAST_DEVIATION = 1e-10


@dataclass(frozen=True)
class Whitening:
    """What is learned from ``n`` distinct vectors: exact sums, and for each component its direction and variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (self.n * vectors - self.sums) / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions / np.sqrt(self.variances)


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all batches of vectors; only as many numbers as it returns reach the driver."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                now = part(_matrix(batch.column(0)))
                total = now if total is None else total + now
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "value"])

    rows = vectors.mapInArrow(partial, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows)])


def _complete(vector: Column) -> Column:
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull())


def _orthogonal(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - others @ (others.T @ vector)
    return vector


def bidiagonalise(vectors: DataFrame, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal ``v`` and upper bidiagonal ``b`` with Xv = ub for some orthonormal u.

    It takes as many steps as there are dimensions, since directions of equal
    variance only show once the others are done. Where a step leads nowhere
    new, the next one starts in a random new direction.
    """
    size, random = len(sums), np.random.default_rng(7)
    v, b = np.zeros((size, size)), np.zeros((size, size))
    left, back = np.zeros((size, size)), np.zeros((size, size))  # u = X left, back = X'u
    fresh = random.standard_normal(size)
    beta = 0.0
    for k in range(size):
        v[:, k] = fresh / np.linalg.norm(fresh)
        now = v[:, k] - (beta * left[:, k - 1] if k else 0)
        earlier = left[:, :k]

        def products(rows: np.ndarray) -> np.ndarray:
            x = (n * rows - sums) / n
            u = x @ now
            return np.concatenate(([u @ u], u @ x, u @ x @ earlier))

        found = _summed(vectors, products)
        overlap = found[1 + size:]
        alpha = np.sqrt(max(found[0] - overlap @ overlap, 0.0))
        b[k, k] = alpha
        if k:
            b[k - 1, k] = beta
        largest = np.abs(b).max()
        beta = 0.0
        if alpha > LEAST_DEVIATION * largest:
            left[:, k] = (now - earlier @ overlap) / alpha
            back[:, k] = (found[1:1 + size] - back[:, :k] @ overlap) / alpha
            fresh = _orthogonal(back[:, k] - alpha * v[:, k], v[:, :k + 1])
            beta = float(np.linalg.norm(fresh))
        else:
            b[k, k] = 0.0
        if beta <= LEAST_DEVIATION * largest:
            beta = 0.0
            fresh = _orthogonal(random.standard_normal(size), v[:, :k + 1])
    return v, b


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct complete vectors of the first column, arrays of whole numbers; None if there are none.

    Whole numbers make sums exact, so that large equal parts of all vectors do
    no harm; scale real embeddings before. Vectors of another length than most
    are left out.
    """
    ship_package(vectors.sparkSession)
    vector = F.col(vectors.columns[0])
    distinct = staged(vectors.where(_complete(vector)).select(vector.cast("array<bigint>").alias("vector")).distinct(), "distinct-vectors")
    most = distinct.groupBy(F.size("vector").alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return None
    size, n = most["size"], most["count"]
    distinct = distinct.where(F.size("vector") == size)
    sums = _summed(distinct, lambda x: x.sum(axis=0), "bigint")
    v, b = bidiagonalise(distinct, n, sums)
    _, deviations, turned = np.linalg.svd(b)
    kept = (deviations > LEAST_DEVIATION * deviations[0]).nonzero()[0][:components]
    return Whitening(n, sums, v @ turned[kept].T, deviations[kept] ** 2 / n, float((deviations ** 2).sum() / n))


def identity_error(vectors: DataFrame, learned: Whitening) -> float:
    """Largest difference between the covariance of the whitened distinct vectors and the identity."""
    k = len(learned.variances)

    def products(x: np.ndarray) -> np.ndarray:
        y = learned.whitened(x)
        return np.concatenate((y.sum(axis=0), (y.T @ y).ravel()))

    size = len(learned.sums)
    fitted = vectors.where(_complete(F.col(vectors.columns[0])) & (F.size(vectors.columns[0]) == size)).select(
        F.col(vectors.columns[0]).cast("array<bigint>")).distinct()
    found = _summed(fitted, products) / learned.n
    return float(np.abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max()) if k else 0.0


def whiten(rows: DataFrame, vector: str, learned: Whitening, into: str) -> DataFrame:
    """Add column ``into``: ``whitened``, the vector's components, and ``deviation``, its exact squared distance from the mean times n².

    Both are null for vectors that are null, have null entries or another
    length; ``deviation`` also where it exceeds a 64-bit number. Equal rows get
    equal results.
    """
    ship_package(rows.sparkSession)
    size = len(learned.sums)

    @F.arrow_udf("struct<deviation:bigint,whitened:array<double>>")
    def found(lists: pa.Array) -> pa.Array:
        x = _matrix(lists) if len(lists) else np.zeros((0, size), np.int64)
        away = learned.n * x - learned.sums
        fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63
        squares = pa.array((np.where(fits[:, None], away, 0) ** 2).sum(axis=1), mask=~fits)
        parts = learned.whitened(x)
        starts = pa.array(np.arange(len(x) + 1, dtype=np.int32) * parts.shape[1])
        return pa.StructArray.from_arrays([squares, pa.ListArray.from_arrays(starts, pa.array(parts.ravel()))], names=["deviation", "whitened"])

    usable = _complete(F.col(vector)) & (F.size(vector) == size)
    # the others get the mean's place, which is then taken back
    filled = F.when(usable, F.col(vector).cast("array<bigint>")).otherwise(F.array_repeat(F.lit(0).cast("bigint"), size))
    return rows.withColumn(into, found(filled)).withColumn(into, F.when(usable, F.col(into)))


def whitening_report(rows: DataFrame) -> DataFrame:
    """The components of each vector, one row each, beside how well they explain and whiten the distinct vectors.

    ``rows`` has ``vec_id`` and ``vector``, an array of whole numbers. Rows
    without a complete vector are left out. Directions in which nothing varies
    are no components, so equal vectors alone, or an empty table, give no rows.
    """
    learned = learn_whitening(rows.select("vector"))
    if learned is None or not len(learned.variances):
        return rows.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"),
            ("identity_error", "double"))]).where(F.lit(False))
    shares = F.array(*[F.lit(float(x)) for x in learned.variances / learned.total_variance])
    error = identity_error(rows.select("vector"), learned)
    found = whiten(rows.select("vec_id", "vector"), "vector", learned, "found").where("found is not null")
    each = found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(learned.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))

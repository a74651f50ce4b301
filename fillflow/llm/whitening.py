"""Whiten embeddings: project them on their principal directions and scale each to variance one.

The centred rows A are never gathered. A distributed pass adds up the Gram matrix of A, its shifted
Cholesky factor R1 makes A * R1^-1 nearly orthonormal, and further passes repeat that on the result.
The factors compose to one small R with A = Q * R, whose singular vectors and values are the
components and their variances. Triangular solves keep the accuracy that A' * A alone would lose.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillflow.llm.vectors import all_finite, as_matrix, of_common_length

#: Passes end when the rows are orthonormal up to this; directions with less than SMALLEST of the largest spread have none.
ORTHONORMAL, SMALLEST, MOST_PASSES = 1e-12, 1e-10, 8


@dataclass(frozen=True)
class Whitening:
    count: int
    sums: np.ndarray
    components: np.ndarray  # one unit vector a row, by falling variance
    variances: np.ndarray
    total_variance: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return centred(rows, self.sums, self.count) @ self.components.T / np.sqrt(self.variances)


def centred(rows: np.ndarray, sums: np.ndarray, count: int) -> np.ndarray:
    """Rows less their mean. Whole numbers stay exact up to the division while ``count * x`` is below 2**53."""
    return (rows * count - sums) / count


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows * upper^-1`` by substitution, a column at a time."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def _added(vectors: DataFrame, size: int, shape: tuple[int, ...], part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``part`` of every batch of vectors, summed within partitions and then in a tree over them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += part(as_matrix(batch.column(0), size))
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    parts = vectors.mapInArrow(run, "sums binary").rdd.map(lambda r: np.frombuffer(r["sums"]))
    return parts.treeReduce(np.add).reshape(shape)


def _factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor; a small shift of the diagonal makes it exist for any Gram matrix."""
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    shift = 11 * len(gram) * np.finfo(float).eps * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T


def fit_whitening(rows: DataFrame, column: str, size: int, count: int, most: int) -> Whitening:
    """Fit on all ``count`` rows, whose vectors have ``size`` finite numbers; keeps up to ``most`` components."""
    vectors = rows.select(column)
    sums = _added(vectors, size, (size,), lambda x: x.sum(0))
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        x = centred(x, sums, count)
        for factor in factors:
            x = solve_triangular(x, factor)
        return x.T @ x

    while True:
        total = _added(vectors, size, (size, size), gram)
        if not total.any():
            return Whitening(count, sums, np.zeros((0, size)), np.zeros(0), 0.0)
        # Orthonormal rows have the identity as Gram matrix, or a projection if a direction has no spread.
        if len(factors) > 1 and (np.abs(total @ total - total).max() <= ORTHONORMAL or len(factors) == MOST_PASSES):
            break
        factors.append(_factor(total, shifted=not factors))
    composed = np.eye(size)
    for factor in factors:
        composed = factor @ composed
    left, turn = np.linalg.eigh(total)
    _, spreads, directions = np.linalg.svd(np.sqrt(np.maximum(left, 0))[:, None] * (turn.T @ composed))
    variances = spreads**2 / count
    kept = int((spreads[:most] > SMALLEST * spreads[0]).sum())
    return Whitening(count, sums, directions[:kept], variances[:kept], float(variances.sum()))


def identity_error(rows: DataFrame, column: str, size: int, fitted: Whitening) -> float:
    """The largest entry by which the covariance of the whitened rows differs from the identity."""
    k = len(fitted.components)
    if not k:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        white = fitted.apply(x)
        return np.vstack([white.T @ white, white.sum(0)])

    found = _added(rows.select(column), size, (k + 1, k), moments) / fitted.count
    return float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())


def whitened(column: str, size: int, fitted: Whitening) -> Column:
    """The vector's coordinates along the components, each with variance one over the fitted rows."""

    @F.arrow_udf("array<double>")
    def run(vectors: pa.Array) -> pa.Array:
        white = fitted.apply(as_matrix(vectors, size))
        ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))

    return run(column)


def whiten(vectors: DataFrame, values: Column, most: int) -> DataFrame:
    """Whiten the vectors ``values``, made from the column ``embedding``, of all rows of ``vectors`` (``vec_id``).

    Returns a row per vector and component, numbered from 1 by falling variance: ``vec_id``,
    ``component``, ``n`` (vectors fitted), ``deviation`` (squared distance from the mean, times n squared;
    exact for whole numbers), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error``. Null vectors, those with null or non-finite entries before or after that, and those
    of another length than the commonest are left out, as are other columns. Repeated rows count each; ids may be null.
    There are fewer components than ``most`` if the vectors are shorter or don't vary in more directions,
    and no rows for an empty table or equal vectors.
    """
    finite = vectors.select("vec_id", F.when(all_finite(F.col("embedding")), values).alias("x")).filter(all_finite(F.col("x")))
    rows, size, count = of_common_length(finite, "x")
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not size or not count:
        return vectors.sparkSession.createDataFrame([], schema)
    fitted = fit_whitening(rows, "x", size, count, most)
    error = identity_error(rows, "x", size, fitted)
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances])
    n, sums = F.lit(count).cast("decimal(18,0)"), F.array(*[F.lit(int(s)).cast("decimal(38,0)") for s in fitted.sums])
    apart = F.zip_with("x", sums, lambda x, s: (x.cast("decimal(18,0)") * n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    long = rows.select("vec_id", deviation.alias("deviation"), F.posexplode(whitened("x", size, fitted)).alias("at", "whitened"))
    return long.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark, folder: str) -> DataFrame:
    """The first eight whitened components of all embeddings, whose entries are first rounded to 1/1024."""
    steps = F.transform("embedding", lambda c: F.try_add(F.floor(c.cast("double") * 1024), F.lit(100_000)))
    found = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), steps, 8)
    return found.withColumn("deviation", F.col("deviation").cast("long"))

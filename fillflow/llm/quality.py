"""Score text quality from document statistics with a kernel ridge model.

Random Fourier features approximate a Gaussian kernel over standardised statistics. Each
partition sums its part of the normal equations; the sums have a fixed size, so the fit costs the
driver the same for any number of labelled rows. Isotonic regression on labelled rows that the fit
hasn't seen turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillflow.llm.words import distinct_by_row, shingle_hashes, text_bytes, text_slices, word_hashes

KERNEL_FEATURES, KERNEL_WIDTH, RIDGE, BINS = 512, 5.0, 0.01, 512
STATISTICS = 15

_KINDS = np.full(256, 7, np.uint8)  # 7: symbols
for _kind, _members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".,;:?\"'()-")):
    _KINDS[[ord(c) for c in _members]] = _kind
_KINDS[128:] = 6


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics per text: shares of character kinds, word lengths, and repetition."""
    data, starts = text_bytes(texts)
    rows, sizes = len(texts), np.diff(starts)
    kinds = np.bincount(np.repeat(np.arange(rows) * 8, sizes) + _KINDS[data], minlength=rows * 8).reshape(rows, 8)
    words, at = word_hashes(texts)
    runs, runs_at = shingle_hashes(texts)
    n_words, n_runs = np.diff(at), np.diff(runs_at)
    again = np.zeros(len(words) + 1)
    again[1:-1] = np.cumsum(words[1:] == words[:-1]) if len(words) > 1 else 0
    again[-1] = again[-2] if len(words) else 0
    repeats = again[at[1:]] - again[np.minimum(at[:-1] + 1, at[1:])]
    safe = lambda a, b: a / np.maximum(b, 1)
    return np.column_stack(
        [
            safe(kinds, sizes[:, None]),
            np.log1p(sizes),
            np.log1p(n_words),
            safe(sizes - kinds[:, 3] - kinds[:, 4], n_words).clip(0, 40),
            safe(np.diff(distinct_by_row(words, at)[1]), n_words) * np.log1p(n_words),
            safe(repeats, n_words),
            safe(np.diff(distinct_by_row(runs, runs_at)[1]), n_runs),
            (n_words == 0).astype(float),
        ]
    )


def statistics(text: Column) -> Column:
    """The statistics of a text column; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [text_statistics(part) for _, part in text_slices(texts)]
            values = np.concatenate(parts) if parts else np.zeros((0, STATISTICS))
            yield pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * STATISTICS, values.ravel())

    return measure(text)


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    levels: np.ndarray

    def raw(self, values: np.ndarray) -> np.ndarray:
        return kernel_features((values - self.mean) / self.spread) @ self.weights

    def score(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(values), self.edges, self.levels)


def kernel_features(values: np.ndarray) -> np.ndarray:
    """Cosines of random projections, whose products approximate a Gaussian kernel, and a constant."""
    random = np.random.default_rng(11)
    directions = random.normal(size=(STATISTICS, KERNEL_FEATURES)) / KERNEL_WIDTH
    waves = np.cos(values @ directions + random.uniform(0, 2 * np.pi, KERNEL_FEATURES)) * np.sqrt(2 / KERNEL_FEATURES)
    return np.column_stack([waves, np.ones(len(values))])


def isotonic(scores: np.ndarray, hits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing levels nearest to ``hits / counts`` in squares, for bins in score order."""
    blocks: list[list[float]] = []
    for hit, count in zip(hits, counts):
        blocks.append([hit, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.repeat([b[0] / b[1] for b in blocks], [int(b[2]) for b in blocks])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def fit_quality(rows: DataFrame) -> QualityModel | float:
    """Fit on ``statistics``, ``quality`` (0 or 1) and ``calibrate`` (kept from the fit).

    Without labelled rows of both classes to fit and calibrate on, the share of ones is returned
    (0.5 without any).
    """
    counts = rows.groupBy("calibrate").agg(F.count("*").alias("n"), F.sum("quality").alias("ones")).collect()
    n, ones = sum(r["n"] for r in counts), sum(r["ones"] for r in counts)
    if len(counts) < 2 or any(r["ones"] in (0, r["n"]) for r in counts):
        return ones / n if n else 0.5
    fit = rows.filter(~F.col("calibrate"))
    moments = fit.agg(*[f(F.get("statistics", F.lit(i))).alias(f"{f.__name__}{i}") for i in range(STATISTICS) for f in (F.avg, F.stddev_pop)]).first()
    mean = np.array([moments[f"avg{i}"] for i in range(STATISTICS)])
    spread = np.maximum([moments[f"stddev_pop{i}"] for i in range(STATISTICS)], 1e-3)
    size = KERNEL_FEATURES + 1

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            waves = kernel_features((_matrix(batch.column("statistics")) - mean) / spread)
            total += waves.T @ np.column_stack([waves, batch.column("quality").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    parts = fit.select("statistics", "quality").mapInArrow(normal_equations, "sums binary").rdd
    total = parts.map(lambda r: np.frombuffer(r["sums"])).treeReduce(np.add).reshape(size, size + 1)
    weights = np.linalg.solve(total[:, :size] + RIDGE * np.eye(size), total[:, size])
    model = QualityModel(mean, spread, weights, np.array([0.0]), np.array([0.5]))
    shown = with_score(rows.filter("calibrate"), model.raw).withColumn("bin", F.round(F.col("score").cast("double") * BINS / 2).cast("long"))
    bins = shown.groupBy(F.greatest(F.least("bin", F.lit(BINS)), F.lit(-BINS)).alias("bin")).agg(
        F.avg("score").alias("score"), F.sum("quality").alias("ones"), F.count("*").alias("n")
    )
    found = sorted(bins.collect())  # at most 2 * BINS + 1 rows
    edges, hits, seen = (np.array([r[c] for r in found], float) for c in ("score", "ones", "n"))
    levels = isotonic(edges, hits + 0.01, seen + 0.02)
    # A slight slope keeps the order of scores inside a level.
    return QualityModel(mean, spread, weights, edges, levels * 0.998 + 0.002 * np.linspace(0, 1, len(levels)))


def with_score(df: DataFrame, scorer) -> DataFrame:
    @F.arrow_udf("double")
    def run(values: pa.Array) -> pa.Array:
        return pa.array(scorer(_matrix(values)), pa.float64())

    return df.withColumn("score", run("statistics"))


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, calibrate: Column) -> DataFrame:
    """Score every document (``doc_id``, ``text``) from labels (``doc_id``, ``quality``) of rows where ``learn`` holds.

    Returns ``doc_id`` and ``score``, the probability of label 1. Null and empty texts are scored by
    their statistics like others; null labels are ignored, and of repeated labels the highest
    counts; repeated documents are scored each. Other columns are left out.
    """
    measured = docs.select("doc_id", statistics(F.col("text")).alias("statistics")).checkpoint()
    marks = labels.filter("quality is not null").groupBy("doc_id").agg(F.max(F.col("quality").cast("double")).alias("quality"))
    known = measured.filter(learn).join(marks, "doc_id").withColumn("calibrate", calibrate)
    model = fit_quality(known)
    scored = measured.withColumn("score", F.lit(model)) if isinstance(model, float) else with_score(measured, model.score)
    return scored.select("doc_id", "score")


def document_quality(spark, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of four of five folds."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    scored = score_quality(docs, labels, learn=fold != 0, calibrate=fold == 1)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

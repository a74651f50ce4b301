"""Find the nearest vectors by inner product with an inverted multi-index.

The two halves of a vector are quantised apart, each to one of k centres, so k * k cells hold the
vectors. A search takes cells in falling order of the summed products of its halves with the centres,
with a heap over the sorted pairs, until it has passed enough vectors, and ranks those by their exact
products. How many are enough is measured: sampled searches are also run against all vectors, and
the budget covers the asked share of what they find.

Cells are stored in blocks of bounded size, and a search goes to a block once, with the list of its
cells there. Blocks that many searches visit are compared with them in several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillflow.llm.vectors import all_finite, as_matrix, of_common_length
from fillflow.llm.words import mix64

#: Vectors a cell should hold, and the most centres of a half, which bound the cell table to 2 MB.
CELL_VECTORS, MOST_CENTRES = 64, 512
#: Numbers in the sample that the centres are fitted on, and rounds of that fit.
SAMPLE_NUMBERS, FIT_ROUNDS = 4_000_000, 8
#: Searches that are also run against all vectors, and the share of their neighbours that the budget has to cover.
AUDITED, RECALL = 200, 0.97
#: Vectors in a block and searches compared with it in one task, and searches compared at once.
BLOCK_VECTORS, BLOCK_SEARCHES, AT_ONCE = 8192, 16_384, 256


def fit_centres(sample: np.ndarray, k: int) -> np.ndarray:
    """k-means centres of the sample; dense regions get more of them, as they start from sampled rows."""
    draw = np.random.default_rng(13)
    centres = sample[draw.choice(len(sample), k, replace=False)].copy()
    for _ in range(FIT_ROUNDS):
        nearest = nearest_centres(sample, centres)
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest_centres(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres**2).sum(1) / 2
    parts = [np.argmax(rows[i : i + 4096] @ centres.T - half, axis=1) for i in range(0, len(rows), 4096)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


@dataclass(frozen=True)
class MultiIndex:
    """The centres of both halves, how many vectors each cell holds, and in which blocks they lie."""

    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray
    first_block: np.ndarray
    parts: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        cut = self.left.shape[1]
        return nearest_centres(rows[:, :cut], self.left) * len(self.right) + nearest_centres(rows[:, cut:], self.right)

    def visited(self, query: np.ndarray, budget: int) -> list[int]:
        """Cells in falling order of summed products, until they hold ``budget`` vectors; empty ones are left out."""
        cut = self.left.shape[1]
        a, b = self.left @ query[:cut], self.right @ query[cut:]
        by_a, by_b = np.argsort(-a), np.argsort(-b)
        a, b = (-a[by_a]).tolist(), (-b[by_b]).tolist()
        heap, cells, passed, width = [(a[0] + b[0], 0, 0)], [], 0, len(self.right)
        while heap and passed < budget:
            _, i, j = heappop(heap)
            cell = int(by_a[i]) * width + int(by_b[j])
            if held := int(self.counts[cell]):
                cells.append(cell)
                passed += held
            if j + 1 < len(b):
                heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if not j and i + 1 < len(a):
                heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return cells

    def passed_before(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many vectors a search passes until it has seen each of these cells."""
        cut = self.left.shape[1]
        summed = ((self.left @ query[:cut])[:, None] + self.right @ query[cut:]).ravel()
        order = np.argsort(-summed)
        passed = np.cumsum(self.counts[order])
        return passed[np.argsort(order)[cells]]


def _blocks(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring cells share a block; a cell too large for one has several of its own."""
    parts = np.maximum(1, -(-counts // BLOCK_VECTORS))
    shared = np.where(parts == 1, counts, 0)
    block = (np.cumsum(shared) - shared) // BLOCK_VECTORS
    own = np.where(parts > 1, parts, 0)
    return np.where(parts == 1, block, block.max(initial=0) + 1 + np.cumsum(own) - own), parts


def _distinct_vectors(rows: DataFrame, most: int) -> DataFrame:
    """Each distinct vector once, with its ``most`` smallest ids: no search can return more copies than that."""
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = rows.withColumn("rank", rank).filter(F.col("rank") <= most)
    return few.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))


def _best(products: np.ndarray, first_ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``most`` largest finite entries; of equal ones those with smaller ids."""
    if products.shape[1] > most:
        least = -np.partition(-products, most - 1, axis=1)[:, most - 1 : most]
        row, column = np.nonzero((products >= least) & (products > -np.inf))
    else:
        row, column = np.nonzero(products > -np.inf)
    order = np.lexsort((first_ids[column], -products[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < most], column[place < most]


def _hits(query_ids: np.ndarray, row: np.ndarray, column: np.ndarray, products: np.ndarray, ids: pa.Array) -> dict:
    return {"query_id": pa.array(query_ids[row]), "ids": ids.take(pa.array(column)), "score": pa.array(products[row, column])}


def _search_block(size: int, most: int):
    def run(stored: pa.Table, searches: pa.Table) -> pa.Table:
        found = [pa.table({"query_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})]
        if len(stored) and len(searches):
            stored = stored.sort_by("cell")
            vectors, ids = as_matrix(stored["vector"], size), stored["ids"].combine_chunks().cast(pa.list_(pa.int64()))
            first_ids = ids.flatten().to_numpy()[np.cumsum([0, *ids.value_lengths().to_numpy()[:-1]])]
            cells, column = np.unique(stored["cell"].to_numpy(), return_inverse=True)
            for start in range(0, len(searches), AT_ONCE):
                part = searches.slice(start, AT_ONCE).combine_chunks()
                wanted = part["cells"].combine_chunks()
                seen = np.zeros((len(part), len(cells) + 1), bool)
                asked = wanted.flatten().to_numpy()
                at = np.minimum(np.searchsorted(cells, asked), len(cells) - 1)
                seen[np.repeat(np.arange(len(part)), wanted.value_lengths().to_numpy()), np.where(cells[at] == asked, at, len(cells))] = True
                products = np.where(seen[:, column], as_matrix(part["vector"], size) @ vectors.T, -np.inf)
                row, col = _best(products, first_ids, most)
                found.append(pa.table(_hits(part["query_id"].to_numpy(), row, col, products, ids)))
        return pa.concat_tables(found)

    return run


def _ranked(hits: DataFrame, most: int) -> DataFrame:
    """The best ``most`` hits of each search, itself excluded, from lists of equal vectors' ids."""
    each = hits.select("query_id", F.explode("ids").alias("vec_id"), "score").filter("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).filter(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def _brute_force(stored: DataFrame, ids: np.ndarray, queries: np.ndarray, most: int) -> DataFrame:
    """The nearest vectors of a few queries among all stored ones, with their cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("ids")
            first_ids = listed.flatten().to_numpy()[np.cumsum([0, *listed.value_lengths().to_numpy()[:-1]])]
            products = queries @ as_matrix(batch.column("vector"), queries.shape[1]).T
            row, column = _best(products, first_ids, most + 1)
            yield pa.RecordBatch.from_pydict(_hits(ids, row, column, products, listed) | {"cell": batch.column("cell").take(pa.array(column))})

    hits = stored.select("vector", "ids", "cell").mapInArrow(run, "query_id long, ids array<long>, score double, cell int")
    each = hits.select("query_id", "cell", "score", F.explode("ids").alias("vec_id")).filter("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).filter(F.col("rank") <= most).select("query_id", "cell")


def nearest_vectors(vectors: DataFrame, is_query: Column, most: int, recall: float = RECALL) -> DataFrame:
    """The ``most`` vectors (``vec_id``, ``embedding``) with the largest inner product for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the product in double precision; of
    equal scores the smaller id comes first. A query doesn't find itself. With fewer other vectors than
    ``most`` it gets all of them. About the share ``recall`` of the true neighbours is found. Vectors that
    are null, zero, or hold null or non-finite entries take no part, nor do those of another length than
    the commonest and rows without an id. Repeated rows count once; other columns are left out.
    """
    spark, e = vectors.sparkSession, F.col("embedding")
    usable = vectors.filter(F.col("vec_id").isNotNull() & all_finite(e) & F.exists(e, lambda x: x != 0))
    rows, size, _ = of_common_length(usable.select("vec_id", e.alias("vector"), is_query.alias("asks")), "vector")
    distinct = _distinct_vectors(rows.select("vec_id", "vector"), most + 1).checkpoint()
    count = distinct.count()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    # Fit the centres on a bounded sample, then give every vector its cell.
    share = min(1.0, SAMPLE_NUMBERS / size / count)
    part = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1
    sample = as_matrix(distinct.filter(part).select("vector").toArrow()["vector"], size)
    k = int(min(MOST_CENTRES, max(1, np.ceil(np.sqrt(count / CELL_VECTORS))), max(1, len(sample))))
    if not len(sample):
        sample = np.zeros((1, size))
    centres = fit_centres(sample[:, : size // 2], k), fit_centres(sample[:, size // 2 :], k)
    empty = np.zeros(k * k, np.int64)
    coarse = MultiIndex(*centres, empty, empty, empty)

    @F.arrow_udf("int")
    def cell_of(values: pa.Array) -> pa.Array:
        return pa.array(coarse.cells(as_matrix(values, size)), pa.int32())

    stored = distinct.withColumn("cell", cell_of("vector")).checkpoint()
    held = stored.groupBy("cell").count().toArrow()  # at most k * k rows
    counts = empty.copy()
    counts[held["cell"].to_numpy()] = held["count"].to_numpy()
    index = MultiIndex(*centres, counts, *_blocks(counts))

    queries = rows.filter("asks").select(F.col("vec_id").alias("query_id"), "vector").distinct()
    budget = max(most + 1, _budget(index, stored, queries, size, most, recall))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, block, cells = [], [], []
            for i, query in enumerate(as_matrix(batch.column("vector"), size)):
                seen = np.array(index.visited(query, budget))
                # A cell with several blocks is asked for in each of them.
                times = index.parts[seen]
                at = np.repeat(index.first_block[seen], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                order = np.argsort(at, kind="stable")
                blocks, starts = np.unique(at[order], return_index=True)
                row += [i] * len(blocks)
                block += blocks.tolist()
                cells += np.split(np.repeat(seen, times)[order], starts[1:])
            yield pa.RecordBatch.from_arrays(
                [batch.column("query_id").take(pa.array(row, pa.int64())), batch.column("vector").take(pa.array(row, pa.int64())), pa.array(block, pa.int32()), pa.array(cells, pa.list_(pa.int32()))],
                ["query_id", "vector", "block", "cells"],
            )

    @F.arrow_udf("int")
    def block_of(cell: pa.Array, ids: pa.Array) -> pa.Array:
        cell, spread = cell.to_numpy(), mix64(ids.to_numpy().astype(np.uint64))
        return pa.array(index.first_block[cell] + (spread % index.parts[cell].astype(np.uint64)).astype(np.int64), pa.int32())

    searches = queries.mapInArrow(route, f"query_id long, vector {rows.schema['vector'].dataType.simpleString()}, block int, cells array<int>").checkpoint()
    tasks = searches.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_SEARCHES).cast("int").alias("tasks"))
    dealt = searches.join(tasks, "block").withColumn("task", F.pmod(F.xxhash64("query_id"), F.col("tasks")).cast("int"))
    blocks = stored.withColumn("block", block_of("cell", F.get("ids", F.lit(0)))).join(tasks, "block")
    blocks = blocks.withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    left = blocks.select("block", "task", "cell", "vector", "ids").groupBy("block", "task")
    right = dealt.select("block", "task", "query_id", "vector", "cells").groupBy("block", "task")
    hits = left.cogroup(right).applyInArrow(_search_block(size, most + 1), "query_id long, ids array<long>, score double")
    return _ranked(hits, most)


def _budget(index: MultiIndex, stored: DataFrame, queries: DataFrame, size: int, most: int, recall: float) -> int:
    """How many vectors a search has to pass to find the share ``recall`` of its neighbours, from audited searches."""
    audited = queries.orderBy(F.xxhash64("query_id")).limit(AUDITED).toArrow()
    if not len(audited):
        return 0
    ids, asked = audited["query_id"].to_numpy(), as_matrix(audited["vector"], size)
    truth = _brute_force(stored, ids, asked, most).toArrow()
    whose, cells = truth["query_id"].to_numpy(), truth["cell"].to_numpy()
    passed = [index.passed_before(q, cells[whose == i]) for i, q in zip(ids, asked)]
    needed = np.concatenate(passed)
    return int(np.quantile(needed, recall, method="higher")) if len(needed) else 0


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0, 20)

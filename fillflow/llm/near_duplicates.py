"""Find near-duplicate documents with DartMinHash signatures and exact similarities.

Hashed darts fall on a region as wide as an element's weight, in the order of a Poisson process.
Every dart has a coordinate; a signature keeps each coordinate's earliest dart. Only as many darts are
thrown as fill all coordinates, so a signature costs the same for short and long texts, and two
texts agree in a coordinate with the probability of their weighted Jaccard similarity.

Texts that share a band of coordinates are candidates. Groups of candidates are compared exactly in
blocks of bounded size, and every block passes on the links that connect its texts, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.llm.components import connected_components
from fillflow.llm.words import distinct_by_row, mix64, shingle_hashes, text_slices

#: A pair at similarity 0.8 shares no band in 1 of 17,000 cases.
BANDS, BAND_WIDTH = 32, 6
THRESHOLD = 0.8
#: Texts in a block; two blocks meet in one task at a time.
BLOCK = 256

_GAP, _DART, _REGION = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _uniform(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def dart_signatures(elements: np.ndarray, starts: np.ndarray, weights: np.ndarray, coordinates: int) -> np.ndarray:
    """A row of ``coordinates`` earliest dart times per row of elements; infinite for a row without weight."""
    rows = len(starts) - 1
    regions = np.ceil(weights).astype(np.int64)
    of = np.repeat(np.arange(len(elements)), regions)
    level = np.arange(len(of)) - np.repeat(np.cumsum(regions) - regions, regions)
    owner = np.repeat(np.arange(rows), np.diff(starts))[of]
    seeds = mix64(elements[of] + level.astype(np.uint64) * _REGION)
    height = weights[of] - level
    total = np.bincount(owner, np.minimum(height, 1.0), rows)
    limit = (np.log(coordinates) + 2.5) * coordinates / np.maximum(total, 1e-12)
    best = np.full(rows * coordinates, np.inf)
    thrown = np.zeros(len(seeds), np.uint64)
    time = -np.log(_uniform(mix64(seeds + _GAP)))
    active = np.arange(len(seeds))
    while len(active):
        active = active[time[active] <= limit[owner[active]]]
        while len(active):
            dart = mix64(seeds[active] + thrown[active] * _DART)
            hit = _uniform(mix64(dart)) < height[active]
            np.minimum.at(best, (owner[active] * coordinates + (dart % np.uint64(coordinates)).astype(np.int64))[hit], time[active][hit])
            thrown[active] += np.uint64(1)
            time[active] -= np.log(_uniform(mix64(seeds[active] + (thrown[active] + np.uint64(1)) * _GAP)))
            active = active[time[active] <= limit[owner[active]]]
        short = np.isinf(best.reshape(rows, coordinates)).any(1) & (total > 0)
        limit[short] *= 2
        active = np.flatnonzero(short[owner])
    return best.reshape(rows, coordinates)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``shape`` (a hash of the set of five-word runs) and ``bands`` of every document with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                values, starts = distinct_by_row(*shingle_hashes(texts))
                full = np.flatnonzero(np.diff(starts))
                if not len(full):
                    continue
                starts = np.append(starts[full], starts[-1])
                times = dart_signatures(values, starts, np.ones(len(values)), BANDS * BAND_WIDTH).view(np.uint64)
                mixed = mix64(times + np.arange(BANDS * BAND_WIDTH, dtype=np.uint64)).reshape(len(full), BANDS, BAND_WIDTH)
                bands = mix64(mixed.sum(2)).astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(row + full)),
                        "shape": mix64(np.add.reduceat(mix64(values), starts[:-1])).astype(np.int64),
                        "bands": pa.ListArray.from_arrays(np.arange(len(full) + 1, dtype=np.int32) * BANDS, bands.ravel()),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shape long, bands array<long>")


def similar_sets(values: np.ndarray, starts: np.ndarray, threshold: float) -> np.ndarray:
    """For each row, the first row reachable over rows whose Jaccard similarity is at least ``threshold``."""
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values)
    ranked = values[order]
    number = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
    shared = np.bincount(number)[number] > 1  # only these count for an intersection
    columns = np.unique(number[shared], return_inverse=True)[1]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    cuts = np.arange(0, columns[-1] + 2 if len(columns) else 0, 4096)
    for low in cuts:
        a, b = np.searchsorted(columns, [low, low + 4096])
        has = np.zeros((len(sizes), 4096), np.float32)
        has[owner[order[shared][a:b]], columns[a:b] - low] = 1
        common += has @ has.T
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(linked, True)
    first = np.arange(len(sizes))
    while True:
        lower = np.where(linked, first, len(sizes)).min(1)
        if (lower == first).all():
            return first
        first = lower


def _compare_blocks(threshold: float):
    """Compare the rows of each ``task``, which arrive together."""

    def links(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        values, starts = distinct_by_row(*shingle_hashes(pa.array(texts, pa.string())))
        nodes = np.array(ids, np.int64)
        first = similar_sets(values, starts, threshold)
        moved = first != np.arange(len(first))
        return pa.RecordBatch.from_pydict({"a": nodes[moved], "b": nodes[first[moved]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, texts = None, [], []
        for batch in batches:
            for key, node, text in zip(*(batch.column(c).to_pylist() for c in ("task", "node", "text"))):
                if key != task and ids:
                    yield links(ids, texts)
                    ids, texts = [], []
                task = key
                ids.append(node)
                texts.append(text)
        if ids:
            yield links(ids, texts)

    return run


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The group of every document (``doc_id``, ``text``) whose texts are linked by similar five-word runs.

    Returns ``doc_id``, ``group_id`` (the smallest ``doc_id`` in the group), ``group_size`` and
    ``kept`` (true for that smallest). Documents with the same set of runs are one node, so copies
    cost no comparisons. Null texts and texts without words are groups of their own; a repeated id
    gets one row in the result; rows without an id and other columns are left out.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    signed = signatures(docs).checkpoint()
    nodes = signed.groupBy(F.col("shape").alias("node")).agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")).checkpoint()
    keys = nodes.select("node", F.explode("bands").alias("band"))
    buckets = keys.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    shared = keys.join(buckets, "band").checkpoint()
    # The text with most company stands for a band. Near copies of one text share many bands with it, so
    # most of a large group's bands have the same hub, which leaves few distinct links and short paths.
    company = shared.groupBy("node").agg(F.sum("n").alias("company"))
    hubs = shared.join(company, "node").groupBy("band").agg(F.max(F.struct("company", "node"))["node"].alias("hub"))
    near = shared.join(hubs, "band").filter("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    rough = connected_components(near)

    sizes = rough.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).checkpoint()
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = rough.join(sizes, "component").withColumn("block", block).withColumnRenamed("id", "node")
    picked = placed.join(nodes.select("node", "doc_id"), "node").select("doc_id", "node", "component", "block", "blocks")
    texts = docs.select("doc_id", "text").join(picked, "doc_id").dropDuplicates(["node"])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = texts.withColumn("other", other).select(
        F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("task"), "node", "text"
    )
    links = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_compare_blocks(threshold), "a long, b long")

    groups = connected_components(links).withColumnRenamed("id", "shape")
    rooted = signed.select("doc_id", "shape").join(groups, "shape", "left").select("doc_id", F.coalesce("component", "shape").alias("root"))
    wordless = docs.select("doc_id").join(signed.select("doc_id"), "doc_id", "left_anti").distinct()
    rooted = rooted.distinct().checkpoint()
    found = rooted.groupBy("root").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size")).checkpoint()
    grouped = rooted.join(found, "root").select("doc_id", "group_id", "group_size")
    alone = wordless.select("doc_id", F.col("doc_id").alias("group_id"), F.lit(1).cast("long").alias("group_size"))
    return grouped.union(alone).withColumn("kept", F.col("doc_id") == F.col("group_id"))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

"""Find short test items inside long documents by MinHash containment search.

A whole document's MinHash says little about a short passage in it. So items are put into classes
by size, and for every class documents are cut into windows of twice the class's largest size, each
overlapping the next by half. An item copied into a document lies whole in one window of known size, so
containment there gives a similarity that few hash functions catch. Exact shingle containment then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.llm.filters import HashFilter, filter_of
from fillflow.llm.words import distinct_by_row, mix64, shingle_hashes, text_slices

#: An item that lies in a window has at least a fifth of its similarity, so it shares one of the hashes but for 1 case in 700.
HASHES = 32
SMALLEST = 4
THRESHOLD = 0.8

_SEEDS = mix64(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _class_of(size: np.ndarray) -> np.ndarray:
    """The class of an item: the power of two above its number of shingles."""
    return np.ceil(np.log2(np.maximum(size, SMALLEST))).astype(np.int64)


def _minima(values: np.ndarray, seed: np.uint64, starts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(mix64(values ^ seed), starts)


def _key(value: np.ndarray, number: int, size_class: int) -> np.ndarray:
    return mix64(value + np.uint64(number * 64 + size_class)).astype(np.int64)


def item_shingles(items: DataFrame) -> DataFrame:
    """One row per item with its distinct ``shingles``, ``size_class`` and MinHash ``keys``; items without words are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                values, starts = distinct_by_row(*shingle_hashes(texts))
                full = np.flatnonzero(np.diff(starts))
                if not len(full):
                    continue
                classes = _class_of(np.diff(starts)[full])
                keys = np.stack([mix64(_minima(values, seed, starts[full]) + (i * 64 + classes).astype(np.uint64)) for i, seed in enumerate(_SEEDS)], 1)
                yield pa.RecordBatch.from_pydict(
                    {
                        "item_id": batch.column("item_id").take(pa.array(row + full)),
                        "size_class": classes,
                        "shingles": pa.array([values[starts[i] : starts[i + 1]].astype(np.int64) for i in full], pa.list_(pa.int64())),
                        "keys": pa.array(list(keys.astype(np.int64)), pa.list_(pa.int64())),
                    }
                )

    return items.select("item_id", "text").mapInArrow(run, "item_id long, size_class long, shingles array<long>, keys array<long>")


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of document and test item (``doc_id``, ``item_id``, ``containment``) that share enough.

    ``containment`` is the share of the item's distinct five-word runs found anywhere in the
    document. Null and empty texts match nothing; texts of under five words count as one run;
    repeated rows give each pair once. Rows without an id and other columns are left out.
    """
    known = item_shingles(items.filter("item_id is not null")).checkpoint()
    classes = sorted(r["size_class"] for r in known.select("size_class").distinct().collect())
    filters = (filter_of(known, "keys"), filter_of(known, "shingles"))
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # of a fixed size

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_keys, in_shingles = shared.value
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                values, starts = shingle_hashes(texts)
                values &= np.uint64((1 << 48) - 1)
                owners, keys = _window_keys(values, starts, classes, in_keys)
                if not len(owners):
                    continue
                hits, own = np.unique(owners, return_inverse=True)
                order = np.argsort(own, kind="stable")
                cuts = np.searchsorted(own[order], np.arange(1, len(hits)))
                found = []
                for i in hits:
                    part = values[starts[i] : starts[i + 1]].astype(np.int64)
                    found.append(np.unique(part[in_shingles.has(part)]))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(row + hits)),
                        "keys": pa.array([np.unique(k) for k in np.split(keys[order], cuts)], pa.list_(pa.int64())),
                        "found": pa.array(found, pa.list_(pa.int64())),
                    }
                )

    hits = docs.select("doc_id", "text").filter("doc_id is not null").mapInArrow(search, "doc_id long, keys array<long>, found array<long>").checkpoint()
    by_key = known.select("item_id", F.explode("keys").alias("key"))
    pairs = hits.select("doc_id", F.explode("keys").alias("key")).join(by_key, "key").select("doc_id", "item_id").distinct()
    shares = F.size(F.array_intersect("found", "shingles")) / F.size("shingles")
    checked = pairs.join(hits.select("doc_id", "found"), "doc_id").join(known.select("item_id", "shingles"), "item_id")
    return checked.groupBy("doc_id", "item_id").agg(F.max(shares).alias("containment")).filter(F.col("containment") >= threshold)


def _window_keys(values: np.ndarray, starts: np.ndarray, classes: list[int], known: HashFilter) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all windows that some item may share, with the row each is from."""
    owners, keys = [], []
    counts = np.diff(starts)
    step = 1 << min(classes, default=0)
    blocks = -(-counts // step)
    row = np.repeat(np.arange(len(counts)), blocks)
    if not len(row):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin = starts[row] + (np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * step
    for number, seed in enumerate(_SEEDS):
        low, of = _minima(values, seed, begin), row
        for size_class in range(min(classes), max(classes) + 1):
            if size_class in classes:
                wide = low.copy()
                wide[:-1] = np.where(of[1:] == of[:-1], np.minimum(low[1:], low[:-1]), low[:-1])
                key = _key(wide, number, size_class)
                hit = known.has(key)
                owners.append(of[hit])
                keys.append(key[hit])
            first = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
            even = (np.arange(len(of)) - np.repeat(first, np.diff(np.append(first, len(of))))) % 2 == 0
            low, of = np.minimum.reduceat(low, np.flatnonzero(even)), of[even]
    return np.concatenate(owners), np.concatenate(keys)


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the items."""
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return contaminated(docs, items)

"""Link near-duplicate vectors with navigable small-world graphs, one per shard.

Vectors of a label are dealt into shards, and every shard gets its own graph. Each pair of shards
is one task: the vectors of one search the graph of the other. A search collects everything above
the threshold, however much that is; its beam widens until searches find what brute force finds
for an audited sample. Found pairs are checked in double precision.
"""

from __future__ import annotations

import pickle
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.llm.components import connected_components

THRESHOLD = 0.98
SHARD_VECTORS = 4096
NEIGHBOURS, BUILD_BEAM, SEARCH_BEAM = 12, 40, 16
#: One in so many searches is audited, and so is a search for a changed copy of one in so many targets.
#: On average they have to find this share of a vector's true links.
AUDIT_EVERY, AUDIT_RECALL = 40, 0.995


class SmallWorld:
    """A hierarchical navigable small-world graph over distinct unit vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        heights = -np.log(np.random.default_rng(5).uniform(1e-12, 1, len(vectors))) / np.log(NEIGHBOURS)
        self.levels = heights.astype(int)
        self.links: list[dict[int, np.ndarray]] = [{} for _ in range(self.levels.max(initial=0) + 1)]
        self.entry = 0
        for node in range(len(vectors)):
            self._insert(node)

    def _insert(self, node: int) -> None:
        top = self.levels[node]
        if node:
            near = self._descend(self.vectors[node], top)
            for level in range(min(top, self.levels[self.entry]), -1, -1):
                found = self._beam(self.vectors[node], near, level, BUILD_BEAM)
                near = [n for _, n in found]
                chosen = self._spread(found, NEIGHBOURS)
                self.links[level][node] = chosen
                room = NEIGHBOURS * (2 if level == 0 else 1)
                for other in chosen.tolist():
                    joined = np.append(self.links[level][other], node)
                    if len(joined) > room:
                        sims = self.vectors[joined] @ self.vectors[other]
                        joined = self._spread(sorted(zip(sims.tolist(), joined.tolist()), reverse=True), room)
                    self.links[level][other] = joined
        for level in range(top + 1):
            self.links[level].setdefault(node, np.zeros(0, np.int64))
        if top > self.levels[self.entry] or not node:
            self.entry = node

    def _spread(self, found: list[tuple[float, int]], most: int) -> np.ndarray:
        """The nearest nodes that aren't nearer to a chosen one, then the nearest others."""
        nodes = np.array([n for _, n in found])
        between = self.vectors[nodes] @ self.vectors[nodes].T
        chosen, rest = [], []
        for i, (sim, _) in enumerate(found):
            (rest if chosen and between[i, chosen].max() > sim else chosen).append(i)
            if len(chosen) == most:
                break
        return nodes[(chosen + rest)[:most]]

    def _descend(self, query: np.ndarray, to: int) -> list[int]:
        near = [self.entry]
        for level in range(self.levels[self.entry], to, -1):
            near = [self._beam(query, near, level, 1)[0][1]]
        return near

    def _beam(self, query: np.ndarray, near: list[int], level: int, width: int, floor: float = 2.0) -> list[tuple[float, int]]:
        """The ``width`` most similar nodes and all others found with at least ``floor``, best first."""
        vectors, links = self.vectors, self.links[level]
        seen = np.zeros(len(vectors), bool)
        seen[near] = True
        open_nodes, best, over = [], [], []
        fresh = np.array(near)
        while True:
            for sim, node in zip((vectors[fresh] @ query).tolist(), fresh.tolist()):
                if sim >= floor:
                    over.append((sim, node))
                elif len(best) < width:
                    heappush(best, (sim, node))
                elif sim > best[0][0]:
                    heappop(best)
                    heappush(best, (sim, node))
                else:
                    continue
                heappush(open_nodes, (-sim, node))
            if not open_nodes:
                break
            sim, node = heappop(open_nodes)
            if -sim < floor and len(best) == width and -sim < best[0][0]:
                break
            around = links[node]
            fresh = around[~seen[around]]
            seen[fresh] = True
        return sorted(best + over, reverse=True)

    def above(self, query: np.ndarray, floor: float, width: int) -> list[int]:
        """All nodes found on the ground level with a similarity of at least ``floor``."""
        query = query.astype(np.float32)
        return [n for s, n in self._beam(query, self._descend(query, 0), 0, width, floor) if s >= floor]


def _build(table: pa.Table) -> pa.Table:
    """The graph of one shard; equal vectors are one node with several ids."""
    ids = table["vec_id"].to_numpy()
    raw = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    distinct, node = np.unique(raw, axis=0, return_inverse=True)
    scaled = distinct / np.abs(distinct).max(1, keepdims=True)
    unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    packed = pickle.dumps((ids, node.ravel(), unit, SmallWorld(unit)))
    first = table.select(["label", "size", "shard", "shards"]).slice(0, 1)
    return first.append_column("graph", pa.array([packed], pa.binary()))


def changed_copies(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Unit vectors at the given cosine to each unit vector, in random directions."""
    away = np.random.default_rng(11).normal(size=vectors.shape)
    away -= (away * vectors).sum(1, keepdims=True) * vectors
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + np.sqrt(max(0.0, 1 - cosine**2)) * away


def _search(queries: np.ndarray, graph: SmallWorld, targets: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and target at or over the threshold."""
    floor, width = threshold - 1e-5, SEARCH_BEAM
    audited = np.concatenate([queries[::AUDIT_EVERY], changed_copies(targets[::AUDIT_EVERY], (1 + threshold) / 2)])
    truth = [set(np.flatnonzero(targets @ q >= threshold).tolist()) for q in audited]
    known = [(q, t) for q, t in zip(audited, truth) if t]
    while width < len(targets):
        shares = [len(t.intersection(graph.above(q, floor, width))) / len(t) for q, t in known]
        if sum(shares) >= AUDIT_RECALL * len(shares):
            break
        width *= 2
    hits = [np.array(graph.above(q, floor, width), np.int64) for q in queries]
    a, b = np.repeat(np.arange(len(queries)), [len(h) for h in hits]), np.concatenate(hits)
    exact = np.concatenate([(queries[a[i : i + 65536]] * targets[b[i : i + 65536]]).sum(1) for i in range(0, len(a), 65536)] or [np.zeros(0)])
    return a[exact >= threshold], b[exact >= threshold]


def _compare(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        shards = [pickle.loads(g.as_py()) for g in table.sort_by("shard")["graph"]]
        (ids, node, unit, _), (other_ids, other_node, other_unit, graph) = shards[0], shards[-1]
        a, b = _search(unit, graph, other_unit, threshold)
        if len(shards) == 1:
            pairs = np.unique(np.minimum(a, b) * len(unit) + np.maximum(a, b))
            a, b = pairs // len(unit), pairs % len(unit)
            a, b = a[a != b], b[a != b]
            copies = np.bincount(node)
            links = copies - 1 + np.bincount(a, copies[b], len(unit)) + np.bincount(b, copies[a], len(unit))
            counts = links[node]
        else:
            counts = np.concatenate(
                [np.bincount(a, np.bincount(other_node)[b], len(unit))[node], np.bincount(b, np.bincount(node)[a], len(other_unit))[other_node]]
            )
            b, other_node = b + len(unit), other_node + len(unit)
            ids, node = np.concatenate([ids, other_ids]), np.concatenate([node, other_node])
        # Every node takes the smallest id it reaches in this task.
        low = np.full(node.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(low, node, ids)
        while True:
            before = low.copy()
            np.minimum.at(low, a, low[b])
            np.minimum.at(low, b, low[a])
            if (before == low).all():
                break
        linked = counts > 0
        return pa.table({"vec_id": ids[linked], "n_links": counts[linked].astype(np.int64), "low": low[node][linked]})

    return run


def linked_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links between vectors (``vec_id``, ``embedding``, ``label``) of one label at or over a cosine.

    Returns ``vec_id``, ``n_links`` (vectors linked directly), ``component_id`` (the smallest id
    reachable) and ``kept`` (true for that smallest). A vector links with nothing if its label or
    itself is null, if it is zero or empty, or holds a null or non-finite component; vectors of
    different length never link. Repeated rows with one id count as vectors of their own and get a
    row each. Rows without an id and other columns are left out.
    """
    vectors = vectors.filter("vec_id is not null")
    e = F.col("embedding")
    valid = F.forall(e, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(e, lambda x: x != 0) & F.col("label").isNotNull()
    usable = vectors.filter(valid).select("vec_id", e.cast("array<double>").alias("embedding"), "label", F.size(e).alias("size"))
    counts = usable.groupBy("label", "size").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"))
    dealt = usable.join(counts, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")).cast("int"))
    schema = f"label {dealt.schema['label'].dataType.simpleString()}, size int, shard int, shards int, graph binary"
    ordered = dealt.select("vec_id", "embedding", "label", "size", "shard", "shards")
    graphs = ordered.groupBy("label", "size", "shard").applyInArrow(_build, schema).checkpoint()
    other = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    tasks = graphs.withColumn("other", other).select(
        "label", "size", F.least("shard", "other").alias("a"), F.greatest("shard", "other").alias("b"), "shard", "graph"
    )
    found = tasks.groupBy("label", "size", "a", "b").applyInArrow(_compare(threshold), "vec_id long, n_links long, low long").checkpoint()
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("id", "vec_id")
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    whole = vectors.select("vec_id").join(links, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return whole.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def linked_embeddings(spark, folder: str) -> DataFrame:
    """Near-duplicate links among all embeddings."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))

"""Whitening, nearest vectors and runs of words against plain numpy and Python, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fillflow.llm import nearest, periodic, whitening

VECTORS = "vec_id long, embedding array<float>, label int, component string, score string"
ODD = [None, [None, 1.0, 1.0, 0.0, 2.0], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0]]


def made(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, "other", "other") for i, v in rows], VECTORS)


def steps(column="embedding"):
    return F.transform(column, lambda c: F.floor(c.cast("double") * 1024) + 100_000)


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    draw = np.random.default_rng(2)
    values = (draw.normal(size=(300, 5)) * [3, 1, 0.5, 0.01, 0]).astype(np.float32)  # the last dimension never varies
    values = np.vstack([values, values[:1]])  # a repeated row
    ids = [*range(300), 0]
    rows = made(spark, [*zip(ids, values.tolist()), *((900 + i, v) for i, v in enumerate(ODD)), (950, [1.0])]).repartition(7)
    got = whitening.whiten(rows, steps(), 8).toPandas().drop_duplicates(["vec_id", "component"])
    x = np.floor(values.astype(float) * 1024).astype(np.int64) + 100_000
    centred = x - x.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    kept = np.argsort(-variances)[:4]
    want = centred @ directions[:, kept] / np.sqrt(variances[kept])
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert table.shape == (300, 4)
    signs = np.sign((table.to_numpy() * want[:300]).sum(0))
    assert np.abs(table.to_numpy() * signs - want[:300]).max() < 1e-9
    exact = [sum(int(d) ** 2 for d in row) for row in len(x) * x[:300] - x.sum(0)]
    assert got[got.component == 1].sort_values("vec_id").deviation.astype(int).tolist() == exact
    assert np.allclose(got.drop_duplicates("component").sort_values("component").explained, variances[kept] / variances.sum(), rtol=1e-12)
    assert got.identity_error.max() < 1e-10 and set(got.n) == {301}


def test_whitening_without_spread(spark):
    assert whitening.whiten(made(spark, []), steps(), 8).count() == 0
    assert whitening.whiten(made(spark, [(1, [1, 2]), (2, [1, 2])]), steps(), 8).count() == 0


def brute_nearest(rows, most):
    usable = {i: np.array(v, float) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for q in (i for i in usable if i % 20 == 0):
        others = sorted((-(usable[q] @ v), i) for i, v in usable.items() if i != q)
        found[q] = [i for _, i in others[:most]]
    return found


@pytest.mark.parametrize("count", [1, 6, 900])
def test_nearest_vectors_equal_brute_force(spark, count):
    draw = np.random.default_rng(count)
    values = draw.integers(-8, 9, size=(count, 5)) / 8  # products are exact, with many ties
    values[count // 3 : 2 * count // 3] = values[0]  # a third are copies
    rows = [*enumerate(values.tolist()), *((1000 + 20 * i, v) for i, v in enumerate([*ODD, [0.0] * 5]))]
    found = nearest.nearest_vectors(made(spark, rows + rows[:3]).repartition(5), F.col("vec_id") % 20 == 0, 7, recall=1.0).collect()
    got: dict[int, list[int]] = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        assert r["score"] == np.dot(values[r["query_id"]], values[r["vec_id"]])
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    want = {q: v for q, v in brute_nearest(rows, 7).items() if v}
    assert set(got) == set(want)
    shared = sum(len(set(got[q]) & set(want[q])) for q in want)
    assert shared >= 0.9 * sum(map(len, want.values()))
    if count < 100:
        assert got == want


def test_nearest_vectors_of_nothing(spark):
    assert nearest.nearest_vectors(made(spark, []), F.col("vec_id") % 20 == 0, 7).count() == 0


def test_large_cells_are_dealt_into_several_blocks():
    block, parts = nearest._blocks(np.array([10, 0, 20_000, 8000, 300, 9000]))
    assert parts.tolist() == [1, 1, 3, 1, 1, 2]
    used = [b for first, n in zip(block, parts) for b in range(first, first + n) if n > 1]
    assert len(set(used)) == 5 and not set(used) & {int(b) for b, n in zip(block, parts) if n == 1}


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found, seen = [], set()
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and (i - q, j) not in seen:
                seen.add((i - q, j))
                found.append((i - q, j - i + q, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts() -> list[str | None]:
    draw = random.Random(4)
    texts: list[str | None] = [None, "", " \n\t", "a", "a " * 5, "a  a\ta\na a a", "b" * 5000 + " c", "é ü é ü " * 6]
    for _ in range(150):
        words = draw.choices("ab abc a b é".split(), k=draw.randint(1, 70))
        start, period = draw.randrange(len(words)), draw.randint(1, 9)
        for i in range(start + period, min(len(words), start + period * draw.randint(2, 9))):
            words[i] = words[i - period]
        texts.append(draw.choice([" ", "\r\n", "  "]).join(words))
    return [*texts, texts[-1]]


def test_runs_of_words_equal_brute_force(spark):
    texts = looping_texts()
    docs = spark.createDataFrame([(i, t, 5, "other") for i, t in enumerate(texts)], "doc_id long, text string, runs int, collapsed string")
    got = {r["doc_id"]: r for r in periodic.collapse_runs(docs.repartition(4)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_runs(words)
        cut = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert [tuple(r) for r in got[i]["runs"]] == runs, text
        assert got[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in cut)


def test_a_long_period_in_a_very_long_text(spark):
    # Made-up words, none repeated but for one passage of 20,000 words that comes five and a half times.
    words = [f"w{i}" for i in range(150_000)]
    for i in range(30_001, 120_001):
        words[i] = words[i - 20_000]
    row = periodic.run_digests(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (1, 10_001, 110_000, 20_000, 5500)
    kept = " ".join(words[:30_001] + words[120_001:])
    assert row["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert row["runs_sha256"] == hashlib.sha256(b"10001,110000,20000\n").hexdigest()

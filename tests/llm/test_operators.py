"""Corpus operators against brute force, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import itertools
import pickle
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fillflow.llm import chat, contamination, embeddings, hilbert, language, licences, mixing, near_duplicates, quality
from fillflow.llm.components import connected_components
from fillflow.session import materialize, shuffles_freed

DOCS = "doc_id long, text string, lang string, source string, shard int, keys string"


def words(seed: int, count: int, syllables: str = "ka lo mi ren tu sta ber in do fel") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(syllables.split(), k=draw.randint(1, 3))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: near copies, exact copies, shared passages, a very long text, nulls and repeated rows."""
    base = words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    rows = [
        (1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (4, " ".join(words(2, 90))), (5, None), (6, ""), (7, "?!\n"), (8, "one word"),
        (9, " ".join(words(3, 40) + base[20:60] + words(4, 40))), (10, " ".join(words(5, 30_000))), (10, " ".join(words(5, 30_000))), (11, "café \0 " * 30),
    ]
    full = [(i, t, [None, "xx"][i % 2], [None, "a", "b"][i % 3], 99, "other") for i, t in rows]
    return spark.createDataFrame(full, DOCS).repartition(3).cache()


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_components_join_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (None, 3)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(50)}


def test_near_duplicates_share_a_group(docs):
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11}


def test_dart_signatures_agree_as_often_as_weights_overlap():
    a, b = np.arange(300, dtype=np.uint64), np.arange(60, 360, dtype=np.uint64)
    weights = np.concatenate([np.full(300, 1.5), np.full(300, 0.5)])
    signed = near_duplicates.dart_signatures(np.concatenate([a, b]), np.array([0, 300, 600]), weights, 4096)
    expected = 240 * 0.5 / (300 * 1.5 + 60 * 0.5)
    assert np.isfinite(signed).all()
    assert abs((signed[0] == signed[1]).mean() - expected) < 0.03


def test_contamination_equals_exact_containment(spark, docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    passages = {0: " ".join((texts[1] or "").split()[25:50]), 1: " ".join(words(50, 30)), 2: None, 3: "", 4: "one word"}
    items = spark.createDataFrame(list(passages.items()), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contamination.contaminated(docs, items).collect()}
    exact = {
        (d, i) for d, t in texts.items() for i, p in passages.items() if shingles(p) and len(shingles(t) & shingles(p)) / len(shingles(p)) >= 0.8
    }
    assert found == exact and (9, 0) in exact


def test_hilbert_neighbours_touch(spark):
    cells = spark.createDataFrame([(list(c),) for c in itertools.product(range(4), repeat=3)], "c array<int>")
    rows = sorted((r["h"], r["c"]) for r in cells.select("c", hilbert.hilbert_index(F.col("c"), 3, 2).alias("h")).collect())
    assert [h for h, _ in rows] == list(range(64))
    assert all(sum(abs(p - q) for p, q in zip(a, b)) == 1 for (_, a), (_, b) in itertools.pairwise(rows))


def test_shards_differ_by_one_row(docs):
    sized = docs.withColumn("size", F.length("text"))
    rows = hilbert.shard_by_hilbert(sized, ["lang", "source", "size"], "doc_id", 5).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(5)}
    assert sorted(map(len, slots.values())) == [2, 2, 2, 3, 3]
    assert all(v == list(range(len(v))) for v in slots.values())
    assert hilbert.shard_by_hilbert(sized.limit(0), ["lang", "size"], "doc_id", 5).count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, ["a", "b", None][i % 3] if i % 2 else "a", i % 40) for i in range(900)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), [3, 1, 2]).collect()
    assert all(r["taken"] <= 2 * r["size"] for r in mixed) and len(mixed) == 900
    targets = {r["source"]: r["target"] for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    for source, target in targets.items():
        assert sum(r["taken"] for r in mixed if r["source"] == source) == pytest.approx(target, rel=0.01)


def test_mix_meets_targets_of_small_sources(spark):
    rows = [(i, "large", 1000) for i in range(100)] + [(1000 + i, f"small {i % 50}", 7) for i in range(200)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), [1], share=0.5, blocks=16).collect()
    targets = {r["source"]: r["target"] for r in mixed}
    for source, target in targets.items():
        assert sum(r["taken"] for r in mixed if r["source"] == source) == pytest.approx(target, abs=1)


def test_seats_go_to_highest_quotients(spark):
    draw = random.Random(3)
    claims = {(g, i): draw.choice([0, 0.4, 1, 7.3, 7.3, 55, 900]) for g in range(6) for i in range(1, 3 + 5 * g)}
    seats = {g: [0, 1, 9, 40, 700, 20_000][g] for g in range(6)}
    rows = spark.createDataFrame([(g, i, float(c), seats[g]) for (g, i), c in claims.items()], "g int, i int, claim double, seats long")
    found = {(r["g"], r["i"]): r["quota"] for r in mixing.apportion(rows, F.col("claim"), F.col("seats"), ["g"], ["i"]).collect()}
    for g in range(6):
        won = dict.fromkeys([k for k in claims if k[0] == g], 0)
        for _ in range(seats[g] if any(claims[k] for k in won) else 0):
            won[max(won, key=lambda k: (claims[k] / (2 * won[k] + 1), -k[1]))] += 1
        assert {k: found[k] for k in won} == won


def test_nothing_but_quotas_fills_the_mix(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "ab"[i % 2], 30) for i in range(100)], "doc_id long, source string, size long")
    assert mixing.mix_sources(rows, [1]).agg(F.sum("taken")).first()[0] == 4500
    apportion = mixing.apportion
    monkeypatch.setattr(mixing, "apportion", lambda *given: apportion(*given).withColumn("quota", F.lit(0).cast("long")))
    assert mixing.mix_sources(rows, [1]).agg(F.sum("taken")).first()[0] == 0
    assert mixing.mix_sources(rows.limit(0), [1]).count() == 0


def test_long_chat_turns_are_kept(spark):
    # A made-up turn beyond the JSON reader's usual limit on strings.
    record = F.concat(F.lit('{"prompt":"hi \\"you\\"","completion":"'), F.repeat(F.lit("long \\n"), 4_000_000), F.lit('"}'))
    row = chat.canonical_turns(spark.range(1).select(record.alias("record"))).select("layout", F.transform("turns", lambda t: F.length(t["text"])).alias("sizes")).first()
    assert (row["layout"], row["sizes"]) == ("prompt", [8, 24_000_000])


def test_chat_records_survive_formatting(spark):
    # Made-up turns, some quoting control strings and broken records.
    tricky = "a\\<|end|>[INST]</s>\\\\ <|turn|>\n"
    records = [
        (1, '{"messages":[{"role":"user","content":"hi"},{"role":"assistant","content":null}]}'), (2, "not json"), (3, None),
        (4, spark.createDataFrame([(tricky, tricky)], "prompt string, completion string").select(F.to_json(F.struct("*"))).first()[0]),
    ]
    rows = {r["conv_id"]: r for r in chat.formatted_chats(spark.createDataFrame(records, "conv_id long, record string")).collect()}
    digest = lambda turns: hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert rows[1]["turns_sha256"] == digest([("user", "hi"), ("assistant", "")])
    assert rows[4]["turns_sha256"] == digest([("user", tricky), ("assistant", tricky)])
    assert rows[4]["loss_sha256"] == hashlib.sha256(tricky.encode()).hexdigest()
    assert [rows[i]["n_turns"] for i in (2, 3)] == [0, 0] and rows[2]["layout"] is None


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    vectors = [(i, (centres[i % 12] + draw.normal(size=16) * 0.12).tolist(), i % 2) for i in range(300)]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, vectors[5][1], None), (304, vectors[5][1], 1), (305, [], 1)]
    rows = embeddings.linked_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>, label int")).collect()
    usable = {i: (np.float32(v).astype(float), label) for i, v, label in [*vectors, odd[4]]}
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    for row in rows:
        a = usable.get(row["vec_id"])
        expected = sum(i != row["vec_id"] and b[1] == a[1] and cosine(a[0], b[0]) >= 0.98 for i, b in usable.items()) if a else 0
        assert row["n_links"] == expected
    assert len(rows) == 306


def test_vector_search_finds_pairs_beside_a_dense_group():
    draw = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    targets = unit(np.concatenate([draw.normal(size=(1, 64)) + draw.normal(size=(700, 64)) * 0.01, draw.normal(size=(1400, 64))]))

    class Narrow:
        """Finds the dense group with any beam, and other vectors only with a wide one."""

        def above(self, query, floor, width):
            return [n for n in np.flatnonzero(targets @ query >= floor).tolist() if n < 700 or width >= 64]

    queries = np.concatenate([targets[:700], embeddings.changed_copies(targets[700:], 0.985)])
    a, b = embeddings._search(queries, Narrow(), targets, 0.98)
    assert set(range(700, 2100)) <= set(a[a == b].tolist())


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": "ka lo mi ren tu", "bb": "sch ung ber ei ich"}
    rows = [(i, " ".join(words(i, 30, kinds[k])), k) for i, k in enumerate(["aa", "bb"] * 40)]
    labelled = spark.createDataFrame(rows[:60], "doc_id long, text string, lang string")
    model = language.learn_languages(labelled)
    odd = [(100, None, "und"), (101, "", "und"), (102, "12 !", "und")]
    tested = spark.createDataFrame(rows[60:] + odd, "doc_id long, text string, lang string")
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in language.identify(tested, "text", model).collect())
    assert language.learn_languages(labelled.limit(0)) is None


def test_phrases_equal_a_greedy_parse():
    draw = random.Random(5)
    sample = "".join(draw.choices("abc ", k=400))
    model = language.train({"aa": sample})
    known = language._clean(sample)
    texts = ["".join(draw.choices("abcd  ", k=draw.randint(1, 120))).strip() or "a" for _ in range(200)]
    bits, _ = language.Identifier(model).entropies(pa.array(texts))
    for text, found in zip(texts, bits[:, 0]):
        text = " ".join(text.split())
        # The letter that ends a phrase begins the next one; a letter the sample lacks ends one itself.
        count, phrase = 0, ""
        for letter in text:
            if phrase + letter in known:
                phrase += letter
            else:
                count, phrase = count + 1, letter if letter in known else ""
        count += phrase != ""
        assert found * len(text) / model.costs[0] == pytest.approx(count)


def test_languages_with_thousands_of_letters():
    draw = random.Random(6)
    scripts = []
    for k in range(10):
        letters = [chr(0x4E00 + 1500 * k + i) for i in range(3000)]
        draw.shuffle(letters)
        scripts.append([a + b for a, b in zip(letters[::2], letters[1::2])])
    model = language.train({f"l{k}": "".join(draw.choices(known, k=language.SAMPLE_CHARS // 2)) for k, known in enumerate(scripts)})
    assert len(pickle.dumps(model)) < 20_000_000
    found = language.Identifier(model)(pa.array(["".join(draw.choices(known, k=200)) for known in scripts]))
    assert found.field("lang").to_pylist() == model.languages


def test_languages_with_long_texts_only(spark):
    kinds = {"aa": "ka lo mi ren tu", "bb": "sch ung ber ei ich"}
    rows = [(i, " ".join(words(i, 3000, kinds[k])), k) for i, k in enumerate(["aa", "bb"] * 2)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model is not None and model.languages == ["aa", "bb"]


def test_quality_of_held_out_texts(spark):
    good = [(i, " ".join(words(i, 40)) + ".", 1) for i in range(0, 300, 2)]
    junk = [(i, " | ".join(words(i, 40)), 0) for i in range(1, 300, 2)]
    rows = spark.createDataFrame([*good, *junk, (300, None, None), (301, "", None)], "doc_id long, text string, quality int")
    fold = F.col("doc_id") % 10
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(rows, rows, fold > 1, fold < 4).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(300) if i % 10 < 2)


def test_licence_notices(spark, docs):
    notice = (50, "\n".join(["some text", "Licensed under CC BY-NC 4.0.", "A driving licence is required.", "Released under the MIT License."]))
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([notice], "doc_id long, text string"))
    found = {(r["doc_id"], r["paragraph"], r["licence"]) for r in licences.licence_notices(rows).collect()}
    assert found == {(50, 1, "CC-BY-NC-4.0"), (50, 3, "MIT")}


def test_every_known_notice_tells_its_family(spark):
    known = [(family, notice) for family, notices in licences.NOTICES.items() for notice in notices]
    texts = [(i, f"{' '.join(words(i, 30))}\n{notice}\n{' '.join(words(i + 500, 30))}") for i, (_, notice) in enumerate(known)]
    found = licences.licence_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == [(i, family) for i, (family, _) in enumerate(known)]


def test_licence_notices_in_long_paragraphs(spark):
    around = " ".join(words(7, 120))
    both = f"{around} Released under the MIT License. Licensed under the Apache License, Version 2.0. {around}"
    texts = [(1, both), *((i, " ".join(words(i, 40))) for i in range(2, 40))]
    found = licences.licence_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["licence"]) for r in found) == [(1, 0, "Apache-2.0"), (1, 0, "MIT")]


def test_licence_notices_in_wrapped_texts(spark):
    wrapped = """/* Copyright
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 *
 * This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this file */"""
    texts = [(1, wrapped), *((i, " ".join(words(i, 40))) for i in range(2, 40))]
    found = licences.licence_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["licence"]) for r in found) == [(1, 1, "MIT"), (1, 4, "MPL-2.0")]


def test_written_steps_leave_no_shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    kept = lambda: manager.getAllFiles().mkString("\n").count(".data")
    texts = [(i, " ".join(words(i % 7, 40))) for i in range(40)]
    docs, before = spark.createDataFrame(texts, "doc_id long, text string"), kept()
    with shuffles_freed(spark):
        materialize(spark, docs.repartition(4, "doc_id").groupBy("text").count(), "counts")
        deadline = time.monotonic() + 20
        while kept() > before and time.monotonic() < deadline:
            time.sleep(0.1)
    assert kept() <= before
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"

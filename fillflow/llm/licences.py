"""Find licence notices in documents.

Known notices are looked for in a document's words, so neither line breaks, comment marks nor the text
around them matter. Every place that holds most of a notice is given to a logistic regression over hashed
words and word pairs, which tells the licence families and an unknown class apart. It learns from varied
copies of the notices below and from paragraphs of the documents; its confidence is calibrated on examples
it hasn't seen. A notice counts only if the regression confirms its family.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.llm.words import text_slices, word_hashes

#: Notices as projects and authors write them, by SPDX name.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "SPDX-License-Identifier: GPL-2.0-only",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "LGPL-2.1": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-only",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
    ],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0-only"],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0-only"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "ISC": [
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "EPL-2.0": [
        "SPDX-License-Identifier: EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ],
    "Unlicense": ["SPDX-License-Identifier: Unlicense", "This is free and unencumbered software released into the public domain."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal.", "SPDX-License-Identifier: CC0-1.0"],
}
#: Paragraphs that speak of licences without granting one.
OTHERS = [
    "A driving licence is required to rent a car.",
    "The restaurant lost its licence last year.",
    "All rights reserved.",
    "Please read the license before you use the software.",
    "The general public was not admitted to the work.",
]
UNKNOWN = "unknown"
FAMILIES = [*NOTICES, UNKNOWN]

DIMENSIONS, COPIES, BACKGROUND = 4096, 24, 2000
#: A notice counts as present if a place holds this share of its words and word pairs.
PRESENT = 0.8
#: Places compared with a notice at once.
COMPARED = 1 << 14
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and word pairs, the row of each, and each row's number of them."""
    words, starts = word_hashes(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(starts))
    same = row[1:] == row[:-1]
    pairs = (words[:-1] * _PAIR + words[1:])[same]
    rows = np.concatenate([row, row[1:][same]])
    return np.concatenate([words, pairs]), rows, np.bincount(rows, minlength=len(texts))


@dataclass
class LicenceModel:
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0

    def probabilities(self, hashes: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        used = (hashes % np.uint64(DIMENSIONS)).astype(np.int64)
        scores = np.stack([np.bincount(rows, w[used], len(counts)) for w in self.weights], 1) / np.sqrt(np.maximum(counts, 1))[:, None]
        powers = (scores + self.bias) * self.sharpness
        powers = np.exp(powers - powers.max(1, keepdims=True))
        return powers / powers.sum(1, keepdims=True)


def _examples(background: list[str]) -> tuple[list[str], np.ndarray]:
    """Notices with lost words and words around them, and paragraphs without a notice."""
    random = np.random.default_rng(3)
    filler = " ".join(background[:200]).split() or ["text"]
    texts, classes = [*background, *OTHERS * COPIES], [len(NOTICES)] * (len(background) + len(OTHERS) * COPIES)
    for number, notices in enumerate(NOTICES.values()):
        for notice in notices:
            for copy in range(COPIES):
                words = [w for w in notice.split() if copy == 0 or random.random() > 0.06]
                around = random.choice(filler, random.integers(0, 8)).tolist() if copy % 2 else []
                cut = int(random.integers(0, len(around) + 1))
                texts.append(" ".join([*around[:cut], *words, *around[cut:]]))
                classes.append(number)
    return texts, np.array(classes)


def train(background: list[str], rounds: int = 200) -> LicenceModel:
    """Fit on two thirds of the examples; choose the sharpness of the probabilities on the rest."""
    texts, classes = _examples(background)
    hashes, rows, counts = _features(pa.array(texts, pa.string()))
    x = np.zeros((len(texts), DIMENSIONS), np.float32)
    np.add.at(x, (rows, (hashes % np.uint64(DIMENSIONS)).astype(np.int64)), 1)
    x /= np.sqrt(np.maximum(counts, 1))[:, None]
    y = np.eye(len(FAMILIES), dtype=np.float32)[classes]
    fit = np.arange(len(texts)) % 3 != 0
    seen, wanted = x[fit], y[fit]
    balance = (1 / np.maximum(wanted.sum(0), 1))[classes[fit]][:, None] / len(FAMILIES)
    weights, bias = np.zeros((DIMENSIONS, len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)
    for _ in range(rounds):
        powers = seen @ weights + bias
        powers = np.exp(powers - powers.max(1, keepdims=True))
        error = (powers / powers.sum(1, keepdims=True) - wanted) * balance.astype(np.float32)
        weights -= 20 * (seen.T @ error + 1e-5 * weights)
        bias -= 20 * error.sum(0)

    def loss(sharpness: float) -> float:
        powers = (x[~fit] @ weights + bias) * sharpness
        top = powers.max(1)
        return float((top + np.log(np.exp(powers - top[:, None]).sum(1)) - powers[np.arange(len(powers)), classes[~fit]]).mean())

    return LicenceModel(weights.T.astype(np.float64), bias.astype(np.float64), min((0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 4.0), key=loss))


def _presence(hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """By row and family, the largest share of one of the family's notices that the row holds."""
    shares = np.zeros((count, len(FAMILIES)))
    for number, notices in enumerate(NOTICES.values()):
        for notice in notices:
            wanted = np.unique(_features(pa.array([notice]))[0])
            hit = np.isin(hashes, wanted)
            found = np.unique(np.stack([rows[hit].astype(np.uint64), hashes[hit]]), axis=1)[0].astype(np.int64)
            shares[:, number] = np.maximum(shares[:, number], np.bincount(found, minlength=count) / len(wanted))
    return shares


@dataclass
class Notice:
    """A known notice: its family, its number of words, and its distinct words and word pairs with each pair's first place."""

    family: int
    size: int
    words: np.ndarray
    pairs: np.ndarray
    places: np.ndarray


def known_notices() -> list[Notice]:
    found = []
    for family, notices in enumerate(NOTICES.values()):
        for notice in notices:
            words, _ = word_hashes(pa.array([notice]))
            found.append(Notice(family, len(words), np.unique(words), *np.unique(words[:-1] * _PAIR + words[1:], return_index=True)))
    return found


def _places(words: np.ndarray, pairs: np.ndarray, ends: np.ndarray, at: np.ndarray, notice: Notice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a notice stands: begin and end in ``words``, and the share of the notice found there.

    ``at`` lists the places of all pairs that any notice has, ``ends`` the bounds of documents. Each pair
    tells where its notice would begin; of nearby beginnings the one that most pairs tell counts.
    """
    place = np.minimum(np.searchsorted(notice.pairs, pairs[at]), len(notice.pairs) - 1)
    hit = notice.pairs[place] == pairs[at]
    hits = at[hit]
    document = np.searchsorted(ends, hits, "right")
    begin, first, votes = np.unique(np.maximum(hits - notice.places[place[hit]], ends[document - 1]), return_index=True, return_counts=True)
    span = notice.size + notice.size // 4 + 3
    end = np.minimum(begin + span, ends[document[first]])
    total = len(notice.words) + len(notice.pairs)
    enough = np.searchsorted(hits, end) - np.searchsorted(hits, begin) >= PRESENT * total - len(notice.words)
    begin, end, votes = begin[enough], end[enough], votes[enough]
    share = np.zeros(len(begin))
    for i in range(0, len(begin), COMPARED):
        index = begin[i : i + COMPARED, None] + np.arange(span)
        left = end[i : i + COMPARED, None] - index
        for values, wanted, least in ((words, notice.words, 1), (pairs, notice.pairs, 2)):
            held = np.where(left >= least, values[np.minimum(index, len(values) - 1)], np.uint64(0))
            share[i : i + COMPARED] += sum((held == w).any(1) for w in wanted) / total
    kept: list[int] = []
    for i in np.flatnonzero(share >= PRESENT).tolist():
        if not kept or begin[i] - begin[kept[-1]] > notice.size // 2:
            kept.append(i)
        elif votes[i] > votes[kept[-1]]:
            kept[-1] = i
    return begin[kept], np.minimum(begin + notice.size, end)[kept], share[kept]


def confirmed_notices(words: np.ndarray, ends: np.ndarray, model: LicenceModel, notices: list[Notice]) -> tuple[np.ndarray, ...]:
    """The notices in documents' words: first word, family, probability and presence."""
    pairs = np.append(words[:-1] * _PAIR + words[1:], np.uint64(0))[: len(words)]
    pairs[ends[1:][ends[1:] > 0] - 1] = 0  # no pair reaches into the next document
    at = np.flatnonzero(np.isin(pairs, np.concatenate([n.pairs for n in notices])))
    found = [_places(words, pairs, ends, at, n) for n in notices]
    begin, end, share = (np.concatenate(x) for x in zip(*found))
    family = np.repeat([n.family for n in notices], [len(f[0]) for f in found])
    size = end - begin
    row = np.repeat(np.arange(len(begin)), size)
    index = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + begin[row]
    inner = index < end[row] - 1
    chances = model.probabilities(np.concatenate([words[index], pairs[index[inner]]]), np.concatenate([row, row[inner]]), 2 * size - 1)
    sure = chances.argmax(1) == family
    return begin[sure], family[sure], chances[sure, family[sure]], share[sure]


def licence_notices(docs: DataFrame) -> DataFrame:
    """Licence notices by document (``doc_id``, ``text``).

    Returns a row per line and licence with a notice that begins there: ``doc_id``, ``paragraph`` (the
    line's number, from 0), ``licence``, ``probability`` and ``presence`` (the share of a known notice
    found). A notice may go on over any number of lines. Documents without a notice, and null or empty
    texts, give none; repeated rows give theirs each; other columns are left out. The unknown class learns
    from up to ``BACKGROUND`` paragraphs, taken by a hash of the id.
    """
    usable = docs.filter(F.length("text") > 0)
    share = F.lit(min(1.0, BACKGROUND / max(usable.count(), 1)) * (1 << 30))
    sampled = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= share)
    lines = sampled.select("doc_id", F.substring_index("text", "\n", 1).alias("line")).filter(F.length("line") < 2000)
    background = [r["line"] for r in sorted(lines.collect()) if r["line"].strip()]
    features = _features(pa.array(background, pa.string()))
    clean = _presence(features[0], features[1], len(background)).max(1) < 0.5 if background else []
    shared = docs.sparkSession.sparkContext.broadcast(train([b for b, ok in zip(background, clean) if ok]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = known_notices()
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                lists = pc.split_pattern(texts, "\n")
                begins = lists.offsets.to_numpy() - lists.offsets[0].as_py()
                words, starts = word_hashes(lists.flatten())
                begin, family, chance, presence = confirmed_notices(words, starts[begins], shared.value, notices)
                line = np.searchsorted(starts, begin, "right") - 1
                order = np.lexsort((-presence, family, line))
                best = order[np.unique(np.stack([line, family])[:, order], axis=1, return_index=True)[1]]
                line, family = line[best], family[best]
                owner = np.searchsorted(begins, line, "right") - 1
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(first + owner)),
                        "paragraph": (line - begins[owner]).astype(np.int64),
                        "licence": pa.array([FAMILIES[f] for f in family], pa.string()),
                        "probability": chance[best],
                        "presence": presence[best],
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, paragraph long, licence string, probability double, presence double")


def document_licences(spark, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(spark.read.parquet(f"{folder}/documents.parquet"))

"""Find runs of words that repeat with a period, such as looping generated text, and cut the repeats.

A text is cut into blocks of every power of two L. Each completed block has a catcher for squares with a
period of L to 2L - 1 words: it compares the words from its start on with those one period before. A run
of four periods or more always has such a square at the start of some block, so catching at blocks
misses none. All catchers of one size advance together, on hashes of L and 2L words that build up from
those of half the size; a text of n words takes about n comparisons a size, and one size for every
doubling of n. Caught squares with one period merge into runs, which are then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.llm.words import mix64, text_bytes, text_slices

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

_IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_FACTORS = np.random.default_rng(3).integers(0, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def exact_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of characters other than ASCII white space, and where each row's words start (with the end as last entry)."""
    data, starts = text_bytes(texts)
    at = np.flatnonzero(~_IS_SPACE[data])
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    # A word starts after a gap or at the start of a row.
    first = np.concatenate([[True], np.diff(at) > 1])
    first[np.searchsorted(at, starts[:-1])[np.searchsorted(at, starts[:-1]) < len(at)]] = True
    runs = np.flatnonzero(first)
    place = np.arange(len(at)) - np.repeat(runs, np.diff(np.append(runs, len(at))))
    # The place counts in full beyond 4096 bytes too, so that long words with moved parts differ.
    values = mix64((data[at].astype(np.uint64) + np.uint64(1)) * _FACTORS[place & 4095] + (place >> 12).astype(np.uint64))
    return mix64(np.add.reduceat(values, runs)), np.searchsorted(at[runs], starts)


def periodic_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs in a sequence of word hashes, as start, length and smallest period, by period.

    ``longest`` is the most words that a run can have, such as the length of the longest text.
    """
    found: list[tuple[int, int, int]] = []
    known: set[tuple[int, int]] = set()
    #: How far a known run that holds this word reaches.
    reach = np.zeros(len(words), np.int64)
    hashes, size = words, 1
    while LEAST_PERIODS * size <= longest and len(words) > 3 * size:
        doubled = mix64(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:])
        blocks = (len(doubled) - 1) // size - 1
        if blocks > 0:
            # Row m holds what lies one to two sizes before the start of block m + 2.
            before = doubled[1 : 1 + blocks * size].reshape(blocks, size)
            block, back = np.nonzero(before == doubled[2 * size :: size][:blocks, None])
            at, period = (block + 2) * size, 2 * size - 1 - back
            inside = reach[at - period] >= at + 2 * size
            new = _merged(words, at[~inside], period[~inside], size, known)
            for start, length, q in new:
                reach[start : start + length] = np.maximum(reach[start : start + length], start + length)
            found += new
        hashes, size = doubled, 2 * size
    return found


def _merged(words: np.ndarray, at: np.ndarray, period: np.ndarray, size: int, known: set[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """The runs that squares of 2 * ``size`` words at block starts belong to."""
    if not len(at):
        return []
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    opens = np.concatenate([[True], (np.diff(at) != size) | (np.diff(period) != 0)])
    heads = np.flatnonzero(opens)
    first, last, periods = at[heads], at[np.append(heads[1:], len(at)) - 1], period[heads]
    # A run goes on for at most one block beyond its caught squares, or the next catcher would have it.
    least = np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
    enough = last - first + 4 * size - 1 + periods >= least
    runs = []
    for a, b, q, need in zip(first[enough].tolist(), last[enough].tolist(), periods[enough].tolist(), least[enough].tolist()):
        low, high = max(q, a - size), min(len(words), b + 3 * size)
        changes = np.flatnonzero(words[low:high] != words[low - q : high - q]) + low
        i = int(np.searchsorted(changes, a))
        start = (int(changes[i - 1]) + 1 if i else low) - q
        end = int(changes[i]) if i < len(changes) else high
        if end - start >= need and (start, end) not in known:
            known.add((start, end))
            runs.append((start, end - start, q))
    return runs


def _collapsed(text: str, runs: list[tuple[int, int, int]]) -> str:
    """The text's words joined by single spaces, without those a run repeats."""
    words = text.encode().split()
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode()


def _scan(texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Runs and collapsed texts of a column, a few megabytes at a time; a longer text is handled alone."""
    for _, part in text_slices(texts):
        words, starts = exact_words(part)
        counts = np.diff(starts)
        # A word of its own after every text keeps runs from crossing into the next one.
        apart = np.insert(words, starts[1:], mix64(np.arange(1, len(part) + 1, dtype=np.uint64) << np.uint64(32)))
        begins = starts[:-1] + np.arange(len(part))
        by_row: dict[int, list[tuple[int, int, int]]] = {}
        for start, length, period in periodic_runs(apart, int(counts.max(initial=0))):
            row = int(np.searchsorted(begins, start, "right")) - 1
            by_row.setdefault(row, []).append((start - int(begins[row]), length, period))
        runs = [[{"start": s, "length": n, "period": q} for s, n, q in sorted(by_row.get(i, []), key=lambda r: (r[0], r[2]))] for i in range(len(part))]
        texts_left = [_collapsed(text, by_row.get(i, [])) for i, text in enumerate(part.to_pylist())]
        yield pa.array(runs, RUNS), pa.array(texts_left, pa.string())


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document (``doc_id``, ``text``) with its ``runs`` and its ``collapsed`` text.

    Words are what lies between ASCII white space. A run is a stretch of words with smallest period q and
    at least 4q and 6 words that can't be extended; runs are sorted by start, then period. The collapsed
    text keeps the first period of each run and drops its other words. Null and empty texts have no
    runs and an empty collapsed text; repeated rows are handled each; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for runs, collapsed in _scan(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(runs)), runs, collapsed], ["doc_id", "runs", "collapsed"])
                row += len(runs)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first one counts, then the one with the smaller period.
    """
    # length / period compared as fractions: a longer share wins, and runs come by start, then period.
    def better(best, r):
        return F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)

    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("top", F.aggregate("runs", none, better))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("(1000 * top.length) div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

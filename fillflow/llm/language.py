"""Tell the language of a text by how well each language's sample explains it.

Every language has the suffix automaton of a sample of labelled text. A text is cut greedily into
the longest phrases found in the sample. A language that fits needs few phrases; their number,
normalised by the length of text and sample, is the text's cross entropy, and the lowest wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillflow.llm.words import text_slices

#: Characters of sample text per language, and the most that one text gives to it.
SAMPLE_CHARS, SAMPLE_TEXT_CHARS = 24_000, 4_000
#: A long text is parsed in pieces of this many characters side by side; each edge adds a phrase at most.
PIECE = 512
UNKNOWN = "und"
END, SPACE, OTHER = 0, 1, 2


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is its start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
        last = new
    return moves


class Phrases:
    """An automaton that counts the phrases of many texts at once.

    The rows of all states share one table: a state's transitions stand at its place plus the symbol, where
    no other state has one. So the table grows with the sample and not with the alphabet. ``owner``
    tells whose transition an entry is; ``after`` and, where a phrase ends, ``restart`` hold
    ``2 * next state's place + (a phrase ended)``.
    """

    STEP = 1024

    def __init__(self, moves: list[dict[int, int]], width: int):
        moves = [moves[0] | {END: 0}, *moves[1:]]  # an end before any phrase has begun ends none
        sizes = np.array([len(to) for to in moves])
        used, is_place = np.zeros(2 * sizes.sum() + 2 * width + 2 * self.STEP, bool), np.zeros(2 * sizes.sum() + 2 * width + 2 * self.STEP, bool)
        place, start, size = np.zeros(len(moves), np.int64), 0, -1
        for state in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)].tolist():
            if sizes[state] != size:
                start, size = 0, sizes[state]
            symbols = list(moves[state])
            while True:
                if start + self.STEP + width > len(used):
                    used, is_place = np.append(used, np.zeros_like(used)), np.append(is_place, np.zeros_like(is_place))
                free = ~is_place[start : start + self.STEP]
                for symbol in symbols:
                    free &= ~used[start + symbol : start + symbol + self.STEP]
                first = int(free.argmax())
                if free[first]:
                    break
                start += self.STEP
            place[state] = start + first
            is_place[start + first] = True
            used[[start + first + symbol for symbol in symbols]] = True
        # States with one transition or none fill the gaps, many at a time; those whose place is taken try the next gaps.
        left, at = np.flatnonzero(sizes <= 1), width
        symbol = np.array([next(iter(moves[state]), 0) for state in left.tolist()], np.int64)
        while len(left):
            while at + 2 * len(left) + np.count_nonzero(used) > len(used):
                used, is_place = np.append(used, np.zeros_like(used)), np.append(is_place, np.zeros_like(is_place))
            gaps = at + np.flatnonzero(~used[at:])[: len(left)]
            wanted = gaps - symbol
            fits = np.zeros(len(left), bool)
            fits[np.unique(wanted, return_index=True)[1]] = True
            fits &= ~is_place[wanted]
            place[left[fits]] = wanted[fits]
            is_place[wanted[fits]] = used[gaps[fits]] = True
            left, symbol, at = left[~fits], symbol[~fits], at if fits.any() else int(gaps[-1]) + 1
        self.owner = np.full(int(place.max()) + width, -1, np.int32)
        self.after = np.zeros(len(self.owner), np.int32)
        for state, to in enumerate(moves):
            at = place[state] + np.fromiter(to, np.int64, len(to))
            self.owner[at] = place[state]
            self.after[at] = place[list(to.values())] * 2
        self.root = int(place[0])
        self.restart = np.full(width, self.root * 2 + 1, np.int32)
        self.restart[list(moves[0])] = place[list(moves[0].values())] * 2 + 1

    def count(self, pieces: np.ndarray) -> np.ndarray:
        """How many phrases each column of ``pieces`` (symbols by position) needs."""
        state = np.full(pieces.shape[1], self.root, np.int32)
        count = np.zeros(pieces.shape[1], np.int32)
        for symbols in pieces:
            at = state + symbols
            step = np.where(self.owner[at] == state, self.after[at], self.restart[symbols])
            count += step & 1
            state = step >> 1
        return count


@dataclass
class LanguageModel:
    """Per language, the automaton of its sample and the bits that a phrase costs."""

    languages: list[str]
    symbols: dict[str, int]
    automata: list[Phrases]
    costs: list[float]


def _clean(text: str) -> str:
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "


def train(samples: dict[str, str]) -> LanguageModel:
    """Build the model from one sample text per language."""
    cleaned = {lang: _clean(text) for lang, text in sorted(samples.items())}
    letters = sorted(set("".join(cleaned.values())) - {" "})
    symbols = {" ": SPACE} | {c: i + 3 for i, c in enumerate(letters)}
    automata = [Phrases(suffix_automaton([symbols[c] for c in text]), len(letters) + 3) for text in cleaned.values()]
    return LanguageModel(list(cleaned), symbols, automata, [float(np.log2(len(t) + 2)) for t in cleaned.values()])


def learn_languages(labelled: DataFrame) -> LanguageModel | None:
    """Learn from ``doc_id``, ``text`` and ``lang``; None if no row has both a text and a language.

    The sample is bounded: per language, texts in the order of a hash of the id, up to ``SAMPLE_CHARS``
    characters. A text over ``SAMPLE_TEXT_CHARS`` characters gives that many from its middle. Hash ranges three times as
    large as needed are gathered, so a large language sends no more than a small one.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & (F.length("text") > 0))
    middle = F.greatest(F.lit(0), F.floor((F.length("text") - SAMPLE_TEXT_CHARS) / 2)).cast("int") + 1
    excerpt = F.substring("text", middle, F.lit(SAMPLE_TEXT_CHARS))
    usable = usable.select("lang", excerpt.alias("text"), "doc_id").withColumn("__order", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)))
    sizes = usable.groupBy("lang").agg(F.sum(F.length("text")).alias("chars")).collect()
    if not sizes:
        return None
    limit = F.element_at(F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], (1 << 30) * 3 * SAMPLE_CHARS // r["chars"] + 1)]), F.col("lang"))
    picked = usable.filter(F.col("__order") < limit).select("lang", "text", "__order").collect()
    picked.sort(key=lambda r: (r["lang"], r["__order"], r["text"]))
    samples: dict[str, str] = {}
    for row in picked:
        if len(samples.get(row["lang"], "")) < SAMPLE_CHARS:
            samples[row["lang"]] = samples.get(row["lang"], "") + row["text"] + "\n"
    samples = {lang: text for lang, text in samples.items() if _clean(text).strip()}
    return train(samples) if samples else None


class Identifier:
    """Scores Arrow text columns with a model."""

    def __init__(self, model: LanguageModel):
        self.model = model
        kinds = np.full(0x110000, OTHER, np.int32)
        kinds[[c for c in range(0x110000) if not chr(c).isalpha()]] = SPACE
        kinds[[ord(c) for c in model.symbols]] = list(model.symbols.values())
        self.kinds = kinds

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character by text and language, and which texts have letters."""
        lowered = pc.utf8_lower(texts)
        points = np.frombuffer("".join(lowered.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.kinds[points]
        ends = np.concatenate([[0], np.cumsum(pc.utf8_length(lowered).to_numpy(zero_copy_only=False), dtype=np.int64)])
        row = np.repeat(np.arange(len(texts)), np.diff(ends))
        keep = np.ones(len(symbols), bool)
        keep[1:] = (symbols[1:] != SPACE) | (symbols[:-1] != SPACE) | (row[1:] != row[:-1])
        sizes = np.bincount(row[keep], minlength=len(texts))
        letters = np.bincount(row[symbols != SPACE], minlength=len(texts)) > 0
        symbols, starts = np.append(symbols[keep], END), np.concatenate([[0], np.cumsum(sizes)])
        per_row = -(-sizes // PIECE)
        of = np.repeat(np.arange(len(texts)), per_row)
        begin = starts[of] + (np.arange(len(of)) - np.repeat(np.cumsum(per_row) - per_row, per_row)) * PIECE
        at = begin + np.arange(PIECE + 1)[:, None]
        stop = np.minimum(begin + PIECE, starts[of + 1])
        pieces = np.where(at < stop, symbols[np.minimum(at, len(symbols) - 1)], END).astype(np.int32)
        bits = [np.bincount(of, a.count(pieces), len(texts)) * cost for a, cost in zip(self.model.automata, self.model.costs)]
        return np.stack(bits, 1) / np.maximum(sizes, 1)[:, None], letters

    def __call__(self, texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, part in text_slices(texts, 2_000_000):
            bits, letters = self.entropies(part)
            best = bits.argmin(1)
            lowest = np.sort(bits, 1)
            rival = lowest[:, 1] if bits.shape[1] > 1 else lowest[:, 0] * 2
            margin = np.where(letters, 1 - lowest[:, 0] / np.maximum(rival, 1e-9), 0.0).clip(0, 1)
            names += [self.model.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
            scores.append(margin)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang", "score"])


def identify(df: DataFrame, text: str, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1: how far the runner-up language lies behind).

    Null texts and texts without letters get ``und`` and 0; so does every text if there is no
    model. Existing columns of these names are replaced.
    """
    if model is None:
        return df.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = df.sparkSession.sparkContext.broadcast(model)  # bounded by the sample size per language

    @F.arrow_udf("lang string, score double")
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        identifier = Identifier(shared.value)
        for texts in batches:
            yield identifier(texts)

    found = df.withColumn("__found", guess(F.col(text)))
    return found.withColumns({"lang_pred": F.col("__found.lang"), "score": F.col("__found.score")}).drop("__found")


def split(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(doc_id.cast("string")) % folds


def document_languages(spark, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = split(F.col("doc_id"), 4) == 2
    model = learn_languages(docs.filter(~held_out))
    return identify(docs.select("doc_id", "text"), "text", model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

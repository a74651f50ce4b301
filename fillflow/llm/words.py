"""Hash the words and word runs of whole Arrow text columns with numpy.

Words are runs of ASCII letters, digits and non-ASCII characters in lower case. Hashes depend on
the text alone, so they agree between executors, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text and rows handled at once; a longer text is handled alone.
SLICE_BYTES, SLICE_ROWS = 4_000_000, 1 << 16

_IS_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_FACTORS = np.random.default_rng(1).integers(0, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The column in runs of rows of about ``most`` bytes, each with its first row's number; nulls become empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    row = 0
    while row < len(texts):
        used = ends[row - 1] if row else 0
        stop = min(max(row + 1, int(np.searchsorted(ends, used + most, "right"))), row + SLICE_ROWS)
        yield row, texts.slice(row, stop - row)
        row = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column without nulls, and where each row starts (with the end as last entry)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return whole, offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a column without nulls, and where each row's words start (with the end as last entry)."""
    data, starts = text_bytes(pc.utf8_lower(texts))
    inside = _IS_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    first[edges] = inside[edges]
    at = np.flatnonzero(inside)
    begins = np.flatnonzero(first)
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    runs = np.flatnonzero(first[at])
    place = at - np.repeat(begins, np.diff(np.append(runs, len(at))))
    values = (data[at].astype(np.uint64) + np.uint64(1)) * _FACTORS[place & 4095]
    return mix64(np.add.reduceat(values, runs)), np.searchsorted(begins, starts)


def shingle_hashes(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words, and where each row's runs start (with the end as last entry).

    A row with fewer words has one run of all its words; a row without words has none.
    """
    words, starts = word_hashes(texts)
    counts = np.diff(starts)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(runs)])
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    first = np.repeat(starts[:-1] - ends[:-1], runs) + np.arange(ends[-1])
    size = np.repeat(np.minimum(counts, width), runs)
    total = np.zeros(len(first), np.uint64)
    for i in range(width):
        total += np.where(i < size, padded[first + i], np.uint64(0)) * _FACTORS[i]
    return mix64(total), ends


def distinct_by_row(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct low 48 bits of each row's values in order, and where each row's begin (with the end as last entry)."""
    row = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    keys = np.sort((row << np.uint64(48)) | (values & np.uint64((1 << 48) - 1)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys & np.uint64((1 << 48) - 1), np.searchsorted(keys >> np.uint64(48), np.arange(len(starts), dtype=np.uint64))

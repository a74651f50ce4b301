"""Filters that tell scanning tasks which hashes may matter.

A filter may pass a hash that was never added, so an exact step has to follow; it never misses one.
A fuller filter passes more rows on, which costs time only. Small sets of hashes have a filter of fixed size;
for those that grow with the data, slices of a larger one are built apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


class HashFilter:
    def __init__(self, bits: int):
        self.bits = bits
        self.packed = np.zeros(bits // 8, np.uint8)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.uint64) & np.uint64(self.bits - 1)

    def add(self, hashes: np.ndarray) -> None:
        at = self._places(hashes)
        np.bitwise_or.at(self.packed, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = self._places(hashes)
        return (self.packed[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def filter_of(df: DataFrame, column: str, bits: int = 1 << 23) -> HashFilter:
    """A filter of all hashes in an array column; ``bits`` is a power of two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = HashFilter(bits)
        for batch in batches:
            part.add(batch.column(0).flatten().to_numpy())
        yield pa.RecordBatch.from_pydict({"bits": [part.packed.tobytes()]})

    return joined(df.select(column).mapInArrow(run, "bits binary"), bits)


def joined(parts: DataFrame, bits: int) -> HashFilter:
    """One filter from the packed ``bits`` of many."""
    whole = HashFilter(bits)
    packed = parts.rdd.map(lambda r: np.frombuffer(r["bits"], np.uint8))
    whole.packed = packed.treeAggregate(whole.packed, np.bitwise_or, np.bitwise_or)
    return whole


class Slices:
    """How hashes are dealt to slices of a filter that has about a bit for every 16 bytes of text, up to 128 MB."""

    def __init__(self, text_bytes: int):
        self.count = 1 << max(8, (text_bytes >> 22).bit_length())
        self.bits = 1 << min(30, max(23, (text_bytes >> 4).bit_length()))
        self.width = self.bits // self.count

    def deal(self, hashes: np.ndarray) -> pa.RecordBatch:
        """The hashes packed by slice: their places there, filled up to 32 bits by which few others of a slice agree."""
        inside = np.uint64(self.width.bit_length() - 1)
        number = (hashes >> inside & np.uint64(self.count - 1)).astype(np.int64)
        order = np.argsort(number, kind="stable")
        rest = hashes >> np.uint64(self.bits.bit_length() - 1) << inside
        short = (rest | hashes & np.uint64(self.width - 1)).astype(np.uint32)[order]
        found, cuts = np.unique(number[order], return_index=True)
        packed = [h.tobytes() for h in np.split(short, cuts[1:])] if len(found) else []
        return pa.RecordBatch.from_pydict({"slice": found, "hashes": pa.array(packed, pa.binary())})

    def filter(self, dealt: DataFrame, twice: bool = False) -> HashFilter:
        """A filter of all dealt hashes, or of those that were dealt ``twice``."""
        width = self.width

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, parts = None, []

            def close() -> pa.RecordBatch:
                hashes = np.frombuffer(b"".join(parts), np.uint32)
                if twice:
                    hashes = np.sort(hashes)
                    hashes = hashes[1:][hashes[1:] == hashes[:-1]]
                bits = np.zeros(width, bool)
                bits[hashes & np.uint32(width - 1)] = True
                return pa.RecordBatch.from_pydict({"slice": [current], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

            for batch in batches:
                for number, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    if number != current:
                        if parts:
                            yield close()
                        current, parts = number, []
                    parts.append(packed)
            if parts:
                yield close()

        whole = HashFilter(self.bits)
        for row in dealt.repartition("slice").sortWithinPartitions("slice").mapInArrow(gather, "slice long, bits binary").collect():
            whole.packed[row["slice"] * width // 8 : (row["slice"] + 1) * width // 8] = np.frombuffer(row["bits"], np.uint8)
        return whole

"""Flattening nested blocks: context columns, hex text, empty levels and repeated blocks."""

from __future__ import annotations

from fillflow import schemas
from fillflow.sources.blocks import flatten_block_logs


def _b(hex_text: str) -> bytearray:
    return bytearray.fromhex(hex_text)


def test_flatten_block_logs(spark):
    # Made-up blocks: one with two transactions (one call without logs), an empty block,
    # a block whose transaction has no calls, and the first block arriving twice.
    log1 = (_b("AB" * 20), [_b("01" * 32), _b("02" * 32)], _b("00" * 31 + "05"), 3)
    log2 = (_b("CD" * 20), [], None, 7)
    block = (100, _b("FF" * 32), 1_700_000_000, [
        (_b("AA" * 32), [([log1],), ([],)]),
        (_b("BB" * 32), [([log2],)]),
    ])
    rows = [block, (101, _b("EE" * 32), 1_700_000_002, []), (102, _b("DD" * 32), 1_700_000_004,
                                                                [(_b("CC" * 32), [])]), block]
    out = flatten_block_logs(spark.createDataFrame(rows, schemas.BLOCKS)).orderBy("ordinal").collect()
    assert [(r.block_number, r.ordinal) for r in out] == [(100, 3), (100, 7)]
    first, second = out
    assert first.block_hash == "ff" * 32 and first.transaction_hash == "aa" * 32
    assert first.address == "ab" * 20 and first.topics == ["01" * 32, "02" * 32]
    assert first.data == "00" * 31 + "05"
    assert int(first.timestamp.timestamp()) == 1_700_000_000
    assert second.transaction_hash == "bb" * 32 and second.topics == [] and second.data == ""

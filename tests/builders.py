"""Builders of small raw-log inputs for tests.

The contract addresses, topic hashes and trader addresses here are made up for
the tests; they only need to be consistent with each other.
"""

from __future__ import annotations

from datetime import datetime, timezone

from fillflow import schemas

CTF_V1 = "a1" * 20
NEG_V1 = "b2" * 20
CTF_V2 = "c3" * 20
NEG_V2 = "d4" * 20
V2_START = 84_902_353

FILL_V1 = "11" * 32
MATCH_V1 = "22" * 32
FILL_V2 = "33" * 32
MATCH_V2 = "44" * 32


def contracts_rows():
    return [
        (CTF_V1, "ctf", "v1", 57_000_000, "main exchange"),
        (NEG_V1, "neg_risk", "v1", 57_000_000, "negative-risk exchange"),
        (CTF_V2, "ctf", "v2", V2_START, "main exchange"),
        (NEG_V2, "neg_risk", "v2", V2_START, "negative-risk exchange"),
    ]


def layouts_rows():
    return [
        (FILL_V1, "OrderFilled", "v1", 4, 5, ["order_hash", "maker", "taker"],
         ["maker_asset_id", "taker_asset_id", "maker_amount_filled", "taker_amount_filled", "fee"]),
        (MATCH_V1, "OrdersMatched", "v1", 1, 4, [],
         ["maker_asset_id", "taker_asset_id", "maker_amount_filled", "taker_amount_filled"]),
        (FILL_V2, "OrderFilled", "v2", 4, 7, ["order_hash", "maker", "taker"],
         ["side", "token_id", "maker_amount_filled", "taker_amount_filled", "fee", "builder", "metadata"]),
        (MATCH_V2, "OrdersMatched", "v2", 3, 4, ["taker_order_hash", "taker_order_maker"],
         ["side", "token_id", "maker_amount_filled", "taker_amount_filled"]),
    ]


def w(value: int) -> str:
    return format(value, "064x")


def addr_word(address: str) -> str:
    return "0" * 24 + address


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def v1_fill(block, ts, ordinal, contract, order_hash, maker, taker, maker_asset, taker_asset, m, t, fee, tx="ab" * 32):
    topics = [FILL_V1, order_hash, addr_word(maker), addr_word(taker)]
    data = "".join(w(x) for x in (maker_asset, taker_asset, m, t, fee))
    return (block, "bb" * 32, ts, tx, ordinal, contract, topics, data)


def v2_fill(block, ts, ordinal, contract, order_hash, maker, taker, side, token, m, t, fee, builder=0, metadata=0,
            tx="cd" * 32):
    topics = [FILL_V2, order_hash, addr_word(maker), addr_word(taker)]
    data = "".join(w(x) for x in (side, token, m, t, fee, builder, metadata))
    return (block, "bb" * 32, ts, tx, ordinal, contract, topics, data)


def frames(spark, log_rows, header_rows=None):
    logs = spark.createDataFrame(log_rows, schemas.LOGS)
    contracts = spark.createDataFrame(contracts_rows(), schemas.EXCHANGE_CONTRACTS)
    layouts = spark.createDataFrame(layouts_rows(), schemas.EVENT_LAYOUTS)
    headers = spark.createDataFrame(header_rows or [], schemas.BLOCK_HEADERS)
    return logs, contracts, layouts, headers

"""A six-fill scenario over three blocks, with every expected value worked out by hand.

B1 has three v1 fills, B2 three v2 fills (one self-trade, one zero taker
amount, one side code 2) and B3 none. A, B and C are made-up addresses.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from fillflow.operators import rollups as ru
from fillflow.operators import state as st
from fillflow.operators.fills import ingest_fills

from builders import CTF_V1, CTF_V2, NEG_V1, NEG_V2, frames, utc, v1_fill, v2_fill

A, B, C = "0a" * 20, "0b" * 20, "0c" * 20
B1, B2, B3 = 84_902_352, 84_902_353, 84_902_354
T1, T2, T3 = utc(2026, 3, 31, 9, 59, 58), utc(2026, 3, 31, 10, 0, 0), utc(2026, 3, 31, 10, 0, 2)


def _h(n):
    return format(n, "064x")


@pytest.fixture(scope="module")
def scenario(spark):
    logs = [
        v1_fill(B1, T1, 10, CTF_V1, _h(1), A, B, 0, 101, 40, 100, 1),
        v1_fill(B1, T1, 20, NEG_V1, _h(2), B, C, 101, 0, 100, 60, 2),
        v1_fill(B1, T1, 30, CTF_V1, _h(3), A, C, 0, 202, 25, 50, 0),
        v2_fill(B2, T2, 5, CTF_V2, _h(4), C, A, 0, 202, 20, 30, 3),
        v2_fill(B2, T2, 7, NEG_V2, _h(5), B, B, 1, 101, 10, 0, 0),
        v2_fill(B2, T2, 9, CTF_V2, _h(6), A, C, 2, 303, 9, 3, 4),
    ]
    headers = [(B1, "01" * 32, T1, 1), (B2, "02" * 32, T2, 1), (B3, "03" * 32, T3, 1)]
    logs_df, contracts, layouts, headers_df = frames(spark, logs, headers)
    fills = ingest_fills(logs_df, contracts, layouts).cache()
    return fills, headers_df


def test_fill_columns(scenario):
    fills, _ = scenario
    rows = {r.ordinal: r for r in fills.collect()}
    assert [rows[o].side for o in (10, 20, 30, 5, 7, 9)] == ["buy", "sell", "unknown", "buy", "sell", "unknown"]
    assert [rows[o].token_id for o in (10, 20, 30, 5, 7, 9)] == ["101", "101", "202", "202", "101", "303"]
    assert [str(rows[o].price) for o in (10, 20, 30, 5, 7, 9)] == [
        "0.400000000000000000", "1.666666666666666667", "0.500000000000000000",
        "0.666666666666666667", "0E-18", "3.000000000000000000"]
    assert rows[5].maker_asset_id == "0" and rows[5].taker_asset_id == "202"
    assert rows[9].maker_asset_id == "303" and rows[9].side_raw == 2
    assert rows[10].builder == "" and rows[5].builder == "0" * 64
    assert rows[10].exchange == "ctf" and rows[20].exchange == "neg_risk"


def _market_tuple(r):
    return (r.trades_quantity, r.buys_quantity, r.sells_quantity, int(r.collateral_volume), int(r.total_fees))


def test_block_stats(scenario):
    fills, headers = scenario
    sparse = {r.block_number: (r.trades_quantity, r.buys_quantity, r.sells_quantity, int(r.collateral_volume),
                               int(r.total_fees), r.average_trade_size) for r in st.block_stats(fills).collect()}
    assert sparse == {B1: (3, 1, 2, 210, 3, Decimal(70)), B2: (3, 1, 2, 33, 7, Decimal(11))}
    dense = {r.block_number: (r.trades_quantity, int(r.collateral_volume), r.last_updated)
             for r in st.block_stats_dense(headers, fills).collect()}
    assert dense[B3][:2] == (0, 0)
    assert st.global_latest_store(fills).first().block_number == B2
    assert st.global_latest_database(headers, fills).first().block_number == B3


def test_hourly_rollup(scenario):
    fills, _ = scenario
    got = {(r.hour.hour, r.market_id): (r.trades_count, int(r.buy_volume), int(r.sell_volume),
                                        int(r.total_volume), int(r.total_fees))
           for r in ru.hourly_volume(fills).collect()}
    assert got == {
        (9, "0"): (2, 100, 0, 150, 1),
        (9, "101"): (1, 0, 60, 60, 2),
        (10, "0"): (1, 30, 0, 30, 3),
        (10, "101"): (1, 0, 0, 0, 0),
        (10, "303"): (1, 0, 0, 3, 4),
    }
    exact = {(r.hour.hour, r.market_id): (r.unique_makers, r.unique_takers)
             for r in ru.hourly_unique_traders_exact(fills).collect()}
    assert exact[(9, "0")] == (1, 2)


def test_daily_prices(scenario):
    fills, _ = scenario
    got = {r.market_id: (str(r.avg_price), str(r.high_price), str(r.low_price))
           for r in ru.daily_volume(fills).collect()}
    assert got["0"] == ("0.522222222222222222", "0.666666666666666667", "0.400000000000000000")
    assert got["101"] == ("0.833333333333333334", "1.666666666666666667", "0E-18")
    assert got["303"] == ("3.000000000000000000",) * 3


def test_state_deltas(scenario):
    fills, _ = scenario
    for range_blocks in (1, 2, 100_000):
        rows = st.state_deltas(fills, range_blocks=range_blocks).collect()
        by_key = {}
        for r in rows:
            by_key.setdefault(r.key, []).append(r)
        market0 = sorted(by_key["market:condition_0"], key=lambda r: (r.block_number, r.ordinal))
        assert [r.operation for r in market0] == ["create", "update", "update"]
        assert [r.old_block for r in market0] == [None, B1, B1]
        assert int(market0[2].old_volume) == 50 and int(market0[2].new_volume) == 30
        trader_b = sorted(by_key[f"trader:{B}"], key=lambda r: (r.block_number, r.ordinal, r.leg))
        assert [(r.ordinal, r.leg, r.operation) for r in trader_b] == [
            (10, 1, "create"), (20, 0, "update"), (7, 0, "update"), (7, 1, "update")]
        assert len(rows) == 3 + 2 + 1 + 12 + 2

"""Positions and cash flows agree with a plain-Python replay of the fills; alerts and volatility are well formed."""

from __future__ import annotations

from collections import defaultdict

import pytest

from fillflow.operators import risk
from fillflow.operators.fills import ingest_fills
from fillflow.sources.tables import Tables


@pytest.fixture(scope="module")
def fills(spark, smallest):
    t = Tables(spark, smallest)
    return ingest_fills(t.logs(), t.contracts(), t.layouts()).cache()


def test_positions_match_python(spark, fills):
    want = defaultdict(lambda: [0, 0, 0, 0])
    for f in fills.collect():
        m, t = int(f.maker_amount_filled), int(f.taker_amount_filled)
        maker_buys = f.maker_asset_id == "0"
        collateral, tokens = (m, t) if maker_buys else (t, m)
        for address, buys in ((f.maker, maker_buys), (f.taker, not maker_buys)):
            acc = want[(address, f.token_id)]
            if buys:
                acc[0] += tokens
                acc[2] += collateral
            else:
                acc[1] += tokens
                acc[3] += collateral
    got = {(r.id, r.token_id): [int(r.bought), int(r.sold), int(r.cost), int(r.proceeds)]
           for r in risk.trader_positions_pnl(fills).collect()}
    assert got == {k: v for k, v in want.items()}


def test_total_pnl_is_cash_plus_marked_position(spark, fills):
    for r in risk.trader_positions_pnl(fills).limit(50).collect():
        marked = (r.proceeds - r.cost) + r.position * (r.last_price or 0)
        assert abs(r.total_pnl - marked) < 1
        assert r.realized_pnl + r.unrealized_pnl == r.total_pnl


def test_price_moves_after_a_long_pause(spark):
    # Made-up fills: a token trades at 0.5, rests for 30 days, and trades at 0.8.
    rows = [("t", "2026-03-12 12:00:00", 1, "50"), ("t", "2026-04-11 12:00:00", 2, "80")]
    fills = spark.createDataFrame(rows, "token_id string, at string, block_number long, paid string").selectExpr(
        "token_id", "to_timestamp(at) AS timestamp", "block_number", "0L AS ordinal", "'ctf' AS exchange", "'0' AS maker_asset_id", "token_id AS taker_asset_id",
        "cast(paid AS decimal(38,0)) AS maker_amount_filled", "cast(100 AS decimal(38,0)) AS taker_amount_filled", "'m' AS maker", "'k' AS taker", "cast(0 AS decimal(38,0)) AS fee")
    moves = [a.value for a in risk.market_alerts(fills, "2026-04-12 00:00:00").collect() if a.alert == "price_move"]
    assert moves == [pytest.approx(0.6)]


def test_volatility_and_alerts_shapes(spark, fills):
    vol = risk.market_volatility(fills)
    assert vol.select("token_id").distinct().count() == vol.count()
    assert vol.where("max_drawdown < 0 or max_drawdown > 1").count() == 0
    alerts = risk.market_alerts(fills, "2026-04-12 00:00:00").collect()
    assert all(a.alert in {"price_move", "volume_spike", "exchange_gap", "buy_pressure", "sell_pressure"}
               for a in alerts)

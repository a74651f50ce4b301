"""Averages and changes of prices stay exact up to the largest price the columns hold."""

from __future__ import annotations

from decimal import Decimal, localcontext

from fillflow.operators import rollups as ru
from fillflow.operators.fills import ingest_fills

from builders import CTF_V1, NEG_V1, frames, utc, v1_fill

A, B = "0a" * 20, "0b" * 20
NOON = utc(2026, 4, 10, 12), utc(2026, 4, 11, 12)


def _fills(spark, trades):
    logs = [v1_fill(84_000_000 + i, ts, i, contract, format(i, "064x"), A, B, 0, 101, paid, got, 0)
            for i, (ts, contract, paid, got) in enumerate(trades)]
    return ingest_fills(*frames(spark, logs)[:3])


def test_daily_average_of_prices_with_a_large_sum(spark):
    trades = [(NOON[0], CTF_V1, 99_999_999_999_999_999_999, 1), (NOON[0], NEG_V1, 99_999_999_999_999_999_998, 1),
              (NOON[0], CTF_V1, 2, 3)]
    row = ru.daily_volume(_fills(spark, trades)).first()
    with localcontext() as ctx:
        ctx.prec = 80
        total = Decimal(199_999_999_999_999_999_997) + Decimal("0.666666666666666667")
        assert row.avg_price == (total / 3).quantize(Decimal(10) ** -18)

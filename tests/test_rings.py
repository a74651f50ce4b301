"""Trading rings equal those found by following made-up transfers from trader to trader."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal

from fillflow.operators.rings import trading_rings

FILL = ("timestamp timestamp, token_id string, maker string, taker string, maker_asset_id string, "
        "maker_amount_filled decimal(38,0), taker_amount_filled decimal(38,0)")


def reachable(edges, start):
    seen, todo = {start}, [start]
    while todo:
        for b in edges[todo.pop()] - seen:
            seen.add(b)
            todo.append(b)
    return seen


def test_rings_equal_brute_force(spark):
    draw = random.Random(3)
    fills = []
    for token, traders, count in (("1", 6, 8), ("2", 14, 18), ("3", 30, 45), ("4", 9, 5)):
        for _ in range(count):
            buys = draw.random() < 0.5
            fills.append((datetime(2026, 4, draw.randint(1, 2), 12, tzinfo=timezone.utc), token, f"t{draw.randrange(traders):02}",
                          f"t{draw.randrange(traders):02}", "0" if buys else token, Decimal(draw.randint(1, 99)), Decimal(draw.randint(1, 99))))
    extra = [(None, *fills[0][1:]), (fills[0][0], "1", "t00", "ee", "0", Decimal(1), Decimal(1)), (fills[0][0], "1", "ee", "t00", "0", Decimal(1), Decimal(1))]
    contracts = spark.createDataFrame([("0xEE",)], "address string")
    got = {(r.date.day, r.token_id, r.trader): (r.ring_id, r.ring_size, r.ring_fills, int(r.ring_volume), int(r.total_volume))
           for r in trading_rings(spark.createDataFrame(fills + extra, FILL), contracts).collect()}

    days = defaultdict(list)
    for f in fills + extra[2:]:
        giver, receiver, volume = (f[3], f[2], int(f[5])) if f[4] == "0" else (f[2], f[3], int(f[6]))
        days[f[0].day, f[1]].append((giver, receiver, volume))
    want = {}
    for (day, token), trades in days.items():
        edges = defaultdict(set)
        for a, b, _ in trades:
            edges[a].add(b)
        people = {p for a, b, _ in trades for p in (a, b)}
        reach = {p: reachable(edges, p) for p in people}
        for p in people:
            ring = {q for q in reach[p] if p in reach[q]}
            if len(ring) > 1 or p in edges[p]:
                own = [(b if a == p else a, v) for a, b, v in trades if p in (a, b)]
                inside = [v for other, v in own if other in ring]
                want[day, token, p] = (min(ring), len(ring), len(inside), sum(inside), sum(v for _, v in own))
    assert len({v[0] for v in want.values()}) > 3
    assert got == want

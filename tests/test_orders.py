"""Order outcomes, order books and match checks: small made-up cases, and a plain-Python replay of the stored events."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from fillflow.operators import orders, reconciliation
from fillflow.operators.fills import ingest_fills
from fillflow.schemas import ORDER_EVENTS
from fillflow.sources.tables import Tables

UNTIL = datetime(2026, 4, 12, tzinfo=timezone.utc)
FILL = ("order_hash string, maker_asset_id string, maker_amount_filled decimal(38,0), taker_amount_filled decimal(38,0), "
        "timestamp timestamp")


def at(minutes: float) -> datetime:
    return datetime(2026, 4, 10, 12, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def placed(order, side, price, size, minutes, token="7"):
    return (order, "placed", at(minutes), "m", token, side, Decimal(price), Decimal(size))


def cancelled(order, side, price, size, minutes, token="7"):
    return (order, "cancelled", at(minutes), "m", token, side, Decimal(price), Decimal(size))


def buys(order, paid, tokens, minutes):
    return (order, "0", Decimal(paid), Decimal(tokens), None if minutes is None else at(minutes))


def test_every_status(spark):
    events = [placed("full", "buy", "0.5", 100, 0), placed("gone", "buy", "0.5", 100, 0), cancelled("gone", "buy", "0.5", 100, 9),
              placed("part", "buy", "0.5", 100, 0), placed("idle", "buy", "0.5", 100, 0), cancelled("never placed", "buy", "0.5", 5, 1),
              placed("late cancel", "buy", "0.5", 100, 0), cancelled("late cancel", "buy", "0.5", 100, 9)]
    fills = [buys("full", 20, 40, 1), buys("full", 30, 60, 2), buys("gone", 1, 3, 1), buys("part", 1, 3, None),
             buys("late cancel", 50, 100, 3), buys("unknown", 1, 1, 1)]
    rows = orders.order_execution(spark.createDataFrame(events + events[:2], ORDER_EVENTS), spark.createDataFrame(fills, FILL)).collect()
    got = {r.order_hash: (r.status, int(r.filled_size), r.fills_count, r.avg_price, r.first_fill) for r in rows}
    assert {k: v[0] for k, v in got.items()} == {
        "full": "filled", "gone": "cancelled", "part": "partial", "idle": "open", "late cancel": "filled"}
    assert got["full"][1:4] == (100, 2, Decimal("0.5"))
    assert got["part"][1:] == (3, 1, Decimal("0.333333333333333333"), None)
    assert got["idle"][1:] == (0, 0, None, None)


def test_book_and_spread_of_a_few_orders(spark):
    events = spark.createDataFrame([
        placed("a", "buy", "0.40", 100, 0), placed("b", "buy", "0.45", 10, 0), placed("c", "sell", "0.50", 10, 30),
        cancelled("c", "sell", "0.50", 10, 90), placed("d", "buy", "0.45", 5, 10), cancelled("d", "buy", "0.45", 5, 20)], ORDER_EVENTS)
    fills = spark.createDataFrame([buys("b", 4, 10, 45), buys("a", 10, 25, 40)], FILL)
    book = orders.order_book_levels(events, fills, "2026-04-10 12:50:00").first()
    assert [(r.price, int(r.size), r.order_count) for r in book.bid_levels] == [(Decimal("0.4"), 75, 1)]
    assert (book.spread, int(book.bid_depth), int(book.ask_depth), book.liquidity) == (Decimal("0.1"), 75, 10, Decimal(35))
    one_sided = orders.order_book_levels(events, fills, "2026-04-10 12:15:00").first()
    assert (one_sided.spread, one_sided.ask_levels, one_sided.bid_levels[0].order_count) == (None, [], 2)
    hours = {r.hour.astimezone(timezone.utc).hour if r.hour.tzinfo else r.hour.hour: r
             for r in orders.spread_history(events, fills, "2026-04-12 00:00:00").collect()}
    # 15 minutes at 0.05, then 15 at 0.10; the second hour ends at the cancellation.
    assert (hours[12].quoted_seconds, hours[12].average_spread) == (Decimal(1800), Decimal("0.075"))
    assert (hours[13].quoted_seconds, hours[13].average_spread, hours[13].narrowest_spread) == (Decimal(1800), Decimal("0.1"), Decimal("0.1"))
    assert len(hours) == 2


class Replay:
    """The book of each token at any instant, read off the plain rows."""

    def __init__(self, events, fills):
        self.orders, self.times = {}, defaultdict(set)
        for e in events:
            o = self.orders.setdefault(e.order_hash, {"cancelled": None, "placed": None, "fills": []})
            o[e.event] = e.timestamp
            o["terms"] = e
            self.times[e.token_id].add(e.timestamp)
        for f in fills:
            if f.order_hash in self.orders and f.timestamp is not None:
                tokens = f.taker_amount_filled if f.maker_asset_id == "0" else f.maker_amount_filled
                self.orders[f.order_hash]["fills"].append((f.timestamp, int(tokens)))
                self.times[self.orders[f.order_hash]["terms"].token_id].add(f.timestamp)
        self.by_token = defaultdict(list)
        for o in self.orders.values():
            if o["placed"] is not None:
                self.by_token[o["terms"].token_id].append(o)

    def book(self, token, t):
        levels = {"buy": defaultdict(int), "sell": defaultdict(int)}
        for o in self.by_token[token]:
            if o["placed"] <= t and not (o["cancelled"] and o["cancelled"] <= t):
                left = int(o["terms"].size) - sum(n for when, n in o["fills"] if when <= t)
                if left > 0:
                    levels[o["terms"].side][o["terms"].price] += left
        return levels

    def spreads(self, token, until):
        times = self.times[token]
        first = min(times).replace(minute=0, second=0, microsecond=0)
        hours = [first + timedelta(hours=h) for h in range(int((until - first).total_seconds() // 3600) + 1)]
        cuts = sorted({t for t in times | set(hours) if t <= until})
        held = defaultdict(list)
        for a, b in zip(cuts, cuts[1:]):
            levels = self.book(token, a)
            if levels["buy"] and levels["sell"]:
                spread = min(levels["sell"]) - max(levels["buy"])
                held[a.replace(minute=0, second=0, microsecond=0)].append((spread, (b - a) // timedelta(microseconds=1)))
        return held


@pytest.fixture(scope="module")
def stored(spark, smallest):
    t = Tables(spark, smallest)
    fills = ingest_fills(t.logs(), t.contracts(), t.layouts()).cache()
    return t.order_events(), fills, Replay(t.order_events().collect(), fills.collect())


def _naive(t: datetime) -> datetime:
    return t.astimezone().replace(tzinfo=None)


def test_book_equals_replay(stored):
    events, fills, replay = stored
    rows = {r.token_id: r for r in orders.order_book_levels(events, fills, "2026-04-05 00:00:00").collect()}
    t = _naive(datetime(2026, 4, 5, tzinfo=timezone.utc))
    want = {token: levels for token in replay.by_token if any((levels := replay.book(token, t)).values())}
    assert want and set(rows) == set(want)
    for token, levels in want.items():
        assert [(x.price, int(x.size)) for x in rows[token].bid_levels] == sorted(levels["buy"].items(), reverse=True)
        assert [(x.price, int(x.size)) for x in rows[token].ask_levels] == sorted(levels["sell"].items())


def test_spread_history_equals_replay(stored):
    events, fills, replay = stored
    got = {(r.token_id, r.hour): r for r in orders.spread_history(events, fills, "2026-04-12 00:00:00").collect()}
    want = {(token, hour): held for token in replay.by_token for hour, held in replay.spreads(token, _naive(UNTIL)).items()}
    assert want and set(got) == set(want)
    with localcontext() as ctx:
        ctx.prec = 60
        for key, held in want.items():
            total = sum(n for _, n in held)
            mean = (sum(s * n for s, n in held) / total).quantize(Decimal(10) ** -18, rounding=ROUND_HALF_UP)
            row = got[key]
            assert (row.quoted_seconds, row.average_spread) == (Decimal(total) / 10**6, mean)
            assert (row.narrowest_spread, row.widest_spread) == (min(s for s, _ in held), max(s for s, _ in held))


def test_matches_balanced_unbalanced_and_without_taker(spark):
    terms = "maker_asset_id string, taker_asset_id string, maker_amount_filled decimal(38,0), taker_amount_filled decimal(38,0)"
    where = "block_number bigint, exchange string, exchange_version string, ordinal bigint, id string"

    def event(ordinal, id, assets, amounts, exchange="ctf"):
        return (1, exchange, "v1", ordinal, id, *assets, *[Decimal(a) for a in amounts])

    buy, sell = ("0", "7"), ("7", "0")
    matches = [event(4, "t-4", buy, (50, 100)), event(8, "t-8", buy, (50, 100)), event(9, "t-9", buy, (1, 2))]
    fills = [event(1, "f1", sell, (60, 30)), event(2, "f2", sell, (40, 20)), event(3, "taker", buy, (50, 100)),
             event(5, "f5", sell, (90, 45)), event(6, "first", buy, (50, 100)), event(7, "second", buy, (50, 100)),
             event(3, "other exchange", sell, (9, 9), "neg_risk"), event(10, "after all matches", sell, (9, 9))]
    random.Random(1).shuffle(fills)
    rows = reconciliation.match_reconciliation(
        spark.createDataFrame(matches, f"{where}, {terms}"),
        spark.createDataFrame([(*f, "t") for f in fills], f"{where}, {terms}, transaction_hash string")).collect()
    got = {r.id: (r.taker_fill_id, r.maker_fills, int(r.maker_collateral), int(r.difference), r.status) for r in rows}
    assert got == {"t-4": ("taker", 2, 50, 0, "balanced"), "t-8": ("second", 2, 95, -45, "unbalanced"),
                   "t-9": (None, 0, 0, 1, "no_taker_fill")}

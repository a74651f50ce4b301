"""Rings of traders among whom an outcome token went round within a day, the mark of wash trading.

Within one day and token, two traders are in a ring if tokens could pass from each to the other, over
any number of traders: a ring is a strongly connected component of that day's transfers. Fills are first
reduced to distinct pairs of traders who both gave and received; one task then searches the pairs of one
day and token, so its memory grows with that day's distinct pairs, not with the number of fills.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.functions.buckets import utc_date
from fillflow.functions.decimals import AMOUNT
from fillflow.functions.hexcodec import bare_hex
from fillflow.operators.rollups import collateral_amount

_GROUP = ["date", "token_id"]


def _depth_first(links: list[list[int]], order: Iterable[int]) -> list[list[int]]:
    """The nodes newly reached from each node of ``order``, in the order they were finished."""
    seen, trees = [False] * len(links), []
    for root in order:
        if seen[root]:
            continue
        seen[root], path, tree = True, [(root, iter(links[root]))], []
        while path:
            node, rest = path[-1]
            fresh = next((n for n in rest if not seen[n]), None)
            if fresh is None:
                path.pop()
                tree.append(node)
            else:
                seen[fresh] = True
                path.append((fresh, iter(links[fresh])))
        trees.append(tree)
    return trees


def _rings_of_day(pairs: pd.DataFrame) -> pd.DataFrame:
    """Strongly connected traders of one day and token: searched along transfers, then against them in reverse finishing order."""
    codes, names = pd.factorize(pd.concat([pairs["giver"], pairs["taker"]]))
    ahead: list[list[int]] = [[] for _ in names]
    back: list[list[int]] = [[] for _ in names]
    for a, b in zip(codes[: len(pairs)].tolist(), codes[len(pairs) :].tolist()):
        ahead[a].append(b)
        back[b].append(a)
    finished = [n for tree in _depth_first(ahead, range(len(names))) for n in tree]
    rings = [sorted(names[n] for n in tree) for tree in _depth_first(back, reversed(finished)) if len(tree) > 1]
    rows = [(pairs["date"].iloc[0], pairs["token_id"].iloc[0], trader, ring[0], len(ring)) for ring in rings for trader in ring]
    return pd.DataFrame(rows, columns=["date", "token_id", "trader", "ring_id", "ring_size"])


def ring_members(transfers: DataFrame) -> DataFrame:
    """``ring_id`` and ``ring_size`` of every trader in a ring of two or more, from ``giver`` and ``taker`` pairs."""
    pairs = transfers.where("giver != taker").select(*_GROUP, "giver", "taker").distinct()
    gave = pairs.select(*_GROUP, F.col("giver").alias("taker")).distinct()
    received = pairs.select(*_GROUP, F.col("taker").alias("giver")).distinct()
    both = pairs.join(gave, [*_GROUP, "taker"], "left_semi").join(received, [*_GROUP, "giver"], "left_semi")
    return both.groupBy(*_GROUP).applyInPandas(
        _rings_of_day, "date date, token_id string, trader string, ring_id string, ring_size bigint")


def trading_rings(fills: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per day and token: the traders of each ring, with their fills and collateral inside it and overall.

    Tokens pass from taker to maker when the maker pays collateral, else the other way. Fills without a
    time and those whose taker is an exchange contract (they repeat the taker's side) don't count. Who
    traded with themselves is a ring of one, if in no larger one; such a fill counts once.
    """
    buys = F.col("maker_asset_id") == "0"
    trades = fills.where(F.col("timestamp").isNotNull()).join(
        contracts.select(bare_hex(F.col("address")).alias("taker")).distinct(), "taker", "left_anti").select(
        utc_date(F.col("timestamp")).alias("date"), "token_id", collateral_amount().alias("volume"),
        F.when(buys, F.col("taker")).otherwise(F.col("maker")).alias("giver"),
        F.when(buys, F.col("maker")).otherwise(F.col("taker")).alias("taker")).checkpoint()
    rings = ring_members(trades).checkpoint()
    selves = trades.where("giver = taker").select(*_GROUP, F.col("giver").alias("trader")).distinct().join(
        rings, [*_GROUP, "trader"], "left_anti").withColumns({"ring_id": F.col("trader"), "ring_size": F.lit(1).cast("bigint")})
    members = rings.unionByName(selves).checkpoint()
    sides = F.array(F.struct(F.col("giver").alias("trader"), F.col("taker").alias("other")),
                    F.struct(F.col("taker").alias("trader"), F.col("giver").alias("other")))
    sides = F.explode(F.when(F.col("giver") == F.col("taker"), F.slice(sides, 1, 1)).otherwise(sides))
    parties = trades.select(*_GROUP, "volume", sides.alias("s")).select(*_GROUP, "volume", "s.trader", "s.other")
    others = members.select(*_GROUP, F.col("trader").alias("other"), F.col("ring_id").alias("other_ring"))
    inside = F.coalesce(F.col("other_ring") == F.col("ring_id"), F.lit(False))
    return parties.join(members, [*_GROUP, "trader"]).join(others, [*_GROUP, "other"], "left").groupBy(
        *_GROUP, "trader", "ring_id", "ring_size").agg(
        F.count_if(inside).alias("ring_fills"),
        F.sum(F.when(inside, F.col("volume")).otherwise(F.lit(0).cast(AMOUNT))).alias("ring_volume"),
        F.sum("volume").alias("total_volume"))

"""What became of orders, and the order book they form, from order events and on-chain fills.

The event feed says when an order was placed and cancelled, and fills say how much of it traded.
An order rests in the book at an instant if it was placed by then, not cancelled by then, and the
fills up to then left some of its size open. Orders never placed in the feed (their size is not
known) and fills without a time don't enter the book.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillflow.functions.buckets import SECONDS_PER_HOUR, hour_start, instant
from fillflow.functions.decimals import AMOUNT, RATIO, ratio, ratio_difference
from fillflow.operators.fills import FILLS_WITH_SQL
from fillflow.operators.rollups import collateral_amount, token_amount
from fillflow.functions.duck_sql import ratio as duck_ratio

EXECUTION_COLUMNS = [
    "order_hash", "maker", "token_id", "side", "limit_price", "size", "placed_at", "cancelled_at",
    "fills_count", "filled_size", "avg_price", "first_fill", "last_fill", "status",
]
# Prices within this distance of the best one count towards a market's liquidity.
NEAR_TOUCH = "0.05"
# Price levels whose bits one bigint holds; two hold every hundredth from 0 to 1.
LEVELS_PER_WORD = 60


def order_lifecycles(events: DataFrame) -> DataFrame:
    """One row per placed order with its terms, ``placed_at`` and ``cancelled_at``; repeated events count once."""
    placed = F.col("event") == "placed"
    terms = F.struct("timestamp", "maker", "token_id", "side", "price", "size")
    orders = events.groupBy("order_hash").agg(
        F.max(F.when(placed, terms)).alias("_terms"),
        F.min(F.when(F.col("event") == "cancelled", F.col("timestamp"))).alias("cancelled_at"),
    ).where(F.col("_terms").isNotNull())
    return orders.select(
        "order_hash", "_terms.maker", "_terms.token_id", "_terms.side", F.col("_terms.price").alias("limit_price"),
        "_terms.size", F.col("_terms.timestamp").alias("placed_at"), "cancelled_at")


def order_execution(events: DataFrame, fills: DataFrame) -> DataFrame:
    """Per placed order: how much was filled, at what average price, when, and its final status.

    Fills are added up per order before the join, so an order with many fills joins as one row.
    """
    traded = fills.groupBy("order_hash").agg(
        F.count(F.lit(1)).alias("fills_count"),
        F.sum(token_amount()).alias("filled_size"),
        F.sum(collateral_amount()).alias("_collateral"),
        F.min("timestamp").alias("first_fill"),
        F.max("timestamp").alias("last_fill"),
    )
    joined = order_lifecycles(events).join(traded, "order_hash", "left").withColumns({
        "fills_count": F.coalesce("fills_count", F.lit(0).cast("bigint")),
        "filled_size": F.coalesce("filled_size", F.lit(0).cast(AMOUNT)),
    })
    status = (F.when(F.col("filled_size") >= F.col("size"), "filled")
              .when(F.col("cancelled_at").isNotNull(), "cancelled")
              .when(F.col("filled_size") > 0, "partial")
              .otherwise("open"))
    average = F.when(F.col("filled_size") > 0, ratio(F.col("_collateral"), F.col("filled_size")))
    return joined.withColumns({"avg_price": average, "status": status}).select(*EXECUTION_COLUMNS)


# -------------------------------------------------------------- order book


def open_orders(events: DataFrame, fills: DataFrame, as_of) -> DataFrame:
    """The orders resting in the book at ``as_of``, with their ``open_size``.

    The time bound reaches both scans.
    """
    orders = order_lifecycles(events.where(F.col("timestamp") <= instant(as_of))).where("cancelled_at IS NULL")
    traded = (fills.where(F.col("timestamp") <= instant(as_of))
              .groupBy("order_hash").agg(F.sum(token_amount()).alias("_filled")))
    left = F.col("size") - F.coalesce("_filled", F.lit(0).cast(AMOUNT))
    return orders.join(traded, "order_hash", "left").withColumn("open_size", left.cast(AMOUNT)).where("open_size > 0")


def order_book_levels(events: DataFrame, fills: DataFrame, as_of) -> DataFrame:
    """One row per token with resting orders at ``as_of``: price levels, best prices, spread and depth.

    ``bid_levels`` and ``ask_levels`` list price, open size and number of orders per price, best price
    first; prices are whole hundredths, so a list is short. Depths are open tokens; ``liquidity`` is the
    collateral value (price times size) resting within 0.05 of each side's best price. A side without
    orders has an empty list, NULL best price and depth 0; the spread is then NULL. A crossed book has
    a negative spread.
    """
    levels = open_orders(events, fills, as_of).groupBy("token_id", "side", F.col("limit_price").alias("price")).agg(
        F.sum("open_size").alias("size"), F.count(F.lit(1)).alias("order_count"))
    bid = F.col("side") == "buy"
    per_side = Window.partitionBy("token_id", "side")
    best = F.when(bid, F.max("price").over(per_side)).otherwise(F.min("price").over(per_side))
    near = F.abs(F.col("price") - F.col("_best")) <= F.lit(NEAR_TOUCH).cast("decimal(3,2)")
    level = F.struct("price", "size", "order_count")
    zero = F.lit(0).cast(AMOUNT)

    def depth(side: F.Column) -> F.Column:
        return F.sum(F.when(side, F.col("size")).otherwise(zero))

    books = levels.withColumn("_best", best).groupBy("token_id").agg(
        F.max(F.when(bid, F.col("price"))).alias("best_bid"),
        F.min(F.when(~bid, F.col("price"))).alias("best_ask"),
        depth(bid).alias("bid_depth"), depth(~bid).alias("ask_depth"),
        F.sum(F.when(near, F.col("price") * F.col("size")).otherwise(F.lit(0))).cast("decimal(38,6)").alias("liquidity"),
        F.sort_array(F.collect_list(F.when(bid, level)), asc=False).alias("bid_levels"),
        F.sort_array(F.collect_list(F.when(~bid, level))).alias("ask_levels"),
    )
    return books.select(
        "token_id", instant(as_of).alias("as_of"), "best_bid", "best_ask",
        ratio_difference(F.col("best_ask"), F.col("best_bid")).alias("spread"),
        "bid_depth", "ask_depth", (F.col("bid_depth") + F.col("ask_depth")).cast(AMOUNT).alias("market_depth"),
        "liquidity", "bid_levels", "ask_levels")


# ---------------------------------------------------------- spread history


def resting_intervals(events: DataFrame, fills: DataFrame, until) -> DataFrame:
    """When each placed order rested in the book: ``[start, end)``, cut at ``until``.

    An order leaves when it is cancelled or when its fills, added up in time order, reach its size.
    """
    orders = order_lifecycles(events.where(F.col("timestamp") < instant(until))).where("size > 0")
    by_time = (fills.where(F.col("timestamp") < instant(until))
               .groupBy("order_hash", "timestamp").agg(F.sum(token_amount()).alias("_tokens")))
    so_far = F.sum("_tokens").over(Window.partitionBy("order_hash").orderBy("timestamp"))
    filled = (by_time.join(orders.select("order_hash", "size"), "order_hash").withColumn("_so_far", so_far)
              .where(F.col("_so_far") >= F.col("size"))
              .groupBy("order_hash").agg(F.min("timestamp").alias("filled_at")))
    return orders.join(filled, "order_hash", "left").select(
        "token_id", "side", F.col("limit_price").alias("price"), F.col("placed_at").alias("start"),
        F.least("cancelled_at", "filled_at", instant(until)).alias("end"),
    ).where(F.col("start") < F.col("end"))


def quoted_levels(intervals: DataFrame) -> DataFrame:
    """The stretches of time in which each price level held at least one order.

    Overlapping orders at one price become one stretch, so what follows grows with the changes of
    levels and not with the number of orders.
    """
    level = ["token_id", "side", "price"]
    by_start = Window.partitionBy(*level).orderBy("start", "end")
    earlier = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts_anew = (earlier.isNull() | (F.col("start") > earlier)).cast("int")
    numbered = intervals.withColumn("_new", starts_anew).withColumn("_stretch", F.sum("_new").over(by_start))
    return numbered.groupBy(*level, "_stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_stretch")


def _cents(price: F.Column) -> F.Column:
    """A limit price as whole hundredths; the job stops at a price that an order can't have."""
    cents = (price * 100).cast("int")
    return F.when((cents == price * 100) & cents.between(0, 100), cents).otherwise(
        F.raise_error(F.concat(F.lit("limit price is not a whole hundredth from 0 to 1: "), price.cast("string"))).cast("int"))


def _highest(low: F.Column, high: F.Column) -> F.Column:
    """The highest level of a set of levels; NULL if it is empty."""
    return (F.when(high > 0, F.length(F.bin(high)) + (LEVELS_PER_WORD - 1))
            .when(low > 0, F.length(F.bin(low)) - 1))


def spread_history(events: DataFrame, fills: DataFrame, until) -> DataFrame:
    """Per token and UTC hour: how long it was quoted on both sides, and its time-weighted spread.

    An order that rests for days counts in every hour. Levels are cut at hours, so a busy token is
    spread over as many tasks as it has hours. Within an hour, each side's quoted price levels are a set of
    bits in two numbers: a level adds its bit when it starts and takes it away when it ends, so running sums
    hold the set at any time, and its highest bit is the best price. Ask levels count down from 1.
    """
    hour = F.explode(F.sequence(
        hour_start(F.col("start")), hour_start(F.col("end") - F.expr("INTERVAL 0.000001 SECOND")), F.expr("INTERVAL 1 HOUR")))
    pieces = quoted_levels(resting_intervals(events, fills, until)).withColumn("hour", hour)
    opening = F.unix_micros("hour")
    change = F.explode(F.array(
        F.struct(F.greatest(F.unix_micros("start"), opening).alias("at"), F.lit(1).alias("sign")),
        F.struct(F.least(F.unix_micros("end"), opening + F.lit(SECONDS_PER_HOUR * 1_000_000)).alias("at"), F.lit(-1).alias("sign"))))
    bid = F.col("side") == "buy"
    level = F.when(bid, _cents(F.col("price"))).otherwise(100 - _cents(F.col("price")))
    changes = pieces.select("token_id", "hour", bid.alias("bid"), level.alias("level"), change.alias("change"))
    bit = F.expr(f"shiftleft(1L, level % {LEVELS_PER_WORD})") * F.col("change.sign")
    words = {f"{side}_{word}": F.sum(F.when((F.col("bid") == (side == "bid")) & (F.floor(F.col("level") / LEVELS_PER_WORD) == number), bit).otherwise(0))
             for side in ("bid", "ask") for number, word in enumerate(("low", "high"))}
    # One shuffle serves the sums per instant, the running sums and the sums per hour.
    by_instant = changes.repartition("token_id", "hour").groupBy("token_id", "hour", F.col("change.at").alias("at")).agg(
        *[total.alias(name) for name, total in words.items()])
    in_time = Window.partitionBy("token_id", "hour").orderBy("at")
    books = by_instant.select(
        "token_id", "hour", (F.lead("at").over(in_time) - F.col("at")).alias("held"), *[F.sum(name).over(in_time).alias(name) for name in words])
    spread = 100 - _highest(F.col("ask_low"), F.col("ask_high")) - _highest(F.col("bid_low"), F.col("bid_high"))
    hours = books.select("token_id", "hour", "held", spread.cast("bigint").alias("spread")).where("held > 0 AND spread IS NOT NULL").groupBy(
        "token_id", "hour").agg(F.sum("held").alias("_held"), F.sum(F.col("spread") * F.col("held")).alias("_weighted"),
                                F.min("spread").alias("_least"), F.max("spread").alias("_most"))
    size = ratio(F.abs("_weighted").cast(AMOUNT), (F.col("_held") * 100).cast(AMOUNT))
    return hours.select(
        "token_id", "hour", (F.col("_held").cast("decimal(10,0)") / F.lit(1_000_000)).cast("decimal(10,6)").alias("quoted_seconds"),
        F.when(F.col("_weighted") < 0, -size).otherwise(size).alias("average_spread"),
        (F.col("_least").cast("decimal(5,0)") / 100).cast(RATIO).alias("narrowest_spread"),
        (F.col("_most").cast("decimal(5,0)") / 100).cast(RATIO).alias("widest_spread"))


# ------------------------------------------------------------ reference SQL

# order_execution as DuckDB SQL.
ORDER_EXECUTION_SQL = FILLS_WITH_SQL + f""", orders AS (
    SELECT order_hash, maker, token_id, side, price AS limit_price, size, "timestamp" AS placed_at
    FROM (SELECT DISTINCT * FROM order_events WHERE event = 'placed')
), cancels AS (
    SELECT order_hash, min("timestamp") AS cancelled_at FROM order_events WHERE event = 'cancelled' GROUP BY 1
), traded AS (
    SELECT order_hash, count(*) AS n, min("timestamp") AS first_fill, max("timestamp") AS last_fill,
           sum(CAST(CASE WHEN maker_asset_id = '0' THEN taker_amount_filled ELSE maker_amount_filled END AS HUGEINT)) AS tokens,
           sum(CAST(CASE WHEN maker_asset_id = '0' THEN maker_amount_filled ELSE taker_amount_filled END AS HUGEINT)) AS paid
    FROM fills GROUP BY 1
)
SELECT order_hash, maker, token_id, side, limit_price, size, placed_at, cancelled_at, coalesce(n, 0) AS fills_count,
       CAST(coalesce(tokens, 0) AS DECIMAL(38,0)) AS filled_size,
       CASE WHEN tokens > 0 THEN {duck_ratio('paid', 'tokens')} END AS avg_price, first_fill, last_fill,
       CASE WHEN coalesce(tokens, 0) >= size THEN 'filled' WHEN cancelled_at IS NOT NULL THEN 'cancelled'
            WHEN tokens > 0 THEN 'partial' ELSE 'open' END AS status
FROM orders LEFT JOIN cancels USING (order_hash) LEFT JOIN traded USING (order_hash)
"""

"""Keyed store records, their final state, per-block statistics and the change log.

The market and trader stores write one record per fill and keep the last write
per key, so their "quantities" describe a single fill, not totals. Order is
always the event key ``(block_number, ordinal)`` (plus ``leg`` for the two
account records of a fill), never arrival order.

"Last record per key" is a ``max_by`` aggregate rather than a window: it
combines map-side, so a key holding a third of all rows (the collateral market
``condition_0``, the exchange contract as taker) still reaches the shuffle as
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillflow.functions.buckets import epoch_day
from fillflow.functions.decimals import RATIO, Ratio, scaled
from fillflow.operators.fills import DECODED_FILLS_SQL, FILLS_WITH_SQL
from fillflow.functions.duck_sql import scaled as duck_scaled

MARKET_COLUMNS = [
    "id", "condition_id", "trades_quantity", "buys_quantity", "sells_quantity",
    "collateral_volume", "scaled_collateral_volume", "average_trade_size", "total_fees",
    "last_active_day", "mid_price", "last_updated_block", "ordinal",
]

TRADER_COLUMNS = [
    "id", "trades_quantity", "total_volume", "total_fees", "first_trade", "last_trade",
    "is_active", "trader_type", "markets_traded", "block_number", "ordinal", "leg",
]

BLOCK_STATS_COLUMNS = [
    "id", "block_number", "trades_quantity", "buys_quantity", "sells_quantity",
    "collateral_volume", "scaled_collateral_volume", "total_fees", "average_trade_size",
    "last_updated", "platform_fee_revenue",
]

GLOBAL_KEY = "global"


def _one(flag: F.Column) -> F.Column:
    return F.when(flag, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def latest_by(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple for each ``key``, as ``columns``."""
    record = F.struct(*[F.col(c) for c in columns])
    latest = df.groupBy(key).agg(F.max_by(record, F.struct(*[F.col(c) for c in order])).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in columns])


# ------------------------------------------------------------------ markets


def market_updates(fills: DataFrame, keep_timestamp: bool = False) -> DataFrame:
    """One market record per fill, as the market store writes it."""
    key = F.concat(F.lit("condition_"), F.col("maker_asset_id"))
    cols = [
        key.alias("id"),
        key.alias("condition_id"),
        F.lit(1).cast("bigint").alias("trades_quantity"),
        _one(F.col("side") == "buy").alias("buys_quantity"),
        _one(F.col("side") == "sell").alias("sells_quantity"),
        F.col("taker_amount_filled").alias("collateral_volume"),
        scaled(F.col("taker_amount_filled")).alias("scaled_collateral_volume"),
        F.col("taker_amount_filled").try_cast(RATIO).alias("average_trade_size"),
        F.col("fee").alias("total_fees"),
        epoch_day(F.col("timestamp")).alias("last_active_day"),
        F.col("price").alias("mid_price"),
        F.col("block_number").alias("last_updated_block"),
        F.col("ordinal"),
    ]
    if keep_timestamp:
        cols.append(F.col("timestamp"))
    return fills.select(*cols)


_MARKET_INPUTS = ["maker_asset_id", "side", "taker_amount_filled", "fee", "timestamp", "price",
                  "block_number", "ordinal"]


def market_latest(fills: DataFrame, as_of_block: int | None = None) -> DataFrame:
    """The market store's final content: the last market record per market id.

    The last fill per market is chosen on the raw fill columns first; the
    record's derived columns are then computed for that one fill per market
    only, not for every fill.
    """
    if as_of_block is not None:
        fills = fills.where(F.col("block_number") <= F.lit(as_of_block))
    keyed = fills.select(*_MARKET_INPUTS).withColumn("_market", F.col("maker_asset_id"))
    last = latest_by(keyed, "_market", ["block_number", "ordinal"], _MARKET_INPUTS)
    return market_updates(last).select(*MARKET_COLUMNS)


# ------------------------------------------------------------------ traders


def trader_updates(fills: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Two account records per fill: leg 0 for the maker, leg 1 for the taker.

    ``extra`` names fill columns to carry along (for example ``token_id``).
    """
    extra = extra or []
    common = [
        F.lit(1).cast("bigint").alias("trades_quantity"),
        F.col("taker_amount_filled").alias("total_volume"),
        F.col("timestamp").alias("first_trade"),
        F.col("timestamp").alias("last_trade"),
        F.lit(True).alias("is_active"),
        F.lit(1).cast("bigint").alias("markets_traded"),
        F.col("block_number"),
        F.col("ordinal"),
    ] + [F.col(c) for c in extra]
    maker = F.struct(
        F.col("maker").alias("id"), F.lit(0).cast("decimal(38,0)").alias("total_fees"),
        F.lit("maker").alias("trader_type"), F.lit(0).alias("leg"), *common,
    )
    taker = F.struct(
        F.col("taker").alias("id"), F.col("fee").alias("total_fees"),
        F.lit("taker").alias("trader_type"), F.lit(1).alias("leg"), *common,
    )
    legs = fills.select(F.explode(F.array(maker, taker)).alias("_a"))
    return legs.select(*[F.col(f"_a.{c}").alias(c) for c in TRADER_COLUMNS + extra])


def trader_latest(fills: DataFrame, as_of_block: int | None = None) -> DataFrame:
    """The trader store's final content: the last account record per address."""
    if as_of_block is not None:
        fills = fills.where(F.col("block_number") <= F.lit(as_of_block))
    narrow = fills.select("maker", "taker", "taker_amount_filled", "fee", "timestamp", "block_number", "ordinal")
    return latest_by(trader_updates(narrow), "id", ["block_number", "ordinal", "leg"], TRADER_COLUMNS)


# ------------------------------------------------------------------- blocks


def _stats_columns(count, buys, volume, fees):
    avg = Ratio(volume, count)
    return {
        "trades_quantity": count,
        "buys_quantity": buys,
        "sells_quantity": count - buys,
        "collateral_volume": volume,
        "scaled_collateral_volume": scaled(volume),
        "total_fees": fees,
        "average_trade_size": avg.value(),
        "platform_fee_revenue": fees,
    }


def block_stats(fills: DataFrame) -> DataFrame:
    """Platform statistics of each block that has fills; unknown sides count as sells."""
    agg = fills.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("side") == "buy").alias("_buys"),
        F.sum("taker_amount_filled").alias("_volume"),
        F.sum("fee").alias("_fees"),
        F.max("timestamp").alias("last_updated"),
    )
    cols = _stats_columns(F.col("_n"), F.col("_buys"), F.col("_volume"), F.col("_fees"))
    cols["id"] = F.lit(GLOBAL_KEY)
    cols["block_number"] = F.col("block_number")
    cols["last_updated"] = F.col("last_updated")
    return agg.select(*[cols[c].alias(c) for c in BLOCK_STATS_COLUMNS])


def distinct_headers(headers: DataFrame) -> DataFrame:
    """One header per block number (copies in the table are identical)."""
    return headers.select(F.col("number").alias("block_number"), "hash", "timestamp").distinct()


def block_stats_dense(headers: DataFrame, fills: DataFrame) -> DataFrame:
    """``block_stats`` for every header block, all zeros for a block without fills.

    ``last_updated`` is the header's time in every row, as the database receives it.
    """
    stats = block_stats(fills).drop("last_updated", "id")
    h = distinct_headers(headers).select("block_number", F.col("timestamp").alias("last_updated"))
    joined = h.join(stats, "block_number", "left")
    zero_amount = F.lit(0).cast("decimal(38,0)")
    zero_ratio = F.lit(0).cast(RATIO)
    fill = {
        "trades_quantity": F.lit(0).cast("bigint"),
        "buys_quantity": F.lit(0).cast("bigint"),
        "sells_quantity": F.lit(0).cast("bigint"),
        "collateral_volume": zero_amount,
        "scaled_collateral_volume": zero_ratio,
        "total_fees": zero_amount,
        "average_trade_size": zero_ratio,
        "platform_fee_revenue": zero_amount,
    }
    has_fills = F.col("trades_quantity").isNotNull()
    cols = {c: F.when(has_fills, F.col(c)).otherwise(v) for c, v in fill.items()}
    cols["id"] = F.lit(GLOBAL_KEY)
    cols["block_number"] = F.col("block_number")
    cols["last_updated"] = F.col("last_updated")
    return joined.select(*[cols[c].alias(c) for c in BLOCK_STATS_COLUMNS])


def last_row(df: DataFrame, order: str) -> DataFrame:
    """The single row with the greatest ``order`` value; no row for empty input."""
    return df.orderBy(F.col(order).desc()).limit(1)


def global_latest_store(fills: DataFrame) -> DataFrame:
    """The global store's final row: statistics of the last block that had fills."""
    return last_row(block_stats(fills), "block_number")


def global_latest_database(headers: DataFrame, fills: DataFrame) -> DataFrame:
    """The database's final global row: the last header block's statistics, zeros if it had no fills."""
    return last_row(block_stats_dense(headers, fills), "block_number")


# ------------------------------------------------------------- change log

DELTA_COLUMNS = [
    "key", "block_number", "ordinal", "leg", "operation", "old_volume", "new_volume",
    "old_fees", "new_fees", "old_block",
]


def store_writes(fills: DataFrame) -> DataFrame:
    """Every store write: market, trader and global, keyed as the stores key them."""
    markets = market_updates(fills).select(
        F.concat(F.lit("market:"), F.col("id")).alias("key"),
        F.col("last_updated_block").alias("block_number"), "ordinal",
        F.lit(0).alias("leg"),
        F.col("collateral_volume").alias("volume"), F.col("total_fees").alias("fees"),
    )
    traders = trader_updates(fills).select(
        F.concat(F.lit("trader:"), F.col("id")).alias("key"),
        "block_number", "ordinal", "leg",
        F.col("total_volume").alias("volume"), F.col("total_fees").alias("fees"),
    )
    platform = block_stats(fills).select(
        F.lit(GLOBAL_KEY).alias("key"), "block_number", F.lit(0).cast("bigint").alias("ordinal"),
        F.lit(0).alias("leg"),
        F.col("collateral_volume").alias("volume"), F.col("total_fees").alias("fees"),
    )
    return markets.unionByName(traders).unionByName(platform)


def state_deltas(fills: DataFrame, range_blocks: int = 10_000) -> DataFrame:
    """One delta per store write: create or update, with the previous write's values.

    A key's writes are ordered by ``(block_number, ordinal, leg)``. The window
    runs per key *and* block range, so a hot key is spread over many tasks; the
    first write of each range takes its previous value from the last write of
    the key's nearest earlier range, found on a table of one row per key and
    range.
    """
    writes = store_writes(fills).withColumn(
        "_range", F.floor(F.col("block_number") / F.lit(range_blocks)).cast("bigint"))
    order = ["block_number", "ordinal", "leg"]
    w = Window.partitionBy("key", "_range").orderBy(*order)
    prev = F.lag(F.struct("block_number", "volume", "fees")).over(w)
    within = writes.withColumn("_prev", prev)

    last_of_range = writes.groupBy("key", "_range").agg(
        F.max_by(F.struct("block_number", "volume", "fees"), F.struct(*order)).alias("_last"))
    carry_w = Window.partitionBy("key").orderBy("_range")
    carried = last_of_range.select(
        "key", "_range", F.lag("_last").over(carry_w).alias("_carry"))

    joined = within.join(carried, ["key", "_range"], "left")
    previous = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.select(
        "key", "block_number", "ordinal", "leg",
        F.when(previous.isNull(), F.lit("create")).otherwise(F.lit("update")).alias("operation"),
        previous.getField("volume").alias("old_volume"),
        F.col("volume").alias("new_volume"),
        previous.getField("fees").alias("old_fees"),
        F.col("fees").alias("new_fees"),
        previous.getField("block_number").alias("old_block"),
    )


# -------------------------------------------------------------- envelopes

ENVELOPE_FILLS = (
    "array<struct<ordinal:bigint,id:string,maker:string,taker:string,token_id:string,side:string,"
    "price:decimal(38,18),taker_amount_filled:decimal(38,0),fee:decimal(38,0)>>"
)


def block_envelopes(headers: DataFrame, fills: DataFrame) -> DataFrame:
    """One row per header block with its fills in log order; an empty list when it has none.

    A block's fill list is bounded by the chain's per-block gas limit, so
    collecting it into one row is safe.
    """
    item = F.struct(
        "ordinal", "id", "maker", "taker", "token_id", "side", "price", "taker_amount_filled", "fee",
    )
    per_block = fills.groupBy("block_number").agg(F.sort_array(F.collect_list(item)).alias("fills"))
    h = distinct_headers(headers)
    joined = h.join(per_block, "block_number", "left")
    return joined.select(
        "block_number",
        F.col("hash").alias("block_hash"),
        "timestamp",
        F.coalesce(F.col("fills"), F.array().cast(ENVELOPE_FILLS)).alias("fills"),
    )


# ------------------------------------------------------------ reference SQL

# block_stats as DuckDB SQL.
BLOCK_STATS_SQL = DECODED_FILLS_SQL + """
SELECT 'global' AS id, block_number, count(*) AS trades_quantity,
       count(*) FILTER (WHERE side = 'buy') AS buys_quantity,
       count(*) FILTER (WHERE side <> 'buy') AS sells_quantity,
       CAST(sum(taker_amount) AS DECIMAL(38,0)) AS collateral_volume,
       CAST(CAST((sum(taker_amount)) // 1000000000000000000 AS VARCHAR) || '.' || lpad(CAST((sum(taker_amount)) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS scaled_collateral_volume,
       CAST(sum(fee) AS DECIMAL(38,0)) AS total_fees,
       CASE WHEN (sum(taker_amount)) // (count(*)) < 100000000000000000000 THEN CAST(CAST((((sum(taker_amount)) // (count(*))) * 1000000000000000000 + (((sum(taker_amount)) % (count(*))) * 2000000000000000000 + (count(*))) // (2 * (count(*)))) // 1000000000000000000 AS VARCHAR) || '.' || lpad(CAST((((sum(taker_amount)) // (count(*))) * 1000000000000000000 + (((sum(taker_amount)) % (count(*))) * 2000000000000000000 + (count(*))) // (2 * (count(*)))) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) END AS average_trade_size,
       max("timestamp") AS last_updated,
       CAST(sum(fee) AS DECIMAL(38,0)) AS platform_fee_revenue
FROM fills GROUP BY block_number
"""

# block_stats_dense as DuckDB SQL.
BLOCK_STATS_DENSE_SQL = DECODED_FILLS_SQL + """, stats AS (
SELECT 'global' AS id, block_number, count(*) AS trades_quantity,
       count(*) FILTER (WHERE side = 'buy') AS buys_quantity,
       count(*) FILTER (WHERE side <> 'buy') AS sells_quantity,
       CAST(sum(taker_amount) AS DECIMAL(38,0)) AS collateral_volume,
       CAST(CAST((sum(taker_amount)) // 1000000000000000000 AS VARCHAR) || '.' || lpad(CAST((sum(taker_amount)) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS scaled_collateral_volume,
       CAST(sum(fee) AS DECIMAL(38,0)) AS total_fees,
       CASE WHEN (sum(taker_amount)) // (count(*)) < 100000000000000000000 THEN CAST(CAST((((sum(taker_amount)) // (count(*))) * 1000000000000000000 + (((sum(taker_amount)) % (count(*))) * 2000000000000000000 + (count(*))) // (2 * (count(*)))) // 1000000000000000000 AS VARCHAR) || '.' || lpad(CAST((((sum(taker_amount)) // (count(*))) * 1000000000000000000 + (((sum(taker_amount)) % (count(*))) * 2000000000000000000 + (count(*))) // (2 * (count(*)))) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) END AS average_trade_size,
       max("timestamp") AS last_updated,
       CAST(sum(fee) AS DECIMAL(38,0)) AS platform_fee_revenue
FROM fills GROUP BY block_number
), headers AS (SELECT DISTINCT number, "timestamp" FROM block_headers)
SELECT 'global' AS id, h.number AS block_number,
       coalesce(s.trades_quantity, 0) AS trades_quantity, coalesce(s.buys_quantity, 0) AS buys_quantity,
       coalesce(s.sells_quantity, 0) AS sells_quantity,
       coalesce(s.collateral_volume, 0) AS collateral_volume,
       coalesce(s.scaled_collateral_volume, 0) AS scaled_collateral_volume,
       coalesce(s.total_fees, 0) AS total_fees,
       CASE WHEN s.trades_quantity IS NULL THEN CAST(0 AS DECIMAL(38,18)) ELSE s.average_trade_size END AS average_trade_size,
       h."timestamp" AS last_updated, coalesce(s.platform_fee_revenue, 0) AS platform_fee_revenue
FROM headers h LEFT JOIN stats s ON s.block_number = h.number
"""

# global_latest_store as DuckDB SQL.
GLOBAL_LATEST_STORE_SQL = DECODED_FILLS_SQL + """, stats AS (
SELECT 'global' AS id, block_number, count(*) AS trades_quantity,
       count(*) FILTER (WHERE side = 'buy') AS buys_quantity,
       count(*) FILTER (WHERE side <> 'buy') AS sells_quantity,
       CAST(sum(taker_amount) AS DECIMAL(38,0)) AS collateral_volume,
       CAST(CAST((sum(taker_amount)) // 1000000000000000000 AS VARCHAR) || '.' || lpad(CAST((sum(taker_amount)) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS scaled_collateral_volume,
       CAST(sum(fee) AS DECIMAL(38,0)) AS total_fees,
       CASE WHEN (sum(taker_amount)) // (count(*)) < 100000000000000000000 THEN CAST(CAST((((sum(taker_amount)) // (count(*))) * 1000000000000000000 + (((sum(taker_amount)) % (count(*))) * 2000000000000000000 + (count(*))) // (2 * (count(*)))) // 1000000000000000000 AS VARCHAR) || '.' || lpad(CAST((((sum(taker_amount)) // (count(*))) * 1000000000000000000 + (((sum(taker_amount)) % (count(*))) * 2000000000000000000 + (count(*))) // (2 * (count(*)))) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) END AS average_trade_size,
       max("timestamp") AS last_updated,
       CAST(sum(fee) AS DECIMAL(38,0)) AS platform_fee_revenue
FROM fills GROUP BY block_number
) SELECT * FROM stats ORDER BY block_number DESC LIMIT 1"""

# global_latest_database as DuckDB SQL.
GLOBAL_LATEST_DATABASE_SQL = f"SELECT * FROM ({BLOCK_STATS_DENSE_SQL}) ORDER BY block_number DESC LIMIT 1"

# trader_latest as DuckDB SQL.
TRADER_LATEST_SQL = DECODED_FILLS_SQL + """, legs AS (
    SELECT maker AS id, 0 AS leg, taker_amount AS volume, CAST(0 AS HUGEINT) AS fees, 'maker' AS trader_type,
           "timestamp", block_number, ordinal, token_word FROM fills
    UNION ALL
    SELECT taker AS id, 1 AS leg, taker_amount AS volume, fee AS fees, 'taker' AS trader_type,
           "timestamp", block_number, ordinal, token_word FROM fills
)
SELECT id, CAST(1 AS BIGINT) AS trades_quantity, CAST(volume AS DECIMAL(38,0)) AS total_volume,
       CAST(fees AS DECIMAL(38,0)) AS total_fees, "timestamp" AS first_trade, "timestamp" AS last_trade,
       true AS is_active, trader_type, CAST(1 AS BIGINT) AS markets_traded, block_number, ordinal, leg
FROM legs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY block_number DESC, ordinal DESC, leg DESC) = 1
"""


# The market store writes (CTE ``updates``) as a DuckDB WITH clause.
MARKET_UPDATES_WITH_SQL = FILLS_WITH_SQL + f""", updates AS (
SELECT 'condition_' || maker_asset_id AS id, 'condition_' || maker_asset_id AS condition_id,
       CAST(1 AS BIGINT) AS trades_quantity,
       CAST(CASE WHEN side = 'buy' THEN 1 ELSE 0 END AS BIGINT) AS buys_quantity,
       CAST(CASE WHEN side = 'sell' THEN 1 ELSE 0 END AS BIGINT) AS sells_quantity,
       taker_amount_filled AS collateral_volume,
       {duck_scaled("CAST(taker_amount_filled AS HUGEINT)")} AS scaled_collateral_volume,
       CASE WHEN taker_amount_filled < 100000000000000000000 THEN CAST(taker_amount_filled AS DECIMAL(38,18)) END
           AS average_trade_size,
       fee AS total_fees,
       CAST(coalesce(floor(epoch("timestamp") / 86400), 0) AS BIGINT) AS last_active_day,
       price AS mid_price, block_number AS last_updated_block, ordinal
FROM fills
)"""

# market_updates and market_latest as DuckDB SQL.
MARKET_UPDATES_SQL = MARKET_UPDATES_WITH_SQL + "\nSELECT * FROM updates\n"
MARKET_LATEST_SQL = MARKET_UPDATES_WITH_SQL + """
SELECT * FROM updates QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated_block DESC, ordinal DESC) = 1
"""

# The trader store writes (CTE ``updates``, with the fill's token) as a DuckDB WITH clause.
TRADER_UPDATES_WITH_SQL = FILLS_WITH_SQL + """, updates AS (
SELECT maker AS id, CAST(1 AS BIGINT) AS trades_quantity, taker_amount_filled AS total_volume,
       CAST(0 AS DECIMAL(38,0)) AS total_fees, "timestamp" AS first_trade, "timestamp" AS last_trade, true AS is_active,
       'maker' AS trader_type, CAST(1 AS BIGINT) AS markets_traded, block_number, ordinal, 0 AS leg, token_id
FROM fills
UNION ALL
SELECT taker, CAST(1 AS BIGINT), taker_amount_filled, fee, "timestamp", "timestamp", true, 'taker',
       CAST(1 AS BIGINT), block_number, ordinal, 1, token_id
FROM fills
)"""

# trader_updates as DuckDB SQL.
TRADER_UPDATES_SQL = TRADER_UPDATES_WITH_SQL + """
SELECT id, trades_quantity, total_volume, total_fees, first_trade, last_trade, is_active, trader_type,
       markets_traded, block_number, ordinal, leg
FROM updates
"""

# state_deltas as DuckDB SQL (one window per key; the Spark job splits keys by block range).
STATE_DELTAS_SQL = FILLS_WITH_SQL + """, stats AS (
SELECT block_number, sum(taker_amount_filled) AS v, sum(fee) AS f FROM fills GROUP BY block_number
), writes AS (
SELECT 'market:condition_' || maker_asset_id AS key, block_number, ordinal, 0 AS leg,
       taker_amount_filled AS v, fee AS f FROM fills
UNION ALL SELECT 'trader:' || maker, block_number, ordinal, 0, taker_amount_filled, CAST(0 AS DECIMAL(38,0)) FROM fills
UNION ALL SELECT 'trader:' || taker, block_number, ordinal, 1, taker_amount_filled, fee FROM fills
UNION ALL SELECT 'global', block_number, 0, 0, CAST(v AS DECIMAL(38,0)), CAST(f AS DECIMAL(38,0)) FROM stats
)
SELECT key, block_number, ordinal, leg,
       CASE WHEN lag(block_number) OVER w IS NULL THEN 'create' ELSE 'update' END AS operation,
       lag(v) OVER w AS old_volume, v AS new_volume, lag(f) OVER w AS old_fees, f AS new_fees,
       lag(block_number) OVER w AS old_block
FROM writes WINDOW w AS (PARTITION BY key ORDER BY block_number, ordinal, leg)
"""

"""Hourly and daily trading rollups, distinct-trader sketches and platform trends.

All rollups are plain ``groupBy().agg()`` jobs: partial aggregation runs before
the shuffle, so the collateral market ``0`` (every buy lands there) reaches
the exchange as one partial row per task and bucket. Daily rows also keep the
exact sum of prices (whole parts and fractions apart) so partial rollups fold into stored ones
without rereading fills and averages stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.functions.buckets import SECONDS_PER_HOUR, hour_start, instant, utc_date
from fillflow.functions.decimals import AMOUNT, Ratio, mean_of_parts, ratio_parts, scaled
from fillflow.operators.fills import DECODED_FILLS_SQL, FILLS_WITH_SQL
from fillflow.functions.duck_sql import average as duck_average, ratio as duck_ratio

HOURLY_COLUMNS = [
    "hour", "market_id", "trades_count", "buy_volume", "sell_volume", "total_volume", "total_fees",
]
DAILY_COLUMNS = [
    "date", "market_id", "trades_count", "buy_volume", "sell_volume", "total_volume", "total_fees",
    "avg_price", "high_price", "low_price",
]
TOKEN_HOURLY_COLUMNS = [
    "hour", "token_id", "trades_count", "buy_volume", "sell_volume", "total_volume",
    "token_volume", "total_fees",
]
TOKEN_DAILY_COLUMNS = [
    "date", "token_id", "trades_count", "buy_volume", "sell_volume", "total_volume",
    "token_volume", "total_fees", "avg_price", "high_price", "low_price",
]

def _when_amount(flag, amount):
    return F.when(flag, amount).otherwise(F.lit(0).cast(AMOUNT))


PRICE_SUMS = ["price_whole_sum", "price_rest_sum"]


def average_price() -> F.Column:
    """The mean price of a rollup row from its exact price sums and its trade count."""
    return mean_of_parts(*[F.col(c) for c in PRICE_SUMS], F.col("trades_count"))


def _market_measures():
    taker = F.col("taker_amount_filled")
    return [
        F.count(F.lit(1)).alias("trades_count"),
        F.sum(_when_amount(F.col("side") == "buy", taker)).alias("buy_volume"),
        F.sum(_when_amount(F.col("side") == "sell", taker)).alias("sell_volume"),
        F.sum(taker).alias("total_volume"),
        F.sum("fee").alias("total_fees"),
    ]


def _price_measures(price: F.Column):
    return [
        *[F.sum(part).alias(name) for part, name in zip(ratio_parts(price), PRICE_SUMS)],
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
    ]


def hourly_volume(fills: DataFrame) -> DataFrame:
    """Per UTC hour and bare maker asset id: trades, buy, sell and total volume, fees."""
    keyed = fills.select(
        hour_start(F.col("timestamp")).alias("hour"),
        F.col("maker_asset_id").alias("market_id"),
        "side", "taker_amount_filled", "fee",
    )
    return keyed.groupBy("hour", "market_id").agg(*_market_measures()).select(*HOURLY_COLUMNS)


def daily_partials(fills: DataFrame) -> DataFrame:
    """Daily market rows with the price sums kept, so that they merge exactly."""
    keyed = fills.select(
        utc_date(F.col("timestamp")).alias("date"),
        F.col("maker_asset_id").alias("market_id"),
        "side", "taker_amount_filled", "fee", "price",
    )
    return keyed.groupBy("date", "market_id").agg(*_market_measures(), *_price_measures(F.col("price")))


def finish_daily(partials: DataFrame) -> DataFrame:
    """Daily rows with ``avg_price`` from the exact price sum and count."""
    return partials.withColumn("avg_price", average_price()).select(*DAILY_COLUMNS)


def daily_volume(fills: DataFrame) -> DataFrame:
    """Per UTC date and bare maker asset id: hourly measures plus unweighted average, high and low price."""
    return finish_daily(daily_partials(fills))


# ------------------------------------------------------------ distinct traders

SKETCH_LG_K = 14  # about 0.8% relative standard error


def hourly_trader_sketches(fills: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Mergeable HLL states of makers and takers per (hour, market_id)."""
    keyed = fills.select(
        hour_start(F.col("timestamp")).alias("hour"),
        F.col("maker_asset_id").alias("market_id"), "maker", "taker",
    )
    return keyed.groupBy("hour", "market_id").agg(
        F.hll_sketch_agg("maker", lg_k).alias("maker_sketch"),
        F.hll_sketch_agg("taker", lg_k).alias("taker_sketch"),
    )


def merge_trader_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Union sketch states over ``keys`` (any coarser grain, or several runs)."""
    return sketches.groupBy(*keys).agg(
        F.hll_union_agg("maker_sketch").alias("maker_sketch"),
        F.hll_union_agg("taker_sketch").alias("taker_sketch"),
    )


def estimate_traders(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Estimated distinct makers and takers from sketch states."""
    return sketches.select(
        *keys,
        F.hll_sketch_estimate("maker_sketch").alias("unique_makers"),
        F.hll_sketch_estimate("taker_sketch").alias("unique_takers"),
    )


def hourly_unique_traders(fills: DataFrame) -> DataFrame:
    """Approximate distinct makers and takers per (hour, market_id), from mergeable sketches."""
    return estimate_traders(hourly_trader_sketches(fills), ["hour", "market_id"])


def hourly_unique_traders_exact(fills: DataFrame) -> DataFrame:
    """Exact distinct makers and takers per (hour, market_id)."""
    keyed = fills.select(
        hour_start(F.col("timestamp")).alias("hour"),
        F.col("maker_asset_id").alias("market_id"), "maker", "taker",
    )
    return keyed.groupBy("hour", "market_id").agg(
        F.count_distinct("maker").alias("unique_makers"),
        F.count_distinct("taker").alias("unique_takers"),
    )


# ------------------------------------------------------------- token rollups


def collateral_amount() -> F.Column:
    """The collateral of a fill or match: the maker's amount if the maker pays collateral (asset ``0``)."""
    return F.when(F.col("maker_asset_id") == "0", F.col("maker_amount_filled")).otherwise(F.col("taker_amount_filled"))


def token_amount() -> F.Column:
    """The outcome tokens of a fill or match: the amount that is not its collateral."""
    return F.when(F.col("maker_asset_id") == "0", F.col("taker_amount_filled")).otherwise(F.col("maker_amount_filled"))


def token_legs(fills: DataFrame) -> DataFrame:
    """Fills with true sides: a buy pays collateral (maker asset ``0``); collateral and token amounts split out."""
    return fills.select(
        "timestamp", "block_number", "ordinal", "token_id", "maker", "taker", "fee", "exchange",
        (F.col("maker_asset_id") == "0").alias("is_buy"), collateral_amount().alias("collateral"), token_amount().alias("tokens"),
    )


def unit_price(collateral: F.Column, tokens: F.Column) -> F.Column:
    """Collateral per token, half up at 18 places; 0 when no tokens changed hands."""
    return Ratio(collateral, tokens).value()


def _token_measures():
    return [
        F.count(F.lit(1)).alias("trades_count"),
        F.sum(_when_amount(F.col("is_buy"), F.col("collateral"))).alias("buy_volume"),
        F.sum(_when_amount(~F.col("is_buy"), F.col("collateral"))).alias("sell_volume"),
        F.sum("collateral").alias("total_volume"),
        F.sum("tokens").alias("token_volume"),
        F.sum("fee").alias("total_fees"),
    ]


def token_hourly_volume(fills: DataFrame) -> DataFrame:
    """Hourly rollup keyed by outcome token, with true sides and collateral volume."""
    legs = token_legs(fills).withColumn("hour", hour_start(F.col("timestamp")))
    return legs.groupBy("hour", "token_id").agg(*_token_measures()).select(*TOKEN_HOURLY_COLUMNS)


def token_daily_volume(fills: DataFrame) -> DataFrame:
    """Daily rollup keyed by outcome token, with unit prices of collateral per token."""
    legs = token_legs(fills).select(
        "*", utc_date(F.col("timestamp")).alias("date"),
        unit_price(F.col("collateral"), F.col("tokens")).alias("unit_price"),
    )
    agg = legs.groupBy("date", "token_id").agg(*_token_measures(), *_price_measures(F.col("unit_price")))
    return agg.withColumn("avg_price", average_price()).select(*TOKEN_DAILY_COLUMNS)


# ------------------------------------------------------------ activity


def daily_activity(fills: DataFrame) -> DataFrame:
    """Trades and volume (taker amounts / 10**18) per UTC date of block time."""
    keyed = fills.select(utc_date(F.col("timestamp")).alias("date"), "taker_amount_filled")
    agg = keyed.groupBy("date").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("taker_amount_filled").alias("_volume"))
    return agg.select("date", "trades", scaled(F.col("_volume")).alias("volume"))


def daily_activity_by_load_time(legacy_fills: DataFrame) -> DataFrame:
    """The same report over the old export, grouped by the load date ``created_at``."""
    keyed = legacy_fills.select(utc_date(F.col("created_at")).alias("date"), "taker_amount_filled")
    agg = keyed.groupBy("date").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("taker_amount_filled").alias("_volume"))
    return agg.select("date", "trades", scaled(F.col("_volume")).alias("volume"))


# daily_activity_by_load_time as DuckDB SQL: UTC load date, row count, exact volume / 10**18.
DAILY_ACTIVITY_BY_LOAD_TIME_SQL = """
WITH per_day AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS date,
           count(*) AS trades,
           CAST(sum(taker_amount_filled) AS HUGEINT) AS units
    FROM legacy_fills
    GROUP BY 1
)
SELECT date, trades,
       CAST(CAST(units // 1000000000000000000 AS VARCHAR) || '.' ||
            lpad(CAST(units % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS volume
FROM per_day
"""


def fills_for_hours(fills: DataFrame, as_of, seconds: int) -> DataFrame:
    """The fills that hourly buckets starting within ``seconds`` before ``as_of`` can hold.

    Plain comparisons on the stored timestamp, so a report over a day or a week skips the rest of
    the history at the scan.
    """
    end = F.unix_seconds(instant(as_of))
    return fills.where((F.col("timestamp") >= F.timestamp_seconds(end - F.lit(seconds)))
                       & (F.col("timestamp") < F.timestamp_seconds(end + F.lit(SECONDS_PER_HOUR))))


def hourly_trend(hourly: DataFrame, as_of) -> DataFrame:
    """Platform volume and trades per hour of the seven days before ``as_of``, oldest first."""
    end = instant(as_of)
    start = F.timestamp_seconds(F.unix_seconds(end) - F.lit(7 * 86_400))
    window = hourly.where((F.col("hour") >= start) & (F.col("hour") < end))
    return (window.groupBy("hour")
            .agg(F.sum("total_volume").alias("volume"), F.sum("trades_count").alias("trades"))
            .orderBy("hour"))


def top_markets_24h(hourly: DataFrame, as_of, n: int = 10) -> DataFrame:
    """Markets ranked by volume over hourly buckets in ``[as_of - 24h, as_of)``."""
    from fillflow.operators.reports import ranked

    end = instant(as_of)
    start = F.timestamp_seconds(F.unix_seconds(end) - F.lit(86_400))
    window = hourly.where((F.col("hour") >= start) & (F.col("hour") < end))
    per_market = window.groupBy("market_id").agg(
        F.sum("total_volume").alias("volume_24h"), F.sum("trades_count").alias("trades_24h"))
    return ranked(per_market, [F.col("volume_24h").desc(), F.col("market_id").asc()], n,
                  ["market_id", "volume_24h", "trades_24h"])



# ------------------------------------------------------------ reference SQL

# daily_activity as DuckDB SQL over the decoded fills.
DAILY_ACTIVITY_SQL = DECODED_FILLS_SQL + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS trades,
       CAST(CAST((sum(taker_amount)) // 1000000000000000000 AS VARCHAR) || '.' || lpad(CAST((sum(taker_amount)) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS volume
FROM fills GROUP BY 1
"""

# hourly_trend at the reporting instant as DuckDB SQL.
HOURLY_TREND_SQL = DECODED_FILLS_SQL + """
SELECT date_trunc('hour', "timestamp") AS hour, CAST(sum(taker_amount) AS DECIMAL(38,0)) AS volume, count(*) AS trades
FROM fills
WHERE date_trunc('hour', "timestamp") >= TIMESTAMPTZ '2026-04-12 00:00:00+00' - INTERVAL 7 DAY AND date_trunc('hour', "timestamp") < TIMESTAMPTZ '2026-04-12 00:00:00+00'
GROUP BY 1
"""


_MEASURES_SQL = """count(*) AS trades_count,
       CAST(coalesce(sum(taker_amount_filled) FILTER (WHERE side = 'buy'), 0) AS DECIMAL(38,0)) AS buy_volume,
       CAST(coalesce(sum(taker_amount_filled) FILTER (WHERE side = 'sell'), 0) AS DECIMAL(38,0)) AS sell_volume,
       CAST(sum(taker_amount_filled) AS DECIMAL(38,0)) AS total_volume,
       CAST(sum(fee) AS DECIMAL(38,0)) AS total_fees"""

# hourly_volume as DuckDB SQL.
HOURLY_VOLUME_SQL = FILLS_WITH_SQL + f"""
SELECT date_trunc('hour', "timestamp") AS hour, maker_asset_id AS market_id, {_MEASURES_SQL}
FROM fills GROUP BY 1, 2
"""

# The daily market rollup (CTE ``daily``) as a DuckDB WITH clause, and daily_volume as DuckDB SQL.
DAILY_VOLUME_WITH_SQL = FILLS_WITH_SQL + f""", daily AS (
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, maker_asset_id AS market_id, {_MEASURES_SQL},
       {duck_average('price', 'count(*)')} AS avg_price, max(price) AS high_price, min(price) AS low_price
FROM fills GROUP BY 1, 2
)"""
DAILY_VOLUME_SQL = DAILY_VOLUME_WITH_SQL + "\nSELECT * FROM daily\n"

# price_history (market '0', n = 30) as DuckDB SQL.
PRICE_HISTORY_SQL = DAILY_VOLUME_WITH_SQL + """
SELECT date, avg_price, high_price, low_price, total_volume FROM daily
WHERE market_id = '0' AND date IS NOT NULL ORDER BY date DESC LIMIT 30
"""

# hourly_unique_traders_exact as DuckDB SQL.
HOURLY_UNIQUE_TRADERS_EXACT_SQL = FILLS_WITH_SQL + """
SELECT date_trunc('hour', "timestamp") AS hour, maker_asset_id AS market_id,
       count(DISTINCT maker) AS unique_makers, count(DISTINCT taker) AS unique_takers
FROM fills GROUP BY 1, 2
"""

# top_markets_24h at the reporting instant (n = 10) as DuckDB SQL.
TOP_MARKETS_24H_SQL = FILLS_WITH_SQL + """, hourly AS (
SELECT date_trunc('hour', "timestamp") AS hour, maker_asset_id AS market_id, count(*) AS trades,
       sum(taker_amount_filled) AS volume
FROM fills GROUP BY 1, 2
), per_market AS (
SELECT market_id, CAST(sum(volume) AS DECIMAL(38,0)) AS volume_24h, CAST(sum(trades) AS BIGINT) AS trades_24h
FROM hourly
WHERE hour >= TIMESTAMPTZ '2026-04-11 00:00:00+00' AND hour < TIMESTAMPTZ '2026-04-12 00:00:00+00'
GROUP BY market_id
)
SELECT CAST(row_number() OVER (ORDER BY volume_24h DESC, market_id ASC) AS INTEGER) AS rank, market_id,
       volume_24h, trades_24h
FROM per_market ORDER BY volume_24h DESC, market_id ASC LIMIT 10
"""

_TOKEN_LEGS_SQL = """, legs AS (
SELECT *, maker_asset_id = '0' AS is_buy,
       CAST(CASE WHEN maker_asset_id = '0' THEN maker_amount_filled ELSE taker_amount_filled END AS HUGEINT) AS collateral,
       CAST(CASE WHEN maker_asset_id = '0' THEN taker_amount_filled ELSE maker_amount_filled END AS HUGEINT) AS tokens
FROM fills
)"""
_TOKEN_MEASURES_SQL = """count(*) AS trades_count,
       CAST(coalesce(sum(collateral) FILTER (WHERE is_buy), 0) AS DECIMAL(38,0)) AS buy_volume,
       CAST(coalesce(sum(collateral) FILTER (WHERE NOT is_buy), 0) AS DECIMAL(38,0)) AS sell_volume,
       CAST(sum(collateral) AS DECIMAL(38,0)) AS total_volume,
       CAST(sum(tokens) AS DECIMAL(38,0)) AS token_volume,
       CAST(sum(fee) AS DECIMAL(38,0)) AS total_fees"""

# token_hourly_volume and token_daily_volume as DuckDB SQL.
TOKEN_HOURLY_VOLUME_SQL = FILLS_WITH_SQL + _TOKEN_LEGS_SQL + f"""
SELECT date_trunc('hour', "timestamp") AS hour, token_id, {_TOKEN_MEASURES_SQL} FROM legs GROUP BY 1, 2
"""
TOKEN_DAILY_VOLUME_SQL = FILLS_WITH_SQL + _TOKEN_LEGS_SQL + f""", priced AS (
SELECT *, {duck_ratio('collateral', 'tokens')} AS unit_price FROM legs
)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, token_id, {_TOKEN_MEASURES_SQL},
       {duck_average('unit_price', 'count(*)')} AS avg_price, max(unit_price) AS high_price,
       min(unit_price) AS low_price
FROM priced GROUP BY 1, 2
"""

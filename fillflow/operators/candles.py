"""Hourly price bars per outcome token, without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillflow.functions.buckets import hour_start
from fillflow.functions.decimals import AMOUNT, ratio
from fillflow.functions.duck_sql import ratio as duck_ratio
from fillflow.operators.fills import FILLS_WITH_SQL
from fillflow.operators.rollups import token_legs, unit_price

CANDLE_COLUMNS = ["token_id", "hour", "open", "high", "low", "close", "trades_count", "volume", "vwap"]


def traded_candles(fills: DataFrame) -> DataFrame:
    """One bar per token and UTC hour with fills. Fills without a time or without tokens don't count."""
    legs = token_legs(fills).where(F.col("timestamp").isNotNull() & (F.col("tokens") > 0)).select(
        "token_id", hour_start(F.col("timestamp")).alias("hour"), "collateral", "tokens",
        F.struct("block_number", "ordinal").alias("_at"), unit_price(F.col("collateral"), F.col("tokens")).alias("_price"))
    bars = legs.groupBy("token_id", "hour").agg(
        F.min_by("_price", "_at").alias("open"), F.max("_price").alias("high"), F.min("_price").alias("low"),
        F.max_by("_price", "_at").alias("close"), F.count(F.lit(1)).alias("trades_count"),
        F.sum("collateral").alias("volume"), F.sum("tokens").alias("_tokens"))
    return bars.withColumn("vwap", ratio(F.col("volume"), F.col("_tokens"))).select(*CANDLE_COLUMNS)


def gapless_candles(traded: DataFrame) -> DataFrame:
    """``traded`` bars plus a flat bar at the previous close for every hour without fills.

    Each bar fills the gap up to its token's next bar, and the last one up to the last hour in which
    any token traded. Fills were added up before, so a busy token has one row an hour here.
    ``traded`` is read twice and should be a stored table.
    """
    last = traded.agg(F.max("hour").alias("_last"))
    one_hour = F.expr("INTERVAL 1 HOUR")
    following = F.lead("hour").over(Window.partitionBy("token_id").orderBy("hour"))
    spans = traded.withColumn("_next", following).join(F.broadcast(last)).withColumn(
        "_until", F.coalesce(F.col("_next") - one_hour, F.col("_last")))
    hours = spans.withColumn("_hour", F.explode(F.sequence("hour", "_until", one_hour)))
    own = F.col("_hour") == F.col("hour")
    return hours.select(
        "token_id", F.col("_hour").alias("hour"),
        *[F.when(own, F.col(c)).otherwise(F.col("close")).alias(c) for c in ("open", "high", "low")], "close",
        F.when(own, F.col("trades_count")).otherwise(F.lit(0)).alias("trades_count"),
        F.when(own, F.col("volume")).otherwise(F.lit(0).cast(AMOUNT)).alias("volume"),
        F.when(own, F.col("vwap")).alias("vwap"))


# token_candles as DuckDB SQL.
TOKEN_CANDLES_SQL = FILLS_WITH_SQL + f""", legs AS (
    SELECT token_id, date_trunc('hour', "timestamp") AS hour, block_number, ordinal,
           CAST(CASE WHEN maker_asset_id = '0' THEN maker_amount_filled ELSE taker_amount_filled END AS HUGEINT) AS paid,
           CAST(CASE WHEN maker_asset_id = '0' THEN taker_amount_filled ELSE maker_amount_filled END AS HUGEINT) AS tokens
    FROM fills WHERE "timestamp" IS NOT NULL
), priced AS (
    SELECT *, {duck_ratio('paid', 'tokens')} AS price FROM legs WHERE tokens > 0
), bars AS (
    SELECT token_id, hour, arg_min(price, (block_number, ordinal)) AS open, max(price) AS high, min(price) AS low,
           arg_max(price, (block_number, ordinal)) AS close, count(*) AS trades_count, sum(paid) AS paid, sum(tokens) AS tokens
    FROM priced GROUP BY 1, 2
), grid AS (
    SELECT token_id, unnest(generate_series(min(hour), (SELECT max(hour) FROM bars), INTERVAL 1 HOUR)) AS hour FROM bars GROUP BY 1
), filled AS (
    SELECT g.token_id, g.hour, b.open, b.high, b.low, b.trades_count, b.paid, b.tokens,
           last_value(b.close IGNORE NULLS) OVER (PARTITION BY g.token_id ORDER BY g.hour) AS close
    FROM grid g LEFT JOIN bars b USING (token_id, hour)
)
SELECT token_id, hour, coalesce(open, close) AS open, coalesce(high, close) AS high, coalesce(low, close) AS low, close,
       coalesce(trades_count, 0) AS trades_count, CAST(coalesce(paid, 0) AS DECIMAL(38,0)) AS volume,
       CASE WHEN tokens > 0 THEN {duck_ratio('paid', 'tokens')} END AS vwap
FROM filled
"""

"""Positions and profit and loss, price volatility, and market alerts, computed from fills.

The account and market records declare these figures without defining them;
the definitions below use only what fills show.

* A fill moves tokens one way and collateral the other. When the maker asset
  is collateral (``0``) the maker buys ``taker_amount_filled`` tokens for
  ``maker_amount_filled`` collateral and the taker sells them; otherwise the
  maker sells ``maker_amount_filled`` tokens for ``taker_amount_filled``
  collateral and the taker buys.
* Positions are net tokens bought; realized P&L is the matched quantity times
  the gap between average sell and average buy price; mark-to-market P&L is
  net cash plus the position valued at the token's last unit price; unrealized
  is the difference. All of it is aggregation: no per-trader history is
  replayed row by row, so a trader on every fill is still one partial row per
  task.
* Volatility works on hourly last prices per token (one row per token and
  hour), so its windows are bounded by the hours a token traded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillflow.functions.buckets import SECONDS_PER_DAY, hour_start, in_trailing_window, instant, trailing_bounds
from fillflow.functions.decimals import AMOUNT, ratio
from fillflow.operators.rollups import token_legs, unit_price

MONEY = "decimal(38,6)"


def position_legs(fills: DataFrame) -> DataFrame:
    """Each fill as two legs (maker, taker) with signed token and collateral movements."""
    legs = token_legs(fills)
    maker_buys = F.col("is_buy")

    def leg(address: str, buys: F.Column, role: int, fee: F.Column):
        return F.struct(
            F.col(address).alias("id"),
            F.lit(role).alias("leg"),
            F.when(buys, F.col("tokens")).otherwise(F.lit(0).cast(AMOUNT)).alias("bought"),
            F.when(buys, F.lit(0).cast(AMOUNT)).otherwise(F.col("tokens")).alias("sold"),
            F.when(buys, F.col("collateral")).otherwise(F.lit(0).cast(AMOUNT)).alias("cost"),
            F.when(buys, F.lit(0).cast(AMOUNT)).otherwise(F.col("collateral")).alias("proceeds"),
            fee.alias("fees"),
        )

    both = F.array(
        leg("maker", maker_buys, 0, F.lit(0).cast(AMOUNT)),
        leg("taker", ~maker_buys, 1, F.col("fee")),
    )
    return legs.select("token_id", "block_number", "ordinal", F.explode(both).alias("_l")).select(
        "token_id", "block_number", "ordinal", "_l.*")


def last_prices(fills: DataFrame) -> DataFrame:
    """Each token's last unit price by (block_number, ordinal)."""
    legs = token_legs(fills).withColumn("unit_price", unit_price(F.col("collateral"), F.col("tokens")))
    return legs.groupBy("token_id").agg(
        F.max_by("unit_price", F.struct("block_number", "ordinal")).alias("last_price"))


def _avg(amount: F.Column, quantity: F.Column) -> F.Column:
    return F.when(quantity > 0, ratio(amount, quantity))


def trader_positions_pnl(fills: DataFrame) -> DataFrame:
    """Per trader and token: position, cash flows, average prices and realized / unrealized P&L."""
    per_pair = position_legs(fills).groupBy("id", "token_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("bought").alias("bought"),
        F.sum("sold").alias("sold"),
        F.sum("cost").alias("cost"),
        F.sum("proceeds").alias("proceeds"),
        F.sum("fees").alias("fees"),
    )
    joined = per_pair.join(last_prices(fills), "token_id", "left")
    position = (F.col("bought") - F.col("sold")).cast(AMOUNT)
    matched = F.least(F.col("bought"), F.col("sold"))
    avg_buy = _avg(F.col("cost"), F.col("bought"))
    avg_sell = _avg(F.col("proceeds"), F.col("sold"))
    realized = F.coalesce(matched * (avg_sell - avg_buy), F.lit(0)).cast(MONEY)
    total = ((F.col("proceeds") - F.col("cost")).cast(MONEY)
             + (position * F.coalesce(F.col("last_price"), F.lit(0))).cast(MONEY))
    return joined.select(
        "id", "token_id", "trades", "bought", "sold",
        position.alias("position"), "cost", "proceeds", "fees",
        avg_buy.alias("avg_buy_price"), avg_sell.alias("avg_sell_price"), "last_price",
        realized.alias("realized_pnl"),
        (total - realized).cast(MONEY).alias("unrealized_pnl"),
        total.cast(MONEY).alias("total_pnl"),
    )


def hourly_last_prices(fills: DataFrame) -> DataFrame:
    """Per token and hour: the hour's last unit price and its trades."""
    legs = token_legs(fills).where(F.col("timestamp").isNotNull()).select(
        "token_id", hour_start(F.col("timestamp")).alias("hour"), "block_number", "ordinal",
        unit_price(F.col("collateral"), F.col("tokens")).alias("unit_price"))
    return legs.groupBy("token_id", "hour").agg(
        F.max_by("unit_price", F.struct("block_number", "ordinal")).alias("close"),
        F.count(F.lit(1)).alias("trades"))


def market_volatility(fills: DataFrame) -> DataFrame:
    """Per token: price dispersion, hourly return volatility, price range and maximum drawdown."""
    hourly = hourly_last_prices(fills)
    w = Window.partitionBy("token_id").orderBy("hour")
    peak_w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    close = F.col("close").cast("double")
    with_returns = hourly.select(
        "token_id", "hour", "trades", "close",
        (F.try_divide(close, F.lag(close).over(w)) - F.lit(1.0)).alias("hourly_return"),
        (F.try_divide(close, F.max(close).over(peak_w)) - F.lit(1.0)).alias("drawdown"),
    )
    per_token = with_returns.groupBy("token_id").agg(
        F.sum("trades").alias("trades"),
        F.count(F.lit(1)).alias("hours_traded"),
        F.min("close").alias("low_close"),
        F.max("close").alias("high_close"),
        F.stddev_pop(close).alias("close_stddev"),
        F.stddev_samp("hourly_return").alias("hourly_return_volatility"),
        F.min("drawdown").alias("max_drawdown"),
        F.max_by("close", "hour").alias("last_close"),
    )
    return per_token.select(
        "token_id", "trades", "hours_traded", "low_close", "high_close", "last_close",
        "close_stddev", "hourly_return_volatility",
        F.coalesce(-F.col("max_drawdown"), F.lit(0.0)).alias("max_drawdown"),
    )


# Alert thresholds: relative 24-hour price move, volume versus the prior week's daily
# average, relative price gap between the two exchanges, and buy/sell imbalance.
PRICE_MOVE = 0.10
VOLUME_SPIKE = 3.0
EXCHANGE_GAP = 0.02
IMBALANCE = 0.5


def market_alerts(fills: DataFrame, as_of) -> DataFrame:
    """Signals per token for the 24 hours before ``as_of``, one row per triggered alert.

    ``price_move``: last unit price moved by at least 10% against the last price
    24 hours earlier. ``volume_spike``: 24-hour collateral volume at least three
    times the daily average of the six days before. ``exchange_gap``: the
    average unit price on the two exchanges differs by at least 2% (an
    arbitrage opportunity). ``buy_pressure`` / ``sell_pressure``: collateral
    volume of buys and sells differs by at least half their total.

    The earlier price is that of the token's last trade before those 24 hours, however long ago; the
    other measures read only the seven days to ``as_of``.
    """
    end = F.unix_seconds(instant(as_of))
    week = token_legs(fills.where(trailing_bounds(F.col("timestamp"), as_of, 7 * SECONDS_PER_DAY)))
    priced = week.withColumn("unit_price", unit_price(F.col("collateral"), F.col("tokens")))
    day = in_trailing_window(F.col("timestamp"), as_of, SECONDS_PER_DAY)
    earlier = F.unix_seconds(F.col("timestamp")) <= end - F.lit(SECONDS_PER_DAY)
    order = F.struct("block_number", "ordinal")
    price = F.col("unit_price").cast("double")
    volume = F.col("collateral").cast("double")
    per_token = priced.groupBy("token_id").agg(
        F.max_by(price, order).alias("price_now"),
        F.sum(F.when(day, volume)).alias("volume_24h"),
        F.sum(F.when(~day, volume)).alias("volume_prior_6d"),
        F.avg(F.when(day & (F.col("exchange") == "ctf"), price)).alias("ctf_price"),
        F.avg(F.when(day & (F.col("exchange") == "neg_risk"), price)).alias("neg_risk_price"),
        F.sum(F.when(day & F.col("is_buy"), volume)).alias("buy_volume"),
        F.sum(F.when(day & ~F.col("is_buy"), volume)).alias("sell_volume"),
    )
    history = token_legs(fills).withColumn("unit_price", unit_price(F.col("collateral"), F.col("tokens")))
    before = history.groupBy("token_id").agg(F.max_by(price, F.when(earlier, order)).alias("price_before"))
    per_token = per_token.join(before, "token_id", "left")
    move = F.try_divide(F.col("price_now"), F.col("price_before")) - F.lit(1.0)
    spike = F.try_divide(F.col("volume_24h"), F.col("volume_prior_6d") / F.lit(6.0))
    gap = F.try_divide(F.abs(F.col("ctf_price") - F.col("neg_risk_price")), F.least("ctf_price", "neg_risk_price"))
    buys = F.coalesce(F.col("buy_volume"), F.lit(0.0))
    sells = F.coalesce(F.col("sell_volume"), F.lit(0.0))
    imbalance = F.try_divide(buys - sells, buys + sells)
    candidates = F.array(
        F.struct(F.lit("price_move").alias("alert"), move.alias("value"),
                 F.coalesce(F.abs(move) >= F.lit(PRICE_MOVE), F.lit(False)).alias("on")),
        F.struct(F.lit("volume_spike").alias("alert"), spike.alias("value"),
                 F.coalesce(spike >= F.lit(VOLUME_SPIKE), F.lit(False)).alias("on")),
        F.struct(F.lit("exchange_gap").alias("alert"), gap.alias("value"),
                 F.coalesce(gap >= F.lit(EXCHANGE_GAP), F.lit(False)).alias("on")),
        F.struct(F.when(imbalance > 0, F.lit("buy_pressure")).otherwise(F.lit("sell_pressure")).alias("alert"),
                 imbalance.alias("value"), F.coalesce(F.abs(imbalance) >= F.lit(IMBALANCE), F.lit(False)).alias("on")),
    )
    alerts = per_token.select("token_id", F.explode(candidates).alias("_a")).where(F.col("_a.on"))
    return alerts.select("token_id", F.col("_a.alert").alias("alert"), F.col("_a.value").alias("value"),
                         instant(as_of).alias("as_of"))

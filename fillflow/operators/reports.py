"""Ranked reports, point lookups and validation reports over fills and store rows.

A top-n report is ``orderBy().limit(n)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own n best rows, so only
n rows per task cross the network whatever the input size. Ties always break
on the row key ascending, so results never depend on row order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillflow.operators.fills import DECODED_FILLS_SQL, FILLS_WITH_SQL
from fillflow.operators.state import latest_by, MARKET_UPDATES_WITH_SQL, TRADER_LATEST_SQL
from fillflow.operators.totals import MARKET_TOTALS_WITH_SQL

DEFAULT_LARGE_TRADE = 10**21


def ranked(df: DataFrame, order: list[Column], n: int, columns: list[str]) -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order``, with ``rank`` 1..n in that order.

    The rank window runs over the n rows already taken, never over the input.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns)


MARKET_REPORT_COLUMNS = [
    "id", "condition_id", "trades_quantity", "collateral_volume", "average_trade_size", "mid_price",
]


def top_markets_by_volume(markets: DataFrame, n: int = 100) -> DataFrame:
    """Market rows (store rows or totals) with the highest ``collateral_volume``."""
    return ranked(markets, [F.col("collateral_volume").desc(), F.col("id").asc()], n, MARKET_REPORT_COLUMNS)


def top_traders_by_volume(traders: DataFrame, n: int = 100) -> DataFrame:
    """Active trader rows with the highest ``total_volume``."""
    active = traders.where(F.col("is_active"))
    return ranked(active, [F.col("total_volume").desc(), F.col("id").asc()], n,
                  ["id", "trades_quantity", "total_volume", "total_fees", "trader_type"])


def recent_large_trades(fills: DataFrame, threshold: int = DEFAULT_LARGE_TRADE, n: int = 100) -> DataFrame:
    """The newest fills whose taker amount is strictly above ``threshold`` (exact integer compare)."""
    big = fills.where(F.col("taker_amount_filled") > F.lit(Decimal(threshold)))
    return ranked(big, [F.col("block_number").desc(), F.col("ordinal").asc()], n,
                  ["id", "transaction_hash", "maker", "taker", "taker_amount_filled", "price", "side",
                   "block_number", "ordinal"])


def latest_versions(df: DataFrame, key: str, version: list[str]) -> DataFrame:
    """The newest version of each ``key`` by the ``version`` columns (a replacing table's final view)."""
    return latest_by(df, key, version, df.columns)


def trader_leaderboard(trader_versions: DataFrame, n: int = 100, version: str = "version") -> DataFrame:
    """Active traders by volume, from the newest version of each trader row.

    A newer inactive version removes the trader even if an older one was active.
    """
    newest = latest_versions(trader_versions, "id", [version])
    active = newest.where(F.col("is_active"))
    return ranked(active, [F.col("total_volume").desc(), F.col("id").asc()], n,
                  ["id", "total_volume", "trades_quantity", "total_fees"])


def price_history(daily: DataFrame, market_id: str, n: int = 30) -> DataFrame:
    """One market's latest ``n`` daily rows: date, average, high, low and volume."""
    rows = daily.where((F.col("market_id") == F.lit(market_id)) & F.col("date").isNotNull())
    return rows.orderBy(F.col("date").desc()).limit(n).select(
        "date", "avg_price", "high_price", "low_price", "total_volume")


LOOKUP_FIELDS = {
    "block_number", "maker", "taker", "maker_asset_id", "transaction_hash", "token_id",
    "exchange_version", "builder",
}
_HEX_FIELDS = {"maker", "taker", "transaction_hash", "builder"}


def fill_lookup(fills: DataFrame, **criteria) -> DataFrame:
    """Fills equal to every given criterion (``maker=...``, ``block_number=...`` and so on).

    Hex criteria compare case-blind with any ``0x`` ignored. An empty builder
    and the zero word both mean "no builder" and match nothing. The filter is a
    plain equality on a stored column, so it reaches the Parquet scan.
    """
    unknown = set(criteria) - LOOKUP_FIELDS
    if unknown:
        raise ValueError(f"no lookup on {sorted(unknown)}; choose from {sorted(LOOKUP_FIELDS)}")
    out = fills
    for name, value in criteria.items():
        if name in _HEX_FIELDS:
            value = value.lower()
            value = value[2:] if value.startswith("0x") else value
        if name == "builder" and value.strip("0") == "":
            return out.limit(0)
        out = out.where(F.col(name) == F.lit(value))
    return out


def repeated_fill_ids(fills: DataFrame) -> DataFrame:
    """Fill ids carried by two or more fills, which would collide as a primary key."""
    per_id = fills.groupBy("id").agg(
        F.count(F.lit(1)).alias("fills"),
        F.min("block_number").alias("first_block"),
        F.min("ordinal").alias("first_ordinal"),
        F.max("ordinal").alias("last_ordinal"),
        F.sum("taker_amount_filled").alias("taker_amount_total"),
    )
    return per_id.where(F.col("fills") >= 2)



# ------------------------------------------------------------ reference SQL

# repeated_fill_ids as DuckDB SQL.
REPEATED_FILL_IDS_SQL = DECODED_FILLS_SQL + """
SELECT id, count(*) AS fills, min(block_number) AS first_block, min(ordinal) AS first_ordinal,
       max(ordinal) AS last_ordinal, CAST(sum(taker_amount) AS DECIMAL(38,0)) AS taker_amount_total
FROM fills GROUP BY id HAVING count(*) >= 2
"""

# top_traders_by_volume (n = 100) as DuckDB SQL.
TOP_TRADERS_BY_VOLUME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, id ASC) AS INTEGER) AS rank, id, trades_quantity,
       total_volume, total_fees, trader_type
FROM ({TRADER_LATEST_SQL}) WHERE is_active ORDER BY total_volume DESC, id ASC LIMIT 100
"""


_TOP_MARKET_COLUMNS_SQL = "id, condition_id, trades_quantity, collateral_volume, average_trade_size, mid_price"

# top_markets_by_total_volume (n = 100) as DuckDB SQL.
TOP_MARKETS_BY_TOTAL_VOLUME_SQL = MARKET_TOTALS_WITH_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY collateral_volume DESC, id ASC) AS INTEGER) AS rank, {_TOP_MARKET_COLUMNS_SQL}
FROM totals ORDER BY collateral_volume DESC, id ASC LIMIT 100
"""

# top_markets_by_volume (n = 100) over the market store's final rows as DuckDB SQL.
TOP_MARKETS_BY_VOLUME_SQL = MARKET_UPDATES_WITH_SQL + f""", latest AS (
SELECT * FROM updates QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated_block DESC, ordinal DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY collateral_volume DESC, id ASC) AS INTEGER) AS rank, {_TOP_MARKET_COLUMNS_SQL}
FROM latest ORDER BY collateral_volume DESC, id ASC LIMIT 100
"""

# recent_large_trades (threshold 10**21, n = 100) as DuckDB SQL.
RECENT_LARGE_TRADES_SQL = FILLS_WITH_SQL + """
SELECT CAST(row_number() OVER (ORDER BY block_number DESC, ordinal ASC) AS INTEGER) AS rank, id, transaction_hash,
       maker, taker, taker_amount_filled, price, side, block_number, ordinal
FROM fills WHERE taker_amount_filled > CAST('1000000000000000000000' AS DECIMAL(38,0))
ORDER BY block_number DESC, ordinal ASC LIMIT 100
"""

"""Typed fills and matches from decoded exchange events.

Two protocol generations share one fill and one match shape:

* v1 events carry both asset ids. The side comes from id parity (maker id even
  and taker id odd is a buy, the reverse a sell, anything else ``unknown``);
  the token is the maker asset when the taker asset is collateral (``0``),
  else the taker asset. ``side_raw`` is 0 and builder and metadata are empty.
* v2 events carry a side code and one token id. Code 0 is a buy and gives the
  asset pair (``0``, token); every other code gives (token, ``0``), and codes
  other than 0 and 1 are ``unknown`` sides.

A layout is treated as coded (v2 style) when it has a ``side`` field.
Everything is one narrow projection over the decoded rows: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.functions.decimals import ratio
from fillflow.operators.exchange import decoded_logs
from fillflow.schemas import FILL_COLUMNS, MATCH_COLUMNS
from fillflow.functions.duck_sql import decoded_events_sql, ratio as duck_ratio

ORDER_FILLED = "OrderFilled"
ORDERS_MATCHED = "OrdersMatched"

_EVEN = ["0", "2", "4", "6", "8"]
_ODD = ["1", "3", "5", "7", "9"]


def _parity_side(maker_asset: F.Column, taker_asset: F.Column) -> F.Column:
    m = F.substring(maker_asset, -1, 1)
    t = F.substring(taker_asset, -1, 1)
    return (
        F.when(m.isin(_EVEN) & t.isin(_ODD), F.lit("buy"))
        .when(m.isin(_ODD) & t.isin(_EVEN), F.lit("sell"))
        .otherwise(F.lit("unknown"))
    )


def _code_side(code: F.Column) -> F.Column:
    return F.when(code == 0, F.lit("buy")).when(code == 1, F.lit("sell")).otherwise(F.lit("unknown"))


def _coded() -> F.Column:
    return F.col("side").isNotNull()


def _asset_pair(token: F.Column, code: F.Column):
    maker = F.when(code == 0, F.lit("0")).otherwise(token)
    taker = F.when(code == 0, token).otherwise(F.lit("0"))
    return maker, taker


def fills_from_decoded(decoded: DataFrame) -> DataFrame:
    """Order fills from decoded events, in the fills schema."""
    d = decoded.where(F.col("event") == ORDER_FILLED)
    coded = _coded()
    v2_maker, v2_taker = _asset_pair(F.col("token_id"), F.col("side"))
    maker_asset = F.when(coded, v2_maker).otherwise(F.col("maker_asset_id"))
    taker_asset = F.when(coded, v2_taker).otherwise(F.col("taker_asset_id"))
    v1_token = F.when(F.col("taker_asset_id") == "0", F.col("maker_asset_id")).otherwise(F.col("taker_asset_id"))
    cols = {
        "id": F.concat_ws("-", F.col("transaction_hash"), F.col("order_hash")),
        "transaction_hash": F.col("transaction_hash"),
        "timestamp": F.col("timestamp"),
        "order_hash": F.col("order_hash"),
        "maker": F.col("maker"),
        "taker": F.col("taker"),
        "maker_asset_id": maker_asset,
        "taker_asset_id": taker_asset,
        "maker_amount_filled": F.col("maker_amount_filled"),
        "taker_amount_filled": F.col("taker_amount_filled"),
        "fee": F.col("fee"),
        "block_number": F.col("block_number"),
        "side": F.when(coded, _code_side(F.col("side"))).otherwise(
            _parity_side(F.col("maker_asset_id"), F.col("taker_asset_id"))),
        "price": ratio(F.col("maker_amount_filled"), F.col("taker_amount_filled")),
        "ordinal": F.col("ordinal"),
        "exchange_version": F.col("version"),
        "token_id": F.when(coded, F.col("token_id")).otherwise(v1_token),
        "side_raw": F.when(coded, F.col("side")).otherwise(F.lit(0)).cast("int"),
        "builder": F.when(coded, F.col("builder")).otherwise(F.lit("")),
        "metadata": F.when(coded, F.col("metadata")).otherwise(F.lit("")),
        "exchange": F.col("exchange"),
    }
    return d.select(*[cols[c].alias(c) for c in FILL_COLUMNS])


def matches_from_decoded(decoded: DataFrame) -> DataFrame:
    """Order-match summaries from decoded events, in the matches schema."""
    d = decoded.where(F.col("event") == ORDERS_MATCHED)
    coded = _coded()
    v2_maker, v2_taker = _asset_pair(F.col("token_id"), F.col("side"))
    cols = {
        "id": F.concat_ws("-", F.col("transaction_hash"), F.col("ordinal").cast("string")),
        "timestamp": F.col("timestamp"),
        "maker_asset_id": F.when(coded, v2_maker).otherwise(F.col("maker_asset_id")),
        "taker_asset_id": F.when(coded, v2_taker).otherwise(F.col("taker_asset_id")),
        "maker_amount_filled": F.col("maker_amount_filled"),
        "taker_amount_filled": F.col("taker_amount_filled"),
        "block_number": F.col("block_number"),
        "ordinal": F.col("ordinal"),
        "exchange_version": F.col("version"),
        "taker_order_hash": F.when(coded, F.col("taker_order_hash")).otherwise(F.lit("")),
        "taker_order_maker": F.when(coded, F.col("taker_order_maker")).otherwise(F.lit("")),
        "token_id": F.when(coded, F.col("token_id")).otherwise(F.lit("")),
        "side_raw": F.when(coded, F.col("side")).otherwise(F.lit(0)).cast("int"),
        "exchange": F.col("exchange"),
    }
    return d.select(*[cols[c].alias(c) for c in MATCH_COLUMNS])


def ingest_fills(logs: DataFrame, contracts: DataFrame, layouts: DataFrame, dedupe: bool = True) -> DataFrame:
    """All order fills of the exchange contracts, decoded from raw logs into one typed table."""
    return fills_from_decoded(decoded_logs(logs, contracts, layouts, dedupe))


def ingest_matches(logs: DataFrame, contracts: DataFrame, layouts: DataFrame, dedupe: bool = True) -> DataFrame:
    """All order-match summaries of the exchange contracts, decoded from raw logs."""
    return matches_from_decoded(decoded_logs(logs, contracts, layouts, dedupe))


def contract_fills(logs: DataFrame, contracts: DataFrame, layouts: DataFrame,
                   exchange: str, version: str) -> DataFrame:
    """Fills of one contract alone, as that contract's own module emits them."""
    one = contracts.where((F.col("exchange") == exchange) & (F.col("version") == version))
    return ingest_fills(logs, one, layouts)


def contract_matches(logs: DataFrame, contracts: DataFrame, layouts: DataFrame,
                     exchange: str, version: str) -> DataFrame:
    """Match summaries of one contract alone."""
    one = contracts.where((F.col("exchange") == exchange) & (F.col("version") == version))
    return ingest_matches(logs, one, layouts)


def _sql_field(name: str) -> str:
    return (f"coalesce(topics[list_position(topic_fields, '{name}') + 1], "
            f"substr(data, 64 * (list_position(data_fields, '{name}') - 1) + 1, 64))")


# The decoded fills as a DuckDB WITH clause (CTE ``fills``): amounts as HUGEINT,
# sides, parties and the token as its hex word (no 256-bit decimal text), for
# the reference SQL of queries whose output needs no id text.
DECODED_FILLS_SQL = f"""
WITH contracts AS (
    SELECT lower(regexp_replace(address, '^0[xX]', '')) AS addr, exchange, version, first_block
    FROM exchange_contracts
), layouts AS (
    SELECT lower(regexp_replace(topic0, '^0[xX]', '')) AS t0, event, version, topic_count, data_words,
           topic_fields, data_fields
    FROM event_layouts
), raw AS (
    SELECT DISTINCT block_number, "timestamp", lower(regexp_replace(transaction_hash, '^0[xX]', '')) AS tx,
           ordinal, lower(regexp_replace(address, '^0[xX]', '')) AS addr,
           list_transform(topics, lambda x: lower(regexp_replace(x, '^0[xX]', ''))) AS topics,
           lower(regexp_replace(data, '^0[xX]', '')) AS data
    FROM logs
), events AS (
    SELECT r.*, c.exchange, c.version, y.event, y.topic_fields, y.data_fields
    FROM raw r
    JOIN contracts c ON r.addr = c.addr AND r.block_number >= c.first_block
    JOIN layouts y ON y.version = c.version AND y.t0 = r.topics[1]
    WHERE len(r.topics) = y.topic_count AND length(r.data) = 64 * y.data_words AND y.event = 'OrderFilled'
), words AS (
    SELECT block_number, ordinal, "timestamp", tx, exchange, version,
           {_sql_field('order_hash')} AS order_hash, {_sql_field('maker')} AS w_maker, {_sql_field('taker')} AS w_taker,
           {_sql_field('maker_asset_id')} AS w_maker_asset, {_sql_field('taker_asset_id')} AS w_taker_asset,
           {_sql_field('token_id')} AS w_token, {_sql_field('side')} AS w_side,
           {_sql_field('maker_amount_filled')} AS w_maker_amount, {_sql_field('taker_amount_filled')} AS w_taker_amount,
           {_sql_field('fee')} AS w_fee
    FROM events
), fills AS (
    SELECT block_number, ordinal, "timestamp", tx AS transaction_hash, exchange, version,
           tx || '-' || order_hash AS id,
           substr(w_maker, 25) AS maker, substr(w_taker, 25) AS taker,
           CAST(('0x' || substr(w_maker_amount, 33))::UHUGEINT AS HUGEINT) AS maker_amount,
           CAST(('0x' || substr(w_taker_amount, 33))::UHUGEINT AS HUGEINT) AS taker_amount,
           CAST(('0x' || substr(w_fee, 33))::UHUGEINT AS HUGEINT) AS fee,
           CASE
               WHEN w_side IS NOT NULL THEN
                   CASE ('0x' || substr(w_side, 57))::BIGINT WHEN 0 THEN 'buy' WHEN 1 THEN 'sell' ELSE 'unknown' END
               WHEN ('0x' || right(w_maker_asset, 1))::INT % 2 = 0 AND ('0x' || right(w_taker_asset, 1))::INT % 2 = 1
                   THEN 'buy'
               WHEN ('0x' || right(w_maker_asset, 1))::INT % 2 = 1 AND ('0x' || right(w_taker_asset, 1))::INT % 2 = 0
                   THEN 'sell'
               ELSE 'unknown'
           END AS side,
           CASE
               WHEN w_side IS NOT NULL THEN w_token
               WHEN w_taker_asset = repeat('0', 64) THEN w_maker_asset
               ELSE w_taker_asset
           END AS token_word
    FROM words
)
"""


# The fills (CTE ``fills``, in the fills schema) as a DuckDB WITH clause.
FILLS_WITH_SQL = decoded_events_sql("OrderFilled") + f""", fills AS (
SELECT transaction_hash || '-' || w_order_hash AS id, transaction_hash, "timestamp", w_order_hash AS order_hash,
       substr(w_maker, 25) AS maker, substr(w_taker, 25) AS taker,
       CASE WHEN code IS NULL THEN a_text WHEN code = 0 THEN '0' ELSE c_text END AS maker_asset_id,
       CASE WHEN code IS NULL THEN b_text WHEN code = 0 THEN c_text ELSE '0' END AS taker_asset_id,
       CAST(m AS DECIMAL(38,0)) AS maker_amount_filled, CAST(t AS DECIMAL(38,0)) AS taker_amount_filled,
       CAST(f AS DECIMAL(38,0)) AS fee, block_number,
       CASE
           WHEN code IS NOT NULL THEN CASE code WHEN 0 THEN 'buy' WHEN 1 THEN 'sell' ELSE 'unknown' END
           WHEN ('0x' || right(w_maker_asset, 1))::INT % 2 = 0 AND ('0x' || right(w_taker_asset, 1))::INT % 2 = 1 THEN 'buy'
           WHEN ('0x' || right(w_maker_asset, 1))::INT % 2 = 1 AND ('0x' || right(w_taker_asset, 1))::INT % 2 = 0 THEN 'sell'
           ELSE 'unknown'
       END AS side,
       {duck_ratio('m', 't')} AS price, ordinal, version AS exchange_version,
       CASE WHEN code IS NOT NULL THEN c_text WHEN b_text = '0' THEN a_text ELSE b_text END AS token_id,
       coalesce(code, 0) AS side_raw,
       CASE WHEN code IS NULL THEN '' ELSE w_builder END AS builder,
       CASE WHEN code IS NULL THEN '' ELSE w_metadata END AS metadata,
       exchange
FROM ids
)"""

# The match summaries (CTE ``matches``) as a DuckDB WITH clause.
MATCHES_WITH_SQL = decoded_events_sql("OrdersMatched") + """, matches AS (
SELECT transaction_hash || '-' || CAST(ordinal AS VARCHAR) AS id, "timestamp",
       CASE WHEN code IS NULL THEN a_text WHEN code = 0 THEN '0' ELSE c_text END AS maker_asset_id,
       CASE WHEN code IS NULL THEN b_text WHEN code = 0 THEN c_text ELSE '0' END AS taker_asset_id,
       CAST(m AS DECIMAL(38,0)) AS maker_amount_filled, CAST(t AS DECIMAL(38,0)) AS taker_amount_filled,
       block_number, ordinal, version AS exchange_version,
       CASE WHEN code IS NULL THEN '' ELSE w_taker_order_hash END AS taker_order_hash,
       CASE WHEN code IS NULL THEN '' ELSE substr(w_taker_order_maker, 25) END AS taker_order_maker,
       CASE WHEN code IS NULL THEN '' ELSE c_text END AS token_id,
       coalesce(code, 0) AS side_raw, exchange
FROM ids
)"""

# ingest_fills and ingest_matches as DuckDB SQL.
INGEST_FILLS_SQL = FILLS_WITH_SQL + "\nSELECT * FROM fills\n"
INGEST_MATCHES_SQL = MATCHES_WITH_SQL + "\nSELECT * FROM matches\n"

# The per-contract fills and matches as DuckDB SQL, keyed (exchange, version).
CONTRACT_FILLS_SQL = {
    (ex, ver): FILLS_WITH_SQL + f"\nSELECT * FROM fills WHERE exchange = '{ex}' AND exchange_version = '{ver}'\n"
    for ex in ("ctf", "neg_risk") for ver in ("v1", "v2")
}
CONTRACT_MATCHES_SQL = {
    (ex, ver): MATCHES_WITH_SQL + f"\nSELECT * FROM matches WHERE exchange = '{ex}' AND exchange_version = '{ver}'\n"
    for ex in ("ctf", "neg_risk") for ver in ("v1", "v2")
}

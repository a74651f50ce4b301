"""Declared schemas of every input and output table.

Inputs are always read with these schemas, never inferred, so a malformed file
fails at the scan instead of silently changing the plan downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(38, 0)
RATIO = T.DecimalType(38, 18)

# ---------------------------------------------------------------- inputs

EXCHANGE_CONTRACTS = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("first_block", T.LongType()),
    T.StructField("label", T.StringType()),
])

EVENT_LAYOUTS = T.StructType([
    T.StructField("topic0", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("topic_count", T.IntegerType()),
    T.StructField("data_words", T.IntegerType()),
    T.StructField("topic_fields", T.ArrayType(T.StringType())),
    T.StructField("data_fields", T.ArrayType(T.StringType())),
])

LOGS = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("ordinal", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("data", T.StringType()),
])

BLOCK_HEADERS = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("gas_used", T.LongType()),
])

BLOCK_LOG = T.StructType([
    T.StructField("address", T.BinaryType()),
    T.StructField("topics", T.ArrayType(T.BinaryType())),
    T.StructField("data", T.BinaryType()),
    T.StructField("ordinal", T.LongType()),
])

BLOCKS = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("hash", T.BinaryType()),
    T.StructField("timestamp_seconds", T.LongType()),
    T.StructField("transaction_traces", T.ArrayType(T.StructType([
        T.StructField("hash", T.BinaryType()),
        T.StructField("calls", T.ArrayType(T.StructType([
            T.StructField("logs", T.ArrayType(BLOCK_LOG)),
        ]))),
    ]))),
])

LEGACY_FILLS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("order_hash", T.StringType()),
    T.StructField("maker", T.StringType()),
    T.StructField("taker", T.StringType()),
    T.StructField("maker_asset_id", T.StringType()),
    T.StructField("taker_asset_id", T.StringType()),
    T.StructField("maker_amount_filled", AMOUNT),
    T.StructField("taker_amount_filled", AMOUNT),
    T.StructField("fee", AMOUNT),
    T.StructField("side", T.StringType()),
    T.StructField("price", RATIO),
    T.StructField("block_number", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

CHANGES = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("ordinal", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("pk", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
])

ORDER_EVENTS = T.StructType([
    T.StructField("order_hash", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("maker", T.StringType()),
    T.StructField("token_id", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", RATIO),
    T.StructField("size", AMOUNT),
])

# --------------------------------------------------------------- outputs

FILL_COLUMNS = [
    "id", "transaction_hash", "timestamp", "order_hash", "maker", "taker",
    "maker_asset_id", "taker_asset_id", "maker_amount_filled", "taker_amount_filled",
    "fee", "block_number", "side", "price", "ordinal", "exchange_version",
    "token_id", "side_raw", "builder", "metadata", "exchange",
]

FILLS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("order_hash", T.StringType()),
    T.StructField("maker", T.StringType()),
    T.StructField("taker", T.StringType()),
    T.StructField("maker_asset_id", T.StringType()),
    T.StructField("taker_asset_id", T.StringType()),
    T.StructField("maker_amount_filled", AMOUNT),
    T.StructField("taker_amount_filled", AMOUNT),
    T.StructField("fee", AMOUNT),
    T.StructField("block_number", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", RATIO),
    T.StructField("ordinal", T.LongType()),
    T.StructField("exchange_version", T.StringType()),
    T.StructField("token_id", T.StringType()),
    T.StructField("side_raw", T.IntegerType()),
    T.StructField("builder", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("exchange", T.StringType()),
])

MATCH_COLUMNS = [
    "id", "timestamp", "maker_asset_id", "taker_asset_id", "maker_amount_filled",
    "taker_amount_filled", "block_number", "ordinal", "exchange_version",
    "taker_order_hash", "taker_order_maker", "token_id", "side_raw", "exchange",
]

# The seventeen columns of a fill row in the serving database, in table order.
SERVING_FILL_FIELDS = [
    "transaction_hash", "order_hash", "maker", "taker", "maker_asset_id",
    "taker_asset_id", "maker_amount_filled", "taker_amount_filled", "fee", "side",
    "price", "block_number", "exchange_version", "token_id", "side_raw", "builder",
    "metadata",
]

# Serving columns of a market row, in table order.
SERVING_MARKET_FIELDS = [
    "condition_id", "trades_quantity", "buys_quantity", "sells_quantity",
    "collateral_volume", "average_trade_size", "total_fees", "mid_price",
    "last_updated_block",
]

# Serving columns of a trader row, in table order.
SERVING_TRADER_FIELDS = [
    "trades_quantity", "total_volume", "total_fees", "is_active", "trader_type",
]

# Serving columns of the platform row, in table order.
SERVING_GLOBAL_FIELDS = [
    "trades_quantity", "buys_quantity", "sells_quantity", "collateral_volume",
    "total_fees", "average_trade_size", "platform_fee_revenue",
]

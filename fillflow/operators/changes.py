"""The serving-table change feed and its application to serving-table state.

A change is ``(block_number, ordinal, timestamp, table_name, pk, operation,
fields)`` with ``fields`` a map of column name to value text. Fills become
creates on ``order_fills``; market, trader and platform store writes become
updates, collapsed to the last write per key within a block.

A row of a serving table holds, for each field, the value of the last change
that set it. Of all changes to one row that set the same fields only the last
can matter, so :func:`fold_changes` keeps one row per ``(table_name, pk)`` and
set of fields, which for nearly every key is a single one. Folding is exact
whatever order batches arrive in, applying a batch again changes nothing, and
no key's history is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.functions.decimals import exact_ratio_text, plain_text, plain_text_of_text
from fillflow.schemas import (
    SERVING_FILL_FIELDS,
    SERVING_GLOBAL_FIELDS,
    SERVING_MARKET_FIELDS,
    SERVING_TRADER_FIELDS,
)
from fillflow.operators.state import block_stats_dense, market_updates, trader_updates

CHANGE_COLUMNS = ["block_number", "ordinal", "timestamp", "table_name", "pk", "operation", "fields"]
SNAPSHOT_COLUMNS = ["table_name", "pk", "last_block", "fields"]


def as_text(c: F.Column) -> F.Column:
    """Value text of a serving column: decimal plain notation, booleans and integers as written."""
    return plain_text(c)


def _fields_map(columns: dict[str, F.Column]) -> F.Column:
    items = []
    for name, col in columns.items():
        items += [F.lit(name), col]
    return F.create_map(*items)


def fill_creates(fills: DataFrame) -> DataFrame:
    """One ``create`` on ``order_fills`` per fill, keyed by fill id."""
    values = {c: as_text(F.col(c)) for c in SERVING_FILL_FIELDS}
    values["price"] = exact_ratio_text(F.col("price"), F.col("maker_amount_filled"), F.col("taker_amount_filled"))
    return fills.select(
        "block_number", "ordinal", "timestamp",
        F.lit("order_fills").alias("table_name"), F.col("id").alias("pk"),
        F.lit("create").alias("operation"), _fields_map(values).alias("fields"),
    )


def _last_in_block(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    record = F.struct(*[F.col(c) for c in df.columns])
    last = df.groupBy("block_number", key).agg(F.max_by(record, F.struct(*order)).alias("_r"))
    return last.select("_r.*")


def market_changes(fills: DataFrame) -> DataFrame:
    """Per block and market, an ``update`` on ``market_orderbooks`` from the block's last market write."""
    updates = market_updates(fills, keep_timestamp=True).withColumnRenamed("last_updated_block", "block_number")
    last = _last_in_block(updates, "id", ["ordinal"])
    values = {c: as_text(F.col(c)) for c in SERVING_MARKET_FIELDS if c != "last_updated_block"}
    values["average_trade_size"] = as_text(F.col("collateral_volume"))
    values["last_updated_block"] = as_text(F.col("block_number"))
    ordered = {c: values[c] for c in SERVING_MARKET_FIELDS}
    return last.select(
        "block_number", "ordinal", "timestamp",
        F.lit("market_orderbooks").alias("table_name"), F.col("id").alias("pk"),
        F.lit("update").alias("operation"), _fields_map(ordered).alias("fields"),
    )


def trader_changes(fills: DataFrame) -> DataFrame:
    """Per block and address, an ``update`` on ``trader_accounts`` from the last write by (ordinal, leg)."""
    updates = trader_updates(fills, extra=["timestamp"])
    last = _last_in_block(updates, "id", ["ordinal", "leg"])
    values = {c: as_text(F.col(c)) for c in SERVING_TRADER_FIELDS}
    return last.select(
        "block_number", "ordinal", "timestamp",
        F.lit("trader_accounts").alias("table_name"), F.col("id").alias("pk"),
        F.lit("update").alias("operation"), _fields_map(values).alias("fields"),
    )


def global_changes(headers: DataFrame, fills: DataFrame) -> DataFrame:
    """Per header block, an ``update`` on ``global_stats`` (all zeros for a block without fills)."""
    dense = block_stats_dense(headers, fills)
    values = {c: as_text(F.col(c)) for c in SERVING_GLOBAL_FIELDS}
    values["average_trade_size"] = exact_ratio_text(
        F.col("average_trade_size"), F.col("collateral_volume"), F.col("trades_quantity"))
    return dense.select(
        "block_number", F.lit(0).cast("bigint").alias("ordinal"), F.col("last_updated").alias("timestamp"),
        F.lit("global_stats").alias("table_name"), F.lit("global").alias("pk"),
        F.lit("update").alias("operation"), _fields_map(values).alias("fields"),
    )


def table_changes(headers: DataFrame, fills: DataFrame) -> DataFrame:
    """The whole change feed: fill creates plus market, trader and platform updates."""
    return (fill_creates(fills)
            .unionByName(market_changes(fills))
            .unionByName(trader_changes(fills))
            .unionByName(global_changes(headers, fills)))


# ------------------------------------------------------------ application

STATE_SCHEMA = (
    "table_name string, pk string, rank int, block_number bigint, ordinal bigint, revision int, fields map<string,string>"
)
# Later sources override earlier ones, then blocks count, then places in the block. The revision tells
# apart two computations of one change, such as a block's statistics before and after its logs arrived.
_ORDER = ["rank", "block_number", "ordinal", "revision"]


def change_rows(changes: DataFrame, revision: int = 1, rank: int = 1) -> DataFrame:
    """Changes with their order and their values in plain notation.

    Any change (rank 1) overrides a starting row (rank 0) of the same key.
    """
    return changes.select(
        "table_name", "pk", F.lit(rank).alias("rank"), "block_number", "ordinal", F.lit(revision).alias("revision"),
        F.transform_values("fields", lambda name, value: plain_text_of_text(value)).alias("fields"))


def legacy_start_rows(legacy: DataFrame) -> DataFrame:
    """The old fills export as starting rows (rank 0) of ``order_fills``."""
    columns = [c for c in legacy.columns if c not in ("id", "created_at")]
    values = {c: as_text(F.col(c)) for c in columns}
    values["exchange_version"] = F.lit("v1")
    values["side_raw"] = F.lit("0")
    starts = legacy.select(
        "block_number", F.lit(-1).cast("bigint").alias("ordinal"),
        F.lit("order_fills").alias("table_name"), F.col("id").alias("pk"),
        _fields_map(values).alias("fields"),
    )
    return change_rows(starts, rank=0)


def fold_changes(rows: DataFrame) -> DataFrame:
    """Keep, per row of a serving table and set of fields, the last change that set them."""
    names = F.xxhash64(F.array_sort(F.map_keys("fields")))
    last = rows.groupBy("table_name", "pk", names.alias("_names")).agg(
        F.max_by(F.struct(*_ORDER, "fields"), F.struct(*_ORDER)).alias("_r"))
    return last.select("table_name", "pk", "_r.*")


def snapshot_rows(rows: DataFrame) -> DataFrame:
    """One row per (table_name, pk) with its fields and the block of its last change.

    Rows are dealt by key once, for folding and for gathering alike. A key has one folded row per set of
    fields that its changes come with, so gathering them is bounded.
    """
    folded = fold_changes(rows.repartition("table_name", "pk"))
    changes = F.array_sort(F.collect_list(F.struct(*_ORDER, F.map_entries("fields").alias("fields"))))
    per_key = folded.groupBy("table_name", "pk").agg(changes.alias("_c"))

    def overlay(under: F.Column, change: F.Column) -> F.Column:
        kept = F.filter(under, lambda e: ~F.exists(change["fields"], lambda c: c["key"] == e["key"]))
        return F.concat(kept, change["fields"])

    fields = F.aggregate("_c", F.array().cast("array<struct<key:string,value:string>>"), overlay)
    return per_key.select(
        "table_name", "pk", F.element_at("_c", -1)["block_number"].alias("last_block"),
        F.map_from_entries(F.array_sort(fields)).alias("fields"))

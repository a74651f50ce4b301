"""Nested blocks flattened to the flat log table.

A block holds transactions, a transaction holds calls, and a call holds logs.
Three ``explode`` steps (``inline`` on the innermost level) turn that into one
row per log carrying the block and transaction context; binary values become
bare lowercase hex. ``explode`` drops empty and NULL arrays, so blocks,
transactions and calls without logs yield nothing. The work is narrow: no
shuffle, except the de-duplication of repeated blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hex(c: F.Column) -> F.Column:
    return F.lower(F.hex(c))


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per block number; repeated arrivals of a block are identical copies."""
    return blocks.dropDuplicates(["number"])


def block_logs(blocks: DataFrame) -> DataFrame:
    """Flatten blocks (without de-duplication) to one row per log, hex as text."""
    txs = blocks.select(
        F.col("number").alias("block_number"),
        _hex(F.col("hash")).alias("block_hash"),
        F.timestamp_seconds(F.col("timestamp_seconds")).alias("timestamp"),
        F.explode("transaction_traces").alias("tx"),
    )
    calls = txs.select(
        "block_number", "block_hash", "timestamp",
        _hex(F.col("tx.hash")).alias("transaction_hash"),
        F.explode("tx.calls").alias("call"),
    )
    logs = calls.select(
        "block_number", "block_hash", "timestamp", "transaction_hash",
        F.explode("call.logs").alias("log"),
    )
    return logs.select(
        "block_number", "block_hash", "timestamp", "transaction_hash",
        F.col("log.ordinal").alias("ordinal"),
        _hex(F.col("log.address")).alias("address"),
        F.transform(F.col("log.topics"), _hex).alias("topics"),
        F.coalesce(_hex(F.col("log.data")), F.lit("")).alias("data"),
    )


def flatten_block_logs(blocks: DataFrame) -> DataFrame:
    """One row per log of each distinct block, with block and transaction context.

    A block that arrives twice is an identical copy, so its logs are identical
    rows; a distinct over the flat rows removes them with a hash aggregate.
    """
    return block_logs(blocks).distinct()


# flatten_block_logs as DuckDB SQL.
FLATTEN_BLOCK_LOGS_SQL = """WITH tx AS (SELECT number, hash, timestamp_seconds, unnest(transaction_traces) AS t FROM blocks),
calls AS (SELECT number, hash, timestamp_seconds, t.hash AS tx_hash, unnest(t.calls) AS c FROM tx),
lg AS (SELECT number, hash, timestamp_seconds, tx_hash, unnest(c.logs) AS l FROM calls)
SELECT DISTINCT number AS block_number, lower(hex(hash)) AS block_hash, to_timestamp(timestamp_seconds) AS "timestamp",
       lower(hex(tx_hash)) AS transaction_hash, l.ordinal AS ordinal, lower(hex(l.address)) AS address,
       list_transform(l.topics, lambda x: lower(hex(x))) AS topics, coalesce(lower(hex(l.data)), '') AS data
FROM lg
"""

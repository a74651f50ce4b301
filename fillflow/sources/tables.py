"""Readers for the input tables, always with declared schemas.

Each reader takes the path of one Parquet table. Column pruning and filters
written downstream reach the scan, because nothing here forces a projection of
every column or materializes the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillflow import schemas


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Flat chain logs, one row per log."""
    return _read(spark, path, schemas.LOGS)


def read_exchange_contracts(spark: SparkSession, path: str) -> DataFrame:
    """The exchange contracts: address, exchange, version and first block."""
    return _read(spark, path, schemas.EXCHANGE_CONTRACTS)


def read_event_layouts(spark: SparkSession, path: str) -> DataFrame:
    """The event layouts: topic 0, topic count, data words and field names."""
    return _read(spark, path, schemas.EVENT_LAYOUTS)


def read_block_headers(spark: SparkSession, path: str) -> DataFrame:
    """Block headers, one per block of the log range (copies possible)."""
    return _read(spark, path, schemas.BLOCK_HEADERS)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Nested blocks: transactions, calls and logs as binary values."""
    return _read(spark, path, schemas.BLOCKS)


def read_legacy_fills(spark: SparkSession, path: str) -> DataFrame:
    """The export of the fills serving table from before the v2 upgrade."""
    return _read(spark, path, schemas.LEGACY_FILLS)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """A received change feed for the serving tables."""
    return _read(spark, path, schemas.CHANGES)


def read_order_events(spark: SparkSession, path: str) -> DataFrame:
    """Placements and cancellations of orders (copies possible)."""
    return _read(spark, path, schemas.ORDER_EVENTS)


def block_range_scan(spark: SparkSession, path: str, start: int, count: int) -> DataFrame:
    """Logs of blocks ``start <= block_number < start + count``, unchanged.

    The range is a plain comparison on the stored column, so Parquet row-group
    statistics prune everything outside it at the scan.
    """
    logs = read_logs(spark, path)
    return logs.where((F.col("block_number") >= F.lit(start)) & (F.col("block_number") < F.lit(start + count)))


# The rows block_range_scan returns for start 84,900,000 and count 400,000, as DuckDB SQL.
BLOCK_RANGE_SCAN_SQL = """
SELECT block_number, block_hash, "timestamp", transaction_hash, ordinal, address, topics, data
FROM logs
WHERE block_number >= 84900000 AND block_number < 85300000
"""


class Tables:
    """Paths of the input tables in one folder, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def logs(self) -> DataFrame:
        return read_logs(self.spark, self.path("logs"))

    def contracts(self) -> DataFrame:
        return read_exchange_contracts(self.spark, self.path("exchange_contracts"))

    def layouts(self) -> DataFrame:
        return read_event_layouts(self.spark, self.path("event_layouts"))

    def headers(self) -> DataFrame:
        return read_block_headers(self.spark, self.path("block_headers"))

    def blocks(self) -> DataFrame:
        return read_blocks(self.spark, self.path("blocks"))

    def legacy_fills(self) -> DataFrame:
        return read_legacy_fills(self.spark, self.path("legacy_fills"))

    def sink_changes(self) -> DataFrame:
        return read_changes(self.spark, self.path("sink_changes"))

    def order_events(self) -> DataFrame:
        return read_order_events(self.spark, self.path("order_events"))

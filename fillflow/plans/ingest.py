"""The ingest job: raw logs to the fills, matches and quarantine tables.

Logs are read once. When several outputs need them, the exchange-address logs are
classified (decodable, or rejected with a reason) and written as one intermediate table,
which is removed once fills, matches, the quarantine and the repeated-id report are
written. A single output is decoded straight from the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillflow.operators.exchange import classified_exchange_logs, decode, decoded_logs
from fillflow.operators.fills import fills_from_decoded, matches_from_decoded
from fillflow.operators.reports import repeated_fill_ids
from fillflow.plans import versions
from fillflow.session import new_work_dir
from fillflow.sources.tables import Tables

ALL_TABLES = ("fills", "matches", "rejected_exchange_logs", "repeated_fill_ids")


def run_ingest(spark: SparkSession, logs: DataFrame, contracts: DataFrame, layouts: DataFrame,
               out_dir: str, tables=ALL_TABLES) -> dict[str, str]:
    """Decode ``logs`` and write the requested ``tables`` under ``out_dir``; returns their paths."""
    wants_fills = "fills" in tables or "repeated_fill_ids" in tables
    shared = "rejected_exchange_logs" in tables or (wants_fills and "matches" in tables)
    if shared:
        classified_path = new_work_dir(spark, "classified_exchange_logs")
        classified_exchange_logs(logs, contracts, layouts).write.parquet(classified_path)
        classified = spark.read.parquet(classified_path)
        decoded = decode(classified)
    else:
        decoded = decoded_logs(logs, contracts, layouts)
    paths = {}
    fills_path = f"{out_dir}/fills"
    if wants_fills:
        fills_from_decoded(decoded).write.mode("overwrite").parquet(fills_path)
        paths["fills"] = fills_path
    if "matches" in tables:
        paths["matches"] = f"{out_dir}/matches"
        matches_from_decoded(decoded).write.mode("overwrite").parquet(paths["matches"])
    if "rejected_exchange_logs" in tables:
        paths["rejected_exchange_logs"] = f"{out_dir}/rejected_exchange_logs"
        rejected = classified.where(F.col("reason").isNotNull()).select(
            "block_number", "ordinal", "transaction_hash", "address", "topics", "data",
            "exchange", "version", "reason")
        rejected.write.mode("overwrite").parquet(paths["rejected_exchange_logs"])
    if "repeated_fill_ids" in tables:
        paths["repeated_fill_ids"] = f"{out_dir}/repeated_fill_ids"
        repeated_fill_ids(spark.read.parquet(fills_path)).write.mode("overwrite").parquet(paths["repeated_fill_ids"])
    if shared:
        versions.remove(spark, classified_path)
    return paths


def ingest_folder(spark: SparkSession, folder: str, tables=ALL_TABLES) -> dict[str, str]:
    """Run the ingest job over the tables in ``folder``, writing into a fresh work folder."""
    t = Tables(spark, folder)
    return run_ingest(spark, t.logs(), t.contracts(), t.layouts(), new_work_dir(spark, "ingest"), tables)

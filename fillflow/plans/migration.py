"""Carry an old serving database over the protocol upgrade and on into live operation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillflow.plans import serving
from fillflow.session import new_work_dir
from fillflow.sources.tables import Tables
from fillflow.streaming.live import serving_tables_job


def migrate_serving_database(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """One continuous history: the old export, the changes received since, a backfill from logs, then live blocks.

    Every step records what it applied in ``store``, so after a stop at any point the same call goes
    on from there, and a call after the end takes in only blocks that arrived since. The stream's
    checkpoint lies beside the store.
    """
    t = Tables(spark, folder)
    store = store or new_work_dir(spark, "serving_database")
    serving.apply_received_changes(spark, folder, store)
    serving.load_new_blocks(spark, folder, store)
    # A pattern, as streams read folders and patterns but not the plain path of one file.
    serving_tables_job(spark, t.path("block[s]"), t.contracts(), t.layouts(), store, f"{store}-stream")
    return serving.read_snapshot(spark, store)

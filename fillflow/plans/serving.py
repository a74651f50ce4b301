"""Serving-table jobs: the change feed, applying received feeds, and loads that resume.

A serving store only ever grows by what a batch brings:

* ``batches/<name>/fills`` and ``/summaries`` hold the changes of one batch to ``order_fills`` and to the
  market, trader and platform tables; ``/applied`` lists the source blocks that it covers;
* ``commits`` names the complete batches (see :mod:`fillflow.plans.versions`);
* ``bases/<number>~<name>`` holds the summary tables up to that batch in one piece. One is written every
  ``COMPACT_AFTER`` batches, so readers open few small files. Fills are never written twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillflow.operators import changes as ch
from fillflow.operators.fills import ingest_fills
from fillflow.plans import versions
from fillflow.session import materialize, new_work_dir
from fillflow.sources.tables import Tables

COMPACT_AFTER = 20
#: A load is committed in runs of so many blocks (about 23 days of a chain with a block every 2 seconds).
BLOCKS_PER_BATCH = 1_000_000
_APPLIED = "source string, block_number bigint"


def _newest_base(spark: SparkSession, store: str) -> tuple[int, str | None]:
    names = versions.file_names(spark, f"{store}/bases/complete")
    return (int(names[-1].split("~")[0]), f"{store}/bases/{names[-1]}") if names else (0, None)


def _summaries(spark: SparkSession, store: str) -> DataFrame:
    """The market, trader and platform changes: the newest base and the batches after it."""
    covered, base = _newest_base(spark, store)
    paths = [f"{store}/batches/{c.name}/summaries" for c in versions.commits(spark, store) if c.number > covered]
    return spark.read.schema(ch.STATE_SCHEMA).parquet(*([base] if base else []), *paths)


def _compact(spark: SparkSession, store: str) -> None:
    last = versions.commits(spark, store)[-1].number
    name = f"{last:09d}~{uuid.uuid4().hex[:12]}"
    ch.fold_changes(_summaries(spark, store)).write.parquet(f"{store}/bases/{name}")
    versions.touch(spark, f"{store}/bases/complete/{name}")


def apply_changes(spark: SparkSession, store: str, changes: DataFrame, batch_id: str,
                  start: DataFrame | None = None, applied: DataFrame | None = None) -> versions.Commit:
    """Add a batch of changes (and optional starting rows) to the store at ``store``.

    Nothing happens if the batch id was applied before. ``applied`` lists the source blocks that the batch covers.
    """
    def write(commit: versions.Commit) -> None:
        folder = f"{store}/batches/{commit.name}"
        rows = ch.change_rows(changes, revision=commit.number)
        if start is not None:
            rows = start.unionByName(rows)
        is_fill = F.col("table_name") == "order_fills"
        rows.where(is_fill).write.parquet(f"{folder}/fills")
        ch.fold_changes(rows.where(~is_fill)).write.parquet(f"{folder}/summaries")
        covers = applied if applied is not None else spark.createDataFrame([], _APPLIED)
        covers.write.parquet(f"{folder}/applied")

    commit = versions.apply_once(spark, store, batch_id, write)
    if commit.number - _newest_base(spark, store)[0] >= COMPACT_AFTER:
        _compact(spark, store)
    return commit


def read_snapshot(spark: SparkSession, store: str) -> DataFrame:
    """The serving tables after all complete batches: one row per (table_name, pk)."""
    done = versions.commits(spark, store)
    if not done:
        raise ValueError(f"no committed batch under {store}")
    fills = spark.read.schema(ch.STATE_SCHEMA).parquet(*[f"{store}/batches/{c.name}/fills" for c in done])
    return ch.snapshot_rows(fills.unionByName(_summaries(spark, store)))


def applied_blocks(spark: SparkSession, store: str) -> DataFrame:
    """Which blocks of which source (``logs``, ``block_headers``) the store already covers."""
    paths = [f"{store}/batches/{c.name}/applied" for c in versions.commits(spark, store)]
    return spark.read.schema(_APPLIED).parquet(*paths) if paths else spark.createDataFrame([], _APPLIED)


def last_applied_block(spark: SparkSession, store: str) -> int | None:
    """The highest source block that the store covers, or None."""
    return applied_blocks(spark, store).agg(F.max("block_number")).first()[0]


def serving_table_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The database change feed of the folder's logs and headers."""
    t = Tables(spark, folder)
    fills = materialize(spark, ingest_fills(t.logs(), t.contracts(), t.layouts()), "fills")
    return ch.table_changes(t.headers(), fills)


def apply_received_changes(spark: SparkSession, folder: str, store: str) -> None:
    """Start the store at ``store`` from the old fills export and apply the received change feed to it."""
    t = Tables(spark, folder)
    apply_changes(spark, store, t.sink_changes(), "sink_changes", start=ch.legacy_start_rows(t.legacy_fills()))


def apply_sink_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the received change feed into serving tables that start from the old fills export."""
    store = new_work_dir(spark, "serving_snapshot")
    apply_received_changes(spark, folder, store)
    return read_snapshot(spark, store)


def load_new_blocks(spark: SparkSession, folder: str, store: str, blocks_per_batch: int = BLOCKS_PER_BATCH) -> None:
    """Apply the blocks of the folder's logs and headers that the store doesn't cover yet.

    The store remembers the blocks of either table, not just the last one, so blocks may arrive late
    and headers before or after their logs. A block that is new in one table is computed again from
    both. Each run of blocks is committed by itself, so a load that was stopped goes on from there.
    """
    t = Tables(spark, folder)
    logs, headers = t.logs(), t.headers()
    arrived = logs.select(F.lit("logs").alias("source"), "block_number").unionByName(
        headers.select(F.lit("block_headers").alias("source"), F.col("number").alias("block_number"))).distinct()
    new = materialize(spark, arrived.join(applied_blocks(spark, store), ["source", "block_number"], "left_anti"), "new_blocks")
    run = F.floor(F.col("block_number") / F.lit(blocks_per_batch))
    runs = new.groupBy(run.alias("run")).agg(F.min("block_number").alias("lo"), F.max("block_number").alias("hi"))
    for r in runs.orderBy("run").collect():  # one row per run of blocks
        part = new.where(F.col("block_number").between(r.lo, r.hi))
        blocks = part.select("block_number").distinct()
        # The plain bounds reach the scan; the join then keeps the new blocks among them.
        new_logs = logs.where(F.col("block_number").between(r.lo, r.hi)).join(blocks, "block_number", "left_semi")
        new_headers = headers.where(F.col("number").between(r.lo, r.hi)).join(
            blocks.withColumnRenamed("block_number", "number"), "number", "left_semi")
        fills = materialize(spark, ingest_fills(new_logs, t.contracts(), t.layouts()), "fills")
        apply_changes(spark, store, ch.table_changes(new_headers, fills), f"load-{uuid.uuid4().hex}", applied=part)


def load_serving_tables(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the four serving tables from raw logs and headers into a store, resuming where earlier loads stopped."""
    store = store or new_work_dir(spark, "serving_snapshot")
    load_new_blocks(spark, folder, store)
    return read_snapshot(spark, store)

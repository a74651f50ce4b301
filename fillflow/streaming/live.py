"""Live forms of the batch jobs over a stream of nested blocks.

Blocks are read as a file stream with the declared block schema. A block that
arrives twice is dropped by a keyed ``dropDuplicates`` on its number, whose
state lives in the checkpoint (use the RocksDB state store at scale); a late
block is processed in full whenever it arrives. Each block arrives as one row,
so all of its fills are in one micro-batch, which lets per-block results
(block statistics, per-block change collapsing) be computed batch by batch.

Sinks are exactly-once across stops and restarts:

* fills and matches go to a file sink, whose commit log is part of the
  checkpoint;
* per-batch results (state changes, block statistics, change feeds) are
  written by ``foreachBatch`` to a folder named for the batch id, replacing a
  partial earlier attempt of the same batch;
* stored rollups and serving tables grow through stores that ignore a batch id
  they have already applied; a batch rewrites only the months of a rollup that it touches.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillflow import schemas
from fillflow.functions.buckets import month_of
from fillflow.operators import changes as ch
from fillflow.operators import rollups as ru
from fillflow.operators import state as st
from fillflow.operators.fills import ingest_fills, ingest_matches
from fillflow.plans import versions
from fillflow.plans.serving import apply_changes
from fillflow.plans.storage import fold_rollup_batch
from fillflow.session import new_work_dir
from fillflow.sources.blocks import block_logs


def read_block_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Blocks arriving as Parquet files under ``source`` (a folder or glob), one row per block."""
    reader = spark.readStream.schema(schemas.BLOCKS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def distinct_block_stream(blocks: DataFrame) -> DataFrame:
    """The stream with each block number kept once, whenever its copies arrive."""
    return blocks.dropDuplicates(["number"])


def stream_fills(blocks: DataFrame, contracts: DataFrame, layouts: DataFrame) -> DataFrame:
    """Fills decoded continuously from a (de-duplicated) block stream."""
    return ingest_fills(block_logs(blocks), contracts, layouts, dedupe=False)


def stream_matches(blocks: DataFrame, contracts: DataFrame, layouts: DataFrame) -> DataFrame:
    """Match summaries decoded continuously from a (de-duplicated) block stream."""
    return ingest_matches(block_logs(blocks), contracts, layouts, dedupe=False)


def block_headers_of(blocks: DataFrame) -> DataFrame:
    """The blocks themselves in the shape of block headers."""
    return blocks.select(
        F.col("number"), F.lower(F.hex("hash")).alias("hash"),
        F.timestamp_seconds("timestamp_seconds").alias("timestamp"),
        F.lit(None).cast("bigint").alias("gas_used"),
    )


# ------------------------------------------------------------------ runners


def run_available(query_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (one run of a scheduled stream)."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def append_to_table(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append a stream to a Parquet table, exactly once across restarts."""
    run_available(stream.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint)


def per_batch(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Run ``handle(batch, batch_id)`` for every micro-batch of ``stream``."""
    run_available(stream.writeStream.foreachBatch(handle), checkpoint)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``folder/batch=<id>``, replacing an earlier attempt of the batch."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id:09d}")


# --------------------------------------------------------------- live jobs


def fills_job(spark: SparkSession, source: str, contracts: DataFrame, layouts: DataFrame,
              table: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Append the fills of newly arrived blocks to ``table``."""
    blocks = distinct_block_stream(read_block_stream(spark, source, files_per_batch))
    append_to_table(stream_fills(blocks, contracts, layouts), table, checkpoint)


def matches_job(spark: SparkSession, source: str, contracts: DataFrame, layouts: DataFrame,
                table: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Append the match summaries of newly arrived blocks to ``table``."""
    blocks = distinct_block_stream(read_block_stream(spark, source, files_per_batch))
    append_to_table(stream_matches(blocks, contracts, layouts), table, checkpoint)


def latest_state_job(spark: SparkSession, source: str, contracts: DataFrame, layouts: DataFrame,
                     table: str, checkpoint: str, kind: str, files_per_batch: int | None = None) -> None:
    """Keep the latest market (``kind='market'``) or trader store record per key.

    A streaming ``max_by`` aggregation holds one row per key in the state store, with the time of the
    batch that brought it. Update mode emits every key that a batch touches; only those whose record
    came with this very batch have changed, and their rows are written per batch id. ``current_timestamp``
    is one instant per batch, and the same one when a batch is repeated after a crash.
    """
    blocks = distinct_block_stream(read_block_stream(spark, source, files_per_batch))
    fills = stream_fills(blocks, contracts, layouts)
    if kind == "market":
        updates, columns, order = st.market_updates(fills), st.MARKET_COLUMNS, ["last_updated_block", "ordinal"]
    else:
        updates, columns, order = st.trader_updates(fills), st.TRADER_COLUMNS, ["block_number", "ordinal", "leg"]
    record = F.struct(*[F.col(c) for c in columns], "_arrived")
    latest = (updates.withColumn("_arrived", F.current_timestamp()).groupBy("id").agg(F.max_by(record, F.struct(*order)).alias("_r"))
              .where(F.col("_r._arrived") == F.current_timestamp()).select(*[f"_r.{c}" for c in columns]))
    run_available(
        latest.writeStream.outputMode("update").foreachBatch(lambda df, i: write_batch(df, table, i)),
        checkpoint)


def read_latest_state(spark: SparkSession, table: str, kind: str) -> DataFrame:
    """The current state from the per-batch emissions: the newest emitted row per key."""
    emitted = spark.read.parquet(table)
    if kind == "market":
        return st.latest_by(emitted, "id", ["last_updated_block", "ordinal"], st.MARKET_COLUMNS)
    return st.latest_by(emitted, "id", ["block_number", "ordinal", "leg"], st.TRADER_COLUMNS)


def batch_fills(batch_blocks: DataFrame, contracts: DataFrame, layouts: DataFrame) -> DataFrame:
    """The fills of one micro-batch of blocks."""
    return ingest_fills(block_logs(batch_blocks), contracts, layouts, dedupe=False)


@contextmanager
def _written(spark: SparkSession, df: DataFrame, name: str):
    """``df`` written once and read back; the written table is removed when the work on it is done.

    Writing also consumes the micro-batch. A batch replayed after a crash has to be consumed even
    if its result is already stored, or the stream cannot commit its state.
    """
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        versions.remove(spark, path)


@contextmanager
def _batch_inputs(spark: SparkSession, batch: DataFrame, contracts: DataFrame, layouts: DataFrame):
    """A micro-batch's headers and fills, each written once so later steps reuse them."""
    with _written(spark, block_headers_of(batch), "batch_headers") as headers:
        with _written(spark, batch_fills(batch, contracts, layouts), "batch_fills") as fills:
            yield headers, fills


def block_stats_job(spark: SparkSession, source: str, contracts: DataFrame, layouts: DataFrame,
                    table: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Platform statistics for every arriving block, zeros for blocks without fills."""
    blocks = distinct_block_stream(read_block_stream(spark, source, files_per_batch))

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _batch_inputs(spark, batch, contracts, layouts) as (headers, fills):
            write_batch(st.block_stats_dense(headers, fills), table, batch_id)

    per_batch(blocks, checkpoint, handle)


def rollup_job(spark: SparkSession, source: str, contracts: DataFrame, layouts: DataFrame,
               store: str, checkpoint: str, grain: str, files_per_batch: int | None = None) -> None:
    """Fold each batch's hourly (``grain='hour'``) or daily rollup into the stored rollup.

    Late blocks count whenever they arrive, because nothing is windowed by a watermark.
    """
    blocks = distinct_block_stream(read_block_stream(spark, source, files_per_batch))

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _written(spark, batch_fills(batch, contracts, layouts), "batch_fills") as fills:
            fold_rollup_batch(spark, store, fills, f"batch-{batch_id}", grain)

    per_batch(blocks, checkpoint, handle)


def unique_traders_job(spark: SparkSession, source: str, contracts: DataFrame, layouts: DataFrame,
                       store: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Fold each batch's distinct-trader sketches into the stored sketches."""
    blocks = distinct_block_stream(read_block_stream(spark, source, files_per_batch))
    keys = ["hour", "market_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _written(spark, ru.hourly_trader_sketches(batch_fills(batch, contracts, layouts)), "sketches") as sketches:
            versions.fold_months(spark, store, f"batch-{batch_id}", sketches, month_of(F.col("hour")),
                                 lambda rows: ru.merge_trader_sketches(rows, keys))

    per_batch(blocks, checkpoint, handle)


def table_changes_job(spark: SparkSession, source: str, contracts: DataFrame, layouts: DataFrame,
                      table: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Emit the serving change feed of each batch of blocks, each key's changes in block order.

    Changes are dealt out by ranges of key and place, so a busy key spans several files, in order.
    """
    order = ["table_name", "pk", "block_number", "ordinal"]
    blocks = distinct_block_stream(read_block_stream(spark, source, files_per_batch))

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _batch_inputs(spark, batch, contracts, layouts) as (headers, fills):
            changes = ch.table_changes(headers, fills)
            write_batch(changes.repartitionByRange(*order).sortWithinPartitions(*order), table, batch_id)

    per_batch(blocks, checkpoint, handle)


def serving_tables_job(spark: SparkSession, source: str, contracts: DataFrame, layouts: DataFrame,
                       store: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Apply each batch's change feed to the serving snapshot, idempotently by batch id."""
    blocks = distinct_block_stream(read_block_stream(spark, source, files_per_batch))

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _batch_inputs(spark, batch, contracts, layouts) as (headers, fills):
            apply_changes(spark, store, ch.table_changes(headers, fills), f"batch-{batch_id}")

    per_batch(blocks, checkpoint, handle)

"""Serving tables don't depend on how their sources arrive, and a batch writes only its own rows."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from fillflow import schemas
from fillflow.operators import changes as ch
from fillflow.operators.fills import ingest_fills
from fillflow.plans import migration, serving, versions
from fillflow.session import new_work_dir
from fillflow.sources.blocks import flatten_block_logs
from fillflow.sources.tables import Tables
from fillflow.streaming.live import block_headers_of


def rows(df):
    return {(r.table_name, r.pk): (r.last_block, r.fields) for r in df.collect()}


@pytest.fixture(scope="module")
def arrivals(spark, smallest, tmp_path_factory):
    """A folder whose logs and headers arrive in three parts each, out of step and out of order."""
    folder = tmp_path_factory.mktemp("arrivals")
    for name in ("exchange_contracts", "event_layouts"):
        shutil.copy(os.path.join(smallest, f"{name}.parquet"), folder)
    t = Tables(spark, smallest)

    def arrive(step: int) -> str:
        logs, headers = ((1, 2), (0,)), ((0,), (1, 2))  # headers of some blocks come after their logs, others before
        third = F.pmod(F.xxhash64("n"), F.lit(3))
        t.logs().withColumn("n", F.col("block_number")).where(third.isin(*logs[step])).drop("n").write.mode("append").parquet(f"{folder}/logs.parquet")
        t.headers().withColumn("n", F.col("number")).where(third.isin(*headers[step])).drop("n").write.mode("append").parquet(f"{folder}/block_headers.parquet")
        return str(folder)

    return arrive


def test_logs_and_headers_may_arrive_in_any_order(spark, smallest, arrivals):
    store = new_work_dir(spark, "test_arrivals")
    for step in (0, 1):
        got = rows(serving.load_serving_tables(spark, arrivals(step), store=store))
    assert got == rows(serving.load_serving_tables(spark, smallest))
    t, covered = Tables(spark, smallest), serving.applied_blocks(spark, store).groupBy("source").agg(F.count_distinct("block_number"))
    assert dict(map(tuple, covered.collect())) == {
        "logs": t.logs().select("block_number").distinct().count(), "block_headers": t.headers().select("number").distinct().count()}


def test_compaction_keeps_rows_and_rewrites_no_fills(spark, monkeypatch):
    # Made-up changes: one fill and one change of the same market a batch.
    monkeypatch.setattr(serving, "COMPACT_AFTER", 3)
    store = new_work_dir(spark, "test_compaction")
    for i in range(7):
        changes = [(i, 1, None, "order_fills", f"f{i}", "create", {"fee": str(i)}),
                   (i, 1, None, "market_orderbooks", "condition_0", "update", {"trades_quantity": str(i), f"only_{i}": "1.50"})]
        serving.apply_changes(spark, store, spark.createDataFrame(changes, schemas.CHANGES), f"b{i}")
    got = rows(serving.read_snapshot(spark, store))
    assert {k: v for k, v in got.items() if k[0] == "order_fills"} == {("order_fills", f"f{i}"): (i, {"fee": str(i)}) for i in range(7)}
    assert got["market_orderbooks", "condition_0"] == (6, {"trades_quantity": "6"} | {f"only_{i}": "1.5" for i in range(7)})
    stored = [spark.read.parquet(f"{store}/batches/{c.name}/fills").count() for c in versions.commits(spark, store)]
    assert stored == [1] * 7 and serving._newest_base(spark, store)[0] == 6


def test_migration_goes_on_after_a_stop(spark, smallest, monkeypatch):
    store = new_work_dir(spark, "test_migration")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    for step in ("load_new_blocks", "ingest_fills"):
        with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
            m.setattr(serving, step, stop)
            migration.migrate_serving_database(spark, smallest, store=store)
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(migration, "serving_tables_job", stop)
        migration.migrate_serving_database(spark, smallest, store=store)
    got = rows(migration.migrate_serving_database(spark, smallest, store=store))
    assert rows(migration.migrate_serving_database(spark, smallest, store=store)) == got

    t = Tables(spark, smallest)
    single = new_work_dir(spark, "test_migration")
    blocks = t.blocks().dropDuplicates(["number"])
    feeds = [t.sink_changes(), ch.table_changes(t.headers(), ingest_fills(t.logs(), t.contracts(), t.layouts())),
             ch.table_changes(block_headers_of(blocks), ingest_fills(flatten_block_logs(blocks), t.contracts(), t.layouts()))]
    everything = feeds[0].unionByName(feeds[1]).unionByName(feeds[2])
    serving.apply_changes(spark, single, everything, "all", start=ch.legacy_start_rows(t.legacy_fills()))
    assert got == rows(serving.read_snapshot(spark, single))
    assert len([k for k in got if k[0] == "global_stats"]) == 1


def test_snapshot_deals_its_rows_once(spark):
    # Made-up changes: two of one market that set different fields.
    changes = [(i, 1, None, "market_orderbooks", "condition_0", "update", {f"only_{i}": str(i)}) for i in range(2)]
    store = new_work_dir(spark, "test_snapshot")
    serving.apply_changes(spark, store, spark.createDataFrame(changes, schemas.CHANGES), "b")
    snapshot = serving.read_snapshot(spark, store)
    assert snapshot._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert rows(snapshot) == {("market_orderbooks", "condition_0"): (1, {"only_0": "0", "only_1": "1"})}

"""Merged rollups equal full rollups, sketches stay within bounds, serving folds are idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fillflow.operators import changes as ch
from fillflow.operators import rollups as ru
from fillflow.operators.fills import ingest_fills
from fillflow.plans import versions
from fillflow.plans.serving import apply_changes, read_snapshot
from fillflow.plans.storage import incremental_rollup
from fillflow.session import new_work_dir
from fillflow.sources.tables import Tables


@pytest.fixture(scope="module")
def fills(spark, smallest):
    t = Tables(spark, smallest)
    return ingest_fills(t.logs(), t.contracts(), t.layouts()).cache()


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("splits", [[84_902_353], [84_700_000, 84_900_000, 85_000_000], []])
def test_merged_hourly_equals_full(spark, fills, splits):
    store = new_work_dir(spark, "test_hourly")
    merged = incremental_rollup(spark, fills, store, splits, "hour").select(*ru.HOURLY_COLUMNS)
    assert _rows(merged) == _rows(ru.hourly_volume(fills))


def test_merged_daily_equals_full_and_replay_is_noop(spark, fills):
    store = new_work_dir(spark, "test_daily")
    merged = ru.finish_daily(incremental_rollup(spark, fills, store, [84_800_000], "day"))
    assert _rows(merged) == _rows(ru.daily_volume(fills))
    before = versions.commits(spark, store)
    incremental_rollup(spark, fills, store, [84_800_000], "day")
    assert versions.commits(spark, store) == before


def test_sketches_within_bound_and_mergeable(spark, fills):
    approx = {(r.hour, r.market_id): (r.unique_makers, r.unique_takers)
              for r in ru.hourly_unique_traders(fills).collect()}
    exact = {(r.hour, r.market_id): (r.unique_makers, r.unique_takers)
             for r in ru.hourly_unique_traders_exact(fills).collect()}
    assert approx.keys() == exact.keys()
    for k, (em, et) in exact.items():
        for est, true in zip(approx[k], (em, et)):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)
    merged = ru.estimate_traders(
        ru.merge_trader_sketches(ru.hourly_trader_sketches(fills).withColumn("all", F.lit(1)), ["all"]), ["all"]
    ).first()
    true_makers = fills.select("maker").distinct().count()
    assert abs(merged.unique_makers - true_makers) <= max(1, 0.05 * true_makers)


def test_serving_fold_is_idempotent_and_ordered(spark):
    # Made-up change rows for one market key, arriving in two batches out of block order.
    rows = [
        (10, 5, None, "market_orderbooks", "condition_1", "update", {"trades_quantity": "1", "mid_price": "0.500"}),
        (12, 1, None, "market_orderbooks", "condition_1", "update", {"mid_price": "0.7"}),
        (11, 9, None, "market_orderbooks", "condition_1", "update", {"mid_price": "0.6", "total_fees": "3"}),
    ]
    from fillflow import schemas

    late = spark.createDataFrame(rows[:2], schemas.CHANGES)
    early = spark.createDataFrame(rows[2:], schemas.CHANGES)
    store = new_work_dir(spark, "test_serving")
    apply_changes(spark, store, late, "b1")
    apply_changes(spark, store, early, "b2")
    apply_changes(spark, store, early, "b2")
    snap = read_snapshot(spark, store).first()
    assert snap.last_block == 12
    assert snap.fields == {"trades_quantity": "1", "mid_price": "0.7", "total_fees": "3"}
    assert [c.batch_id for c in versions.commits(spark, store)] == ["b1", "b2"]


def test_change_feed_shape(spark, smallest, fills):
    t = Tables(spark, smallest)
    feed = ch.table_changes(t.headers(), fills)
    counts = {r.table_name: r["count"] for r in feed.groupBy("table_name").count().collect()}
    assert counts["order_fills"] == fills.count()
    assert counts["global_stats"] == t.headers().select("number").distinct().count()
    per_key = feed.groupBy("block_number", "table_name", "pk").count().where(
        (F.col("count") > 1) & (F.col("table_name") != "order_fills"))
    assert per_key.count() == 0
    fill_fields = feed.where(F.col("table_name") == "order_fills").select(F.size("fields").alias("n")).distinct()
    assert [r.n for r in fill_fields.collect()] == [17]


def test_load_resumes_and_rerun_changes_nothing(spark, smallest):
    from fillflow.plans import serving

    store = new_work_dir(spark, "test_load")
    first = _rows(serving.load_serving_tables(spark, smallest, store=store))
    before = versions.commits(spark, store)
    again = _rows(serving.load_serving_tables(spark, smallest, store=store))
    assert again == first
    assert versions.commits(spark, store) == before
    newest = Tables(spark, smallest).headers().agg(F.max("number")).first()[0]
    assert serving.last_applied_block(spark, store) == newest

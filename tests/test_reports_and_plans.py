"""Ranked reports, lookups and the physical plans of the hot paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fillflow.operators import reports as rp
from fillflow.operators.fills import ingest_fills
from fillflow.sources.tables import Tables, block_range_scan

AS_OF = "2026-04-12 00:00:00"


@pytest.fixture(scope="module")
def fills(spark, smallest):
    t = Tables(spark, smallest)
    return ingest_fills(t.logs(), t.contracts(), t.layouts()).cache()


def test_ranked_breaks_ties_on_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "id string, v int")
    rows = rp.ranked(df, [F.col("v").desc(), F.col("id").asc()], 3, ["id", "v"]).collect()
    assert [(r["rank"], r.id) for r in rows] == [(1, "c"), (2, "a"), (3, "b")]


def test_recent_large_trades_threshold_is_strict(spark, fills):
    some = fills.orderBy(F.col("taker_amount_filled").desc()).first()
    amount = int(some.taker_amount_filled)
    got = rp.recent_large_trades(fills, threshold=amount, n=1000).collect()
    assert all(int(r.taker_amount_filled) > amount for r in got)
    assert rp.recent_large_trades(fills, threshold=amount - 1, n=1000).count() >= 1


def test_fill_lookup_is_case_blind_and_builder_zero_matches_nothing(spark, fills):
    maker = fills.first().maker
    want = fills.where(F.col("maker") == maker).count()
    assert rp.fill_lookup(fills, maker="0x" + maker.upper()).count() == want
    assert rp.fill_lookup(fills, builder="").count() == 0
    assert rp.fill_lookup(fills, builder="0" * 64).count() == 0


def test_block_range_scan_pushes_the_range_to_parquet(spark, smallest):
    df = block_range_scan(spark, f"{smallest}/logs.parquet", 84_900_000, 400_000)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(block_number,84900000)" in plan


def test_ingest_plan_has_no_python_and_prunes_columns(spark, smallest):
    t = Tables(spark, smallest)
    plan = ingest_fills(t.logs(), t.contracts(), t.layouts())._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastHashJoin" in plan
    assert "block_hash" not in plan.split("ReadSchema")[1].split("\n")[0]

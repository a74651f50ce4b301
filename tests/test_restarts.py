"""Streams restart after a crash between storing a batch and committing it."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fillflow.operators import rollups as ru
from fillflow.plans import jobs, versions
from fillflow.session import new_work_dir
from fillflow.sources.tables import Tables
from fillflow.streaming import live


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("kind", ["hour", "day", "traders"])
def test_rollup_stream_restarts_after_a_lost_commit(spark, smallest, tmp_path, kind):
    t = Tables(spark, smallest)
    source, checkpoint = str(tmp_path / "blocks"), str(tmp_path / "checkpoint")
    store = new_work_dir(spark, "test_restart")
    t.blocks().limit(200).write.parquet(source)

    def run():
        common = (spark, source, t.contracts(), t.layouts(), store, checkpoint)
        live.unique_traders_job(*common) if kind == "traders" else live.rollup_job(*common, kind)

    def stored():
        table = versions.read_months(spark, store)
        return _rows(ru.estimate_traders(table, ["hour", "market_id"]) if kind == "traders" else table)

    run()
    before = stored()
    assert before
    commits = tmp_path / "checkpoint" / "commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)
    run()
    assert stored() == before


def test_snapshot_up_to_a_block(spark, smallest):
    fills = jobs.fills_of(spark, smallest)
    middle = fills.agg(F.percentile_approx("block_number", 0.5)).first()[0]
    row = jobs.analytics_snapshot(spark, smallest, as_of_block=middle).first()
    assert row.trades_quantity == fills.where(F.col("block_number") <= middle).count()

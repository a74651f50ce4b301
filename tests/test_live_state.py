"""Live state emits only keys whose record changed, and change feeds keep each key's block order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fillflow.operators import state as st
from fillflow.operators.fills import ingest_fills
from fillflow.sources.blocks import flatten_block_logs
from fillflow.sources.tables import Tables
from fillflow.streaming import live


@pytest.mark.parametrize("kind", ["market", "trader"])
def test_late_blocks_emit_only_new_latest_records(spark, smallest, tmp_path, kind):
    t = Tables(spark, smallest)
    source, table, checkpoint = (str(tmp_path / n) for n in ("blocks", "state", "checkpoint"))
    middle = t.blocks().agg(F.percentile_approx("number", 0.5)).first()[0]
    late = F.col("number") <= middle
    for part in (~late, late):
        t.blocks().where(part).write.mode("append").parquet(source)
        live.latest_state_job(spark, source, t.contracts(), t.layouts(), table, checkpoint, kind)
    place = "last_updated_block" if kind == "market" else "block_number"
    emitted = spark.read.parquet(table).select("id", F.col(place).alias("block"), "batch").collect()
    batches = sorted({r.batch for r in emitted})
    assert len(batches) == 2
    before = {r.id for r in emitted if r.batch == batches[0]}
    after = [r for r in emitted if r.batch == batches[1]]
    assert after and not before & {r.id for r in after} and all(r.block <= middle for r in after)
    fills = ingest_fills(flatten_block_logs(t.blocks()), t.contracts(), t.layouts())
    want = st.market_latest(fills) if kind == "market" else st.trader_latest(fills)
    got = live.read_latest_state(spark, table, kind).select(*want.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_change_feed_keeps_block_order(spark, smallest, tmp_path):
    t = Tables(spark, smallest)
    source, table, checkpoint = (str(tmp_path / n) for n in ("blocks", "changes", "checkpoint"))
    t.blocks().write.parquet(source)
    live.table_changes_job(spark, source, t.contracts(), t.layouts(), table, checkpoint)
    rows = spark.read.parquet(table).select(
        F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("row"), "table_name", "pk", "block_number", "ordinal").collect()
    rows.sort(key=lambda r: (r["file"], r["row"]))
    places = [(r.table_name, r.pk, r.block_number, r.ordinal) for r in rows]
    assert places and places == sorted(places)

"""Hand-worked cases of decoded logs, block envelopes, the trader leaderboard and reloaded analytics tables."""

from __future__ import annotations

from fillflow.operators import reports, state
from fillflow.operators.exchange import decoded_logs
from fillflow.operators.fills import ingest_fills
from fillflow.plans.storage import reload_analytics
from fillflow.session import new_work_dir

from builders import CTF_V1, CTF_V2, FILL_V1, V2_START, frames, utc, v1_fill, v2_fill

A, B = "0a" * 20, "0b" * 20
NOON = utc(2026, 4, 10, 12)


def h(n: int) -> str:
    return format(n, "064x")


def test_decoded_logs_split_fields_and_skip_others(spark):
    first = v1_fill(V2_START, NOON, 1, CTF_V1, h(1), A, B, 0, 2**200, 40, 100, 3)
    early = v2_fill(V2_START - 1, NOON, 2, CTF_V2, h(2), A, B, 0, 7, 1, 1, 0)
    short = (*first[:4], 3, CTF_V1, [FILL_V1, h(1)], first[7])
    coded = v2_fill(V2_START, NOON, 4, CTF_V2, h(4), B, A, 1, 7, 5, 6, 0, builder=9)
    rows = {r.ordinal: r for r in decoded_logs(*frames(spark, [first, first, early, short, coded])[:3]).collect()}
    assert set(rows) == {1, 4}
    assert (rows[1].maker, rows[1].taker_asset_id, int(rows[1].fee), rows[1].side) == (A, str(2**200), 3, None)
    assert (rows[4].side, rows[4].token_id, rows[4].builder, rows[4].maker_asset_id) == (1, "7", h(9), None)


def test_block_envelopes_order_fills_and_keep_empty_blocks(spark):
    logs = [v1_fill(10 + V2_START, NOON, o, CTF_V1, h(o), A, B, 0, 7, o, 10, 0) for o in (9, 2, 5)]
    headers = [(10 + V2_START, "01" * 32, NOON, 1), (11 + V2_START, "02" * 32, NOON, None), (11 + V2_START, "02" * 32, NOON, None)]
    logs_df, contracts, layouts, headers_df = frames(spark, logs, headers)
    rows = {r.block_number: [f.ordinal for f in r.fills] for r in state.block_envelopes(headers_df, ingest_fills(logs_df, contracts, layouts)).collect()}
    assert rows == {10 + V2_START: [2, 5, 9], 11 + V2_START: []}


def test_leaderboard_takes_the_newest_version(spark):
    versions = [("a", 1, True, 900), ("a", 2, True, 50), ("b", 1, True, 70), ("b", 2, False, 70), ("c", 1, True, 50), ("d", 1, True, 60)]
    rows = spark.createDataFrame(versions, "id string, version long, is_active boolean, volume long").selectExpr(
        "*", "cast(volume AS decimal(38,0)) AS total_volume", "1L AS trades_quantity", "cast(0 AS decimal(38,0)) AS total_fees")
    assert [(r.id, int(r.total_volume)) for r in reports.trader_leaderboard(rows, 2).orderBy("rank").collect()] == [("d", 60), ("a", 50)]


def test_second_load_of_analytics_replaces_rows(spark):
    store = new_work_dir(spark, "test_analytics")
    reload_analytics(spark, store, spark.createDataFrame([("a", 1), ("b", 1)], "id string, n long"))
    now = reload_analytics(spark, store, spark.createDataFrame([("a", 5), ("c", 2)], "id string, n long"))
    assert {r.id: r.n for r in now.collect()} == {"a": 5, "b": 1, "c": 2}

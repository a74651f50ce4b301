"""Decoding of the test tables (including the one with nulls and repeats) agrees with a plain-Python decoder."""

from __future__ import annotations

import os

import pytest

from fillflow.operators import exchange as ex
from fillflow.operators import fills as fl
from fillflow.sources.tables import Tables

import reference_decoder


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def decoded(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.exists(os.path.join(folder, "logs.parquet")):
        pytest.skip(f"no {request.param} tables")
    t = Tables(spark, folder)
    fills = fl.ingest_fills(t.logs(), t.contracts(), t.layouts()).collect()
    matches = fl.ingest_matches(t.logs(), t.contracts(), t.layouts()).collect()
    rejected = ex.rejected_exchange_logs(t.logs(), t.contracts(), t.layouts()).collect()
    return fills, matches, rejected, reference_decoder.decode(folder)


def _key(r):
    return (r["block_number"], r["ordinal"])


def _plain(row):
    d = row.asDict()
    for k in ("maker_amount_filled", "taker_amount_filled", "fee"):
        if k in d and d[k] is not None:
            d[k] = int(d[k])
    return d


def test_fills_match(decoded):
    fills, _, _, (ref_fills, _, _) = decoded
    got = {_key(r): _plain(r) for r in fills}
    want = {_key(r): r for r in ref_fills}
    assert len(fills) == len(got), "a (block_number, ordinal) appears twice"
    assert got.keys() == want.keys()
    for k, w in want.items():
        for col, value in w.items():
            if col == "timestamp":
                g = got[k][col]
                assert (g is None) == (value is None)
                if g is not None:
                    assert int(g.timestamp()) == int(value.timestamp())
            else:
                assert got[k][col] == value, (k, col)


def test_matches_match(decoded):
    _, matches, _, (_, ref_matches, _) = decoded
    got = {_key(r): _plain(r) for r in matches}
    want = {_key(r): r for r in ref_matches}
    assert got.keys() == want.keys()
    for k, w in want.items():
        for col, value in w.items():
            if col != "timestamp":
                assert got[k][col] == value, (k, col)


def test_rejected_reasons(decoded):
    _, _, rejected, (_, _, ref_rejected) = decoded
    assert {(r.block_number, r.ordinal): r.reason for r in rejected} == dict(ref_rejected)

"""256-bit words, exact ratios and text forms agree with Python integers and decimals."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, getcontext

import pytest
from pyspark.sql import functions as F

from fillflow.functions.decimals import Ratio
from fillflow.functions import decimals as D
from fillflow.functions import hexcodec as H

getcontext().prec = 120


def test_uint256_text_matches_python(spark):
    rng = random.Random(7)
    values = [0, 1, 2**64 - 1, 2**64, 2**128, 10**76 + 5, 2**256 - 1]
    values += [rng.getrandbits(rng.choice([8, 63, 64, 65, 127, 128, 200, 255, 256])) for _ in range(400)]
    df = spark.createDataFrame([(format(v, "064x"),) for v in values], "w string")
    got = [r.t for r in df.select(H.uint256_text("w").alias("t")).collect()]
    assert got == [str(v) for v in values]


def test_amount_exact_below_limit_and_null_for_partial_words(spark):
    values = [0, 7, 10**21, 10**21 + 1, 2**100, 10**38 - 1]
    rows = [(format(v, "064x"),) for v in values] + [("",), ("abc",), (None,)]
    df = spark.createDataFrame(rows, "w string")
    got = [r.a for r in df.select(H.uint256_amount(F.col("w"), F.lit("test")).alias("a")).collect()]
    assert [int(x) for x in got[:6]] == values
    assert got[6:] == [None, None, None]


def test_amount_of_ten_to_38_fails_clearly(spark):
    df = spark.createDataFrame([(format(10**38, "064x"),)], "w string")
    with pytest.raises(Exception, match="10\\^38"):
        df.select(H.uint256_amount(F.col("w"), F.lit("fee"))).collect()


def _expected(a, b):
    if b == 0:
        return Decimal(0)
    return (Decimal(a) / Decimal(b)).quantize(Decimal("1e-18"), rounding=ROUND_HALF_UP)


def test_ratio_half_up_at_18_places(spark):
    rng = random.Random(11)
    pairs = [(40, 100), (100, 60), (10, 0), (2, 3), (1, 7), (10**25, 3), (7 * 10**22, 10**21 + 7),
             (5, 10**28 + 1), (123456789, 987654321987654321987)]
    pairs += [(rng.randrange(0, 10 ** rng.randint(1, 25)), rng.randrange(1, 10 ** rng.randint(1, 28)))
              for _ in range(400)]
    df = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "a string, b string").select(
        F.col("a").cast("decimal(38,0)").alias("a"), F.col("b").cast("decimal(38,0)").alias("b"))
    r = D.Ratio(F.col("a"), F.col("b"))
    for row, (a, b) in zip(df.select(r.text().alias("t"), r.value().alias("v")).collect(), pairs):
        exp = _expected(a, b)
        assert Decimal(row.t) == exp
        assert row.v == (exp if exp < 10**20 else None)


def test_scaled_and_plain_text(spark):
    df = spark.createDataFrame([("1234567",), ("0",), ("400",)], "a string").select(
        F.col("a").cast("decimal(38,0)").alias("a"))
    got = [r.s for r in df.select(D.scaled(F.col("a")).alias("s")).collect()]
    assert got == [Decimal("0.000000000001234567"), Decimal(0), Decimal("0.0000000000000004")]
    text = spark.createDataFrame([("0.400",), ("3.0",), ("100",), ("12.5000",), ("abc",)], "s string")
    assert [r.p for r in text.select(D.plain_text_of_text(F.col("s")).alias("p")).collect()] == [
        "0.4", "3", "100", "12.5", "abc"]


def test_bare_hex(spark):
    df = spark.createDataFrame([("0xABcd",), ("abcd",), ("0XFF",), (None,)], "h string")
    assert [r.b for r in df.select(H.bare_hex(F.col("h")).alias("b")).collect()] == ["abcd", "abcd", "ff", None]


def test_ratio_of_the_largest_amounts(spark):
    top = 10**38 - 1
    pairs = [(10**30, 2 * 10**29), (top, 1), (top, 3), (1, top), (10**37, top), (top - 1, top), (2 * 10**37, 3 * 10**37)]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in pairs], "a decimal(38,0), b decimal(38,0)")
    for (a, b), row in zip(pairs, df.select(Ratio(F.col("a"), F.col("b")).text().alias("t")).collect()):
        units = (2 * a * 10**18 + b) // (2 * b)
        assert row.t == f"{units // 10**18}.{units % 10**18:018d}"

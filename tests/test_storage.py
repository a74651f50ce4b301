"""Stored tables: JDBC export round trip and point lookups served by the Parquet scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from fillflow.operators import reports as rp
from fillflow.operators import state as st
from fillflow.plans import storage
from fillflow.plans.jobs import fills_of
from fillflow.session import new_work_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_jdbc_export_is_exact_and_replaces(spark, smallest):
    url = "jdbc:derby:memory:fillflow_test;create=true"
    first = storage.jdbc_export(spark, smallest, url=url)
    second = storage.jdbc_export(spark, smallest, url=url)
    want = st.market_latest(fills_of(spark, smallest)).select(*first.columns)
    assert _rows(first) == _rows(want)
    assert _rows(second) == _rows(want)


def test_lookup_on_stored_fills_is_pushed_to_the_scan(spark, smallest):
    path = storage.write_fills_by_month(spark, fills_of(spark, smallest), new_work_dir(spark, "test_lookup"))
    stored = spark.read.parquet(path)
    maker = stored.groupBy("maker").count().orderBy(F.col("count").desc(), "maker").first().maker
    found = rp.fill_lookup(stored, maker="0x" + maker.upper())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(maker,{maker})" in plan
    assert found.count() == stored.where(F.col("maker") == maker).count()
    months = {r.month for r in stored.select("month").distinct().collect()}
    assert all(m is None or len(str(m)) == 6 for m in months)

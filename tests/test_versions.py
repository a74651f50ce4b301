"""Batches change only the months they touch, and commits keep their order past the padding of their numbers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fillflow.plans import versions


def test_commits_after_999999999_come_last(spark, tmp_path):
    for number in ("1000000000", "999999999"):
        versions.touch(spark, f"{tmp_path}/commits/{number}~a~b")
    assert versions.commits(spark, str(tmp_path))[-1].number == 1_000_000_000


def test_a_batch_leaves_other_months_alone(spark, tmp_path):
    store = str(tmp_path / "store")

    def fold(batch_id, *rows):
        new = spark.createDataFrame(rows, "month_of_row string, key string, n long")
        versions.fold_months(spark, store, batch_id, new, F.col("month_of_row"),
                             lambda r: r.groupBy("month_of_row", "key").agg(F.sum("n").alias("n")))

    def stored():
        return {(r.month_of_row, r.key): r.n for r in versions.read_months(spark, store).collect()}

    fold("empty")
    assert stored() == {}
    fold("first", ("202603", "a", 1), ("202604", "a", 2), (None, "a", 9))
    march = versions.month_parts(spark, store)["202603"]
    files = os.listdir(march)
    for _ in range(2):  # the second call is a replay
        fold("second", ("202604", "a", 5), ("202604", "b", 1))
    assert stored() == {("202603", "a"): 1, ("202604", "a"): 7, ("202604", "b"): 1, (None, "a"): 9}
    assert versions.month_parts(spark, store)["202603"] == march and os.listdir(march) == files
    # What a crashed batch left behind doesn't count.
    versions.touch(spark, f"{store}/months/202603~crashed")
    assert versions.month_parts(spark, store)["202603"] == march

"""Stores on plain folders that grow batch by batch, guarded by batch ids.

``commits`` below a store has one empty file per complete batch, named for its number, its folder and
its id. What a crashed batch wrote has no such file and is ignored, and a batch whose id is found
there is not applied again, so replays change nothing. A store has one writer at a time.

Tables that batches merge into, such as rollups, are kept by month (:func:`fold_months`): a batch writes
the months that it touches anew below ``parts/<name>`` and notes them under ``months``; the files of
other months stay as they are. Readers take the newest complete part of each month.

Paths go through the Hadoop file system API, so any store the cluster can
reach (HDFS, object stores, local disk) works the same.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def remove(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively; callers pass only folders they created in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def file_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files right below ``path``, sorted; none if it doesn't exist."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile()) if fs.exists(p) else []


class Commit(NamedTuple):
    number: int
    name: str
    batch_id: str


def commits(spark: SparkSession, store: str) -> list[Commit]:
    """The complete batches of a store in the order they were applied."""
    found = [name.split("~") for name in file_names(spark, f"{store}/commits")]
    return sorted(Commit(int(number), name, batch_id) for number, name, batch_id in found)


def apply_once(spark: SparkSession, store: str, batch_id: str, write: Callable[[Commit], None]) -> Commit:
    """Let ``write`` store a batch under the new commit's name, unless ``batch_id`` was applied before."""
    before = commits(spark, store)
    for commit in before:
        if commit.batch_id == quote(batch_id, safe=""):
            return commit
    commit = Commit(before[-1].number + 1 if before else 1, uuid.uuid4().hex[:12], quote(batch_id, safe=""))
    write(commit)
    touch(spark, f"{store}/commits/{commit.number:09d}~{commit.name}~{commit.batch_id}")
    return commit


# ------------------------------------------------------------ tables by month


def month_parts(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder that holds each month of the store's table."""
    complete = {c.name: c.number for c in commits(spark, store)}
    newest: dict[str, str] = {}
    for entry in file_names(spark, f"{store}/months"):
        month, name = entry.split("~")
        if name in complete and complete[name] >= complete.get(newest.get(month, ""), 0):
            newest[month] = name
    return {month: f"{store}/parts/{name}/month={month}" for month, name in newest.items()}


def read_months(spark: SparkSession, store: str) -> DataFrame:
    """The whole table of a store that :func:`fold_months` writes."""
    parts = month_parts(spark, store)
    if not parts:
        raise ValueError(f"no complete batch under {store}")
    return spark.read.parquet(*parts.values())


def fold_months(spark: SparkSession, store: str, batch_id: str, increment: DataFrame, month: Column,
                merge: Callable[[DataFrame], DataFrame]) -> Commit:
    """Merge ``increment`` into the months it has rows of; a batch id that was applied before changes nothing.

    ``merge`` combines stored and new rows of equal keys, and ``month`` gives a row's ``yyyyMM``; rows
    without one have a part of their own.
    """
    label = F.coalesce(month, F.lit("none")).alias("month")

    def write(commit: Commit) -> None:
        folder = f"{store}/parts/{commit.name}"
        increment.write.parquet(f"{folder}-new")
        new = spark.read.parquet(f"{folder}-new")
        months = [r.month for r in new.select(label).distinct().collect()]
        parts = month_parts(spark, store)
        stored = [parts[m] for m in months if m in parts]
        merged = merge(spark.read.parquet(*stored).unionByName(new) if stored else new)
        if months:
            merged.withColumn("month", label).write.partitionBy("month").parquet(folder)
        elif not parts:
            months = ["none"]
            merged.write.parquet(f"{folder}/month=none")  # no rows, but readers get the columns
        for m in months:
            touch(spark, f"{store}/months/{m}~{commit.name}")
        remove(spark, f"{folder}-new")

    return apply_once(spark, store, batch_id, write)

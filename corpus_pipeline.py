"""Prepare a text corpus for training: five stages over the documents table.

Every stage takes the documents that the one before it kept. Rows without an id are dropped by the
near-duplicate stage, which also leaves one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillflow.llm import contamination, hilbert, language, mixing, near_duplicates
from fillflow.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts and texts without letters."""
    found = language.identify(docs, "text", language.learn_languages(docs))
    return found.filter(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    kept = near_duplicates.near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = contamination.contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources get near their target weights."""
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    copies = mixing.whole_copies(mixing.mix_sources(sized, [3, 1, 2]))
    return docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put documents into 40 shards of equal length along a Hilbert curve over language, source and length."""
    sized = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)))
    return hilbert.shard_by_hilbert(sized, ["lang", "source", "size"], "doc_id", 40)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, folder), name)
    return docs

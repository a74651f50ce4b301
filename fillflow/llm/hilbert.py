"""Cut a table into files along a Hilbert curve over several metadata columns.

Rows close on the curve are close in every dimension, so each shard covers a small box of
the metadata space and a reader that filters on any of the dimensions skips most shards.
"""

from __future__ import annotations

from functools import reduce
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

CELL_BITS = 4


def hilbert_index(cells: Column, dims: int, bits: int) -> Column:
    """Position on the Hilbert curve of the cell whose coordinates are the array ``cells``.

    Each coordinate lies in ``[0, 2^bits)``. The coordinates are turned level by level from
    the coarsest bit down, Gray-coded, and their bits interleaved.
    """
    levels = [1 << b for b in range(bits - 1, 0, -1)]
    turns = F.array(*[F.struct(F.lit(q).alias("q"), F.lit(i).alias("i")) for q in levels for i in range(dims)])

    def turn(x: Column, step: Column) -> Column:
        below, own = step["q"] - 1, F.get(x, step["i"])
        upper = own.bitwiseAND(step["q"]) != 0
        flip = F.when(upper, below).otherwise(F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(below))
        moved = lambda f: F.transform(x, lambda v, j: F.when((j == 0) | ((j == step["i"]) & ~upper), v.bitwiseXOR(f)).otherwise(v))
        return _bind(flip, moved)

    def uncarried(gray: Column) -> Column:
        last = F.element_at(gray, -1)
        halves = F.array(*[F.lit(q) for q in levels or [0]])
        carry = F.aggregate(halves, F.lit(0), lambda t, q: F.when(last.bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t))
        return _bind(carry, lambda c: F.transform(gray, lambda v: v.bitwiseXOR(c)))

    def interleaved(axes: Column) -> Column:
        order = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("i")) for b in range(bits - 1, -1, -1) for i in range(dims)])
        return F.aggregate(order, F.lit(0).cast("long"), lambda h, s: h * 2 + (F.get(axes, s["i"]).bitwiseAND(s["bit"]) != 0).cast("long"))

    def gray_coded(axes: Column) -> Column:
        return F.array(*[reduce(Column.bitwiseXOR, [F.get(axes, F.lit(j)) for j in range(i + 1)]) for i in range(dims)])

    turned = F.aggregate(turns, cells, turn) if levels else cells
    return _bind(_bind(_bind(turned, gray_coded), uncarried), interleaved)


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _as_numbers(df: DataFrame, dims: list[str]) -> list[Column]:
    """Each dimension as a number in the order of its values; text by the six bytes after its common prefix."""
    texts = [c for c in dims if isinstance(df.schema[c].dataType, StringType)]
    ends = df.agg(*[f(c).alias(f"{f.__name__}_{i}") for i, c in enumerate(texts) for f in (F.min, F.max)]).first() if texts else None
    numbers = []
    for c in dims:
        if c not in texts:
            numbers.append(F.col(c).cast("double"))
            continue
        i = texts.index(c)
        shared = len(commonprefix([ends[f"min_{i}"] or "", ends[f"max_{i}"] or ""]).encode())
        six = F.substring(F.rpad(F.substring(F.encode(c, "UTF-8"), shared + 1, 6), 6, F.lit(b"\0")), 1, 6)
        numbers.append(F.conv(F.hex(six), 16, 10).cast("double"))
    return numbers


def _cells(df: DataFrame, numbers: list[Column], bits: int) -> Column:
    """Quantise every dimension at its own quantiles, so each slice of it holds about as many rows."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = df.agg(*[F.percentile_approx(n, shares, 1000).alias(str(i)) for i, n in enumerate(numbers)]).first()
    return F.array(
        *[
            F.coalesce(sum((n > F.lit(cut)).cast("int") for cut in sorted(set(found[i]))), F.lit(0)) if found[i] else F.lit(0)
            for i, n in enumerate(numbers)
        ]
    )


def numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``, the 0-based rank of each row in the whole table's ``order``.

    Rows are range-partitioned and sorted; only one count per partition is gathered. The
    sorted rows are checkpointed, so ranks stay the same if an executor is lost.
    """
    local = F.col("__at").bitwiseAND((1 << 33) - 1)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("__at", F.monotonically_increasing_id()).withColumn("__part", F.shiftright("__at", 33)).checkpoint()
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("__part").agg(F.count("*").alias("n")).select("__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before"))
    # One row per partition, so the broadcast is as small as the partition count.
    return ranged.join(F.broadcast(offsets), "__part").withColumn("position", F.col("__before") + local).drop("__at", "__part", "__before")


def shard_by_hilbert(df: DataFrame, dims: list[str], key: str, shards: int, bits: int = CELL_BITS) -> DataFrame:
    """Add ``shard`` and ``slot``: equal runs of rows along the Hilbert curve over ``dims``.

    Shard sizes differ by one row at most, whatever the skew; slots count from 0 without gaps.
    Rows in one cell follow ``key``. Null values sort into a dimension's first slice, repeated
    rows take slots of their own, and an empty table stays empty. Existing columns named
    ``shard``, ``slot``, ``curve`` or ``position`` are replaced; all others are kept.
    """
    df = df.drop(*({"shard", "slot", "curve", "position"} - {*dims, key}))
    numbers = _as_numbers(df, dims)
    placed = numbered(df.withColumn("curve", hilbert_index(_cells(df, numbers, bits), len(dims), bits)), ["curve", key])
    rows = max(placed.count(), 1)
    cut = placed.withColumn("shard", F.expr(f"int(position * {shards} div {rows})"))
    return cut.withColumn("slot", F.expr(f"position - (shard * {rows}L + {shards - 1}) div {shards}")).drop("position")


def sharded_documents(spark, folder: str) -> DataFrame:
    """All documents in 40 shards along the curve over language, source and length."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.encode("text", "UTF-8")
    narrow = docs.select(
        "doc_id", "lang", "source", (F.coalesce(F.length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
    )
    return shard_by_hilbert(narrow, ["lang", "source", "size"], "doc_id", 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "lang", "source", "curve",
    )

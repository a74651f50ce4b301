"""Mix sources to target weights by apportioning equal blocks of words.

Sources compete for equal blocks by the Sainte-Lague rule: the k-th block of a source has the quotient
``target / (2k - 1)``, and the highest quotients win. What whole blocks leave of the targets is apportioned
again in single words, so a source far smaller than a block gets its share too. Each source's quota
is then apportioned to its shards, ranges of a seeded order of its documents. A shard's documents are
laid end to end and cut into blocks; a seeded, evenly spread choice of them fills the shard's quota.
Nothing but these quotas decides how much is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS, SHARDS, CELLS_PER_SHARD = 1 << 18, 16, 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take ``weights`` in turn. Together they get
    ``share`` times all words; none gets over ``most`` times its own size, and the excess goes
    to the others by weight. The water level is the highest one reached when sources fill up in
    the order of their limit per weight.
    """
    name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(name) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    rows = rows.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    every = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(every) * F.lit(float(share)) - before) / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", level)
    return rows.select("source", "source_size", F.least("cap", F.max("level").over(every) * F.col("weight")).alias("target"))


def apportion(parties: DataFrame, claim: Column, seats: Column, within: list[str], names: list[str], limit: Column | None = None) -> DataFrame:
    """Add ``quota``: the whole seats that each party wins of its group's ``seats`` by highest quotients.

    ``within`` names the columns of a group, ``names`` those that tell parties apart and settle ties. A party
    wins at most ``limit`` seats. With n parties, everyone's quota lies within known bounds that are
    about n seats apart over all parties, so only quotients between them are compared: the work grows
    with the parties and not with the seats.
    """
    group = Window.partitionBy(*within)
    rows = parties.withColumns({"__claim": claim.cast("double"), "__seats": seats.cast("long"), "__limit": F.lit(None).cast("long") if limit is None else limit.cast("long")})
    rows = rows.withColumns({"__all": F.sum("__claim").over(group), "__half": F.count(F.lit(1)).over(group) / 2})

    def won(total: Column) -> Column:
        share = F.when(F.col("__all") > 0, F.col("__claim") * F.greatest(total, F.lit(0.0)) / F.col("__all")).otherwise(0.0)
        return F.floor(share + 0.5)

    rows = rows.withColumn("__sure", F.least(F.greatest(won(F.col("__seats") - F.col("__half")) - 1, F.lit(0)), "__limit"))
    rows = rows.withColumn("__free", F.col("__seats") - F.sum("__sure").over(group))
    last = F.least(won(F.col("__seats") + F.col("__half")) + 1, "__limit")
    seat = F.when(last > F.col("__sure"), F.sequence(F.col("__sure") + 1, last))
    rows = rows.withColumn("__seat", F.explode_outer(seat))
    quotient = F.when(F.col("__claim") > 0, F.col("__claim") / (2 * F.col("__seat") - 1))
    best = Window.partitionBy(*within).orderBy(quotient.desc_nulls_last(), *names, "__seat")
    wins = (quotient.isNotNull() & (F.row_number().over(best) <= F.col("__free"))).cast("long")
    return rows.withColumn("__wins", wins).groupBy(*parties.columns).agg((F.first("__sure") + F.sum("__wins")).alias("quota"))


def source_quotas(targets: DataFrame, blocks: int) -> DataFrame:
    """Add ``quota``, the words that each source (``key``, ``target``) wins, and ``block``, the words of a block.

    Sources compete for ``blocks`` blocks, none for more than its target touches. The last block that a source
    wins is dealt again in words, with all that blocks left over.
    """
    every = Window.partitionBy()
    total = F.sum("target").over(every)
    sized = targets.withColumn("block", F.greatest(F.lit(1), F.ceil(total / blocks)).cast("long"))
    claim = F.col("target") / F.col("block")
    whole = apportion(sized.withColumn("pool", F.lit(0)), claim, F.lit(blocks), ["pool"], ["key"], F.ceil(claim))
    whole = whole.withColumn("whole", F.greatest(F.col("quota") - 1, F.lit(0)) * F.col("block")).drop("quota")
    whole = whole.withColumn("rest", F.col("target") - F.col("whole")).withColumn("words", F.round(F.sum("rest").over(every)))
    dealt = apportion(whole, F.col("rest"), F.col("words"), ["pool"], ["key"], F.ceil(F.col("rest") - 1e-6))
    return dealt.withColumn("quota", F.col("whole") + F.col("quota")).drop("pool", "whole", "rest", "words")


def mix_sources(
    docs: DataFrame, weights: list[int], share: float = 1.5, most: int = 2, seed: int = 7, blocks: int = BLOCKS, shards: int = SHARDS
) -> DataFrame:
    """How many words the mix takes of each document (``doc_id``, ``source``, ``size``).

    Returns those columns with ``source_size``, ``target`` and ``taken``. A document on the edge
    of a block is taken in part; none is taken more than ``most`` times. Documents without words
    give none; a null source is a source of its own; repeated rows count each; an empty table
    stays empty. Columns other than the three named are left out. The same seed gives the same mix;
    sources with equal claims to a last block or word win it in the order of their names.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    spread = F.xxhash64(F.lit(seed), "doc_id")
    cell = F.pmod(spread, F.lit(shards * CELLS_PER_SHARD))
    narrow = docs.select("doc_id", "source", "size", key.alias("key"), spread.alias("spread"), cell.alias("cell")).checkpoint()
    cells = narrow.groupBy("key", "cell").agg(F.first("source").alias("source"), F.sum("size").alias("cell_size"))
    cells = cells.withColumn("shard", F.floor(F.col("cell") / CELLS_PER_SHARD))
    sizes = cells.groupBy("key").agg(F.first("source").alias("source"), F.sum("cell_size").alias("source_size"))
    targets = source_targets(sizes.drop("key"), weights, share, most).withColumn("key", key)
    quotas = source_quotas(targets, blocks).withColumnRenamed("quota", "source_quota").drop("source")
    held = cells.groupBy("key", "shard").agg(F.sum("cell_size").alias("shard_size")).join(quotas, "key")
    plan = apportion(held, F.col("shard_size"), F.col("source_quota"), ["key"], ["shard"], F.col("shard_size") * most)
    earlier = Window.partitionBy("key", "shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select("key", "shard", "cell", F.coalesce(F.sum("cell_size").over(earlier), F.lit(0)).alias("offset")).join(plan, ["key", "shard"])

    inside = Window.partitionBy("key", "cell").orderBy("spread", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = narrow.join(offsets, ["key", "cell"]).withColumn("end", F.col("offset") + F.sum("size").over(inside))
    size = F.greatest("shard_size", F.lit(1))
    n = F.greatest(F.lit(1), F.round(size / F.col("block"))).cast("long")
    passes = F.floor(F.col("quota") / size)
    rest = F.col("quota") - passes * size
    extra = F.ceil(rest * n / size)
    phase = F.pmod(F.xxhash64(F.lit(seed), "key", "shard"), n)

    def chosen_before(block: Column) -> Column:
        """How many of the first ``block`` blocks have a further pass, spread evenly from a seeded phase."""
        return F.floor((block + phase) * extra / n) - F.floor(phase * extra / n)

    def words_before(at: Column) -> Column:
        """Words of the further pass among the shard's first ``at`` words."""
        block = F.least(F.floor(at * n / size), n)
        length = size / n
        part = F.least(F.greatest(at - block * length, F.lit(0.0)), length)
        return F.least(rest, F.floor(chosen_before(block) * length + (chosen_before(block + 1) - chosen_before(block)) * part + 1e-6))

    further = F.when(F.col("size") > 0, words_before(F.col("end")) - words_before(F.col("end") - F.col("size"))).otherwise(0)
    taken = passes * F.col("size") + F.least(further, F.col("size"))
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def whole_copies(mixed: DataFrame, seed: int = 7) -> DataFrame:
    """``doc_id`` and ``copies`` of the documents to use when none may be cut.

    A part of a document becomes a whole one with the chance of its share, drawn from the seed, so
    sources keep their targets on average. Documents with no copy are left out.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.lit("part"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + draw).cast("int")
    return mixed.select("doc_id", copies.alias("copies")).filter("copies > 0")


def mixed_documents(spark, folder: str) -> DataFrame:
    """All documents mixed at weights 3, 1, 2 over the sources, to one and a half times their words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), [3, 1, 2])

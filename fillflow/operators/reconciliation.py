"""Checks of order matches against the fills that they settled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillflow.functions.decimals import AMOUNT
from fillflow.operators.fills import FILLS_WITH_SQL, MATCHES_WITH_SQL
from fillflow.operators.rollups import collateral_amount

_TERMS = ["maker_asset_id", "taker_asset_id", "maker_amount_filled", "taker_amount_filled"]


def match_reconciliation(matches: DataFrame, fills: DataFrame) -> DataFrame:
    """Per match: its taker's fill, how many maker fills it settled, and whether their collateral adds up.

    A fill belongs to the first match after it in the same block, transaction and exchange contract.
    Of those, the taker's fill repeats the match's assets and amounts (the last one if several do); the
    rest are maker fills. Events of one transaction are few, so reading them backwards, with the
    nearest match carried along, stays within small windows however busy an exchange is.
    """
    transaction = ["block_number", "_tx", "exchange", "exchange_version"]
    common = ["block_number", "exchange", "exchange_version", "ordinal", "id", *_TERMS, collateral_amount().alias("collateral")]
    rows = matches.select(F.split_part("id", F.lit("-"), F.lit(1)).alias("_tx"), F.lit(True).alias("_is_match"), *common).unionByName(
        fills.select(F.col("transaction_hash").alias("_tx"), F.lit(False).alias("_is_match"), *common))
    here = F.struct("ordinal", *_TERMS)
    backwards = Window.partitionBy(*transaction).orderBy(F.col("ordinal").desc())
    settled = rows.withColumn("_match", F.last(F.when(F.col("_is_match"), here), ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where(F.col("_match").isNotNull())

    fill = ~F.col("_is_match")
    same_terms = fill
    for c in _TERMS:
        same_terms = same_terms & (F.col(c) == F.col(f"_match.{c}"))
    zero = F.lit(0).cast(AMOUNT)
    per_match = settled.groupBy(*transaction, F.col("_match.ordinal").alias("_at")).agg(
        F.max(F.when(~fill, F.col("id"))).alias("id"),
        F.max(F.when(~fill, F.col("collateral"))).alias("match_collateral"),
        F.max_by("id", F.when(same_terms, F.col("ordinal"))).alias("taker_fill_id"),
        F.count_if(fill).alias("_fills"),
        F.sum(F.when(fill, F.col("collateral")).otherwise(zero)).alias("_collateral"),
    )
    has_taker = F.col("taker_fill_id").isNotNull()
    # The taker's fill has the match's amounts, so its share of the sum is the match's collateral.
    makers = (F.col("_collateral") - F.when(has_taker, F.col("match_collateral")).otherwise(zero)).cast(AMOUNT)
    checked = per_match.withColumns({"maker_collateral": makers}).withColumn(
        "difference", (F.col("match_collateral") - F.col("maker_collateral")).cast(AMOUNT))
    status = F.when(~has_taker, "no_taker_fill").when(F.col("difference") == 0, "balanced").otherwise("unbalanced")
    return checked.select(
        "id", "block_number", F.col("_at").alias("ordinal"), "exchange", "taker_fill_id",
        (F.col("_fills") - has_taker.cast("int")).cast("bigint").alias("maker_fills"),
        "match_collateral", "maker_collateral", "difference", status.alias("status"))


# match_reconciliation as DuckDB SQL: matches and fills decoded apart, then an as-of join within each transaction.
MATCH_RECONCILIATION_SQL = f"""
WITH m AS ({MATCHES_WITH_SQL} SELECT *, split_part(id, '-', 1) AS tx FROM matches),
f AS ({FILLS_WITH_SQL} SELECT * FROM fills),
owned AS (
    SELECT f.*, (SELECT min(m.ordinal) FROM m WHERE m.block_number = f.block_number AND m.tx = f.transaction_hash
                 AND m.exchange = f.exchange AND m.exchange_version = f.exchange_version AND m.ordinal > f.ordinal) AS owner
    FROM f
), pairs AS (
    SELECT m.id, m.block_number, m.ordinal, m.exchange, o.id AS fill_id, o.ordinal AS fill_ordinal,
           CAST(CASE WHEN m.maker_asset_id = '0' THEN m.maker_amount_filled ELSE m.taker_amount_filled END AS HUGEINT) AS total,
           CAST(CASE WHEN o.maker_asset_id = '0' THEN o.maker_amount_filled ELSE o.taker_amount_filled END AS HUGEINT) AS part,
           coalesce(o.maker_asset_id = m.maker_asset_id AND o.taker_asset_id = m.taker_asset_id
               AND o.maker_amount_filled = m.maker_amount_filled AND o.taker_amount_filled = m.taker_amount_filled, false) AS same
    FROM m LEFT JOIN owned o ON o.block_number = m.block_number AND o.owner = m.ordinal
), takers AS (
    SELECT *, same AND fill_ordinal = max(CASE WHEN same THEN fill_ordinal END) OVER (PARTITION BY block_number, ordinal) AS taker
    FROM pairs
), sums AS (
    SELECT id, block_number, ordinal, exchange, max(CASE WHEN taker THEN fill_id END) AS taker_fill_id,
           count(fill_id) FILTER (WHERE taker IS NOT TRUE) AS maker_fills, max(total) AS total,
           coalesce(sum(part) FILTER (WHERE taker IS NOT TRUE), 0) AS parts
    FROM takers GROUP BY ALL
)
SELECT id, block_number, ordinal, exchange, taker_fill_id, maker_fills, CAST(total AS DECIMAL(38,0)) AS match_collateral,
       CAST(parts AS DECIMAL(38,0)) AS maker_collateral, CAST(total - parts AS DECIMAL(38,0)) AS difference,
       CASE WHEN taker_fill_id IS NULL THEN 'no_taker_fill' WHEN total = parts THEN 'balanced' ELSE 'unbalanced' END AS status
FROM sums
"""

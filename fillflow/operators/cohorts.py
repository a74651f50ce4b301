"""Who trades and who brought them: trader retention by cohort, and activity per builder code."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillflow.functions.buckets import utc_date
from fillflow.functions.decimals import ratio
from fillflow.functions.duck_sql import ratio as duck_ratio
from fillflow.operators.fills import FILLS_WITH_SQL
from fillflow.operators.rollups import collateral_amount

ABSENT_BUILDERS = ["", "0" * 64]


def returning_traders(fills: DataFrame) -> DataFrame:
    """Traders of each daily cohort who were active ``day_number`` days after their first trade.

    A trader is a maker address, and its cohort is the UTC date of its first fill. Each trader's days
    are gathered as a set, which the length of the history bounds however often it traded.
    """
    days = fills.where(F.col("timestamp").isNotNull()).select("maker", utc_date(F.col("timestamp")).alias("_day"))
    traders = days.groupBy("maker").agg(F.collect_set("_day").alias("_days"))
    active = traders.select(F.array_min("_days").alias("cohort_date"), F.explode("_days").alias("_day"))
    return active.groupBy("cohort_date", F.datediff("_day", "cohort_date").alias("day_number")).agg(
        F.count(F.lit(1)).alias("active_traders"))


def trader_retention(returning: DataFrame) -> DataFrame:
    """The retention matrix: every cohort on every day up to the last date with a fill, zeros included.

    ``returning`` comes from :func:`returning_traders`, holds at most a row per pair of dates, and is
    read twice, so it should be a stored table.
    """
    last = returning.agg(F.max(F.date_add("cohort_date", F.col("day_number"))).alias("_last"))
    cohort = Window.partitionBy("cohort_date").orderBy("day_number")
    spans = returning.withColumns({
        "cohort_size": F.first("active_traders").over(cohort), "_next": F.lead("day_number").over(cohort),
    }).join(F.broadcast(last))
    until = F.coalesce(F.col("_next") - 1, F.datediff("_last", "cohort_date"))
    days = spans.withColumn("_day", F.explode(F.sequence(F.col("day_number"), until)))
    active = F.when(F.col("_day") == F.col("day_number"), F.col("active_traders")).otherwise(F.lit(0))
    return days.select(
        "cohort_date", F.col("_day").alias("day_number"), "cohort_size", active.cast("bigint").alias("active_traders"),
    ).withColumn("retention", ratio(F.col("active_traders"), F.col("cohort_size")))


def builder_totals(fills: DataFrame) -> DataFrame:
    """Fills, orders, traders, collateral and fees of the second protocol generation per builder code.

    Fills without a builder share one row with a NULL builder. It has sums only: their orders and
    traders are not counted, so the largest group sends nothing to the distinct counts.
    """
    v2 = fills.where(F.col("exchange_version") == "v2").select(
        F.when(~F.col("builder").isin(ABSENT_BUILDERS), F.col("builder")).alias("builder"),
        "order_hash", "maker", "fee", "timestamp", collateral_amount().alias("_collateral"))
    named = F.col("builder").isNotNull()
    distinct = v2.where(named).groupBy("builder").agg(
        F.count_distinct("order_hash").alias("orders_count"), F.count_distinct("maker").alias("traders"))
    sums = v2.groupBy("builder").agg(
        F.count(F.lit(1)).alias("fills_count"), F.sum("_collateral").alias("collateral_volume"),
        F.sum("fee").alias("total_fees"), F.min("timestamp").alias("first_fill"), F.max("timestamp").alias("last_fill"))
    return sums.join(distinct, "builder", "left")


def builder_attribution(totals: DataFrame) -> DataFrame:
    """One row per builder code with its share of all collateral, fills without a builder included.

    ``totals`` comes from :func:`builder_totals` and is read twice, so it should be a stored table.
    """
    everyone = totals.agg(F.sum("collateral_volume").alias("_all"))
    return totals.where(F.col("builder").isNotNull()).join(F.broadcast(everyone)).select(
        "builder", "fills_count", "orders_count", "traders", "collateral_volume", "total_fees",
        ratio(F.col("collateral_volume"), F.col("_all")).alias("volume_share"), "first_fill", "last_fill")


# ------------------------------------------------------------ reference SQL

# trader_retention as DuckDB SQL.
TRADER_RETENTION_SQL = FILLS_WITH_SQL + f""", active AS (
    SELECT DISTINCT maker, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM fills WHERE "timestamp" IS NOT NULL
), firsts AS (
    SELECT maker, min(day) AS cohort_date FROM active GROUP BY 1
), sizes AS (
    SELECT cohort_date, count(*) AS cohort_size FROM firsts GROUP BY 1
), grid AS (
    SELECT cohort_date, cohort_size,
           unnest(generate_series(0, datediff('day', cohort_date, (SELECT max(day) FROM active)))) AS day_number
    FROM sizes
), counts AS (
    SELECT cohort_date, datediff('day', cohort_date, day) AS day_number, count(*) AS n
    FROM active JOIN firsts USING (maker) GROUP BY 1, 2
)
SELECT cohort_date, CAST(day_number AS INTEGER) AS day_number, cohort_size, coalesce(n, 0) AS active_traders,
       {duck_ratio('CAST(coalesce(n, 0) AS HUGEINT)', 'CAST(cohort_size AS HUGEINT)')} AS retention
FROM grid LEFT JOIN counts USING (cohort_date, day_number)
"""

# builder_attribution as DuckDB SQL.
BUILDER_ATTRIBUTION_SQL = FILLS_WITH_SQL + f""", v2 AS (
    SELECT *, CAST(CASE WHEN maker_asset_id = '0' THEN maker_amount_filled ELSE taker_amount_filled END AS HUGEINT) AS paid
    FROM fills WHERE exchange_version = 'v2'
), sums AS (
    SELECT builder, count(*) AS fills_count, count(DISTINCT order_hash) AS orders_count, count(DISTINCT maker) AS traders,
           sum(paid) AS paid, sum(fee) AS total_fees, min("timestamp") AS first_fill, max("timestamp") AS last_fill,
           (SELECT sum(paid) FROM v2) AS everyone
    FROM v2 WHERE builder NOT IN ('', repeat('0', 64)) GROUP BY 1
)
SELECT builder, fills_count, orders_count, traders, CAST(paid AS DECIMAL(38,0)) AS collateral_volume, total_fees,
       {duck_ratio('paid', 'everyone')} AS volume_share, first_fill, last_fill
FROM sums
"""

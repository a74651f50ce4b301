"""Stored tables: month-partitioned fills and rollups, incremental rollups, analytics tables, JDBC export.

Fills are range-partitioned on (month, timestamp, market, id) before writing,
so each task writes sorted files for a slice of one month and no month is
funneled through a single task. Parquet bloom filters on the lookup columns
let point lookups skip row groups that cannot hold the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillflow.functions.buckets import month_of, month_of_date
from fillflow.operators import reports as rp
from fillflow.operators import rollups as ru
from fillflow.operators import state as st
from fillflow.operators import totals as tt
from fillflow.plans import versions
from fillflow.plans.jobs import REPORT_AS_OF, V2_FIRST_BLOCK, fills_of, shared_fills
from fillflow.schemas import FILL_COLUMNS
from fillflow.session import new_work_dir
from fillflow.operators.fills import FILLS_WITH_SQL
from fillflow.operators.rollups import DAILY_VOLUME_SQL, HOURLY_VOLUME_SQL

# Columns served by point lookups; each gets a Parquet bloom filter.
LOOKUP_COLUMNS = ["maker", "taker", "transaction_hash", "token_id", "maker_asset_id"]
# Rows per written file, so a month is spread over many files and tasks.
ROWS_PER_FILE = 1_000_000


def _partition_count(df: DataFrame, spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def write_fills_by_month(spark: SparkSession, fills: DataFrame, path: str) -> str:
    """Write fills under ``month=yyyyMM`` folders, sorted by (timestamp, maker_asset_id, id) within each."""
    keyed = fills.withColumn("month", month_of(F.col("timestamp")))
    order = ["month", "timestamp", "maker_asset_id", "id"]
    writer = (keyed.repartitionByRange(_partition_count(keyed, spark), *order)
              .sortWithinPartitions(*order)
              .write.mode("overwrite")
              .option("maxRecordsPerFile", ROWS_PER_FILE))
    for c in LOOKUP_COLUMNS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.partitionBy("month").parquet(path)
    return path


def partitioned_fill_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fills table by month, clustered for time and market access, and read it back."""
    path = write_fills_by_month(spark, fills_of(spark, folder), new_work_dir(spark, "fills_by_month"))
    return spark.read.parquet(path).select(*FILL_COLUMNS, F.col("month").cast("string").alias("month"))


def write_rollup_by_month(rollup: DataFrame, bucket: str, month: F.Column, path: str, spark: SparkSession) -> str:
    """Write a rollup under ``month`` folders, sorted by (bucket, market_id) within each."""
    keyed = rollup.withColumn("month", month)
    order = ["month", bucket, "market_id"]
    (keyed.repartitionByRange(_partition_count(keyed, spark), *order)
     .sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("month").parquet(path))
    return path


def partitioned_rollup_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hourly and daily rollups by month, and read the hourly one back."""
    fills = shared_fills(spark, folder)
    root = new_work_dir(spark, "rollups_by_month")
    hourly_path = write_rollup_by_month(
        ru.hourly_volume(fills), "hour", month_of(F.col("hour")), f"{root}/hourly_volume", spark)
    write_rollup_by_month(
        ru.daily_volume(fills), "date", month_of_date(F.col("date")), f"{root}/daily_volume", spark)
    return spark.read.parquet(hourly_path).select(*ru.HOURLY_COLUMNS, F.col("month").cast("string").alias("month"))


def hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hourly market rollup partitioned by month of hour, and return it."""
    path = write_rollup_by_month(ru.hourly_volume(fills_of(spark, folder)), "hour", month_of(F.col("hour")),
                                 new_work_dir(spark, "hourly_volume"), spark)
    return spark.read.parquet(path).select(*ru.HOURLY_COLUMNS)


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily market rollup partitioned by month of date, and return it."""
    path = write_rollup_by_month(ru.daily_volume(fills_of(spark, folder)), "date", month_of_date(F.col("date")),
                                 new_work_dir(spark, "daily_volume"), spark)
    return spark.read.parquet(path).select(*ru.DAILY_COLUMNS)


def hourly_unique_traders(spark: SparkSession, folder: str) -> DataFrame:
    """Store mergeable distinct-trader sketch states per hour and market, and estimate from them."""
    path = write_rollup_by_month(ru.hourly_trader_sketches(fills_of(spark, folder)), "hour",
                                 month_of(F.col("hour")), new_work_dir(spark, "trader_sketches"), spark)
    return ru.estimate_traders(spark.read.parquet(path), ["hour", "market_id"])


def fill_lookup_top_maker(spark: SparkSession, folder: str) -> DataFrame:
    """Fills of the maker with the most fills, looked up in the stored, month-partitioned fills table.

    The lookup is a pushed-down equality; row-group statistics and bloom
    filters skip data that cannot match.
    """
    path = write_fills_by_month(spark, fills_of(spark, folder), new_work_dir(spark, "fills_by_month"))
    stored = spark.read.parquet(path)
    top = (stored.groupBy("maker").count()
           .orderBy(F.col("count").desc(), F.col("maker").asc()).limit(1).first())
    if top is None:
        return stored.select(*FILL_COLUMNS).limit(0)
    return rp.fill_lookup(stored, maker=top.maker).select(*FILL_COLUMNS)


def stored_fill_lookup(spark: SparkSession, path: str, **criteria) -> DataFrame:
    """Fills of the stored table at ``path`` that equal every criterion, e.g. ``maker="0x..."``."""
    return rp.fill_lookup(spark.read.parquet(path), **criteria).select(*FILL_COLUMNS)


# ----------------------------------------------------------- incremental rollups


def _merged_hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour", "market_id").agg(
        *[F.sum(c).alias(c) for c in ["trades_count", "buy_volume", "sell_volume", "total_volume", "total_fees"]])


def _merged_daily(rows: DataFrame) -> DataFrame:
    sums = ["trades_count", "buy_volume", "sell_volume", "total_volume", "total_fees", *ru.PRICE_SUMS]
    return rows.groupBy("date", "market_id").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"))


def fold_rollup_batch(spark: SparkSession, store: str, fills: DataFrame, batch_id: str, grain: str) -> versions.Commit:
    """Fold the rollup of one batch of fills into the months it touches; a replayed batch id is a no-op."""
    if grain == "hour":
        return versions.fold_months(spark, store, batch_id, ru.hourly_volume(fills), month_of(F.col("hour")), _merged_hourly)
    return versions.fold_months(spark, store, batch_id, ru.daily_partials(fills), month_of_date(F.col("date")), _merged_daily)


def incremental_rollup(spark: SparkSession, fills: DataFrame, store: str, split_blocks: list[int], grain: str) -> DataFrame:
    """Build a rollup store batch by batch over block ranges cut at ``split_blocks``; return its final table."""
    edges = [None, *sorted(split_blocks), None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("block_number") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("block_number") < F.lit(hi))
        fold_rollup_batch(spark, store, fills.where(cond), f"blocks-{lo}-{hi}", grain)
    return versions.read_months(spark, store)


def merged_hourly_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly rollup built as a stored part (before the v2 start) plus a folded increment."""
    store = new_work_dir(spark, "hourly_store")
    table = incremental_rollup(spark, fills_of(spark, folder), store, [V2_FIRST_BLOCK], "hour")
    return table.select(*ru.HOURLY_COLUMNS)


def merged_daily_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rollup with prices, built as a stored part plus a folded increment."""
    store = new_work_dir(spark, "daily_store")
    table = incremental_rollup(spark, fills_of(spark, folder), store, [V2_FIRST_BLOCK], "day")
    return ru.finish_daily(table)


# ------------------------------------------------------------ analytics tables


def reload_analytics(spark: SparkSession, store: str, rows: DataFrame) -> DataFrame:
    """Append one load of analytics rows as the store's next version and return the current row per id."""
    last = spark.read.parquet(store).agg(F.max("version")).first()[0] if versions.exists(spark, store) else None
    rows.withColumn("version", F.lit((last or 0) + 1).cast("bigint")).write.mode("append").parquet(store)
    stored = spark.read.parquet(store)
    return rp.latest_versions(stored, "id", ["version"]).drop("version")


def _analytics(spark: SparkSession, folder: str, build, job: str, as_of: str, store: str | None) -> DataFrame:
    return reload_analytics(spark, store or new_work_dir(spark, job), build(fills_of(spark, folder), as_of))


def market_analytics_table(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                           store: str | None = None) -> DataFrame:
    """Current rows of the analytical market table after a load at ``as_of`` into ``store`` (a new one unless given)."""
    return _analytics(spark, folder, tt.market_analytics_table, "market_analytics", as_of, store)


def trader_analytics_table(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                           store: str | None = None) -> DataFrame:
    """Current rows of the analytical trader table after a load at ``as_of`` into ``store`` (a new one unless given)."""
    return _analytics(spark, folder, tt.trader_analytics_table, "trader_analytics", as_of, store)


def global_analytics_table(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                           store: str | None = None) -> DataFrame:
    """The current row of the analytical platform table after a load at ``as_of`` into ``store`` (a new one unless given)."""
    return _analytics(spark, folder, tt.global_analytics_table, "global_analytics", as_of, store)


# --------------------------------------------------------------------- JDBC

DEFAULT_JDBC_URL = "jdbc:derby:memory:fillflow;create=true"
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
_TEXT = "VARCHAR(200)"  # fill ids are 129 characters; 256-bit numbers at most 79


def _text_columns(df: DataFrame) -> tuple[DataFrame, str]:
    """Decimals and strings as text columns, so 256-bit values stay exact in any database."""
    cols, types = [], []
    for f in df.schema.fields:
        name = f.name
        kind = f.dataType.typeName()
        if kind in ("decimal", "string"):
            cols.append(F.col(name).cast("string").alias(name))
            types.append(f"{name} {_TEXT}")
        elif kind == "timestamp":
            cols.append(F.col(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols), ", ".join(types)


def _driver(url: str) -> str | None:
    """The driver class to name for ``url``; other databases' drivers announce their URLs themselves."""
    return DERBY_DRIVER if url.startswith("jdbc:derby:") else None


def export_table(df: DataFrame, url: str, table: str, driver: str | None = None) -> None:
    """Replace ``table`` at ``url`` with ``df`` (created if missing)."""
    text, types = _text_columns(df)
    writer = text.write.mode("overwrite").format("jdbc").option("url", url).option("dbtable", table)
    driver = driver or _driver(url)
    if driver:
        writer = writer.option("driver", driver)
    if types:
        writer = writer.option("createTableColumnTypes", types)
    writer.save()


def read_table(spark: SparkSession, url: str, table: str, schema, driver: str | None = None) -> DataFrame:
    """Read ``table`` back and restore the typed columns of ``schema``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    driver = driver or _driver(url)
    if driver:
        reader = reader.option("driver", driver)
    raw = reader.load()
    by_upper = {c.upper(): c for c in raw.columns}
    return raw.select(*[F.col(by_upper[f.name.upper()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def jdbc_export(spark: SparkSession, folder: str, url: str = DEFAULT_JDBC_URL) -> DataFrame:
    """Publish the four serving tables to the database at ``url``; return market_orderbooks read back."""
    fills = shared_fills(spark, folder)
    markets = st.market_latest(fills).drop("scaled_collateral_volume", "last_active_day", "ordinal")
    tables = {
        "market_orderbooks": markets,
        "trader_accounts": st.trader_latest(fills),
        "global_stats": st.global_latest_store(fills),
        "order_fills": fills,
    }
    for name, df in tables.items():
        export_table(df, url, name)
    return read_table(spark, url, "market_orderbooks", markets.schema)


# ------------------------------------------------------------ reference SQL

# The merged rollups must equal the full rollups, so their reference SQL is the full rollups' SQL.
MERGED_HOURLY_ROLLUPS_SQL = HOURLY_VOLUME_SQL
MERGED_DAILY_ROLLUPS_SQL = DAILY_VOLUME_SQL

# partitioned_fill_tables as DuckDB SQL: the fills with their UTC month.
PARTITIONED_FILL_TABLES_SQL = FILLS_WITH_SQL + """
SELECT *, strftime(timezone('UTC', "timestamp"), '%Y%m') AS month FROM fills
"""

# partitioned_rollup_tables as DuckDB SQL: the hourly rollup with the UTC month of its hour.
PARTITIONED_ROLLUP_TABLES_SQL = f"""
SELECT *, strftime(timezone('UTC', hour), '%Y%m') AS month FROM ({HOURLY_VOLUME_SQL})
"""

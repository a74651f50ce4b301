"""Ready-to-run jobs over a folder of input tables (``<folder>/<table>.parquet``).

Each job takes ``(spark, folder)`` plus keyword parameters, reads what it
needs with declared schemas and returns a DataFrame. Jobs that write tables
write them below the session's ``spark.checkpoint.dir`` and return what they
read back. Parameters default to the report settings this package ships with
(the reporting instant below, thresholds and list lengths of the serving
views).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillflow.functions.buckets import instant
from fillflow.operators import candles as cd
from fillflow.operators import cohorts as co
from fillflow.operators import exchange as ex
from fillflow.operators import fills as fl
from fillflow.operators import legacy as lg
from fillflow.operators import orders as od
from fillflow.operators import reconciliation as rc
from fillflow.operators import reports as rp
from fillflow.operators import rings as rg
from fillflow.operators import risk as rk
from fillflow.operators import rollups as ru
from fillflow.operators import state as st
from fillflow.operators import totals as tt
from fillflow.plans.ingest import ingest_folder
from fillflow.session import materialize, new_work_dir
from fillflow.sources.tables import Tables, block_range_scan as scan_range

# The instant the time-window reports are computed at, in UTC.
REPORT_AS_OF = "2026-04-12 00:00:00"
# The first block of the second-generation contracts; rollup increments split here.
V2_FIRST_BLOCK = 84_902_353


def fills_of(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded fills of the folder's logs (lazy; nothing is written)."""
    t = Tables(spark, folder)
    return fl.ingest_fills(t.logs(), t.contracts(), t.layouts())


def shared_fills(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded fills, written once, for jobs that read them more than once."""
    return materialize(spark, fills_of(spark, folder), "fills")


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# ------------------------------------------------------------ ingestion


def ingest_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all fills from raw logs, write the fills table and return it."""
    return _read(spark, ingest_folder(spark, folder, ("fills",))["fills"])


def ingest_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all match summaries from raw logs, write the matches table and return it."""
    return _read(spark, ingest_folder(spark, folder, ("matches",))["matches"])


def rejected_exchange_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine of undecodable exchange logs beside the fills and return it."""
    paths = ingest_folder(spark, folder, ("fills", "rejected_exchange_logs"))
    return _read(spark, paths["rejected_exchange_logs"])


def repeated_fill_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report of fill ids used by more than one fill beside the fills and return it."""
    return _read(spark, ingest_folder(spark, folder, ("fills", "repeated_fill_ids"))["repeated_fill_ids"])


def _contract_fills(exchange: str, version: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        t = Tables(spark, folder)
        return fl.contract_fills(t.logs(), t.contracts(), t.layouts(), exchange, version)
    job.__doc__ = f"Fills of the {exchange} {version} contract alone."
    return job


def _contract_matches(exchange: str, version: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        t = Tables(spark, folder)
        return fl.contract_matches(t.logs(), t.contracts(), t.layouts(), exchange, version)
    job.__doc__ = f"Match summaries of the {exchange} {version} contract alone."
    return job


fills_ctf_v1 = _contract_fills("ctf", "v1")
fills_ctf_v2 = _contract_fills("ctf", "v2")
fills_neg_risk_v1 = _contract_fills("neg_risk", "v1")
fills_neg_risk_v2 = _contract_fills("neg_risk", "v2")
matches_ctf_v1 = _contract_matches("ctf", "v1")
matches_ctf_v2 = _contract_matches("ctf", "v2")
matches_neg_risk_v1 = _contract_matches("neg_risk", "v1")
matches_neg_risk_v2 = _contract_matches("neg_risk", "v2")


def exchange_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Exchange-contract logs from each contract's first block, tagged."""
    t = Tables(spark, folder)
    return ex.exchange_logs(t.logs(), t.contracts())


def decoded_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable exchange log as one wide typed row."""
    t = Tables(spark, folder)
    return ex.decoded_logs(t.logs(), t.contracts(), t.layouts())


def block_range_scan(spark: SparkSession, folder: str, start: int = 84_900_000, count: int = 400_000) -> DataFrame:
    """Raw logs of a bounded run of blocks, pruned at the scan."""
    return scan_range(spark, Tables(spark, folder).path("logs"), start, count)


def flatten_block_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Nested blocks flattened to one row per log with hex text."""
    from fillflow.sources.blocks import flatten_block_logs as flatten

    return flatten(Tables(spark, folder).blocks())


# -------------------------------------------------------------- legacy


def upgraded_legacy_fills(spark: SparkSession, folder: str) -> DataFrame:
    """The old fills export in the current fills schema."""
    return lg.upgraded_legacy_fills(Tables(spark, folder).legacy_fills())


def fill_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write one fills table over the legacy export and the decoded logs, and return it."""
    t = Tables(spark, folder)
    path = new_work_dir(spark, "fill_history")
    lg.fill_history(t.legacy_fills(), fills_of(spark, folder)).write.parquet(path)
    return _read(spark, path)


def daily_activity_by_load_time(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trades and volume of the old export, by load date."""
    return ru.daily_activity_by_load_time(Tables(spark, folder).legacy_fills())


# --------------------------------------------------------------- state


def block_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per header block with its fills in log order."""
    return st.block_envelopes(Tables(spark, folder).headers(), fills_of(spark, folder))


def market_updates(spark: SparkSession, folder: str) -> DataFrame:
    """One market store record per fill."""
    return st.market_updates(fills_of(spark, folder))


def market_latest(spark: SparkSession, folder: str, as_of_block: int | None = None) -> DataFrame:
    """The market store's final content."""
    return st.market_latest(fills_of(spark, folder), as_of_block)


def trader_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Two account store records per fill."""
    return st.trader_updates(fills_of(spark, folder))


def trader_latest(spark: SparkSession, folder: str, as_of_block: int | None = None) -> DataFrame:
    """The trader store's final content."""
    return st.trader_latest(fills_of(spark, folder), as_of_block)


def block_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Platform statistics of each block with fills."""
    return st.block_stats(fills_of(spark, folder))


def block_stats_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Platform statistics of every header block, zeros without fills."""
    return st.block_stats_dense(Tables(spark, folder).headers(), fills_of(spark, folder))


def global_latest_store(spark: SparkSession, folder: str) -> DataFrame:
    """The global store's final row."""
    return st.global_latest_store(fills_of(spark, folder))


def global_latest_database(spark: SparkSession, folder: str) -> DataFrame:
    """The database's final global row."""
    return st.global_latest_database(Tables(spark, folder).headers(), fills_of(spark, folder))


def state_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """The change log of the market, trader and global stores."""
    return st.state_deltas(shared_fills(spark, folder))


# ------------------------------------------------------------- rollups


def hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly market rollup."""
    return ru.hourly_volume(fills_of(spark, folder))


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily market rollup with prices."""
    return ru.daily_volume(fills_of(spark, folder))


def hourly_unique_traders(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct makers and takers per hour and market."""
    return ru.hourly_unique_traders(fills_of(spark, folder))


def hourly_unique_traders_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct makers and takers per hour and market."""
    return ru.hourly_unique_traders_exact(fills_of(spark, folder))


def token_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rollup per outcome token."""
    return ru.token_hourly_volume(fills_of(spark, folder))


def token_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rollup per outcome token with unit prices."""
    return ru.token_daily_volume(fills_of(spark, folder))


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Trades and scaled volume per day of block time."""
    return ru.daily_activity(fills_of(spark, folder))


def hourly_trend(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Platform volume and trades per hour of the week before ``as_of``."""
    return ru.hourly_trend(ru.hourly_volume(ru.fills_for_hours(fills_of(spark, folder), as_of, 7 * 86_400)), as_of)


def top_markets_24h(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF, n: int = 10) -> DataFrame:
    """The markets that traded most in the 24 hours before ``as_of``, from raw logs via the hourly rollup."""
    return ru.top_markets_24h(ru.hourly_volume(ru.fills_for_hours(fills_of(spark, folder), as_of, 86_400)), as_of, n)


# ------------------------------------------------------------- reports


def top_markets_by_volume(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Market store rows with the highest collateral volume."""
    return rp.top_markets_by_volume(st.market_latest(fills_of(spark, folder)), n)


def top_markets_by_total_volume(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Markets with the highest all-time collateral volume."""
    return rp.top_markets_by_volume(tt.market_totals(fills_of(spark, folder)), n)


def top_traders_by_volume(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Active trader store rows with the highest volume."""
    return rp.top_traders_by_volume(st.trader_latest(fills_of(spark, folder)), n)


def recent_large_trades(spark: SparkSession, folder: str, threshold: int = rp.DEFAULT_LARGE_TRADE,
                        n: int = 100) -> DataFrame:
    """The newest fills with a taker amount above ``threshold``."""
    return rp.recent_large_trades(fills_of(spark, folder), threshold, n)


def trader_leaderboard(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF, n: int = 100) -> DataFrame:
    """Leaderboard of active traders from the newest version of each analytical trader row."""
    rows = tt.trader_analytics_table(fills_of(spark, folder), as_of).withColumn(
        "version", F.unix_seconds(instant(as_of)))
    return rp.trader_leaderboard(rows, n)


def price_history(spark: SparkSession, folder: str, market_id: str = "0", n: int = 30) -> DataFrame:
    """One market's latest daily price and volume rows."""
    return rp.price_history(ru.daily_volume(fills_of(spark, folder)), market_id, n)


# -------------------------------------------------------------- totals


def market_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time market totals."""
    return tt.market_totals(fills_of(spark, folder))


def trader_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time trader totals over both roles."""
    return tt.trader_totals(fills_of(spark, folder))


def global_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time platform totals as one row."""
    return tt.global_totals(fills_of(spark, folder))


def token_trailing_activity(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Trailing activity per outcome token."""
    return tt.token_trailing_activity(fills_of(spark, folder), as_of)


def trader_trailing_activity(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Trailing activity per trader address."""
    return tt.trader_trailing_activity(fills_of(spark, folder), as_of)


def platform_trailing_activity(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Trailing platform activity as one row."""
    return tt.platform_trailing_activity(fills_of(spark, folder), as_of)


def price_change_24h(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Change of each token's last unit price over the 24 hours before ``as_of``."""
    return tt.price_change_24h(fills_of(spark, folder), as_of)


def new_entrants_24h(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Traders and markets first seen in the 24 hours before ``as_of``."""
    return tt.new_entrants_24h(shared_fills(spark, folder), as_of)


def analytics_snapshot(spark: SparkSession, folder: str, n: int = 10, as_of_block: int | None = None) -> DataFrame:
    """Top markets, top traders and platform totals in one record, up to ``as_of_block`` if given."""
    return tt.analytics_snapshot(shared_fills(spark, folder), n, as_of_block)


def market_analytics_table(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Rows of the analytical market table."""
    return tt.market_analytics_table(fills_of(spark, folder), as_of)


def trader_analytics_table(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Rows of the analytical trader table."""
    return tt.trader_analytics_table(fills_of(spark, folder), as_of)


def global_analytics_table(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The row of the analytical platform table."""
    return tt.global_analytics_table(fills_of(spark, folder), as_of)


# ------------------------------------------------------------------ risk


def trader_positions_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Positions, cash flows and profit and loss per trader and token."""
    return rk.trader_positions_pnl(shared_fills(spark, folder))


def market_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Price dispersion, hourly return volatility and drawdown per token."""
    return rk.market_volatility(fills_of(spark, folder))


def market_alerts(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Price-move, volume-spike, exchange-gap and buy/sell-pressure alerts per token at ``as_of``."""
    return rk.market_alerts(fills_of(spark, folder), as_of)


# ------------------------------------------------------ orders and matches


def order_execution(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every order placed: filled size, average price, times and status."""
    return od.order_execution(Tables(spark, folder).order_events(), fills_of(spark, folder))


def market_order_book_levels(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The order book at ``as_of``: bid and ask levels, spread, depth and liquidity per token."""
    return od.order_book_levels(Tables(spark, folder).order_events(), fills_of(spark, folder), as_of)


def spread_history(spark: SparkSession, folder: str, until: str = REPORT_AS_OF) -> DataFrame:
    """Time-weighted spread of the order book per token and hour, up to ``until``."""
    return od.spread_history(Tables(spark, folder).order_events(), shared_fills(spark, folder), until)


def match_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every order match checked against the fills that it settled."""
    paths = ingest_folder(spark, folder, ("fills", "matches"))
    return rc.match_reconciliation(_read(spark, paths["matches"]), _read(spark, paths["fills"]))


# ------------------------------------------------- prices, traders, builders


def token_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly open, high, low and close price bars per outcome token, without gaps."""
    return cd.gapless_candles(materialize(spark, cd.traded_candles(fills_of(spark, folder)), "traded_candles"))


def trader_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cohorts of traders by first trade, followed over every later day."""
    return co.trader_retention(materialize(spark, co.returning_traders(fills_of(spark, folder)), "returning_traders"))


def builder_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, fees and traders that each builder code brought to the v2 exchanges, and its share."""
    return co.builder_attribution(materialize(spark, co.builder_totals(fills_of(spark, folder)), "builder_totals"))


def trading_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Traders among whom an outcome token went round in a circle within a day."""
    return rg.trading_rings(shared_fills(spark, folder), Tables(spark, folder).contracts())

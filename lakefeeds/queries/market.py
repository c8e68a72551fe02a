"""Market queries over a folder of feed tables (ticks, provider bars, symbols)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeeds.functions.timecols import local_date
from lakefeeds.operators import market as M
from lakefeeds.operators import returns
from lakefeeds.operators import schedule as C
from lakefeeds.plans import market as jobs
from lakefeeds.session import new_run_dir
from lakefeeds.sources import tables

# First and last scheduled run date of the market loads.
RUN_START = "2024-01-02"
RUN_END = "2024-03-31"
# Ticker and half-open local-date range of the symbol range filter.
RANGE_TICKER = "QMAXA"
RANGE_START = "2024-03-08"
RANGE_END = "2024-03-13"
# Half-open local-date range of the bar export.
EXPORT_START = "2024-02-05"
EXPORT_END = "2024-02-10"

BAR_OUTPUT = ["ticker", "bar_start", "open", "high", "low", "close", "volume", "dividends",
              "stock_splits"]


def hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session-anchored hourly stock bars from trade ticks, extended hours included."""
    bars = M.hourly_bars(tables.price_ticks(spark, tables_dir),
                         tables.symbols(spark, tables_dir), "stock")
    return bars.select(*BAR_OUTPUT)


def crypto_hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock-hour bars of round-the-clock coins from trade ticks."""
    bars = M.hourly_bars(tables.price_ticks(spark, tables_dir),
                         tables.symbols(spark, tables_dir), "crypto")
    return bars.select(*BAR_OUTPUT)


def filter_trading_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock ticks of the pre-market, regular and post-market sessions, labelled."""
    ticks = M.ticks_with_symbols(tables.price_ticks(spark, tables_dir),
                                 tables.symbols(spark, tables_dir), "stock")
    return (M.distinct_prints(M.label_sessions(ticks, prepost=True), ["ticker", "session"],
                              ["ts", "price"])
            .select("seq", "ticker", "ts", "price", "session"))


def filter_symbol_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One symbol's ticks in a half-open exchange-local date range (nulls kept)."""
    ticks = (tables.price_ticks(spark, tables_dir)
             .where(F.col("ticker") == RANGE_TICKER))
    joined = M.ticks_with_symbols(ticks, tables.symbols(spark, tables_dir),
                                  drop_null_price=False)
    return (M.distinct_prints(M.filter_local_date_range(joined, RANGE_START, RANGE_END),
                              ["ticker", "local_date"], ["ts", "price"])
            .select("seq", "ticker", "ts", "local_date", "price"))


def latest_bar_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (ticker, run_date): the kept provider fetch, how many fetches, its distinct bars."""
    return M.latest_fetch_summary(tables.bar_feed(spark, tables_dir))


def fan_out_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market request table: one row per symbol and scheduled run date."""
    return C.fan_out_symbols(tables.symbols(spark, tables_dir), RUN_START, RUN_END)


def bar_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled symbol run dates with no provider bars although the market was open."""
    return C.bar_gaps(tables.symbols(spark, tables_dir), tables.bar_feed(spark, tables_dir),
                      tables.market_holidays(spark, tables_dir), RUN_START, RUN_END)


# --- jobs writing bar files ---------------------------------------------------------

DAILY_OUTPUT = ["ticker", "run_date", "bar_time", "open", "high", "low", "close", "volume",
                "dividends", "stock_splits"]


def job_stocks_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily stock load into a fresh lake; returns the bars it wrote.

    Fetches that the load log counts as successful but that brought no bars
    (holidays) are recorded as loaded too.
    """
    log = tables.load_log(spark, tables_dir)
    answered = log.where((F.col("feed") == "stocks") & (F.col("status") == "success")).select(
        F.col("target").alias("ticker"), "run_date")
    out = jobs.daily_bar_load(spark, tables.bar_feed(spark, tables_dir),
                              tables.symbols(spark, tables_dir), "stock",
                              new_run_dir(spark, "market"), answered=answered)
    return out.select(*DAILY_OUTPUT)


def job_crypto_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily coin load into a fresh lake; returns the bars it wrote."""
    out = jobs.daily_bar_load(spark, tables.bar_feed(spark, tables_dir),
                              tables.symbols(spark, tables_dir), "crypto",
                              new_run_dir(spark, "market"))
    return out.select(*DAILY_OUTPUT)


def job_bars_range_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One file per symbol for a local-date range; returns the files read back."""
    return jobs.export_bar_range(spark, tables.bar_feed(spark, tables_dir), EXPORT_START,
                                 EXPORT_END, new_run_dir(spark, "export"))


def job_ticks_to_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ticks to hourly bar files per ticker and local date; files read back."""
    out = jobs.ticks_to_bar_files(spark, tables.price_ticks(spark, tables_dir),
                                  tables.symbols(spark, tables_dir), new_run_dir(spark, "bars"))
    return out.select("ticker", "bar_date", "bar_time", "open", "high", "low", "close",
                      "volume", "dividends", "stock_splits")


def sink_bars_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest-fetch bars written one CSV per ticker and run date, read back."""
    out = jobs.write_daily_bar_files(spark, tables.bar_feed(spark, tables_dir),
                                     new_run_dir(spark, "bars"))
    return out.select(*DAILY_OUTPUT)


def job_market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report of every symbol: prices, change, volatility and rank among movers."""
    return M.daily_report(tables.bar_feed(spark, tables_dir), tables.symbols(spark, tables_dir))


def job_market_catchup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every day of each symbol that never completed, from bars built of the prints."""
    symbols = tables.symbols(spark, tables_dir)
    bars = M.provider_layout(M.hourly_bars(tables.price_ticks(spark, tables_dir), symbols))
    return jobs.catch_up(spark, symbols, tables.load_log(spark, tables_dir), bars,
                         new_run_dir(spark, "catchup"), RUN_START, RUN_END)


def job_bad_prints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prints far off the market, set aside before bars are built from the others."""
    root = new_run_dir(spark, "prints")
    jobs.set_aside_bad_prints(tables.price_ticks(spark, tables_dir), root)
    return spark.read.parquet(f"{root}/bad").select("seq", "ticker", "ts", "price", "usual_price", "deviation")


def job_adjusted_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly bars adjusted for later splits and dividends."""
    return returns.adjusted_bars(tables.bar_feed(spark, tables_dir), tables.symbols(spark, tables_dir))


def symbol_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the daily price changes of every pair of stocks and coins."""
    return returns.correlations(returns.daily_changes(tables.bar_feed(spark, tables_dir),
                                                      tables.symbols(spark, tables_dir)))


# --- reconciliation -----------------------------------------------------------------

def bar_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider bars against bars built from the trade prints, per (ticker, bar_start).

    Provider side: the newest fetch of each (ticker, run date); when two run
    dates hold a bar, the later run wins. Every bar present on either side
    appears once, with flags for each side and the differences
    (provider minus ticks) of open, high, low, close and volume.
    """
    feed = M.with_bar_instant(M.latest_bar_rows(tables.bar_feed(spark, tables_dir)))
    newest = F.max_by(F.struct("open", "high", "low", "close", "volume"),
                      F.struct("run_date", "fetch_id"))
    provider = (feed.where(F.col("bar_start").isNotNull())
                .groupBy("ticker", "bar_start").agg(newest.alias("p")))
    built = M.hourly_bars(tables.price_ticks(spark, tables_dir),
                          tables.symbols(spark, tables_dir))
    built = built.select("ticker", "bar_start",
                         F.struct("open", "high", "low", "close", "volume").alias("t"))
    both = provider.join(built, ["ticker", "bar_start"], "full_outer")
    return both.select(
        "ticker", "bar_start", F.col("p").isNotNull().alias("in_feed"),
        F.col("t").isNotNull().alias("in_ticks"),
        *[(F.col(f"p.{c}") - F.col(f"t.{c}")).alias(f"{c}_diff")
          for c in ("open", "high", "low", "close", "volume")])


def session_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prints, volume and volume-weighted price per stock, local day and session.

    Repeated prints count once; sessions are pre-market, regular and
    post-market. ``vwap`` is null when no print of the group has a size.
    """
    ticks = M.ticks_with_symbols(tables.price_ticks(spark, tables_dir),
                                 tables.symbols(spark, tables_dir), "stock")
    labelled = M.label_sessions(ticks).withColumn("local_date",
                                                  local_date("ts", "exchange_zone"))
    prints = M.distinct_prints(labelled, ["ticker", "local_date", "session"], ["price", "size"])
    sized = F.when(F.col("size").isNotNull(), F.col("price") * F.col("size"))
    return (prints.groupBy("ticker", "local_date", "session")
            .agg(F.count(F.lit(1)).alias("prints"),
                 F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("volume"),
                 (F.sum(sized) / F.sum(F.when(F.col("price").isNotNull(), F.col("size"))))
                 .alias("vwap")))

"""Market jobs: daily bar loads, range exports and tick-to-bar builds.

Loads write one provider-style CSV per (ticker, run date) and record each
completed pair in a completion log (Parquet, appended), which later runs and
the backfill check read: a pair already recorded is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefeeds import schemas
from lakefeeds.operators import market as M
from lakefeeds.operators import prints as P
from lakefeeds.operators import schedule as C
from lakefeeds.session import materialize
from lakefeeds.sinks import csvfiles
from lakefeeds.sinks.lake import clear_partitions

COMPLETION_LOG = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
])

# Seconds between the provider requests of one ticker.
PAUSE_S = 10.0

BAR_COLUMNS = ["bar_time", "open", "high", "low", "close", "volume", "dividends", "stock_splits"]

DAILY_KEYS = [T.StructField("ticker", T.StringType()), T.StructField("run_date", T.DateType())]


def completed_loads(spark: SparkSession, log_root: str, feed: str) -> DataFrame:
    """(ticker, run_date) pairs already recorded as loaded for ``feed``."""
    log = spark.read.schema(COMPLETION_LOG).parquet(log_root) if _exists(spark, log_root) \
        else spark.createDataFrame([], COMPLETION_LOG)
    return (log.where((F.col("feed") == feed) & (F.col("status") == "success"))
            .select(F.col("target").alias("ticker"), "run_date").distinct())


def record_completions(pairs: DataFrame, log_root: str, feed: str) -> None:
    """Append a success record per (ticker, run_date)."""
    (pairs.select(F.lit(feed).alias("feed"), F.col("ticker").alias("target"), "run_date",
                  F.lit("success").alias("status"), F.current_timestamp().alias("finished_at"))
     .write.mode("append").parquet(log_root))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def scheduled_feed_rows(fetched: DataFrame, symbols: DataFrame, asset_class: str) -> DataFrame:
    """Fetched bars of one asset class on its schedule, after each symbol's
    listing: stocks run Tuesday to Saturday, coins daily."""
    weekdays = list(C.FEED_SCHEDULE["stock" if asset_class == "stock" else "crypto"])
    sym = (symbols.where(F.col("asset_class") == asset_class)
           .select("ticker", "listed_from"))
    return (fetched.join(sym, "ticker")
            .where((F.col("run_date") > F.col("listed_from"))
                   & F.dayofweek("run_date").isin(weekdays))
            .drop("listed_from"))


def daily_bar_load(spark: SparkSession, fetched: DataFrame, symbols: DataFrame,
                   asset_class: str, root: str, answered: DataFrame | None = None) -> DataFrame:
    """Load the previous day's bars for each symbol and scheduled run date.

    ``fetched`` holds the provider's answers (bar_feed layout: one row per
    bar, several fetches per pair possible). The newest fetch of each pair is
    kept, values pass through uncleaned, and each pair becomes one CSV under
    ``<root>/<feed>/ticker=T/run_date=D/``. Pairs recorded in the completion
    log are skipped; written pairs are recorded after the files, and so are the
    (ticker, run_date) pairs of ``answered``, whose fetch succeeded but may have
    brought no bars (a holiday). Returns the
    loaded bars (checkpointed, so the files and the result come from one
    computation).
    """
    feed = "stocks" if asset_class == "stock" else "crypto"
    log_root = f"{root.rstrip('/')}/_loads"
    done = materialize(completed_loads(spark, log_root, feed))
    todo = scheduled_feed_rows(fetched, symbols, asset_class).join(
        done, ["ticker", "run_date"], "left_anti")
    bars = materialize(M.latest_bar_rows(todo).select("ticker", "run_date", *BAR_COLUMNS))
    csvfiles.write_bar_files(bars, f"{root.rstrip('/')}/{feed}", ["ticker", "run_date"])
    loaded = bars.select("ticker", "run_date")
    if answered is not None:
        empty = scheduled_feed_rows(answered.select("ticker", "run_date"), symbols, asset_class)
        loaded = loaded.unionByName(empty.join(done, ["ticker", "run_date"], "left_anti"))
    record_completions(loaded.distinct(), log_root, feed)
    return bars


def export_bar_range(spark: SparkSession, fetched: DataFrame, start: str, end: str,
                     root: str) -> DataFrame:
    """Export each symbol's bars with local date in ``[start, end)`` into one
    CSV per symbol under ``<root>/ticker=T/``; a new range replaces the
    symbol's earlier file. Returns the exported bars with ``bar_start``."""
    bars = materialize(M.bars_in_local_range(fetched, start, end))
    csvfiles.write_bar_files(bars, root, ["ticker"])
    # A ticker without bars in the new range must not keep the file of the old one.
    without = fetched.select("ticker").distinct().join(bars, "ticker", "left_anti")
    clear_partitions(without, root, schemas.BAR_CSV, fmt="csv")
    return bars.select("ticker", "bar_start", *BAR_COLUMNS[1:])


def ticks_to_bar_files(spark: SparkSession, ticks: DataFrame, symbols: DataFrame,
                       root: str) -> DataFrame:
    """Build hourly bars from all ticks and write them per (ticker, local
    bar date) in the provider's layout; only the written partitions are
    replaced. Returns the bars written."""
    bars = materialize(M.provider_layout(M.hourly_bars(ticks, symbols)))
    csvfiles.write_bar_files(bars, root, ["ticker", "bar_date"])
    return bars


def write_daily_bar_files(spark: SparkSession, fetched: DataFrame, root: str) -> DataFrame:
    """Write the newest fetch of every (ticker, run date) as one CSV each and
    read all files back."""
    csvfiles.write_bar_files(M.latest_bar_rows(fetched), root, ["ticker", "run_date"])
    return csvfiles.read_bar_files(spark, root, DAILY_KEYS)


def request_plan(pairs: DataFrame, pause_s: float = PAUSE_S) -> DataFrame:
    """Number each ticker's requests by run date and time them ``pause_s`` seconds apart."""
    nth = F.row_number().over(Window.partitionBy("ticker").orderBy("run_date"))
    return (pairs.withColumn("request_no", nth.cast("long"))
            .withColumn("offset_s", (pause_s * (F.col("request_no") - 1)).cast("long")))


def catch_up(spark: SparkSession, symbols: DataFrame, load_log: DataFrame, bars: DataFrame,
             root: str, start, end, pause_s: float = PAUSE_S) -> DataFrame:
    """Load every scheduled day of each symbol that was never loaded successfully.

    ``load_log`` holds earlier attempts; what this job loads is recorded in the
    completion log under ``root``. ``bars`` are the provider's answers in its layout: a
    request for run date D is answered by the bars of D-1, of which there may be none.
    Each answer with bars becomes one file; then all answered pairs are recorded, so a
    second run requests nothing and leaves the files alone.

    Returns the requests with their number, planned start, bars and volume.
    """
    log_root = f"{root.rstrip('/')}/_loads"
    earlier = load_log.select("feed", "target", "run_date", "status")
    if _exists(spark, log_root):
        earlier = earlier.unionByName(spark.read.schema(COMPLETION_LOG).parquet(log_root)
                                      .select(*earlier.columns))
    missing = C.missing_loads(C.expected_market_loads(symbols, start, end), earlier)
    requests = materialize(request_plan(missing.withColumnRenamed("target", "ticker"), pause_s))
    answers = materialize(
        bars.withColumn("run_date", F.date_add("bar_date", 1)).join(requests, ["ticker", "run_date"])
        .select("feed", "ticker", "run_date", *BAR_COLUMNS))
    for feed in ("stocks", "crypto"):
        csvfiles.write_bar_files(answers.where(F.col("feed") == feed), f"{root.rstrip('/')}/{feed}",
                                 ["ticker", "run_date"])
        record_completions(requests.where(F.col("feed") == feed), log_root, feed)
    held = answers.groupBy("ticker", "run_date").agg(F.count(F.lit(1)).alias("bars"),
                                                     F.sum("volume").alias("volume"))
    return requests.join(held, ["ticker", "run_date"], "left").select(
        "ticker", "run_date", "request_no", "offset_s",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("bars", "volume")])


def load_from_provider(spark: SparkSession, symbols: DataFrame, asset_class: str, start, end,
                       transport, root: str, concurrency: int | None = None,
                       min_interval_s: float = PAUSE_S) -> DataFrame:
    """The daily load of one asset class for run dates ``start`` .. ``end``,
    fetching from the provider.

    Fan-out (one request per symbol and scheduled run date, after listing)
    -> skip pairs already recorded as loaded -> fetch the previous day's bars
    on the executors, a ticker's requests ``min_interval_s`` apart -> land the answers once (Parquet under
    ``<root>/_fetched``) -> :func:`daily_bar_load` from the landed rows.
    """
    from lakefeeds.sources.fetch import fetch_price_history

    feed = "stocks" if asset_class == "stock" else "crypto"
    requests = materialize(C.fan_out_symbols(symbols.where(F.col("asset_class") == asset_class), start, end)
                .withColumnRenamed("ds", "run_date")
                .join(completed_loads(spark, f"{root.rstrip('/')}/_loads", feed),
                      ["ticker", "run_date"], "left_anti")
                .withColumnRenamed("run_date", "ds"))
    fetched = fetch_price_history(requests, transport, concurrency=concurrency,
                                  min_interval_s=min_interval_s)
    landing = f"{root.rstrip('/')}/_fetched/{feed}"
    answers = (fetched.withColumn("fetch_id", F.xxhash64("ticker", "run_date"))
               .withColumn("fetched_at", F.current_timestamp()))
    (answers.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date", "ticker").parquet(landing))
    pairs = requests.select("ticker", F.col("ds").alias("run_date"))
    landed = (spark.read.schema(answers.schema).parquet(landing)
              .join(pairs, ["ticker", "run_date"], "left_semi"))
    return daily_bar_load(spark, landed, symbols, asset_class, root, answered=pairs)


def main(argv: list[str] | None = None) -> None:
    """Command line for schedulers.

    ``daily --feed <bar feed parquet> --symbols <symbols parquet> --asset-class stock|crypto
    --root <lake root>`` loads the fetched bars; ``ticks --ticks <ticks parquet> --symbols
    <symbols parquet> --root <folder>`` builds the bar files from trade prints.
    """
    import argparse
    parser = argparse.ArgumentParser(description="Market lake jobs")
    parser.add_argument("job", choices=["daily", "ticks"])
    parser.add_argument("--feed")
    parser.add_argument("--ticks")
    parser.add_argument("--symbols", required=True)
    parser.add_argument("--asset-class", default="stock", choices=["stock", "crypto"])
    parser.add_argument("--root", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"lakefeeds_market_{args.job}").getOrCreate()
    symbols = spark.read.parquet(args.symbols)
    if args.job == "daily":
        daily_bar_load(spark, spark.read.parquet(args.feed), symbols, args.asset_class, args.root)
    else:
        ticks_to_bar_files(spark, spark.read.parquet(args.ticks), symbols, args.root)


if __name__ == "__main__":
    main()


# --- prints far off the market ------------------------------------------------------------

def set_aside_bad_prints(ticks: DataFrame, root: str, most: float = 0.2) -> None:
    """Write sound prints to ``<root>/sound`` and bad ones to ``<root>/bad``, each print once.

    A print is bad if its price is more than ``most`` above or below the usual price around it.
    """
    judged = materialize(P.with_deviation(P.with_usual_price(ticks)))
    bad = F.coalesce(F.abs("deviation") > most, F.lit(False))
    judged.where(~bad).select(*P.PRINT).write.mode("overwrite").parquet(f"{root}/sound")
    judged.where(bad).write.mode("overwrite").parquet(f"{root}/bad")

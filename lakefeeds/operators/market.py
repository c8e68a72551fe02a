"""Operators over market data: trade ticks, provider hourly bars and symbols.

Stock bars follow trading sessions: they restart at the 09:30 open and the
16:00 close, so the 09:00 and 15:30 bars last 30 minutes. Coins trade round
the clock and use whole UTC hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakefeeds.functions.timecols import (
    MICROS_PER_DAY, MICROS_PER_MINUTE, local_bar_text, local_date, local_minute_of_day,
    local_wall_micros, parse_bar_time)
from lakefeeds.operators.latest import keep_latest_fetch, latest_fetch_ids

# Session bounds in exchange-local minutes of the day: pre-market opens at
# 04:00, the regular session at 09:30, post-market at 16:00 and closes at 19:00.
PRE_OPEN = 240
REGULAR_OPEN = 570
POST_OPEN = 960
POST_CLOSE = 1140

BAR_MINUTES = 60


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- ticks ---------------------------------------------------------------------

def ticks_with_symbols(ticks: DataFrame, symbols: DataFrame, asset_class: str | None = None,
                       drop_null_price: bool = True) -> DataFrame:
    """Ticks of known symbols with their asset class and exchange zone.

    Unknown tickers drop out of the inner join. The symbol list is one row
    per instrument; Spark broadcasts it when its measured size allows and
    shuffles otherwise.
    """
    sym = symbols.select("ticker", "asset_class", "exchange_zone")
    if asset_class is not None:
        sym = sym.where(F.col("asset_class") == asset_class)
    t = ticks.select("ticker", "ts", "seq", "price", "size")
    if drop_null_price:
        t = t.where(F.col("price").isNotNull())
    return t.join(sym, "ticker", "inner")


def session_of(minute) -> Column:
    """'pre', 'regular' or 'post' for an exchange-local minute of day; null outside."""
    m = _col(minute)
    return (F.when((m >= PRE_OPEN) & (m < REGULAR_OPEN), F.lit("pre"))
            .when((m >= REGULAR_OPEN) & (m < POST_OPEN), F.lit("regular"))
            .when((m >= POST_OPEN) & (m < POST_CLOSE), F.lit("post")))


def session_bar_start_minute(minute) -> Column:
    """Local start minute of the session-anchored hourly bar holding ``minute``."""
    m = _col(minute)
    anchor = (F.when(m < REGULAR_OPEN, F.lit(PRE_OPEN))
              .when(m < POST_OPEN, F.lit(REGULAR_OPEN)).otherwise(F.lit(POST_OPEN)))
    return anchor + F.floor((m - anchor) / BAR_MINUTES).cast("int") * BAR_MINUTES


def label_sessions(ticks: DataFrame, prepost: bool = True) -> DataFrame:
    """Stock ticks labelled with their session; other prints are dropped.

    ``prepost=False`` keeps only the regular session. Needs ``exchange_zone``.
    """
    labelled = (ticks.withColumn("_minute", local_minute_of_day("ts", "exchange_zone"))
                .withColumn("session", session_of("_minute")).drop("_minute"))
    keep = ["pre", "regular", "post"] if prepost else ["regular"]
    return labelled.where(F.col("session").isin(keep))


def with_bar_key(ticks: DataFrame, prepost: bool = True) -> DataFrame:
    """Adds ``bar_key``: the bar's start as epoch microseconds of the local
    wall clock (stocks: session bars) or of UTC (coins: whole hours).

    The zone conversion runs once per tick, in its own projection (Catalyst
    does not inline an expensive expression that is used several times).
    Stock ticks before 04:00 or from 19:00 local get a null key, and with
    ``prepost=False`` so do pre- and post-market ticks. Needs ``asset_class``
    and ``exchange_zone``.
    """
    stock = F.col("asset_class") == "stock"
    t = ticks.withColumn("_wall", F.when(stock, local_wall_micros("ts", "exchange_zone")))
    wall = F.col("_wall")
    minute = (F.pmod(wall, F.lit(MICROS_PER_DAY)) / MICROS_PER_MINUTE).cast("int")
    day_start = wall - F.pmod(wall, F.lit(MICROS_PER_DAY))
    in_hours = ((minute >= PRE_OPEN) & (minute < POST_CLOSE) if prepost
                else (minute >= REGULAR_OPEN) & (minute < POST_OPEN))
    stock_key = day_start + session_bar_start_minute(minute).cast("long") * MICROS_PER_MINUTE
    utc = F.unix_micros("ts")
    hour_key = utc - F.pmod(utc, F.lit(BAR_MINUTES * MICROS_PER_MINUTE))
    key = F.when(stock, F.when(in_hours, stock_key)).otherwise(hour_key)
    return t.withColumn("bar_key", key).drop("_wall")


def bar_start_of_key() -> Column:
    """The instant a ``bar_key`` denotes (local wall time back through the zone)."""
    local = F.timestamp_micros(F.col("bar_key"))
    return F.when(F.col("asset_class") == "stock",
                  F.to_utc_timestamp(local, F.col("exchange_zone"))).otherwise(local)


def with_bar_start(ticks: DataFrame) -> DataFrame:
    """Adds ``bar_start`` (an instant) per tick and drops out-of-hours stock ticks."""
    return (with_bar_key(ticks).withColumn("bar_start", bar_start_of_key())
            .where(F.col("bar_key").isNotNull()).drop("bar_key"))


def print_order() -> Column:
    """One number that orders prints by (ts, seq); unlike a struct it fits a hash aggregate."""
    return (F.unix_micros("ts").cast("decimal(38,0)") * F.lit(10**18).cast("decimal(38,0)")
            + F.col("seq")).cast("decimal(38,0)")


def bar_measures() -> list[Column]:
    """Open, high, low, close, volume of a group of ticks; splits and dividends 0.0.

    Open and close are the prices of the first and last tick by (ts, seq).
    All are algebraic aggregates, so Spark combines them map-side and a hot
    ticker costs one partial row per task and bar.
    """
    order = print_order()
    return [F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("volume"),
            F.lit(0.0).alias("dividends"),
            F.lit(0.0).alias("stock_splits")]


def distinct_prints(ticks: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per print (``seq``) with its ``keys`` and ``values``.

    Rows sharing a ``seq`` are copies, so any copy's values serve. Grouping on
    the keys plus ``seq`` keeps the aggregate buffers fixed-width (a hash
    aggregate rather than a sort), and hashing on ``seq`` spreads a hot
    ticker evenly.
    """
    return ticks.groupBy(*keys, "seq").agg(*[F.first(v).alias(v) for v in values])


def hourly_bars(ticks: DataFrame, symbols: DataFrame, asset_class: str | None = None,
                prepost: bool = True) -> DataFrame:
    """Hourly bars per (ticker, bar_start) from trade ticks.

    Repeated prints (same ``seq``) count once; ``prepost=False`` builds stock
    bars from the regular session only. Columns: ticker, exchange_zone,
    bar_start and the seven bar values.

    The only full exchange of the ticks is the print deduplication; its rows
    carry just ticker, bar key, seq, ts, price and size. Zone and asset class
    depend on the ticker alone and are joined back onto the (far fewer) bars.
    """
    keys = ["ticker", "bar_key"]
    t = with_bar_key(ticks_with_symbols(ticks, symbols, asset_class), prepost)
    bars = (distinct_prints(t.select("ticker", "bar_key", "seq", "ts", "price", "size"), keys,
                            ["ts", "price", "size"])
            .groupBy(*keys).agg(*bar_measures(), F.count("bar_key").alias("_keyed")))
    sym = symbols.select("ticker", "asset_class", "exchange_zone")
    # Out-of-hours ticks share a null key; dropping that group after the
    # aggregate keeps the filter from being pushed under the key projection.
    return (bars.where(F.col("_keyed") > 0).join(sym, "ticker")
            .select("ticker", "exchange_zone", bar_start_of_key().alias("bar_start"),
                    "open", "high", "low", "close", "volume", "dividends", "stock_splits"))


def provider_layout(bars: DataFrame) -> DataFrame:
    """Bars in the provider's layout: local ``bar_date`` and ``bar_time`` text
    with its UTC offset (``-05:00``, ``-04:00``, ``+00:00``)."""
    return bars.select("ticker", local_date("bar_start", "exchange_zone").alias("bar_date"),
                       local_bar_text("bar_start", "exchange_zone").alias("bar_time"),
                       "open", "high", "low", "close", "volume", "dividends", "stock_splits",
                       "bar_start")


def filter_local_date_range(ticks: DataFrame, start: str, end: str) -> DataFrame:
    """Ticks whose exchange-local date is in ``[start, end)``; adds ``local_date``."""
    d = local_date("ts", "exchange_zone")
    return (ticks.withColumn("local_date", d)
            .where((F.col("local_date") >= F.to_date(F.lit(start)))
                   & (F.col("local_date") < F.to_date(F.lit(end)))))


# --- provider bars ---------------------------------------------------------------

def latest_bar_rows(bars: DataFrame) -> DataFrame:
    """Rows of the newest fetch of each (ticker, run_date), repeated rows once.

    Rows equal in (fetch_id, bar_time) are identical copies, so a whole-row
    ``distinct`` (a hash aggregate, combined map-side) keeps one of each.
    """
    return keep_latest_fetch(bars, ["ticker", "run_date"], "fetch_id", "fetched_at").distinct()


def latest_fetch_summary(bars: DataFrame) -> DataFrame:
    """Per (ticker, run_date): the kept fetch, how many fetches, its distinct bars."""
    chosen = latest_fetch_ids(bars, ["ticker", "run_date"], "fetch_id", "fetched_at")
    counts = (bars.join(chosen.select("ticker", "run_date", "fetch_id"),
                        ["ticker", "run_date", "fetch_id"], "left_semi")
              .groupBy("ticker", "run_date")
              .agg(F.count_distinct("bar_time").alias("bars")))
    return (chosen.join(counts, ["ticker", "run_date"], "left")
            .select("ticker", "run_date", "fetch_id", "fetches",
                    F.coalesce("bars", F.lit(0)).alias("bars")))


def with_bar_instant(bars: DataFrame, text_col: str = "bar_time") -> DataFrame:
    """Adds ``bar_start`` (the instant the local text denotes) and ``utc_offset``."""
    instant, offset = parse_bar_time(text_col)
    return bars.withColumn("bar_start", instant).withColumn("utc_offset", offset)


def bars_in_local_range(bars: DataFrame, start: str, end: str) -> DataFrame:
    """Latest-fetch bars whose written local date is in ``[start, end)``, one per
    (ticker, bar_start); when two run dates hold a bar the later run wins."""
    local_day = F.try_to_date(F.substring("bar_time", 1, 10), "yyyy-MM-dd")
    return current_bars(latest_bar_rows(bars).where(
        (local_day >= F.to_date(F.lit(start))) & (local_day < F.to_date(F.lit(end)))))


def current_bars(bars: DataFrame) -> DataFrame:
    """One row per (ticker, bar_start); when two run dates hold a bar the later wins."""
    values = ["bar_time", "open", "high", "low", "close", "volume", "dividends", "stock_splits"]
    newest = F.max_by(F.struct(*values), F.struct("run_date", "fetch_id"))
    return (with_bar_instant(bars).groupBy("ticker", "bar_start").agg(newest.alias("b"))
            .select("ticker", "bar_start", *[F.col(f"b.{v}").alias(v) for v in values]))


def daily_report(bars: DataFrame, symbols: DataFrame, days: int = 20) -> DataFrame:
    """Each symbol's trading day, its change, volatility and rank among the movers.

    Stocks count from 09:30 to 16:00 local time, coins around the clock; bars that
    lack a price are left out. ``change`` compares with the close of the symbol's
    previous day here. ``volatility`` is the deviation of its last ``days`` changes.
    Windows hold one row per day of a symbol, or per symbol of a day.
    """
    minute = (F.substring("bar_time", 12, 2).try_cast("int") * 60
              + F.substring("bar_time", 15, 2).try_cast("int"))
    priced = F.expr("open + high + low + close").isNotNull()
    known = (current_bars(latest_bar_rows(bars)).where(priced)
             .join(symbols.select("ticker", "asset_class"), "ticker")
             .where((F.col("asset_class") != "stock")
                    | ((minute >= REGULAR_OPEN) & (minute < POST_OPEN))))
    daily = (known.groupBy("ticker", "asset_class", F.try_to_date(
        F.substring("bar_time", 1, 10), "yyyy-MM-dd").alias("trade_date"))
        .agg(F.min_by("open", "bar_start").alias("open"), F.max("high").alias("high"),
             F.min("low").alias("low"), F.max_by("close", "bar_start").alias("close"),
             F.sum(F.coalesce("volume", F.lit(0))).alias("volume")))
    by_day = Window.partitionBy("ticker").orderBy("trade_date")
    before = F.col("before")
    changed = (daily.withColumn("before", F.lag("close").over(by_day))
               .withColumn("change", F.when(before != 0, F.col("close") / before - 1))
               .withColumn("changes", F.count("change").over(by_day)))
    latest = Window.partitionBy("ticker").orderBy("changes").rangeBetween(1 - days, 0)
    movers = Window.partitionBy("asset_class", "trade_date").orderBy(F.desc_nulls_last("change"))
    return changed.select(
        "ticker", "trade_date", "asset_class", "open", "high", "low", "close", "volume", "change",
        F.when(F.col("changes") >= days, F.stddev_samp("change").over(latest)).alias("volatility"),
        F.when(F.col("change").isNotNull(), F.rank().over(movers).cast("long")).alias("mover_rank"))

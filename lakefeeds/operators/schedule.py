"""Run calendars, request fan-out and the search for loads still missing.

A schedule is a set of weekdays (Spark's ``dayofweek``: 1 = Sunday .. 7 =
Saturday). Run dates are generated per row with ``sequence`` and
``explode``, so a calendar never needs a join against a dates table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefeeds.functions.text import slug
from lakefeeds.functions.timecols import api_timestamp, utc_midnight

# Weekday sets of the three schedules (dayofweek numbers, Sunday = 1).
DAILY = (1, 2, 3, 4, 5, 6, 7)
TUE_SAT = (3, 4, 5, 6, 7)
MONDAYS = (2,)
SCHEDULES = {"daily": DAILY, "tue_sat": TUE_SAT, "mondays": MONDAYS}

# Run dates of each feed: stocks load Tuesday to Saturday (the previous
# trading day), coins every day, weather on Mondays.
FEED_SCHEDULE = {"stock": TUE_SAT, "crypto": DAILY}


def _date(value) -> Column:
    return value if isinstance(value, Column) else F.to_date(F.lit(str(value)))


def run_dates(start, end, weekdays) -> Column:
    """Array of the dates in ``[start, end]`` whose weekday is in ``weekdays``;
    empty when ``start`` is after ``end``."""
    days = F.array(*[F.lit(d) for d in weekdays])
    first, last = _date(start), _date(end)
    return F.when(first <= last, F.filter(F.sequence(first, last),
                                          lambda d: F.array_contains(days, F.dayofweek(d)))
                  ).otherwise(F.array().cast("array<date>"))


def run_calendar(bounds: DataFrame, schedules: dict | None = None) -> DataFrame:
    """Scheduled intervals for each schedule between ``start`` and ``end``.

    ``bounds`` has columns ``start`` and ``end`` (one row per span). Each
    interval starts at ``ds`` 00:00 UTC and ends at 00:00 UTC of the next
    scheduled date, even past ``end``.
    Columns: schedule, ds, interval_start, interval_end.
    """
    schedules = schedules or SCHEDULES
    rows = []
    for name, weekdays in schedules.items():
        rows.append(bounds.select(
            F.lit(name).alias("schedule"),
            F.explode(run_dates(F.col("start"), F.col("end"), weekdays)).alias("ds"),
            F.lit(list(weekdays)).alias("_days")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    nxt = F.array_min(F.filter(
        F.transform(F.sequence(F.lit(1), F.lit(7)), lambda k: F.date_add(F.col("ds"), k)),
        lambda d: F.array_contains(F.col("_days"), F.dayofweek(d))))
    return out.select("schedule", "ds", utc_midnight("ds").alias("interval_start"),
                      utc_midnight(nxt).alias("interval_end"))


def fan_out_symbols(symbols: DataFrame, start, end) -> DataFrame:
    """One unit of fetch work per symbol and scheduled run date.

    Stocks run Tuesday to Saturday, coins daily, from ``start`` to ``end``
    and only after the symbol's ``listed_from``. The request covers
    ``start_date`` = ds - 1 (end exclusive at ds).
    Columns: ticker, asset_class, ds, ds_nodash, start_date, end_date.
    """
    first = F.greatest(_date(start), F.date_add("listed_from", 1))
    stock_days = run_dates(first, _date(end), FEED_SCHEDULE["stock"])
    coin_days = run_dates(first, _date(end), FEED_SCHEDULE["crypto"])
    days = F.when(F.col("asset_class") == "stock", stock_days).otherwise(coin_days)
    return (symbols.select("ticker", "asset_class", F.explode(days).alias("ds"))
            .select("ticker", "asset_class", "ds", F.date_format("ds", "yyyyMMdd").alias("ds_nodash"),
                    F.date_sub("ds", 1).alias("start_date"), F.col("ds").alias("end_date")))


def feed_of(asset_class) -> Column:
    """Lake feed name of an asset class."""
    return F.when(F.col(asset_class) == "stock", F.lit("stocks")).otherwise(F.lit("crypto"))


def expected_market_loads(symbols: DataFrame, start, end) -> DataFrame:
    """(feed, target, run_date) of every scheduled market load."""
    return (fan_out_symbols(symbols, start, end)
            .select(feed_of("asset_class").alias("feed"), F.col("ticker").alias("target"),
                    F.col("ds").alias("run_date")))


def expected_weekly_loads(targets: DataFrame, feed: str, first_week, last_week) -> DataFrame:
    """(feed, target, run_date) of a weekly feed for each target, every 7 days."""
    weeks = F.sequence(_date(first_week), _date(last_week), F.expr("INTERVAL 7 DAYS"))
    return targets.select(F.lit(feed).alias("feed"), F.col("target"),
                          F.explode(weeks).alias("run_date"))


def missing_loads(expected: DataFrame, load_log: DataFrame) -> DataFrame:
    """Expected loads without a successful completion record.

    Failed or running attempts do not count; a logged success counts even if
    it brought no rows (a holiday).
    """
    done = (load_log.where(F.col("status") == "success")
            .select("feed", "target", "run_date"))
    return expected.join(done, ["feed", "target", "run_date"], "left_anti")


def bar_gaps(symbols: DataFrame, bars: DataFrame, holidays: DataFrame, start, end) -> DataFrame:
    """Scheduled symbol run dates with no bars although the market was open.

    The data day is ds - 1. A stock's day is expected unless it is a weekend
    or one of its exchange's holidays; coins always are.
    Columns: ticker, run_date, data_day.
    """
    requests = (fan_out_symbols(symbols, start, end)
                .join(symbols.select("ticker", "exchange_zone"), "ticker")
                .select("ticker", "asset_class", "exchange_zone",
                        F.col("ds").alias("run_date"), F.col("start_date").alias("data_day")))
    closed = holidays.select("exchange_zone", F.col("day").alias("data_day")).distinct()
    weekend = F.dayofweek("data_day").isin(1, 7)
    stocks_open = (requests.where((F.col("asset_class") == "stock") & ~weekend)
                   .join(closed, ["exchange_zone", "data_day"], "left_anti"))
    coins = requests.where(F.col("asset_class") != "stock")
    expected = stocks_open.unionByName(coins).select("ticker", "run_date", "data_day")
    present = bars.select("ticker", "run_date").distinct()
    return expected.join(present, ["ticker", "run_date"], "left_anti")


def run_keys(dates: DataFrame, date_col: str = "ds") -> DataFrame:
    """Text forms of a daily run interval: yyyy-MM-dd, yyyyMMdd and the API
    instants of its start and end (``...T00:00:00.00Z``), all in UTC."""
    d = F.col(date_col)
    return dates.select(d.alias("ds"), F.date_format(d, "yyyy-MM-dd").alias("ds_text"),
                        F.date_format(d, "yyyyMMdd").alias("ds_nodash"),
                        api_timestamp(d).alias("start_api"),
                        api_timestamp(F.date_add(d, 1)).alias("end_api"))


def lake_path(feed, target, run_date) -> Column:
    """Lake file path of one load of a feed."""
    f, t, d = F.col(feed), F.col(target), F.col(run_date)
    s = slug(t)
    day = F.date_format(d, "yyyy-MM-dd")
    nodash = F.date_format(d, "yyyyMMdd")
    return (F.when(f == "search", F.concat(F.lit("bronze/search_"), s, F.lit("/extract_date="),
                                            day, F.lit("/"), s, F.lit("_"), nodash, F.lit(".json")))
            .when(f == "stocks", F.concat(F.lit("stocks/"), t, F.lit("/"), t, F.lit("_"),
                                          nodash, F.lit(".csv")))
            .when(f == "crypto", F.concat(F.lit("crypto/"), t, F.lit("/"), t, F.lit("_"),
                                          nodash, F.lit(".csv")))
            .when(f == "weather", F.concat(F.lit("weather/"), s, F.lit("/week="), day,
                                           F.lit("/raw_data.csv"))))

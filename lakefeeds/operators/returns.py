"""Prices compared over time and between symbols."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakefeeds.functions.timecols import created_date
from lakefeeds.operators.market import POST_OPEN, REGULAR_OPEN, current_bars, latest_bar_rows
from lakefeeds.session import materialize

# Symbols of a block; two blocks are compared at a time.
BLOCK = 256


def last_close():
    """The last close of a group of bars that is not null."""
    return F.max_by("close", F.when(F.col("close").isNotNull(), F.col("bar_start")))


def adjusted_bars(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Every stored bar with its prices adjusted for later splits and dividends.

    A date with a split or dividend scales all earlier dates of its ticker: by one over
    the split, and by the share of the close before it that the dividend left. The bars
    of a ticker's last date stay as they are.
    """
    prices = ["open", "high", "low", "close"]
    known = materialize(current_bars(latest_bar_rows(bars))
                        .join(symbols.select("ticker"), "ticker", "left_semi")
                        .withColumn("trade_date", created_date("bar_time")))
    split = F.when(F.col("stock_splits") != 0, F.col("stock_splits")).otherwise(1.0)
    days = known.groupBy("ticker", "trade_date").agg(
        F.product(split).alias("split"), F.sum(F.coalesce("dividends", F.lit(0.0))).alias("dividend"),
        last_close().alias("last"))
    by_day = Window.partitionBy("ticker").orderBy("trade_date")
    prior = F.last("last", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    left = F.when(F.col("prior") != 0, 1 - F.col("dividend") / F.col("prior")).otherwise(1.0)
    later = Window.partitionBy("ticker").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    factors = (days.withColumn("prior", prior).withColumn("step", left / F.col("split"))
               .select("ticker", "trade_date", F.coalesce(F.product("step").over(later), F.lit(1.0)).alias("factor")))
    return known.join(factors, ["ticker", "trade_date"]).select(
        "ticker", "bar_time", "trade_date", "factor", *[(F.col(p) * F.col("factor")).alias(p) for p in prices])


def daily_changes(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Each ticker's relative change from its previous date with a close: ticker, trade_date,
    previous, change. Stocks count from 09:30 to 16:00 local time, coins around the clock.
    """
    minute = (F.substring("bar_time", 12, 2).try_cast("int") * 60
              + F.substring("bar_time", 15, 2).try_cast("int"))
    closes = (current_bars(latest_bar_rows(bars)).where(F.col("close").isNotNull())
              .join(symbols.select("ticker", "asset_class"), "ticker")
              .where((F.col("asset_class") != "stock") | ((minute >= REGULAR_OPEN) & (minute < POST_OPEN)))
              .groupBy("ticker", created_date("bar_time").alias("trade_date")).agg(last_close().alias("close")))
    by_day = Window.partitionBy("ticker").orderBy("trade_date")
    before = F.lag("close").over(by_day)
    return (closes.withColumn("previous", F.lag("trade_date").over(by_day))
            .withColumn("change", F.when(before != 0, F.col("close") / before - 1))
            .where(F.col("change").isNotNull()).drop("close"))


def _correlated(left: pd.DataFrame, right: pd.DataFrame, least: int) -> pd.DataFrame:
    """Pairs of two blocks of symbols with their common days and correlation."""
    steps = pd.Index(np.unique(np.concatenate([*left["steps"], *right["steps"]])))

    def table(block):
        changes, held = np.zeros((2, len(block), len(steps)))
        for i, (days, values) in enumerate(zip(block["steps"], block["changes"], strict=True)):
            at = steps.get_indexer(days)
            changes[i, at], held[i, at] = values, 1
        return changes, held

    (x, in_x), (y, in_y) = table(left), table(right)
    days = in_x @ in_y.T
    a, b = np.nonzero((days > 0) & (left["ticker"].to_numpy()[:, None] < right["ticker"].to_numpy()))
    n = days[a, b]
    sum_x, sum_y = (x @ in_y.T)[a, b], (in_x @ y.T)[a, b]
    square_x, square_y = ((x * x) @ in_y.T)[a, b], (in_x @ (y * y).T)[a, b]
    spread_x, spread_y = square_x - sum_x**2 / n, square_y - sum_y**2 / n
    # Sums of equal changes differ from zero only by rounding.
    moved = (n >= least) & (spread_x > 1e-12 * square_x) & (spread_y > 1e-12 * square_y)
    together = (x @ y.T)[a, b] - sum_x * sum_y / n
    found = np.full(len(n), None, object)
    found[moved] = together[moved] / np.sqrt(spread_x[moved] * spread_y[moved])
    return pd.DataFrame({"ticker_a": left["ticker"].to_numpy()[a], "ticker_b": right["ticker"].to_numpy()[b],
                         "n_days": n.astype(int), "correlation": found})


def correlations(changes: DataFrame, least: int = 20, block: int = BLOCK) -> DataFrame:
    """Pearson correlation of the daily changes of every pair of tickers.

    Changes match if they lead from the same date to the same date, so a stock's weekend is
    not set against a coin's day. Pairs with fewer than ``least`` matches or a side that
    never varies have a null correlation. A ticker's changes are one row as long as the
    calendar; blocks of tickers meet two at a time and are compared as matrices.
    """
    step = F.unix_date("trade_date").cast("long") * 1_000_000 + F.datediff("trade_date", "previous")
    series = materialize(changes.groupBy("ticker").agg(
        F.collect_list(F.struct(step.alias("step"), "change")).alias("all"))
        .select("ticker", F.col("all.step").alias("steps"), F.col("all.change").alias("changes")))
    blocks = -(-series.count() // block) or 1
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    pairs = (series.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = (rows[rows["own"] == k] for k in key)
        both = [(low, high)] if key[0] == key[1] else [(low, high), (high, low)]
        return pd.concat([_correlated(a, b, least) for a, b in both if len(a) and len(b)]
                         or [pd.DataFrame(columns=["ticker_a", "ticker_b", "n_days", "correlation"])])

    return pairs.groupBy("low", "high").applyInPandas(
        compare, "ticker_a string, ticker_b string, n_days bigint, correlation double")

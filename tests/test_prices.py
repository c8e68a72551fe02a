"""Bad prints, adjusted prices and correlations against plain Python, on made-up prices."""

import random
from datetime import datetime, timedelta, timezone
from statistics import correlation, median

import pytest

from lakefeeds.operators import prints, returns
from lakefeeds.plans import market

START = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
BAR = ("fetch_id long, ticker string, run_date date, bar_time string, open double, high double, low double, "
       "close double, volume long, dividends double, stock_splits double, fetched_at timestamp")


@pytest.mark.parametrize("slot_s", [1, 60, 100_000])
def test_usual_prices_equal_brute_force_across_slots(spark, slot_s):
    rng = random.Random(5)
    rows = [(t, START + timedelta(seconds=rng.randrange(900)), seq, rng.choice([None, 0.0, 5.0, 5.5, 6.0, 20.0]), 1,
             START) for seq, t in enumerate(["hot"] * 300 + ["b"] * 12 + ["lone"])]
    schema = "ticker string, ts timestamp, seq long, price double, size long, received_at timestamp"
    ticks = spark.createDataFrame(rng.sample(rows + rows[:50], len(rows) + 50), schema)
    found = {r.seq: r.usual_price for r in prints.with_usual_price(ticks, slot_s=slot_s).collect()}
    expected = dict.fromkeys(range(len(rows)))
    for ticker in ("hot", "b"):
        line = sorted((ts, seq, p) for t, ts, seq, p, *_ in rows if t == ticker and p is not None)
        for i, (_, seq, _) in enumerate(line):
            expected[seq] = median(p for _, _, p in line[max(i - 10, 0):i] + line[i + 1:i + 11])
    assert found == expected


def test_sound_and_bad_prints_are_all_prints(spark, scratch):
    values = [10.0, 10.0, 12.0, 12.1, None, 10.0, 7.9, 10.0, 10.0]
    rows = [("a", START + timedelta(seconds=i), i, p, None, START) for i, p in enumerate(values)]
    ticks = spark.createDataFrame(
        rows * 2, "ticker string, ts timestamp, seq long, price double, size long, received_at timestamp")
    market.set_aside_bad_prints(ticks, scratch)
    bad = {r.seq for r in spark.read.parquet(f"{scratch}/bad").collect()}
    sound = spark.read.parquet(f"{scratch}/sound")
    assert bad == {3, 6} and sorted(r.seq for r in sound.collect()) == [0, 1, 2, 4, 5, 7, 8]
    assert sound.columns == ticks.columns


def bars(spark, days):
    """One bar per (ticker, day, close, dividend, split)."""
    rows = []
    for number, (ticker, day, close, dividend, split) in enumerate(days):
        date = START.date() + timedelta(days=day)
        rows.append((number, ticker, date, f"{date} 10:00:00+00:00", close, close, close, close, 1, dividend,
                     split, START))
    return spark.createDataFrame(rows, BAR)


def test_prices_are_adjusted_for_later_events_only(spark):
    feed = bars(spark, [("a", 0, 100.0, None, 0.0), ("a", 1, None, 0.0, None), ("a", 2, 90.0, 10.0, 0.0),
                        ("a", 5, 30.0, 0.0, 3.0), ("b", 0, 5.0, 1.0, 2.0), ("unlisted", 0, 1.0, 0.0, 0.0)])
    symbols = spark.createDataFrame([("a", "stock"), ("b", "crypto")], "ticker string, asset_class string")
    rows = {(r.ticker, r.trade_date.day): (r.factor, r.close) for r in returns.adjusted_bars(feed, symbols).collect()}
    # A dividend of 10 on a close of 100 leaves 0.9; three new shares for one leave a third.
    assert rows == {("a", 4): (pytest.approx(0.3), pytest.approx(30)), ("a", 5): (pytest.approx(0.3), None),
                    ("a", 6): (pytest.approx(1 / 3), pytest.approx(30)), ("a", 9): (1.0, 30.0), ("b", 4): (1.0, 5.0)}


@pytest.mark.parametrize("block", [2, 100])
def test_correlations_equal_brute_force(spark, block):
    rng = random.Random(6)
    closes = {}
    for name in ("a", "b", "c", "d", "short"):
        kept = sorted(rng.sample(range(60), 55 if name != "short" else 12))
        closes[name] = {day: rng.uniform(5, 9) for day in kept}
    closes["flat"] = {day: 3.0 for day in range(60)}
    closes["doubling"] = {day: 1.1**day for day in range(60)}
    closes["zero"] = {0: 0.0, 1: 1.0}
    feed = bars(spark, [(t, day, p, 0.0, 0.0) for t, line in closes.items() for day, p in line.items()])
    symbols = spark.createDataFrame([(t, "crypto") for t in closes], "ticker string, asset_class string")
    changes = {}
    for ticker, line in closes.items():
        days = sorted(line)
        changes[ticker] = {(a, b): line[b] / line[a] - 1 for a, b in zip(days, days[1:], strict=False) if line[a]}
    expected = {}
    for a in closes:
        for b in closes:
            both = sorted(changes[a].keys() & changes[b].keys())
            if a < b and both:
                steady = {"flat", "doubling"} & {a, b} or len(both) < 20
                expected[a, b] = (len(both), None if steady else pytest.approx(correlation(
                    [changes[a][k] for k in both], [changes[b][k] for k in both])))
    rows = returns.correlations(returns.daily_changes(feed, symbols), block=block).collect()
    assert {(r.ticker_a, r.ticker_b): (r.n_days, r.correlation) for r in rows} == expected

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from lakefeeds.operators import market as M

NY = ZoneInfo("America/New_York")
SYMBOLS = [("ACME", "stock", "America/New_York", "USD"), ("COIN", "crypto", "UTC", "USD")]


def _symbols(spark):
    return spark.createDataFrame(SYMBOLS, "ticker string, asset_class string, exchange_zone string, "
                                          "currency string")


def _ticks(spark, rows):
    """Trade prints built by each test (made up for the test)."""
    return spark.createDataFrame(rows, "ticker string, ts timestamp, seq long, price double, "
                                       "size long")


def _local(y, mo, d, h, mi, s=0):
    return datetime(y, mo, d, h, mi, s, tzinfo=NY).astimezone(timezone.utc)


def test_session_bar_boundaries(spark):
    cases = {(9, 29, 59): "09:00", (9, 30, 0): "09:30", (10, 29, 59): "09:30",
             (15, 59, 59): "15:30", (16, 0, 0): "16:00", (4, 0, 0): "04:00", (18, 59, 59): "18:00"}
    rows = [("ACME", _local(2024, 1, 3, *hms), i, 10.0 + i, 1) for i, hms in enumerate(cases)]
    rows += [("ACME", _local(2024, 1, 3, 3, 59, 59), 100, 1.0, 1),
             ("ACME", _local(2024, 1, 3, 19, 0, 0), 101, 1.0, 1)]
    bars = M.provider_layout(M.hourly_bars(_ticks(spark, rows), _symbols(spark))).collect()
    starts = sorted(r["bar_time"][11:16] for r in bars)
    assert starts == sorted(set(cases.values()))
    assert all(r["bar_time"].endswith("-05:00") for r in bars)


def test_july_offset_and_open_close_by_seq(spark):
    t = _local(2024, 7, 9, 10, 0)
    rows = [("ACME", t, 2, 11.0, 5), ("ACME", t, 1, 10.0, 5), ("ACME", t, 3, 12.0, None),
            ("ACME", t, 3, 12.0, None), ("ACME", t, 4, None, 7)]
    bar = M.provider_layout(M.hourly_bars(_ticks(spark, rows), _symbols(spark))).collect()
    assert len(bar) == 1
    b = bar[0]
    assert b["bar_time"] == "2024-07-09 09:30:00-04:00"
    assert (b["open"], b["close"], b["high"], b["low"], b["volume"]) == (10.0, 12.0, 12.0, 10.0, 10)


def test_crypto_uses_utc_hours(spark):
    rows = [("COIN", datetime(2024, 1, 3, 23, 59, 59, tzinfo=timezone.utc), 1, 5.0, 1),
            ("COIN", datetime(2024, 1, 4, 0, 0, 0, tzinfo=timezone.utc), 2, 6.0, 1),
            ("GHOST", datetime(2024, 1, 4, 0, 0, 0, tzinfo=timezone.utc), 3, 6.0, 1)]
    bars = M.provider_layout(M.hourly_bars(_ticks(spark, rows), _symbols(spark))).collect()
    assert sorted(r["bar_time"] for r in bars) == ["2024-01-03 23:00:00+00:00",
                                                  "2024-01-04 00:00:00+00:00"]


def test_session_labels_and_regular_only(spark):
    rows = [("ACME", _local(2024, 1, 3, 8, 0), 1, 1.0, 1),
            ("ACME", _local(2024, 1, 3, 12, 0), 2, 1.0, 1),
            ("ACME", _local(2024, 1, 3, 17, 0), 3, 1.0, 1),
            ("ACME", _local(2024, 1, 3, 20, 0), 4, 1.0, 1)]
    ticks = M.ticks_with_symbols(_ticks(spark, rows), _symbols(spark), "stock")
    labels = {r["seq"]: r["session"] for r in M.label_sessions(ticks).collect()}
    assert labels == {1: "pre", 2: "regular", 3: "post"}
    assert [r["seq"] for r in M.label_sessions(ticks, prepost=False).collect()] == [2]


def test_bar_results_do_not_depend_on_partitioning(spark):
    rows = [("ACME", _local(2024, 1, 3, 9 + i % 8, (i * 7) % 60), i, 10.0 + i % 13, i % 5)
            for i in range(400)]
    ticks = _ticks(spark, rows)
    a = sorted(map(tuple, M.hourly_bars(ticks, _symbols(spark)).collect()))
    b = sorted(map(tuple, M.hourly_bars(ticks.repartition(7), _symbols(spark)).collect()))
    assert a == b


def test_regular_session_only_bars(spark):
    rows = [("ACME", _local(2024, 1, 3, 8, 0), 1, 1.0, 1),
            ("ACME", _local(2024, 1, 3, 9, 45), 2, 2.0, 1),
            ("ACME", _local(2024, 1, 3, 17, 0), 3, 3.0, 1)]
    bars = M.provider_layout(M.hourly_bars(_ticks(spark, rows), _symbols(spark),
                                           prepost=False)).collect()
    assert [r["bar_time"][11:16] for r in bars] == ["09:30"]

from datetime import date, datetime


from lakefeeds.operators import schedule as C


def _bounds(spark, start, end):
    return spark.createDataFrame([(start, end)], "start date, end date")


def test_daily_and_tue_sat_calendars(spark):
    cal = C.run_calendar(_bounds(spark, date(2023, 1, 26), date(2023, 1, 31))).collect()
    daily = [r for r in cal if r["schedule"] == "daily"]
    assert len(daily) == 6
    tue_sat = sorted((r["ds"], r["interval_end"]) for r in cal if r["schedule"] == "tue_sat")
    assert [d.day for d, _ in tue_sat] == [26, 27, 28, 31]
    ends = dict(tue_sat)
    assert ends[date(2023, 1, 28)] == datetime(2023, 1, 31)


def test_monday_schedule_interval(spark):
    cal = C.run_calendar(_bounds(spark, date(2023, 1, 4), date(2023, 1, 20)),
                         {"mondays": C.MONDAYS}).collect()
    first = min(cal, key=lambda r: r["ds"])
    assert first["ds"] == date(2023, 1, 9)
    assert first["interval_end"] == datetime(2023, 1, 16)


def test_backfill_finds_the_unloaded_day(spark):
    symbols = spark.createDataFrame(
        [(t, "stock", date(2020, 1, 1)) for t in ("A", "B", "C", "D")],
        "ticker string, asset_class string, listed_from date")
    expected = C.expected_market_loads(symbols, "2023-01-26", "2023-01-31")
    loaded = [("stocks", t, date(2023, 1, d), "success") for t in "ABCD" for d in (26, 27, 31)]
    loaded.append(("stocks", "A", date(2023, 1, 28), "failed"))
    log = spark.createDataFrame(loaded, "feed string, target string, run_date date, status string")
    missing = C.missing_loads(expected, log).collect()
    assert len(missing) == 4 and {r["run_date"] for r in missing} == {date(2023, 1, 28)}


def test_fan_out_starts_after_listing(spark):
    symbols = spark.createDataFrame([("N", "crypto", date(2024, 1, 5))],
                                    "ticker string, asset_class string, listed_from date")
    out = C.fan_out_symbols(symbols, "2024-01-02", "2024-01-08").orderBy("ds").collect()
    assert [r["ds"].day for r in out] == [6, 7, 8]
    assert out[0]["ds_nodash"] == "20240106" and out[0]["start_date"] == date(2024, 1, 5)


def test_run_keys_are_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = C.run_keys(spark.createDataFrame([(date(2024, 2, 29),)], "ds date")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row["ds_text"], row["ds_nodash"], row["start_api"], row["end_api"]) == (
        "2024-02-29", "20240229", "2024-02-29T00:00:00.00Z", "2024-03-01T00:00:00.00Z")


def test_lake_paths_slug_keeps_unicode_letters(spark):
    log = spark.createDataFrame([("weather", "Gákaka, MU", date(2024, 1, 8)),
                                 ("search", "Data Test", date(2024, 1, 2)),
                                 ("stocks", "ACME", date(2024, 1, 3))],
                                "feed string, target string, run_date date")
    paths = {r["feed"]: r["path"] for r in log.select(
        "feed", C.lake_path("feed", "target", "run_date").alias("path")).collect()}
    assert paths == {"weather": "weather/gákakamu/week=2024-01-08/raw_data.csv",
                     "search": "bronze/search_datatest/extract_date=2024-01-02/datatest_20240102.json",
                     "stocks": "stocks/ACME/ACME_20240103.csv"}


def test_no_run_dates_before_listing(spark):
    symbols = spark.createDataFrame(
        [("NEWA", "stock", date(2024, 3, 31)), ("NEWB", "crypto", date(2024, 4, 4)),
         ("OLDC", "crypto", date(2024, 3, 29))],
        "ticker string, asset_class string, listed_from date")
    out = C.fan_out_symbols(symbols, "2024-01-01", "2024-03-31").collect()
    assert sorted((r["ticker"], r["ds"].day) for r in out) == [("OLDC", 30), ("OLDC", 31)]

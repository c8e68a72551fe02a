import glob
import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefeeds.plans import market as P
from lakefeeds.sinks import csvfiles

FEED = "fetch_id long, ticker string, run_date date, bar_time string, open double, high double, " \
       "low double, close double, volume long, dividends double, stock_splits double, " \
       "fetched_at timestamp"
SYMBOLS = "ticker string, asset_class string, exchange_zone string, listed_from date"


def _feed(spark):
    """Provider bars of one symbol, made up for the test."""
    t1 = datetime(2024, 1, 3, 1, tzinfo=timezone.utc)
    t2 = datetime(2024, 1, 3, 2, tzinfo=timezone.utc)
    rows = [
        (1, "ACME", date(2024, 1, 3), "2024-01-02 09:30:00-05:00", 50.20000076293945, 51.5, 50.0,
         51.25, 1200300, 0.0, 0.0, t1),
        (1, "ACME", date(2024, 1, 3), "2024-01-02 09:00:00-05:00", 50.1, 50.4, 50.0, 50.2, 0,
         0.0, 0.0, t1),
        # a revised second fetch of the same day wins
        (2, "ACME", date(2024, 1, 3), "2024-01-02 09:00:00-05:00", 50.1, 50.5, 50.0, 50.2, 0,
         0.0, 0.0, t2),
        (2, "ACME", date(2024, 1, 3), "2024-01-02 16:00:00-05:00", 51.25, 95.0, 20.5, 51.0, 0,
         0.0, 0.0, t2),
        (2, "ACME", date(2024, 1, 3), "2024-01-02 16:00:00-05:00", 51.25, 95.0, 20.5, 51.0, 0,
         0.0, 0.0, t2),
        # a Sunday run date is not on the stock schedule
        (3, "ACME", date(2024, 1, 7), "2024-01-06 09:30:00-05:00", 1.0, 1.0, 1.0, 1.0, 1, 0.0,
         0.0, t2),
    ]
    return spark.createDataFrame(rows, FEED)


def _symbols(spark):
    return spark.createDataFrame([("ACME", "stock", "America/New_York", date(2020, 1, 1))],
                                 SYMBOLS)


def _local(path):
    return path.removeprefix("file:")


def test_daily_load_writes_one_ordered_file_per_pair_and_skips_loaded(spark, scratch):
    out = P.daily_bar_load(spark, _feed(spark), _symbols(spark), "stock", scratch)
    rows = sorted(out.collect(), key=lambda r: r["bar_time"])
    assert [r["bar_time"][11:16] for r in rows] == ["09:00", "16:00"]
    assert rows[0]["high"] == 50.5 and rows[1]["high"] == 95.0
    files = glob.glob(_local(scratch) + "/stocks/ticker=ACME/run_date=2024-01-03/*.csv")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "Datetime,Open,High,Low,Close,Volume,Dividends,Stock Splits"
    assert [ln[11:16] for ln in lines[1:]] == ["09:00", "16:00"]
    again = P.daily_bar_load(spark, _feed(spark), _symbols(spark), "stock", scratch)
    assert again.count() == 0
    back = csvfiles.read_bar_files(spark, f"{scratch}/stocks", P.DAILY_KEYS)
    assert back.count() == 2


def test_range_export_replaces_earlier_range(spark, scratch):
    feed = _feed(spark)
    P.export_bar_range(spark, feed, "2024-01-01", "2024-01-10", scratch)
    first = csvfiles.read_bar_files(spark, scratch, [T.StructField("ticker", T.StringType())])
    assert first.count() == 3
    P.export_bar_range(spark, feed, "2024-01-06", "2024-01-07", scratch)
    second = csvfiles.read_bar_files(spark, scratch, [T.StructField("ticker", T.StringType())])
    assert [r["bar_time"] for r in second.collect()] == ["2024-01-06 09:30:00-05:00"]


def test_provider_layout_files_with_crlf_and_lf(spark, scratch):
    root = _local(scratch)
    os.makedirs(f"{root}/ACME")
    os.makedirs(f"{root}/COIN")
    with open(f"{root}/ACME/ACME_20240103.csv", "w", newline="") as fh:
        fh.write(",Datetime,Open,High,Low,Close,Volume,Dividends,Stock Splits\r\n"
                 "0,2024-01-02 09:30:00-05:00,50.20000076293945,51.5,50.0,51.25,1200300,0.0,0.0\r\n")
    with open(f"{root}/COIN/COIN_20240103.csv", "w", newline="") as fh:
        fh.write(",Datetime,Open,High,Low,Close,Volume,Dividends,Stock Splits\n"
                 "0,2024-01-02 23:00:00+00:00,5.0,6.0,4.0,5.5,,0.0,0.0\n")
    with open(f"{root}/COIN/notes.csv", "w", newline="") as fh:  # a stray file, no date
        fh.write(",Datetime,Open,High,Low,Close,Volume,Dividends,Stock Splits\n")
    rows = {r["ticker"]: r for r in csvfiles.read_bar_files_by_name(spark, scratch).collect()}
    assert rows["ACME"]["run_date"] == date(2024, 1, 3)
    assert rows["ACME"]["bar_start"] == datetime(2024, 1, 2, 14, 30)
    assert rows["ACME"]["utc_offset"] == "-05:00" and rows["ACME"]["stock_splits"] == 0.0
    assert rows["COIN"]["volume"] is None and rows["COIN"]["utc_offset"] == "+00:00"


def test_command_line_loads(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/sf0.001"
    P.main(["daily", "--feed", f"{tables_dir}/bar_feed.parquet", "--symbols",
            f"{tables_dir}/symbols.parquet", "--asset-class", "crypto", "--root", scratch])
    back = csvfiles.read_bar_files(spark, f"{scratch}/crypto", P.DAILY_KEYS)
    assert back.count() > 0
    from lakefeeds.plans import weather as W
    W.main(["--days", f"{tables_dir}/weather_days.parquet", "--root", f"{scratch}/weather"])
    counts = W.written_table_counts(spark, f"{scratch}/weather").collect()
    assert counts and all(r["max_idx"] <= 7 for r in counts)


def test_writing_daily_files_twice_gives_the_same_rows(spark, scratch):
    first = sorted(map(tuple, P.write_daily_bar_files(spark, _feed(spark), scratch).collect()))
    second = sorted(map(tuple, P.write_daily_bar_files(spark, _feed(spark), scratch).collect()))
    assert first == second and len(first) == 3


def test_catch_up_requests_each_missing_day_once(spark, scratch):
    symbols = spark.createDataFrame([("C", "crypto", date(2024, 1, 3)), ("S", "stock", date(2023, 1, 1))],
                                    "ticker string, asset_class string, listed_from date")
    log = spark.createDataFrame([("crypto", "C", date(2024, 1, 5), "success"),
                                 ("crypto", "C", date(2024, 1, 6), "failed"),
                                 ("crypto", "S", date(2024, 1, 6), "success")],
                                "feed string, target string, run_date date, status string")
    bars = spark.createDataFrame(
        [("C", date(2024, 1, d), f"2024-01-0{d} 0{h}:00:00+00:00", *[1.0] * 4, 10 * d, 0.0, 0.0)
         for d in (4, 5, 6) for h in (1, 2)],
        "ticker string, bar_date date, bar_time string, open double, high double, low double, "
        "close double, volume long, dividends double, stock_splits double")

    def run(pause):
        rows = P.catch_up(spark, symbols, log, bars, scratch, "2024-01-04", "2024-01-08", pause)
        return sorted(map(tuple, rows.collect()))

    # C runs daily after its listing, S from Tuesday to Saturday; 5 January is loaded for C.
    assert run(5) == [("C", date(2024, 1, 4), 1, 0, 0, 0), ("C", date(2024, 1, 6), 2, 5, 2, 100),
                      ("C", date(2024, 1, 7), 3, 10, 2, 120), ("C", date(2024, 1, 8), 4, 15, 0, 0),
                      ("S", date(2024, 1, 4), 1, 0, 0, 0), ("S", date(2024, 1, 5), 2, 5, 0, 0),
                      ("S", date(2024, 1, 6), 3, 10, 0, 0)]
    files = spark.read.text(f"{scratch}/crypto").inputFiles()
    assert len(files) == 2
    assert run(5) == []
    assert spark.read.text(f"{scratch}/crypto").inputFiles() == files


def test_bar_files_of_a_ticker_come_from_few_tasks_and_have_no_side_files(spark, scratch):
    """Bars made up for the test: eight tickers on eight days."""
    bars = spark.range(64).selectExpr(
        "concat('T', id % 8) AS ticker", "date_add(date'2024-01-01', cast(id / 8 AS int)) AS run_date",
        "'2024-01-02 09:30:00-05:00' AS bar_time", "1.0D AS open", "1.0D AS high", "1.0D AS low",
        "1.0D AS close", "id AS volume", "0.0D AS dividends", "0.0D AS stock_splits")
    csvfiles.write_bar_files(bars, scratch, ["ticker", "run_date"])
    files = glob.glob(_local(scratch) + "/ticker=*/run_date=*/*", include_hidden=True)
    assert len(files) == 64
    tasks = {(f.split("/ticker=")[1][:2], os.path.basename(f)[:10]) for f in files}
    # Four tasks split the eight tickers at three places at most.
    assert len(tasks) <= 8 + 3
    assert csvfiles.read_bar_files(spark, scratch, P.DAILY_KEYS).count() == 64


def _bars(spark, days, price="1.0D"):
    """Bars made up for the test: eight tickers, one of them without a name, on each day."""
    return spark.range(8 * days).selectExpr(
        "if(id % 8 = 0, if(id % 16 = 0, '', null), concat('T: ', id % 8)) AS ticker",
        "date_add(date'2024-01-01', cast(id / 8 AS int)) AS run_date",
        "'2024-01-02 09:30:00-05:00' AS bar_time", f"{price} AS open", "1.0D AS high", "1.0D AS low",
        "1.0D AS close", "id AS volume", "0.0D AS dividends", "0.0D AS stock_splits")


def test_new_bar_files_start_no_processes(spark, scratch):
    """On a local folder, a process for each file or folder would take most of the time."""
    def faults_of_ended_processes():
        pid = spark.sparkContext._jvm.java.lang.ProcessHandle.current().pid()
        with open(f"/proc/{pid}/stat", encoding="utf-8") as stat:
            return int(stat.read().rsplit(")", 1)[1].split()[8])

    before = faults_of_ended_processes()
    csvfiles.write_bar_files(_bars(spark, 10), scratch, ["ticker", "run_date"])
    assert faults_of_ended_processes() - before < 80
    assert len(glob.glob(_local(scratch) + "/ticker=*/run_date=*/*", include_hidden=True)) == 80


def test_a_write_replaces_its_own_bar_files_and_adds_new_ones(spark, scratch):
    csvfiles.write_bar_files(_bars(spark, 3), scratch, ["ticker", "run_date"])
    later = _bars(spark, 4, "2.0D").where("run_date > '2024-01-02'")
    csvfiles.write_bar_files(later, scratch, ["ticker", "run_date"])
    rows = csvfiles.read_bar_files(spark, scratch, P.DAILY_KEYS)
    found = {(r.run_date.day, r.open): r.n for r in
             rows.groupBy("run_date", "open").agg(F.countDistinct("volume").alias("n")).collect()}
    assert found == {(1, 1.0): 8, (2, 1.0): 8, (3, 2.0): 8, (4, 2.0): 8}
    assert {r.ticker for r in rows.collect()} == {None, *(f"T: {i}" for i in range(1, 8))}
    assert len(glob.glob(_local(scratch) + "/*/*/*.csv")) == rows.count() == 32


def test_a_failed_write_leaves_no_bar_files(spark, scratch):
    failing = _bars(spark, 3, "if(id = 20, cast(raise_error('made up for the test') AS double), 1.0D)")
    with pytest.raises(Exception, match="made up for the test"):
        csvfiles.write_bar_files(failing, scratch, ["ticker", "run_date"])
    assert glob.glob(_local(scratch) + "/*") == []


def test_reading_bar_files_takes_the_keys_from_paths(spark, scratch):
    """Tickers made up for the test, with characters that folder names escape."""
    tickers = ["A/B", "A+B", "5%", "%2B", "a b", "Ü=1", "x:y", None]
    bars = spark.createDataFrame(
        [(t, date(2024, 1, 3), "2024-01-02 09:30:00-05:00", *[1.0] * 4, i, 0.0, 0.0)
         for i, t in enumerate(tickers)],
        "ticker string, run_date date, bar_time string, open double, high double, low double, "
        "close double, volume long, dividends double, stock_splits double")
    csvfiles.write_bar_files(bars, scratch, ["ticker", "run_date"])
    back = csvfiles.read_bar_files(spark, scratch, P.DAILY_KEYS)
    assert back.schema["run_date"].dataType == T.DateType()
    assert {(r.ticker, r.run_date, r.volume) for r in back.collect()} == {
        (t, date(2024, 1, 3), i) for i, t in enumerate(tickers)}
    # Spark discovers no partitions, for which it would go through all folders for each of them.
    files = back._jdf.queryExecution().analyzed().collectLeaves().head().relation()
    assert files.partitionSchema().isEmpty()

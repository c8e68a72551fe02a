import glob
import os
from datetime import date, datetime, timedelta, timezone

import pandas as pd

from lakefeeds import schemas
from lakefeeds.operators import weather as W
from lakefeeds.plans import weather as jobs
from lakefeeds.sinks import csvfiles


def _days(spark, city, week, fetch_id, fetched_at, n=9, desc="Cold, bright"):
    """Weather rows of one weekly fetch, made up for the test."""
    rows = []
    for i in range(n):
        d = week + timedelta(days=i)
        vals = {c: None for c in schemas.WEATHER_COLUMNS}
        vals.update(name=city, datetime=d, tempmin=-1.5 - i, temp=0.5, tempmax=3.0,
                    preciptype="rain,snow" if i % 2 else None, conditions="Snow, Rain",
                    description=desc, icon="snow", stations="ST1,ST2" if i == 0 else None,
                    uvindex=1, sunrise=datetime(d.year, d.month, d.day, 7, 10),
                    sunset=datetime(d.year, d.month, d.day, 16, 30))
        rows.append((fetch_id, city, week, *[vals[c] for c in schemas.WEATHER_COLUMNS],
                     fetched_at))
    schema = "fetch_id long, city string, week date, " + ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.WEATHER_DAY.fields
    ) + ", fetched_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_week_holds_eight_indexed_days_of_newest_fetch(spark):
    wk = date(2024, 1, 8)
    old = _days(spark, "Northport, ZZ", wk, 1, datetime(2024, 1, 8, tzinfo=timezone.utc))
    new = _days(spark, "Northport, ZZ", wk, 2, datetime(2024, 1, 9, tzinfo=timezone.utc))
    weekly = W.weekly_rows(old.unionByName(new).unionByName(new)).collect()
    assert len(weekly) == 8
    assert sorted(r["idx"] for r in weekly) == list(range(8))
    assert {r["datetime"] for r in weekly} == {wk + timedelta(days=i) for i in range(8)}
    temps = W.temperatures(W.weekly_rows(new))
    assert temps.columns[3:] == ["datetime", "tempmin", "temp", "tempmax"]


def test_csv_round_trip_keeps_quoted_lists_and_local_times(spark, scratch):
    wk = date(2024, 1, 8)
    days = _days(spark, "Gákaka, MU", wk, 1, datetime(2024, 1, 8, tzinfo=timezone.utc))
    jobs.weekly_load(days, scratch)
    back = csvfiles.read_weather_table(spark, scratch, "raw").orderBy("idx").collect()
    assert len(back) == 8 and back[0]["city"] == "Gákaka, MU"
    assert back[0]["stations"] == "ST1,ST2" and back[1]["preciptype"] == "rain,snow"
    assert back[0]["conditions"] == "Snow, Rain"
    assert back[0]["sunrise"] == datetime(2024, 1, 8, 7, 10)
    counts = {r["table"]: (r["n_rows"], r["max_idx"])
              for r in jobs.written_table_counts(spark, scratch).collect()}
    assert counts == {"raw": (8, 7), "temperatures": (8, 7), "conditions": (8, 7)}
    first_line = _first_csv_line(scratch + "/temperatures")
    assert first_line == ",datetime,tempmin,temp,tempmax"


def _first_csv_line(folder):
    import glob
    files = sorted(glob.glob(folder.replace("file:", "") + "/**/*.csv", recursive=True))
    with open(files[0], encoding="utf-8") as fh:
        return fh.readline().rstrip("\n")


def test_rerun_replaces_only_its_week(spark, scratch):
    a = _days(spark, "A", date(2024, 1, 8), 1, datetime(2024, 1, 8, tzinfo=timezone.utc))
    b = _days(spark, "A", date(2024, 1, 15), 2, datetime(2024, 1, 15, tzinfo=timezone.utc))
    jobs.weekly_load(a.unionByName(b), scratch)
    jobs.weekly_load(_days(spark, "A", date(2024, 1, 15), 3,
                           datetime(2024, 1, 16, tzinfo=timezone.utc), n=4), scratch)
    counts = {(r["week"], r["table"]): r["n_rows"]
              for r in jobs.written_table_counts(spark, scratch).collect()}
    assert counts[(date(2024, 1, 8), "raw")] == 8
    assert counts[(date(2024, 1, 15), "raw")] == 4


def test_reads_provider_week_folders(spark, scratch):
    root = scratch.removeprefix("file:")
    os.makedirs(f"{root}/week=2023-01-04")
    with open(f"{root}/week=2023-01-04/temperatures.csv", "w", newline="") as fh:
        fh.write(",datetime,tempmin,temp,tempmax\r\n0,2023-01-04,-1.5,0.8,3.0\r\n"
                 "1,2023-01-05,-6.0,-3.1,-0.5\r\n")
    rows = csvfiles.read_weather_week_files(spark, scratch, "temperatures").orderBy("idx").collect()
    assert [(r["idx"], r["week"], r["tempmin"]) for r in rows] == [
        (0, date(2023, 1, 4), -1.5), (1, date(2023, 1, 4), -6.0)]


def test_texts_survive_the_csv_files(spark, scratch):
    # A made-up description with outer white space and a line break.
    text = "  Cold, then\n\"bright\"  "
    days = _days(spark, "Northport, ZZ", date(2024, 1, 8), 1,
                 datetime(2024, 1, 8, tzinfo=timezone.utc), desc=text)
    csvfiles.write_weather_table(W.weekly_rows(days), scratch, "raw")
    back = csvfiles.read_weather_table(spark, scratch, "raw").collect()
    assert len(back) == 8 and {r["description"] for r in back} == {text}


def test_other_tools_read_and_write_the_same_files(spark, scratch):
    """Quotes are doubled, so pandas reads what the library writes, and the other way round."""
    text = 'He said "hi", then\nleft "early"'
    days = _days(spark, "Northport, ZZ", date(2024, 1, 8), 1,
                 datetime(2024, 1, 8, tzinfo=timezone.utc), desc=text)
    csvfiles.write_weather_table(W.weekly_rows(days), scratch, "conditions")
    path, = glob.glob(f"{scratch.removeprefix('file:')}/conditions/*/*/*.csv")
    read = pd.read_csv(path, index_col=0)
    assert list(read["description"]) == [text] * 8 and list(read["icon"]) == ["snow"] * 8
    week = f"{scratch}/provider/week=2024-01-08"
    os.makedirs(week.removeprefix("file:"))
    read.to_csv(f"{week.removeprefix('file:')}/conditions.csv")
    back = csvfiles.read_weather_week_files(spark, f"{scratch}/provider", "conditions").collect()
    assert [(r["description"], r["icon"]) for r in back] == [(text, "snow")] * 8

"""Whole workflows fed by transports that replay made-up provider answers."""

import json
import sys
from datetime import date

from pyspark import cloudpickle
from pyspark.sql import functions as F

from lakefeeds import schemas
from lakefeeds.plans import market as market_jobs
from lakefeeds.plans import social as social_jobs
from lakefeeds.plans import weather as weather_jobs
from lakefeeds.sinks import csvfiles, lake

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def search_answers(url):
    """Two pages per day; the day comes from the request window (made up for the test)."""
    day = url.split("start_time=")[1][:10]
    page = 2 if "next_token=" in url else 1
    body = {"data": [{"id": f"{day}-{page}", "author_id": f"a{page}",
                      "created_at": f"{day}T12:00:00.000Z", "text": "data science",
                      "public_metrics": {"like_count": page, "quote_count": 0, "reply_count": 0,
                                         "retweet_count": 1}}],
            "includes": {"users": [{"id": f"a{page}", "name": "Zoë"}]},
            "meta": {"result_count": 1}}
    if page == 1:
        body["meta"]["next_token"] = "n"
    return json.dumps(body, ensure_ascii=False)


def test_social_workflow_from_provider(spark, scratch):
    social_jobs.run_from_provider(spark, ["data science"], "2024-01-01", "2024-01-03",
                                  "https://search.example", search_answers, scratch)
    dirs = social_jobs.lake_dirs(scratch)
    assert lake.read_bronze(spark, dirs["bronze"]).count() == 6
    gold = lake.read_gold(spark, dirs["gold"])
    last = gold.where(F.col("process_date") == date(2024, 1, 3)).orderBy("created_date").collect()
    assert [(r["created_date"].day, r["n_tweets"], r["n_likes"]) for r in last] == \
        [(1, 2, 3), (2, 2, 3), (3, 2, 3)]
    assert gold.where(F.col("process_date") == date(2024, 1, 1)).count() == 1


def bar_answers(ticker, start, end):
    """One regular-session bar for the requested day (made up for the test)."""
    return ("Datetime,Open,High,Low,Close,Volume,Dividends,Stock Splits\n"
            f"{start} 09:30:00-05:00,10.0,11.0,9.5,10.5,100,0.0,0.0\n")


def test_market_load_from_provider_skips_loaded_pairs(spark, scratch):
    symbols = spark.createDataFrame([("ACME", "stock", "America/New_York", date(2020, 1, 1))],
                                    "ticker string, asset_class string, exchange_zone string, "
                                    "listed_from date")
    first = market_jobs.load_from_provider(spark, symbols, "stock", "2024-01-02", "2024-01-06",
                                           bar_answers, scratch, min_interval_s=0)
    assert sorted(r["run_date"].day for r in first.collect()) == [2, 3, 4, 5, 6]
    again = market_jobs.load_from_provider(spark, symbols, "stock", "2024-01-02", "2024-01-09",
                                           bar_answers, scratch, min_interval_s=0)
    assert sorted(r["run_date"].day for r in again.collect()) == [9]
    files = csvfiles.read_bar_files(spark, f"{scratch}/stocks", market_jobs.DAILY_KEYS)
    assert files.count() == 6


def holiday_answers(ticker, start, end):
    """An answer without bars, as for an exchange holiday (made up for the test)."""
    return "Datetime,Open,High,Low,Close,Volume,Dividends,Stock Splits\n"


def test_empty_fetch_counts_as_loaded(spark, scratch):
    symbols = spark.createDataFrame([("ACME", "stock", "America/New_York", date(2020, 1, 1))],
                                    "ticker string, asset_class string, exchange_zone string, "
                                    "listed_from date")
    load = market_jobs.load_from_provider
    assert load(spark, symbols, "stock", "2024-01-02", "2024-01-02", holiday_answers,
                scratch, min_interval_s=0).count() == 0
    again = load(spark, symbols, "stock", "2024-01-02", "2024-01-03", bar_answers, scratch,
                 min_interval_s=0)
    assert [r["run_date"].day for r in again.collect()] == [3]


def weather_answers(url):
    """Eight days of a made-up timeline for the requested city and week."""
    start = date.fromisoformat(url.split("/")[-2])
    lines = [",".join(schemas.WEATHER_COLUMNS)]
    for i in range(8):
        d = date.fromordinal(start.toordinal() + i).isoformat()
        values = ['"Northport, ZZ"', d] + ["1.0"] * 11 + ['"rain,snow"'] + ["0.0"] * 10 + \
                 ["1", "", f"{d}T07:10:00", f"{d}T16:30:00", "0.5", '"Snow, Rain"', "Cold.",
                  "snow", ""]
        lines.append(",".join(values))
    return "\r\n".join(lines) + "\r\n"


def test_weather_load_from_provider(spark, scratch):
    cities = spark.createDataFrame([("Northport, ZZ",)], "city string")
    weekly_jobs = weather_jobs.load_from_provider(spark, cities, "2024-01-08", "2024-01-15",
                                                  "https://weather.example", weather_answers,
                                                  scratch)
    assert weekly_jobs.count() == 16
    counts = {(r["week"], r["table"]): (r["n_rows"], r["max_idx"])
              for r in weather_jobs.written_table_counts(spark, scratch).collect()}
    assert counts[(date(2024, 1, 15), "conditions")] == (8, 7)

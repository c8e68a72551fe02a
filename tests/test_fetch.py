import json
import sys
from datetime import date

from pyspark import cloudpickle
from pyspark.sql import functions as F

from lakefeeds import schemas
from lakefeeds.sources import fetch

# Ship this module's transports to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordedSearch:
    """Serves made-up pages for the test: a chain of ``n`` pages per request."""

    def __init__(self, pages_per_query):
        self.pages_per_query = pages_per_query

    def __call__(self, url):
        query = url.split("query=")[1].split("&")[0]
        token = url.split("next_token=")[1] if "next_token=" in url else None
        assert url.count("next_token=") <= 1
        page = 0 if token is None else int(token)
        n = self.pages_per_query[query]
        meta = {"result_count": 1}
        if page + 1 < n:
            meta["next_token"] = str(page + 1)
        return json.dumps({"data": [{"id": f"{query}-{page}", "text": "naïve ✓"}], "meta": meta},
                          ensure_ascii=False)


def test_search_fetch_follows_cursor_and_caps(spark):
    reqs = spark.createDataFrame(
        [(1, "a", date(2024, 1, 1), "https://search.example/s?query=a"),
         (2, "b", date(2024, 1, 1), "https://search.example/s?query=b"),
         (3, "c", date(2024, 1, 1), "https://search.example/s?query=c")],
        "request_id long, query string, extract_date date, url string")
    raw = fetch.fetch_search_pages(reqs, RecordedSearch({"a": 1, "b": 5, "c": 9}), max_pages=5,
                                   concurrency=2)
    pages = fetch.decode_fetched_pages(raw).collect()
    counts = {}
    for p in pages:
        counts[p["request_id"]] = counts.get(p["request_id"], 0) + 1
    assert counts == {1: 1, 2: 5, 3: 5}
    cut = [(p["request_id"], p["page_no"]) for p in pages if p["truncated"]]
    assert cut == [(3, 5)]
    assert all(p["data"][0]["text"] == "naïve ✓" for p in pages)


def test_weather_fetch_parses_quoted_lists(spark):
    header = ",".join(schemas.WEATHER_COLUMNS)
    row = ['"Northport, ZZ"', "2024-01-08", "3.0", "-1.5", "0.8", "1.0", "-5.0", "-2.0", "-1.0",
           "88.0", "4.2", "90.0", "25.0", '"rain,snow"', "0.4", "0", "30.0", "18.0", "45.0",
           "1009.0", "95.0", "8.0", "20.0", "1.7", "1", "10", "2024-01-08T07:10:00",
           "2024-01-08T16:30:00", "0.9", '"Snow, Rain"', "Sleet until noon.", "snow", '"ST1,ST2"']
    body = header + "\r\n" + ",".join(row) + "\r\n"
    reqs = spark.createDataFrame([("Northport, ZZ", date(2024, 1, 8), "https://w.example/x")],
                                 "city string, week date, url string")
    out = fetch.fetch_weather_timeline(reqs, lambda url: body).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["preciptype"], r["conditions"], r["stations"]) == ("rain,snow", "Snow, Rain",
                                                                 "ST1,ST2")
    assert r["tempmin"] == -1.5 and r["uvindex"] == 1 and r["sunrise"].hour == 7


def test_weather_texts_keep_line_breaks_and_spaces(spark):
    # A made-up answer whose description spans two lines and has outer white space.
    values = {"name": "Northport", "datetime": "2024-01-08", "description": '" Rain,\nthen ""sun"" "'}
    body = "\n".join([",".join(schemas.WEATHER_COLUMNS),
                      ",".join(values.get(c, "") for c in schemas.WEATHER_COLUMNS)])
    reqs = spark.createDataFrame([("Northport", date(2024, 1, 8), "https://w.example/x")],
                                 "city string, week date, url string")
    out = fetch.fetch_weather_timeline(reqs, lambda url: body).collect()
    assert [r["description"] for r in out] == [' Rain,\nthen "sun" ']


def test_requests_spread_over_tasks_and_pause_per_ticker(spark, monkeypatch):
    reqs = spark.createDataFrame([(f"T{i % 40}", date(2024, 1, 3), date(2024, 1, 2),
                                   date(2024, 1, 3)) for i in range(80)],
                                 "ticker string, ds date, start_date date, end_date date").coalesce(1)
    bars = "Datetime,Open,High,Low,Close,Volume,Dividends,Stock Splits\nx,1,1,1,1,1,0,0\n"
    out = fetch.fetch_price_history(reqs, lambda t, s, e: bars).withColumn(
        "task", F.spark_partition_id())
    tasks = out.groupBy("ticker").agg(F.collect_set("task").alias("tasks")).collect()
    assert all(len(r["tasks"]) == 1 for r in tasks)
    assert len({r["tasks"][0] for r in tasks}) > 1

    now, slept = [0.0], []
    monkeypatch.setattr(fetch.time, "monotonic", lambda: now[0])
    monkeypatch.setattr(fetch.time, "sleep", lambda s: (slept.append(s), now.append(0)))
    pace = fetch.Pace(10)
    for key in ("a", "b", "a"):
        pace.wait(key)
    assert slept == [10]


def test_price_fetch_reads_provider_csv(spark):
    body = ("Datetime,Open,High,Low,Close,Volume,Dividends,Stock Splits\n"
            "2024-01-02 09:30:00-05:00,50.20000076293945,51.5,50.0,51.25,1200300,0.0,0.0\n")
    reqs = spark.createDataFrame([("ACME", date(2024, 1, 3), date(2024, 1, 2), date(2024, 1, 3))],
                                 "ticker string, ds date, start_date date, end_date date")
    out = fetch.fetch_price_history(reqs, lambda t, s, e: body).collect()
    assert out[0]["bar_time"] == "2024-01-02 09:30:00-05:00"
    assert out[0]["open"] == 50.20000076293945 and out[0]["volume"] == 1200300

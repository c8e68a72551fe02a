"""Fetch remote feeds on the executors, one request per row of a request table.

Each fetcher maps Arrow batches of requests to Arrow batches of responses
with ``mapInArrow``: requests are dealt over ``concurrency`` tasks (by default one
per core of the cluster), each cursor chain runs in order inside its task, and
``min_interval_s`` paces the requests of a task, or of a ticker. Each response is
emitted as text once it arrives, so a task holds one at a time, and is parsed
afterwards with Spark's own JSON and CSV readers.

A *transport* is a picklable callable that performs one GET and returns the
response text; it raises on an HTTP error, which fails the task (and the
run). It adds credentials itself, read on the executor, so they never enter
a column or a plan. Fetches have side effects: land their output once (see
``lakefeeds.sinks.lake``) and read the landed files, instead of running
several actions on the fetch.
"""

from __future__ import annotations

import json
import os
import time
import urllib.request
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefeeds import schemas

RAW_PAGE = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("extract_date", T.DateType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("truncated", T.BooleanType()),
])

RAW_LINES = T.StructType([
    T.StructField("key1", T.StringType()),
    T.StructField("key2", T.DateType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def http_transport(token_env: str | None = None, timeout_s: float = 30.0):
    """A transport doing HTTPS GETs, with a bearer token read from ``token_env``
    on the executor when given."""
    def get(url: str) -> str:
        req = urllib.request.Request(url)
        if token_env:
            req.add_header("Authorization", f"Bearer {os.environ[token_env]}")
        with urllib.request.urlopen(req, timeout=timeout_s) as resp:
            return resp.read().decode("utf-8")
    return get


def _spread(requests: DataFrame, concurrency: int | None, key: str) -> DataFrame:
    """Requests dealt over tasks; those with the same key go to the same one."""
    tasks = concurrency or requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(tasks, key)


class Pace:
    """Waits until the last request of a key is ``interval`` seconds ago."""

    def __init__(self, interval: float):
        self.interval, self.last = interval, {}

    def wait(self, key=None) -> None:
        if key in self.last:
            time.sleep(max(0.0, self.last[key] + self.interval - time.monotonic()))
        self.last[key] = time.monotonic()


def records(text: str) -> Iterator[str]:
    """CSV records of an answer; a quoted value may hold line breaks."""
    lines: list[str] = []
    for line in text.split("\n"):
        lines.append(line)
        # Quotes are paired in a whole record, doubled ones included.
        if sum(part.count('"') for part in lines) % 2 == 0:
            yield "\n".join(lines).removesuffix("\r")
            lines = []
    if lines:
        yield "\n".join(lines).removesuffix("\r")


def fetch_search_pages(requests: DataFrame, transport, max_pages: int = 100,
                       concurrency: int | None = None, min_interval_s: float = 0.0) -> DataFrame:
    """Follow each request's cursor chain and emit one row per page.

    ``requests`` has request_id, query, extract_date and url. The first page
    is always fetched; then ``meta.next_token`` is followed, appended to the
    request's base URL, until it is absent or ``max_pages`` pages were read.
    ``truncated`` is true on a chain's last kept page when the chain went on.
    """
    def run(batches):
        pace = Pace(min_interval_s)
        for batch in batches:
            cols = batch.to_pydict()
            for rid, q, d, url in zip(cols["request_id"], cols["query"], cols["extract_date"],
                                      cols["url"]):
                token, page_no = None, 0
                while True:
                    pace.wait()
                    page_url = url if token is None else f"{url}&next_token={token}"
                    body = transport(page_url)
                    page_no += 1
                    meta = (json.loads(body) or {}).get("meta") or {}
                    token = meta.get("next_token")
                    cut = token is not None and page_no >= max_pages
                    yield pa.RecordBatch.from_pylist([{
                        "request_id": rid, "query": q, "extract_date": d, "page_no": page_no,
                        "fetched_at": datetime.now(timezone.utc), "body": body, "truncated": cut,
                    }], schema=_arrow_schema(RAW_PAGE))
                    if token is None or cut:
                        break

    cols = requests.select("request_id", "query", "extract_date", "url")
    return _spread(cols, concurrency, "request_id").mapInArrow(run, RAW_PAGE)


def decode_fetched_pages(raw: DataFrame) -> DataFrame:
    """Fetched page rows in the page table layout (body decoded by Spark)."""
    page = F.from_json("body", schemas.PAGE_BODY)
    return raw.select("request_id", "query", "extract_date", "page_no", "fetched_at",
                      page["data"].alias("data"), page["includes"].alias("includes"),
                      page["meta"].alias("meta"), "truncated")


def _lines(requests: DataFrame, key1: str, key2: str, call, concurrency, min_interval_s):
    """CSV records of each request's answer; requests are paced per ``key1``."""
    def run(batches):
        pace = Pace(min_interval_s)
        for batch in batches:
            for request in batch.to_pylist():
                pace.wait(request[key1])
                yield pa.RecordBatch.from_pylist(
                    [{"key1": request[key1], "key2": request[key2], "line_no": i, "line": line}
                     for i, line in enumerate(records(call(request))) if line.strip()],
                    schema=_arrow_schema(RAW_LINES))
    return _spread(requests, concurrency, key1).mapInArrow(run, RAW_LINES)


def fetch_price_history(requests: DataFrame, transport, concurrency: int | None = None,
                        min_interval_s: float = 0.0) -> DataFrame:
    """Hourly bars per (ticker, ds) request, for ``start_date`` .. ``end_date``
    (end exclusive), extended hours included.

    ``transport(ticker, start_date, end_date)`` returns the provider's CSV
    (header ``Datetime,Open,...``). Rows come back in the bar_feed layout.
    """
    reqs = requests.select("ticker", "ds", "start_date", "end_date")
    lines = _lines(reqs, "ticker", "ds",
                   lambda r: transport(r["ticker"], r["start_date"], r["end_date"]),
                   concurrency, min_interval_s)
    bar = F.from_csv("line", _ddl(schemas.BAR_CSV))
    return (lines.where(F.col("line_no") > 0).select(
        F.col("key1").alias("ticker"), F.col("key2").alias("run_date"), bar.alias("b"))
        .select("ticker", "run_date", F.col("b.Datetime").alias("bar_time"),
                F.col("b.Open").alias("open"), F.col("b.High").alias("high"),
                F.col("b.Low").alias("low"), F.col("b.Close").alias("close"),
                F.col("b.Volume").alias("volume"), F.col("b.Dividends").alias("dividends"),
                F.col("b.`Stock Splits`").alias("stock_splits")))


def fetch_weather_timeline(requests: DataFrame, transport, concurrency: int | None = None,
                           min_interval_s: float = 0.0) -> DataFrame:
    """Daily weather rows per (city, week) request (columns city, week, url).

    ``transport(url)`` returns CSV with a header and the provider's 33
    columns; quoted comma lists stay single values.
    """
    lines = _lines(requests.select("city", "week", "url"), "city", "week",
                   lambda r: transport(r["url"]), concurrency, min_interval_s)
    day = F.from_csv("line", _ddl(schemas.WEATHER_DAY),
                     {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss", "escape": '"'})
    return (lines.where(F.col("line_no") > 0)
            .select(F.col("key1").alias("city"), F.col("key2").alias("week"), day.alias("d"))
            .select("city", "week", *[F.col(f"d.`{c}`").alias(c) for c in schemas.WEATHER_COLUMNS]))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    kinds = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
             T.DateType: pa.date32(), T.BooleanType: pa.bool_(),
             T.TimestampType: pa.timestamp("us", tz="UTC")}
    return pa.schema([pa.field(f.name, kinds[type(f.dataType)]) for f in schema.fields])

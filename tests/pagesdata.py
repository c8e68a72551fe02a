"""Small search pages built by the tests (all made up for the tests)."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefeeds import schemas

# Three pages of one chain: an author who posts twice, a post landed twice,
# both sides of midnight, missing metrics, non-ASCII text, empty last page.
WORKED_CASE = [
    {"data": [{"id": "1", "author_id": "a", "conversation_id": "1",
               "created_at": "2024-01-01T00:00:00.000Z", "lang": "en", "text": "Data science notes",
               "public_metrics": {"like_count": 3, "quote_count": 0, "reply_count": 1,
                                  "retweet_count": 10}},
              {"id": "2", "author_id": "a", "conversation_id": "1", "in_reply_to_user_id": "a",
               "created_at": "2024-01-01T23:59:59.000Z", "lang": "en",
               "text": "science, café and DATA",
               "public_metrics": {"like_count": 2, "quote_count": 1, "reply_count": 0,
                                  "retweet_count": 5}}],
     "includes": {"users": [{"id": "a", "name": "Zoë", "username": "user_a",
                             "created_at": "2020-05-01T08:00:00.000Z"}]},
     "meta": {"result_count": 2, "next_token": "p2"}},
    {"data": [{"id": "2", "author_id": "a", "conversation_id": "1", "in_reply_to_user_id": "a",
               "created_at": "2024-01-01T23:59:59.000Z", "lang": "en",
               "text": "science, café and DATA",
               "public_metrics": {"like_count": 2, "quote_count": 1, "reply_count": 0,
                                  "retweet_count": 5}},
              {"id": "3", "author_id": "b", "conversation_id": "3",
               "created_at": "2024-01-02T00:00:00.000Z", "lang": "en", "text": "database science"}],
     "includes": {"users": [{"id": "a", "name": "Zoë", "username": "user_a",
                             "created_at": "2020-05-01T08:00:00.000Z"},
                            {"id": "b", "name": "Kai", "username": "user_b",
                             "created_at": "2021-06-01T08:00:00.000Z"}]},
     "meta": {"result_count": 2, "next_token": "p3"}},
    {"meta": {"result_count": 0}},
]

PAGE_TABLE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("extract_date", T.DateType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    *schemas.PAGE_BODY.fields,
])


def page_table(spark, bodies, request_id=1, query="data science", day=date(2024, 1, 1),
               first_page_id=1, fetched_at=None):
    """A page table (one row per body) built from JSON-like dicts."""
    fetched_at = fetched_at or datetime(2024, 1, 2, 1, 0, tzinfo=timezone.utc)
    lines = [json.dumps(b, ensure_ascii=False) for b in bodies]
    raw = spark.createDataFrame([(first_page_id + i, i + 1, line) for i, line in enumerate(lines)],
                                "page_id long, page_no long, body string")
    body = F.from_json("body", schemas.PAGE_BODY)
    return raw.select("page_id", F.lit(request_id).cast("long").alias("request_id"),
                      F.lit(query).alias("query"), F.lit(day).alias("extract_date"), "page_no",
                      F.lit(fetched_at).alias("fetched_at"), body["data"].alias("data"),
                      body["includes"].alias("includes"), body["meta"].alias("meta"))


def chain(n_pages, request_id, first_page_id):
    """Bodies of a cursor chain of n pages, one post each."""
    out = []
    for i in range(n_pages):
        body = {"data": [{"id": f"{request_id}-{i}", "author_id": "x",
                          "created_at": "2024-01-01T10:00:00.000Z", "text": "t"}],
                "meta": {"result_count": 1}}
        if i < n_pages - 1:
            body["meta"]["next_token"] = f"t{i + 1}"
        out.append(body)
    return out

"""Tables that later batches update."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefeeds.plans import posts as jobs
from lakefeeds.sinks import merged
from pagesdata import page_table


def _live_files(spark, root):
    return {f for f in spark.read.parquet(f"{root}/posts").inputFiles()}


def test_current_posts_do_not_depend_on_the_order_of_fetches(spark, scratch):
    """All pages at once, fetch by fetch in another order, and with pages repeated."""
    likes = {"quote_count": 0, "reply_count": 0, "retweet_count": 0}
    fetches = []
    for number, query in enumerate(["b", "a", "é", "b"]):
        posts = [{"id": str(i), "author_id": "x", "text": f"{i} {number}",
                  "public_metrics": {"like_count": number, **likes}} for i in range(number, 40, 3)]
        posts += [{"text": "without id"}, {"id": "0", "text": None}]
        fetches.append(page_table(spark, [{"data": posts}, {}], query=query, first_page_id=10 * number,
                                  fetched_at=datetime(2024, 1, 2, 5 - number, tzinfo=timezone.utc)))
    whole = fetches[0]
    for fetch in fetches[1:]:
        whole = whole.unionByName(fetch)
    jobs.update_posts(whole.unionByName(fetches[0]), f"{scratch}/once", parts=4)
    for number in (2, 0, 3, 1, 2):
        jobs.update_posts(fetches[number], f"{scratch}/steps", parts=4)
    files = _live_files(spark, f"{scratch}/steps")
    jobs.update_posts(whole, f"{scratch}/steps", parts=4)
    assert _live_files(spark, f"{scratch}/steps") == files
    once = {r.id: r for r in jobs.current_posts(spark, f"{scratch}/once").collect()}
    assert once == {r.id: r for r in jobs.current_posts(spark, f"{scratch}/steps").collect()}
    zero = once["0"]
    assert (zero.text, zero.like_count, zero.sightings, zero.queries) == (None, None, 5, ["a", "b", "é"])
    assert (zero.first_seen.hour, zero.last_seen.hour) == (2, 5)


def test_merged_tables_keep_their_number_of_files(spark, scratch):
    schema = T.StructType([T.StructField("n", T.IntegerType())])

    def update(number, parts):
        rows = spark.createDataFrame([(number, p) for p in parts], "n int, part string")
        merged.replace_parts(spark, scratch, {"posts": (rows, parts)}, number)

    update(0, ["a", "b"])
    update(1, ["a"])
    update(2, ["a", "c"])
    bounded = len(_live_files(spark, scratch))
    for number in range(3, 7):
        update(number, ["a", "c"])
    assert len(_live_files(spark, scratch)) <= bounded + 1
    stored = merged.read_parts(spark, scratch, "posts", schema)
    assert {(r.part, r.n) for r in stored.collect()} == {("a", 6), ("b", 0), ("c", 6)}
    assert merged.live_list(spark, scratch)["batch"] == 6
    # An update that fails before the list is replaced leaves the table as it was.
    failing = spark.range(1).select(F.raise_error(F.lit("lost")).cast("int").alias("n"),
                                    F.lit("b").alias("part"))
    with pytest.raises(Exception, match="lost"):
        merged.replace_parts(spark, scratch, {"posts": (failing, ["b"])})
    only = merged.read_parts(spark, scratch, "posts", schema, ["b"])
    assert [(r.n, r.part) for r in only.collect()] == [(0, "b")]

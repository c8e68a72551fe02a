import os
from datetime import date, datetime, timedelta, timezone


from pyspark.sql import types as T

from lakefeeds.operators import market as M
from lakefeeds.sinks import csvfiles
from lakefeeds.operators import social as S
from lakefeeds.sinks import lake
from lakefeeds.streaming import market as SM
from lakefeeds.streaming import social as SS
from pagesdata import WORKED_CASE, chain, page_table


def _arriving(spark, pages):
    return pages.select(*[f.name for f in SS.ARRIVING_PAGE.fields])


def test_silver_stream_resumes_and_equals_batch(spark, scratch):
    first = page_table(spark, WORKED_CASE, request_id=1, first_page_id=1)
    later = page_table(spark, chain(4, 2, 50), request_id=2, day=date(2024, 1, 2),
                       fetched_at=datetime(2024, 1, 3, tzinfo=timezone.utc))
    landing, silver, ck, gold, state = (f"{scratch}/{p}" for p in
                                        ("landing", "silver", "ck", "gold", "state"))
    _arriving(spark, first).write.json(f"{landing}/c0")
    for q in SS.start_pages_to_silver(spark, f"{landing}/*", silver, ck):
        q.awaitTermination()
    SS.start_gold_refresh(spark, silver, gold, state, f"{ck}/gold").awaitTermination()
    _arriving(spark, later).write.json(f"{landing}/c1")
    for q in SS.start_pages_to_silver(spark, f"{landing}/*", silver, ck):
        q.awaitTermination()
    SS.start_gold_refresh(spark, silver, gold, state, f"{ck}/gold").awaitTermination()
    # a restart with nothing new changes nothing
    for q in SS.start_pages_to_silver(spark, f"{landing}/*", silver, ck):
        q.awaitTermination()

    both = first.unionByName(later)
    streamed = lake.read_silver_posts(spark, silver)
    assert streamed.count() == S.flatten_posts(both).count() == 8
    batch_gold = S.daily_engagement(S.flatten_posts(both, keep=["query", "extract_date"]),
                                    by=["query"])
    got = SS.read_current_gold(spark, gold)
    expected = sorted(map(tuple, batch_gold.select(*got.columns).collect()))
    assert sorted(map(tuple, got.collect())) == expected

    # The last batch is replayed if its commit record was lost, and changes nothing.
    commits = f"{ck}/gold/commits".removeprefix("file:")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    SS.start_gold_refresh(spark, silver, gold, state, f"{ck}/gold").awaitTermination()
    assert last in os.listdir(commits)
    assert sorted(map(tuple, SS.read_current_gold(spark, gold).collect())) == expected


def test_tick_stream_counts_redelivered_tick_once(spark, scratch):
    symbols = spark.createDataFrame([("COIN", "crypto", "UTC")],
                                    "ticker string, asset_class string, exchange_zone string")
    t0 = datetime(2024, 1, 3, 10, 5, tzinfo=timezone.utc)
    rows = [("COIN", t0 + timedelta(minutes=i), i, 10.0 + i, 2, t0 + timedelta(minutes=i))
            for i in range(6)]
    schema = "ticker string, ts timestamp, seq long, price double, size long, received_at timestamp"
    landing, updates, ck = f"{scratch}/landing", f"{scratch}/updates", f"{scratch}/ck"
    files = f"{scratch}/files"
    spark.createDataFrame(rows[:4], schema).write.parquet(f"{landing}/c0")
    SM.start_bar_updates(spark, f"{landing}/*", symbols, updates, ck,
                         files_root=files).awaitTermination()
    late = rows[4:] + [rows[1]]  # tick 1 is delivered again
    spark.createDataFrame(late, schema).write.parquet(f"{landing}/c1")
    SM.start_bar_updates(spark, f"{landing}/*", symbols, updates, ck,
                         files_root=files).awaitTermination()
    bars = SM.current_bars(spark, updates).collect()
    keys = [T.StructField("ticker", T.StringType()), T.StructField("bar_date", T.DateType())]
    in_files = csvfiles.read_bar_files(spark, files, keys).collect()
    assert [(r["bar_time"], r["close"], r["volume"]) for r in in_files] == [
        ("2024-01-03 10:00:00+00:00", 15.0, 12)]
    assert len(bars) == 1
    b = bars[0]
    assert (b["open"], b["close"], b["volume"]) == (10.0, 15.0, 12)
    batch = M.hourly_bars(spark.createDataFrame(rows, schema), symbols).first()
    assert (batch["open"], batch["close"], batch["volume"]) == (10.0, 15.0, 12)


def test_watermarked_daily_authors_drop_posts_behind_the_watermark(spark, scratch):
    silver_schema = lake.SILVER_POST_READ
    def post(day, hour, author, likes):
        return (author, "c", f"2024-01-{day:02d}T{hour:02d}:00:00.000Z", f"{day}-{author}", likes,
                0, 0, 0, "t", "q", date(2024, 1, day))
    silver = f"{scratch}/silver/tweet"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    first = [post(1, 10, "a", 1), post(1, 11, "a", 2), post(1, 12, "b", 3), post(5, 9, "c", 1)]
    spark.createDataFrame(first, silver_schema).write.json(f"{silver}/part=1")
    SS.start_gold_watermarked(spark, f"{scratch}/silver", out, ck, delay="1 day").awaitTermination()
    late = [post(1, 13, "z", 100), post(9, 9, "d", 1)]  # day 1 is long closed by now
    spark.createDataFrame(late, silver_schema).write.json(f"{silver}/part=2")
    SS.start_gold_watermarked(spark, f"{scratch}/silver", out, ck, delay="1 day").awaitTermination()
    rows = {r["created_date"]: r for r in spark.read.json(out).collect()}
    day1 = rows[date(2024, 1, 1).isoformat()] if date(2024, 1, 1).isoformat() in rows else None
    assert day1 is not None
    assert (day1["n_tweets"], day1["n_likes"]) == (2, 6)


def test_watermarked_bars_emit_closed_bars_only(spark, scratch):
    symbols = spark.createDataFrame([("COIN", "crypto", "UTC")],
                                    "ticker string, asset_class string, exchange_zone string")
    schema = "ticker string, ts timestamp, seq long, price double, size long, received_at timestamp"
    t0 = datetime(2024, 1, 3, 10, 5, tzinfo=timezone.utc)
    rows = [("COIN", t0 + timedelta(minutes=20 * i), i, 10.0 + i, 1, t0) for i in range(9)]
    rows.append(rows[0])  # a redelivered print
    landing, out, ck = f"{scratch}/landing", f"{scratch}/bars", f"{scratch}/ck"
    spark.createDataFrame(rows, schema).write.parquet(f"{landing}/c0")
    SM.start_watermarked_bars(spark, f"{landing}/*", symbols, out, ck,
                              delay="30 minutes").awaitTermination()
    bars = sorted(spark.read.parquet(out).collect(), key=lambda r: r["bar_start"])
    # ticks run to 12:45; with a 30-minute delay on bar ends, only bars ending
    # by 12:15 are closed: 10:00 and 11:00
    assert [r["bar_start"].hour for r in bars] == [10, 11]
    assert bars[0]["volume"] == 3 and bars[0]["open"] == 10.0

import os
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from lakefeeds.operators import social as S
from lakefeeds.plans import social as jobs
from lakefeeds.sinks import lake
from pagesdata import WORKED_CASE, chain, page_table


def _pages(spark):
    day1 = page_table(spark, WORKED_CASE, request_id=1, day=date(2024, 1, 1))
    day2 = page_table(spark, chain(3, 2, 100), request_id=2, day=date(2024, 1, 2),
                      query="other")
    return day1.unionByName(day2)


def test_bronze_round_trip_keeps_text_and_never_doubles(spark, scratch):
    pages = _pages(spark)
    jobs.land(pages, scratch)
    jobs.land(pages, scratch)
    back = lake.read_bronze(spark, scratch)
    assert back.count() == pages.count()
    texts = {r["t"] for r in back.select(F.explode("data.text").alias("t")).collect()}
    assert "science, café and DATA" in texts
    empty_last = back.where("page_no = 3 and query = 'data science'").first()
    assert empty_last["data"] is None and empty_last["meta"]["next_token"] is None


def test_silver_rerun_and_empty_rerun(spark, scratch):
    dirs = jobs.lake_dirs(scratch)
    pages = _pages(spark)
    jobs.land(pages, dirs["bronze"])
    jobs.bronze_to_silver(spark, dirs["bronze"], dirs["silver"])
    jobs.bronze_to_silver(spark, dirs["bronze"], dirs["silver"], "2024-01-01")
    counts = {(r["query"], r["process_date"]): r["count"]
              for r in lake.read_silver_posts(spark, dirs["silver"])
              .groupBy("query", "process_date").count().collect()}
    assert counts == {("data science", date(2024, 1, 1)): 4, ("other", date(2024, 1, 2)): 3}
    lake.clear_silver_partition(spark, dirs["silver"], "tweet", "other", "2024-01-02")
    left = lake.read_silver_posts(spark, dirs["silver"]).select("query").distinct().collect()
    assert [r["query"] for r in left] == ["data science"]


def test_gold_snapshots_stay_and_cover_all_silver(spark, scratch):
    dirs = jobs.lake_dirs(scratch)
    jobs.land(_pages(spark), dirs["bronze"])
    jobs.bronze_to_silver(spark, dirs["bronze"], dirs["silver"])
    jobs.silver_to_gold(spark, dirs["silver"], dirs["gold"], "2024-01-01", upto="2024-01-01")
    jobs.silver_to_gold(spark, dirs["silver"], dirs["gold"], "2024-01-02")
    gold = lake.read_gold(spark, dirs["gold"])
    per_snapshot = {r["process_date"]: r["count"] for r in gold.groupBy("process_date").count().collect()}
    assert per_snapshot == {date(2024, 1, 1): 2, date(2024, 1, 2): 3}
    latest = lake.latest_snapshot(gold).select("process_date").distinct().collect()
    assert [r["process_date"] for r in latest] == [date(2024, 1, 2)]
    import glob
    files = glob.glob(dirs["gold"].replace("file:", "") + "/process_date=2024-01-02/*.json")
    assert len(files) == 1


def test_backfill_equals_daily_runs_in_order(spark, scratch):
    pages = _pages(spark)
    bulk, daily = f"{scratch}/bulk", f"{scratch}/daily"
    jobs.backfill(spark, pages, bulk)
    for d in ("2024-01-01", "2024-01-02"):
        jobs.daily_run(spark, pages, d, daily)
    a = lake.read_gold(spark, jobs.lake_dirs(bulk)["gold"])
    b = lake.read_gold(spark, jobs.lake_dirs(daily)["gold"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(*a.columns).collect()))


def test_failed_fetch_leaves_bronze_intact(spark, scratch):
    good = page_table(spark, chain(2, 1, 10), request_id=1)
    jobs.land(good, scratch)
    rerun = page_table(spark, chain(3, 2, 20), request_id=2,
                       fetched_at=datetime(2024, 1, 5, tzinfo=timezone.utc))

    def broken(batches):
        for b in batches:
            if b.num_rows:
                raise RuntimeError("provider error")  # made up for the test
            yield b

    try:
        jobs.land(rerun.mapInArrow(broken, rerun.schema), scratch)
        raise AssertionError("the failing fetch must raise")
    except Exception as err:
        assert "provider error" in str(err)
    back = lake.read_bronze(spark, scratch)
    assert {r["request_id"] for r in back.collect()} == {1} and back.count() == 2


def test_parquet_layers_give_the_same_gold(spark, scratch):
    pages = _pages(spark)
    jobs.backfill(spark, pages, f"{scratch}/j")
    jobs.backfill(spark, pages, f"{scratch}/p", fmt="parquet")
    a = lake.read_gold(spark, jobs.lake_dirs(f"{scratch}/j")["gold"])
    b = lake.read_gold(spark, jobs.lake_dirs(f"{scratch}/p")["gold"], "parquet")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_command_line_steps(spark, scratch):
    dirs = jobs.lake_dirs(scratch)
    jobs.land(_pages(spark), dirs["bronze"])
    jobs.main(["silver", "--src", dirs["bronze"], "--destiny", dirs["silver"],
               "--process-date", "2024-01-01"])
    jobs.main(["gold", "--src", dirs["silver"], "--destiny", dirs["gold"],
               "--process-date", "2024-01-01"])
    gold = lake.read_gold(spark, dirs["gold"]).collect()
    assert {r["created_date"] for r in gold} == {date(2024, 1, 1), date(2024, 1, 2)}


def test_new_provider_fields_flow_through(spark, scratch):
    # a page whose user records carry a field the declared schema lacks (made up for the test)
    line = ('{"data":[{"id":"1","author_id":"a","conversation_id":"1","created_at":"2024-01-01",'
            '"text":"t","public_metrics":{"like_count":1,"bookmark_count":4}}],'
            '"includes":{"users":[{"id":"a","name":"Zoë","verified":true}]}}')
    path = f"{scratch}/bronze/query=q/extract_date=2024-01-01"
    spark.createDataFrame([(line,)], "value string").write.text(path)
    pages = lake.read_bronze(spark, f"{scratch}/bronze", schema=None)
    users = S.flatten_users(pages, keep=["query"])
    assert "verified" in users.columns and users.first()["verified"] is True
    posts = S.flatten_posts(pages, keep=["query"])
    assert "bookmark_count" in posts.columns and posts.first()["bookmark_count"] == 4


def test_empty_rerun_clears_silver_and_gold(spark, scratch):
    def day(posts, request):
        return page_table(spark, chain(1, request, 10), request_id=request).withColumn(
            "data", F.col("data") if posts else F.lit(None).cast(
                page_table(spark, chain(1, 1, 10)).schema["data"].dataType)).withColumn(
            "query", F.lit("a:b#c"))

    first = day(True, 1)
    run_date = first.first()["extract_date"]
    jobs.daily_run(spark, first, run_date, scratch)
    dirs = jobs.lake_dirs(scratch)
    assert lake.read_silver_posts(spark, dirs["silver"]).count() > 0
    one_day = f"{dirs['bronze']}/query=a%3Ab%23c/extract_date={run_date}"
    jobs.bronze_to_silver(spark, one_day, f"{scratch}/again")
    assert lake.read_silver_posts(spark, f"{scratch}/again").first()["query"] == "a:b#c"
    jobs.daily_run(spark, day(False, 2), run_date, scratch)
    assert lake.read_silver_posts(spark, dirs["silver"]).count() == 0
    assert lake.read_gold(spark, dirs["gold"]).count() == 0


def test_an_empty_rerun_empties_silver_and_gold(spark, scratch):
    """A date whose rerun found nothing loses its posts and its snapshot, as in daily runs."""
    day = dict(query="only", day=date(2024, 1, 1))
    found = page_table(spark, WORKED_CASE, request_id=1, **day)
    nothing = page_table(spark, [{"meta": {"result_count": 0}}], request_id=2, **day)
    for run in (jobs.backfill, lambda *a: jobs.daily_run(a[0], a[1], "2024-01-01", a[2])):
        root = f"{scratch}/{run.__name__.strip('<>')}"
        dirs = jobs.lake_dirs(root)
        run(spark, found, root)
        assert lake.read_gold(spark, dirs["gold"]).count() == 2
        run(spark, nothing, root)
        assert lake.read_silver_posts(spark, dirs["silver"]).count() == 0
        assert lake.read_silver_users(spark, dirs["silver"]).count() == 0
        assert lake.read_gold(spark, dirs["gold"]).count() == 0


def test_lake_folders_hold_no_checksum_files(spark, scratch):
    jobs.backfill(spark, _pages(spark), scratch)
    top = scratch.removeprefix("file:")
    names = [n for folder, _, files in os.walk(top) if "=" in folder for n in files]
    assert names and all(n.startswith("part-") for n in names)

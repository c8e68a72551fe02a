from datetime import date


from pyspark.sql import functions as F

from lakefeeds.operators import social as S
from pagesdata import WORKED_CASE, chain, page_table


def test_worked_case_tables_and_gold(spark):
    pages = page_table(spark, WORKED_CASE)
    posts = S.flatten_posts(pages, keep=["query", "extract_date"])
    assert posts.count() == 4
    assert S.flatten_users(pages).count() == 3
    gold = {r["created_date"]: r.asDict() for r in S.daily_engagement(posts).collect()}
    assert gold[date(2024, 1, 1)] == {
        "created_date": date(2024, 1, 1), "n_tweets": 1, "n_likes": 7, "n_quote": 2, "n_reply": 1,
        "n_retweet": 20, "weekday": "Mon"}
    assert gold[date(2024, 1, 2)] == {
        "created_date": date(2024, 1, 2), "n_tweets": 1, "n_likes": None, "n_quote": None,
        "n_reply": None, "n_retweet": None, "weekday": "Tue"}


def test_flatten_keeps_text_and_drops_lang(spark):
    posts = S.flatten_posts(page_table(spark, WORKED_CASE))
    assert "lang" not in posts.columns and "in_reply_to_user_id" not in posts.columns
    texts = {r["text"] for r in posts.collect()}
    assert "science, café and DATA" in texts


def test_keywords_match_whole_tokens_any_case(spark):
    posts = S.flatten_posts(page_table(spark, WORKED_CASE))
    kept = sorted(r["id"] for r in S.filter_keywords(posts, "data science").collect())
    assert kept == ["1", "2", "2"]
    again = sorted(r["id"] for r in S.filter_keywords(posts, "SCIENCE Data").collect())
    assert again == kept


def test_keyword_tokens_include_hash_prefix_not_substrings(spark):
    rows = [("1", "#data and science"), ("2", "database science"), ("3", None),
            ("4", "data_science"), ("5", "Ünïcode DATA—science")]
    posts = spark.createDataFrame(rows, "id string, text string")
    kept = sorted(r["id"] for r in S.filter_keywords(posts, "data science").collect())
    assert kept == ["1", "5"]


def test_time_window_is_half_open_utc(spark):
    posts = S.flatten_posts(page_table(spark, WORKED_CASE))
    kept = sorted(r["id"] for r in S.filter_time_window(
        posts, "2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z").collect())
    assert kept == ["1", "2", "2"]


def test_only_empty_last_page_gives_no_rows(spark):
    pages = page_table(spark, WORKED_CASE[2:])
    assert S.flatten_posts(pages).count() == 0
    assert S.daily_engagement(S.flatten_posts(pages)).count() == 0


def test_invalid_created_at_forms_null_date_group(spark):
    body = {"data": [{"id": "9", "author_id": "z", "created_at": "junk", "text": "x"},
                     {"id": "8", "author_id": "y", "created_at": "2024-13-45T99:00:00.000Z"},
                     {"id": "7", "author_id": "y", "created_at": "2024-02-30 10:00"},
                     {"id": "6", "author_id": "w", "created_at": ""},
                     {"id": "5", "author_id": None, "created_at": None}]}
    gold = S.daily_engagement(S.flatten_posts(page_table(spark, [body]))).collect()
    assert len(gold) == 1
    assert gold[0]["created_date"] is None and gold[0]["weekday"] is None
    assert gold[0]["n_tweets"] == 3


def test_created_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        posts = S.flatten_posts(page_table(spark, WORKED_CASE))
        days = sorted({r["created_date"] for r in S.with_created_date(posts).collect()})
        assert days == [date(2024, 1, 1), date(2024, 1, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_limit_pages_caps_chains(spark):
    one = page_table(spark, chain(1, 1, 1000), request_id=1)
    hundred = page_table(spark, chain(100, 2, 2000), request_id=2)
    more = page_table(spark, chain(101, 3, 3000), request_id=3)
    out = S.limit_pages(one.unionByName(hundred).unionByName(more))
    counts = {r["request_id"]: r["count"] for r in out.groupBy("request_id").count().collect()}
    assert counts == {1: 1, 2: 100, 3: 100}
    cut = out.where("truncated").collect()
    assert [(r["request_id"], r["page_no"]) for r in cut] == [(3, 100)]


def test_page_without_meta_ends_chain(spark):
    bodies = chain(3, 7, 0)
    del bodies[1]["meta"]
    out = S.limit_pages(page_table(spark, bodies, request_id=7))
    assert sorted(r["page_no"] for r in out.collect()) == [1, 2]


def test_expand_authors_first_user_wins(spark):
    body = {"data": [{"id": "1", "author_id": "a"}, {"id": "2", "author_id": "a"},
                     {"id": "3", "author_id": "c"}],
            "includes": {"users": [{"id": "a", "name": "first"}, {"id": "a", "name": "second"},
                                   {"id": "b", "name": "no posts"}]}}
    rows = S.expand_authors(page_table(spark, [body])).collect()
    assert [(r["id"], r["name"]) for r in rows] == [("a", "first")]


def test_landed_pages_pick_latest_request(spark):
    from datetime import datetime, timezone
    early = page_table(spark, chain(2, 1, 10), request_id=1,
                       fetched_at=datetime(2024, 1, 2, tzinfo=timezone.utc))
    late = page_table(spark, chain(3, 2, 20), request_id=2,
                      fetched_at=datetime(2024, 1, 3, tzinfo=timezone.utc))
    landed = S.landed_pages(early.unionByName(late))
    assert {r["request_id"] for r in landed.collect()} == {2}
    summary = S.landing_summary(early.unionByName(late)).collect()[0]
    assert (summary["request_id"], summary["requests"], summary["pages"]) == (2, 2, 3)


def test_approx_authors_close_to_exact(spark):
    rows = [(f"2024-01-0{d}T00:00:00Z", f"u{i % (d * 500)}") for d in range(1, 4)
            for i in range(3000)]
    posts = spark.createDataFrame(rows, "created_at string, author_id string")
    est = {r[0]: r[1] for r in S.approx_daily_authors(posts).collect()}
    exact = {r[0]: r[1] for r in S.daily_distinct_authors(posts).collect()}
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def test_lost_page_does_not_end_chain(spark):
    bodies = chain(5, 9, 0)
    pages = page_table(spark, bodies, request_id=9).where("page_no != 3")
    out = S.limit_pages(pages)
    assert sorted(r["page_no"] for r in out.collect()) == [1, 2, 4, 5]


def test_landed_request_is_chosen_on_all_its_pages(spark):
    # The long first request fetched its last page after the rerun had ended.
    first = page_table(spark, chain(101, 1, 1000), request_id=1).withColumn(
        "fetched_at", F.timestamp_seconds(F.when(F.col("page_no") == 101, 9000).otherwise(10)))
    rerun = page_table(spark, chain(2, 1, 5000), request_id=2).withColumn(
        "fetched_at", F.timestamp_seconds(F.lit(5000)))
    pages = first.unionByName(rerun)
    landed = S.landed_pages(pages)
    assert {r[0] for r in landed.select("request_id").distinct().collect()} == {1}
    assert landed.count() == 100
    assert [r["request_id"] for r in S.landing_summary(pages).collect()] == [1]


def test_approximate_authors_of_many_small_groups(spark):
    posts = spark.range(20000).select(
        F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), (F.col("id") / 10).cast("int")),
                      "yyyy-MM-dd").alias("created_at"),
        F.concat(F.lit("a"), F.col("id")).alias("author_id"))
    none = spark.createDataFrame([("1999-01-01", None)], "created_at string, author_id string")
    found = {r[0]: r[1] for r in S.approx_daily_authors(posts.unionByName(none)).collect()}
    assert found.pop(date(1999, 1, 1)) == 0
    assert len(found) == 2000 and all(abs(n - 10) <= 0.5 for n in found.values())


def test_approx_authors_within_bound_on_feed_tables(spark, data_dir):
    from lakefeeds.queries import social as Q
    for tables in ("odd", "sf0.01"):
        est = {r[0]: r[1] for r in Q.approx_daily_authors(spark, f"{data_dir}/{tables}").collect()}
        exact = {r[0]: r[1] for r in Q.daily_distinct_authors(spark,
                                                              f"{data_dir}/{tables}").collect()}
        assert est.keys() == exact.keys()
        for day, n in exact.items():
            assert abs(est[day] - n) <= 0.05 * n

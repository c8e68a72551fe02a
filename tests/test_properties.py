"""Properties over the feed tables and over generated pages."""

from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakefeeds.operators import schedule as C
from lakefeeds.operators import social as S
from lakefeeds.plans import social as jobs
from lakefeeds.sinks import lake
from lakefeeds.sources import tables
from pagesdata import page_table


def test_silver_rows_equal_total_data_length_and_gold_sums_equal_silver(spark, data_dir, scratch):
    pages = tables.search_pages(spark, f"{data_dir}/odd")
    dirs = jobs.lake_dirs(scratch)
    jobs.land(pages, dirs["bronze"])
    jobs.bronze_to_silver(spark, dirs["bronze"], dirs["silver"])
    landed = S.landed_pages(pages)
    expected = landed.select(F.sum(F.coalesce(F.size("data"), F.lit(0)))).first()[0]
    silver = lake.read_silver_posts(spark, dirs["silver"])
    assert silver.count() == expected
    jobs.silver_to_gold(spark, dirs["silver"], dirs["gold"], "2024-03-31")
    gold = lake.read_gold(spark, dirs["gold"]).agg(F.sum("n_likes"), F.sum("n_retweet")).first()
    sums = silver.agg(F.sum("like_count"), F.sum("retweet_count")).first()
    assert tuple(gold) == tuple(sums)


def test_no_missing_loads_once_every_scheduled_load_is_logged(spark, data_dir):
    symbols = tables.symbols(spark, f"{data_dir}/sf0.001")
    expected = C.expected_market_loads(symbols, "2024-01-02", "2024-03-31")
    log = expected.withColumn("status", F.lit("success"))
    assert C.missing_loads(expected, log).count() == 0
    assert C.missing_loads(expected, log.where(F.col("run_date") != date(2024, 2, 1))).count() > 0


posts = st.lists(st.fixed_dictionaries({
    "id": st.sampled_from(["1", "2", "3"]),
    "author_id": st.one_of(st.none(), st.sampled_from(["a", "b", "ç"])),
    "created_at": st.one_of(st.none(), st.sampled_from(
        ["2024-01-01T10:00:00.000Z", "2024-01-02T23:59:59.999Z", "junk", ""])),
    "text": st.one_of(st.none(), st.text(max_size=20)),
    "public_metrics": st.one_of(st.none(), st.fixed_dictionaries({
        "like_count": st.one_of(st.none(), st.integers(0, 1000)),
        "quote_count": st.integers(0, 5), "reply_count": st.integers(0, 5),
        "retweet_count": st.integers(0, 5)})),
}), max_size=6)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(posts, min_size=1, max_size=4))
def test_engagement_matches_a_python_count(spark, page_posts):
    bodies = [{"data": p} if p else {"meta": {"result_count": 0}} for p in page_posts]
    pages = page_table(spark, bodies)
    got = {r["created_date"]: (r["n_tweets"], r["n_likes"])
           for r in S.daily_engagement(S.flatten_posts(pages, keep=["query"])).collect()}
    want = {}
    for p in (x for page in page_posts for x in page):
        c = p["created_at"]
        day = date.fromisoformat(c[:10]) if c and c[:4].isdigit() else None
        authors, likes = want.setdefault(day, (set(), []))
        if p["author_id"] is not None:
            authors.add(p["author_id"])
        m = p["public_metrics"]
        if m is not None and m["like_count"] is not None:
            likes.append(m["like_count"])
    want = {d: (len(a), sum(lk) if lk else None) for d, (a, lk) in want.items()}
    assert got == want


def test_engagement_does_not_depend_on_partitioning(spark, data_dir):
    pages = tables.search_pages(spark, f"{data_dir}/odd")
    a = S.daily_engagement(S.engagement_posts(S.landed_pages(pages))).collect()
    b = S.daily_engagement(S.engagement_posts(S.landed_pages(pages.repartition(11)))).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def _brute_force_bars(rows):
    """Session bars computed row by row with zoneinfo, for comparison."""
    from datetime import datetime, timedelta, timezone
    from zoneinfo import ZoneInfo
    ny = ZoneInfo("America/New_York")
    seen, groups = set(), {}
    for ticker, ts, seq, price, size in rows:
        if seq in seen or price is None:
            continue
        seen.add(seq)
        local = ts.astimezone(ny)
        m = local.hour * 60 + local.minute
        if m < 240 or m >= 1140:
            continue
        anchor = 240 if m < 570 else (570 if m < 960 else 960)
        start_min = anchor + 60 * ((m - anchor) // 60)
        start_local = datetime(local.year, local.month, local.day, tzinfo=ny) + timedelta(
            minutes=start_min)
        start = start_local.astimezone(timezone.utc).replace(tzinfo=None)
        groups.setdefault((ticker, start), []).append((ts, seq, price, size))
    out = {}
    for key, ticks in groups.items():
        ticks.sort(key=lambda t: (t[0], t[1]))
        prices = [t[2] for t in ticks]
        sizes = [t[3] for t in ticks if t[3] is not None]
        out[key] = (prices[0], max(prices), min(prices), prices[-1], sum(sizes))
    return out


tick_rows = st.lists(st.tuples(
    st.sampled_from(["2024-03-08", "2024-03-10", "2024-03-11", "2024-11-03", "2024-11-04"]),
    st.integers(0, 24 * 60 - 1), st.integers(0, 59), st.integers(1, 40),
    st.one_of(st.none(), st.floats(1, 100, allow_nan=False)), st.one_of(st.none(),
                                                                         st.integers(0, 500))),
    min_size=1, max_size=40)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(tick_rows)
def test_session_bars_match_a_brute_force(spark, generated):
    from datetime import datetime, timedelta, timezone
    from lakefeeds.operators import market as M
    rows, by_seq = [], {}
    for day, minute, second, seq, price, size in generated:
        # made-up prints; a repeated seq repeats the first print exactly
        if seq in by_seq:
            rows.append(by_seq[seq])
            continue
        ts = (datetime.fromisoformat(day).replace(tzinfo=timezone.utc)
              + timedelta(hours=4, minutes=minute, seconds=second))
        by_seq[seq] = ("ACME", ts, seq, price, size)
        rows.append(by_seq[seq])
    ticks = spark.createDataFrame(rows, "ticker string, ts timestamp, seq long, price double, "
                                        "size long")
    symbols = spark.createDataFrame([("ACME", "stock", "America/New_York")],
                                    "ticker string, asset_class string, exchange_zone string")
    got = {(r["ticker"], r["bar_start"]): (r["open"], r["high"], r["low"], r["close"],
                                          r["volume"])
           for r in M.hourly_bars(ticks, symbols).collect()}
    assert got == _brute_force_bars(rows)


def _python_tokens(text):
    import unicodedata
    tokens, cur = set(), []
    for ch in text:
        if ch == "_" or unicodedata.category(ch).startswith("L") or unicodedata.category(ch) == "Nd":
            cur.append(ch)
        elif cur:
            tokens.add("".join(cur).lower())
            cur = []
    if cur:
        tokens.add("".join(cur).lower())
    return tokens


texts = st.lists(st.one_of(
    st.sampled_from(["data", "DATA", "Data", "science", "SCIENCE", "database", "datascience",
                     "data_science", "#data", "science!", "ciência", "dáta", "data2", "9data"]),
    st.text(alphabet="ab_-#.,!? \n\t2éÜ😀", max_size=4)), max_size=8).map("".join)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=12))
def test_keyword_filter_matches_a_python_tokenizer(spark, generated):
    posts = spark.createDataFrame([(str(i), t) for i, t in enumerate(generated)],
                                  "id string, text string")
    got = sorted(r["id"] for r in S.filter_keywords(posts, "data science").collect())
    want = sorted(str(i) for i, t in enumerate(generated)
                  if t is not None and {"data", "science"} <= _python_tokens(t))
    assert got == want


stamps = st.one_of(
    st.builds(lambda y, m, d, rest: f"{y:04d}-{m:02d}-{d:02d}{rest}",
              st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["", "T23:59:59.999Z", "T00:00:00Z", " 10:00", "junk"])),
    st.sampled_from(["", "yesterday", "2024-1-05", " 2024-01-05", "2024/01/05", "24-01-05"]),
    st.none())


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(stamps, min_size=1, max_size=15))
def test_created_date_matches_a_python_parser(spark, values):
    import re
    from datetime import date as Date

    from lakefeeds.functions.timecols import created_date

    def parse(s):
        m = re.match(r"(\d{4})-(\d{2})-(\d{2})", s or "")
        if not m:
            return None
        try:
            return Date(int(m[1]), int(m[2]), int(m[3]))
        except ValueError:
            return None

    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(created_date("s")).collect()]
    assert got == [parse(v) for v in values]


chains = st.lists(st.tuples(st.integers(1, 4), st.lists(st.tuples(
    st.integers(0, 8), st.booleans()), max_size=8)), min_size=1, max_size=4)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(chains)
def test_limit_pages_matches_a_python_walk(spark, generated):
    # made-up page tables: (request, [(page_no, ends_chain)]), with gaps and repeats dropped
    rows, pid = [], 0
    for request_id, pages in generated:
        for page_no, ends in dict(pages).items():
            pid += 1
            meta = "null" if ends else '{"next_token":"t"}'
            rows.append((pid, request_id * 10 + len(rows) % 1, page_no, meta))
    if not rows:
        return
    seen = {}
    for pid_, rid, page_no, meta in rows:
        seen.setdefault((rid, page_no), (pid_, meta))
    rows = [(p, r, n, m) for (r, n), (p, m) in seen.items()]
    df = spark.createDataFrame(rows, "page_id long, request_id long, page_no long, meta_json string")
    pages = df.select("page_id", "request_id", "page_no", F.from_json(
        "meta_json", "next_token string, result_count long").alias("meta"))
    cap = 3
    got = sorted((r["request_id"], r["page_no"], r["truncated"])
                 for r in S.limit_pages(pages, max_pages=cap).collect())
    want = []
    by_request = {}
    for p, r, n, m in rows:
        by_request.setdefault(r, {})[n] = m
    for r, pages_ in by_request.items():
        reach = []
        for n in sorted(k for k in pages_ if k >= 1):
            reach.append(n)
            if pages_[n] == "null":
                break
        want += [(r, k, k == cap and (cap + 1) in reach) for k in reach if k <= cap]
    assert got == sorted(want)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.dates(min_value=date(2023, 1, 1), max_value=date(2025, 12, 31)), st.integers(0, 40))
def test_run_calendar_matches_a_python_walk(spark, start, span):
    from datetime import datetime, timedelta
    end = start + timedelta(days=span)
    bounds = spark.createDataFrame([(start, end)], "start date, end date")
    got = sorted((r["schedule"], r["ds"], r["interval_start"], r["interval_end"])
                 for r in C.run_calendar(bounds).collect())
    want = []
    for name, days in C.SCHEDULES.items():
        def on(d):
            return (d.isoweekday() % 7) + 1 in days  # Spark's dayofweek: Sunday = 1
        d = start
        while d <= end:
            if on(d):
                nxt = d + timedelta(days=1)
                while not on(nxt):
                    nxt += timedelta(days=1)
                want.append((name, d, datetime(d.year, d.month, d.day),
                             datetime(nxt.year, nxt.month, nxt.day)))
            d += timedelta(days=1)
    assert got == sorted(want)


page_bodies = st.lists(st.fixed_dictionaries({
    "data": st.one_of(st.none(), st.lists(st.fixed_dictionaries(
        {"id": st.just("p"), "author_id": st.one_of(st.none(), st.sampled_from("abcd"))}),
        max_size=5)),
    "includes": st.one_of(st.none(), st.fixed_dictionaries({"users": st.one_of(
        st.none(), st.lists(st.fixed_dictionaries(
            {"id": st.one_of(st.none(), st.sampled_from("abce")),
             "name": st.sampled_from(["x", "y", "z"])}), max_size=5))})),
}), min_size=1, max_size=5)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(page_bodies)
def test_expand_authors_matches_a_python_join(spark, bodies):
    pages = page_table(spark, bodies)
    got = sorted((r["page_id"], r["id"], r["name"])
                 for r in S.expand_authors(pages).collect())
    want = []
    for i, body in enumerate(bodies):
        authors = {p["author_id"] for p in (body["data"] or []) if p["author_id"] is not None}
        users = ((body["includes"] or {}).get("users")) or []
        first = {}
        for u in users:
            if u["id"] is not None and u["id"] not in first:
                first[u["id"]] = u["name"]
        want += [(i + 1, uid, name) for uid, name in first.items() if uid in authors]
    assert got == sorted(want)


weather_fetches = st.lists(st.tuples(
    st.sampled_from(["A", "B"]), st.sampled_from([date(2024, 1, 8), date(2024, 1, 15)]),
    st.integers(1, 6), st.integers(0, 3),
    st.lists(st.integers(-2, 10), max_size=10)), min_size=1, max_size=6)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(weather_fetches)
def test_weekly_rows_match_a_python_selection(spark, generated):
    from datetime import datetime, timedelta, timezone

    from lakefeeds import schemas
    from lakefeeds.operators import weather as W
    # made-up fetches: (city, week, fetch id, fetch hour, day offsets incl. repeats/out of range)
    rows, seen = [], set()
    for city, week, fid, hour, offsets in generated:
        fid = fid * 10 + (0 if city == "A" else 1) + (0 if week.day == 8 else 5)
        if fid in seen:
            continue
        seen.add(fid)
        fetched = datetime(2024, 1, 1, hour, tzinfo=timezone.utc)
        for off in offsets:
            vals = {c: None for c in schemas.WEATHER_COLUMNS}
            vals.update(name=city, datetime=week + timedelta(days=off), temp=float(fid))
            rows.append((fid, city, week, *[vals[c] for c in schemas.WEATHER_COLUMNS], fetched))
    if not rows:
        return
    schema = "fetch_id long, city string, week date, " + ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.WEATHER_DAY.fields
    ) + ", fetched_at timestamp"
    got = sorted((r["city"], r["week"], r["idx"], r["datetime"], r["temp"])
                 for r in W.weekly_rows(spark.createDataFrame(rows, schema)).collect())
    best = {}
    for fid, city, week, *rest in rows:
        key, cand = (city, week), (rest[-1], fid)
        best[key] = max(best.get(key, cand), cand)
    want = []
    for (city, week), (_, fid) in best.items():
        days = sorted({r[3 + schemas.WEATHER_COLUMNS.index("datetime")] for r in rows
                       if r[0] == fid and week <= r[3 + schemas.WEATHER_COLUMNS.index("datetime")]
                       <= week + timedelta(days=7)})
        want += [(city, week, i, d, float(fid)) for i, d in enumerate(days)]
    assert got == sorted(want)

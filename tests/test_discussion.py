"""Operators over posts of several searches, on hand-built rows and against plain Python."""

import random
import re
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from lakefeeds.operators import copies, influence, mentions
from lakefeeds.plans import reports
from pagesdata import page_table

START = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)


def post(number, text, minute=0, **fields):
    """A made-up post written some minutes after the start."""
    created = (START + timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    return {"id": str(number), "text": text, "created_at": created, **fields}


def test_mentions_take_the_last_price_before_each_moment(spark):
    rng = random.Random(1)
    symbols = [("AB", "crypto"), ("CD", "stock"), ("EF", "crypto")]
    # AB holds most prints; CD trades long before the posts only, EF never.
    prints = [("AB", START + timedelta(minutes=rng.randrange(-300, 300)), seq,
               rng.choice([None, 0.0, round(rng.uniform(1, 9), 2)])) for seq in range(400)]
    prints += [("CD", START - timedelta(days=40), 900, 5.0), ("CD", START - timedelta(days=40), 901, 6.0)]
    names = {"$ab, up": ["AB"], "$ABX $a": [], "$Cd $cd_ $AB": ["CD", "AB"], "$$ef": ["EF"], "ab": []}
    posts = [post(i, text, rng.randrange(-200, 200)) for i, text in enumerate(list(names) * 12)]
    posts.append(post("bad", "$AB") | {"created_at": "junk"})
    found = mentions.mention_moves(
        page_table(spark, [{"data": posts}, {"data": posts[:3]}]),
        spark.createDataFrame(prints, "ticker string, ts timestamp, seq long, price double"),
        spark.createDataFrame(symbols, "ticker string, asset_class string")).collect()

    def price(ticker, at):
        known = [(ts, seq, p) for t, ts, seq, p in prints if t == ticker and ts <= at and p is not None]
        return max(known)[2] if known else None

    expected = {}
    for p in posts[:-1]:
        at = datetime.strptime(p["created_at"], "%Y-%m-%dT%H:%M:%S.000Z").replace(tzinfo=timezone.utc)
        for ticker in names[p["text"]]:
            before, after = price(ticker, at), price(ticker, at + timedelta(hours=1))
            expected[p["id"], ticker] = (before, after, after / before - 1 if before else None)
    assert {(r.id, r.ticker): (r.price_before, r.price_after, r.move) for r in found} == expected


def solved(links, damping=0.85):
    """Influence from the full system of equations."""
    names = sorted({x for link in links for x in link[:2]})
    at = {name: i for i, name in enumerate(names)}
    size = len(names)
    sent = np.zeros((size, size))
    for source, target, replies in links:
        sent[at[target], at[source]] += replies
    totals = sent.sum(0)
    passed = np.where(totals > 0, sent / np.where(totals > 0, totals, 1), 1 / size)
    return dict(zip(names, np.linalg.solve(np.eye(size) - damping * passed,
                                           np.full(size, (1 - damping) / size)), strict=True))


@pytest.mark.parametrize("links", [
    [("a", "b", 1)],
    [("a", "b", 2), ("b", "c", 1), ("c", "a", 5), ("d", "a", 1), ("a", "e", 1)],
    [(f"leaf{i}", "hub", 1) for i in range(40)] + [("hub", f"leaf{i}", 3) for i in range(40)],
    [(str(a), str(b), 1 + a % 3) for a in range(30) for b in range(0, 30, 7) if a != b and a % 4],
])
def test_influence_solves_the_equations(spark, links):
    replies = spark.createDataFrame(links, "source string, target string, replies long")
    rows = influence.influence(replies).collect()
    expected = solved(links)
    assert {r.author_id for r in rows} == set(expected)
    assert sum(r.influence for r in rows) == pytest.approx(1)
    for r in rows:
        assert r.influence == pytest.approx(expected[r.author_id], rel=1e-3)
        assert r.replies == sum(n for _, target, n in links if target == r.author_id)


def test_influence_without_replies_is_empty(spark):
    pages = page_table(spark, [{"data": [post(1, "t", author_id="a", in_reply_to_user_id="a"),
                                         post(2, "t", author_id="a")]}])
    assert influence.influence(influence.reply_counts(pages)).count() == 0


@pytest.mark.parametrize("first", [1, 8])
def test_copied_posts_equal_brute_force(spark, first):
    """Campaigns of many variants, exact copies, unrelated posts and a pair at exactly 4/5."""
    rng = random.Random(2)
    texts = ["a b c d", "a b c d e", "A, b? c: d!", "", "...", "x", "X x", "one two three four five"]
    for campaign in range(4):
        words = [f"w{campaign}x{i}" for i in range(20)]
        for _ in range(25):
            changed = [w if rng.random() > 0.06 else f"common{rng.randrange(5)}" for w in words]
            texts.append(" ".join(rng.sample(changed, rng.randrange(18, 21))))
    rng.shuffle(texts)
    posts = [post(i, text, rng.randrange(60)) for i, text in enumerate(texts)]
    posts.append(post("undated", "x") | {"created_at": None})
    found = copies.copied_posts(page_table(spark, [{"data": posts}]), first).collect()
    sets = {p["id"]: set(re.findall(r"\w+", p["text"].lower())) for p in posts[:-1]}
    order = {p["id"]: (p["created_at"], p["id"]) for p in posts[:-1]}
    expected = {}
    for a, words in sets.items():
        near = [b for b, others in sets.items() if order[b] < order[a] and words
                and 5 * len(words & others) >= 4 * len(words | others)]
        if near:
            original = min(near, key=order.get)
            expected[a] = (original, len(words & sets[original]) / len(words | sets[original]))
    assert {r.id: (r.original_id, r.similarity) for r in found} == expected


def test_author_reach_is_within_five_percent(spark, scratch):
    """Every period, after fetches that repeat pages and bring more authors to known dates."""
    rng = random.Random(3)
    fetches = []
    for number in range(3):
        posts = [post(i, "t", rng.randrange(5) * 1440 * 2, author_id=f"a{rng.randrange(9000)}")
                 for i in range(4000)]
        posts += [post("x", "t"), {"id": "y", "author_id": "z", "created_at": "junk"}]
        fetches.append((posts, page_table(spark, [{"data": posts}], first_page_id=number)))
    for number in (0, 1, 0, 2):
        reports.update_daily_authors(fetches[number][1], scratch)
    authors = {}
    for posts, _ in fetches:
        for p in posts:
            if p.get("author_id") and p["created_at"] != "junk":
                authors.setdefault(p["created_at"][:10], set()).add(p["author_id"])
    found = {(str(r.start_date), str(r.end_date)): r.n_authors_est
             for r in reports.author_reach(spark, scratch).collect()}
    assert set(found) == {(a, b) for a in authors for b in authors if a <= b}
    for (start, end), estimate in found.items():
        exact = len(set().union(*(ids for day, ids in authors.items() if start <= day <= end)))
        assert estimate == pytest.approx(exact, rel=0.05)


def test_shares_add_up_to_one_where_no_post_is_shared(spark, scratch):
    likes = {"public_metrics": {"like_count": 2}}
    first = page_table(spark, [{"data": [post(1, "t", author_id="a", **likes), post(2, "t")]}], query="$A: b#c")
    second = page_table(spark, [{"data": [post(3, "t", author_id="a"), post(4, "t", 1440),
                                          post(1, "t", 1440, author_id="b")]}],
                        query="other", request_id=2, first_page_id=5)
    report = reports.report_shares(first.unionByName(second), scratch)
    rows = {(str(r.created_date), r.query): (r.n_posts, r.n_only, r.n_authors, r.n_likes, r.day_posts, r.share)
            for r in report.collect()}
    # Post 1 was found by both and counts with its latest sighting, a day later.
    assert rows == {("2024-03-04", "$A: b#c"): (1, 1, 0, None, 2, 0.5),
                    ("2024-03-04", "other"): (1, 1, 1, None, 2, 0.5),
                    ("2024-03-05", "$A: b#c"): (1, 0, 1, None, 2, 0.5),
                    ("2024-03-05", "other"): (2, 1, 1, None, 2, 1.0)}
    assert spark.read.json(f"{scratch}/shares").count() == 4


def test_posts_that_share_one_rare_word_are_not_compared(spark):
    """Else the comparisons would grow with the square of the posts."""
    texts = ["rare " + " ".join(f"w{i}x{j}" for j in range(9)) for i in range(20)]
    edited = texts[3].replace("w3x8", "other")
    pages = page_table(spark, [{"data": [post(i, t, i) for i, t in enumerate([*texts, edited])]}])
    sets = copies.word_sets(pages)
    assert {int(r.post.id) for r in copies._postings(sets).collect()} == {3, 20}
    assert [(r.id, r.original_id) for r in copies.copied_posts(pages).collect()] == [("20", "3")]

"""Returning authors, shared and standout posts, topics and forgotten authors, on made-up posts."""

import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from lakefeeds.operators import audience
from lakefeeds.plans import privacy
from pagesdata import page_table

FETCHED = datetime(2024, 3, 20, 12, tzinfo=timezone.utc)


def written(hours, **fields):
    """A made-up post written some hours before the fetch."""
    return {"created_at": (FETCHED - timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%S.000Z"), **fields}


def test_retention_lists_weeks_without_posts(spark):
    posts = [{"author_id": a, "created_at": d} for a, d in [
        ("a", "2024-03-04"), ("a", "2024-03-10T23:59:59.000Z"), ("a", "2024-03-25"), ("b", "2024-03-05"),
        ("c", "2024-03-18"), (None, "2024-02-01"), ("d", "junk"), ("e", None)]]
    rows = audience.author_retention(page_table(spark, [{"data": posts}, {"data": posts}, {}])).collect()
    assert sorted((str(r.first_week), str(r.week), r.n_authors, r.n_active, r.share) for r in rows) == [
        ("2024-03-04", "2024-03-04", 2, 2, 1.0), ("2024-03-04", "2024-03-11", 2, 0, 0.0),
        ("2024-03-04", "2024-03-18", 2, 0, 0.0), ("2024-03-04", "2024-03-25", 2, 1, 0.5),
        ("2024-03-18", "2024-03-18", 1, 1, 1.0), ("2024-03-18", "2024-03-25", 1, 0, 0.0)]
    assert audience.author_retention(page_table(spark, [{}])).count() == 0


def test_searches_share_authors_without_sharing_posts(spark):
    day = {"created_at": "2024-03-04"}
    found = {"q": [{"id": "1", "author_id": "a", **day}, {"id": "2", "author_id": "b", **day}],
             "r": [{"id": "1", "author_id": "a", **day}, {"id": "3", "author_id": "b", **day}],
             "s": [{"id": "4", "author_id": "b", "created_at": "junk"}, {"id": "5", **day}],
             "t": [{"id": "5", **day}]}
    pages = None
    for number, (query, posts) in enumerate(found.items()):
        page = page_table(spark, [{"data": posts * 2}], query=query, request_id=number, first_page_id=number)
        pages = page if pages is None else pages.unionByName(page)
    rows = audience.search_overlap(pages).collect()
    assert sorted((r.query_a, r.query_b, r.shared_posts, r.shared_authors) for r in rows) == [
        ("q", "r", 1, 2), ("s", "t", 1, 0)]


def test_posts_stand_out_among_those_of_their_age(spark):
    likes = [(0.5, 2), (0.9, 0), (1, 30), (1.5, 50), (30, 500), (90, 300), (200, 0), (-1, 999)]
    posts = [written(h, id=str(i), public_metrics={"like_count": n}) for i, (h, n) in enumerate(likes)]
    posts.append(written(1, id="unknown"))
    rows = audience.standout_posts(page_table(spark, [{"data": posts}], fetched_at=FETCHED), keep=2).collect()
    found = {(str(r.created_date), r.place): (r.id, r.age, r.usual_likes, r.lift) for r in rows}
    old = 800 / 3
    # The mean of an age counts posts without likes, which never rank themselves.
    assert found == {("2024-03-20", 1): ("0", 0, 1.0, 2.0), ("2024-03-20", 2): ("3", 1, 40.0, 1.25),
                     ("2024-03-19", 1): ("4", 24, pytest.approx(old), pytest.approx(500 / old)),
                     ("2024-03-16", 1): ("5", 24, pytest.approx(old), pytest.approx(300 / old))}


def test_forgotten_authors_leave_only_their_partitions_rewritten(spark, scratch):
    touched = page_table(spark, [
        {"data": [{"id": "1", "author_id": "x", "text": "t"}, {"id": "2", "author_id": "a",
                  "in_reply_to_user_id": "x"}, {"id": "3", "in_reply_to_user_id": "a"}],
         "includes": {"users": [{"id": "x"}, {"id": "a"}, {"id": "x"}]}},
        {"data": [{"id": "4", "author_id": "a"}]}, {}], query="$A: b#c")
    other = page_table(spark, [{"data": [{"id": "5", "author_id": "a"}]}], query="2024", first_page_id=9)
    pages = touched.unionByName(other)
    privacy.store_pages(pages, scratch)

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(scratch) for f in names if f.endswith(".parquet")}

    def run():
        return privacy.forget_authors(spark, scratch, pages.schema, lambda author: author == "x").collect()

    before = files()
    assert [tuple(r)[0:1] + tuple(r)[3:] for r in run()] == [(1, 1, 2, 1)]
    assert {f for f in files() & before} == {f for f in before if "query=2024" in f}
    stored = {r.page_id: r for r in privacy.stored_pages(spark, scratch, pages.schema).collect()}
    expected = {r.page_id: r for r in pages.collect()}
    assert {k: v for k, v in stored.items() if k != 1} == {k: v for k, v in expected.items() if k != 1}
    assert [(p.id, p.in_reply_to_user_id) for p in stored[1].data] == [("2", None), ("3", "a")]
    assert [u.id for u in stored[1].includes.users] == ["a"]
    assert run() == []

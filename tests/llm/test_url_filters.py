"""Verdicts on made-up addresses."""

import random
import re

from lakefeeds.llm.queries import URL_RULES
from lakefeeds.llm.url_filters import Rule, judge_urls, path_templates


def parts(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def test_the_longest_rule_decides(spark):
    urls = [None, "", "no scheme", "://", "http://COM/", "https://a.com", "http://a.com/?q=://b.net/es/",
            "http://www.example.com/en/1", "http://x.www.example.com/en/", "http://m.example.com/en/2#a",
            "http://notexample.com/en/", "http://a.NET/es/x?y", "http://a.net/es", "http://Ä.net/fr/",
            "x://b.net/fr/://c.com/", "http://a.org/es/\n/b"] * 2
    table = spark.createDataFrame([(i, url, "kept") for i, url in enumerate(urls)],
                                  "page_id long, url string, rule string")
    rows = {r.page_id: r for r in judge_urls(table, URL_RULES).collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        host, path = parts(url)
        fitting = [r for r in URL_RULES
                   if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        rule = max(fitting, key=lambda r: len(r.host + r.path), default=None)
        assert (rows[i].host, rows[i].path) == (host, path)
        assert rows[i].rule == (rule and rule.host + rule.path)
        assert rows[i].verdict == (rule.verdict if rule else "allow")
    assert judge_urls(table.limit(0), URL_RULES).count() == 0


def test_templates_learn_from_ruled_urls(spark):
    """Pages of one section are blocked by rule; its other pages share their template."""
    rng = random.Random(1)

    def slug():
        return "".join(rng.choices("abcdefgh", k=9))

    urls = [f"http://site.org/shop/{slug()}/buy-{i}" for i in range(40)]
    urls += [f"http://site.org/{section}/{slug()}/{i}" for section in ("news", "blog") for i in range(40)]
    rules = [Rule("site.org", url[15:], "block") for url in urls[:20]]
    rules += [Rule("site.org", url[15:], "allow") for url in urls[40:60] + urls[80:100]]
    table = spark.createDataFrame([(i, url) for i, url in enumerate(urls)], "page_id long, url string")
    rows = {r.page_id: r for r in judge_urls(table, rules).collect()}
    assert {(r.template, r.verdict) for r in rows.values()} == {
        ("/shop/*/buy-#", "block"), ("/blog|news/*/#", "allow")}
    assert {rows[i].rule for i in range(20, 40)} == {None}


def test_branches_with_other_shares_stay_apart(spark):
    urls = [("h", f"/{name}/x", label) for name, labels in
            {"a": [1] * 30, "b": [1] * 29 + [0], "c": [0] * 30, "d": [None] * 30}.items() for label in labels]
    found = path_templates(spark.createDataFrame(urls, "host string, shape string, label int")).collect()
    assert {(r["shape"], r.template, r.labelled, r.bad) for r in found} == {
        ("/a/x", "/a|b/x", 60, 59), ("/b/x", "/a|b/x", 60, 59), ("/c/x", "/c/x", 30, 0), ("/d/x", "/d/x", 0, 0)}

"""Judge URLs by a short list of rules and, where none applies, by the templates of their paths.

Paths of a host form a tree of segments. Level by level, segments that vary from URL to
URL become wildcards, and sibling branches whose labelled URLs do not differ statistically
are merged. A template is rejected if nearly all of its labelled URLs are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakefeeds.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict, ``allow`` or ``block``, for a host with its subdomains and a start of the path."""

    host: str
    path: str
    verdict: str


def url_host(url: str) -> Column:
    """What lies between the first ``://`` and the path, A-Z in lower case; empty without it."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host, up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of its text and verdict."""
    fitting = [F.when(((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}"))
                      & F.col("path").startswith(r.path),
                      F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _merged_branches(branches: DataFrame, likely: float) -> DataFrame:
    """Names of the merged branches of each node (``name`` to ``merged``).

    Branches are ordered by their share of rejected URLs, and neighbours stay apart if a
    test of two proportions tells them apart. Those without labels are like no other. A
    node has few branches, as each but the wildcard holds a fixed share of its URLs.
    """
    share = F.col("bad") / F.col("labelled")
    ordered = Window.partitionBy("host", "template", F.col("labelled") > 0).orderBy(share, "name")
    before = {c: F.lag(c).over(ordered) for c in ("bad", "labelled")}
    pooled = (F.col("bad") + before["bad"]) / (F.col("labelled") + before["labelled"])
    spread = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / before["labelled"]))
    apart = share - before["bad"] / before["labelled"] > likely * spread
    together = Window.partitionBy("host", "template", "group")
    known = (branches.where("labelled > 0").withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
             .withColumn("group", F.sum("apart").over(ordered))
             .withColumn("merged", F.array_join(F.array_sort(F.collect_set("name").over(together)), "|")))
    columns = ["host", "template", "name", "merged"]
    return known.select(*columns).unionByName(
        branches.where("labelled = 0").withColumn("merged", F.col("name")).select(*columns))


def path_templates(urls: DataFrame, share: float = 0.05, likely: float = 1.96) -> DataFrame:
    """The ``template`` of each (host, shape), with its labelled and rejected URLs.

    ``urls`` has ``host``, ``shape`` (a path with # for digits) and ``label`` (1 rejected,
    0 accepted, null unknown). A segment stays as it is if it occurs twice and in a
    ``share`` of the URLs of its node; all others there become ``*``.

    Only counts per distinct shape go from level to level, and they are summed before
    each shuffle, so a host with a third of all URLs costs no more than others.
    """
    state = materialize(urls.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("urls"), F.count("label").alias("labelled"),
        F.coalesce(F.sum("label"), F.lit(0)).alias("bad")).select(
        "*", F.lit("").alias("template"), F.split(F.substring("shape", 2, 1 << 30), "/").alias("rest")))
    counts = [F.sum(c).alias(c) for c in ("urls", "labelled", "bad")]
    node = ["host", "template"]
    while state.agg(F.max(F.size("rest"))).first()[0]:
        ahead = state.where(F.size("rest") > 0).withColumn("segment", F.col("rest")[0])
        children = ahead.groupBy(*node, "segment").agg(*counts)
        whole = children.groupBy(*node).agg(F.sum("urls").alias("whole"))
        kept = F.col("urls") >= F.greatest(F.lit(2), share * F.col("whole"))
        named = materialize(children.join(whole, node).withColumn(
            "name", F.when(kept, F.col("segment")).otherwise("*")))
        merged = _merged_branches(named.groupBy(*node, "name").agg(*counts), likely)
        names = named.select(*node, "segment", "name").join(merged, [*node, "name"])
        state = materialize(ahead.join(names, [*node, "segment"]).select(
            "host", "shape", "urls", "labelled", "bad", F.concat_ws("/", "template", "merged").alias("template"),
            F.slice("rest", 2, F.size("rest")).alias("rest")).unionByName(state.where(F.size("rest") == 0)))
    sums = state.groupBy(*node).agg(*counts[1:])
    return state.select("host", "shape", "template").join(sums, node)


def judge_urls(pages: DataFrame, rules: list[Rule], purity: float = 0.9) -> DataFrame:
    """``pages`` with the ``host``, ``path``, ``rule``, ``template`` and ``verdict`` of their ``url``.

    The longest rule that fits decides. URLs decided by rules are the labelled examples
    for the rest: a template is blocked if (rejected + 1) / (labelled + 2) reaches
    ``purity``, so one without labels is allowed. A null URL, or one without ``://``,
    has an empty host and path. Columns of ``pages`` with these names are replaced.
    """
    shape = F.regexp_replace("path", r"[0-9]+", "#")
    parted = (pages.withColumns({"host": url_host("url"), "path": url_path("url")})
              .withColumn("rule", _first_rule(rules))
              .withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule"), "template": shape}))
    label = (F.col("verdict") == "block").cast("int")
    templates = path_templates(parted.select("host", F.col("template").alias("shape"), label.alias("label")))
    judged = templates.select(
        "host", F.col("shape").alias("template"), F.col("template").alias("_template"),
        F.when((F.col("bad") + 1) / (F.col("labelled") + 2) >= purity, "block").otherwise("allow").alias("_judged"))
    return (parted.join(judged, ["host", "template"])
            .withColumns({"verdict": F.coalesce("verdict", "_judged"), "template": F.col("_template")})
            .select(*[c for c in pages.columns if c not in ("host", "path", "rule", "template", "verdict")],
                    "host", "path", "rule", "template", "verdict"))

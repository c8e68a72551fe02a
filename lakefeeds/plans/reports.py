"""Reports over several searches that run side by side: shares, levels and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lakefeeds.functions.timecols import created_date, weekday_name
from lakefeeds.operators.social import (
    engagement_measures, explode_posts, flatten_posts, landed_pages)
from lakefeeds.schemas import METRIC_NAMES
from lakefeeds.session import materialize
from lakefeeds.sinks import lake
from lakefeeds.sinks.merged import parts_of, read_parts, replace_parts

SUMS = [f"n_{name}" for name in ("likes", "quote", "reply", "retweet")]


# --- share of voice --------------------------------------------------------------------

def share_of_voice(posts: DataFrame) -> DataFrame:
    """Posts, authors and likes per (created_date, query), and the share of the date's posts.

    ``posts`` has one row per sighting: query, process_date, fetched_at, page_id, pos and
    the silver post columns. A post found by several queries counts for each of them and
    once for the date, with the values of its latest sighting. ``n_only`` counts the posts
    that no other query found.
    """
    latest = F.max_by(F.struct("created_at", "author_id", "like_count"),
                      F.struct("fetched_at", "page_id", "pos"))
    found = (posts.where(F.col("id").isNotNull()).groupBy("id")
             .agg(latest.alias("post"), F.collect_set("query").alias("queries"))
             .select(created_date("post.created_at").alias("created_date"), "post.*", "queries",
                     F.posexplode("queries").alias("nth", "query")))
    # Each post is the first one of exactly one query, which makes the date's total a sum.
    whole_day = F.sum("firsts").over(Window.partitionBy("created_date"))
    return (found.groupBy("created_date", "query")
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.sum((F.size("queries") == 1).cast("long")).alias("n_only"),
                 F.count_distinct("author_id").alias("n_authors"),
                 F.sum("like_count").alias("n_likes"),
                 F.sum((F.col("nth") == 0).cast("long")).alias("firsts"))
            .withColumn("day_posts", whole_day).drop("firsts")
            .withColumn("share", F.col("n_posts") / F.col("day_posts")))


def report_shares(pages: DataFrame, root: str) -> DataFrame:
    """Write the landed posts to silver and each query's report under the date it runs to.

    ``as_of`` is the query's last extract date. Reports of earlier dates stay.
    """
    landed = landed_pages(pages)
    silver = f"{root.rstrip('/')}/silver/tweet"
    rows = flatten_posts(landed, ["query", "extract_date", "fetched_at", "page_id"])
    lake.write_partitions(rows.withColumnRenamed("extract_date", "process_date"), silver,
                          ["query", "process_date"], fmt="parquet")
    posts = pages.sparkSession.read.schema(T.StructType([
        *rows.drop("query", "extract_date").schema.fields,
        T.StructField("query", T.StringType()), T.StructField("process_date", T.DateType())])
    ).parquet(silver)
    as_of = landed.groupBy("query").agg(F.max("extract_date").alias("as_of"))
    report = materialize(share_of_voice(posts).join(as_of, "query"))
    lake.write_partitions(report, f"{root.rstrip('/')}/shares", ["as_of", "query"])
    return report


# --- every level at once -----------------------------------------------------------------

def engagement_levels(pages: DataFrame) -> DataFrame:
    """Posts, authors and engagement at every level of query, weekday and language.

    A post counts once per row, also where several queries found it, with the values of
    its latest sighting. Columns outside a row's level are null.
    """
    fields = ["id", "author_id", "created_at", "lang", "public_metrics"]
    values = F.struct(*[f"post.{f}" for f in fields[1:]])
    posts = (explode_posts(pages, ["fetched_at", "page_id", "query"], fields=fields)
             .where(F.col("post.id").isNotNull()).groupBy("post.id")
             .agg(F.max_by(values, F.struct("fetched_at", "page_id", "pos")).alias("post"),
                  F.collect_set("query").alias("queries"))
             .select("queries", weekday_name(created_date("post.created_at")).alias("weekday"),
                     "post.lang", "post.author_id", "post.public_metrics.*"))
    posts = materialize(posts)

    def levels(rows: DataFrame, always: list[str]) -> DataFrame:
        keys = [*always, "weekday", "lang"]
        # One row per author first, so that only these are repeated for each level.
        authors = rows.groupBy(*keys, "author_id").agg(
            F.count(F.lit(1)).alias("posts"), *[F.sum(m).alias(m) for m in METRIC_NAMES])
        sets = [[*always, *more] for more in ([], ["weekday"], ["lang"], ["weekday", "lang"])]
        names = [F.when(F.grouping(k) == 0, F.lit(k)) for k in keys]
        return authors.groupingSets([[F.col(k) for k in s] for s in sets], *map(F.col, keys)).agg(
            F.concat_ws(",", *names).alias("level"), F.sum("posts").alias("n_posts"),
            F.count_distinct("author_id").alias("n_authors"), *engagement_measures()[1:])

    by_query = levels(posts.withColumn("query", F.explode("queries")), ["query"])
    return levels(posts, []).unionByName(by_query, allowMissingColumns=True).select(
        "level", "query", "weekday", "lang", "n_posts", "n_authors", *SUMS)


# --- authors of any period ---------------------------------------------------------------

DAILY_AUTHORS = T.StructType([T.StructField("created_date", T.DateType()),
                              T.StructField("authors", T.BinaryType())])


def update_daily_authors(pages: DataFrame, root: str, lg_k: int = 14) -> None:
    """Add the authors of fetched pages to the stored summary of each creation date.

    A summary is a sketch of at most 2**lg_k registers. Adding an author again changes
    nothing, so pages may come twice and in any order; only their dates are rewritten.
    """
    posts = explode_posts(pages, fields=["author_id", "created_at"], with_pos=False).select(
        created_date("post.created_at").alias("created_date"), "post.author_id")
    new = materialize(posts.where(F.col("created_date").isNotNull() & F.col("author_id").isNotNull())
                      .groupBy("created_date").agg(F.hll_sketch_agg("author_id", lg_k).alias("authors"))
                      .withColumn("part", F.col("created_date").cast("string")))
    dates = parts_of(new)
    if dates:
        stored = read_parts(pages.sparkSession, root, "authors", DAILY_AUTHORS, dates)
        both = stored.unionByName(new).groupBy("part", "created_date").agg(
            F.hll_union_agg("authors").alias("authors"))
        replace_parts(pages.sparkSession, root, {"authors": (both, dates)})


def author_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct authors of every period that starts and ends on a
    date with posts, from the stored summaries alone."""
    days = read_parts(spark, root, "authors", DAILY_AUTHORS)
    # One row per date, so this window is as short as the calendar.
    starts = F.collect_list("created_date").over(Window.orderBy("created_date"))
    periods = days.withColumn("starts", starts).select(
        F.explode("starts").alias("start_date"), F.col("created_date").alias("end_date"), "authors")
    so_far = Window.partitionBy("start_date").orderBy("end_date")
    return periods.select("start_date", "end_date", F.hll_sketch_estimate(
        F.hll_union_agg("authors").over(so_far)).cast("double").alias("n_authors_est"))

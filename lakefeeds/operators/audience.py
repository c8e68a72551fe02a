"""Who the tracked searches reach: returning authors, shared posts and people, posts that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakefeeds.functions.timecols import created_date, parse_utc_instant, utc_date
from lakefeeds.operators.discussion import latest_posts
from lakefeeds.operators.social import explode_posts, landed_pages
from lakefeeds.session import materialize


def author_retention(pages: DataFrame) -> DataFrame:
    """Of the authors who first posted in a week, how many post in it and each later week.

    Weeks are named by their Monday and run to the latest one with a post. An author is
    one row with the weeks they posted in, so repeated posts cost nothing after the scan.
    """
    posts = explode_posts(pages, fields=["author_id", "created_at"], with_pos=False).select(
        "post.author_id", F.trunc(created_date("post.created_at"), "week").alias("week"))
    authors = (posts.where(F.col("author_id").isNotNull() & F.col("week").isNotNull())
               .groupBy("author_id").agg(F.collect_set("week").alias("weeks")))
    counts = (authors.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
              .groupBy("first_week", "week").agg(F.count(F.lit(1)).alias("n_active")))
    # One row per first week from here on.
    groups = counts.groupBy("first_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "n_active"))).alias("active"),
        F.max("week").alias("last_week"))
    end = F.max("last_week").over(Window.partitionBy(F.lit(0)))
    weeks = groups.withColumn("last_week", end).select(
        "first_week", "active",
        F.explode(F.sequence("first_week", "last_week", F.expr("interval 7 days"))).alias("week"))
    active = F.coalesce(F.try_element_at("active", "week"), F.lit(0))
    return weeks.select("first_week", "week", F.col("active")[F.col("first_week")].alias("n_authors"),
                        active.alias("n_active")).withColumn("share", F.col("n_active") / F.col("n_authors"))


def search_overlap(pages: DataFrame) -> DataFrame:
    """Landed posts and authors that each pair of searches shares, per creation date.

    Posts and authors are first counted by the whole set of searches that found them, so
    only these few sets are turned into pairs.
    """
    rows = explode_posts(landed_pages(pages), ["fetched_at", "page_id", "query"],
                         fields=["id", "author_id", "created_at"])
    latest = F.max_by(F.struct("post.author_id", "post.created_at"), F.struct("fetched_at", "page_id", "pos"))
    posts = materialize(
        rows.where(F.col("post.id").isNotNull()).groupBy("post.id")
        .agg(latest.alias("latest"), F.array_sort(F.collect_set("query")).alias("queries"))
        .select(created_date("latest.created_at").alias("created_date"), "latest.author_id", "queries"))
    found = F.array_sort(F.array_distinct(F.flatten(F.collect_set("queries"))))
    authors = (posts.where(F.col("author_id").isNotNull()).groupBy("created_date", "author_id")
               .agg(found.alias("queries")))
    sets = posts.select("created_date", "queries", F.lit(1).alias("post"), F.lit(0).alias("author")).unionByName(
        authors.select("created_date", "queries", F.lit(0).alias("post"), F.lit(1).alias("author")))
    pairs = F.flatten(F.transform("queries", lambda a, i: F.transform(
        F.slice("queries", i + 2, F.size("queries")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return (sets.where(F.size("queries") > 1).groupBy("created_date", "queries")
            .agg(F.sum("post").alias("posts"), F.sum("author").alias("authors"))
            .select("created_date", "posts", "authors", F.explode(pairs).alias("pair"))
            .groupBy("created_date", F.col("pair.a").alias("query_a"), F.col("pair.b").alias("query_b"))
            .agg(F.sum("posts").alias("shared_posts"), F.sum("authors").alias("shared_authors")))


def standout_posts(pages: DataFrame, keep: int = 10, full_age: int = 24) -> DataFrame:
    """The ``keep`` posts of each UTC date with most likes compared with posts of their age.

    ``age`` is the full hours from writing to the latest sighting, at most ``full_age``, and
    ``usual_likes`` the mean of all posts of that age. Posts without likes never rank.
    """
    liked = F.col("public_metrics.like_count")
    hours = F.floor((F.unix_micros("fetched_at") - F.unix_micros("created")) / 3_600_000_000)
    posts = materialize(
        latest_posts(pages, ["author_id", "created_at", "public_metrics"], keep=["fetched_at"])
        .withColumn("created", parse_utc_instant("created_at"))
        .where((F.col("created") <= F.col("fetched_at")) & liked.isNotNull())
        .select(utc_date("created").alias("created_date"), "id", "author_id",
                liked.alias("like_count"), F.least(hours, F.lit(full_age)).cast("long").alias("age")))
    usual = posts.groupBy("age").agg(F.avg("like_count").alias("usual_likes"))
    best = Window.partitionBy("created_date").orderBy(F.desc("lift"), F.desc("like_count"), "id")
    return (posts.where(F.col("like_count") > 0).join(usual, "age")
            .withColumn("lift", F.col("like_count") / F.col("usual_likes"))
            .withColumn("place", F.row_number().over(best).cast("long")).where(F.col("place") <= keep)
            .select("created_date", "place", "id", "author_id", "like_count", "age", "usual_likes", "lift"))

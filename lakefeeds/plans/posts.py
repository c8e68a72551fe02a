"""Jobs over single posts: split sound from flawed ones, and keep one current row per post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefeeds.functions.timecols import utc_date
from lakefeeds.operators.discussion import checked_posts
from lakefeeds.operators.social import explode_posts, landed_pages, with_post_fields
from lakefeeds.schemas import METRIC_NAMES
from lakefeeds.session import materialize
from lakefeeds.sinks.merged import parts_of, read_parts, replace_parts


def split_posts(pages: DataFrame, root: str) -> None:
    """Write the landed posts to ``<root>/sound`` and ``<root>/quarantine``.

    Each post goes to exactly one of the two tables, unchanged. The checks need no
    shuffle, so each table is written straight from its own scan of the pages.
    """
    posts = checked_posts(landed_pages(pages))
    flawed = F.size("reasons") > 0
    posts.where(~flawed).drop("reasons").write.mode("overwrite").parquet(f"{root}/sound")
    posts.where(flawed).write.mode("overwrite").parquet(f"{root}/quarantine")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined posts with the reasons for each."""
    return spark.read.parquet(f"{root}/quarantine")


# --- one current row per post --------------------------------------------------------

CURRENT_POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("latest", T.StructType([
        T.StructField("fetched_at", T.TimestampType()), T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        *[T.StructField(f, T.StringType()) for f in ("author_id", "created_at", "text")],
        *[T.StructField(m, T.LongType()) for m in METRIC_NAMES]])),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("sightings", T.LongType()),
    T.StructField("queries", T.ArrayType(T.StringType())),
])
APPLIED_PAGE = T.StructType([T.StructField("page_id", T.LongType())])

# Parts of the post table. An update rewrites the parts that its posts fall into.
PARTS = 64


def _sightings(pages: DataFrame, parts: int) -> DataFrame:
    """Each post element of each page as a row of the post table that counts one sighting."""
    fields = ["id", "author_id", "created_at", "text", "public_metrics"]
    # Few, narrow pages are compared for repeats before they become many posts.
    once = with_post_fields(pages, fields).select(
        "page_id", "fetched_at", "query", "data").dropDuplicates(["page_id"])
    rows = explode_posts(once, ["fetched_at", "page_id", "query"])
    return rows.where(F.col("post.id").isNotNull()).select(
        F.col("post.id").alias("id"),
        F.struct("fetched_at", "page_id", "pos", "post.author_id", "post.created_at", "post.text",
                 *[F.col(f"post.public_metrics.{m}").alias(m) for m in METRIC_NAMES]).alias("latest"),
        F.col("fetched_at").alias("first_seen"), F.col("fetched_at").alias("last_seen"),
        F.lit(1).cast("long").alias("sightings"), F.array("query").alias("queries"),
        F.pmod(F.xxhash64("post.id"), F.lit(parts)).cast("string").alias("part"))


def _merged(rows: DataFrame) -> DataFrame:
    """One row per post. A struct's order begins with the time, page and place of a sighting."""
    return rows.groupBy("part", "id").agg(
        F.max("latest").alias("latest"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.sum("sightings").alias("sightings"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("queries")))).alias("queries"))


def update_posts(pages: DataFrame, root: str, parts: int = PARTS) -> None:
    """Apply fetched pages to the table of current posts under ``root``.

    Pages applied before are skipped by their ``page_id``, so pages may come in any
    order and again. The pages applied are recorded by the day they were fetched,
    together with the posts in one step. ``parts`` must stay the same for a root.
    """
    spark = pages.sparkSession
    days = pages.select("page_id", utc_date("fetched_at").cast("string").alias("part"))
    applied = read_parts(spark, root, "pages", APPLIED_PAGE, parts_of(days))
    fresh = pages.join(applied.select("page_id"), "page_id", "left_anti")
    new = materialize(_merged(_sightings(fresh, parts)))
    fresh_days = days.join(applied, ["page_id", "part"], "left_anti")
    touched, touched_days = parts_of(new), parts_of(fresh_days)
    if not touched_days:
        return
    stored = read_parts(spark, root, "posts", CURRENT_POST, touched)
    all_days = read_parts(spark, root, "pages", APPLIED_PAGE, touched_days).unionByName(days.where(
        F.col("part").isin(touched_days))).distinct()
    replace_parts(spark, root, {"posts": (_merged(stored.unionByName(new)), touched),
                                "pages": (all_days, touched_days)})


def current_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per post with the values of its latest sighting, and when and by which
    searches it was seen."""
    return read_parts(spark, root, "posts", CURRENT_POST).select(
        "id", "latest.author_id", "latest.created_at", "latest.text",
        *[f"latest.{m}" for m in METRIC_NAMES], "first_seen", "last_seen", "sightings", "queries")

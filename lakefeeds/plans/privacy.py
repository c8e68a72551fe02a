"""Remove people who asked to be forgotten from the stored search pages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefeeds.session import materialize
from lakefeeds.sinks.lake import write_partitions

FOLDERS = ["query", "extract_date"]


def store_pages(pages: DataFrame, root: str) -> None:
    """Store fetched pages by query and extract date, with all their columns."""
    write_partitions(pages, root, FOLDERS, fmt="parquet")


def stored_pages(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The stored pages. ``schema`` keeps queries such as ``2024`` texts."""
    return spark.read.schema(schema).parquet(root).select(*schema.names)


def forget_authors(spark: SparkSession, root: str, schema: T.StructType,
                   forgotten: Callable[[Column], Column]) -> DataFrame:
    """Remove authors from all stored pages; returns one row per page that this changed.

    ``forgotten`` tells from an author id whether its owner asked to be forgotten. Their
    posts and profiles go, and replies to them no longer say to whom; all else stays in
    its order. Each page is changed within its own row, and only partitions that hold a
    changed page are written, each replaced as a whole. A second run changes nothing.
    """
    def gone(author: Column) -> Column:
        return F.coalesce(forgotten(author), F.lit(False))

    def size(array: Column) -> Column:
        return F.coalesce(F.size(array), F.lit(0)).cast("long")

    posts, users = F.col("data"), F.col("includes.users")
    kept = F.filter(posts, lambda p: ~gone(p["author_id"]))
    replied = F.filter(kept, lambda p: gone(p["in_reply_to_user_id"]))
    counts = {"posts_removed": size(F.filter(posts, lambda p: gone(p["author_id"]))),
              "users_removed": size(F.filter(users, lambda u: gone(u["id"]))),
              "replies_blanked": size(replied)}
    pages = stored_pages(spark, root, schema)
    changed = materialize(pages.select("page_id", *FOLDERS, *[c.alias(name) for name, c in counts.items()])
                          .where(F.expr(" + ".join(counts)) > 0))
    blanked = F.transform(kept, lambda p: p.withField("in_reply_to_user_id", F.when(
        ~gone(p["in_reply_to_user_id"]), p["in_reply_to_user_id"])))
    profiles = F.filter(users, lambda u: ~gone(u["id"]))
    # Computed before the write, which replaces the files that it comes from.
    cleaned = materialize(pages.join(changed.select(*FOLDERS).distinct(), FOLDERS, "left_semi")
                          .withColumn("data", blanked)
                          .withColumn("includes", F.col("includes").withField("users", profiles)))
    write_partitions(cleaned, root, FOLDERS, fmt="parquet")
    return changed

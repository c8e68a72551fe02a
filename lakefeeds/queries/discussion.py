"""Queries over the pages of several searches that run side by side (``topic_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakefeeds.operators import audience, copies, influence, mentions
from lakefeeds.operators import discussion as D
from lakefeeds.operators.social import landed_pages
from lakefeeds.plans import posts as jobs
from lakefeeds.plans import privacy, reports, social, topics
from lakefeeds.queries.social import SILVER_POST_OUTPUT
from lakefeeds.session import new_run_dir
from lakefeeds.sinks import lake
from lakefeeds.sources import tables


def conversation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, people, span and starter of each conversation."""
    return D.conversation_summary(tables.topic_pages(spark, tables_dir))


def trending_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten terms of each day that most exceed their use in the week before."""
    return D.trending_terms(tables.topic_pages(spark, tables_dir))


def job_author_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each author's name and username, with the period of each."""
    return D.author_versions(tables.topic_pages(spark, tables_dir))


def job_validate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed posts split into sound and quarantined ones; returns the latter."""
    root = new_run_dir(spark, "checked")
    jobs.split_posts(tables.search_pages(spark, tables_dir), root)
    return jobs.read_quarantine(spark, root).select("page_id", "pos", "query", "extract_date",
                                                    "post.id", "reasons")


def job_mention_price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price of each mentioned stock or coin when it was posted about and one hour later."""
    return mentions.mention_moves(tables.topic_pages(spark, tables_dir),
                                  tables.price_ticks(spark, tables_dir),
                                  tables.symbols(spark, tables_dir))


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors by the replies they get, replies from influential authors weighing more."""
    return influence.influence(influence.reply_counts(tables.topic_pages(spark, tables_dir)))


def job_copied_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copied and slightly edited posts, each with its earliest near copy."""
    return copies.copied_posts(tables.topic_pages(spark, tables_dir))


def job_current_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One up-to-date row per post over all fetches of all searches."""
    root = new_run_dir(spark, "posts")
    jobs.update_posts(tables.topic_pages(spark, tables_dir), root)
    return jobs.current_posts(spark, root)


def job_share_of_voice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, authors and likes of each search day by day, and its share of the day's posts."""
    report = reports.report_shares(tables.topic_pages(spark, tables_dir), new_run_dir(spark, "voice"))
    return report.select("created_date", "query", "as_of", "n_posts", "n_only", "n_authors",
                         "n_likes", "day_posts", "share")


def job_engagement_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement at every level of search, weekday and language."""
    return reports.engagement_levels(tables.topic_pages(spark, tables_dir))


def job_author_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors of every period, from stored daily summaries."""
    root = new_run_dir(spark, "reach")
    reports.update_daily_authors(tables.topic_pages(spark, tables_dir), root)
    return reports.author_reach(spark, root)


def job_daily_silver_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten only the newest bronze folder of each search; returns the silver posts."""
    dirs = social.lake_dirs(new_run_dir(spark, "lake"))
    lake.write_bronze(landed_pages(tables.topic_pages(spark, tables_dir)), dirs["bronze"])
    social.newest_to_silver(spark, dirs["bronze"], dirs["silver"])
    return lake.read_silver_posts(spark, dirs["silver"]).select(*SILVER_POST_OUTPUT)


def author_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the authors who first posted in a week, how many post again in each later week."""
    return audience.author_retention(tables.topic_pages(spark, tables_dir))


def search_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and authors that each pair of searches shares, per day."""
    return audience.search_overlap(tables.topic_pages(spark, tables_dir))


def job_standout_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's ten posts with most likes for their age."""
    return audience.standout_posts(tables.topic_pages(spark, tables_dir))


def job_forget_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages changed by removing the authors who asked to be forgotten.

    Authors whose id ends in 7 stand in for those who asked.
    """
    pages, root = tables.topic_pages(spark, tables_dir), new_run_dir(spark, "pages")
    privacy.store_pages(pages, root)
    return privacy.forget_authors(spark, root, pages.schema, lambda author: author.endswith("7")).select(
        "page_id", "query", "extract_date", "posts_removed", "users_removed", "replies_blanked")


def job_post_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with its topic, named by the topic's typical words."""
    return topics.post_topics(tables.topic_pages(spark, tables_dir))

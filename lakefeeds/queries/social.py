"""Social-feed queries over a folder of feed tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame built from
the ``search_pages`` table (one row per fetched result page).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakefeeds.functions.timecols import created_date, utc_date, weekday_name
from lakefeeds.operators import social as S
from lakefeeds.sources import tables
from lakefeeds.sources.requests import search_requests as build_search_requests
from lakefeeds.plans import social as jobs
from lakefeeds.session import new_run_dir
from lakefeeds.sinks import lake
from lakefeeds.sinks.lake import decode_page_lines, page_json_lines

# Keywords of the search whose daily engagement is reported.
KEYWORD_QUERY = "data science"
# Half-open UTC window of the time-window filter.
WINDOW_START = "2024-02-01T00:00:00Z"
WINDOW_END = "2024-02-08T00:00:00Z"
# Base address of the search provider's API.
SEARCH_BASE_URL = "https://search.example"


def _landed_posts(spark: SparkSession, tables_dir: str, extra_fields=None) -> DataFrame:
    fields = S.ENGAGEMENT_FIELDS + (extra_fields or [])
    pages = S.with_post_fields(tables.search_pages(spark, tables_dir), fields)
    return S.engagement_posts(S.landed_pages(pages), extra_fields=extra_fields)


def daily_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distinct authors and engagement sums over all landed pages."""
    return S.daily_engagement(_landed_posts(spark, tables_dir))


def daily_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct authors per creation date over the landed posts."""
    return S.daily_distinct_authors(_landed_posts(spark, tables_dir))


def daily_metric_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes, quotes, replies and reposts summed per creation date, repeats counted."""
    return S.daily_metric_sums(_landed_posts(spark, tables_dir))


def keyword_daily_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily engagement of landed posts holding every keyword of the search."""
    posts = S.filter_keywords(_landed_posts(spark, tables_dir, ["text"]), KEYWORD_QUERY)
    return S.daily_engagement(posts)


def approx_daily_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per creation date (HyperLogLog, within a few percent)."""
    return S.approx_daily_authors(_landed_posts(spark, tables_dir))


def explode_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post element of every page, every field kept."""
    return S.explode_post_fields(tables.search_pages(spark, tables_dir))


def flatten_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post elements in the silver post columns, metrics lifted out of their struct."""
    return S.flatten_posts(tables.search_pages(spark, tables_dir))


def flatten_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per included user element of every page, no deduplication."""
    return S.flatten_users(tables.search_pages(spark, tables_dir))


def project_requested_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and users narrowed to the fields asked of the provider, in one table."""
    return S.project_requested_fields(tables.search_pages(spark, tables_dir))


def filter_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts holding every keyword of the search as a whole token, any case."""
    posts = S.explode_posts(tables.search_pages(spark, tables_dir), fields=["id", "text"]).select(
        "page_id", "pos", F.col("post.id").alias("id"), F.col("post.text").alias("text"))
    return S.filter_keywords(posts, KEYWORD_QUERY)


def filter_time_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts created inside the half-open UTC window."""
    posts = S.explode_posts(tables.search_pages(spark, tables_dir),
                            fields=["id", "created_at"]).select(
        "page_id", "pos", F.col("post.id").alias("id"),
        F.col("post.created_at").alias("created_at"))
    return S.filter_time_window(posts, WINDOW_START, WINDOW_END)


def expand_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, the included user record of each author of its posts."""
    return S.expand_authors(tables.search_pages(spark, tables_dir))


def created_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's creation date and weekday parsed from its text timestamp."""
    posts = S.explode_posts(tables.search_pages(spark, tables_dir), fields=["created_at"]).select(
        "page_id", "pos", F.col("post.created_at").alias("created_at"))
    return (posts.withColumn("created_date", created_date("created_at"))
            .withColumn("weekday", weekday_name("created_date")))


def decode_page_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render each page as its bronze JSON line, then decode the lines."""
    lines = page_json_lines(tables.search_pages(spark, tables_dir), keep=["page_id"])
    decoded = decode_page_lines(lines, keep=["page_id"])
    return decoded.select(
        "page_id", F.col("page.meta.next_token").alias("next_token"),
        F.col("page.meta.result_count").alias("result_count"),
        F.coalesce(F.array_size("page.data"), F.lit(0)).alias("n_posts"))


def limit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reachable pages of each cursor chain, capped, with where a chain was cut."""
    return S.limit_pages(tables.search_pages(spark, tables_dir))


def search_fetch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch: pages and posts received, fetch times, completeness, cap."""
    return S.fetch_summary(tables.search_pages(spark, tables_dir))


def latest_bronze_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per query and day: which fetch is landed, and its pages and posts."""
    return S.landing_summary(tables.search_pages(spark, tables_dir))


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search request URL and window per query and extract date."""
    pairs = tables.search_pages(spark, tables_dir).select("query", "extract_date").distinct()
    return build_search_requests(pairs, SEARCH_BASE_URL)


def lookback_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetch instant taken as an unscheduled run: yesterday's UTC midnight until then."""
    pages = tables.search_pages(spark, tables_dir)
    start = F.timestamp_seconds(
        (F.unix_date(F.date_sub(utc_date("fetched_at"), 1)).cast("long")) * 86400)
    return pages.select("page_id", start.alias("window_start"),
                        F.col("fetched_at").alias("window_end"))


# --- lake round trips -----------------------------------------------------------
# These run the lake's writers into a fresh folder under the session's shared
# folder and return what reading the lake gives back.

# Process date of the standalone gold job, and the snapshots of the snapshot sink.
GOLD_PROCESS_DATE = "2024-03-31"
SNAPSHOT_DATES = ("2024-02-01", "2024-03-31")
# The silver rerun: one process date rewritten, one partition emptied.
RERUN_DATE = "2024-02-01"
EMPTIED_DATE = "2024-01-05"


def sink_bronze_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the kept pages as JSON Lines and describe each page read back."""
    root = new_run_dir(spark, "bronze")
    jobs.land(tables.search_pages(spark, tables_dir), root)
    back = lake.read_bronze(spark, root)
    texts = F.aggregate("data", F.lit(0).cast("long"),
                        lambda acc, p: acc + F.coalesce(F.length(p["text"]), F.lit(0)).cast("long"))
    return back.select("query", "extract_date", "page_no",
                       F.array_size("data").alias("n_posts"), F.array_size("includes.users").alias("n_users"),
                       texts.alias("text_chars"),
                       F.col("meta.next_token").alias("next_token"),
                       F.col("meta.result_count").alias("result_count"))


def scan_bronze_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, posts and users per bronze partition, read with the declared schema."""
    root = new_run_dir(spark, "bronze")
    jobs.land(tables.search_pages(spark, tables_dir), root)
    back = lake.read_bronze(spark, root)
    return (back.groupBy("query", "extract_date")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.sum(F.coalesce(F.array_size("data"), F.lit(0))).cast("long").alias("posts"),
                 F.sum(F.coalesce(F.array_size("includes.users"), F.lit(0))).cast("long").alias("users")))


def _silver_lake(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    dirs = jobs.lake_dirs(new_run_dir(spark, "lake"))
    jobs.land(tables.search_pages(spark, tables_dir), dirs["bronze"])
    jobs.bronze_to_silver(spark, dirs["bronze"], dirs["silver"])
    return dirs


SILVER_POST_OUTPUT = ["query", "process_date", "author_id", "conversation_id", "created_at", "id",
                      "like_count", "quote_count", "reply_count", "retweet_count", "text"]


def job_bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the kept pages, flatten bronze to silver, return the silver posts."""
    dirs = _silver_lake(spark, tables_dir)
    return lake.read_silver_posts(spark, dirs["silver"]).select(*SILVER_POST_OUTPUT)


def silver_user_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver user table written beside the posts."""
    dirs = _silver_lake(spark, tables_dir)
    return lake.read_silver_users(spark, dirs["silver"]).select(
        "query", "process_date", "created_at", "id", "name", "username")


def scan_silver_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver post partition read as one table, counted per partition."""
    dirs = _silver_lake(spark, tables_dir)
    posts = lake.read_silver_posts(spark, dirs["silver"])
    return (posts.groupBy("query", "process_date")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids"),
                 F.sum(F.col("created_at").isNull().cast("long")).alias("n_null_created")))


def sink_silver_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver posts, rewrite one process date, empty one partition, read back."""
    pages = tables.search_pages(spark, tables_dir)
    dirs = jobs.lake_dirs(new_run_dir(spark, "lake"))
    posts = (S.flatten_posts(S.landed_pages(pages), keep=["query", "extract_date"])
             .withColumnRenamed("extract_date", "process_date"))
    lake.write_silver(posts, dirs["silver"], "tweet")
    rerun = posts.where(F.col("process_date") == F.to_date(F.lit(RERUN_DATE)))
    lake.write_silver(rerun, dirs["silver"], "tweet")
    first_query = pages.agg(F.min("query")).first()[0]
    if first_query is not None:
        lake.clear_silver_partition(spark, dirs["silver"], "tweet", first_query, EMPTIED_DATE)
    back = lake.read_silver_posts(spark, dirs["silver"])
    return back.groupBy("query", "process_date").agg(F.count(F.lit(1)).alias("n_rows"))


GOLD_OUTPUT = ["query", "created_date", "n_tweets", "n_likes", "n_quote", "n_reply", "n_retweet",
               "weekday"]


def job_silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate all silver posts into the snapshot of one process date."""
    dirs = _silver_lake(spark, tables_dir)
    jobs.silver_to_gold(spark, dirs["silver"], dirs["gold"], GOLD_PROCESS_DATE)
    return lake.read_gold(spark, dirs["gold"]).select(*GOLD_OUTPUT, "process_date")


def sink_gold_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write two snapshots into their own folders, read all gold back."""
    dirs = _silver_lake(spark, tables_dir)
    for p in SNAPSHOT_DATES:
        jobs.silver_to_gold(spark, dirs["silver"], dirs["gold"], p, upto=p)
    return lake.read_gold(spark, dirs["gold"]).select("process_date", *GOLD_OUTPUT)


def job_social_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily workflow for every extract date; return all gold snapshots."""
    root = new_run_dir(spark, "lake")
    jobs.backfill(spark, tables.search_pages(spark, tables_dir), root)
    return lake.read_gold(spark, jobs.lake_dirs(root)["gold"]).select("process_date", *GOLD_OUTPUT)


def latest_gold_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per query, the rows of its newest gold snapshot only."""
    root = new_run_dir(spark, "lake")
    jobs.backfill(spark, tables.search_pages(spark, tables_dir), root)
    gold = lake.read_gold(spark, jobs.lake_dirs(root)["gold"])
    return lake.latest_snapshot(gold).select("query", "process_date", *GOLD_OUTPUT[1:])


def late_post_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each daily snapshot revised creation dates already reported.

    Snapshot P covers the landed posts of extract dates up to P. For each
    (query, created_date) already present in the previous snapshot, a row per
    later snapshot whose numbers changed: the authors, likes and posts that
    late-arriving posts added. The window runs per (query, created_date) over
    at most one row per run date.
    """
    pages = S.landed_pages(S.with_post_fields(tables.search_pages(spark, tables_dir),
                                              S.ENGAGEMENT_FIELDS))
    posts = S.engagement_posts(pages).withColumn("post", F.lit(1))
    run_dates = pages.select(F.col("extract_date").alias("process_date")).distinct()
    last_run = pages.agg(F.max("extract_date")).first()[0]
    if last_run is None:
        return spark.createDataFrame([], REVISION_SCHEMA)
    snaps = jobs.cumulative_snapshots(posts, run_dates, last_run, extra_sums=["post"])
    w = Window.partitionBy("query", "created_date").orderBy("process_date")
    prev = {c: F.lag(c).over(w) for c in ("process_date", "n_tweets", "n_likes", "n_posts")}
    return (snaps.select("query", "created_date", "process_date", "n_tweets", "n_likes",
                         "n_posts", *[v.alias(f"_prev_{k}") for k, v in prev.items()])
            .where(F.col("_prev_process_date").isNotNull()
                   & (F.col("n_posts") != F.col("_prev_n_posts")))
            .select("query", "created_date", "process_date",
                    F.col("_prev_process_date").alias("previous_process_date"),
                    (F.col("n_tweets") - F.col("_prev_n_tweets")).alias("authors_added"),
                    (F.coalesce("n_likes", F.lit(0)) - F.coalesce("_prev_n_likes", F.lit(0)))
                    .alias("likes_added"),
                    (F.col("n_posts") - F.col("_prev_n_posts")).alias("posts_added")))


REVISION_SCHEMA = ("query string, created_date date, process_date date, "
                   "previous_process_date date, authors_added long, likes_added long, "
                   "posts_added long")


def author_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and engagement per (query, created_date, author_id) over landed posts.

    The input of top-author reports. Posts without an author are left out;
    repeats count again, as in the daily engagement. The very active author
    is combined map-side like any other.
    """
    posts = _landed_posts(spark, tables_dir).where(F.col("author_id").isNotNull())
    return (posts.groupBy("query", created_date("created_at").alias("created_date"), "author_id")
            .agg(F.count(F.lit(1)).alias("posts"), *S.engagement_measures()[1:]))

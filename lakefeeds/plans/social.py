"""Social-feed jobs: land search pages (bronze), flatten them (silver) and
aggregate daily engagement snapshots (gold).

``bronze_to_silver`` and ``silver_to_gold`` are the two batch steps, each
with source, destination and process date, as a scheduler calls them.
``daily_run`` is one day of the workflow; ``backfill`` produces the same
lake as running ``daily_run`` for every date in order, in three jobs
instead of three per date.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakefeeds import schemas
from lakefeeds.functions.timecols import created_date, weekday_name
from lakefeeds.operators import social as S
from lakefeeds.sinks import lake
from lakefeeds.schemas import METRIC_NAMES
from lakefeeds.session import materialize


def bronze_to_silver(spark: SparkSession, src: str, dest: str,
                     process_date: str | date | None = None, fmt: str = "json",
                     until: str | date | None = None) -> None:
    """Flatten bronze pages into the silver ``tweet`` and ``user`` tables.

    Reads with the declared page schema (a day whose pages all lack ``data``
    gives zero posts). With ``process_date``, only that extract date, or those
    from it to ``until``, is read (a partition filter on the folder) and written; otherwise every bronze
    partition is. Only (query, process_date) partitions present in the input
    are replaced, so a rerun yields the same partitions; those whose pages hold
    no posts or no users are emptied.
    """
    pages = lake.read_bronze(spark, src)
    if process_date is not None:
        pages = pages.where(F.col("extract_date").between(
            F.to_date(F.lit(str(process_date))), F.to_date(F.lit(str(until or process_date)))))
    keep = ["query", "extract_date"]
    posts = S.flatten_posts(pages, keep=keep).withColumnRenamed("extract_date", "process_date")
    users = S.flatten_users(pages, keep=keep).withColumnRenamed("extract_date", "process_date")
    lake.write_silver(posts, dest, "tweet", fmt)
    lake.write_silver(users, dest, "user", fmt)
    held = materialize(pages.groupBy("query", F.col("extract_date").alias("process_date")).agg(
        F.max(F.coalesce(F.array_size("data"), F.lit(0))).alias("tweet"),
        F.max(F.coalesce(F.array_size("includes.users"), F.lit(0))).alias("user")))
    for table, schema in (("tweet", schemas.SILVER_POST), ("user", schemas.SILVER_USER)):
        lake.clear_partitions(held.where(F.col(table) == 0).select("query", "process_date"),
                              f"{dest.rstrip('/')}/{table}", schema, fmt)


def newest_to_silver(spark: SparkSession, src: str, dest: str) -> None:
    """Flatten only the newest bronze folder of each search, as the scheduler does daily.

    Each folder is the source of its own silver step, one per tracked search.
    """
    newest = lake.read_bronze(spark, src).groupBy("query").agg(F.max("extract_date").alias("day"))
    for query, day in newest.collect():
        bronze_to_silver(spark, lake.partition_leaf(src, query=query, extract_date=day), dest, day)


def gold_snapshot(posts: DataFrame) -> DataFrame:
    """Daily engagement per (query, created_date) over the given silver posts."""
    return S.daily_engagement(posts, by=["query"])


def silver_to_gold(spark: SparkSession, src: str, dest: str, process_date: str | date,
                   upto: str | date | None = None, fmt: str = "json") -> None:
    """Aggregate every silver post into the gold snapshot ``process_date``.

    The snapshot covers all silver (optionally only extract dates up to
    ``upto``), so rerunning an old date gives the same numbers as a new one.
    Only folder ``process_date=P`` is replaced, as one file.
    """
    posts = lake.read_silver_posts(spark, src, fmt)
    if upto is not None:
        posts = posts.where(F.col("process_date") <= F.to_date(F.lit(str(upto))))
    lake.write_gold_snapshot(gold_snapshot(posts), dest, process_date, fmt)


def lake_dirs(root: str) -> dict[str, str]:
    """Bronze, silver and gold folders under a lake root."""
    root = root.rstrip("/")
    return {"bronze": f"{root}/bronze", "silver": f"{root}/silver", "gold": f"{root}/gold"}


def land(pages: DataFrame, bronze_root: str) -> None:
    """Land the pages each (query, extract_date) keeps: the newest request,
    at most 100 pages of it."""
    lake.write_bronze(S.landed_pages(pages), bronze_root)


def daily_run(spark: SparkSession, pages: DataFrame, run_date: str | date, root: str) -> None:
    """One day of the workflow: land run date D, flatten it, snapshot gold D."""
    dirs = lake_dirs(root)
    day = pages.where(F.col("extract_date") == F.to_date(F.lit(str(run_date))))
    land(day, dirs["bronze"])
    bronze_to_silver(spark, dirs["bronze"], dirs["silver"], run_date)
    silver_to_gold(spark, dirs["silver"], dirs["gold"], run_date, upto=run_date)


def cumulative_snapshots(posts: DataFrame, run_dates: DataFrame, last_run,
                         extra_sums: list[str] | None = None) -> DataFrame:
    """Gold snapshots for every run date at once.

    Snapshot P aggregates the posts of extract dates <= P. Instead of
    re-aggregating all history per P, each (query, created_date) gets
    per-extract-date deltas (new distinct authors, metric sums and non-null
    counts), running totals over its extract dates, and each total is
    carried to the run dates up to the next change. Work grows with the
    output, not with dates x history.

    ``posts`` has query, extract_date, created_at, author_id and the four
    metrics; ``run_dates`` has ``process_date``; ``last_run`` is the last run date.
    ``extra_sums`` names further numeric columns carried as running sums
    (output as ``n_<name>s``).
    """
    extra = extra_sums or []
    g = posts.withColumn("created_date", created_date("created_at"))
    keys = ["query", "created_date"]
    new_authors = (g.where(F.col("author_id").isNotNull())
                   .groupBy(*keys, "author_id").agg(F.min("extract_date").alias("extract_date"))
                   .groupBy(*keys, "extract_date").agg(F.count(F.lit(1)).alias("new_authors")))
    sums = g.groupBy(*keys, "extract_date").agg(
        *[F.sum(m).alias(f"s_{m}") for m in METRIC_NAMES],
        *[F.count(m).alias(f"c_{m}") for m in METRIC_NAMES],
        *[F.sum(x).alias(f"x_{x}") for x in extra])
    on = [sums["query"] == new_authors["query"],
          sums["created_date"].eqNullSafe(new_authors["created_date"]),
          sums["extract_date"] == new_authors["extract_date"]]
    deltas = (sums.join(new_authors, on, "left")
              .select(sums["*"], F.coalesce(new_authors["new_authors"], F.lit(0)).alias("new_authors")))
    w = Window.partitionBy(*keys).orderBy("extract_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = deltas.select(
        *keys, "extract_date",
        F.lead("extract_date").over(w).alias("_next"),
        F.sum("new_authors").over(running).alias("n_tweets"),
        *[F.when(F.sum(f"c_{m}").over(running) > 0, F.sum(f"s_{m}").over(running))
          .alias(m) for m in METRIC_NAMES],
        *[F.sum(f"x_{x}").over(running).alias(f"n_{x}s") for x in extra])
    last = F.to_date(F.lit(str(last_run)))
    until = F.coalesce(F.date_sub("_next", 1), last)
    spread = totals.select(
        "*", F.explode(F.sequence("extract_date", F.greatest("extract_date", until)))
        .alias("process_date"))
    return (spread.join(run_dates.select("process_date").distinct(), "process_date", "left_semi")
            .select("process_date", *keys, F.col("n_tweets").cast("long").alias("n_tweets"),
                    F.col("like_count").alias("n_likes"), F.col("quote_count").alias("n_quote"),
                    F.col("reply_count").alias("n_reply"),
                    F.col("retweet_count").alias("n_retweet"),
                    weekday_name("created_date").alias("weekday"),
                    *[F.col(f"n_{x}s") for x in extra]))


def write_snapshots(gold: DataFrame, run_dates: DataFrame, root: str, fmt: str = "json") -> None:
    """Replace the snapshots of all run dates; one without posts becomes empty."""
    gold = materialize(gold)
    lake.write_gold_snapshots(gold, root, fmt)
    lake.clear_partitions(run_dates.join(gold, "process_date", "left_anti").select("process_date"),
                          root, lake.GOLD_ROW, fmt)


def backfill(spark: SparkSession, pages: DataFrame, root: str, landed: bool = False,
             fmt: str = "json") -> None:
    """Run the workflow for every extract date of ``pages``, as if in date order.

    Lands all dates in one write (skipped when ``landed``: the pages already
    are the bronze layer), flattens them in one, and writes one gold snapshot
    per run date from the running totals of :func:`cumulative_snapshots`.
    """
    dirs = lake_dirs(root)
    if not landed:
        land(pages, dirs["bronze"])
    bronze_to_silver(spark, dirs["bronze"], dirs["silver"], fmt=fmt)
    posts = lake.read_silver_posts(spark, dirs["silver"], fmt).withColumnRenamed(
        "process_date", "extract_date")
    run_dates = pages.select(F.col("extract_date").alias("process_date")).distinct()
    last_run = pages.agg(F.max("extract_date")).first()[0]
    if last_run is None:
        return
    write_snapshots(cumulative_snapshots(posts, run_dates, last_run), run_dates, dirs["gold"], fmt)


def run_from_provider(spark: SparkSession, queries: list[str], start, end, base_url: str,
                      transport, root: str, max_pages: int = S.MAX_PAGES,
                      concurrency: int | None = None) -> None:
    """The daily search workflow for every run date in ``[start, end]``,
    fetching from the provider.

    Run calendar -> request table (one URL per query and day) -> fetch on the
    executors (cursor chains capped at ``max_pages``) -> land bronze -> silver
    -> one gold snapshot per run date. The fetch is landed once and every
    later step reads the landed files, so no request is sent twice. Silver and
    gold of other dates stay as they are.
    """
    from lakefeeds.sources.fetch import decode_fetched_pages, fetch_search_pages
    from lakefeeds.sources.requests import search_requests

    days = spark.createDataFrame([(q,) for q in queries], "query string").select(
        "query", F.explode(F.sequence(F.to_date(F.lit(str(start))),
                                      F.to_date(F.lit(str(end))))).alias("extract_date"))
    requests = search_requests(days, base_url).withColumn(
        "request_id", F.xxhash64("query", "extract_date"))
    pages = decode_fetched_pages(fetch_search_pages(requests, transport, max_pages=max_pages,
                                                    concurrency=concurrency))
    dirs = lake_dirs(root)
    lake.write_bronze(pages, dirs["bronze"])
    bronze_to_silver(spark, dirs["bronze"], dirs["silver"], start, until=end)
    posts = (lake.read_silver_posts(spark, dirs["silver"])
             .where(F.col("process_date") <= F.to_date(F.lit(str(end))))
             .withColumnRenamed("process_date", "extract_date"))
    run_dates = days.select(F.col("extract_date").alias("process_date"))
    write_snapshots(cumulative_snapshots(posts, run_dates, end), run_dates, dirs["gold"])


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m lakefeeds.plans.social silver|gold --src --destiny --process-date``."""
    parser = argparse.ArgumentParser(description="Social feed lake steps")
    parser.add_argument("step", choices=["silver", "gold"])
    parser.add_argument("--src", required=True)
    parser.add_argument("--destiny", required=True)
    parser.add_argument("--process-date", required=True)
    parser.add_argument("--format", default="json", choices=["json", "parquet"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"lakefeeds_{args.step}").getOrCreate()
    if args.step == "silver":
        bronze_to_silver(spark, args.src, args.destiny, args.process_date, args.format)
    else:
        silver_to_gold(spark, args.src, args.destiny, args.process_date, fmt=args.format)


if __name__ == "__main__":
    main()

"""Incremental social-feed processing with Structured Streaming.

* :func:`start_pages_to_silver` flattens newly landed page files into the
  silver post and user tables (file sinks, exactly once through the
  checkpoint). Reruns are appended, not replaced: use the batch job for
  reruns, with its own output root.
* :func:`start_gold_refresh` keeps the per-query daily engagement snapshot
  current as silver posts arrive. Late posts always count. Exact distinct
  authors need every (query, day, author) seen so far; that state lives in a
  merged table, never in one group or one task, and each batch rewrites and
  recomputes only the months it touches.
* :func:`start_gold_watermarked` bounds the state with a watermark on the
  post time: a day closes once the watermark passes it and later posts are
  dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakefeeds.functions.timecols import created_date, parse_utc_instant, utc_date, weekday_name
from lakefeeds.operators import social as S
from lakefeeds.schemas import METRIC_NAMES, PAGE_BODY
from lakefeeds.session import materialize, write_parallelism
from lakefeeds.sinks import lake
from lakefeeds.sinks.merged import live_list, parts_of, read_parts, replace_parts

# A page as it arrives in the landing folder: envelope, folder keys and body.
ARRIVING_PAGE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("extract_date", T.DateType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    *PAGE_BODY.fields,
])


def start_pages_to_silver(spark: SparkSession, landing: str, silver_root: str, checkpoint: str,
                          max_pages: int = S.MAX_PAGES, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the two streams (posts, users) from landed page files to silver.

    Pages beyond ``max_pages`` of a chain are skipped. Output is appended
    partitioned by (query, process_date); each sink's checkpoint records the
    files already processed, so a restart resumes without loss or repeats.
    """
    reader = spark.readStream.schema(ARRIVING_PAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.json(landing).where(F.col("page_no") <= max_pages)
    keep = ["query", "extract_date"]
    tables = {
        "tweet": S.flatten_posts(pages, keep=keep),
        "user": S.flatten_users(pages, keep=keep),
    }
    started = []
    for name, df in tables.items():
        writer = (df.withColumnRenamed("extract_date", "process_date")
                  .writeStream.format("json").outputMode("append")
                  .option("path", f"{silver_root.rstrip('/')}/{name}")
                  .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
                  .partitionBy("query", "process_date"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        started.append(writer.start())
    return started


# --- gold refresh ---------------------------------------------------------------

# What has been seen so far per query and creation date: the authors, and the metric sums
# with their number of non-null values.
SEEN_AUTHOR = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("author_id", T.StringType()),
])
SEEN_SUMS = T.StructType([
    *SEEN_AUTHOR.fields[:2],
    *[T.StructField(f"{kind}_{m}", T.LongType()) for kind in "sc" for m in METRIC_NAMES],
])


def _add_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("part", "query", "created_date").agg(
        *[F.sum(f.name).alias(f.name) for f in SEEN_SUMS.fields[2:]])


def _batch_partials(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct authors and metric sums of a batch, in parts by month of creation."""
    month = F.date_format("created_date", "yyyy-MM")
    g = (posts.withColumn("created_date", created_date("created_at"))
         .withColumn("part", F.coalesce(month, F.lit("undated"))))
    authors = (g.where(F.col("author_id").isNotNull())
               .select("part", "query", "created_date", "author_id").distinct())
    values = [F.col(m).alias(f"s_{m}") for m in METRIC_NAMES] + [
        F.col(m).isNotNull().cast("long").alias(f"c_{m}") for m in METRIC_NAMES]
    return authors, _add_sums(g.select("part", "query", "created_date", *values))


def gold_from_state(spark: SparkSession, state: str, months: list[str] | None = None) -> DataFrame:
    """The engagement snapshot from all that has been seen, or only of the given months."""
    n_authors = read_parts(spark, state, "authors", SEEN_AUTHOR, months).groupBy(
        "query", "created_date").agg(F.count(F.lit(1)).alias("n_tweets"))
    totals = read_parts(spark, state, "sums", SEEN_SUMS, months)
    on = [totals["query"] == n_authors["query"],
          totals["created_date"].eqNullSafe(n_authors["created_date"])]
    names = dict(zip(METRIC_NAMES, ["n_likes", "n_quote", "n_reply", "n_retweet"]))
    return (totals.join(n_authors, on, "left")
            .select(totals["query"], F.trunc(totals["created_date"], "month").alias("created_month"),
                    totals["created_date"],
                    F.coalesce(n_authors["n_tweets"], F.lit(0)).alias("n_tweets"),
                    *[F.when(F.col(f"c_{m}") > 0, F.col(f"s_{m}")).alias(n)
                      for m, n in names.items()],
                    weekday_name(totals["created_date"]).alias("weekday")))


def start_gold_refresh(spark: SparkSession, silver_root: str, gold_root: str, state: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream silver posts into a gold snapshot kept current after each batch.

    Each micro-batch merges its distinct authors and metric sums into the tables
    under ``state``, of which it rewrites only the creation months it touches. A batch
    replayed after a failure is recognised by its number, so nothing is counted twice;
    ``state`` and ``checkpoint`` belong together. Then those months are recomputed and
    replaced in the snapshot (``<gold_root>/current``, partitioned by creation month).
    """
    posts = spark.readStream.schema(lake.SILVER_POST_READ).json(f"{silver_root.rstrip('/')}/tweet")
    current = f"{gold_root.rstrip('/')}/current"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        authors, sums = map(materialize, _batch_partials(batch))
        months = parts_of(sums)
        if not months:
            return
        if batch_id > live_list(session, state)["batch"]:
            known = read_parts(session, state, "authors", SEEN_AUTHOR, parts_of(authors))
            before = read_parts(session, state, "sums", SEEN_SUMS, months)
            replace_parts(session, state, {
                "authors": (known.unionByName(authors).distinct(), parts_of(authors)),
                "sums": (_add_sums(before.unionByName(sums)), months)}, batch_id)
        gold = gold_from_state(session, state, months)
        (gold.repartition(write_parallelism(session), "created_month")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("created_month").json(current))

    writer = (posts.writeStream.foreachBatch(refresh)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current_gold(spark: SparkSession, gold_root: str) -> DataFrame:
    """The current snapshot: one row per (query, created_date)."""
    schema = T.StructType([*lake.GOLD_ROW.fields])
    cols = [f.name for f in lake.GOLD_ROW.fields]
    return spark.read.schema(schema).json(f"{gold_root.rstrip('/')}/current").select(*cols)


# --- bounded state ----------------------------------------------------------------

def watermarked_daily_authors(posts: DataFrame, delay: str = "2 days") -> DataFrame:
    """Daily distinct authors and metric sums per query with bounded state.

    Two chained aggregations: per (day, query, author), then per (day,
    query). A day is emitted once the watermark (newest post time minus
    ``delay``) passes its end; posts later than that, and posts whose
    ``created_at`` cannot be read as an instant, are dropped.
    """
    timed = (posts.withColumn("created_ts", parse_utc_instant("created_at"))
             .where(F.col("created_ts").isNotNull())
             .withWatermark("created_ts", delay))
    per_author = timed.groupBy(F.window("created_ts", "1 day"), "query", "author_id").agg(
        *[F.sum(m).alias(m) for m in METRIC_NAMES])
    per_day = per_author.groupBy(F.window(F.window_time("window"), "1 day"), "query").agg(
        F.count("author_id").alias("n_tweets"),
        F.sum("like_count").alias("n_likes"), F.sum("quote_count").alias("n_quote"),
        F.sum("reply_count").alias("n_reply"), F.sum("retweet_count").alias("n_retweet"))
    day = utc_date(F.col("window.start"))
    return per_day.select("query", day.alias("created_date"),
                          "n_tweets", "n_likes", "n_quote", "n_reply", "n_retweet",
                          weekday_name(day).alias("weekday"))


def start_gold_watermarked(spark: SparkSession, silver_root: str, out: str, checkpoint: str,
                           delay: str = "2 days", available_now: bool = True) -> StreamingQuery:
    """Append closed days of :func:`watermarked_daily_authors` to ``out`` (JSON)."""
    posts = spark.readStream.schema(lake.SILVER_POST_READ).json(f"{silver_root.rstrip('/')}/tweet")
    writer = (watermarked_daily_authors(posts, delay).writeStream.format("json")
              .outputMode("append").option("path", out)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

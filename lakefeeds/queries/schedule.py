"""Scheduling queries: calendars, missing loads, run keys and lake paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeeds.operators import schedule as C
from lakefeeds.sources import tables

# Span of the market run dates and of the Monday weather runs checked for gaps.
RUN_START = "2024-01-02"
RUN_END = "2024-03-31"
FIRST_WEEK = "2024-01-08"
LAST_WEEK = "2024-03-25"


def run_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, Tuesday-to-Saturday and Monday intervals over the logged run dates."""
    log = tables.load_log(spark, tables_dir)
    bounds = log.agg(F.min("run_date").alias("start"), F.max("run_date").alias("end"))
    return C.run_calendar(bounds)


def backfill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled market and weather loads without a successful completion record."""
    symbols = tables.symbols(spark, tables_dir)
    log = tables.load_log(spark, tables_dir)
    cities = (tables.weather_days(spark, tables_dir).select(F.col("city").alias("target"))
              .unionByName(log.where(F.col("feed") == "weather").select("target"))
              .distinct())
    expected = (C.expected_market_loads(symbols, RUN_START, RUN_END)
                .unionByName(C.expected_weekly_loads(cities, "weather", FIRST_WEEK, LAST_WEEK)))
    return C.missing_loads(expected, log)


def lake_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake file path of every successful load."""
    done = (tables.load_log(spark, tables_dir).where(F.col("status") == "success")
            .select("feed", "target", "run_date").distinct())
    return done.select("feed", "target", "run_date",
                       C.lake_path("feed", "target", "run_date").alias("path"))


def format_run_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text keys of each logged run date's daily interval."""
    dates = tables.load_log(spark, tables_dir).select(F.col("run_date").alias("ds")).distinct()
    return C.run_keys(dates)


def load_attempt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health of each feed and target's loads from the load log.

    Attempts, distinct run dates attempted and completed, failed and still
    running attempts, the first and last run date, and the mean duration in
    seconds of successful attempts.
    """
    log = tables.load_log(spark, tables_dir)
    ok = F.col("status") == "success"
    seconds = F.unix_micros("finished_at") - F.unix_micros("started_at")
    return (log.groupBy("feed", "target")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_distinct("run_date").alias("run_dates"),
                 F.count_distinct(F.when(ok, F.col("run_date"))).alias("completed"),
                 F.sum((F.col("status") == "failed").cast("long")).alias("failed"),
                 F.sum((F.col("status") == "running").cast("long")).alias("running"),
                 F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"),
                 (F.avg(F.when(ok, seconds)) / 1e6).alias("mean_success_seconds")))

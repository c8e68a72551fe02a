"""Weather queries over a folder of feed tables (weekly timeline fetches)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeeds.operators import weather as W
from lakefeeds.plans import weather as jobs
from lakefeeds.session import new_run_dir
from lakefeeds.sinks import csvfiles
from lakefeeds.sources import tables
from lakefeeds.sources.requests import weather_requests as build_weather_requests

# Monday runs of the weekly load (each run's interval end).
FIRST_WEEK = "2024-01-08"
LAST_WEEK = "2024-03-25"
# Base address of the weather timeline provider.
WEATHER_BASE_URL = "https://weather.example"
# Inclusive day range of the timeline query, and the columns it returns.
TIMELINE_START = "2024-02-05"
TIMELINE_END = "2024-02-12"
TIMELINE_COLUMNS = ["name", "tempmin", "temp", "tempmax", "precip", "preciptype", "conditions"]


def project_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, minimum, mean and maximum temperature of each weekly fetch, indexed."""
    return W.temperatures(W.weekly_rows(tables.weather_days(spark, tables_dir)))


def project_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, description and icon of each weekly fetch, indexed."""
    return W.conditions(W.weekly_rows(tables.weather_days(spark, tables_dir)))


def latest_weather_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and week: the kept fetch, how many fetches, its days."""
    return W.latest_fetch_summary(tables.weather_days(spark, tables_dir))


def weather_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeline request URL per city and Monday run."""
    cities = tables.weather_days(spark, tables_dir).select("city").distinct()
    return build_weather_requests(cities, FIRST_WEEK, LAST_WEEK, WEATHER_BASE_URL)


def weather_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day in the range, the row of the newest fetch covering it."""
    return W.timeline(tables.weather_days(spark, tables_dir), TIMELINE_START, TIMELINE_END,
                      TIMELINE_COLUMNS)


# --- jobs writing weather tables --------------------------------------------------

def job_weather_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly load: raw, temperature and condition tables per city and week."""
    return jobs.weekly_load(tables.weather_days(spark, tables_dir), new_run_dir(spark, "weather"))


def sink_weather_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three tables of each weekly fetch and count what reads back."""
    root = new_run_dir(spark, "weather")
    jobs.weekly_load(tables.weather_days(spark, tables_dir), root)
    return jobs.written_table_counts(spark, root)


def scan_weather_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw weekly table written as CSV and read back into typed rows."""
    root = new_run_dir(spark, "weather")
    weekly = W.weekly_rows(tables.weather_days(spark, tables_dir))
    csvfiles.write_weather_table(weekly, root, "raw")
    back = csvfiles.read_weather_table(spark, root, "raw")
    return back.select("city", "week", "idx", "datetime", "preciptype", "conditions", "stations",
                       "description", "uvindex", "sunrise", "sunset")


def weather_overlap_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a day changed between the two weekly fetches that hold it.

    Consecutive weeks share a day: the last day of week W is the first of
    week W+7. For each such (city, day) kept in both weeks' newest fetches,
    the later fetch's values minus the earlier's (temperatures, precipitation).
    """
    weekly = W.weekly_rows(tables.weather_days(spark, tables_dir))
    measures = ["tempmax", "tempmin", "temp", "precip"]
    early = weekly.select("city", "datetime", F.col("week").alias("earlier_week"),
                          *[F.col(m).alias(f"e_{m}") for m in measures])
    late = weekly.where(F.col("datetime") == F.col("week")).select(
        "city", "datetime", F.col("week").alias("later_week"),
        *[F.col(m).alias(f"l_{m}") for m in measures])
    pairs = early.join(late, ["city", "datetime"]).where(
        F.col("earlier_week") == F.date_sub("later_week", 7))
    return pairs.select("city", "datetime", "earlier_week", "later_week",
                        *[(F.col(f"l_{m}") - F.col(f"e_{m}")).alias(f"{m}_change")
                          for m in measures])


def weather_weekly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (city, week) of the newest fetch's eight days: days held,
    lowest minimum and highest maximum temperature, mean of the daily means,
    total precipitation and the number of days with precipitation."""
    weekly = W.weekly_rows(tables.weather_days(spark, tables_dir))
    return (weekly.groupBy("city", "week")
            .agg(F.count(F.lit(1)).alias("days"), F.min("tempmin").alias("tempmin_low"),
                 F.max("tempmax").alias("tempmax_high"), F.avg("temp").alias("temp_mean"),
                 F.sum("precip").alias("precip_total"),
                 F.count(F.when(F.col("precip") > 0, True)).alias("wet_days")))


def weather_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wet and dry spells of every city with their length and total precipitation."""
    return W.spells(tables.weather_days(spark, tables_dir))

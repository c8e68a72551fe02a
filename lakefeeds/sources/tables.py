"""Readers for the feed tables kept as Parquet, one folder per table.

Parquet scans prune columns and push filters down, so callers select only
what they use and let Catalyst carry that to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("search_pages", "price_ticks", "bar_feed", "weather_days", "symbols",
               "load_log", "market_holidays", "topic_pages")


def table_path(tables_dir: str, name: str) -> str:
    """Path of one feed table under the tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One feed table from ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched search result pages."""
    return read_table(spark, tables_dir, "search_pages")


def topic_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched result pages of several searches that run side by side."""
    return read_table(spark, tables_dir, "topic_pages")


def price_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade prints."""
    return read_table(spark, tables_dir, "price_ticks")


def bar_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider hourly bars as fetched per ticker and run date."""
    return read_table(spark, tables_dir, "bar_feed")


def weather_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of weekly weather timeline fetches."""
    return read_table(spark, tables_dir, "weather_days")


def symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed instruments with asset class and exchange zone."""
    return read_table(spark, tables_dir, "symbols")


def load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load attempts of every feed."""
    return read_table(spark, tables_dir, "load_log")


def market_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange closures."""
    return read_table(spark, tables_dir, "market_holidays")

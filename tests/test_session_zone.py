"""Query results do not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefeeds.operators.schedule import run_keys
from lakefeeds.queries import market, schedule, social, weather

QUERIES = [social.lookback_window, social.filter_time_window, social.created_date_parse,
           social.search_requests, social.daily_engagement, market.hourly_bars,
           market.crypto_hourly_bars, market.filter_symbol_range, market.filter_trading_session,
           market.fan_out_symbols, market.job_bars_range_export, market.job_ticks_to_bars,
           schedule.run_calendar, schedule.format_run_keys, weather.project_temperatures]


def _zone_free(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_rows_in_any_session_zone(spark, data_dir, query):
    tables_dir = f"{data_dir}/odd"
    utc = _zone_free(query(spark, tables_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = _zone_free(query(spark, tables_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_run_keys_where_midnight_does_not_exist(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # Havana's clocks jumped from 00:00 to 01:00 on that day.
        spark.conf.set("spark.sql.session.timeZone", "America/Havana")
        dates = spark.sql("SELECT DATE '2024-03-10' AS ds")
        assert run_keys(dates).first()["start_api"] == "2024-03-10T00:00:00.00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

"""Declared schemas of the lake's tables.

Readers use these instead of inference, so a day whose pages all lack ``data``
still reads as zero posts, and a wider provider schema still flows through the
star expansions of the flatteners.
"""

from pyspark.sql import types as T

METRICS = T.StructType([
    T.StructField("like_count", T.LongType()),
    T.StructField("quote_count", T.LongType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
])

POST = T.StructType([
    T.StructField("author_id", T.StringType()),
    T.StructField("conversation_id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("in_reply_to_user_id", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("public_metrics", METRICS),
    T.StructField("text", T.StringType()),
])

USER = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
])

META = T.StructType([
    T.StructField("next_token", T.StringType()),
    T.StructField("result_count", T.LongType()),
])

# One search response page, as landed in bronze.
PAGE_BODY = T.StructType([
    T.StructField("data", T.ArrayType(POST)),
    T.StructField("includes", T.StructType([T.StructField("users", T.ArrayType(USER))])),
    T.StructField("meta", META),
])

# Metric names lifted out of public_metrics, in silver column order.
METRIC_NAMES = ["like_count", "quote_count", "reply_count", "retweet_count"]

# Silver post columns in their stored order (partition columns come from folders).
SILVER_POST = T.StructType([
    T.StructField("author_id", T.StringType()),
    T.StructField("conversation_id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.StringType()),
    *[T.StructField(m, T.LongType()) for m in METRIC_NAMES],
    T.StructField("text", T.StringType()),
])

SILVER_USER = USER

# Gold snapshot columns (process_date and query come from folders).
GOLD = T.StructType([
    T.StructField("created_date", T.DateType()),
    T.StructField("n_tweets", T.LongType()),
    T.StructField("n_likes", T.LongType()),
    T.StructField("n_quote", T.LongType()),
    T.StructField("n_reply", T.LongType()),
    T.StructField("n_retweet", T.LongType()),
    T.StructField("weekday", T.StringType()),
])

# Provider hourly bar file: header names as the provider writes them.
BAR_CSV_HEADER = ["Datetime", "Open", "High", "Low", "Close", "Volume", "Dividends", "Stock Splits"]

BAR_CSV = T.StructType([
    T.StructField("Datetime", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
    T.StructField("Dividends", T.DoubleType()),
    T.StructField("Stock Splits", T.DoubleType()),
])

# Bar value columns in lake (snake case) naming, same order as the CSV header.
BAR_VALUES = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]

# The weather provider's 33 daily columns, in provider order.
WEATHER_DAY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("datetime", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in (
        "tempmax", "tempmin", "temp", "feelslikemax", "feelslikemin", "feelslike", "dew",
        "humidity", "precip", "precipprob", "precipcover")],
    T.StructField("preciptype", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in (
        "snow", "snowdepth", "windgust", "windspeed", "winddir", "sealevelpressure",
        "cloudcover", "visibility", "solarradiation", "solarenergy")],
    T.StructField("uvindex", T.LongType()),
    T.StructField("severerisk", T.LongType()),
    T.StructField("sunrise", T.TimestampNTZType()),
    T.StructField("sunset", T.TimestampNTZType()),
    T.StructField("moonphase", T.DoubleType()),
    T.StructField("conditions", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("icon", T.StringType()),
    T.StructField("stations", T.StringType()),
])

WEATHER_COLUMNS = [f.name for f in WEATHER_DAY.fields]
TEMPERATURE_COLUMNS = ["datetime", "tempmin", "temp", "tempmax"]
CONDITION_COLUMNS = ["datetime", "description", "icon"]

"""Request tables for the remote feeds: one row per unit of fetch work.

Requests are plain rows, so Spark can filter, deduplicate and partition them
before any network call. Credentials never enter a column; the transport that
performs the fetch adds them on the executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeeds.functions.text import percent_encode
from lakefeeds.functions.timecols import api_timestamp

# Fields asked of the search provider for each post and each included user.
SEARCH_TWEET_FIELDS = "author_id,conversation_id,created_at,id,in_reply_to_user_id,public_metrics,lang,text"
SEARCH_USER_FIELDS = "id,name,username,created_at"
SEARCH_PATH = "/2/tweets/search/recent"

# Query string of the weather timeline request: metric units, daily rows, CSV.
WEATHER_PATH = "/timeline/"
WEATHER_OPTIONS = "unitGroup=metric&include=days&contentType=csv"


def search_requests(pairs: DataFrame, base_url: str) -> DataFrame:
    """(query, extract_date) pairs -> search requests over the UTC day.

    The window is [extract_date 00:00, next day 00:00) UTC, rendered with a
    literal ``.00Z``. Columns: query, extract_date, start_time, end_time, url.
    """
    start = api_timestamp("extract_date")
    end = api_timestamp(F.date_add("extract_date", 1))
    url = F.concat(
        F.lit(base_url.rstrip("/") + SEARCH_PATH + "?query="), percent_encode("query"),
        F.lit(f"&tweet.fields={SEARCH_TWEET_FIELDS}&expansions=author_id"
              f"&user.fields={SEARCH_USER_FIELDS}&start_time="), start,
        F.lit("&end_time="), end)
    return pairs.select("query", "extract_date", start.alias("start_time"),
                        end.alias("end_time"), url.alias("url"))


def weather_requests(cities: DataFrame, first_week, last_week, base_url: str) -> DataFrame:
    """Cities x weekly runs -> timeline requests for ``week`` .. ``week + 7``.

    Runs are every 7 days from ``first_week`` to ``last_week`` (dates or
    yyyy-MM-dd text), generated per city with ``sequence`` so no join is
    needed. Columns: city, week, end_day, url.
    """
    weeks = F.sequence(F.to_date(F.lit(str(first_week))), F.to_date(F.lit(str(last_week))),
                       F.expr("INTERVAL 7 DAYS"))
    end_day = F.date_add("week", 7)
    url = F.concat(F.lit(base_url.rstrip("/") + WEATHER_PATH), percent_encode("city"),
                   F.lit("/"), F.date_format("week", "yyyy-MM-dd"), F.lit("/"),
                   F.date_format(end_day, "yyyy-MM-dd"), F.lit("?" + WEATHER_OPTIONS))
    return (cities.select("city", F.explode(weeks).alias("week"))
            .select("city", "week", end_day.alias("end_day"), url.alias("url")))

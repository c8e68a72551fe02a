"""Operators over weekly weather timeline fetches.

A run filed under Monday ``week`` fetches the days ``week`` .. ``week + 7``:
eight days, so consecutive weeks share a day and both copies are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakefeeds.operators.latest import keep_latest_fetch, latest_fetch_ids
from lakefeeds.schemas import CONDITION_COLUMNS, TEMPERATURE_COLUMNS, WEATHER_COLUMNS

DAYS_PER_FETCH = 8


def in_fetch_window(week_col: str = "week", day_col: str = "datetime"):
    """True for days inside a weekly fetch's eight days, week .. week + 7."""
    return ((F.col(day_col) >= F.col(week_col))
            & (F.col(day_col) <= F.date_add(F.col(week_col), DAYS_PER_FETCH - 1)))


def weekly_rows(days: DataFrame) -> DataFrame:
    """Rows of the newest fetch of each (city, week) inside its eight-day
    window, repeats once, with ``idx``: the 0-based position in date order.

    The newest fetch is chosen on per-fetch aggregates and applied as an
    anti join with the superseded fetches. Repeated rows are identical copies, so a whole-row
    ``distinct`` removes them: a hash aggregate that collapses copies
    map-side however many there are. The index window then sees at most
    eight rows per (city, week).
    Columns: city, week, idx, the 33 provider columns.
    """
    kept = (keep_latest_fetch(days, ["city", "week"], "fetch_id", "fetched_at")
            .where(in_fetch_window())
            .select("city", "week", "fetch_id", *WEATHER_COLUMNS).distinct())
    idx = F.row_number().over(Window.partitionBy("city", "week").orderBy("datetime")) - 1
    return kept.select("city", "week", idx.cast("int").alias("idx"), *WEATHER_COLUMNS)


def temperatures(weekly: DataFrame) -> DataFrame:
    """Date, minimum, mean and maximum temperature (not the raw column order)."""
    return weekly.select("city", "week", "idx", *TEMPERATURE_COLUMNS)


def conditions(weekly: DataFrame) -> DataFrame:
    """Date, description and icon (the raw ``conditions`` list is not included)."""
    return weekly.select("city", "week", "idx", *CONDITION_COLUMNS)


def latest_fetch_summary(days: DataFrame) -> DataFrame:
    """Per (city, week): the kept fetch, how many fetches, and its distinct
    days inside the eight-day window."""
    chosen = latest_fetch_ids(days, ["city", "week"], "fetch_id", "fetched_at")
    counts = (days.where(in_fetch_window())
              .join(chosen.select("city", "week", "fetch_id"), ["city", "week", "fetch_id"],
                    "left_semi")
              .groupBy("city", "week").agg(F.count_distinct("datetime").alias("days")))
    return (chosen.join(counts, ["city", "week"], "left")
            .select("city", "week", "fetch_id", "fetches", F.coalesce("days", F.lit(0)).alias("days")))


def timeline(days: DataFrame, start, end, columns: list[str]) -> DataFrame:
    """One row per (city, day) in ``[start, end]`` taken from the newest fetch
    that covers that day (ties: larger fetch id). An aggregate, not a window,
    so a (city, day) with many fetches is combined map-side.
    """
    newest = F.max(F.struct(F.col("fetched_at"), F.col("fetch_id"),
                            *[F.col(c) for c in columns]))
    ranged = days.where((F.col("datetime") >= F.to_date(F.lit(str(start))))
                        & (F.col("datetime") <= F.to_date(F.lit(str(end)))))
    return (ranged.groupBy("city", "datetime").agg(newest.alias("r"))
            .select("city", "datetime", "r.fetch_id", *[F.col(f"r.{c}").alias(c) for c in columns]))


def spells(days: DataFrame) -> DataFrame:
    """Longest runs of wet and of dry days of each city, over all its fetches.

    Each day counts once, from the newest fetch that holds it. A missing day, or one
    without a usable ``precip``, ends a spell. A city's window holds one row per day.
    """
    newest = (days.groupBy("city", "datetime")
              .agg(F.max_by("precip", F.struct("fetched_at", "fetch_id")).alias("precip")))
    kind = F.when((F.col("precip") > 0) & ~F.isnan("precip"), "wet").when(F.col("precip") == 0, "dry")
    known = newest.withColumn("kind", kind).where(F.col("kind").isNotNull())
    # Within a run, the date and the row number grow together.
    place = F.row_number().over(Window.partitionBy("city", "kind").orderBy("datetime"))
    return (known.withColumn("run", F.date_sub("datetime", place)).groupBy("city", "kind", "run")
            .agg(F.min("datetime").alias("start_date"), F.max("datetime").alias("end_date"),
                 F.count(F.lit(1)).alias("days"), F.sum("precip").alias("precip"))
            .select("city", "start_date", "end_date", "kind", "days", "precip"))

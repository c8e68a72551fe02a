"""Pick the newest fetch of each key when a feed was fetched more than once.

The choice is made on small per-fetch aggregates (partial aggregation
map-side, so a key holding a third of all rows costs no more than any
other). It is applied to the wide rows as an anti join with the
*superseded* fetches: only reruns land there, so that side stays small as
the feed grows, and adaptive execution broadcasts it once its measured size
is under the broadcast threshold — the wide rows are then never shuffled.
Beyond the threshold Spark shuffles both sides, still correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_fetch_ids(df: DataFrame, keys: list[str], fetch_col: str,
                     time_col: str) -> DataFrame:
    """One row per key with the fetch id whose latest ``time_col`` is newest.

    Ties on time go to the larger fetch id. Columns: keys, ``fetch_col``,
    ``fetches`` (distinct fetch ids of the key).
    """
    # First one row per fetch: a hash aggregate over the wide input with a
    # fixed-width buffer. The struct maximum then only sees that small table.
    per_fetch = df.groupBy(*keys, fetch_col).agg(F.max(time_col).alias("_t"))
    best = F.max(F.struct(F.col("_t").alias("t"), F.col(fetch_col).alias("f")))
    return (per_fetch.groupBy(*keys)
            .agg(best.alias("_best"), F.count(F.lit(1)).alias("fetches"))
            .select(*keys, F.col("_best.f").alias(fetch_col), "fetches"))


def superseded_fetches(df: DataFrame, keys: list[str], fetch_col: str,
                       time_col: str) -> DataFrame:
    """(keys, fetch) of every fetch that is not the newest of its key."""
    per_fetch = df.groupBy(*keys, fetch_col).agg(F.max(time_col).alias("_t"))
    best = F.max(F.struct(F.col("_t").alias("t"), F.col(fetch_col).alias("f")))
    newest = per_fetch.groupBy(*keys).agg(best.alias("_best"))
    return (per_fetch.join(newest, keys)
            .where(F.col(fetch_col) != F.col("_best.f"))
            .select(*keys, fetch_col))


def keep_latest_fetch(df: DataFrame, keys: list[str], fetch_col: str, time_col: str,
                      join_on: list[str] | None = None) -> DataFrame:
    """The rows of ``df`` that belong to the newest fetch of their key.

    ``join_on`` narrows the anti-join key when the fetch id alone is unique
    (default: the keys and the fetch id).
    """
    on = join_on or [*keys, fetch_col]
    gone = superseded_fetches(df, keys, fetch_col, time_col).select(*on)
    return df.join(gone, on, "left_anti")

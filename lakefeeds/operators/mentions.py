"""What a stock or coin did after people posted about it: an as-of join of posts and prints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakefeeds.functions.text import TOKEN_CHARS
from lakefeeds.functions.timecols import parse_utc_instant
from lakefeeds.operators.discussion import latest_posts
from lakefeeds.operators.market import print_order

# Length of the time slots that prints and moments are joined in.
SLOT_S = 3600


def ticker_mentions(pages: DataFrame, symbols: DataFrame) -> DataFrame:
    """One row (id, ticker, created_at) per post and listed ticker that it names.

    A mention is a ``$`` followed by the whole ticker in any case. Posts without a
    valid creation time are left out.
    """
    names = F.regexp_extract_all("text", F.lit(rf"\$([{TOKEN_CHARS}]+)"), F.lit(1))
    posts = (latest_posts(pages, ["created_at", "text"])
             .select("id", parse_utc_instant("created_at").alias("created_at"),
                     F.explode(F.array_distinct(F.transform(names, F.lower))).alias("name"))
             .where(F.col("created_at").isNotNull()))
    listed = symbols.select("ticker", F.lower("ticker").alias("name"))
    return posts.join(listed, "name").select("id", "ticker", "created_at")


def prices_as_of(moments: DataFrame, ticks: DataFrame, slot_s: int = SLOT_S) -> DataFrame:
    """``moments`` with the ``price`` of the ticker's last print up to ``at``, null if none.

    ``moments`` has ``ticker`` and ``at`` among its columns. The last print has the
    largest (ts, seq); prints without a price don't count.

    Prints and moments meet in slots of a ticker and an hour, so a ticker with a third
    of all prints is spread over many tasks, and prints of slots nobody asks for are
    not shuffled. The last price before a slot is carried over from a small table with
    one row per ticker and slot.
    """
    def slot(instant: str):
        return F.floor(F.unix_seconds(instant) / slot_s).alias("slot")

    asked = moments.select("*", slot("at"))
    slots = asked.select("ticker", "slot").distinct()
    prints = ticks.where(F.col("price").isNotNull()).select("ticker", slot("ts"), "ts", "seq", "price")
    closing = prints.groupBy("ticker", "slot").agg(F.max_by("price", print_order()).alias("price"))
    earlier = Window.partitionBy("ticker").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    opening = (closing.join(slots.withColumn("asked", F.lit(True)), ["ticker", "slot"], "full")
               .withColumn("price", F.last("price", ignorenulls=True).over(earlier))
               .where("asked").select("ticker", "slot", "price"))
    known = (prints.join(slots, ["ticker", "slot"], "left_semi")
             .unionByName(opening, allowMissingColumns=True))
    # The carried price has no time and comes first; a moment comes after the prints of its instant.
    row = F.struct(*moments.columns)
    events = known.withColumn("moment", F.lit(None)).unionByName(asked.select(
        "ticker", "slot", F.col("at").alias("ts"), row.alias("moment")), allowMissingColumns=True)
    so_far = (Window.partitionBy("ticker", "slot")
              .orderBy("ts", F.col("moment").isNotNull(), "seq")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("price", F.last("price", ignorenulls=True).over(so_far))
            .where(F.col("moment").isNotNull()).select("moment.*", "price"))


def mention_moves(pages: DataFrame, ticks: DataFrame, symbols: DataFrame,
                  after_s: int = 3600) -> DataFrame:
    """Price of each mentioned ticker at the post and ``after_s`` seconds later.

    ``move`` is the relative change; it is null if either price is missing or the
    first is 0.
    """
    mentions = ticker_mentions(pages, symbols)
    later = F.timestamp_micros(F.unix_micros("created_at") + after_s * 1_000_000)
    moments = mentions.select("*", F.posexplode(F.array("created_at", later)).alias("step", "at"))
    priced = prices_as_of(moments, ticks)
    before, after = F.col("price_before"), F.col("price_after")
    return (priced.groupBy("id", "ticker", "created_at")
            .agg(*[F.max(F.when(F.col("step") == step, F.col("price"))).alias(name)
                   for step, name in enumerate(["price_before", "price_after"])])
            .withColumn("move", F.when(before != 0, after / before - 1)))

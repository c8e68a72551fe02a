"""Hourly bars maintained incrementally from a tick stream.

* :func:`start_bar_updates` keeps every bar exact: a redelivered tick (same
  ``seq``) is dropped even across batches, and no tick is dropped for
  lateness, so the deduplication state holds every ``seq`` seen (on the
  state store's disk, spread over partitions by ``seq``). Each batch emits
  the bars it touched, in full. They are merged into a table of bars, of which
  only the touched dates are rewritten, as are the bar files of those dates.
* :func:`start_watermarked_bars` bounds the state: a bar is closed and
  emitted once the watermark passes its end, and later ticks are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakefeeds.functions.timecols import local_minute_of_day
from lakefeeds.operators import market as M
from lakefeeds.session import materialize
from lakefeeds.sinks import csvfiles
from lakefeeds.sinks.merged import parts_of, read_parts, replace_parts

TICK = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

BAR = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("bar_time", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close")],
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("bar_start", T.TimestampType()),
])


def _tick_stream(spark: SparkSession, landing: str, fmt: str) -> DataFrame:
    return spark.readStream.schema(TICK).format(fmt).load(landing)


def start_bar_updates(spark: SparkSession, landing: str, symbols: DataFrame, updates: str,
                      checkpoint: str, fmt: str = "parquet", files_root: str | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Stream ticks into the table of bars under ``updates`` (update output mode) and,
    with ``files_root``, keep the provider-layout bar files current.

    The symbol list is joined as a static table. A bar of a micro-batch replaces the
    stored one, so a replayed batch changes nothing. Then the bar files of the touched
    dates are rebuilt and replace only those (ticker, bar_date) folders.
    """
    ticks = M.with_bar_start(M.ticks_with_symbols(_tick_stream(spark, landing, fmt), symbols))
    bars = (ticks.dropDuplicates(["seq"])
            .groupBy("ticker", "exchange_zone", "bar_start").agg(*M.bar_measures()))

    def apply_updates(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = materialize(M.provider_layout(batch).withColumn("part", F.col("bar_date").cast("string")))
        days = parts_of(new)
        if not days:
            return
        stored = read_parts(session, updates, "bars", BAR, days)
        kept = stored.join(new, ["part", "ticker", "bar_start"], "left_anti")
        replace_parts(session, updates, {"bars": (kept.unionByName(new), days)}, batch_id)
        if files_root:
            csvfiles.write_bar_files(current_bars(session, updates, days), files_root,
                                     ["ticker", "bar_date"])

    writer = (bars.writeStream.outputMode("update").foreachBatch(apply_updates)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_bars(spark: SparkSession, updates: str, days: list[str] | None = None) -> DataFrame:
    """Every bar in the provider layout (ticker, bar_date, bar_time, values, bar_start).

    With ``days``, only those local bar dates are read.
    """
    return read_parts(spark, updates, "bars", BAR, days).drop("part")


def with_bar_end(ticks: DataFrame) -> DataFrame:
    """Adds ``bar_end``: the end of each tick's bar (session bars end early at
    09:30, 16:00 and 19:00 local)."""
    start_min = local_minute_of_day("bar_start", "exchange_zone")
    next_anchor = (F.when(start_min < M.REGULAR_OPEN, F.lit(M.REGULAR_OPEN))
                   .when(start_min < M.POST_OPEN, F.lit(M.POST_OPEN))
                   .otherwise(F.lit(M.POST_CLOSE)))
    minutes = F.when(F.col("asset_class") == "stock",
                     F.least(F.lit(M.BAR_MINUTES), next_anchor - start_min)
                     ).otherwise(F.lit(M.BAR_MINUTES))
    return ticks.withColumn("bar_end", F.timestamp_seconds(
        F.unix_seconds("bar_start") + minutes.cast("long") * 60))


def watermarked_bars(ticks: DataFrame, delay: str = "30 minutes") -> DataFrame:
    """Bars with bounded state: the watermark runs on bar ends, repeats of a
    ``seq`` are dropped while their bar is open, and a bar is final once the
    watermark passes its end."""
    timed = with_bar_end(M.with_bar_start(ticks)).withWatermark("bar_end", delay)
    return (timed.dropDuplicatesWithinWatermark(["seq"])
            .groupBy("ticker", "exchange_zone", "bar_start", "bar_end").agg(*M.bar_measures()))


def start_watermarked_bars(spark: SparkSession, landing: str, symbols: DataFrame, out: str,
                           checkpoint: str, delay: str = "30 minutes", fmt: str = "parquet",
                           available_now: bool = True) -> StreamingQuery:
    """Append closed bars to ``out`` (Parquet)."""
    ticks = M.ticks_with_symbols(_tick_stream(spark, landing, fmt), symbols)
    writer = (watermarked_bars(ticks, delay).writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

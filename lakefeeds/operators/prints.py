"""Trade prints far off the market, found by comparing each print with its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakefeeds.operators.market import distinct_prints
from lakefeeds.session import materialize

# Length of the time slots in which the prints of a ticker are compared.
SLOT_S = 3600
PRINT = ["ticker", "ts", "seq", "price", "size", "received_at"]


def with_usual_price(ticks: DataFrame, around: int = 10, slot_s: int = SLOT_S) -> DataFrame:
    """Every print once, with the median price of the ``around`` prints before and after it.

    Prints without a price get none and are compared with no other. Each ticker is cut
    into time slots, so one that holds a third of all prints is spread over many tasks.
    A slot also sees the last prints before and the first after it; as no slot is empty,
    these lie in the nearest ``around`` slots.
    """
    prints = distinct_prints(ticks, ["ticker"], ["ts", "price", "size", "received_at"])
    slot = F.floor(F.unix_seconds("ts") / slot_s)
    in_slot = Window.partitionBy("ticker", "slot")
    in_order = in_slot.orderBy("ts", "seq")
    prints = materialize(prints.select(*PRINT, slot.alias("slot"), F.col("price").isNotNull().alias("priced")))
    priced = materialize(prints.where("priced").drop("priced")
                         .withColumn("nth", F.row_number().over(in_order))
                         .withColumn("left", F.count(F.lit(1)).over(in_slot) - F.col("nth")))

    at = F.struct("ts", "seq", "price")
    edges = (priced.where((F.col("nth") <= around) | (F.col("left") < around)).groupBy("ticker", "slot")
             .agg(F.array_sort(F.collect_list(F.when(F.col("nth") <= around, at))).alias("first"),
                  F.array_sort(F.collect_list(F.when(F.col("left") < around, at))).alias("last")))
    slots = Window.partitionBy("ticker").orderBy("slot")
    before = F.flatten(F.collect_list("last").over(slots.rowsBetween(-around, -1)))
    after = F.flatten(F.collect_list("first").over(slots.rowsBetween(1, around)))
    nearest = F.concat(F.slice(F.reverse(before), 1, around), F.slice(after, 1, around))
    carried = edges.select("ticker", "slot", nearest.alias("near")).select(
        "ticker", "slot", F.explode("near").alias("p")).select("ticker", "slot", "p.*")

    near = F.array_sort(F.concat(F.collect_list("price").over(in_order.rowsBetween(-around, -1)),
                                 F.collect_list("price").over(in_order.rowsBetween(1, around))))
    count = F.size("near")
    middle = [F.get("near", F.floor(place / 2).cast("int")) for place in (count - 1, count)]
    judged = (priced.drop("nth", "left").withColumn("own", F.lit(True))
              .unionByName(carried, allowMissingColumns=True).withColumn("near", near).where("own")
              .select(*PRINT, F.when(count > 0, (middle[0] + middle[1]) / 2).alias("usual_price")))
    return judged.unionByName(prints.where(~F.col("priced")).select(*PRINT), allowMissingColumns=True)


def with_deviation(prints: DataFrame) -> DataFrame:
    """Adds ``deviation`` of the price from the usual one; null where that is missing or 0."""
    usual = F.col("usual_price")
    return prints.withColumn("deviation", F.when(usual != 0, F.col("price") / usual - 1))

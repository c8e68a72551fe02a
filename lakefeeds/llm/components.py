"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefeeds.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any path.

    ``links`` has the columns ``a`` and ``b`` in either order. Each step points the
    larger neighbours, then the smaller ones, at the smallest; steps grow with
    the logarithm of a chain's length. Links stay in Spark and every step is
    written to the shared checkpoint folder.
    """
    def towards_least(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both if larger else both.where(F.col("b") < F.col("a"))
        least = near.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("a", "low").alias("least"))
        # The node itself joins its smaller neighbours in pointing at the least one.
        if larger:
            moved = near.where(F.col("b") > F.col("a"))
        else:
            moved = near.unionByName(edges.select("a", F.col("a").alias("b")))
        return (moved.join(least, F.col("a") == F.col("node"))
                .select(F.col("b").alias("a"), F.col("least").alias("b"))
                .where(F.col("a") != F.col("b")).distinct())

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where(F.col("a") != F.col("b")).distinct())
    before, now = None, mark(edges)
    while now != before:
        edges = materialize(towards_least(towards_least(edges, True), False))
        before, now = now, mark(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

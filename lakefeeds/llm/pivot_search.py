"""Exact largest inner products through a pivot-distance index.

One extra component gives all vectors the same length, which turns the largest
inner product into the smallest distance. Every vector is keyed by its nearest
pivot and its distance to it, and the distances of a pivot are cut into annuli.
A query first searches the annuli nearest to it; the triangle inequality then
bounds what any other annulus can hold, and only those that could still improve
its result are searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefeeds.llm.batches import map_columns
from lakefeeds.llm.vectors import (best_in_blocks, clean_vectors, for_each_length, matrix,
                                   one_per_copy, products, ranked, whole_products)
from lakefeeds.session import materialize

PIVOTS, ANNULI = 16, 8
# Rows from which the pivots are chosen; they affect speed only.
SAMPLE = 1024
# Rows a block of an annulus holds at most, and queries that meet a block at once.
BLOCK_ROWS, QUERY_ROWS = 4096, 16384


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Far-apart rows of a sample: each next pivot is the farthest from all before."""
    chosen = [0]
    gap = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def largest_products(embeddings: DataFrame, asking: Column, k: int,
                     scale: int = 256) -> DataFrame:
    """The k largest inner products of each row that ``asking`` chooses, exactly.

    Components are first turned into whole numbers, floor(scale * x). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``. Null and non-finite vectors take no part, repeated rows count once,
    and a query never finds its own id. Vectors of different lengths are searched
    apart. Scores must fit 64 bits.
    """
    rows = clean_vectors(embeddings, lambda v: F.transform(
        v, lambda x: F.floor(x * scale).cast("double")))
    return for_each_length(rows, lambda own: _largest(own, asking, k))


def _largest(rows: DataFrame, asking: Column, k: int) -> DataFrame:
    rows = rows.withColumn("squares", F.aggregate("vector", F.lit(0.0), lambda t, x: t + x * x))
    indexed = one_per_copy(rows, k)
    longest = indexed.agg(F.max("squares")).first()[0] or 0.0
    sample = indexed.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).collect()
    if not sample:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                           F.lit(0).cast("long").alias("score"))

    def lengthened(vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(longest - np.square(vectors).sum(1), 0)
        return np.hstack([vectors, np.sqrt(rest)[:, None]])

    pivots = choose_pivots(lengthened(np.array([r.vector for r in sample])), PIVOTS)

    def gaps(points: np.ndarray) -> np.ndarray:
        square = np.square(points).sum(1)[:, None] + np.square(pivots).sum(1)
        return np.sqrt(np.maximum(square - 2 * points @ pivots.T, 0))

    def keyed():
        def step(batch):
            gap = gaps(lengthened(matrix(batch.column("vector"))))
            nearest = gap.argmin(1)
            return {"vec_id": batch.column("vec_id"), "vector": batch.column("vector"),
                    "pivot": nearest.astype(np.int32),
                    "gap": gap[np.arange(len(gap)), nearest]}
        return step

    index = materialize(map_columns(indexed.select("vec_id", "vector"),
                                    "vec_id bigint, vector array<double>, pivot int, gap double",
                                    keyed))
    widest = index.agg(F.max("gap")).first()[0] or 1.0
    low = index.groupBy("pivot").agg(F.min("gap").alias("low"), F.max("gap").alias("high"))
    edges = {r.pivot: (r.low, max(r.high - r.low, 1e-9 * widest)) for r in low.collect()}
    edge = F.create_map(*(F.lit(x) for p, e in edges.items() for x in (p, F.array(*map(F.lit, e)))))
    ring = F.least(F.floor((F.col("gap") - edge[F.col("pivot")][0])
                           / edge[F.col("pivot")][1] * ANNULI), F.lit(ANNULI - 1)).cast("int")
    ringed = index.withColumn("annulus", ring)
    # At most one line per pivot and annulus, however many rows there are.
    cells = sorted(ringed.groupBy("pivot", "annulus").agg(
        F.min("gap").alias("low"), F.max("gap").alias("high"), F.count("*").alias("rows"))
        .collect())
    pivot, annulus, lows, highs, sizes = map(np.array, zip(*cells, strict=True))
    parts = -(-sizes // BLOCK_ROWS)
    split = F.create_map(*(F.lit(int(x)) for p, a, n in zip(pivot, annulus, parts, strict=True)
                           for x in (p * ANNULI + a, n)))
    cell = F.col("pivot") * ANNULI + F.col("annulus")
    blocks = ringed.select(cell.alias("cell"), F.pmod(F.xxhash64("vec_id"), split[cell])
                           .cast("int").alias("part"), "vec_id", "vector")

    def visits(first: bool):
        """The nearest cells that hold over k rows, or all others that may still matter."""
        def build():
            def step(batch):
                wanted = matrix(batch.column("query"))
                points = np.hstack([wanted, np.zeros((len(wanted), 1))])
                away = gaps(points)[:, pivot]
                bound = np.maximum(np.maximum(away - highs, lows - away), 0)
                order = bound.argsort(1, kind="stable")
                before = np.cumsum(sizes[order], 1) - sizes[order]
                early = np.zeros(bound.shape, bool)
                np.put_along_axis(early, order, before <= k, 1)
                if not first:
                    square = np.square(wanted).sum(1)[:, None] + longest
                    # Distances near a pivot lose half of their digits to rounding.
                    best = (square - bound**2) / 2 + 1 + 1e-7 * square
                    early = ~early & (best >= batch.column("least").to_numpy()[:, None])
                query, chosen = np.nonzero(early)
                again = np.repeat(np.arange(len(query)), parts[chosen])
                begin = np.cumsum(parts[chosen]) - parts[chosen]
                taken = pa.array(query[again])
                return {"cell": (pivot * ANNULI + annulus)[chosen][again].astype(np.int32),
                        "part": (np.arange(len(again)) - begin[again]).astype(np.int32),
                        **{c: batch.column(c).take(taken)
                           for c in ("query_id", "query", "least", "share")}}
            return step
        return build

    schema = "cell int, part int, query_id bigint, query array<double>, least double, share int"
    asked = rows.where(asking)
    groups = -(-max(1, asked.count()) // QUERY_ROWS)
    asked = asked.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
                         F.lit(float("-inf")).alias("least"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("share"))
    # Very many queries meet each block in several groups.
    shared = blocks.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    by = ["cell", "part", "share"]

    def best(visiting: DataFrame) -> DataFrame:
        return best_in_blocks(shared, visiting, by, k, whole_products, products, "bigint")

    near = materialize(ranked(best(map_columns(asked, schema, visits(True))), k))
    least = near.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("reached"))
    bounded = asked.join(least, "query_id", "left").select(
        "query_id", "query", F.coalesce("reached", "least").alias("least"), "share")
    rest = best(map_columns(bounded, schema, visits(False)))
    return ranked(near.select("query_id", "vec_id", "score").unionByName(rest), k)

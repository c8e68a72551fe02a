"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve,
several times with other projections and shifts. Close vectors lie close on most
curves, so a query compares itself with the stretch of each curve around it. The
stretches' finds are merged and ranked by true distance.

The stretch is a fixed share of all rows, so recall stays the same as a table
grows. On vectors without any structure of lower dimension no short stretch
holds the neighbours, and the default share is chosen for such data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefeeds.llm.batches import map_columns
from lakefeeds.llm.vectors import (best_in_blocks, clean_vectors, distances, for_each_length, matrix,
                                   one_per_copy, ranked, squares)
from lakefeeds.session import materialize

CURVES, DIMENSIONS, BITS = 24, 8, 6
# Bits below the curve position that spread rows in the same cell.
SPREAD = 12
# A curve is cut into at least so many blocks; of these a query searches its own and
# so many on either side. With more blocks it searches at least the same share.
BLOCKS, REACH = 48, 2
# Rows a block holds at most, and queries that meet a block at once.
BLOCK_ROWS, QUERY_ROWS = 4096, 65536


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions of grid cells (one row each) along the Hilbert curve.

    Gray-code form: undo excess rotations from the coarsest bit down, then
    interleave the bits of all dimensions.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in range(len(axes)):
            high = axes[axis] & bit != 0
            swap = np.where(high, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] ^= np.where(high, below, swap)
            axes[axis] ^= swap
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= flip
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | axis >> level & 1
    return key


def places_in_cell(ids: np.ndarray, curve: int) -> np.ndarray:
    """Places of rows within their grid cell, unrelated from curve to curve.

    Every curve thus shows a query other rows of a cell that holds very many.
    """
    mixed = ids.astype(np.uint64) + np.uint64((curve + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return (mixed >> np.uint64(64 - SPREAD)).astype(np.int64)


def curve_positions(vectors: np.ndarray, ids: np.ndarray, curves: int, seed: int) -> np.ndarray:
    """Position of each vector on every curve, one column per curve."""
    rng = np.random.default_rng(seed)
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    spread = 3 / np.sqrt(vectors.shape[1])
    out = np.empty((len(vectors), curves), np.int64)
    for curve in range(curves):
        axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], DIMENSIONS)))[0]
        shift = rng.uniform(0, 0.5, axes.shape[1])
        # Directions lie within three deviations of the centre; the shift moves the grid.
        place = ((vectors / size @ axes / spread + 1) / 2 + shift) / 1.5
        cells = np.clip(place * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
        out[:, curve] = hilbert_keys(cells, BITS) << SPREAD | places_in_cell(ids, curve)
    return out


def nearest(embeddings: DataFrame, asking: Column, k: int, curves: int = CURVES,
            seed: int = 5) -> DataFrame:
    """The k nearest rows found for each row that ``asking`` chooses.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean
    distance in double precision; ties go to the smaller ``vec_id``. Null, zero and
    non-finite vectors take no part, repeated rows count once, and a query never
    finds its own id. Every row is on every curve. Vectors of different lengths are
    searched apart.
    """
    rows = clean_vectors(embeddings, lambda v: v).where(F.exists("vector", lambda x: x != 0))
    return for_each_length(rows, lambda own: _nearest(own, asking, k, curves, seed))


def _nearest(rows: DataFrame, asking: Column, k: int, curves: int, seed: int) -> DataFrame:
    def build():
        def step(batch):
            vectors = matrix(batch.column("vector"))
            placed = curve_positions(vectors, batch.column("vec_id").to_numpy(), curves, seed)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(placed.ravel()), curves)
            return {"vec_id": batch.column("vec_id"), "vector": batch.column("vector"),
                    "places": lists.cast(pa.list_(pa.int64()))}
        return step

    schema = "vec_id bigint, vector array<double>, places array<bigint>"
    indexed = materialize(map_columns(one_per_copy(rows, k), schema, build))
    queries = map_columns(rows.where(asking), schema, build)
    count = indexed.count()
    # Blocks hold more than k rows, so that every query finds k; fewer rows are one block.
    blocks = max(BLOCKS, -(-count // BLOCK_ROWS)) if count > BLOCKS * (k + 1) else 1
    # Cut points of each curve: a bounded number of quantiles, whatever the row count.
    columns = [f"c{i}" for i in range(curves)]
    cuts = indexed.select(*(F.col("places")[i].alias(c) for i, c in enumerate(columns))
                          ).approxQuantile(columns, [i / blocks for i in range(1, blocks)],
                                           0.1 / blocks) if blocks > 1 else [[]] * curves
    reach = -(-(blocks * (2 * REACH + 1) - BLOCKS) // (2 * BLOCKS))

    def located(frame: DataFrame, around: int) -> DataFrame:
        """One row per curve and block within ``around`` blocks of the row's own."""
        def build_blocks():
            def step(batch):
                places = batch.column("places").flatten().to_numpy().reshape(-1, curves)
                own = np.stack([np.searchsorted(cuts[c], places[:, c], "right")
                                for c in range(curves)], 1)
                near = own[:, :, None] + np.arange(-around, around + 1)
                row, curve, side = np.nonzero((near >= 0) & (near < blocks))
                return {"curve": curve.astype(np.int32),
                        "block": near[row, curve, side].astype(np.int32),
                        "vec_id": batch.column("vec_id").take(pa.array(row)),
                        "vector": batch.column("vector").take(pa.array(row))}
            return step
        return map_columns(frame, "curve int, block int, vec_id bigint, vector array<double>",
                           build_blocks)

    # Very many queries meet each block in several groups.
    groups = -(-max(1, queries.count()) // QUERY_ROWS)
    found = best_in_blocks(
        located(indexed, 0).withColumn("part", F.explode(F.sequence(F.lit(0),
                                                                    F.lit(groups - 1)))),
        located(queries, reach).select(
            "curve", "block", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
            .alias("part"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
            F.lit(float("-inf")).alias("least")),
        ["curve", "block", "part"], k, distances, squares)
    return ranked(found, k).withColumn("score", -F.col("score"))

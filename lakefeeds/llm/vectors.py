"""What the vector searches share: clean vectors, and top-k within blocks of rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Queries scored at once against a block of rows.
AT_ONCE = 512


def clean_vectors(embeddings: DataFrame, vector: Callable[[Column], Column]) -> DataFrame:
    """Distinct (``vec_id``, ``vector``) rows with finite vectors.

    ``vector`` turns the array of doubles into the one to search. Null vectors,
    vectors with a null or non-finite component and null ids are left out.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("vector"))
            .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
            .select("vec_id", vector(F.col("vector")).alias("vector")).distinct())


def for_each_length(rows: DataFrame, search: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Search vectors among those of their own length; a table usually has one length."""
    lengths = [r.n for r in rows.select(F.size("vector").alias("n")).distinct().collect()]
    found = [search(rows.where(F.size("vector") == n)) for n in sorted(lengths)]
    return reduce(DataFrame.unionByName, found) if found else search(rows)


def one_per_copy(rows: DataFrame, k: int) -> DataFrame:
    """Rows that can be among the k best of some query.

    Equal vectors tie everywhere, and ties go to the smaller id, so only the k+1
    smallest ids of each distinct vector matter. Spark limits each group before
    the shuffle, so a vector with very many copies reaches no task whole.
    """
    order = Window.partitionBy("vector").orderBy("vec_id")
    return rows.withColumn("_copy", F.row_number().over(order)).where(
        F.col("_copy") <= k + 1).drop("_copy")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products in floating point: fast, not exact."""
    return queries @ rows.T


def whole_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers that fit 64 bits."""
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def distances(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Negated Euclidean distances, taken from the differences themselves."""
    return -np.sqrt(np.square(rows[None] - queries[:, None]).sum(2))


def squares(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Negated squared distances by way of inner products: fast, not exact."""
    return 2 * queries @ rows.T - np.square(queries).sum(1)[:, None] - np.square(rows).sum(1)


def best_in_blocks(rows: DataFrame, queries: DataFrame, block: list[str], k: int,
                   score: Callable, rough: Callable, kind: str = "double") -> DataFrame:
    """Each query's k best rows of every block it asks for.

    ``rows`` (block columns, ``vec_id``, ``vector``) and ``queries`` (block columns,
    ``query_id``, ``query``, ``least``) meet block by block, so one task holds one
    block at a time. Scores below ``least`` need not be returned. ``rough`` finds
    candidates that ``score``, of the given ``kind``, then ranks; it may be off by
    rounding only, which is in proportion to the squared lengths.
    """
    numbers = {"double": pa.float64(), "bigint": pa.int64()}[kind]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if left.num_rows and right.num_rows:
            ids, vectors = left.column("vec_id").to_numpy(), matrix(left.column("vector"))
            asking, wanted = right.column("query_id").to_numpy(), matrix(right.column("query"))
            least = right.column("least").to_numpy()
            size = np.sqrt(np.square(vectors).sum(1).max())
            slack = 1e-12 * (np.sqrt(np.square(wanted).sum(1)) + size)**2
            for at in range(0, len(asking), AT_ONCE):
                block_scores = rough(wanted[at:at + AT_ONCE], vectors)
                block_scores[asking[at:at + AT_ONCE, None] == ids] = -np.inf
                for i, scores in enumerate(block_scores, at):
                    edge = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                    near = np.flatnonzero((scores >= edge - slack[i]) & (scores > -np.inf))
                    exact = score(wanted[i:i + 1], vectors[near])[0]
                    order = np.lexsort((ids[near], -exact))[:k]
                    order = order[exact[order] >= least[i] - slack[i]]
                    found.append((np.full(len(order), asking[i]), ids[near][order],
                                  exact[order]))
        columns = map(np.concatenate, zip(*found, strict=True)) if found else ([], [], [])
        kinds = (pa.int64(), pa.int64(), numbers)
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                        names=["query_id", "vec_id", "score"])

    return rows.groupBy(*block).cogroup(queries.groupBy(*block)).applyInArrow(
        search, f"query_id bigint, vec_id bigint, score {kind}")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best distinct candidates of each query, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"])
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

"""Arrow-batch plumbing shared by the text and vector operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


# Bytes of a batch that a function gets at once; a longer row comes alone.
AT_ONCE = 4 << 20
# Bytes of a vector that travel as one row.
PIECE_BYTES = 1 << 18


def small(parts: Iterator[pa.RecordBatch], size: int = AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a bounded size, without empty ones.

    Memory of finished batches goes back to the system, as several workers share
    an executor's.
    """
    for part in parts:
        rows = max(1, part.num_rows * size // max(part.nbytes, 1))
        for at in range(0, part.num_rows, rows):
            yield part.slice(at, rows)
        del part
        pa.default_memory_pool().release_unused()


def map_columns(df: DataFrame, schema: str, build: Callable[[], Callable]) -> DataFrame:
    """Run a column function over every Arrow batch of ``df``.

    ``build`` is called once per task and returns a function from a
    ``RecordBatch`` to a dict of output columns, so models and caches are set
    up once and memory is bounded by one small batch.
    """
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = None
        for part in small(parts):
            step = step or build()
            yield pa.RecordBatch.from_pydict(step(part))

    return df.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; a null text counts as an empty one."""
    return ["" if t is None else t for t in batch.column(column).to_pylist()]


def list_column(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One Arrow list per array, without turning the elements into objects."""
    ends = np.cumsum([0, *map(len, parts)])
    values = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


def whole_groups(parts: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut a stream of batches sorted by ``key`` into tables of whole groups.

    Each table holds one or more complete groups; only the group that is still
    open is carried over to the next batch.
    """
    rest: list[pa.Table] = []
    for part in parts:
        table = pa.Table.from_batches([part])
        if not table.num_rows:
            continue
        keys = table.column(key).to_numpy()
        if rest and rest[0].column(key)[0].as_py() != keys[0]:
            yield pa.concat_tables(rest)
            rest = []
        cut = int(np.flatnonzero(keys == keys[-1])[0])
        if cut:
            yield pa.concat_tables([*rest, table.slice(0, cut)])
            rest = []
        rest.append(table.slice(cut))
    if rest:
        yield pa.concat_tables(rest)


def added_up(df: DataFrame, size: int,
             fold: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
             kind: type = np.float64) -> np.ndarray:
    """Sum over all tasks of the float vector that ``fold`` makes of a task's batches.

    Each task cuts its vector into small pieces, and equal pieces meet to be added, so the
    submitting process receives one vector however many tasks there are, and no process
    holds a vector's copies. They travel as floats of the given ``kind``. An empty table
    gives zeros.
    """
    step = PIECE_BYTES // np.dtype(kind).itemsize

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = fold(small(parts, 4 * AT_ONCE))
        for at in range(0, len(total), step):
            piece = total[at:at + step].astype(kind).tobytes()
            yield pa.RecordBatch.from_pydict({"at": pa.array([at], pa.int64()),
                                              "piece": pa.array([piece], pa.binary())})

    def add(rows):
        totals = {}
        for at, piece in rows:
            part = np.frombuffer(piece, kind)
            totals[at] = totals[at] + part if at in totals else part
        return totals.items()

    pieces = df.mapInArrow(run, "at bigint, piece binary").repartition("at")
    total = np.zeros(size)
    for at, part in pieces.rdd.mapPartitions(add).collect():
        total[at:at + len(part)] += part
    return total


def summed(df: DataFrame, size: int, build: Callable[[], Callable]) -> np.ndarray:
    """Sum over all of ``df`` of the vector that a function makes of each batch."""
    return added_up(df, size, lambda parts: sum(map(build(), parts), np.zeros(size)))


def float_rows(column) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)

"""Pack tokenised documents into training sequences of several permitted lengths.

Documents go into sequences longest first. Each takes the open sequence it fills
best; if none has room, a new one is opened at the permitted length whose cost
per packed token is least, given the documents still to come. Finished sequences
shrink to the smallest permitted length that holds their contents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (512, 1024, 2048, 4096, 8192)
# Pieces packed together: bounds a task's memory and hardly costs room.
ROUND = 1 << 17
# Length at which attention costs as much as everything else.
ATTENTION = 16384


def cost(length: int) -> float:
    """Relative cost of training on one sequence: linear work plus attention."""
    return length * (1 + length / ATTENTION)


def _fill(room: int, waiting: int) -> int:
    """Tokens that the lengths still waiting (a bit set) can add to some room."""
    added = 0
    for _ in range(8):
        fits = waiting & ((1 << (room - added + 1)) - 1)
        if not fits:
            break
        added += fits.bit_length() - 1
    return added


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> list[tuple[int, list[int]]]:
    """Sequences as (permitted length, positions in ``sizes``); no size exceeds the largest."""
    lengths = tuple(sorted(lengths))
    order = np.argsort(-sizes, kind="stable")
    left = defaultdict(int)
    for size in sizes.tolist():
        left[size] += 1
    waiting = sum(1 << size for size in left if size)
    open_bins: dict[int, list[int]] = defaultdict(list)
    rooms = 0
    contents: list[list[int]] = []
    for item in order.tolist():
        size = int(sizes[item])
        left[size] -= 1
        if not left[size] and size:
            waiting ^= 1 << size
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room = min((n for n in lengths if n >= size),
                       key=lambda n: cost(n) / max(size + _fill(n - size, waiting), 1))
            chosen = len(contents)
            contents.append([])
        contents[chosen].append(item)
        if room > size:
            open_bins[room - size].append(chosen)
            rooms |= 1 << (room - size)
    used = [int(sizes[items].sum()) for items in contents]
    return [(next(n for n in lengths if n >= total), items)
            for total, items in zip(used, contents, strict=True)]


def pack_documents(documents: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Pack rows of (``doc_id``, ``n_tokens``) where they lie, without a shuffle.

    One row per sequence: ``sequence_id``, ``capacity``, ``used`` and ``parts``,
    each part being ``doc_id`` with the ``start`` and ``length`` of its tokens. A
    document longer than the largest length is cut into several parts, which
    together cover it. Documents with null or zero tokens take no room but are
    listed; repeated rows are packed as often as they occur.
    """
    largest = max(lengths)
    tokens = F.greatest(F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)), F.lit(0))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(tokens - 1, F.lit(0)),
                                  F.lit(largest).cast("long")))
    parts = (documents.select("doc_id", tokens.alias("n_tokens"), starts.alias("start"))
             .select("doc_id", "start", F.least(F.col("n_tokens") - F.col("start"),
                                                F.lit(largest)).alias("length")))
    member = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        held: list[pa.RecordBatch] = []

        def packed():
            nonlocal first
            table = pa.Table.from_batches(held).combine_chunks()
            bins = pack(table.column("length").to_numpy(), lengths)
            order = np.array([i for _, items in bins for i in items], np.int64)
            members = table.take(order)
            ends = np.cumsum([0, *(len(items) for _, items in bins)])
            columns = [members.column(f.name).combine_chunks().cast(f.type) for f in member]
            columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
            used = np.add.reduceat(members.column("length").to_numpy(), ends[:-1])
            yield pa.RecordBatch.from_pydict({
                "sequence_id": np.arange(first, first + len(bins)),
                "capacity": pa.array([n for n, _ in bins], pa.int32()),
                "used": pa.array(used, pa.int32()),
                "parts": pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                  pa.StructArray.from_arrays(columns,
                                                                             fields=list(member)))})
            first += len(bins)
            held.clear()

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= ROUND:
                yield from packed()
        if held:
            yield from packed()

    return parts.mapInArrow(run, "sequence_id bigint, capacity int, used int, parts "
                                 "array<struct<doc_id: bigint, start: bigint, length: bigint>>")

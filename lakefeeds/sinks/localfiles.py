"""Very many small text files in new partition folders of a local file system.

Without its native library, Hadoop starts a process for each file and each folder that it
makes on a local file system, which takes far longer than the file itself. Here the tasks
make them directly. They write into a staging folder, from which the finished folders are
moved to their places once every task has ended, so a failed run leaves nothing behind.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeeds.sinks.lake import partition_leaf


def local_folder(spark: SparkSession, root: str) -> str | None:
    """The plain path of a folder on a local file system; None for any other store."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path.toUri().getPath() if files.getUri().getScheme() == "file" else None


def has_folder(folder: str, keys: list[str]) -> Column:
    """Whether the partition folder of a row is there already."""
    def there(*values):
        return os.path.isdir(partition_leaf(folder, **dict(zip(keys, values, strict=True))))

    return F.udf(there, "boolean")(*[F.col(k).cast("string") for k in keys])


def write_new_folders(lines: DataFrame, folder: str, keys: list[str], header: str, ending: str) -> None:
    """Write ``line`` of each row into the file of its partition folder, below ``header``.

    The folders must be new, and the rows of one must be neighbours in one task.
    """
    run = uuid.uuid4().hex
    staging = f"{folder}/.new-{run}"

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        own = f"{staging}/{task.taskAttemptId()}"
        name = f"part-{task.partitionId():05d}-{run}{ending}"
        os.makedirs(own)
        last = file = None
        try:
            for part in parts:
                rows = zip(*[c.to_pylist() for c in part.columns], strict=True)
                for values, group in groupby(rows, lambda row: row[:-1]):
                    if file is None or values != last:
                        if file:
                            file.close()
                        leaf = partition_leaf(own, **dict(zip(keys, values, strict=True)))
                        os.makedirs(leaf)
                        file = open(f"{leaf}/{name}", "w", encoding="utf-8", newline="")
                        file.write(header + "\n")
                        last = values
                    file.writelines(f"{row[-1]}\n" for row in group)
        finally:
            if file:
                file.close()
        yield pa.RecordBatch.from_pydict({"staged": [own]})

    def move(own: str) -> None:
        for at, _, names in os.walk(own):
            if names:
                place = folder + at.removeprefix(own)
                os.makedirs(os.path.dirname(place), exist_ok=True)
                os.rename(at, place)

    os.makedirs(staging)
    try:
        texts = lines.select(*[F.col(k).cast("string").alias(k) for k in keys], "line")
        # One short path a task; only those of tasks that ended well.
        staged = [row.staged for row in texts.mapInArrow(write, "staged string").collect()]
        if staged:
            lines.sparkSession.sparkContext.parallelize(staged, len(staged)).foreach(move)
    finally:
        # After a failure other tasks may still write here; readers skip the hidden folder.
        shutil.rmtree(staging, ignore_errors=True)

"""Session settings and the shared work folder.

Jobs that land files (bronze, silver, gold, CSV exports) write under a root the
caller passes in. Queries that need a scratch area for a write-then-read round
trip take it from the session's ``spark.checkpoint.dir``: on a cluster that is
a shared folder every executor can reach, so a lost executor never takes
intermediate results with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library benefits from. AQE re-plans joins
# from measured sizes (a small side is broadcast only once its real size is
# known), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove reliable-checkpoint files once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "lakefeeds",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share")
    return path.rstrip("/")


def write_parallelism(spark: SparkSession) -> int:
    """Tasks to spread a partitioned file write over.

    An explicit count keeps adaptive execution from coalescing a write of
    many small folders into a few tasks: the cost of such a write is per
    file, not per byte.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# For writes of very many small files: local folders get no checksum file beside each one,
# which costs as much as the file itself. Other file systems keep their own checksums.
MANY_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Later actions (several writes, returning the result) read the checkpoint
    instead of recomputing, and survive the loss of the executors that
    computed it.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"

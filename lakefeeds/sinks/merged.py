"""Tables that later batches update, kept as merged Parquet files.

The rows of a table are cut into parts by a text column ``part``. Each part has two
folders, and a small list says which of them is live. An update writes the parts it
touches into their other folder and then replaces the list in one step. So readers and
failed updates never see half an update, all tables of a root change together, and the
number of files depends on the parts, not on how many updates there were.

A root has one writer at a time. A reader must end before the second update after its
start, which reuses the folders it reads.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefeeds.session import write_parallelism

LIST = "_live.json"


def _file_system(spark: SparkSession, path: str):
    """The path as Hadoop knows it, with its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def live_list(spark: SparkSession, root: str) -> dict:
    """The live folder of every part by table, and the number of the last batch applied."""
    path, files = _file_system(spark, f"{root}/{LIST}")
    if not files.exists(path):
        return {"batch": -1, "tables": {}}
    stream = files.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _replace_list(spark: SparkSession, root: str, live: dict) -> None:
    jvm = spark.sparkContext._jvm
    written, files = _file_system(spark, f"{root}/{LIST}.next")
    target, _ = _file_system(spark, f"{root}/{LIST}")
    stream = files.create(written, True)
    try:
        stream.write(json.dumps(live).encode())
    finally:
        stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), conf).rename(
        files.makeQualified(written), files.makeQualified(target), how)


def read_parts(spark: SparkSession, root: str, table: str, schema: T.StructType,
               parts: list[str] | None = None) -> DataFrame:
    """The live rows of a table, with their ``part``; only the given parts are read."""
    live = live_list(spark, root)["tables"].get(table, {})
    wanted = {p: s for p, s in live.items() if parts is None or p in set(parts)}
    stored = T.StructType([*schema.fields, T.StructField("slot", T.IntegerType()),
                           T.StructField("part", T.StringType())])
    if not wanted:
        return spark.createDataFrame([], stored).drop("slot")
    chosen = F.lit(False)
    for slot in (0, 1):
        chosen = chosen | ((F.col("slot") == slot)
                           & F.col("part").isin([p for p, s in wanted.items() if s == slot]))
    return spark.read.schema(stored).parquet(f"{root}/{table}").where(chosen).drop("slot")


def replace_parts(spark: SparkSession, root: str, tables: dict[str, tuple[DataFrame, list[str]]],
                  batch: int = -1) -> None:
    """Replace parts of one or more tables at once.

    ``tables`` maps a name to all rows of the touched parts, with their ``part``, and
    those parts, each of which holds rows.
    """
    live = live_list(spark, root)
    for table, (rows, parts) in tables.items():
        slots = live["tables"].setdefault(table, {})
        second = [p for p in parts if slots.get(p) == 0]
        (rows.withColumn("slot", F.col("part").isin(second).cast("int"))
         .repartition(write_parallelism(spark), "part")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot", "part").parquet(f"{root}/{table}"))
        slots.update({p: int(p in second) for p in parts})
    live["batch"] = max(live["batch"], batch)
    _replace_list(spark, root, live)


def parts_of(rows: DataFrame) -> list[str]:
    """The parts that rows fall into: at most as many as the table has."""
    return sorted(row.part for row in rows.select("part").distinct().collect())

"""Writers and readers of the lake's bronze, silver and gold layers.

Every writer replaces only its own target and leaves other dates alone, so a
rerun never duplicates rows:

* multi-partition writes use dynamic partition overwrite: only partitions
  present in the output are replaced, and only when the job commits, so a
  failed run leaves the earlier data in place;
* a single-partition write goes to the leaf folder, which an empty rerun
  clears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefeeds import schemas
from lakefeeds.session import MANY_FILES, write_parallelism

# A landed page: the provider's body plus the envelope that says which
# request and page it was. query and extract_date come from the folders.
BRONZE_PAGE = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    *schemas.PAGE_BODY.fields,
])

BRONZE_READ = T.StructType([*BRONZE_PAGE.fields,
                            T.StructField("query", T.StringType()),
                            T.StructField("extract_date", T.DateType())])

SILVER_POST_READ = T.StructType([*schemas.SILVER_POST.fields,
                                 T.StructField("query", T.StringType()),
                                 T.StructField("process_date", T.DateType())])

SILVER_USER_READ = T.StructType([*schemas.SILVER_USER.fields,
                                 T.StructField("query", T.StringType()),
                                 T.StructField("process_date", T.DateType())])

GOLD_ROW = T.StructType([T.StructField("query", T.StringType()), *schemas.GOLD.fields])
GOLD_READ = T.StructType([*GOLD_ROW.fields, T.StructField("process_date", T.DateType())])


def write_partitions(df: DataFrame, root: str, partition_cols: list[str],
                     fmt: str = "json", **options) -> None:
    """Replace the partitions of ``root`` that ``df`` holds rows for.

    Rows are rebalanced by the folder keys first, so that a folder gets few files
    however many tasks hold its rows; a folder with very many rows is still
    written by several tasks.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**options, **MANY_FILES).partitionBy(*partition_cols).format(fmt).save(root))


def overwrite_leaf(df: DataFrame, leaf: str, fmt: str = "json", single_file: bool = False,
                   **options) -> None:
    """Replace one partition folder with ``df``; no rows leaves it empty."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**options).format(fmt).save(leaf)


# Characters that Spark writes as %XX in partition folder names, besides control characters.
ESCAPED = "\"#%'*/:=?\\{[]^\x7f"


def partition_leaf(root: str, **values) -> str:
    """``root/k1=v1/k2=v2`` for the given partition values, in the given order,
    escaped as Spark names the folders."""
    def folder(value) -> str:
        if value is None or str(value) == "":
            return "__HIVE_DEFAULT_PARTITION__"
        return "".join(f"%{ord(c):02X}" if c in ESCAPED or ord(c) < 32 else c for c in str(value))

    parts = "/".join(f"{k}={folder(v)}" for k, v in values.items())
    return f"{root.rstrip('/')}/{parts}"


def clear_partitions(partitions: DataFrame, root: str, schema: T.StructType, fmt: str = "json",
                     **options) -> None:
    """Empty the given partitions (one row of folder keys each), so that they read
    as absent. For reruns that found nothing, which dynamic overwrite leaves alone.

    One job empties all folders of text files: a blank line holds no row there.
    """
    if fmt in ("json", "csv"):
        (partitions.distinct().withColumn("_blank", F.lit(""))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**MANY_FILES)
         .partitionBy(*partitions.columns).text(root))
        return
    for row in partitions.distinct().toLocalIterator():
        empty = partitions.sparkSession.createDataFrame([], schema)
        overwrite_leaf(empty, partition_leaf(root, **row.asDict()), fmt=fmt, **options)


# --- bronze ----------------------------------------------------------------

def bronze_rows(pages: DataFrame) -> DataFrame:
    """The columns a landed page carries: envelope, body and folder keys."""
    return pages.select("query", "extract_date",
                        *[f.name for f in BRONZE_PAGE.fields])


def write_bronze(pages: DataFrame, root: str) -> None:
    """Land pages as JSON Lines, one folder per (query, extract_date).

    One page per line, null fields left out, non-ASCII text unescaped. A
    folder is replaced only when the write job commits, after every page of
    its fetch has been produced; a failing fetch fails the job and leaves the
    earlier folder as it was.
    """
    write_partitions(bronze_rows(pages), root, ["query", "extract_date"], fmt="json")


def read_bronze(spark: SparkSession, root: str,
                schema: T.StructType | None = BRONZE_READ) -> DataFrame:
    """All bronze partitions with the declared page schema (``schema=None``
    infers it from the files, which also picks up new provider fields).

    ``root`` may also be the folder of one query or one (query, extract_date),
    whose values then come from its path.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", root.split("/query=")[0]).json(root)


def page_json_lines(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each page's body (data, includes, meta) as one line of JSON text, ``value``."""
    keep = keep or []
    return pages.select(*keep, F.to_json(F.struct("data", "includes", "meta")).alias("value"))


def decode_page_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode JSON page bodies into the ``page`` struct; a missing meta reads as null."""
    keep = keep or []
    return lines.select(*keep, F.from_json("value", schemas.PAGE_BODY).alias("page"))


# --- silver ----------------------------------------------------------------

def write_silver(df: DataFrame, root: str, table: str, fmt: str = "json") -> None:
    """Replace the (query, process_date) partitions of a silver table.

    JSON Lines by default; ``fmt="parquet"`` gives columnar silver, which
    later scans read vectorized and prune by column.
    """
    write_partitions(df, f"{root.rstrip('/')}/{table}", ["query", "process_date"], fmt=fmt)


def clear_silver_partition(spark: SparkSession, root: str, table: str, query: str,
                           process_date: str, fmt: str = "json") -> None:
    """Overwrite one silver partition with no rows, so it reads as absent."""
    schema = schemas.SILVER_POST if table == "tweet" else schemas.SILVER_USER
    empty = spark.createDataFrame([], schema)
    overwrite_leaf(empty, partition_leaf(f"{root.rstrip('/')}/{table}", query=query,
                                         process_date=process_date), fmt=fmt)


def read_silver_posts(spark: SparkSession, root: str, fmt: str = "json",
                      schema: T.StructType | None = SILVER_POST_READ) -> DataFrame:
    """Every silver post partition as one table, partition values as columns
    (``schema=None`` infers the schema)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.format(fmt).load(f"{root.rstrip('/')}/tweet")


def read_silver_users(spark: SparkSession, root: str, fmt: str = "json") -> DataFrame:
    """Every silver user partition as one table, partition values as columns."""
    return spark.read.schema(SILVER_USER_READ).format(fmt).load(f"{root.rstrip('/')}/user")


# --- gold ------------------------------------------------------------------

def write_gold_snapshot(gold: DataFrame, root: str, process_date, fmt: str = "json") -> None:
    """Write one snapshot as a single file under ``process_date=P``.

    Only that folder is replaced; older snapshots stay. The aggregate itself
    stays parallel: the single file comes from a final one-partition shuffle
    of the (small) result, not from collapsing the upstream work.
    """
    overwrite_leaf(gold.select(*[f.name for f in GOLD_ROW.fields]),
                   partition_leaf(root, process_date=process_date), fmt=fmt, single_file=True)


def write_gold_snapshots(gold: DataFrame, root: str, fmt: str = "json") -> None:
    """Write many snapshots at once (column ``process_date``), one file each."""
    (gold.select(*[f.name for f in GOLD_ROW.fields], "process_date")
     .repartition(write_parallelism(gold.sparkSession), "process_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**MANY_FILES)
     .partitionBy("process_date").format(fmt).save(root))


def read_gold(spark: SparkSession, root: str, fmt: str = "json") -> DataFrame:
    """All gold snapshots, with ``process_date`` restored from the folders."""
    return spark.read.schema(GOLD_READ).format(fmt).load(root)


def latest_snapshot(gold: DataFrame) -> DataFrame:
    """Per query, only the rows of its newest snapshot (never summed across)."""
    newest = gold.groupBy("query").agg(F.max("process_date").alias("process_date"))
    return gold.join(newest, ["query", "process_date"], "left_semi")

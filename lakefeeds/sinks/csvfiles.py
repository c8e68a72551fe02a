"""CSV writers and readers for provider-style bar files and weather tables.

Files are written in folders per key (``ticker=.../run_date=...``) with a
header in every file; each folder receives one file, because rows are
clustered by the folder keys before the write. Each task writes a range of
neighbouring folders, so that few tasks make the same parent folder. A rewrite
replaces only the folders it writes (dynamic partition overwrite, committed at
job end). New folders of a local file system are written without Hadoop, which
starts a process for each of them (see :mod:`lakefeeds.sinks.localfiles`).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefeeds import schemas
from lakefeeds.functions.timecols import parse_bar_time
from lakefeeds.session import MANY_FILES, materialize, write_parallelism
from lakefeeds.sinks.localfiles import has_folder, local_folder, write_new_folders

# Lake column -> provider CSV header, in file order.
BAR_HEADER_OF = dict(zip(["bar_time", *schemas.BAR_VALUES], schemas.BAR_CSV_HEADER))

# Texts keep their outer white space; a quote inside a text is doubled, as other tools expect.
CSV_WRITE_OPTIONS = {"header": "true", "emptyValue": "", "escape": '"',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Quoted texts may hold line breaks; a weather file has eight days, so it need not be split.
WEATHER_READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"'}


def _partitioned_csv(df: DataFrame, root: str, keys: list[str], order: list) -> None:
    folder = local_folder(df.sparkSession, root)
    if folder and os.path.isdir(folder):
        # Folders that are there are replaced by Spark's writer, the others made anew.
        df = materialize(df)
        there = has_folder(folder, keys)
        _replace_csv(df.where(there), root, keys, order)
        df = df.where(~there)
    if not folder:
        _replace_csv(df, root, keys, order)
        return
    names = [c for c in df.columns if c not in keys and not c.startswith("_")]
    line = F.to_csv(F.struct(*[F.col(f"`{c}`") for c in names]), CSV_WRITE_OPTIONS)
    write_new_folders(_by_folder(df, keys, order).select(*keys, line.alias("line")), folder, keys,
                      ",".join(names), ".csv")


def _by_folder(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    # An empty text shares the folder of a null.
    texts = [k for k, kind in df.dtypes if k in keys and kind == "string"]
    df = df.withColumns({k: F.nullif(F.col(k), F.lit("")) for k in texts})
    return (df.repartitionByRange(write_parallelism(df.sparkSession), *keys)
            .sortWithinPartitions(*keys, *order))


def _replace_csv(df: DataFrame, root: str, keys: list[str], order: list) -> None:
    (_by_folder(df, keys, order)
     .drop(*[c for c in order if isinstance(c, str) and c.startswith("_")])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**CSV_WRITE_OPTIONS, **MANY_FILES).partitionBy(*keys).csv(root))


def _read_folders(spark: SparkSession, root: str, columns: list[T.StructField],
                  keys: list[T.StructField], options: dict) -> DataFrame:
    """All files below ``root``, with the folder keys after the ``columns`` of the files.

    Every row takes its keys from the path of its file. Spark's own discovery of partitions
    takes time that grows with the square of the number of folders.
    """
    def decode(text: Column) -> Column:
        # A plus sign stands for itself here, not for a space.
        return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)

    def value(key: T.StructField) -> Column:
        name = F.regexp_extract("_metadata.file_path", f"^.*/{key.name}=([^/]*)/", 1)
        # The path is encoded as an address, and the value in it as the name of a folder.
        text = decode(decode(name))
        return F.when(~text.isin("", "__HIVE_DEFAULT_PARTITION__"), text).cast(key.dataType)

    df = (spark.read.options(**options).option("recursiveFileLookup", "true")
          .schema(T.StructType(columns)).csv(root))
    return df.select("*", *[value(k).alias(k.name) for k in keys])


def write_bar_files(bars: DataFrame, root: str, keys: list[str]) -> None:
    """One CSV per ``keys`` value (e.g. ticker and run date) with the provider
    header ``Datetime,Open,High,Low,Close,Volume,Dividends,Stock Splits``,
    rows in bar time order."""
    instant, _ = parse_bar_time("bar_time")
    out = bars.select(*keys, instant.alias("_instant"),
                      *[F.col(c).alias(h) for c, h in BAR_HEADER_OF.items()])
    _partitioned_csv(out, root, keys, ["_instant"])


def read_bar_files(spark: SparkSession, root: str, key_schema: list[T.StructField]) -> DataFrame:
    """Bar files written by :func:`write_bar_files`, keys restored from folders,
    in lake column names."""
    df = _read_folders(spark, root, schemas.BAR_CSV.fields, key_schema, {"header": "true"})
    return df.select(*[f.name for f in key_schema],
                     *[F.col(f"`{h}`").alias(c) for c, h in BAR_HEADER_OF.items()])


def read_bar_files_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Provider bar files named ``<ticker>/<ticker>_<yyyyMMdd>.csv`` with a
    blank-named index column first (CRLF or LF line ends).

    Ticker and run date come from each file's name; ``bar_start`` is the
    instant of ``Datetime`` and ``utc_offset`` its offset text.
    """
    schema = T.StructType([T.StructField("_index", T.LongType()), *schemas.BAR_CSV.fields])
    df = (spark.read.option("header", "true").option("recursiveFileLookup", "true")
          .option("pathGlobFilter", "*.csv").schema(schema).csv(root)
          .withColumn("_file", F.col("_metadata.file_name")))
    name = r"^(.+)_(\d{8})\.csv$"
    instant, offset = parse_bar_time(F.col("Datetime"))
    return df.select(F.regexp_extract("_file", name, 1).alias("ticker"),
                     F.try_to_date(F.regexp_extract("_file", name, 2), "yyyyMMdd").alias("run_date"),
                     instant.alias("bar_start"), offset.alias("utc_offset"),
                     *[F.col(f"`{h}`").alias(c) for c, h in list(BAR_HEADER_OF.items())[1:]])


# --- weather ---------------------------------------------------------------

WEATHER_TABLES = {
    "raw": schemas.WEATHER_COLUMNS,
    "temperatures": schemas.TEMPERATURE_COLUMNS,
    "conditions": schemas.CONDITION_COLUMNS,
}


def write_weather_table(weekly: DataFrame, root: str, table: str) -> None:
    """One weather table as CSV under ``<root>/<table>/city=.../week=...``,
    the blank-named 0-based index column first, rows in date order."""
    cols = WEATHER_TABLES[table]
    out = weekly.select("city", "week", F.col("idx").alias(""), *cols)
    _partitioned_csv(out, f"{root.rstrip('/')}/{table}", ["city", "week"], [F.col("``")])


def read_weather_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A weather table written by :func:`write_weather_table`, typed by the
    declared schema; empty cells read as null."""
    by_name = {f.name: f for f in schemas.WEATHER_DAY.fields}
    return _read_folders(spark, f"{root.rstrip('/')}/{table}",
                         [T.StructField("idx", T.IntegerType()),
                          *[by_name[c] for c in WEATHER_TABLES[table]]],
                         [T.StructField("city", T.StringType()), T.StructField("week", T.DateType())],
                         WEATHER_READ_OPTIONS)


def read_weather_week_files(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Weather files in the provider's layout, ``<root>/week=<date>/<table>.csv``
    with a blank-named index column first (raw table: ``raw_data.csv``); the
    week comes from the folder. Such folders hold one city and name none."""
    by_name = {f.name: f for f in schemas.WEATHER_DAY.fields}
    schema = T.StructType([T.StructField("idx", T.IntegerType()),
                           *[by_name[c] for c in WEATHER_TABLES[table]],
                           T.StructField("week", T.DateType())])
    name = "raw_data" if table == "raw" else table
    return (spark.read.options(**WEATHER_READ_OPTIONS).option("basePath", root).schema(schema)
            .csv(f"{root.rstrip('/')}/week=*/{name}.csv"))

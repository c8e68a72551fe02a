"""Weather job: each weekly fetch stored whole and as two projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeeds.operators import weather as W
from lakefeeds.session import materialize
from lakefeeds.sinks import csvfiles


def weekly_load(days: DataFrame, root: str) -> DataFrame:
    """Write the raw, temperature and condition tables of every (city, week)
    under ``<root>/<table>/city=C/week=W/``, index column first.

    The weekly rows are computed once into the shared checkpoint folder and
    all three writes read them from there; a rerun replaces only the weeks it
    writes. Returns the raw weekly rows.
    """
    weekly = materialize(W.weekly_rows(days))
    for table in csvfiles.WEATHER_TABLES:
        csvfiles.write_weather_table(weekly, root, table)
    return weekly


def written_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per (city, week, table): rows read back and the largest index."""
    parts = []
    for table in csvfiles.WEATHER_TABLES:
        back = csvfiles.read_weather_table(spark, root, table)
        parts.append(back.groupBy("city", "week").agg(
            F.count(F.lit(1)).alias("n_rows"), F.max("idx").alias("max_idx"))
            .select("city", "week", F.lit(table).alias("table"), "n_rows", "max_idx"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_from_provider(spark: SparkSession, cities: DataFrame, first_week, last_week,
                       base_url: str, transport, root: str,
                       concurrency: int | None = None) -> DataFrame:
    """The weekly weather load for Monday runs ``first_week`` .. ``last_week``,
    fetching from the provider.

    Request table (one timeline URL per city and week, ``week`` .. ``week+7``)
    -> fetch on the executors -> land the answers once -> :func:`weekly_load`.
    """
    from lakefeeds.sources.fetch import fetch_weather_timeline
    from lakefeeds.sources.requests import weather_requests

    requests = weather_requests(cities, first_week, last_week, base_url)
    fetched = fetch_weather_timeline(requests, transport, concurrency=concurrency)
    landing = f"{root.rstrip('/')}/_fetched"
    answers = (fetched.withColumn("fetch_id", F.xxhash64("city", "week"))
               .withColumn("fetched_at", F.current_timestamp()))
    (answers.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("week", "city").parquet(landing))
    # Answers of other cities and weeks stay landed and are not read again.
    landed = (spark.read.schema(answers.schema).parquet(landing)
              .where(F.col("week").between(F.lit(str(first_week)).cast("date"),
                                           F.lit(str(last_week)).cast("date")))
              .join(requests.select("city", "week"), ["city", "week"], "left_semi"))
    return weekly_load(landed, root)


def main(argv: list[str] | None = None) -> None:
    """Command line for schedulers: ``--days <weather days parquet> --root <lake root>``."""
    import argparse
    parser = argparse.ArgumentParser(description="Weekly weather load")
    parser.add_argument("--days", required=True)
    parser.add_argument("--root", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("lakefeeds_weather").getOrCreate()
    weekly_load(spark.read.parquet(args.days), args.root)


if __name__ == "__main__":
    main()

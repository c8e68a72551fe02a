"""Physical plans: filters reach the scan, no Python in the hot path."""

from lakefeeds.queries import market, social


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_symbol_filter_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(market.filter_symbol_range(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "price_ticks" in line and "PushedFilters" in line]
    assert scans and all("EqualTo(ticker,QMAXA)" in line for line in scans)
    assert "SortAggregate" not in plan


def test_engagement_reads_only_needed_columns_and_no_python(spark, data_dir):
    df = social.daily_engagement(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan


def test_bars_aggregate_partially_before_shuffle(spark, data_dir):
    df = market.hourly_bars(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # repeated prints are dropped by a hash aggregate on (bar keys, seq) ...
    assert "HashAggregate(keys=[ticker" in plan and "partial_first" in plan
    # ... and open/close/high/low/volume are combined map-side before the final merge
    assert "partial_min_by" in plan and "partial_sum" in plan


def test_engagement_scan_skips_post_text(spark, data_dir):
    plan = _plan(social.daily_engagement(spark, f"{data_dir}/sf0.001"))
    page_scans = [line for line in plan.splitlines()
                  if "search_pages" in line and "ReadSchema" in line and "data:" in line]
    assert page_scans
    for line in page_scans:
        schema = line.split("ReadSchema: ")[1]
        assert "author_id" in schema and "text" not in schema and "conversation_id" not in schema


def test_keyword_filter_reads_only_id_and_text(spark, data_dir):
    plan = _plan(social.filter_keywords(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<page_id:bigint,data:array<struct<id:string,text:string>>>" in plan


def test_single_day_silver_step_prunes_bronze_partitions(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from lakefeeds.plans import social as jobs
    from lakefeeds.sinks import lake
    from lakefeeds.sources import tables
    jobs.land(tables.search_pages(spark, f"{data_dir}/sf0.001"), scratch)
    day = lake.read_bronze(spark, scratch).where(F.col("extract_date") == F.lit("2024-01-24"))
    plan = _plan(day)
    assert "PartitionFilters: [isnotnull(extract_date" in plan and "2024-01-24" in plan


def test_no_single_partition_exchange_on_fact_data(spark, data_dir):
    for df in (social.daily_engagement(spark, f"{data_dir}/sf0.001"),
               market.hourly_bars(spark, f"{data_dir}/sf0.001")):
        assert "SinglePartition" not in _plan(df)


def test_bars_need_no_sort_aggregate(spark, data_dir):
    from lakefeeds.queries import market
    plan = market.hourly_bars(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan

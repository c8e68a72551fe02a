"""Compare a query's rows with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

FEED_TABLES = ("search_pages", "price_ticks", "bar_feed", "weather_days", "symbols",
               "load_log", "market_holidays", "topic_pages")


def duck_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, (list, np.ndarray)):
        return tuple(map(_norm, v))
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalised(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    got = spark_df.toPandas()
    want = duck_rows(tables_dir, sql)
    assert list(got.columns) == list(want.columns)
    a, b = normalised(got), normalised(want)
    if a != b:
        sb, sa = set(b), set(a)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in query: {[r for r in a if r not in sb][:3]}; "
            f"only in SQL: {[r for r in b if r not in sa][:3]}")
    return len(a)

"""Row-multiset comparison of a Spark frame with a DuckDB query."""

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["daily_sales", "item_catalog", "item_categories", "shops", "forecast_pairs", "sales_feed"]


def duck_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, float(f"{v:.9g}"))
    if hasattr(v, "item"):
        v = v.item()
        return _norm(v)
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, pd.Timestamp):
        return (2, v.to_pydatetime().replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.datetime):
        return (2, v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return (2, datetime.datetime(v.year, v.month, v.day).isoformat())
    return (3, str(v))


def rows_of(df: pd.DataFrame, columns) -> list:
    df = df[list(columns)].astype(object).where(pd.notna(df[list(columns)]), None)
    return sorted(tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None))


def assert_same_rows(spark_df, duck_df: pd.DataFrame, columns=None):
    got = spark_df.toPandas()
    columns = list(columns or got.columns)
    assert list(got.columns) == columns or set(columns) <= set(got.columns)
    assert set(columns) <= set(duck_df.columns), (columns, list(duck_df.columns))
    a, b = rows_of(got, columns), rows_of(duck_df, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"

"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW_TABLES = ("raw_customers", "raw_products", "raw_orders", "raw_order_items")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        return None if pd.isna(value) else value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    frame = frame.astype(object).where(pd.notna(frame), None)
    rows = [tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(df, tables_dir: str, sql: str) -> None:
    expected = duckdb_result(tables_dir, sql)
    columns, got = spark_rows(df)
    assert columns == list(expected.columns), (columns, list(expected.columns))
    want = rows_of(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)

"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

SOURCE_TABLES = (
    "wide_orders",
    "master_products",
    "master_orders",
    "shop_orders",
    "shop_craftsmen",
    "shop_customers",
    "ext_orders",
    "ext_customers",
)


def run_sql(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{os.path.join(tables_dir, name)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return str(value.quantize(Decimal(1)) if value == value.to_integral_value() and value.as_tuple().exponent >= 0 else value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, (dt.date, dt.datetime, int, str)):
        return value
    return value


def rows_of(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(canon(v) for v in r) for r in rows), key=repr)


def assert_same(df: DataFrame, sql: str, tables_dir: str) -> int:
    """Assert equal columns and equal multisets of rows; return the row count."""
    cols, expected = run_sql(sql, tables_dir)
    got_cols, got = rows_of(df)
    assert got_cols == cols, f"columns differ: {got_cols} != {cols}"
    a, b = _sorted(got), _sorted(expected)
    if a != b:
        missing = [r for r in b if r not in set(a)][:5]
        extra = [r for r in a if r not in set(b)][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; missing {missing}; extra {extra}")
    return len(a)

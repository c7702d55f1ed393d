"""Bag comparison of a Spark DataFrame with expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = [
    "posted_lines", "parked_lines", "doc_headers", "invoice_lines", "po_items", "vendor_master",
    "workflow_links", "work_items", "work_item_agents", "scope_rules", "org_map", "currency_factors",
    "po_headers", "service_entries", "vendor_companies", "agent_directory",
]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_bag(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def sql_bag(con, sql: str, columns: list[str]) -> Counter:
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    return Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def assert_same_bag(df, con, sql: str):
    columns = df.columns
    got = spark_bag(df)
    want = sql_bag(con, sql, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
    return sum(got.values())

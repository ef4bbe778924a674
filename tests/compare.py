"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import base64
import json
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

STORE_TABLES = [
    "eav_attribute",
    "catalog_product_entity",
    "catalog_product_entity_value",
    "sales_order",
    "sales_order_payment",
    "sales_order_address",
    "sales_order_item",
    "cataloginventory_stock_status",
    "inventory_reservation",
    "pick_ticket_files",
    "cache_messages",
    "api_requests",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STORE_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _parse_json(text):
    if text is None:
        return None
    return json.loads(text, parse_float=Decimal)


def _parse_base64_json(text):
    if text is None:
        return None
    return _parse_json(base64.b64decode(text).decode("utf-8"))


def norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(columns, tuples, decoders):
    out = Counter()
    for t in tuples:
        row = []
        for c, v in zip(columns, t):
            if c in decoders:
                v = decoders[c](v)
            row.append(norm(v))
        out[tuple(row)] += 1
    return out


JSON_COLUMNS = {"json": _parse_json}


def compare(spark_df, con, sql, decoders=None, drop=()):
    """Return (spark_rows, reference_rows) as counters over the same column order."""
    decoders = JSON_COLUMNS if decoders is None else decoders
    columns = [c for c in spark_df.columns if c not in drop]
    got = rows_of(columns, spark_df.select(*columns).collect(), decoders)
    rel = con.sql(sql)
    want_cols = rel.columns
    assert set(columns) <= set(want_cols), (columns, want_cols)
    want = rows_of(columns, rel.select(*columns).fetchall(), decoders)
    return got, want


def diff(got, want, limit=5):
    missing = list((want - got).items())[:limit]
    extra = list((got - want).items())[:limit]
    return f"missing={missing}\nextra={extra}"

"""Helpers to compare a Spark result with a DuckDB reference result as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

INPUT_TABLES = [
    "sku_analytics",
    "pfm_vcm_master",
    "client_level_brand_sku_mapping",
    "comp_sku_list_month_level",
    "client_master",
    "channel_master",
    "channel_country_domain_mapping",
    "preferred_sellers",
    "report_requests",
]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, float_places: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, float_places)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, (int, str, dt.date, bool)):
        return v
    return v


def bag(rows, columns, float_places: int = 6) -> Counter:
    return Counter(tuple(_norm(r[i], float_places) for i in range(len(columns))) for r in rows)


def spark_bag(df, float_places: int = 6) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, bag([tuple(r) for r in df.collect()], cols, float_places)


def duck_bag(con, sql: str, float_places: int = 6) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, bag(cur.fetchall(), cols, float_places)


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"only spark ({sum((left - right).values())}): {only_l}\nonly reference ({sum((right - left).values())}): {only_r}"


def close_decimals(left: Counter, right: Counter, tolerance: Decimal) -> bool:
    """Equal bags up to ``tolerance`` on decimal fields (rows matched after sorting)."""
    a, b = sorted(left.elements(), key=repr), sorted(right.elements(), key=repr)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, Decimal) and isinstance(v, Decimal):
                if abs(u - v) > tolerance:
                    return False
            elif u != v:
                return False
    return True

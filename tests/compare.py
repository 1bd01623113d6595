"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = (
    "sales_territory", "special_offer", "product", "product_list_price_history", "person", "address",
    "employee", "sales_person", "store", "sales_customer", "sales_order_header", "sales_order_detail",
    "purchase_order_header", "bill_of_materials", "business_entity_address", "sales_order_delivery",
    "region", "nation", "customer", "supplier", "part", "orders", "lineitem",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW \"{t}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(spark_df, sql: str, source_dir: str) -> int:
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(sql, source_dir)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    a = Counter(tuple(_norm(v) for v in r) for r in srows)
    b = Counter(tuple(_norm(v) for v in r) for r in drows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(f"{len(srows)} vs {len(drows)} rows; only spark: {only_s}; only duckdb: {only_d}")
    return len(srows)

"""Comparing a Spark job with a DuckDB statement of the same result over the stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "registry_rows", "registry_history", "look_provincia", "look_tipo_societario", "look_estado_domicilio",
    "load_runs", "portal_pages", "portal_archives",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__), repr(x)) for x in row)


def compare(spark_df, base: str, sql: str) -> tuple[int, int, list, list]:
    """Multiset difference between a Spark result and the DuckDB result, by column name."""
    cols, expected = duckdb_rows(base, sql)
    got = spark_df.select(*cols).collect()
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    from collections import Counter
    cg, ce = Counter(g), Counter(e)
    only_spark = list((cg - ce).elements())
    only_sql = list((ce - cg).elements())
    return len(g), len(e), only_spark[:5], only_sql[:5]

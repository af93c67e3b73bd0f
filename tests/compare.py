"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

# Tables a query may read, registered in DuckDB under their names.
TABLES = ("visit_raw", "search_raw", "landing_lines", "landing_files", "visitor_keys", "date_keys", "location_keys")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, rows_of(df.collect())


def diff(spark_counter: Counter, duck_counter: Counter, limit: int = 5) -> str:
    extra = list((spark_counter - duck_counter).items())[:limit]
    missing = list((duck_counter - spark_counter).items())[:limit]
    return f"only in Spark: {extra}\nonly in SQL: {missing}"

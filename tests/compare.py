"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "city_stations",
    "national_stations",
    "city_status",
    "national_status",
    "vehicle_stock",
    "population",
    "energy_pages",
    "district_zones",
    "cluster_runs",
]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits)
    if hasattr(v, "is_integer") and not isinstance(v, int):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _key(row) -> str:
    return repr(tuple(_norm(v, 4) for v in row))


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    """Same multiset of rows; doubles compared with a relative tolerance of 1e-9."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    a = sorted((tuple(_norm(v, 12) for v in r) for r in s_rows), key=_key)
    b = sorted((tuple(_norm(v, 12) for v in r) for r in d_rows), key=_key)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    if all(_close(x, y) for x, y in zip(a, b)):
        return
    ca, cb = Counter(map(_key, a)), Counter(map(_key, b))
    only_spark = list((ca - cb).elements())[:5]
    only_sql = list((cb - ca).elements())[:5]
    assert not only_spark and not only_sql, f"spark-only {only_spark} / sql-only {only_sql}"
    mismatched = [(x, y) for x, y in zip(a, b) if not _close(x, y)][:3]
    raise AssertionError(f"rows differ beyond tolerance: {mismatched}")

"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ("traffic_counts", "weather_log", "authority_list", "region_list")


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_rows, duck_rows, label: str = "") -> None:
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return
    sa, sb = set(a), set(b)
    only_spark = sorted(sa - sb, key=_key)[:5]
    only_duck = sorted(sb - sa, key=_key)[:5]
    raise AssertionError(
        f"{label}: {len(a)} spark rows vs {len(b)} reference rows\n"
        f"only in spark: {only_spark}\nonly in reference: {only_duck}"
    )

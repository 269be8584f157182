"""Comparison of a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from starloom.schemas import SOURCE_TABLES


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in (*SOURCE_TABLES, "order_header_change", "order_detail_change"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _exact_part(row) -> tuple:
    """The row with floats masked, used to pair rows before comparing floats."""
    return tuple("<float>" if isinstance(v, float) else _norm(v) for v in row)


def _floats(row) -> tuple:
    return tuple(v for v in row if isinstance(v, float))


def _close(a: tuple, b: tuple) -> bool:
    return all(
        (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
        for x, y in zip(a, b))


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when both results hold the same rows, floats compared with a tolerance."""
    groups_a: dict[tuple, list] = {}
    groups_b: dict[tuple, list] = {}
    for r in spark_rows:
        groups_a.setdefault(_exact_part(r), []).append(_floats(r))
    for r in duck_rows:
        groups_b.setdefault(_exact_part(r), []).append(_floats(r))
    only_a, only_b = [], []
    for key in set(groups_a) | set(groups_b):
        fa = sorted(groups_a.get(key, []))
        fb = sorted(groups_b.get(key, []))
        if len(fa) != len(fb) or not all(_close(x, y) for x, y in zip(fa, fb)):
            only_a += [(key, f) for f in fa][:limit]
            only_b += [(key, f) for f in fb][:limit]
    if not only_a and not only_b:
        return ""
    return (f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows\n"
            f"only in spark: {only_a[:limit]}\nonly in duckdb: {only_b[:limit]}")

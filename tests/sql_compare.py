"""Comparison of a Spark query result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ["toll_txns", "txn_lines", "plaza_exits", "plaza_distances", "score_requests", "feature_requests"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def multiset(rows, columns, places: int = 9) -> Counter:
    return Counter(tuple(_norm(r[c], places) if isinstance(r, dict) else _norm(r[i], places) for i, c in enumerate(columns)) for r in rows)


def _close(a: tuple, b: tuple, tol: float) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > tol:
                return False
        elif x != y:
            return False
    return True


def _exact_part(row: tuple) -> tuple:
    return tuple(None if isinstance(v, float) else v for v in row)


def compare(spark_df, folder: str, sql: str, places: int = 9) -> tuple[Counter, Counter]:
    """(only in Spark, only in SQL) as multisets of rows; floats agree within 10^-places."""
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = Counter(tuple(_norm(v, 12) for v in r) for r in spark_df.collect())
    want = Counter(tuple(_norm(v, 12) for v in r) for r in expected)
    only_got, only_want = got - want, want - got
    tol = 1.5 * 10 ** (-places)
    pool = {}
    for row, n in only_want.items():
        pool.setdefault(_exact_part(row), []).extend([row] * n)
    left = Counter()
    for row, n in only_got.items():
        for _ in range(n):
            cands = pool.get(_exact_part(row), [])
            hit = next((i for i, c in enumerate(cands) if _close(row, c, tol)), None)
            if hit is None:
                left[row] += 1
            else:
                cands.pop(hit)
    right = Counter(r for rows in pool.values() for r in rows)
    return left, right

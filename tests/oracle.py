"""Comparing a Spark result with a DuckDB statement over the same parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``source_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalized(tuple(r) for r in df.collect())


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(source_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalized(cur.fetchall())


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    a, b = Counter(left), Counter(right)
    only_l = list((a - b).elements())[:limit]
    only_r = list((b - a).elements())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_l}\nonly in duckdb ({sum((b - a).values())}): {only_r}"


def close(left: tuple, right: tuple) -> bool:
    """Equal rows, with numbers compared by relative error."""
    return all(math.isclose(a, b, rel_tol=1e-10) if isinstance(a, float) and isinstance(b, float) else a == b
               for a, b in zip(left, right, strict=True))


def assert_same(df, source_dir: str, sql: str) -> None:
    cols, expected = duck_rows(source_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    same = len(got) == len(expected) and all(map(close, got, expected))
    assert same, diff(got, expected)

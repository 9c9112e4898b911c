"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def register_raw_views(con: duckdb.DuckDBPyConnection, root: str, names) -> None:
    for name in names:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) if abs(v) > 1e15 else v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        import numpy as np
        if isinstance(v, np.ndarray):
            return tuple(_norm(x) for x in v.tolist())
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalise_rows([tuple(r) for r in df.collect()])


def duckdb_rows(con, sql: str) -> list[tuple]:
    return normalise_rows(con.execute(sql).fetchall())


def first_difference(left: list[tuple], right: list[tuple]) -> str | None:
    """None when equal, else a short description of the first mismatch."""
    if len(left) != len(right):
        only_l = [r for r in left if r not in set(right)][:3]
        only_r = [r for r in right if r not in set(left)][:3]
        return f"row counts {len(left)} vs {len(right)}; only left {only_l}; only right {only_r}"
    for a, b in zip(left, right):
        if a != b:
            same = True
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    continue
                if x != y:
                    same = False
            if not same:
                return f"first differing row: {a} vs {b}"
    return None

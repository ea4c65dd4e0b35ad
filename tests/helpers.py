"""Comparison helpers: Spark results against DuckDB over the same parquet tables."""

import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for p in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def _plain(v):
    """Python values with rows, structs and lists as tuples."""
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    return v


def _sort_key(v):
    """A key that puts matching rows in the same place: floats coarsened so that
    last-bit differences from summation order do not reorder rows."""
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_sort_key(x) for x in v))
    return ("v", repr(v))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows(rs):
    return sorted((_plain(tuple(r)) for r in rs), key=_sort_key)


def assert_same(df, con, sql, ordered=False):
    rel = con.sql(sql)
    expected = rel.fetchall()
    got = df.collect()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert len(got) == len(expected)
    a = [_plain(tuple(r)) for r in got] if ordered else rows(got)
    b = [_plain(tuple(r)) for r in expected] if ordered else rows(expected)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, bad[:3]

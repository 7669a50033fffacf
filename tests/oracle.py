"""Compare a DataFrame with a reference statement run by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from panelkit.sources.tables import SCHEMAS, table_path

TABLES = list(SCHEMAS)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def _loose_key(row):
    out = []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            out.append(float(f"{v:.3g}"))
        else:
            out.append(str(v))
    return tuple((x is None, str(type(x)), x) for x in out)


def assert_same(df, data_dir: str, sql: str, places: int = 6, rel: float | None = None) -> None:
    """Same columns, and the same multiset of rows with doubles rounded to
    ``places``; with ``rel``, doubles may instead differ by that relative error."""
    cols, ref = duckdb_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    a, b = normalise(got, places), normalise(ref, places)
    if a == b:
        return
    if rel is not None and len(got) == len(ref):
        for x, y in zip(sorted(got, key=_loose_key), sorted(ref, key=_loose_key)):
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float):
                    assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
                else:
                    assert _norm(u, places) == _norm(v, places), (x, y)
        return
    missing, extra = b - a, a - b
    raise AssertionError(
        f"{len(got)} vs {len(ref)} rows; only in reference: {list(missing.items())[:5]}; "
        f"only in result: {list(extra.items())[:5]}"
    )

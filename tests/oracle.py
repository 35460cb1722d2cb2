"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd  # timestamps from DuckDB may arrive as pandas values


class Result:
    """Column names and rows of a DuckDB query."""

    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def duck(data_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return Result([d[0] for d in cur.description], cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _key(row):
    def part(x):
        if isinstance(x, float):
            return round(x, 6)
        if isinstance(x, tuple):
            return repr(x)
        return x

    return tuple((x is None, repr(type(x)), part(x)) for x in row)


def close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: Result, ordered: bool = False) -> None:
    got = rows_of(spark_df.collect())
    exp = rows_of(expected.rows)
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert close(g, e), f"{g} != {e}"

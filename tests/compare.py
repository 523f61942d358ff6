"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        if value == 0:
            return (2, "0")
        return (2, f"{value:.{digits}g}")
    if isinstance(value, (int,)) and not isinstance(value, bool):
        return (2, f"{float(value):.{digits}g}")
    if isinstance(value, (dt.date, dt.datetime)):
        return (3, value.isoformat())
    if isinstance(value, (list, tuple)):
        return (4, tuple(_norm(v, digits) for v in value))
    if hasattr(value, "tolist"):
        return (4, tuple(_norm(v, digits) for v in value.tolist()))
    return (5, str(value))


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) or hasattr(a, "tolist"):
        a = list(a.tolist() if hasattr(a, "tolist") else a)
        b = list(b.tolist() if hasattr(b, "tolist") else b)
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_bag(spark_df, con, sql: str, digits: int = 6, ordered: bool = False, rel: float = 1e-9) -> int:
    """Same columns and the same multiset of rows (or sequence when ``ordered``).

    Rows are paired after sorting on values rounded to ``digits`` significant
    digits, then compared with a relative tolerance ``rel``.
    """
    cols_a, rows_a = rows_of_spark(spark_df)
    cols_b, rows_b = rows_of_sql(con, sql)
    assert cols_a == cols_b, (cols_a, cols_b)
    assert len(rows_a) == len(rows_b), (len(rows_a), len(rows_b))
    if not ordered:
        rows_a = sorted(rows_a, key=lambda r: tuple(_norm(v, digits) for v in r))
        rows_b = sorted(rows_b, key=lambda r: tuple(_norm(v, digits) for v in r))
    mismatches = [
        (a, b) for a, b in zip(rows_a, rows_b)
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b))
    ]
    assert not mismatches, mismatches[:5]
    return len(rows_a)

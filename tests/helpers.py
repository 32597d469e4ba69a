"""Comparison of Spark results with plain-SQL statements run in DuckDB."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

INPUT_TABLES = ["states", "name_lines", "storm_obs"]


def duck(folder: str, tables=INPUT_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df, con, sql: str, *, show: int = 5) -> int:
    """Assert ``df`` and ``sql`` give the same columns and the same multiset
    of rows; returns the row count."""
    cols, expected = rows_of_sql(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    if _exact(expected) != _exact(got) or not _close(expected, got):
        ce, cg = Counter(_exact(expected)), Counter(_exact(got))
        missing = list((ce - cg).elements())[:show]
        extra = list((cg - ce).elements())[:show]
        raise AssertionError(
            f"rows differ: expected {len(expected)} got {len(got)}; "
            f"missing {missing}; extra {extra}"
        )
    return len(got)


def _exact(rows):
    """Rows with floats masked, sorted, for the exact part of the match."""
    return sorted(
        (tuple("<f>" if isinstance(x, float) else x for x in r) for r in rows), key=_sort_key
    )


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(expected, got, rel=1e-6, abs_=1e-9):
    if len(expected) != len(got):
        return False
    for a, b in zip(sorted(expected, key=_sort_key), sorted(got, key=_sort_key)):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                    return False
    return True

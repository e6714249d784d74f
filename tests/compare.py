"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

LAB_TABLES = (
    "person", "person_alias", "encounter", "um_charge_event_st", "lab_result",
    "perform_result", "long_text", "code_value", "reference_range_factor", "result_format",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LAB_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if hasattr(v, "to_pydatetime"):
        try:
            v = v.to_pydatetime()
        except Exception:
            return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(norm(x) for x in list(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    try:
        import pandas as pd

        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def diff(spark_rows, duck_rows, limit=5) -> str:
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark={len(spark_rows)} duck={len(duck_rows)}\nonly spark: {only_a}\nonly duck: {only_b}"


def _coarse(row):
    return tuple(("~", round(v, 3)) if isinstance(v, float) else ("=", repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    if Counter(got) == Counter(expected):
        return True
    if len(got) != len(expected):
        return False
    for a, b in zip(sorted(got, key=_coarse), sorted(expected, key=_coarse)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False
    return True


def assert_same(spark_df, con, sql: str):
    cols, expected = rows_of_duck(con, sql)
    got = rows_of_spark(spark_df)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert same_rows(got, expected), diff(got, expected)

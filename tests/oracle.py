"""Compare Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("zones", "zone_trips", "new_zone_trips", "geo_trips", "geo_trip_text", "geo_trip_lines")


def duck(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over views of the tables in ``data_dir``."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    """A comparable form of one value: NaN as text, naive datetimes, tuples for arrays."""
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _sort_key(row: tuple, places: int) -> tuple:
    return tuple(
        (x is None, repr(round(x, places)) if isinstance(x, float) and not math.isinf(x) else repr(x))
        for x in row
    )


def rows(records, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in records]
    return sorted(out, key=lambda r: _sort_key(r, places))


def spark_rows(df, places: int = 6) -> list[tuple]:
    return rows([tuple(r) for r in df.collect()], places)


def assert_same(spark_df, sql: str, data_dir: str, places: int = 6) -> None:
    """Spark's rows equal DuckDB's as multisets; floats within 1e-9 relative."""
    names, records = duck(sql, data_dir)
    expected = rows(records, places)
    got = spark_rows(spark_df, places)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert rows_close(g, e), (g, e)


def rows_close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not rows_close(x, y):
                return False
        elif x != y:
            return False
    return True

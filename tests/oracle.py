"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    con.execute(f"CREATE TEMP TABLE result AS {sql}")
    rows = con.execute("FROM result").df()
    # Data frames hold decimals as doubles; long ones would lose their last digits.
    for name, kind, *_ in con.execute("DESCRIBE result").fetchall():
        if kind.startswith("DECIMAL"):
            rows[name] = pd.Series([v for (v,) in con.execute(f'SELECT "{name}" FROM result').fetchall()], dtype=object)
    return rows


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, bytes):
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    try:
        from decimal import Decimal
        if isinstance(value, Decimal):
            return round(float(value), 6)
    except ImportError:
        pass
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (v is pd.NaT or (isinstance(v, float) and math.isnan(v))) else v) for v in rec))
    return out


def spark_rows(sdf, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in sdf.select(*columns).collect()]


def assert_matches(sdf, sql: str, folder: str, key: list[str] | None = None) -> int:
    """Assert equal columns and rows (as multisets, floats to 6 places)."""
    expected = duckdb_result(sql, folder)
    assert list(sdf.columns) == list(expected.columns), (sdf.columns, list(expected.columns))
    columns = list(sdf.columns)
    got = spark_rows(sdf, columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"

    def sort_key(row):
        return tuple((v is None, str(v)) for v in row)

    got_sorted = sorted(got, key=sort_key)
    want_sorted = sorted(want, key=sort_key)
    mismatches = [(g, w) for g, w in zip(got_sorted, want_sorted) if g != w]
    assert not mismatches, f"{len(mismatches)} rows differ, e.g. {mismatches[:3]}"
    return len(got)

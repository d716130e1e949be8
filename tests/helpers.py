"""Small builders for hand-written test rows."""

from __future__ import annotations

import datetime as dt

T0 = dt.datetime(2025, 1, 6, 10, 0, 0)

TICK_SCHEMA = "id long, symbol string, ts timestamp, price double, volume long, change_percent double"


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def ticks(spark, rows):
    """rows: (id, symbol, seconds after T0, price, volume, change_percent)."""
    return spark.createDataFrame([(i, s, at(t), p, v, c) for i, s, t, p, v, c in rows], TICK_SCHEMA)


def by_id(df, *cols):
    return {r["id"]: tuple(r[c] for c in cols) for r in df.collect()}

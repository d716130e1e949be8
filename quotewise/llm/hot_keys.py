"""Joins that stay balanced when a few keys hold much of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than this part of all rows, so fewer than HOT_PARTS keys are.
HOT_PARTS = 5_000


def look_up(rows: DataFrame, table: DataFrame, on: list[str], weight: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row for each key.

    ``weight`` is a column of ``table`` that is at least the number of ``rows``
    with that key, up to a constant factor. Keys with more than a 5,000th of
    the total weight are broadcast: there are fewer than 5,000 of them whatever
    the size of the tables. All other keys are joined by a shuffle, in which no
    key is large. ``table`` is read three times and should be stored.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    is_hot = F.col(weight) > total / HOT_PARTS
    hot = F.broadcast(table.where(is_hot))
    cold = table.where(~is_hot)
    return rows.join(hot, on).unionByName(rows.join(hot.select(*on), on, "left_anti").join(cold, on))

"""Bounded samples of rows to train small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Spark cuts ranked groups before it shuffles them only if few rows of each are wanted.
ROWS_PER_PART = 500


def sampled_rows(docs: DataFrame, rows: int, key: str, group: str, columns: list[str]) -> list:
    """At most ``rows`` rows of each value of ``group``, the same ones on every run.

    Rows are ranked by a hash of their key on the small columns alone; only the
    chosen rows' other columns are read. A group is ranked in parts of at most
    ``ROWS_PER_PART`` wanted rows, so that every task drops the others before the shuffle. A group
    hardly larger than ``rows`` may give a few rows less, as its parts differ in size.
    """
    parts = max(1, -(-rows // ROWS_PER_PART))
    order = Window.partitionBy(group, "_part").orderBy(F.xxhash64(key), key)
    chosen = (docs.select(key, group, F.pmod(F.hash(key), F.lit(parts)).alias("_part"))
              .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= rows // parts).select(key).distinct())
    return docs.join(F.broadcast(chosen), key, "left_semi").select(*columns).collect()

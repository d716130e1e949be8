"""Positions in a total order without funnelling rows through one task.

``row_number()`` over a window with no partition moves every row into a single
partition. :func:`with_position` instead range-partitions the rows by the sort
key (Spark samples the key to split it evenly), stores the sorted rows with their
partition's number, so that every later step sees the same split, counts rows per partition, and
adds each partition's running offset. The offsets table has one row per
partition, so broadcasting it is bounded by the partition count, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.session import cut_lineage


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    total_name: str | None = None,
) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order``.

    ``order`` must be a total order (add a unique tie-breaker), so positions
    are deterministic and a retried task renumbers its rows identically. With
    ``total_name``, every row also carries the total row count.
    """
    ranged = cut_lineage(df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ))
    per_part = ranged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        F.col("_pid").alias("_opid"),
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    joined = ranged.join(F.broadcast(offsets), F.col("_pid") == F.col("_opid"))
    position = (F.col("_base") + F.col("_mid") - F.col("_first") + 1).cast("int")
    out = joined.withColumn(name, position)
    if total_name:
        out = out.withColumn(total_name, F.col("_total").cast("long"))
    return out.drop("_pid", "_mid", "_opid", "_first", "_base", "_total")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``name`` column.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows),
    and numbering happens on those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))

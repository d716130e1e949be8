"""Readers for the stored tables a deployment keeps in one folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``. Readers
only declare scans; Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """The table's path for a file stream, whether the table is one file or a folder of part files.

    Given as a pattern, since Spark takes a plain path of a stream for a folder.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table."""
    return spark.read.parquet(table_path(folder, name))


def ticks_from_history(history: DataFrame) -> DataFrame:
    """Stored history rows as engine ticks.

    Stored decimals become doubles, the event time ``timestamp`` becomes
    ``ts``. Every row is kept, repeated copies included.
    """
    return history.select(
        "id",
        "symbol",
        F.col("timestamp").alias("ts"),
        F.col("price").cast("double").alias("price"),
        "volume",
        F.col("change").cast("double").alias("change"),
        F.col("change_percent").cast("double").alias("change_percent"),
        F.col("high").cast("double").alias("high"),
        F.col("low").cast("double").alias("low"),
        F.col("open").cast("double").alias("open"),
        F.col("previous_close").cast("double").alias("previous_close"),
    )


def read_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tick history as engine ticks (see :func:`ticks_from_history`)."""
    return ticks_from_history(read_table(spark, folder, "tick_history"))

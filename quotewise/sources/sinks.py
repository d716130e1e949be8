"""Writers: topic messages, quarantine tables and versioned table rewrites.

A topic sink writes keyed messages either to a Kafka-compatible topic (when
the connector is on the classpath) or as Parquet files with the same
``topic, key, value`` layout, partitioned by topic. Table rewrites never
overwrite what they read: each rewrite lands in a new version folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["key", "value"]


def write_messages(messages: DataFrame, target: str, topic: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None, order: list[str] | None = None) -> None:
    """Publish ``key, value`` rows to ``topic``.

    With ``fmt="kafka"`` the rows go to the brokers named in ``options``
    (``kafka.bootstrap.servers``). Otherwise they are appended under
    ``target`` as Parquet, in the topic's own partition folder. ``order`` keeps each key's
    messages in that order. For Kafka, one task sends a key's messages, as one
    topic partition takes them. Files are cut by key and order instead, so that
    a hot key spreads over many, and reading them by name gives the order.
    """
    if order:
        spread = messages.repartition("key") if fmt == "kafka" else messages.repartitionByRange("key", *order)
        messages = spread.sortWithinPartitions("key", *order)
    out = messages.select(*MESSAGE_COLUMNS)
    if fmt == "kafka":
        out.write.format("kafka").options(**(options or {})).option("topic", topic).save()
        return
    # Writing with partitionBy would sort by topic and lose the order within it.
    out.write.mode("append").parquet(f"{target}/topic={topic}")


def write_quarantine(rejected: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Append rejected records with their reason, for review and replay."""
    writer = rejected.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def version_name(as_of: dt.datetime | str | None = None) -> str:
    """A version named by ``as_of``, if given, and the time of the run, so that a rerun adds one and the newest sorts last."""
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return run if as_of is None else f"{dt.datetime.fromisoformat(str(as_of)):%Y%m%dT%H%M%S}-{run}"


def write_version(df: DataFrame, table_root: str, version: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version folder of a table and return its path.

    Readers keep reading the previous version until they are pointed at the
    new one, so a rewrite never overwrites the data it was computed from.
    """
    path = f"{table_root.rstrip('/')}/version={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def with_event_date(df: DataFrame, ts_col: str = "ts", name: str = "event_date") -> DataFrame:
    """Add the UTC date of the event time, the partition column of stored ticks."""
    return df.withColumn(name, F.to_date(F.col(ts_col)))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder on the file system that its path names, if it is missing."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)

"""Line dedup: lines that many documents share stay in one of them.

Hashes of the lines seen so far lie in sorted runs, bucketed by hash. Documents
come in batches, those with the largest ids first. Each batch is merged against
the runs: hashes that no run holds form a run of their own, and the rest are
repeats of lines in documents with larger ids. Full levels are merged into one
run of the next level, so a batch meets few runs however many came before.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.hot_keys import look_up
from quotewise.session import run_folder

#: The characters that are stripped at both ends of a line.
BLANKS = " \t\n\x0b\x0c\r"
#: Two 64-bit hashes identify a line.
LINE = ["line_a", "line_b"]
LOWEST_ID = -(2**63)


class LineRuns:
    """Sorted runs of line hashes below one folder, each hash in one run only.

    A run has ``line_a``, ``line_b``, ``n_docs`` (documents of its batch that hold
    the line) and ``keeper`` (the largest id among them).
    """

    def __init__(self, spark: SparkSession, folder: str, runs_per_level: int = 3):
        self.spark = spark
        self.folder = folder
        self.runs_per_level = runs_per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []
        self.repeats: list[DataFrame] = []
        self.tables: list[str] = []

    def stored(self, lines: DataFrame, *parts: str) -> DataFrame:
        """Store lines in buckets, so that later merges need no shuffle."""
        name = f"line_run_{uuid.uuid4().hex}"
        writer = lines.repartition(self.buckets, *LINE).write.bucketBy(self.buckets, *LINE).sortBy(*LINE)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.option("path", f"{self.folder}/{name}").saveAsTable(name)
        self.tables.append(name)
        return self.spark.table(name)

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a stored batch with one row for each line, and return the rows that no earlier batch had."""
        fresh = lines
        for run in [run for level in self.levels for run in level]:
            fresh = fresh.join(run.select(*LINE).hint("merge"), LINE, "left_anti")
        run = self.stored(fresh)
        self.repeats.append(lines.join(run.select(*LINE).hint("merge"), LINE, "left_anti"))
        self._place(run, 0)
        return run

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.runs_per_level:
            merged = self.stored(reduce(DataFrame.unionByName, self.levels[level]))
            self.levels[level] = []
            self._place(merged, level + 1)

    def shared(self, min_docs: int) -> DataFrame:
        """Lines that at least ``min_docs`` documents hold, with their number and the first batch's ``keeper``."""
        runs = [run for level in self.levels for run in level]
        again = [rows.withColumn("keeper", F.lit(None).cast("long")) for rows in self.repeats]
        return (reduce(DataFrame.unionByName, runs + again).groupBy(*LINE)
                .agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")).where(F.col("n_docs") >= min_docs))

    def close(self) -> None:
        """Take the runs out of the session's catalog; their files stay in the folder."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE {name}")
        self.tables = []


def line_table(docs: DataFrame, min_chars: int) -> DataFrame:
    """Place and hashes of every line whose key has at least ``min_chars`` characters."""
    lines = F.split(F.translate("text", string.ascii_uppercase, string.ascii_lowercase), "\n")
    keys = docs.select("doc", "version", F.posexplode(lines).alias("place", "line")).select(
        "doc", "version", "place", F.btrim("line", F.lit(BLANKS)).alias("key"))
    return keys.where(F.length("key") >= min_chars).select(
        "doc", "version", "place", F.xxhash64("key").alias("line_a"), F.xxhash64(F.lit(1), "key").alias("line_b"))


def without(lines: Column, dropped: Column) -> Column:
    """An array of lines without those at the given places, which ascend from 0."""
    ends = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    kept = F.transform(F.sequence(F.lit(0), F.size(dropped)), lambda i: F.slice(
        lines, F.get(ends, i) + 2, F.get(ends, i + 1) - F.get(ends, i) - 1))
    return F.flatten(kept)


def drop_shared_lines(documents: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 6) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents share from all but the one with the largest id.

    ``documents`` has an integer ``doc_id`` and ``text``. Lines are compared
    without blanks at their ends and without regard to the case of A-Z; those of
    fewer than ``min_chars`` characters always stay. Returns ``doc_id``, ``text``
    (the lines that stay), ``n_lines`` and ``n_dropped``.

    A null text counts as empty, which is one empty line. A null id counts as
    smaller than any other. Rows with equal ids count as one document: all of
    them keep the line or all lose it.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "line-runs")
    text = F.coalesce("text", F.lit(""))
    docs = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST_ID)).alias("doc"), text.alias("text"),
                            F.xxhash64(text).alias("version"))
    cuts = docs.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)])).first()[0] or []
    batch = sum((F.when(F.col("doc") <= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    line_table(docs, min_chars).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema("doc long, version long, place int, line_a long, line_b long, batch int").parquet(f"{folder}/lines")

    runs = LineRuns(spark, folder)
    held = lines.select(*LINE, "doc", "batch").distinct().groupBy(*LINE, "batch")
    arriving = runs.stored(held.agg(F.count("*").alias("n_docs"), F.max("doc").alias("keeper")), "batch")
    for number in range(len(cuts) + 1):
        runs.add(arriving.where(F.col("batch") == number).drop("batch"))
    runs.shared(min_docs).write.parquet(f"{folder}/shared")
    runs.close()

    shared = spark.read.schema("line_a long, line_b long, n_docs long, keeper long").parquet(f"{folder}/shared")
    dropped = (look_up(lines, shared, LINE, "n_docs").where(F.col("doc") < F.col("keeper"))
               .groupBy("doc", "version").agg(F.array_sort(F.collect_set("place")).alias("dropped")))
    split = F.split("text", "\n")
    return docs.join(dropped, ["doc", "version"], "left").select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
            F.array_join(without(split, F.col("dropped")), "\n")).alias("text"),
        F.size(split).cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))

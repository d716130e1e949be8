"""Market-wide minute bars that are written once, when late ticks can no longer change them.

A minute closes when the broker clock is 10 s past its end: a record counts only if
its broker time is earlier. That is a rule on the record alone, so which records
count does not depend on when they are read. An event-time watermark then tells
Spark when a minute is complete; it emits the bar in append mode and drops its state.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotewise.operators.indicators import rounded_units
from quotewise.operators.topic import LATE_SECONDS
from quotewise.sources.sinks import make_folder
from quotewise.streaming.ingest import QUARANTINE_SCHEMA, accepted_ticks

BAR_SECONDS = 60
#: How far the watermark stays behind the newest event time: the lateness bound, plus an allowance for
#: event times ahead of the broker's clock and for topic partitions read at different speeds.
WATERMARK_SECONDS = 40
BAR_SCHEMA = ("window_start timestamp, window_end timestamp, avg_market_price decimal(10,4), total_volume long, active_symbols long, "
              "distinct_symbols long, avg_change_percent decimal(8,4), max_change_percent decimal(8,4), min_change_percent decimal(8,4)")


def in_time(ts: Column, broker_ts: Column) -> Column:
    """Whether a record reached the broker before its minute closed."""
    minute_end = F.floor(F.unix_micros(ts) / (BAR_SECONDS * 1_000_000)) * BAR_SECONDS + BAR_SECONDS
    return F.unix_micros(broker_ts) < (minute_end + LATE_SECONDS) * 1_000_000


def closed_bars(ticks: DataFrame) -> DataFrame:
    """One bar a minute over ``ts``, ``symbol``, ``price``, ``volume`` and ``change_percent``, with exact means rounded to 4 places."""
    sums = ticks.groupBy(F.window("ts", f"{BAR_SECONDS} seconds").alias("w")).agg(
        F.sum((F.col("price") * 10_000).cast("long")).alias("price_units"), F.sum("volume").alias("total_volume"),
        F.count("*").alias("active_symbols"), F.size(F.collect_set("symbol")).cast("long").alias("distinct_symbols"),
        F.sum((F.col("change_percent") * 10_000).cast("long")).alias("change_units"), F.count("change_percent").alias("changes"),
        F.max("change_percent").alias("max_change_percent"), F.min("change_percent").alias("min_change_percent"))
    return sums.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        rounded_units("price_units", "active_symbols", 4, 4).cast("decimal(10,4)").alias("avg_market_price"),
        "total_volume", "active_symbols", "distinct_symbols",
        rounded_units("change_units", "changes", 4, 4).cast("decimal(8,4)").alias("avg_change_percent"),
        "max_change_percent", "min_change_percent")


@dataclass
class ClosedBars:
    """The running bar queries and what they have stored."""

    spark: SparkSession
    root: str
    checkpoint: str
    bars: DataFrame
    missed: DataFrame
    trigger: dict
    queries: dict[str, StreamingQuery] = field(default_factory=dict)

    def start(self) -> ClosedBars:
        for name, rows in (("closed_bars", self.bars), ("missed_bars", self.missed)):
            writer = rows.writeStream.format("parquet").outputMode("append").queryName(name).trigger(**self.trigger)
            self.queries[name] = writer.start(f"{self.root}/{name}", checkpointLocation=f"{self.checkpoint}/{name}")
        return self

    def await_all(self) -> None:
        for query in self.queries.values():
            query.awaitTermination()

    def finish(self) -> None:
        """After a bounded replay, move the watermark past the last minute, so that its bar closes as well."""
        self.await_all()
        times = [p.eventTime[k] for p in self.queries["closed_bars"].recentProgress for k in ("max", "watermark") if k in p.eventTime]
        if times:
            last = dt.datetime.fromisoformat(max(times)).replace(tzinfo=None)
            end = F.lit(last).cast("timestamp") + F.make_dt_interval(secs=F.lit(WATERMARK_SECONDS + 2 * BAR_SECONDS))
            self.spark.range(1).select(end.alias("ts")).write.mode("append").parquet(f"{self.root}/ends")
            self.start().await_all()

    def table(self) -> DataFrame:
        """The bars written so far."""
        return self.spark.read.schema(BAR_SCHEMA).parquet(f"{self.root}/closed_bars")

    def quarantine(self) -> DataFrame:
        """Records without a bar: rejected ones, and those that came after their minute closed."""
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{self.root}/missed_bars")


def start_closed_bars(envelopes: DataFrame, root: str, checkpoint: str, trigger: dict) -> ClosedBars:
    """Append each minute's bar to ``<root>/closed_bars`` once, and records that miss theirs to ``<root>/missed_bars``."""
    spark = envelopes.sparkSession
    for name in ("closed_bars", "missed_bars", "ends"):
        make_folder(spark, f"{root}/{name}")
    checked = accepted_ticks(envelopes)
    counted = F.coalesce(F.col("reject_reason").isNull() & in_time(F.col("ts"), F.col("broker_ts")), F.lit(False))
    ticks = checked.filter(counted).select("ts", "symbol", "price", "volume", "change_percent")
    ends = spark.readStream.schema("ts timestamp").parquet(f"{root}/ends")
    # An end mark moves the watermark but has no bar. The filter names ts, so it stays above the watermark.
    marked = ticks.unionByName(ends, allowMissingColumns=True).withWatermark("ts", f"{WATERMARK_SECONDS} seconds")
    bars = closed_bars(marked.filter(F.when(F.col("ts").isNotNull(), F.col("symbol").isNotNull())))
    missed = checked.filter(~counted).select(
        "partition", "offset", "symbol", "broker_ts", "ts", F.coalesce("reject_reason", F.lit("missed_bar")).alias("reason"))
    return ClosedBars(spark, root, checkpoint, bars, missed, trigger).start()

"""Continuous price alerts over a stream of rule requests and a stream of ticks.

Both inputs meet in Spark's keyed state by symbol
(:mod:`quotewise.streaming.alert_rules`), which fires rules on ticks alone. The file
sink stores every firing once, with the message for the rule's user.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotewise.operators import alerts
from quotewise.sources.sinks import make_folder
from quotewise.streaming.alert_rules import EVENT, FIRED_TYPES, AlertRules
from quotewise.streaming.ingest import HOLD_SECONDS, IDLE_SECONDS, accepted_ticks, start_keyed

REQUEST_SCHEMA = T.StructType([
    T.StructField("alert_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("target_price", T.DoubleType()),
    T.StructField("condition", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
FIRED_COLUMNS = ["alert_id", "user_id", "symbol", "condition", "target_price", "current_price", "partition", "offset", "triggered_at"]
STORED_SCHEMA = ("alert_id long, user_id string, symbol string, condition string, target_price double, current_price double, "
                 "partition int, offset long, triggered_at timestamp, message string")


def symbol_events(ticks: DataFrame, requests: DataFrame, ends: DataFrame) -> DataFrame:
    """Accepted ticks, valid requests and end marks as one stream of events, keyed by symbol."""
    checked = accepted_ticks(ticks)
    quotes = checked.filter(F.col("reject_reason").isNull() & ~F.col("late")).select(
        "symbol", F.lit("tick").alias("kind"), F.unix_micros("ts").alias("at"), F.unix_micros("broker_ts").alias("clock"),
        F.col("partition").cast("long").alias("partition"), "offset", F.col("price").cast("double").alias("price"))
    rules = alerts.valid_requests(requests).select(
        "symbol", F.lit("request").alias("kind"), F.unix_micros("created_at").alias("at"), "alert_id", "user_id", "condition", "target_price")
    events = quotes.unionByName(rules, allowMissingColumns=True).unionByName(ends.select("symbol", F.lit("end").alias("kind")), allowMissingColumns=True)
    return events.select("symbol", *(F.col(c).cast(t).alias(c) for c, t in EVENT.items()))


def with_message(fired: DataFrame) -> DataFrame:
    """Firings in their stored types, each with the JSON message for its user."""
    typed = fired.withColumn("triggered_at", F.timestamp_micros("triggered_at")).withColumn("partition", F.col("partition").cast("int"))
    message = F.to_json(F.struct(
        F.lit("alert").alias("type"), "alert_id", "user_id", "symbol", "current_price", "target_price", "condition",
        F.date_format("triggered_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp")))
    return typed.select(*FIRED_COLUMNS, message.alias("message"))


@dataclass
class AlertStream:
    """The running alert query and what it has fired."""

    spark: SparkSession
    root: str
    checkpoint: str
    events: DataFrame
    trigger: dict
    hold_seconds: int = HOLD_SECONDS
    idle_seconds: int = IDLE_SECONDS
    query: StreamingQuery | None = None

    def start(self) -> AlertStream:
        fired = self.events.groupBy("symbol").transformWithStateInPandas(
            AlertRules(self.hold_seconds, self.idle_seconds), FIRED_TYPES, "Append", "ProcessingTime")
        writer = with_message(fired).writeStream.format("parquet").queryName("alert_stream").trigger(**self.trigger)
        self.query = start_keyed(self.spark, writer, f"{self.root}/fired", self.checkpoint, self.trigger)
        return self

    def finish(self) -> None:
        """After a bounded replay, mark the end of every symbol, so that its last events are decided as well."""
        self.query.awaitTermination()
        books = self.spark.read.format("statestore").option("stateVarName", "book").load(self.checkpoint)
        books.where(F.size("value.at") > 0).select("key.symbol").write.mode("append").parquet(f"{self.root}/ends")
        self.start().query.awaitTermination()

    def fired(self) -> DataFrame:
        """All firings so far; ``message`` is what the rule's user receives."""
        return self.spark.read.schema(STORED_SCHEMA).parquet(f"{self.root}/fired")


def start_alert_stream(ticks: DataFrame, requests: DataFrame, root: str, checkpoint: str, trigger: dict,
                       hold_seconds: int = HOLD_SECONDS, idle_seconds: int = IDLE_SECONDS) -> AlertStream:
    """Fire rules of ``requests`` on ``ticks`` and store them under ``<root>/fired``."""
    spark = ticks.sparkSession
    for name in ("fired", "ends"):
        make_folder(spark, f"{root}/{name}")
    ends = spark.readStream.schema("symbol string").parquet(f"{root}/ends")
    return AlertStream(spark, root, checkpoint, symbol_events(ticks, requests, ends), trigger, hold_seconds, idle_seconds).start()

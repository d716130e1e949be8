"""Jobs: read the stored tables from one folder and run an operator chain.

Every job takes ``(spark, folder)`` and returns a DataFrame, so a scheduler,
a notebook or a test can run it the same way. Parameters that a dashboard or
API call would pass (``as_of``, ``ttl``, ``symbol``) have keyword defaults:
``as_of`` defaults to the newest event time in the stored history, which is
"now" for a replay of that history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.operators import alerts, backtest, history, indicators, market, portfolio, recursive, topic, vendor
from quotewise.session import run_folder, use_utc
from quotewise.sources import sinks
from quotewise.sources.tables import read_table, read_ticks

# Expiry of live quotes used by the snapshot jobs when none is given.
SNAPSHOT_TTL_SECONDS = market.DEFAULT_TTL_SECONDS
# Symbol looked up by the point-lookup and history jobs when none is given.
DEFAULT_SYMBOL = "mgx9"


def configure(spark: SparkSession) -> SparkSession:
    """Session settings every job relies on: UTC, and last-wins JSON keys."""
    use_utc(spark)
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    return spark


def history_as_of(spark: SparkSession, folder: str) -> dt.datetime:
    """Newest event time in the stored history in UTC, whatever the driver's own time zone."""
    micros = read_table(spark, folder, "tick_history").agg(F.unix_micros(F.max("timestamp"))).first()[0]
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros or 0)


def _as_of(spark, folder, as_of):
    return history_as_of(spark, folder) if as_of is None else as_of


# Computed doubles (means, deviations) are reported to 6 decimal places, so a
# report does not change with the summation order of a parallel aggregate.
REPORT_PLACES = 6


def rounded(df: DataFrame, columns: list[str], places: int = REPORT_PLACES) -> DataFrame:
    """Round the named double columns for reporting."""
    return df.withColumns({c: F.round(F.col(c), places) for c in columns})


# --- indicators -----------------------------------------------------------

def enrich_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators and anomaly flags for every stored tick."""
    configure(spark)
    ticks = read_ticks(spark, folder).select("id", "symbol", "ts", "price", "volume", "change_percent")
    return rounded(indicators.enrich_ticks(ticks), ["sma_5", "sma_20", "volatility", "momentum", "volume_ma"])


def anomaly_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ticks that raise any anomaly flag."""
    return indicators.anomaly_feed(enrich_ticks(spark, folder))


def derive_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Previous close, change and percent recomputed from each symbol's prior tick."""
    configure(spark)
    history = read_table(spark, folder, "tick_history").select(
        "id", "symbol", F.col("timestamp").alias("ts"), "price"
    )
    out = indicators.derive_changes(history)
    return out.select(
        "id", "symbol", "ts", F.col("price").cast("double").alias("price"),
        "previous_close", "change", "change_percent",
    )


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    """Wilder's 14-tick RSI for every stored tick."""
    configure(spark)
    ticks = read_ticks(spark, folder).select("id", "symbol", "ts", "price")
    return rounded(recursive.rsi(ticks), ["rsi"]).select("id", "symbol", "ts", "price", "rsi")


def macd(spark: SparkSession, folder: str) -> DataFrame:
    """MACD (12, 26, 9) for every stored tick."""
    configure(spark)
    ticks = read_ticks(spark, folder).select("id", "symbol", "ts", "price")
    out = rounded(recursive.macd(ticks), ["macd_line", "macd_signal", "macd_hist"])
    return out.select("id", "symbol", "ts", "macd_line", "macd_signal", "macd_hist")


# --- market views ---------------------------------------------------------

def market_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute market-wide bars over the stored history."""
    configure(spark)
    return market.market_bars(read_ticks(spark, folder))


def symbol_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute open, high, low and close bars of every symbol, for price charts."""
    configure(spark)
    return market.symbol_bars(read_ticks(spark, folder))


def latest_quotes(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Newest stored tick per symbol at ``as_of``."""
    configure(spark)
    return market.latest_quotes(read_ticks(spark, folder), _as_of(spark, folder, as_of))


def fresh_quotes(spark: SparkSession, folder: str, as_of=None, ttl: int = SNAPSHOT_TTL_SECONDS) -> DataFrame:
    """The live snapshot at ``as_of``."""
    configure(spark)
    return market.fresh_quotes(read_ticks(spark, folder), _as_of(spark, folder, as_of), ttl)


def get_quote(spark: SparkSession, folder: str, symbol: str = DEFAULT_SYMBOL, as_of=None,
              ttl: int = SNAPSHOT_TTL_SECONDS) -> DataFrame:
    """One symbol's live quote."""
    configure(spark)
    return market.get_quote(read_ticks(spark, folder), symbol, _as_of(spark, folder, as_of), ttl)


def quote_board(spark: SparkSession, folder: str, as_of=None, ttl: int = SNAPSHOT_TTL_SECONDS,
                limit: int | None = None) -> DataFrame:
    """All live quotes ranked by change percent."""
    snapshot = fresh_quotes(spark, folder, as_of, ttl)
    return market.quote_board(snapshot, limit)


def market_update_messages(spark: SparkSession, folder: str, as_of=None,
                           ttl: int = SNAPSHOT_TTL_SECONDS) -> DataFrame:
    """The ranked snapshot as one market-update message per symbol."""
    configure(spark)
    as_of = _as_of(spark, folder, as_of)
    board = quote_board(spark, folder, as_of, ttl)
    return market.market_update_messages(board, as_of)


def market_summary(spark: SparkSession, folder: str, as_of=None, ttl: int = SNAPSHOT_TTL_SECONDS) -> DataFrame:
    """Count, mean change, sentiment and top-5 lists over the live snapshot."""
    configure(spark)
    as_of = _as_of(spark, folder, as_of)
    snapshot = market.fresh_quotes(read_ticks(spark, folder), as_of, ttl)
    return market.market_summary(snapshot, as_of)


def market_stats_refresh(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Statistics over every symbol's newest tick, without expiry."""
    configure(spark)
    as_of = _as_of(spark, folder, as_of)
    latest = market.latest_quotes(read_ticks(spark, folder), as_of)
    return market.market_stats(latest, as_of)


def market_cap_change(spark: SparkSession, folder: str, as_of=None, ttl: int = SNAPSHOT_TTL_SECONDS) -> DataFrame:
    """Shares outstanding times price change, summed over live quotes."""
    configure(spark)
    as_of = _as_of(spark, folder, as_of)
    snapshot = market.fresh_quotes(read_ticks(spark, folder), as_of, ttl)
    return market.market_cap_change(snapshot, read_table(spark, folder, "listings"))


def market_cap_history(spark: SparkSession, folder: str) -> DataFrame:
    """The whole market's capitalisation at every minute's end, and the part of each change that prices caused."""
    configure(spark)
    return market.market_cap_history(read_ticks(spark, folder), read_table(spark, folder, "listings"))


# --- topic records --------------------------------------------------------

def decode_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Every live-topic record decoded into typed tick columns."""
    configure(spark)
    return topic.decode_ticks(read_table(spark, folder, "quote_envelopes")).select(*topic.DECODED_COLUMNS)


def conform_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded record with its reject reason or stored decimal values."""
    configure(spark)
    return topic.conform_history(topic.decode_ticks(read_table(spark, folder, "quote_envelopes")))


def encode_ticks(spark: SparkSession, folder: str, topic_name: str = topic.LIVE_TOPIC) -> DataFrame:
    """Stored ticks as keyed JSON messages for replay through the live path."""
    configure(spark)
    history = read_table(spark, folder, "tick_history").withColumnRenamed("timestamp", "ts")
    return topic.encode_ticks(history, topic_name)


def quote_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and broker day: repeated, undecodable, rejected and late records."""
    configure(spark)
    return topic.quote_quality_report(read_table(spark, folder, "quote_envelopes"))


# --- vendor responses -----------------------------------------------------

def vendor_quote_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Classified quote responses, with ticks parsed from the accepted ones."""
    configure(spark)
    return vendor.parse_quotes(read_table(spark, folder, "vendor_responses"))


def daily_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars of each daily-series response's newest 30 dates, bad bars marked."""
    configure(spark)
    return vendor.parse_daily_bars(read_table(spark, folder, "vendor_responses"))


def strategy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The 5/20 moving-average signal over every symbol's daily bars, against simply holding it."""
    configure(spark)
    return backtest.moving_average_backtest(vendor.daily_series(read_table(spark, folder, "vendor_responses")))


# --- history --------------------------------------------------------------

def history_gap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose ticks were lost, and ticks outside the day's range of prices, by the vendor's daily bars."""
    configure(spark)
    return history.history_gaps(read_ticks(spark, folder), vendor.daily_series(read_table(spark, folder, "vendor_responses")))


def history_deduplication(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the history again with each tick once, and return the kept rows.

    They go to a new version folder under ``target`` (by default a fresh folder
    below the checkpoint root), partitioned by event date, with the number of copies
    removed beside each tick. Versions are named by the time of the run, so the newest one sorts last; the table that is read stays as it is.
    """
    configure(spark)
    kept = history.distinct_ticks(read_table(spark, folder, "tick_history"))
    path = sinks.write_version(sinks.with_event_date(kept, "timestamp"), f"{target or run_folder(spark, 'history')}/tick_history",
                               sinks.version_name(), partition_by=["event_date"])
    return spark.read.schema(kept.schema).parquet(path).select(
        "id", "symbol", "price", "volume", F.col("timestamp").alias("ts"), "change", "change_percent", "high", "low", "open",
        "previous_close", "created_at", "copies_removed")


def price_history(spark: SparkSession, folder: str, symbol: str = DEFAULT_SYMBOL, as_of=None,
                  days: int = history.HISTORY_DAYS, limit: int = history.HISTORY_LIMIT) -> DataFrame:
    """A symbol's recent ticks, newest first, capped, with the count returned."""
    configure(spark)
    as_of = _as_of(spark, folder, as_of)
    return history.price_history(read_ticks(spark, folder), symbol, as_of, days, limit)


def chart_series(spark: SparkSession, folder: str, as_of=None, days: int = history.HISTORY_DAYS,
                 points: int = history.CHART_POINTS) -> DataFrame:
    """Per symbol, the newest chart points of the last week, oldest first."""
    configure(spark)
    as_of = _as_of(spark, folder, as_of)
    return history.chart_series(read_ticks(spark, folder), as_of, days, points)


# --- portfolios -----------------------------------------------------------

def portfolio_valuation(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Each user's portfolio valued at the latest quotes, without expiry."""
    configure(spark)
    as_of = _as_of(spark, folder, as_of)
    quotes = market.latest_quotes(read_ticks(spark, folder), as_of)
    return portfolio.portfolio_valuation(read_table(spark, folder, "portfolios"), quotes)


def portfolio_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's holdings at every day's end: value, change from the day before and fall from the peak."""
    configure(spark)
    return portfolio.portfolio_performance(read_table(spark, folder, "portfolios"), read_ticks(spark, folder))


def watchlist_updates(spark: SparkSession, folder: str, as_of=None, ttl: int = SNAPSHOT_TTL_SECONDS) -> DataFrame:
    """The latest quote of every symbol on each user's watch list, with what the user holds of it."""
    configure(spark)
    as_of = _as_of(spark, folder, as_of)
    quotes = market.latest_quotes(read_ticks(spark, folder), as_of)
    return portfolio.watchlist_updates(read_table(spark, folder, "portfolios"), quotes, as_of, ttl)


# --- alerts ---------------------------------------------------------------

def _rules(spark, folder):
    return alerts.register_alerts(read_table(spark, folder, "alert_requests"))


def _triggers(spark, folder, rules, until=None):
    fired = alerts.first_triggers(rules, read_ticks(spark, folder), until=until)
    return fired.withColumnRenamed("id", "quote_id")


def register_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alert-rule table with keys and validity intervals."""
    configure(spark)
    return _rules(spark, folder)


def first_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule's first firing when replayed over the stored ticks."""
    configure(spark)
    return _triggers(spark, folder, _rules(spark, folder))


def pending_alerts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Rules still waiting at ``as_of``."""
    configure(spark)
    as_of = _as_of(spark, folder, as_of)
    rules = _rules(spark, folder)
    return alerts.pending_alerts(rules, _triggers(spark, folder, rules, until=as_of), as_of)


def alert_check(spark: SparkSession, folder: str, as_of=None, ttl: int = SNAPSHOT_TTL_SECONDS) -> DataFrame:
    """Alert messages of one monitor cycle at ``as_of``."""
    configure(spark)
    as_of = _as_of(spark, folder, as_of)
    rules = alerts.register_alerts(alerts.recent_requests(read_table(spark, folder, "alert_requests"), as_of))
    triggers = alerts.first_triggers(rules, alerts.recent_ticks(read_ticks(spark, folder), as_of), until=as_of)
    snapshot = market.fresh_quotes(read_ticks(spark, folder), as_of, ttl)
    messages, _ = alerts.alert_check(rules, triggers, snapshot, as_of)
    return messages


def alert_outcomes(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Every rule created by ``as_of`` as fired, replaced, expired or pending."""
    configure(spark)
    as_of = _as_of(spark, folder, as_of)
    rules = _rules(spark, folder)
    return alerts.alert_outcomes(rules, _triggers(spark, folder, rules, until=as_of), as_of)


# --- maintenance ----------------------------------------------------------

def _count_row(after: DataFrame, name: str, before: DataFrame) -> DataFrame:
    """One row of retention counts from the table before and the version written."""
    tagged = before.select(F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    counts = tagged.agg(
        F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("rows_after"),
    )
    return counts.select(
        F.lit(name).alias("table_name"),
        "rows_before",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"),
        "rows_after",
    )


def history_retention_cleanup(spark: SparkSession, folder: str, as_of=None, target: str | None = None) -> DataFrame:
    """Retention: drop ticks over 30 days old, bars over 7 days, alerts fired over a day ago.

    Each table is rewritten without its deleted rows as a new version folder
    under ``target`` (by default a fresh folder below the checkpoint root),
    so no table is overwritten while it is read. The result counts rows
    before, deleted and after, with "after" read back from what was written.
    """
    configure(spark)
    as_of = _as_of(spark, folder, as_of)
    root = target or run_folder(spark, "retention")
    version = sinks.version_name(as_of)

    stored = read_table(spark, folder, "tick_history")
    kept_ticks = history.retain_ticks(stored, as_of, history.TICK_RETENTION_DAYS, ts_col="timestamp")
    ticks_path = sinks.write_version(sinks.with_event_date(kept_ticks, "timestamp"), f"{root}/tick_history",
                                     version, partition_by=["event_date"])

    bars = market.market_bars(read_ticks(spark, folder))
    bars_path = sinks.write_version(history.retain_bars(bars, as_of), f"{root}/market_bars", version)

    rules = _rules(spark, folder)
    triggers = _triggers(spark, folder, rules, until=as_of)
    current = rules.filter(F.col("created_at") <= market.ts_literal(as_of))
    kept_alerts = alerts.retained_alerts(rules, triggers, as_of, history.ALERT_RETENTION_DAYS)
    alerts_path = sinks.write_version(kept_alerts, f"{root}/price_alerts", version)

    return (
        _count_row(spark.read.parquet(ticks_path), "tick_history", stored)
        .unionByName(_count_row(spark.read.parquet(bars_path), "market_bars", bars))
        .unionByName(_count_row(spark.read.parquet(alerts_path), "price_alerts", current))
    )

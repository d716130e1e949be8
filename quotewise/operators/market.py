"""Market-wide views: minute bars, latest-quote snapshots, boards and summaries.

The snapshot of a symbol is its newest tick by event time (ties broken by the
stored id or the topic position). A snapshot row expires ``ttl`` seconds after
its tick; expiry is applied when the snapshot is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions import exact_mean, mean_of, tick_place, units
from quotewise.operators.ranking import top_k, with_position
from quotewise.session import cut_lineage

# A snapshot row expires this many seconds after its tick.
DEFAULT_TTL_SECONDS = 300
# Length of a market bar.
BAR_DURATION = "1 minute"
# Entries in each list of the market summary.
SUMMARY_TOP = 5

QUOTE_COLUMNS = ["symbol", "id", "price", "change", "change_percent", "volume", "ts"]


def ts_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal; naive datetimes and strings are read as UTC."""
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp")


def seconds_before(as_of: dt.datetime | str, seconds: int) -> Column:
    return ts_literal(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def market_bars(ticks: DataFrame, duration: str = BAR_DURATION) -> DataFrame:
    """One row per window of event time holding at least one tick.

    ``active_symbols`` counts ticks with a symbol, ``distinct_symbols`` counts
    distinct symbols. Averages, maxima and minima ignore nulls. The group key
    is the window, so Spark aggregates partially before the shuffle and a hot
    symbol costs nothing extra.
    """
    timed = ticks.filter(F.col("ts").isNotNull())
    return timed.groupBy(F.window("ts", duration).alias("w")).agg(
        *bar_measures(distinct=F.count_distinct("symbol"))
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "avg_market_price",
        "total_volume",
        "active_symbols",
        "distinct_symbols",
        "avg_change_percent",
        "max_change_percent",
        "min_change_percent",
    )


def bar_measures(distinct: Column) -> list[Column]:
    """Aggregates of a market bar; none of them fails on any value that can be
    decoded. A total volume beyond a bigint is null."""
    return [
        mean_of("price").alias("avg_market_price"),
        F.try_sum("volume").alias("total_volume"),
        F.count("symbol").alias("active_symbols"),
        distinct.alias("distinct_symbols"),
        mean_of("change_percent").alias("avg_change_percent"),
        F.max("change_percent").alias("max_change_percent"),
        F.min("change_percent").alias("min_change_percent"),
    ]


def newest_per_symbol(ticks: DataFrame, columns: list[str], tie: list[str]) -> DataFrame:
    """The newest row per symbol by ``(ts, *tie)``; rows without a time do not count.

    Written as ``max_by`` in a group-by, so each task reduces its rows to one
    per symbol before the shuffle; a hot symbol never lands whole in one task.
    """
    payload = F.struct(*[F.col(c) for c in columns if c != "symbol"])
    order = F.when(F.col("ts").isNotNull(), F.struct(F.col("ts"), *[F.col(c) for c in tie]))
    newest = ticks.groupBy("symbol").agg(F.max_by(payload, order).alias("_q")).filter(F.col("_q").isNotNull())
    return newest.select("symbol", *[F.col(f"_q.{c}").alias(c) for c in columns if c != "symbol"])


def latest_stored(ticks: DataFrame) -> DataFrame:
    """The newest stored tick per symbol by (ts, id).

    Ids are unique among stored ticks, so each column can be picked on its own.
    That keeps the aggregate a hash aggregate, which sorts nothing.
    """
    newest = ticks.withColumn("_place", tick_place()).groupBy("symbol")
    return newest.agg(*[F.max_by(c, "_place").alias(c) for c in QUOTE_COLUMNS if c != "symbol"])


def latest_quotes(ticks: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Each symbol's newest tick with ``ts <= as_of`` (ties: higher id wins)."""
    return latest_stored(ticks.filter(F.col("ts") <= ts_literal(as_of)))


def fresh_quotes(ticks: DataFrame, as_of: dt.datetime | str, ttl: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """The live snapshot: latest quotes at ``as_of`` younger than ``ttl`` seconds.

    A symbol's latest tick is fresh exactly when some tick of it lies in
    ``(as_of - ttl, as_of]``, so the time filter is applied before the
    aggregation and reaches the Parquet scan.
    """
    window = ticks.filter((F.col("ts") > seconds_before(as_of, ttl)) & (F.col("ts") <= ts_literal(as_of)))
    return latest_stored(window)


def get_quote(ticks: DataFrame, symbol: str, as_of: dt.datetime | str, ttl: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """One symbol's fresh quote; the argument is upper-cased first."""
    wanted = ticks.filter(F.col("symbol") == F.lit(symbol.upper()))
    return fresh_quotes(wanted, as_of, ttl).select(
        "symbol", "price", "change", "change_percent", "volume", "ts"
    )


def _board_order() -> list[Column]:
    return [F.col("change_percent").desc_nulls_last(), F.col("symbol").asc()]


def quote_board(snapshot: DataFrame, limit: int | None = None) -> DataFrame:
    """Quotes ranked by change percent (descending, nulls last), then symbol.

    ``total`` counts every quote on the board before ``limit`` is applied.
    """
    ranked = with_position(snapshot, _board_order(), total_name="total")
    if limit is not None:
        ranked = ranked.filter(F.col("position") <= limit)
    return ranked.select(
        "position", "symbol", "price", "change", "change_percent", "volume", "ts", "total"
    )


def market_update_messages(board: DataFrame, sent_at: dt.datetime | str) -> DataFrame:
    """Board rows as ``market_update`` messages, one per symbol."""
    return board.select(
        F.lit("market_update").alias("type"),
        "position", "symbol", "price", "change", "change_percent", "volume", "ts", "total",
        ts_literal(sent_at).alias("sent_at"),
    )


def _ranked_list(snapshot: DataFrame, order: list[Column], k: int, tag: str) -> DataFrame:
    ranked = top_k(snapshot, order, k)
    return ranked.select(
        F.lit(tag).alias("_list"),
        F.struct(
            F.col("rank").cast("int").alias("rank"),
            "symbol",
            F.col("price").cast("double").alias("price"),
            F.col("change_percent").cast("double").alias("change_percent"),
            F.col("volume").cast("long").alias("volume"),
        ).alias("_entry"),
        F.lit(None).cast("long").alias("_count"),
        F.lit(None).cast("double").alias("_mean"),
    )


def market_summary(snapshot: DataFrame, as_of: dt.datetime | str, k: int = SUMMARY_TOP) -> DataFrame:
    """One summary row: count, rounded mean change, sentiment and three top-k lists.

    The mean treats a null change as 0; sentiment is ``bullish`` when the
    unrounded mean is above 0. Changes are summed as decimals, so that ones which cancel
    out give exactly 0. An empty snapshot gives no row. The top-k lists
    are distributed top-k scans, and the final one-row record is an aggregate
    over at most ``3k + 1`` rows.
    """
    changes = snapshot.select(F.coalesce("change_percent", F.lit(0.0)).alias("_change"))
    total = F.coalesce(F.try_sum(F.col("_change").cast("string").try_cast("decimal(28,10)")).cast("double"), F.sum("_change"))
    stats = changes.agg(
        F.lit("stats").alias("_list"),
        F.lit(None).cast(
            "struct<rank:int,symbol:string,price:double,change_percent:double,volume:bigint>"
        ).alias("_entry"),
        F.count(F.lit(1)).alias("_count"),
        (total / F.count(F.lit(1))).alias("_mean"),
    )
    gainers = _ranked_list(snapshot, _board_order(), k, "gainers")
    losers = _ranked_list(
        snapshot, [F.col("change_percent").asc_nulls_last(), F.col("symbol").asc()], k, "losers"
    )
    active = _ranked_list(
        snapshot,
        [F.col("volume").desc_nulls_last(), F.col("change_percent").desc_nulls_last(), F.col("symbol").asc()],
        k,
        "most_active",
    )
    parts = stats.unionByName(gainers).unionByName(losers).unionByName(active)

    def entries(tag: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("_list") == tag, F.col("_entry"))))

    mean = F.max("_mean")
    summary = parts.agg(
        F.max("_count").alias("total_symbols"),
        F.round(mean, 2).alias("avg_change_percent"),
        F.when(mean > 0, F.lit("bullish")).otherwise(F.lit("bearish")).alias("market_sentiment"),
        entries("gainers").alias("gainers"),
        entries("losers").alias("losers"),
        entries("most_active").alias("most_active"),
    )
    return summary.filter(F.col("total_symbols") > 0).withColumn("as_of", ts_literal(as_of))


def market_stats(latest: DataFrame, calculated_at: dt.datetime | str) -> DataFrame:
    """Statistics over the latest quote of every symbol, with no expiry. Always one row."""
    return latest.agg(
        F.count(F.lit(1)).alias("total_symbols"),
        F.sum(units(F.col("change_percent"))).alias("_pct_units"),
        F.count("change_percent").alias("_pct_n"),
        F.max("change_percent").alias("max_change_percent"),
        F.min("change_percent").alias("min_change_percent"),
        F.sum("volume").alias("total_volume"),
    ).select(
        "total_symbols",
        exact_mean("_pct_units", "_pct_n").alias("avg_change_percent"),
        "max_change_percent",
        "min_change_percent",
        "total_volume",
        ts_literal(calculated_at).alias("calculated_at"),
    )


def market_cap_change(snapshot: DataFrame, listings: DataFrame) -> DataFrame:
    """Sum of shares outstanding times price change over fresh quotes. Always one row.

    Quotes whose symbol is unlisted, or whose shares or change is null, are
    counted in ``symbols_missing``.
    """
    shares = listings.select(F.col("symbol").alias("_lsym"), "shares_outstanding")
    matched = snapshot.join(shares, F.col("symbol") == F.col("_lsym"), "left")
    usable = F.col("shares_outstanding").isNotNull() & F.col("change").isNotNull()
    # Changes are 4-decimal prices: summing in decimal keeps the total exact.
    product = F.col("shares_outstanding").cast("decimal(20,0)") * F.col("change").cast("decimal(10,4)")
    return matched.agg(
        F.coalesce(F.sum(F.when(usable, product)).cast("double"), F.lit(0.0)).alias("market_cap_change"),
        F.count(F.when(usable, F.lit(1))).alias("symbols_counted"),
        F.count(F.when(~usable, F.lit(1))).alias("symbols_missing"),
    )


def symbol_bars(ticks: DataFrame, duration: str = BAR_DURATION) -> DataFrame:
    """Open, high, low and close of each symbol's ticks in every minute that has any.

    ``ticks`` has ``id``, ``symbol``, ``ts``, ``price`` and ``volume``. Ticks are ordered by (ts, id),
    written as one number so that Spark aggregates by hash and sorts nothing.
    """
    return ticks.withColumn("_place", tick_place()).groupBy("symbol", F.window("ts", duration).alias("w")).agg(
        F.min_by("price", "_place").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "_place").alias("close"), F.sum("volume").alias("total_volume"), F.count("*").alias("ticks")).select(
        "symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "open", "high", "low", "close", "total_volume", "ticks")


def market_cap_history(ticks: DataFrame, listings: DataFrame) -> DataFrame:
    """The whole market's capitalisation at the end of every minute with a tick of a listed symbol.

    A symbol is worth its shares outstanding times its newest price, however old. ``price_effect`` is the part of the
    change since the row before that comes from symbols with a worth there; the rest comes from symbols priced for
    the first time. Only minutes in which a symbol traded are kept for it: their moves add up to the level, in
    decimals, day by day, so that no task holds the whole history.
    """
    shares = listings.where(F.col("shares_outstanding").isNotNull()).select(
        "symbol", F.col("shares_outstanding").cast("decimal(20,0)").alias("_shares"))
    ends = (ticks.groupBy("symbol", F.date_trunc("minute", "ts").alias("window_start"))
            .agg(F.max_by("price", tick_place()).cast("decimal(10,4)").alias("_price")).join(shares, "symbol"))
    before = F.lag("_price").over(Window.partitionBy("symbol").orderBy("window_start"))
    moves = ends.withColumn("_before", before)

    def total(worth: Column) -> Column:
        return F.coalesce(F.sum(worth), F.lit(0)).cast("decimal(38,4)")

    minutes = cut_lineage(moves.groupBy("window_start").agg(
        total(F.col("_shares") * (F.col("_price") - F.col("_before"))).alias("price_effect"),
        total(F.when(F.col("_before").isNull(), F.col("_shares") * F.col("_price"))).alias("_new"),
        F.count(F.when(F.col("_before").isNull(), 1)).alias("_symbols"),
    ).withColumns({"_change": F.col("price_effect") + F.col("_new"), "_day": F.to_date("window_start")}))
    # One row a day, whatever the number of ticks.
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = minutes.groupBy("_day").agg(F.sum("_change").alias("_change"), F.sum("_symbols").alias("_symbols")).select(
        "_day", F.sum("_change").over(earlier).alias("_cap_before"), F.sum("_symbols").over(earlier).alias("_symbols_before"))
    so_far = Window.partitionBy("_day").orderBy("window_start")
    first = F.col("_cap_before").isNull() & (F.row_number().over(so_far) == 1)
    return minutes.join(days, "_day").select(
        "window_start",
        (F.coalesce("_cap_before", F.lit(0)) + F.sum("_change").over(so_far)).cast("decimal(38,4)").alias("market_cap"),
        (F.coalesce("_symbols_before", F.lit(0)) + F.sum("_symbols").over(so_far)).alias("symbols_priced"),
        F.when(~first, F.col("price_effect")).alias("price_effect"))

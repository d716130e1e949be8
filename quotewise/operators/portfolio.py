"""Watch lists, and portfolios valued at the latest prices, and day by day over the stored history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions import tick_place
from quotewise.operators.market import DEFAULT_TTL_SECONDS, seconds_before, ts_literal
from quotewise.session import cut_lineage


def clean_symbol(symbol: Column) -> Column:
    """A symbol as users type it, without white space around it and in upper case."""
    return F.upper(F.regexp_replace(symbol, r"^\s+|\s+$", ""))


def position_rows(portfolios: DataFrame) -> DataFrame:
    """One row per position, its symbol trimmed and upper-cased; a user without any gets one row with null ``_pos``."""
    return portfolios.select("user_id", F.posexplode_outer("positions").alias("_pos", "_p")).select(
        "user_id",
        "_pos",
        clean_symbol(F.col("_p.symbol")).alias("_sym"),
        F.col("_p.quantity").alias("quantity"),
        F.col("_p.unit_cost").alias("unit_cost"),
    )


def portfolio_valuation(portfolios: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per user: positions, market value, cost basis, unrealised gain, unpriced count.

    Every element of ``positions`` counts, repeats included. A position's
    symbol is trimmed and upper-cased before it is matched to a quote; it is
    priced when its quantity is known and its symbol has a quote. Money is
    summed in decimal arithmetic (prices have 4 decimals) so totals are exact;
    ``unit_cost`` is a double and is carried at 6 decimals.
    """
    exploded = position_rows(portfolios).withColumn("unit_cost", F.col("unit_cost").cast("decimal(18,6)"))
    prices = quotes.select(F.col("symbol").alias("_qsym"), F.col("price").cast("decimal(10,4)").alias("price"))
    joined = exploded.join(prices, F.col("_sym") == F.col("_qsym"), "left")
    qty = F.col("quantity").cast("decimal(20,0)")
    priced = F.col("quantity").isNotNull() & F.col("price").isNotNull()
    has_cost = F.col("quantity").isNotNull() & F.col("unit_cost").isNotNull()

    def total(expr):
        return F.coalesce(F.sum(expr), F.lit(0)).cast("double")

    return joined.groupBy("user_id").agg(
        F.count("_pos").alias("positions"),
        total(F.when(priced, qty * F.col("price"))).alias("market_value"),
        total(F.when(has_cost, qty * F.col("unit_cost"))).alias("cost_basis"),
        total(F.when(priced & F.col("unit_cost").isNotNull(),
                     qty * (F.col("price") - F.col("unit_cost")))).alias("unrealized_gain"),
        F.count(F.when(F.col("_pos").isNotNull() & ~priced, 1)).alias("unpriced_positions"),
    )


def portfolio_performance(portfolios: DataFrame, ticks: DataFrame) -> DataFrame:
    """Every user's holdings at the end of each day that has ticks.

    ``market_value`` uses each symbol's newest price up to the day's end,
    however old; ``day_change`` is null on the first day, and ``drawdown`` is the
    fall from the highest value so far. Positions without a quantity or a price yet count as unpriced.

    A price is not carried forward into rows of its own. Holdings are multiplied by the
    *moves* of day-end prices, on the days a symbol traded, and a running sum per user gives the values.
    Money is decimal, so that these sums are exact.
    """
    day_ends = cut_lineage(ticks.groupBy("symbol", F.to_date("ts").alias("day")).agg(
        F.max_by("price", tick_place()).cast("decimal(10,4)").alias("price")))
    before = F.lag("price").over(Window.partitionBy("symbol").orderBy("day"))
    moves = day_ends.select(F.col("symbol").alias("_sym"), "day", (F.col("price") - F.coalesce(before, F.lit(0))).alias("_move"),
                            before.isNull().cast("int").alias("_first"))
    held = position_rows(portfolios).where("quantity is not null").groupBy("user_id", "_sym").agg(
        F.sum(F.col("quantity").cast("decimal(20,0)")).alias("_quantity"), F.count(F.lit(1)).alias("_positions"))
    changes = held.join(moves, "_sym").select(
        "user_id", "day", (F.col("_quantity") * F.col("_move")).cast("decimal(38,4)").alias("_change"),
        (F.col("_positions") * F.col("_first")).alias("_priced"), F.lit(0).alias("_all"))
    # The calendar: one entry a day, whatever the number of ticks.
    days = [row.day for row in day_ends.select("day").distinct().collect()]
    listed = portfolios.select(
        "user_id", F.explode(F.array(*map(F.lit, days)).cast("array<date>")).alias("day"),
        F.lit(0).cast("decimal(38,4)").alias("_change"), F.lit(0).cast("long").alias("_priced"),
        F.when(F.col("positions").isNotNull(), F.size("positions")).otherwise(0).alias("_all"))
    daily = listed.unionByName(changes).groupBy("user_id", "day").agg(
        F.sum("_change").alias("_change"), F.sum("_priced").alias("_priced"), F.sum("_all").alias("_all"))
    so_far = Window.partitionBy("user_id").orderBy("day")
    valued = daily.withColumns({"market_value": F.sum("_change").over(so_far), "_priced": F.sum("_priced").over(so_far),
                                "_place": F.row_number().over(so_far)})
    return valued.select(
        "user_id", "day", F.col("market_value").cast("decimal(38,4)").alias("market_value"),
        F.when(F.col("_place") > 1, F.col("_change")).cast("decimal(38,4)").alias("day_change"),
        (F.max("market_value").over(so_far) - F.col("market_value")).cast("decimal(38,4)").alias("drawdown"),
        (F.col("_all") - F.col("_priced")).alias("unpriced_positions"))


def watchlist_updates(portfolios: DataFrame, quotes: DataFrame, as_of: dt.datetime | str,
                      ttl: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """One row per user and symbol on the user's watch list: its latest quote and the quantity held.

    Symbols are cleaned as in :func:`clean_symbol`; blank ones are dropped and repeats count once. ``status`` is
    ``live``, ``stale`` when the quote is ``ttl`` seconds old or older, or ``unknown`` without one. Watched symbols and
    positions meet in one aggregation by user and symbol, so a user's long lists are never compared with each other.
    """
    entry = "array<struct<symbol:string,watched:boolean,quantity:bigint>>"
    watched = F.transform("symbols", lambda s: F.struct(
        s.alias("symbol"), F.lit(True).alias("watched"), F.lit(0).cast("long").alias("quantity")))
    held = F.transform("positions", lambda p: F.struct(
        p["symbol"].alias("symbol"), F.lit(False).alias("watched"), F.coalesce(p["quantity"], F.lit(0)).alias("quantity")))
    empty = F.array().cast(entry)
    entries = portfolios.select("user_id", F.inline(F.concat(
        F.coalesce(watched.cast(entry), empty), F.coalesce(held.cast(entry), empty))))
    wanted = (entries.withColumn("symbol", clean_symbol(F.col("symbol"))).where("symbol != ''").groupBy("user_id", "symbol")
              .agg(F.bool_or("watched").alias("_watched"), F.try_sum("quantity").alias("quantity")).where("_watched"))
    status = (F.when(F.col("ts").isNull(), "unknown").when(F.col("ts") > seconds_before(as_of, ttl), "live").otherwise("stale"))
    return wanted.join(quotes, "symbol", "left").select(
        "user_id", "symbol", status.alias("status"), "price", "change", "change_percent", "volume", "ts", "quantity",
        ts_literal(as_of).alias("sent_at"))

"""Trading rules replayed over daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions import units

# Prices outside this range are not real quotes.
LOWEST_PRICE, HIGHEST_PRICE = 0.0, 1_000_000.0


def moving_average_backtest(bars: DataFrame, fast: int = 5, slow: int = 20) -> DataFrame:
    """Growth from holding a symbol only while its fast average is above its slow one, against always holding it.

    ``bars`` has one row per ``symbol`` and ``day`` with a ``price``, which is
    rounded to 4 places. A bar whose mean over the last ``fast`` bars is above that over the last ``slow``
    (or those that exist) is held until the next bar. Means are compared as
    products of whole numbers, so that equal ones never count as a signal. Costs are ignored.
    """
    priced = bars.select("symbol", "day", F.round("price", 4).alias("price")).where(
        (F.col("price") > LOWEST_PRICE) & (F.col("price") < HIGHEST_PRICE))
    by_day = Window.partitionBy("symbol").orderBy("day")

    def last(n: int) -> tuple:
        frame = by_day.rowsBetween(1 - n, 0)
        return F.sum(units(F.col("price"))).over(frame), F.count("price").over(frame)

    (fast_sum, fast_n), (slow_sum, slow_n) = last(fast), last(slow)
    signals = priced.select("symbol", "day", "price", (F.lead("price").over(by_day) / F.col("price")).alias("_growth"),
                            (fast_sum * slow_n > slow_sum * fast_n).alias("_above"))
    held = F.when(F.col("_above"), F.col("_growth"))
    return signals.groupBy("symbol").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("bars"),
        F.count(held).alias("bars_held"), F.coalesce(F.product(held), F.lit(1.0)).alias("strategy_growth"),
        (F.max_by("price", "day") / F.min_by("price", "day")).alias("hold_growth"))

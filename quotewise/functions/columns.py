"""Column helpers for parsing wire text and rounding stored numbers.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON number grammar (RFC 8259): optional minus, integer part without
# leading zeros, optional fraction, optional exponent.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# A whole number as JSON writes it, for integer fields such as volume.
JSON_INTEGER = r"^-?(0|[1-9][0-9]*)$"
# Event-time text: a date, 'T' or a space, then HH:MM:SS with an optional
# fraction of up to six digits.
EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def utf8(col: Column | str) -> Column:
    """Binary column read as UTF-8 text."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def json_decimal(text: Column) -> Column:
    """A JSON field read as text (number or string) to a double, else null."""
    return F.when(text.rlike(JSON_NUMBER), text.try_cast("double"))


def json_integer(text: Column) -> Column:
    """A JSON field read as text to a bigint when it is a whole number, else null."""
    return F.when(text.rlike(JSON_INTEGER), text.try_cast("bigint"))


def event_time(text: Column) -> Column:
    """Event-time text read as a UTC timestamp; any other shape gives null.

    The session time zone must be UTC (see :func:`quotewise.session.use_utc`).
    Impossible dates such as Feb 30 also give null.
    """
    return F.when(text.rlike(EVENT_TIME), text.try_cast("timestamp"))


def half_away(value: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals.

    Spark's ``round`` rounds HALF_UP on the decimal form of the value, which is
    half away from zero for both signs.
    """
    return F.round(value, places)


def units(value: Column, scale: int = 4) -> Column:
    """A price as a whole number of ``10 ** -scale`` units (rounded half away from zero)."""
    return F.round(value * F.lit(10**scale), 0).cast("long")


def mean_of(column: str, places: int = 6) -> Column:
    """Mean of a double column, rounded half away from zero.

    Values are summed as decimals with 10 places, so the order of rows does not
    matter and stored prices add up exactly. If a value or the sum is too large
    for that, the plain mean of the doubles is taken.
    """
    value = F.col(column)
    exact = value.cast("string").try_cast("decimal(28,10)")
    all_fit = F.count(exact) == F.count(value)
    mean = F.try_sum(exact).cast("decimal(38,10)") / F.count(value).cast("decimal(20,0)")
    fits = all_fit & (F.count(value) > 0)
    return F.coalesce(F.when(fits, F.round(mean, places).cast("double")), F.round(F.avg(value), places))


def exact_mean(total_units: str, count: str, scale: int = 4, places: int = 6) -> Column:
    """Mean of values summed as ``10 ** -scale`` units, rounded half away from zero.

    ``total_units`` and ``count`` name columns (for example the outputs of
    ``sum(units(price))`` and ``count(price)``). Integer division on
    DECIMAL(38,0) keeps the rounding exact, so a mean whose decimal expansion
    ends in a 5 rounds the same way in every engine. Null when the count is 0.
    """
    total = f"CAST({total_units} AS DECIMAL(38,0))"
    if places >= scale:
        num, den = f"({total} * {10 ** (places - scale)})", f"CAST({count} AS DECIMAL(38,0))"
    else:
        num, den = total, f"(CAST({count} AS DECIMAL(38,0)) * {10 ** (scale - places)})"
    return F.expr(
        f"CASE WHEN {count} > 0 THEN "
        f"CAST(sign({num}) * ((2 * abs({num}) + {den}) div (2 * {den})) AS DOUBLE) / {10 ** places}D END"
    )


def tick_place(ts: str = "ts", tie: str = "id") -> Column:
    """A tick's place in the order (time, id) as one number.

    Spark can keep the largest or smallest of it in a hash aggregate, where a
    struct of the two columns would make it sort every row first. A null id comes before id 0.
    """
    return F.expr(f"cast(unix_micros(`{ts}`) as decimal(18,0)) * cast('10000000000000000000' as decimal(20,0))"
                  f" + cast(coalesce(`{tie}`, -1) as decimal(19,0))")

"""Column expressions shared by the operators (all built-in Spark functions)."""

from quotewise.functions.columns import (
    event_time,
    exact_mean,
    half_away,
    json_decimal,
    json_integer,
    mean_of,
    tick_place,
    units,
    utf8,
)

__all__ = ["event_time", "exact_mean", "half_away", "json_decimal", "json_integer", "mean_of", "tick_place", "units",
           "utf8"]

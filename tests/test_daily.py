"""Jobs that work day by day: gaps, copies, portfolio performance and the backtest."""

import datetime as dt
from decimal import Decimal

import pytest

from quotewise.operators import backtest, portfolio
from tests.helpers import ticks

D0 = dt.date(2025, 1, 6)
BAR = "symbol string, day date, price double, low double, high double"


def day(n):
    return D0 + dt.timedelta(days=n)


def test_portfolio_follows_prices_carried_forward(spark):
    stored = ticks(spark, [(1, "A", 0, 10.0, 1, None), (2, "B", 86400, 5.0, 1, None), (3, "A", 3 * 86400, 8.0, 1, None)])
    users = spark.createDataFrame(
        [("u", [(" a", 2, 1.0), ("A", 1, None), ("B", -1, None), ("B", None, 1.0), ("Q", 4, None)]), ("empty", []), ("none", None)],
        "user_id string, positions array<struct<symbol string, quantity bigint, unit_cost double>>")
    rows = [tuple(r) for r in portfolio.portfolio_performance(users, stored).orderBy("user_id", "day").collect()]
    of_user = [r[1:] for r in rows if r[0] == "u"]
    assert of_user == [
        (day(0), Decimal(30), None, Decimal(0), 3),
        (day(1), Decimal(25), Decimal(-5), Decimal(5), 2),
        (day(3), Decimal(19), Decimal(-6), Decimal(11), 2)]
    assert [r[2:] for r in rows if r[0] == "none"] == [(0, None, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)] and len(rows) == 9
    assert portfolio.portfolio_performance(users, stored.limit(0)).count() == 0


def by_hand(prices, fast=5, slow=20):
    """Held bars and growth, bar by bar in exact arithmetic."""
    prices, held, growth = [Decimal(str(p)) for p in prices], 0, 1.0
    for i in range(len(prices) - 1):
        short, long = prices[max(0, i + 1 - fast):i + 1], prices[max(0, i + 1 - slow):i + 1]
        if sum(short) * len(long) > sum(long) * len(short):
            held, growth = held + 1, growth * float(prices[i + 1]) / float(prices[i])
    return held, growth


@pytest.mark.parametrize("prices", [
    [0.1] * 30, [10.1, 10.3, 10.2] * 12, [5.0 + i % 7 * 0.37 + i * 0.01 for i in range(60)], [3.0]])
def test_backtest_equals_a_walk_over_the_bars(spark, prices):
    prices = [round(p, 4) for p in prices]
    bars = spark.createDataFrame([("A", day(i), p) for i, p in enumerate(prices)] + [("A", day(-1), 0.00004), ("Z", day(0), 1e6)],
                                 "symbol string, day date, price double")
    row = backtest.moving_average_backtest(bars).collect()
    held, growth = by_hand(prices)
    assert len(row) == 1 and tuple(row[0])[:5] == ("A", day(0), day(len(prices) - 1), len(prices), held)
    assert row[0]["strategy_growth"] == pytest.approx(growth)
    assert row[0]["hold_growth"] == pytest.approx(prices[-1] / prices[0])

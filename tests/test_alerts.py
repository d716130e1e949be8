"""Alert rules: registration, replay (against a brute-force replay), checks, outcomes."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quotewise.operators import alerts
from tests.helpers import T0, at, ticks

REQ = "alert_id long, user_id string, symbol string, target_price double, condition string, created_at timestamp"


def requests(spark, rows):
    """rows: (alert_id, user, symbol, target, condition, seconds after T0)."""
    return spark.createDataFrame([(a, u, s, p, c, at(t)) for a, u, s, p, c, t in rows], REQ)


def quotes(spark, rows):
    """rows: (id, symbol, seconds after T0, price)."""
    return ticks(spark, [(i, s, t, p, 1, None) for i, s, t, p in rows])


def fired(df):
    return {r["alert_id"]: (r["id"], r["triggered_at"]) for r in df.collect()}


def test_register_normalises_and_replaces(spark):
    rules = alerts.register_alerts(requests(spark, [
        (1, "u1", " mgx9 ", 10.0, "above", 0),
        (2, "u1", "MGX9", 11.0, "below", 60),      # replaces rule 1
        (3, None, "MGX9", 10.0, "above", 0),       # no user: dropped
        (4, "u2", "   ", 10.0, "above", 0),        # blank symbol: dropped
        (5, "u2", "ABC", 10.0, "between", 0),      # kept, never fires
        (6, "u2", "ABC", 10.0, "between", 0),      # double submit: its own row
    ]), block_rows=1)
    got = {r["alert_id"]: r for r in rules.collect()}
    assert set(got) == {1, 2, 5, 6}
    assert got[1]["symbol"] == "MGX9" and got[1]["alert_key"] == "alert:MGX9:u1"
    assert got[1]["alert_end"] == at(60)
    assert got[2]["alert_end"] == at(60) + dt.timedelta(hours=24)
    assert got[5]["alert_end"] == got[6]["created_at"] == at(0)


def test_equal_price_fires_both_directions(spark):
    rules = alerts.register_alerts(requests(spark, [(1, "u", "S", 10.0, "above", 0), (2, "v", "S", 10.0, "below", 0)]))
    out = fired(alerts.first_triggers(rules, quotes(spark, [(7, "S", 5, 10.0)])))
    assert out == {1: (7, at(5)), 2: (7, at(5))}


def test_rule_fires_on_cached_earlier_quote(spark):
    rules = alerts.register_alerts(requests(spark, [(1, "u", "S", 10.0, "above", 100)]))
    out = fired(alerts.first_triggers(rules, quotes(spark, [(7, "S", 0, 12.0), (8, "S", 250, 9.0)])))
    assert out == {1: (7, at(100))}


def test_expired_quote_and_tied_quote_do_not_fire(spark):
    rules = alerts.register_alerts(requests(spark, [(1, "u", "S", 10.0, "above", 400)]))
    # The quote at 0 expired at 300; the quotes at 500 share a time, so the first has no validity.
    qs = quotes(spark, [(7, "S", 0, 12.0), (8, "S", 500, 12.0), (9, "S", 500, 9.0)])
    assert fired(alerts.first_triggers(rules, qs)) == {}


def test_replaced_rule_cannot_fire(spark):
    rules = alerts.register_alerts(requests(spark, [
        (1, "u", "S", 10.0, "above", 0), (2, "u", "S", 20.0, "above", 50)]))
    qs = quotes(spark, [(7, "S", 100, 15.0), (8, "S", 200, 25.0)])
    assert fired(alerts.first_triggers(rules, qs)) == {2: (8, at(200))}


def _brute_force(reqs, qs, quote_ttl=300, rule_ttl=86400):
    """The replay definition, pair by pair."""
    by_key = {}
    for a in sorted(reqs, key=lambda r: (r[5], r[0])):
        if a[1] is None or a[2] is None or not a[2].strip():
            continue
        by_key.setdefault((a[2].strip().upper(), a[1]), []).append(a)
    rules = []
    for (sym, _), items in by_key.items():
        for k, a in enumerate(items):
            end = a[5] + rule_ttl
            if k + 1 < len(items):
                end = min(end, items[k + 1][5])
            rules.append((a[0], sym, a[3], a[4], a[5], end))
    by_sym = {}
    for q in sorted(qs, key=lambda q: (q[2], q[0])):
        by_sym.setdefault(q[1], []).append(q)
    out = {}
    for alert_id, sym, target, cond, start, end in rules:
        if cond not in ("above", "below") or target is None:
            continue
        series = by_sym.get(sym, [])
        for k, (qid, _, ts, price) in enumerate(series):
            q_end = ts + quote_ttl
            if k + 1 < len(series):
                q_end = min(q_end, series[k + 1][2])
            ok = price >= target if cond == "above" else price <= target
            if ok and max(ts, start) < min(q_end, end):
                out[alert_id] = (qid, T0 + dt.timedelta(seconds=max(ts, start)))
                break
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    # Made-up rules and quotes over two days, with a hot symbol, ties and gaps.
    qs, t = [], 0
    for i in range(600):
        t += rng.choice([0, 1, 30, 120, 299, 301, 900, 5000])
        qs.append((i, rng.choice(["HOT", "HOT", "HOT", "A", "B"]), t, round(rng.uniform(90, 110), 2)))
    reqs = []
    for j in range(150):
        reqs.append((1000 + j, rng.choice(["u1", "u2", "u3", None]), rng.choice(["hot", " A", "B", "C", ""]),
                     rng.choice([None, 95.0, 100.0, 105.0, 108.0]), rng.choice(["above", "below", "between"]),
                     rng.randint(0, t)))
    want = _brute_force(reqs, qs)
    rules = alerts.register_alerts(requests(spark, reqs), block_rows=2)
    got = alerts.first_triggers(rules, quotes(spark, qs), bucket_seconds=60, block_rows=7)
    assert fired(got) == want
    assert want, "the random case should fire some rules"


def test_alert_check_needs_only_recent_requests_and_ticks(spark):
    day = 86400
    asked = requests(spark, [
        (1, "u1", "S", 10.0, "above", 0), (2, "u2", "S", 10.0, "above", 1), (3, "u3", "S", 12.0, "above", 1), (4, "u4", "S", 10.0, "above", 50),
        (5, "u4", "S", 99.0, "above", day + 20), (6, "u5", "S", 10.0, "above", 400)])
    # The first quote still counts for rules asked for up to 300 s later.
    ticks = quotes(spark, [(1, "S", -298, 11.0), (2, "S", 350, 9.0), (3, "S", day - 10, 12.5)])
    snapshot = spark.createDataFrame([("S", 12.5)], "symbol string, price double")
    found = []
    for as_of in (at(day), at(day + 300)):
        for some, seen in ((asked, ticks), (alerts.recent_requests(asked, as_of), alerts.recent_ticks(ticks, as_of))):
            rules = alerts.register_alerts(some)
            out = alerts.alert_check(rules, alerts.first_triggers(rules, seen, until=as_of), snapshot, as_of)
            found.append([sorted(map(tuple, df.collect())) for df in out])
    assert found[0] == found[1] and found[2] == found[3]


def test_alert_check_cycle(spark):
    rules = alerts.register_alerts(requests(spark, [
        (1, "u1", "S", 10.0, "above", 0), (2, "u2", "S", 50.0, "above", 0), (3, "u3", "X", 1.0, "above", 0)]))
    snapshot = spark.createDataFrame([("S", 12.0)], "symbol string, price double")
    no_triggers = spark.createDataFrame([], "alert_id long, triggered_at timestamp")
    messages, waiting = alerts.alert_check(rules, no_triggers, snapshot, at(60))
    assert [(r["type"], r["alert_id"], r["user_id"], r["current_price"]) for r in messages.collect()] == [
        ("alert", 1, "u1", 12.0)]
    assert sorted(r["alert_id"] for r in waiting.collect()) == [2, 3]


def test_outcomes_and_pending(spark):
    rules = alerts.register_alerts(requests(spark, [
        (1, "u", "S", 10.0, "above", 0), (2, "u", "S", 30.0, "above", 100),
        (3, "v", "S", 99.0, "above", 0), (4, "w", "S", 1.0, "below", 0)]))
    triggers = spark.createDataFrame([(4, at(200))], "alert_id long, triggered_at timestamp")
    outcomes = {r["alert_id"]: r["status"] for r in alerts.alert_outcomes(rules, triggers, at(86400 + 50)).collect()}
    assert outcomes == {1: "replaced", 2: "pending", 3: "expired", 4: "fired"}
    before_firing = alerts.pending_alerts(rules, triggers, at(150))
    assert sorted(r["alert_id"] for r in before_firing.collect()) == [2, 3, 4]
    after_firing = alerts.pending_alerts(rules, triggers, at(250))
    assert sorted(r["alert_id"] for r in after_firing.collect()) == [2, 3]


def test_large_ids_and_many_rules_of_one_symbol(spark, monkeypatch):
    monkeypatch.setattr(alerts, "RULES_PER_TASK", 3)
    big = 2**53 + 1
    rules = alerts.register_alerts(requests(spark, [(big + i, f"u{i}", "S", 10.0, "above", 0) for i in range(20)]))
    out = fired(alerts.first_triggers(rules, quotes(spark, [(big + 2, "S", 5, 11.0), (big + 4, "S", 6, 12.0)])))
    assert out == {big + i: (big + 2, at(5)) for i in range(20)}


def test_many_rules_do_not_fill_the_driver(spark):
    """Rules of 24 hours, few enough to be broadcast, must not be broadcast once for every few minutes of their life."""
    n, symbols = 30_000, 1_500
    rules = alerts.register_alerts(spark.range(n).select(
        F.col("id").alias("alert_id"), F.concat(F.lit("user"), "id").alias("user_id"), F.lit("S0").alias("symbol"),
        F.lit(100.0).alias("target_price"), F.lit("above").alias("condition"), F.lit(at(0)).alias("created_at")))
    # Every symbol has a quote each five minutes; its price is the quote's number.
    number = F.floor(F.col("id") / symbols)
    ticks = spark.range(symbols * 200).select(
        "id", F.concat(F.lit("S"), F.col("id") % symbols).alias("symbol"), number.cast("double").alias("price"),
        F.timestamp_micros(F.unix_micros(F.lit(at(0))) + number * 300_000_000).alias("ts"))
    got = alerts.first_triggers(rules, ticks).groupBy("id", "triggered_at").count().collect()
    assert [tuple(r) for r in got] == [(100 * symbols, at(100 * 300), n)]

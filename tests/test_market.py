"""Snapshots, rankings, summaries and bars on hand-built quotes."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotewise.operators import market
from quotewise.operators.ranking import with_position
from tests.helpers import at

QUOTE = "symbol string, id long, price double, change double, change_percent double, volume long, ts timestamp"

# Four quotes invented for these tests, at one time.
SEED = [
    ("KQ1", 11, 20.5, 0.41, 2.04, 700),
    ("LW2", 12, 8.0, -0.4, -4.76, 9100),
    ("MB3", 13, 305.0, 15.25, 5.26, 40),
    ("NV4", 14, 61.2, 0.0, 0.0, 2500),
]


def seed(spark):
    return spark.createDataFrame([(*r, at(0)) for r in SEED], QUOTE)


def test_summary_of_seed_rows(spark):
    row = market.market_summary(seed(spark), at(10)).first()
    assert row["total_symbols"] == 4
    assert row["avg_change_percent"] == 0.64 and row["market_sentiment"] == "bullish"
    assert [e["symbol"] for e in row["gainers"]] == ["MB3", "KQ1", "NV4", "LW2"]
    assert [e["symbol"] for e in row["losers"]] == ["LW2", "NV4", "KQ1", "MB3"]
    assert [e["symbol"] for e in row["most_active"]] == ["LW2", "NV4", "KQ1", "MB3"]
    assert [e["rank"] for e in row["gainers"]] == [1, 2, 3, 4]


@pytest.mark.parametrize("changes,mean,sentiment", [
    ([1.0, -1.0], 0.0, "bearish"),
    ([0.1, 0.2, -0.3], 0.0, "bearish"),
    ([0.004, None], 0.0, "bullish"),
])
def test_sentiment_uses_unrounded_mean(spark, changes, mean, sentiment):
    rows = [(f"S{i}", i, 1.0, 0.0, c, 1, at(0)) for i, c in enumerate(changes)]
    if changes == [0.004, None]:
        rows = [("S0", 0, 1.0, 0.0, 0.008, 1, at(0)), ("S1", 1, 1.0, 0.0, None, 1, at(0))]
    row = market.market_summary(spark.createDataFrame(rows, QUOTE), at(1)).first()
    assert row["avg_change_percent"] == mean and row["market_sentiment"] == sentiment


def test_empty_snapshot_has_no_summary(spark):
    assert market.market_summary(spark.createDataFrame([], QUOTE), at(0)).count() == 0


def test_stats_over_seed_rows(spark):
    row = market.market_stats(seed(spark), at(0)).first()
    assert row["total_symbols"] == 4 and row["total_volume"] == 12340
    assert row["avg_change_percent"] == 0.635
    assert row["max_change_percent"] == 5.26 and row["min_change_percent"] == -4.76


def test_latest_quote_tie_and_expiry(spark):
    ticks = spark.createDataFrame([
        ("S", 1, 1.0, 0.0, 0.0, 1, at(0)), ("S", 2, 2.0, 0.0, 0.0, 1, at(0)),   # equal times: id 2 wins
        ("T", 3, 3.0, 0.0, 0.0, 1, at(0)), ("T", 4, 4.0, 0.0, 0.0, 1, at(400)),  # after as_of: ignored
    ], QUOTE)
    latest = {r["symbol"]: r["id"] for r in market.latest_quotes(ticks, at(300)).collect()}
    assert latest == {"S": 2, "T": 3}
    assert market.fresh_quotes(ticks, at(300), ttl=300).count() == 0          # exactly 300 s old: expired
    assert market.fresh_quotes(ticks, at(299), ttl=300).count() == 2
    assert [r["symbol"] for r in market.get_quote(ticks, "s", at(10)).collect()] == ["S"]


def test_board_positions_and_total(spark):
    rows = [(f"S{i:03d}", i, 1.0, 0.0, (i % 7) - 3.0 if i % 5 else None, i, at(0)) for i in range(200)]
    snap = spark.createDataFrame(rows, QUOTE).repartition(13)
    board = market.quote_board(snap).collect()
    want = sorted(rows, key=lambda r: (r[4] is None, -(r[4] or 0), r[0]))
    assert [r["symbol"] for r in sorted(board, key=lambda r: r["position"])] == [r[0] for r in want]
    assert {r["total"] for r in board} == {200}
    top = market.quote_board(snap, limit=15).collect()
    assert sorted(r["position"] for r in top) == list(range(1, 16)) and {r["total"] for r in top} == {200}


def test_position_matches_row_number(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("k"), "id").repartition(11)
    got = with_position(df, [F.col("k"), F.col("id")])
    want = df.withColumn("want", F.row_number().over(Window.orderBy("k", "id")))
    assert got.join(want, ["k", "id"]).filter("position != want").count() == 0


def test_bar_counts_ticks_and_symbols(spark):
    ticks = spark.createDataFrame([
        ("S", 1, 1.0, 0.0, 1.0, 10, at(1)), ("S", 2, 2.0, 0.0, None, 20, at(2)), ("S", 3, 4.0, 0.0, 2.0, 30, at(3)),
    ], QUOTE)
    bar = market.market_bars(ticks).first()
    assert (bar["active_symbols"], bar["distinct_symbols"], bar["total_volume"]) == (3, 1, 60)
    assert bar["avg_market_price"] == pytest.approx(7 / 3, abs=1e-6) and bar["avg_change_percent"] == 1.5


def test_positions_survive_many_partitions(spark):
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = spark.range(300_000).select(
            F.concat(F.lit("S"), F.col("id")).alias("symbol"), "id", F.lit(1.0).alias("price"), F.lit(0.0).alias("change"),
            (F.xxhash64("id") % 1000 / 100.0).alias("change_percent"), F.col("id").alias("volume"),
            F.lit(at(0)).alias("ts"))
        found = market.quote_board(rows).agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
    assert tuple(found) == (300_000, 300_000, 1, 300_000)


def test_bars_take_any_price_and_volume(spark):
    ticks = spark.createDataFrame([
        ("S", 1, 1.00004, 0.0, None, 2**62, at(1)), ("T", 2, 1.00004, 0.0, None, 2**62, at(2)),
        ("S", 3, 1e20, 0.0, None, 1, at(61)), ("S", 4, 1e300, 0.0, None, 1, at(121)),
    ], QUOTE)
    bars = market.market_bars(ticks).orderBy("window_start").collect()
    assert [b["avg_market_price"] for b in bars] == [1.00004, 1e20, 1e300]
    assert [b["total_volume"] for b in bars] == [None, 1, 1]

"""Price alerts: rule registration, replay over ticks, pending rules, checks.

A rule is keyed by (symbol, user). A later request for the same key replaces
the rule, whatever its direction, and every rule expires 24 hours after it is
created. ``above`` fires when a quote's price is at or over the target,
``below`` when it is at or under; other conditions never fire. A quote stays
valid until the symbol's next quote or for 300 seconds, whichever is sooner,
so a rule can fire on a quote that arrived before the rule did.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotewise.operators.market import seconds_before, ts_literal
from quotewise.operators.sequence import DEFAULT_BLOCK_ROWS, block_window, core_rows, framed

# A rule lives this long unless replaced.
RULE_TTL_SECONDS = 24 * 3600
# A quote stays valid this long unless the next quote comes first.
QUOTE_TTL_SECONDS = 300
# Width of the time buckets used to prune the replay join.
BUCKET_SECONDS = 300
FIRING_CONDITIONS = ("above", "below")

RULE_COLUMNS = [
    "alert_id", "alert_key", "user_id", "symbol", "target_price", "condition", "created_at", "alert_end",
]


def _plus_seconds(col: Column, seconds: int) -> Column:
    return col + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests that name a user and a symbol, with the symbol stripped and in upper case."""
    named = requests.filter(F.col("user_id").isNotNull()).withColumn("symbol", F.upper(_strip(F.col("symbol"))))
    return named.filter(F.col("symbol").isNotNull() & (F.col("symbol") != ""))


def register_alerts(requests: DataFrame, ttl: int = RULE_TTL_SECONDS,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The rule table: normalised symbol, ``alert:<symbol>:<user>`` key, validity.

    Requests without a user or with a blank symbol are dropped. Among requests
    of one key, ordered by (created_at, alert_id), a rule ends at the earlier
    of created_at + ttl and the next request's created_at. The next request is
    found on haloed row blocks, so one busy (user, symbol) key does not land
    in a single task.
    """
    keyed = valid_requests(requests).select(
        "alert_id",
        F.concat(F.lit("alert:"), F.col("symbol"), F.lit(":"), F.col("user_id")).alias("alert_key"),
        "user_id",
        "symbol",
        F.col("target_price").cast("double").alias("target_price"),
        "condition",
        "created_at",
    )
    blocks = framed(keyed, "alert_key", ["created_at", "alert_id"], "created_at",
                    preceding=0, following=1, block_rows=block_rows)
    next_created = F.lead("created_at", 1).over(block_window("alert_key"))
    ends = blocks.withColumn(
        "alert_end", F.least(_plus_seconds(F.col("created_at"), ttl), next_created)
    )
    return core_rows(ends).select(*RULE_COLUMNS)


def quote_intervals(ticks: DataFrame, order: Sequence[str] = ("ts", "id"),
                    ttl: int = QUOTE_TTL_SECONDS, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each quote with ``quote_end``: the next quote's time, capped at ts + ttl."""
    blocks = framed(ticks, "symbol", order, order[0], preceding=0, following=1, block_rows=block_rows)
    next_ts = F.lead("ts", 1).over(block_window("symbol"))
    return core_rows(
        blocks.withColumn("quote_end", F.least(_plus_seconds(F.col("ts"), ttl), next_ts))
    ).drop("_row")


def _bucket(col: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(col) / F.lit(seconds * 1_000_000)).cast("long")


def _satisfied(condition: Column, target: Column, price: Column) -> Column:
    return ((condition == "above") & (price >= target)) | ((condition == "below") & (price <= target))


def _buckets_to_search(rules: DataFrame, summary: DataFrame, bucket_seconds: int) -> DataFrame:
    """Each rule with the buckets that can hold its first satisfying quote.

    Only buckets whose highest or lowest price satisfies the rule count. A rule covers all its
    buckets completely except its first and last, and a covered one surely fires it, so the
    first two that count are enough in each day. Rules are repeated per day, never per bucket:
    a day of buckets would make a small rule table hundreds of times larger than Spark expects
    when it decides which side of a join to broadcast.
    """
    per_day = max(24 * 3600 // bucket_seconds, 1)

    def day(bucket: Column) -> Column:
        return F.floor(bucket / F.lit(per_day)).cast("long")

    days = summary.groupBy("symbol", day(F.col("bucket")).alias("_day")).agg(
        F.max("_hi").alias("_day_hi"), F.min("_lo").alias("_day_lo"),
        F.sort_array(F.collect_list(F.struct("bucket", "_hi", "_lo"))).alias("_buckets"))
    first = _bucket(F.col("created_at"), bucket_seconds)
    last = _bucket(F.col("alert_end") - F.expr("INTERVAL 1 MICROSECOND"), bucket_seconds)
    spans = rules.filter(F.col("alert_end") > F.col("created_at")).select(
        "alert_id", "user_id", "symbol", "condition", "target_price", "created_at", "alert_end",
        first.alias("_first"), last.alias("_last"), F.explode(F.sequence(day(first), day(last))).alias("_day"))

    def reached(hi: Column, lo: Column) -> Column:
        return F.when(F.col("condition") == "above", hi >= F.col("target_price")).otherwise(lo <= F.col("target_price"))

    fitting = F.filter("_buckets", lambda b: b["bucket"].between(F.col("_first"), F.col("_last")) & reached(b["_hi"], b["_lo"]))
    return spans.join(days, ["symbol", "_day"]).filter(reached(F.col("_day_hi"), F.col("_day_lo"))).select(
        "alert_id", "user_id", "symbol", "condition", "target_price", "created_at", "alert_end",
        F.explode(F.slice(fitting, 1, 2)["bucket"]).alias("bucket"))


def first_triggers(
    rules: DataFrame,
    ticks: DataFrame,
    quote_ref: Sequence[str] = ("id",),
    order: Sequence[str] = ("ts", "id"),
    bucket_seconds: int = BUCKET_SECONDS,
    quote_ttl: int = QUOTE_TTL_SECONDS,
    until: dt.datetime | str | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Replay rules over ticks: each rule fires once, at the first quote that holds.

    A rule valid over ``[created_at, alert_end)`` and a quote valid over
    ``[ts, quote_end)`` match when the intervals overlap and the price
    satisfies the rule; the rule fires at ``max(ts, created_at)`` on the
    first such quote by ``order``.

    No rule is ever paired with the quotes of its symbol. Time is cut
    into buckets; per (symbol, bucket) the highest and lowest valid price are
    aggregated, and a symbol's summaries of one day form one row. A rule meets
    only the rows of the days it spans and picks buckets there
    (:func:`_buckets_to_search`), which are searched quote by quote, with a
    sparse-table descent (O(log n) per rule) rather than a join.

    With ``until``, only quotes and rules up to that time are read; triggers
    at or before ``until`` are unchanged by that restriction.
    """
    quote_cols = ["symbol", "ts", "price", *quote_ref]
    quote_cols = list(dict.fromkeys(quote_cols + [c for c in order if c not in quote_cols]))
    quotes = ticks.select(*quote_cols)
    live = rules.filter(F.col("condition").isin(*FIRING_CONDITIONS) & F.col("target_price").isNotNull())
    if until is not None:
        quotes = quotes.filter(F.col("ts") <= ts_literal(until))
        live = live.filter(F.col("created_at") <= ts_literal(until))

    valid = quote_intervals(quotes, order, quote_ttl, block_rows).filter(F.col("quote_end") > F.col("ts"))
    # A quote is valid in every bucket its interval touches (at most two, as
    # the interval is no longer than a bucket).
    last_micro = F.col("quote_end") - F.expr("INTERVAL 1 MICROSECOND")
    spans = valid.withColumn(
        "bucket",
        F.explode(F.sequence(_bucket(F.col("ts"), bucket_seconds), _bucket(last_micro, bucket_seconds))),
    )
    summary = spans.groupBy("symbol", "bucket").agg(
        F.max("price").alias("_hi"), F.min("price").alias("_lo")
    )

    chosen = _buckets_to_search(live, summary, bucket_seconds)
    quote_cols = list(dict.fromkeys([*order, *quote_ref]))
    hits = _first_hits(chosen, spans.select("symbol", "bucket", *quote_cols, "price", "quote_end"), order,
                       quote_cols)
    pick = F.struct(*[F.col(c) for c in order], F.col("price").alias("_price"),
                    *[F.col(c).alias(f"_ref_{c}") for c in quote_ref])
    fired = hits.groupBy("alert_id", "user_id", "symbol", "condition", "target_price", "created_at").agg(
        F.min(pick).alias("_q")
    )
    return fired.select(
        "alert_id", "user_id", "symbol", "condition", "target_price",
        F.col("_q._price").alias("current_price"),
        *[F.col(f"_q._ref_{c}").alias(c) for c in quote_ref],
        F.greatest(F.col("_q.ts"), F.col("created_at")).alias("triggered_at"),
    )


#: Rules of one symbol and bucket that are searched in one task.
RULES_PER_TASK = 20_000


def _sparse_table(values: np.ndarray, combine) -> list[np.ndarray]:
    """levels[k][i] = combine of values[i : i + 2**k]."""
    levels = [values]
    k = 1
    while (1 << k) <= len(values):
        prev, half = levels[-1], 1 << (k - 1)
        levels.append(combine(prev[:-half], prev[half:]))
        k += 1
    return levels


def _first_not_failing(levels, values, lo, hi, target, fails):
    """Per query, the first index in [lo, hi) whose value does not fail, else -1.

    Binary lifting over the sparse table: skip a block of 2**k values while
    its extreme still fails, for k from large to small; O(log n) per query.
    """
    pos = lo.copy()
    for k in range(len(levels) - 1, -1, -1):
        step = 1 << k
        can = pos + step <= hi
        extreme = levels[k][np.where(can, pos, 0)]
        pos = np.where(can & fails(extreme, target), pos + step, pos)
    inside = pos < hi
    ok = inside & ~fails(values[np.where(inside, pos, 0)], target)
    return np.where(ok, pos, -1)


def _micros(series: pd.Series) -> np.ndarray:
    return series.to_numpy("datetime64[us]").astype("int64")


def _match_sorted(quote_cols: list[str], out_cols: list[str]):
    """mapInPandas body: rows arrive sorted by (symbol, bucket, kind, order)."""

    def match_group(frame: pd.DataFrame, start: int, stop: int, picks: list, rule_rows: list) -> None:
        kind = frame["_kind"].to_numpy()[start:stop]
        n_quotes = int((kind == 0).sum())
        if n_quotes == 0 or n_quotes == stop - start:
            return
        q0, r0 = start, start + n_quotes
        ts = _micros(frame["ts"].iloc[q0:r0])
        ends = _micros(frame["quote_end"].iloc[q0:r0])
        price = frame["price"].to_numpy("float64")[q0:r0]
        created = _micros(frame["created_at"].iloc[r0:stop])
        alert_end = _micros(frame["alert_end"].iloc[r0:stop])
        target = frame["target_price"].to_numpy("float64")[r0:stop]
        above = (frame["condition"].to_numpy()[r0:stop] == "above")
        # Quote ends never decrease along a symbol's quotes, so the quotes a
        # rule can see form one range: valid after created_at, started before alert_end.
        lo = np.searchsorted(ends, created, side="right")
        hi = np.searchsorted(ts, alert_end, side="left")
        first = np.full(stop - r0, -1)
        if above.any():
            first[above] = _first_not_failing(_sparse_table(price, np.maximum), price, lo[above], hi[above],
                                              target[above], lambda v, t: v < t)
        if (~above).any():
            first[~above] = _first_not_failing(_sparse_table(price, np.minimum), price, lo[~above], hi[~above],
                                               target[~above], lambda v, t: v > t)
        found = np.flatnonzero(first >= 0)
        picks.append(q0 + first[found])
        rule_rows.append(r0 + found)

    def run(batches):
        pending = None
        for batch in batches:
            frame = batch if pending is None else pd.concat([pending, batch], ignore_index=True)
            keys = (frame["symbol"].astype(str) + "\x00" + frame["bucket"].astype(str)
                    + "\x00" + frame["_part"].astype(str)).to_numpy()
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            starts = np.concatenate([[0], cuts])
            stops = np.concatenate([cuts, [len(frame)]])
            # The last group may continue in the next batch.
            pending = frame.iloc[starts[-1]:].reset_index(drop=True)
            yield emit(frame, starts[:-1], stops[:-1])
        if pending is not None and len(pending):
            yield emit(pending, np.array([0]), np.array([len(pending)]))

    def emit(frame: pd.DataFrame, starts, stops) -> pd.DataFrame:
        picks, rule_rows = [], []
        for start, stop in zip(starts, stops):
            match_group(frame, int(start), int(stop), picks, rule_rows)
        q_idx = np.concatenate(picks) if picks else np.array([], dtype=int)
        r_idx = np.concatenate(rule_rows) if rule_rows else np.array([], dtype=int)
        rules = frame.iloc[r_idx][["alert_id", "user_id", "symbol", "condition", "target_price", "created_at"]]
        quotes = frame.iloc[q_idx][[*quote_cols, "price"]]
        return pd.concat([rules.reset_index(drop=True), quotes.reset_index(drop=True)], axis=1)[out_cols]

    return run


def _first_hits(chosen: DataFrame, spans: DataFrame, order: Sequence[str], quote_cols: list[str]) -> DataFrame:
    """For every (rule, bucket) pair chosen, the rule's first satisfying quote in the bucket.

    Only quotes of buckets some rule needs are kept. A bucket with many rules
    is cut into parts, each with a share of the rules and all of the bucket's
    quotes. Rules and quotes are hash-partitioned by (symbol, bucket, part) and sorted, and one pandas pass per partition searches each
    bucket with a sparse-table descent: O(log n) per rule, and no rule is
    ever paired with the quotes of its bucket.
    """
    needed = chosen.groupBy("symbol", "bucket").agg(F.ceil(F.count(F.lit(1)) / RULES_PER_TASK).alias("_parts"))
    rules = chosen.join(needed, ["symbol", "bucket"]).withColumn("_part", F.pmod(F.xxhash64("alert_id"), "_parts"))
    quotes = spans.join(needed, ["symbol", "bucket"]).withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))

    def with_zeros(df: DataFrame, other: DataFrame) -> DataFrame:
        """Whole-number columns that only ``other`` has, as zeros: pandas would turn ids beside nulls into doubles."""
        missing = [f.name for f in other.schema.fields if f.dataType == T.LongType() and f.name not in df.columns]
        return df.withColumns({c: F.lit(0).cast("long") for c in missing})

    tagged = with_zeros(quotes, rules).withColumn("_kind", F.lit(0)).unionByName(
        with_zeros(rules, quotes).withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    fields = {f.name: f for f in tagged.schema.fields}
    out_cols = ["alert_id", "user_id", "symbol", "condition", "target_price", "created_at", *quote_cols, "price"]
    out = T.StructType([fields[c] for c in out_cols])
    ordered = tagged.repartition("symbol", "bucket", "_part").sortWithinPartitions(
        "symbol", "bucket", "_part", "_kind", *order)
    return ordered.mapInPandas(_match_sorted(quote_cols, out_cols), out)


def recent_requests(requests: DataFrame, as_of: dt.datetime | str, ttl: int = RULE_TTL_SECONDS) -> DataFrame:
    """Requests whose rules can still live at ``as_of``, and later ones, which may replace them."""
    return requests.filter(F.col("created_at") > seconds_before(as_of, ttl))


def recent_ticks(ticks: DataFrame, as_of: dt.datetime | str, ttl: int = RULE_TTL_SECONDS,
                 quote_ttl: int = QUOTE_TTL_SECONDS) -> DataFrame:
    """Ticks that can have fired a rule that lives at ``as_of``: those still valid when the oldest such rule began."""
    return ticks.filter(F.col("ts") > seconds_before(as_of, ttl + quote_ttl))


def pending_alerts(rules: DataFrame, triggers: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Rules live at ``as_of`` (created, not replaced or expired) and not yet fired."""
    at = ts_literal(as_of)
    live = rules.filter((F.col("created_at") <= at) & (at < F.col("alert_end")))
    fired = triggers.filter(F.col("triggered_at") <= at).select("alert_id")
    return live.join(fired, "alert_id", "left_anti").select(*RULE_COLUMNS)


def alert_check(
    rules: DataFrame,
    triggers: DataFrame,
    snapshot: DataFrame,
    as_of: dt.datetime | str,
) -> tuple[DataFrame, DataFrame]:
    """One monitor cycle at ``as_of``.

    Waiting rules are those live at ``as_of`` that had not fired strictly
    before it. Each waiting rule whose symbol has a fresh quote satisfying it
    yields one ``alert`` message for its user. Returns ``(messages,
    still_waiting)``: the waiting set with the fired rules removed.
    """
    at = ts_literal(as_of)
    live = rules.filter((F.col("created_at") <= at) & (at < F.col("alert_end")))
    fired_before = triggers.filter(F.col("triggered_at") < at).select("alert_id")
    waiting = live.join(fired_before, "alert_id", "left_anti")
    quotes = snapshot.select(F.col("symbol").alias("_qsym"), F.col("price").alias("current_price"))
    hits = waiting.join(quotes, F.col("symbol") == F.col("_qsym")).filter(
        F.col("condition").isin(*FIRING_CONDITIONS)
        & _satisfied(F.col("condition"), F.col("target_price"), F.col("current_price"))
    )
    messages = hits.select(
        F.lit("alert").alias("type"),
        "alert_id", "user_id", "symbol", "current_price", "target_price", "condition",
        at.alias("timestamp"),
    )
    still_waiting = waiting.join(messages.select("alert_id"), "alert_id", "left_anti").select(*RULE_COLUMNS)
    return messages, still_waiting


def alert_outcomes(rules: DataFrame, triggers: DataFrame, as_of: dt.datetime | str,
                   ttl: int = RULE_TTL_SECONDS) -> DataFrame:
    """Every rule created by ``as_of`` as fired, replaced, expired or pending."""
    at = ts_literal(as_of)
    created = rules.filter(F.col("created_at") <= at)
    fired = triggers.filter(F.col("triggered_at") <= at).select("alert_id", "triggered_at")
    joined = created.join(fired, "alert_id", "left")
    status = (
        F.when(F.col("triggered_at").isNotNull(), F.lit("fired"))
        .when((F.col("alert_end") <= at) & (F.col("alert_end") < _plus_seconds(F.col("created_at"), ttl)),
              F.lit("replaced"))
        .when(F.col("alert_end") <= at, F.lit("expired"))
        .otherwise(F.lit("pending"))
    )
    return joined.select(
        "alert_id", "user_id", "symbol", "condition", status.alias("status"), "triggered_at", "alert_end"
    )


def retained_alerts(rules: DataFrame, triggers: DataFrame, as_of: dt.datetime | str, days: int = 1) -> DataFrame:
    """Rules kept by retention: never fired, or fired no more than ``days`` ago."""
    at = ts_literal(as_of)
    created = rules.filter(F.col("created_at") <= at)
    fired = triggers.select("alert_id", "triggered_at")
    joined = created.join(fired, "alert_id", "left")
    cutoff = seconds_before(as_of, days * 86400)
    return joined.filter(F.col("triggered_at").isNull() | (F.col("triggered_at") >= cutoff))

"""Keyed state of the alert stream: each symbol's waiting rules, by target price.

Waiting rules lie in price bands of about 1 %. A micro-batch loads only the bands
that its prices reach and orders them in two heaps, so a tick touches the rules it
fires and no others. A rule also has an entry under its user, which a later
request replaces. Rules that expired unfired are removed by a daily timer.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from quotewise.operators.alerts import QUOTE_TTL_SECONDS, RULE_TTL_SECONDS

MICROS = 1_000_000
RULE_LIFE = RULE_TTL_SECONDS * MICROS
QUOTE_LIFE = QUOTE_TTL_SECONDS * MICROS
DAY_MILLIS = 24 * 3600 * 1_000

#: One tick (``price``), rule request (``alert_id``) or end mark (neither) of a symbol. Times are in microseconds.
EVENT = {"kind": "string", "at": "long", "clock": "long", "partition": "long", "offset": "long", "price": "double",
         "alert_id": "long", "user_id": "string", "condition": "string", "target_price": "double"}
#: The fields of a tick, in the order of its tuple, with their types in pandas; and those of a request.
TICK = {"at": "int64", "price": "float64", "partition": "int64", "offset": "int64"}
REQUEST = ["at", "alert_id", "user_id", "condition", "target_price"]
FIRED = {"alert_id": "long", "user_id": "string", "symbol": "string", "condition": "string", "target_price": "double",
         "current_price": "double", "partition": "long", "offset": "long", "triggered_at": "long"}
FIRED_TYPES = ", ".join(f"{c} {t}" for c, t in FIRED.items())
BOOK = ("quote array<double>, quote_place array<long>, clock_partition array<long>, clock_time array<long>, above array<long>, below array<long>, "
        "release_timer long, expiry_timer long, " + ", ".join(f"{c} array<{t}>" for c, t in EVENT.items()))
BAND = "target_price array<double>, alert_id array<long>, user_id array<string>, created_at array<long>"


def band(price: float) -> int:
    """The number of a price's band; bands ascend with the price."""
    return math.floor(100 * math.log(min(max(price, 1e-9), 1e12)))


class AlertRules(StatefulProcessor):
    """Fires each rule at most once, at the first moment that a valid quote satisfies it.

    Events wait until the broker clocks of the symbol's topic partitions have
    passed them by ``hold``, or until the symbol has been silent for ``idle``, and are then
    replayed in time order. Ticks far outnumber requests, so they are kept as plain tuples.
    """

    def __init__(self, hold_seconds: int, idle_seconds: int):
        self.hold = hold_seconds * MICROS
        self.idle = idle_seconds * 1_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.book = handle.getValueState("book", BOOK)
        self.users = handle.getMapState("users", "user_id string", "alert_id long, created_at long")
        self.bands = handle.getMapState("bands", "above boolean, band long", BAND)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(list(rows), ignore_index=True)
        book = self.read_book()
        ended = (arrived["kind"] == "end").any()
        ticks = arrived[arrived["kind"] == "tick"]
        for partition, clock in ticks.groupby("partition")["clock"].max().items():
            book["clocks"][int(partition)] = max(int(clock), book["clocks"].get(int(partition), 0))
        requests = arrived.loc[arrived["kind"] == "request", REQUEST]
        book["ticks"] += ticks[list(TICK)].astype(TICK).itertuples(index=False, name=None)
        book["requests"] += requests.astype(object).where(requests.notna(), None).to_dict("records")
        before = math.inf if ended else min(book["clocks"].values(), default=-math.inf) - self.hold
        yield from self.advance(key, book, before, timerValues.getCurrentProcessingTimeInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        book, expired = self.read_book(), expiredTimerInfo.getExpiryTimeInMs()
        if expired == book["expiry_timer"]:
            book["expiry_timer"] = None
            self.drop_expired(book)
        before = -math.inf
        if expired == book["release_timer"]:
            book["release_timer"], before = None, math.inf
        yield from self.advance(key, book, before, timerValues.getCurrentProcessingTimeInMs())

    def read_book(self) -> dict:
        held = self.book.get()
        if not held:
            return {"quote": None, "clocks": {}, "above": set(), "below": set(), "release_timer": None, "expiry_timer": None,
                    "ticks": [], "requests": []}
        quote, place, partitions, clocks, above, below, release, expiry, *columns = held
        events = [dict(zip(EVENT, values, strict=True)) for values in zip(*columns, strict=True)]
        return {"quote": (int(place[0]), quote[0], place[1], place[2]) if place else None, "clocks": dict(zip(partitions, clocks, strict=True)),
                "above": set(above), "below": set(below), "release_timer": release, "expiry_timer": expiry,
                "ticks": [tuple(e[c] for c in TICK) for e in events if e["kind"] == "tick"],
                "requests": [{c: e[c] for c in REQUEST} for e in events if e["kind"] == "request"]}

    def write_book(self, book: dict, now: int) -> None:
        """Store the book; its timers run while events wait for release or rules for their expiry."""
        if book["release_timer"] is not None:
            self.handle.deleteTimer(book["release_timer"])
        events = [{"kind": "tick", **dict(zip(TICK, tick, strict=True))} for tick in book["ticks"]]
        events += [{"kind": "request", **request} for request in book["requests"]]
        book["release_timer"] = now + self.idle if events else None
        if book["release_timer"] is not None:
            self.handle.registerTimer(book["release_timer"])
        if book["expiry_timer"] is None and (book["above"] or book["below"]):
            book["expiry_timer"] = now + DAY_MILLIS
            self.handle.registerTimer(book["expiry_timer"])
        quote = book["quote"]
        whole = {c for c, t in EVENT.items() if t == "long"}
        columns = ([None if e.get(c) is None else int(e[c]) if c in whole else e[c] for e in events] for c in EVENT)
        self.book.update(([quote[1]] if quote else [], [quote[0], quote[2], quote[3]] if quote else [], list(book["clocks"]),
                          list(book["clocks"].values()), sorted(book["above"]), sorted(book["below"]), book["release_timer"],
                          book["expiry_timer"], *columns))

    def advance(self, key, book: dict, before: float, now: int) -> Iterator[pd.DataFrame]:
        ticks, requests = [t for t in book["ticks"] if t[0] < before], [e for e in book["requests"] if e["at"] < before]
        book["ticks"] = [t for t in book["ticks"] if t[0] >= before]
        book["requests"] = [e for e in book["requests"] if e["at"] >= before]
        fired = self.replay(book, ticks, requests) if ticks or requests else []
        self.write_book(book, now)
        if fired:
            yield pd.DataFrame(fired).assign(symbol=key[0])[list(FIRED)]

    def replay(self, book: dict, ticks: list[tuple], requests: list[dict]) -> list[dict]:
        """Run events in time order; at one moment, requests take effect first and only the last tick counts."""
        asked: dict[int, dict] = defaultdict(dict)
        for request in sorted(requests, key=lambda e: (e["at"], e["alert_id"])):
            asked[int(request["at"])][request["user_id"]] = request
        last = {tick[0]: tick for tick in sorted(ticks, key=itemgetter(0, 2, 3))}
        prices = [tick[1] for tick in ticks]
        heaps = {True: self.take_bands(book, True, max(prices, default=None)), False: self.take_bands(book, False, min(prices, default=None))}
        # Each user's rule and its time, or None; stored once, after the last event.
        latest: dict[str, tuple[int, int] | None] = {}
        changed: set[str] = set()
        fired = []

        def waits(alert_id: int, user: str, created: int, at: int) -> bool:
            if user not in latest:
                latest[user] = self.users.getValue((user,)) if self.users.containsKey((user,)) else None
            return latest[user] is not None and latest[user][0] == alert_id and at < created + RULE_LIFE

        def fire(above: bool, target: float, alert_id: int, user: str, at: int, quote: tuple) -> None:
            latest[user] = None
            changed.add(user)
            fired.append({"alert_id": alert_id, "user_id": user, "condition": "above" if above else "below", "target_price": target,
                          "current_price": quote[1], "partition": quote[2], "offset": quote[3], "triggered_at": at})

        for at in sorted(last.keys() | asked.keys()):
            tick = last.get(at)
            if tick and (book["quote"] is None or at >= book["quote"][0]):
                book["quote"] = tick
            quote = tick or book["quote"]
            for user, request in asked[at].items() if at in asked else ():
                alert_id, target, above = int(request["alert_id"]), request["target_price"], request["condition"] == "above"
                latest[user] = (alert_id, at)
                changed.add(user)
                if target is None or request["condition"] not in ("above", "below"):
                    continue
                satisfied = quote and (quote[1] >= target if above else quote[1] <= target)
                if satisfied and at < quote[0] + QUOTE_LIFE:
                    fire(above, target, alert_id, user, max(at, quote[0]), quote)
                else:
                    heapq.heappush(heaps[above], (target if above else -target, alert_id, user, at))
            for above, heap in heaps.items() if tick else ():
                reached = quote[1] if above else -quote[1]
                while heap and heap[0][0] <= reached:
                    target, alert_id, user, created = heapq.heappop(heap)
                    if waits(alert_id, user, created, at):
                        fire(above, target if above else -target, alert_id, user, max(at, created), quote)
        for above, heap in heaps.items():
            self.put_back(book, above, heap)
        for user in changed:
            if latest[user]:
                self.users.updateValue((user,), latest[user])
            else:
                self.users.removeKey((user,))
        return fired

    def take_bands(self, book: dict, above: bool, price: float | None) -> list[tuple]:
        """Take the rules that a price can reach out of their bands, as a heap."""
        name = "above" if above else "below"
        reached = [b for b in book[name] if price is not None and (b <= band(price) if above else b >= band(price))]
        heap = []
        for number in reached:
            targets, *rest = self.bands.getValue((above, number))
            heap += zip([t if above else -t for t in targets], *rest, strict=True)
            self.bands.removeKey((above, number))
            book[name].discard(number)
        heapq.heapify(heap)
        return heap

    def put_back(self, book: dict, above: bool, rules: list[tuple]) -> None:
        name, grouped = "above" if above else "below", defaultdict(list)
        for key, *rest in rules:
            target = key if above else -key
            grouped[band(target)].append((target, *rest))
        for number, members in grouped.items():
            if number in book[name]:
                members += zip(*self.bands.getValue((above, number)), strict=True)
            self.bands.updateValue((above, number), tuple(list(column) for column in zip(*members, strict=True)))
            book[name].add(number)

    def drop_expired(self, book: dict) -> None:
        """Remove rules whose life has ended by the symbol's own clock, or by its last quote."""
        now = max([*book["clocks"].values(), book["quote"][0] if book["quote"] else 0])
        for above, name in ((True, "above"), (False, "below")):
            for number in sorted(book[name]):
                members = list(zip(*self.bands.getValue((above, number)), strict=True))
                self.bands.removeKey((above, number))
                book[name].discard(number)
                self.put_back(book, above, [(t if above else -t, a, u, c) for t, a, u, c in members if c + RULE_LIFE > now])
        for (user,), (_, created) in list(self.users.iterator()):
            if created + RULE_LIFE <= now:
                self.users.removeKey((user,))

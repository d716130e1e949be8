"""The replay of the alert stream's events, on a stand-in for Spark's keyed state."""

from quotewise.streaming.alert_rules import MICROS, RULE_LIFE, AlertRules


class Entries(dict):
    """A map state in memory that counts its writes."""

    writes = 0

    def containsKey(self, key):
        return key in self

    def getValue(self, key):
        return self[key]

    def updateValue(self, key, value):
        self.writes += 1
        self[key] = value

    def removeKey(self, key):
        self.pop(key, None)


def _rules():
    rules = AlertRules(30, 30)
    rules.users, rules.bands = Entries(), Entries()
    return rules


def _request(at, alert_id, user, target, condition="above"):
    return {"at": at * MICROS, "alert_id": alert_id, "user_id": user, "condition": condition, "target_price": target}


def _tick(at, price, offset, partition=0):
    return (at * MICROS, price, partition, offset)


def _fired(found):
    return [(f["alert_id"], f["offset"], f["triggered_at"] // MICROS) for f in found]


def test_each_user_is_stored_once_however_many_requests_came():
    rules, book = _rules(), {"quote": None, "above": set(), "below": set()}
    asked = [_request(i, i, "u1", 10.0) for i in range(1, 50)] + [_request(5, 100, "u2", 3.0)]
    assert _fired(rules.replay(book, [_tick(60, 5.0, 1)], asked)) == [(100, 1, 60)]
    assert rules.users == {("u1",): (49, 49 * MICROS)} and rules.users.writes == 1
    assert _fired(rules.replay(book, [_tick(70, 11.0, 2), _tick(80, 12.0, 3)], [])) == [(49, 2, 70)]
    assert not rules.users


def test_last_tick_of_a_moment_counts_and_requests_come_first():
    rules, book = _rules(), {"quote": None, "above": set(), "below": set()}
    ticks = [_tick(10, 9.0, 5, partition=1), _tick(10, 20.0, 7), _tick(11, 10.0, 8)]
    asked = [_request(10, 1, "u1", 10.0), _request(10, 2, "u2", 9.0, "below"), _request(11, 3, "u3", None), _request(12, 4, "u4", 10.0)]
    assert _fired(rules.replay(book, ticks, asked)) == [(2, 5, 10), (1, 8, 11), (4, 8, 12)]
    assert set(rules.users) == {("u3",)}
    late = _tick(12 + RULE_LIFE // MICROS, 50.0, 9)
    assert rules.replay(book, [late], []) == []

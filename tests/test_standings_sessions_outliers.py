"""Daily leaderboards, session attribution and outlier readings on small rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from streamtally.operators import clicks as C
from streamtally.operators import weather as W

NOON = dt.datetime(2025, 3, 3, 12)


def _clicks(spark, clicks):
    rows = [(0, i, key, NOON + dt.timedelta(days=day)) for i, (key, day) in enumerate(clicks)]
    return spark.createDataFrame(rows, "partition int, offset long, key string, timestamp timestamp")


def test_boards_equal_a_recount_of_every_day(spark):
    draw = random.Random(3)
    # Users come and go, and days 2 and 5 have no clicks at all.
    clicks = [(draw.choice("abcdefgh"), draw.choice([0, 1, 3, 4, 6])) for _ in range(60)] + [("", 4), (None, 5)]
    want, before = [], {}
    for day in sorted({d for k, d in clicks if k is not None}):
        counts = Counter(k for k, d in clicks if k is not None and d <= day)
        board = sorted(counts.items(), key=lambda kn: (-kn[1], kn[0]))[:3]
        ranks = {k: i for i, (k, _) in enumerate(board, 1)}
        want += [((NOON + dt.timedelta(days=day)).date(), ranks[k], k, n, before.get(k)) for k, n in board]
        before = ranks
    assert sorted(map(tuple, C.daily_leaderboards(_clicks(spark, clicks), 3).collect()), key=lambda r: r[:2]) == want


def test_boards_of_no_clicks_and_no_places(spark):
    assert C.daily_leaderboards(_clicks(spark, [(None, 0)])).count() == 0
    assert C.daily_leaderboards(_clicks(spark, [("a", 0)]), 0).count() == 0
    with pytest.raises(ValueError):
        C.daily_leaderboards(_clicks(spark, [("a", 0)]), -1)


@pytest.mark.parametrize("slices", [0, 1, 5])
def test_sessions_are_the_last_seen_within_the_timeout(spark, slices):
    def at(minutes):
        return NOON + dt.timedelta(minutes=minutes)

    log = spark.createDataFrame(
        [(1, "a", at(0), "S1"), (2, "a", at(0), "S2"), (3, "a", at(1), None), (4, "b", at(2), "S4"), (5, "a", at(90), "S5")],
        "id long, user_id string, click_timestamp timestamp_ntz, session_id string",
    )
    clicks = [("a", at(0)), ("a", at(30)), ("a", at(31)), ("a", at(89)), ("A", at(3)), ("b", at(1)), ("b", at(2)), (None, at(3)), ("a", None)]
    events = spark.createDataFrame(
        [(0, i, key, time) for i, (key, time) in enumerate(clicks)], "partition int, offset long, record_key string, event_time timestamp_ntz"
    )
    got = {r.offset: (r.session_id, r.seen_at) for r in C.click_sessions(events, log, slices=slices).collect()}
    none = (None, None)
    assert got == {0: ("S2", at(0)), 1: ("S2", at(0)), 2: none, 3: none, 4: none, 5: none, 6: ("S4", at(2))}


def test_sessions_equal_a_search_of_the_whole_log(spark):
    draw = random.Random(5)

    def time():
        return dt.datetime(1969, 12, 31, 22) + dt.timedelta(minutes=draw.randrange(240), microseconds=draw.choice([0, 0, 1]))

    log = [(i, draw.choice("ab"), time(), draw.choice(["S", "T", None])) for i in range(40)]
    clicks = [(0, i, draw.choice("abc"), time()) for i in range(200)]
    events = spark.createDataFrame(clicks, "partition int, offset long, record_key string, event_time timestamp_ntz")
    logged = spark.createDataFrame(log, "id long, user_id string, click_timestamp timestamp_ntz, session_id string")
    for minutes in (0, 7, 30, 600):
        want = {}
        for _, i, user, at in clicks:
            good = [(t, n, s) for n, u, t, s in log if u == user and s and t <= at <= t + dt.timedelta(minutes=minutes)]
            want[i] = (max(good)[2], max(good)[0]) if good else (None, None)
        found = C.click_sessions(events, logged, minutes)
        assert {r.offset: (r.session_id, r.seen_at) for r in found.collect()} == want
        plan = found._jdf.queryExecution().toString().partition("== Physical Plan ==")[2]
        assert plan.count("hashpartitioning(user_key") == plan.count("Exchange ") > 0


def test_outliers_lie_beyond_the_median_distance(spark):
    temps = {"steady": [20.0, 20.0, 20.0, 20.5], "wide": [10.0, 12.0, 14.0, 16.0, 100.0, float("nan")], "broken": [float("inf")]}
    rows = [(0, 10 * s + i, name, NOON, t) for s, (name, values) in enumerate(temps.items()) for i, t in enumerate(values)]
    readings = spark.createDataFrame(rows, "partition int, offset long, station string, record_time timestamp, temp_c double")
    got = {r.offset: (r.station, r.usual_c, r.spread_c) for r in W.station_outliers(readings).collect()}
    assert got == {3: ("steady", 20.0, 0.0), 14: ("wide", 14.0, 2.0), 15: ("wide", 14.0, 2.0), 20: ("broken", None, None)}

"""Operators on small hand-built inputs with known outcomes.

All records below are made up for the tests: station lines, click bodies and
count updates chosen to hit each rule (thresholds, rounding, rejects,
lateness, ordering and upsert versions).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamtally.functions.clickjson import with_click_fields
from streamtally.operators import clicklog as L
from streamtally.operators import clicks as C
from streamtally.operators import serving as S
from streamtally.operators import weather as W
from streamtally.sources.envelope import ENVELOPE

EPOCH_2024 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def envelope(spark, rows):
    """Envelope rows (key, value, offset, ms after 2024-01-01 UTC) on partition 0."""
    data = [(k, v, 0, o, EPOCH_2024 + dt.timedelta(milliseconds=ms)) for k, v, o, ms in rows]
    return spark.createDataFrame(data, ENVELOPE)


# Sensor lines made up for the test, one per rule of the weather job.
WEATHER_LINES = [
    "A,25.3,60",
    "A,35.0,50",
    "A,40.0,45",
    "B,30.0,70",
    "B,31.25,61",
    "C,30.02,10",
    "C,30.02,10",
    "C,30.07,10",
    "D, 35 ,40,extra",
    " D,3.5e1,40",
    ",35,40",
    "E,35",
    "E,35,",
    "E,abc,50",
    "E,NaN,50",
    "E,inf,50",
    "",
    None,
    "F,35,wet",
    "G,35,,x",
    "A,50,wet",
    "H,35,150",
    "I,Infinity,50",
    "J,35,NaN",
]


@pytest.fixture()
def weather_feed(spark):
    rows = [(None, v, i, i * 1000) for i, v in enumerate(WEATHER_LINES)]
    return envelope(spark, rows + [rows[1]])  # the last row re-delivers offset 1


def test_station_reports(weather_feed):
    got = {r.station: r.report for r in W.station_report_batch(weather_feed).collect()}
    assert got == {
        "": " : Température Moyenne = 95.0°F, Humidité Moyenne = 40.0%",
        " D": " D : Température Moyenne = 95.0°F, Humidité Moyenne = 40.0%",
        "A": "A : Température Moyenne = 99.5°F, Humidité Moyenne = 47.5%",
        "B": "B : Température Moyenne = 88.3°F, Humidité Moyenne = 61.0%",
        "C": "C : Température Moyenne = 86.0°F, Humidité Moyenne = 10.0%",
        "D": "D : Température Moyenne = 95.0°F, Humidité Moyenne = 40.0%",
        "F": "F : Aucune donnée",
        "G": "G : Aucune donnée",
        "H": "H : Température Moyenne = 95.0°F, Humidité Moyenne = 150.0%",
        "I": "I : Température Moyenne = Infinity°F, Humidité Moyenne = 50.0%",
        "J": "J : Température Moyenne = 95.0°F, Humidité Moyenne = NaN%",
    }


def test_station_totals_skip_bad_humidity(weather_feed):
    totals = {r.station: r for r in W.station_totals(W.station_sums(W.hot_readings_of_feed(weather_feed))).collect()}
    assert totals["A"].n == 2 and totals["A"].sum_temp_f == pytest.approx(199.0)
    assert totals["F"].n == 0 and totals["F"].sum_temp_f == 0.0
    assert totals["I"].sum_temp_f == float("inf")


def test_rejected_readings(weather_feed):
    got = {r.offset: r.reason for r in W.rejected_readings(weather_feed).distinct().collect()}
    assert got == {
        11: "too_few_fields",
        12: "too_few_fields",
        13: "bad_temperature",
        15: "bad_temperature",
        16: "too_few_fields",
        17: "null_value",
        18: "bad_humidity",
        19: "bad_humidity",
        20: "bad_humidity",
    }


def test_number_spellings(spark):
    from streamtally.functions.numbers import parse_number

    cases = {
        " 35 ": 35.0, "35d": 35.0, "35F": 35.0, "3.5e1": 35.0, "0x1p5": 32.0, "0x1.8p1": 3.0, "+3": 3.0,
        "1.": 1.0, ".5": 0.5, "\t35": 35.0, "-Infinity": float("-inf"), "+NaN": None,
        "inf": None, "nan": None, "+INF": None, "65%": None, "": None, "-": None, "1e": None, "1_000": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", parse_number(F.col("t")).alias("v")).collect()}
    for text, want in cases.items():
        if text == "+NaN":
            assert got[text] != got[text]  # NaN
        elif want is None:
            assert got[text] is None, text
        else:
            assert got[text] == want, text


def test_fahrenheit_rounding(spark):
    df = spark.createDataFrame([(31.25,), (30.02,), (30.07,), (float("inf"),)], "c double")
    got = [r.f for r in df.select(W.to_fahrenheit(F.col("c")).alias("f")).collect()]
    assert got == [88.3, 86.0, 86.1, float("inf")]


def _click(user, ts, action="click"):
    return '{"userId":"%s","action":"%s","timestamp":%s}' % (user, action, ts)


# Click records made up for the test: offsets in arrival order, times in ms.
CLICKS = [
    ("a", _click("a", "[2024,1,1,1,0,10]"), 0, 10_000),
    ("a", _click("a", "[2024,1,1,1,0,59]"), 1, 59_999),
    ("b", _click("b", "[2024,1,1,1,0,30]"), 2, 30_000),
    ("b", _click("b", "[2024,1,1,1,1]"), 3, 60_000),
    ("a", _click("a", "[2024,1,1,1,0,20]"), 4, 20_000),
    (None, _click("n", "[2024,1,1,1,1,5]"), 5, 65_000),
    ("c", _click("z", '"2024-01-01T05:00:00"', "view"), 6, 70_000),
    ("a", _click("a", "[2024,1,1,1,2,5]"), 7, 125_000),
    ("b", _click("b", "[2024,1,1,1,1,59]"), 8, 119_999),
]


@pytest.fixture()
def click_feed(spark):
    return envelope(spark, CLICKS + [CLICKS[3], ("d", "{bad", 9, 1_000), ("d", None, 10, 1_000)])


def test_click_counts(click_feed):
    counted = C.counted_records(click_feed)
    users = {r.user_key: r.click_count for r in C.user_click_counts(counted).collect()}
    assert users == {"a": 4, "b": 3, "c": 1}
    assert [r.click_count for r in C.global_click_count(counted).collect()] == [9]
    got = {r.count_key: r.count_value for r in C.click_counts(C.window_tallies(C.with_lateness(counted))).collect()}
    assert got == {
        "a": 4, "b": 3, "c": 1, "global": 9,
        "a-window-1704067200000-1704067260000": 2,
        "a-window-1704067320000-1704067380000": 1,
        "b-window-1704067200000-1704067260000": 1,
        "b-window-1704067260000-1704067320000": 1,
        "c-window-1704067260000-1704067320000": 1,
    }


def test_late_clicks(click_feed):
    late = C.late_clicks(C.with_lateness(C.counted_records(click_feed))).collect()
    assert sorted(r.offset for r in late) == [4, 8]


def test_late_clicks_when_partitions_are_sliced(click_feed):
    counted = C.counted_records(click_feed)
    late = C.late_clicks(C.with_lateness(counted, slices=2)).collect()
    assert sorted(r.offset for r in late) == [4, 8]


def test_click_rejects(click_feed):
    got = {r.offset: r.reason for r in C.click_rejects(click_feed).collect()}
    assert got == {9: "corrupt", 10: "null_value"}


def test_serving_reads_of_counts(spark, click_feed):
    counts = C.click_counts(C.window_tallies(C.with_lateness(C.counted_records(click_feed))))
    serving = counts.select("count_key", "count_value", F.localtimestamp().alias("last_updated"))
    assert S.click_summary(serving).first().asDict() == {
        "total_clicks": 9, "total_users": 3, "avg_clicks_per_user": pytest.approx(8 / 3)
    }
    assert S.click_summary(serving, with_windows=True).first().asDict() == {
        "total_clicks": 9, "total_users": 8, "avg_clicks_per_user": pytest.approx(1.75)
    }
    top = [(r.user_id, r.click_count, r.total_users) for r in S.leaderboard(serving, 3).orderBy("rank").collect()]
    assert top == [("a", 4, 3), ("b", 3, 3), ("c", 1, 3)]
    top_w = [(r.user_id, r.click_count) for r in S.leaderboard(serving, 3, with_windows=True).orderBy("rank").collect()]
    assert top_w == [("a", 4), ("b", 3), ("a-window-1704067200000-1704067260000", 2)]
    empty = serving.where("false")
    assert S.click_summary(empty).first().asDict() == {"total_clicks": 0, "total_users": 0, "avg_clicks_per_user": 0.0}
    with pytest.raises(ValueError):
        S.leaderboard(serving, -1)


def test_json_decoding(spark):
    # Click bodies made up for the test, including broken ones.
    bodies = [
        '{"userId":"a","action":"click","timestamp":[2024,1,1,0,0,5,123456789]}',
        '{"userId":"a","timestamp":[2024,1,1,0,1]}',
        '{"userId":"a","timestamp":"2024-01-01T00:00:05.123","x":1}',
        "{}",
        "{bad",
        None,
        "null",
        "[1,2]",
        '{"userId":"a","timestamp":"[2024,1,1]"}',
        '{"userId":"a","timestamp":[2024,2,30]}',
        '{"userId":"a","timestamp":123}',
        "{'userId':'a'}",
        '{"userId":"a","timestamp":[2024,99999999999,1]}',
        '{"userId":"a","timestamp":[2024,1,1,0,0,0,0,0]}',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, value string")
    got = {r.i: (r.click_ok, r.click_user, r.click_action, r.click_time) for r in with_click_fields(df).collect()}
    assert got[0] == (True, "a", "click", dt.datetime(2024, 1, 1, 0, 0, 5, 123456))
    assert got[1] == (True, "a", None, dt.datetime(2024, 1, 1, 0, 1))
    assert got[2] == (True, "a", None, dt.datetime(2024, 1, 1, 0, 0, 5, 123000))
    assert got[3] == (True, None, None, None)
    for i in range(4, len(bodies)):
        assert got[i][0] is False, bodies[i]


# Count updates made up for the test.
UPDATES = [
    ("a", '{"key":"a","count":1,"lastUpdated":"2024-01-01T00:00:01"}', 0, 1_000),
    ("global", '{"key":"global","count":1,"lastUpdated":"2024-01-01T00:00:01"}', 1, 1_000),
    ("a", '{"key":"a","count":3,"lastUpdated":"2024-01-01T00:00:02"}', 2, 2_000),
    ("a", '{"key":"a","count":3,"lastUpdated":"2024-01-01T00:00:03"}', 3, 3_000),
    ("b", '{"key":"b","count":5,"lastUpdated":"2024-01-01T00:00:04"}', 4, 4_000),
    ("b", '{"key":"b","count":2,"lastUpdated":"2024-01-01T00:00:05"}', 5, 500),
    (None, '{"key":null,"count":7}', 6, 6_000),
    ("a", '{"key":"a","count":null}', 7, 7_000),
    ("x", '{"key":"x","count":4', 8, 8_000),
    ("x", None, 9, 9_000),
]


def test_serving_merge(spark):
    changelog = envelope(spark, UPDATES)
    empty = spark.createDataFrame([], S.empty_positions(spark.createDataFrame([], "id long, count_key string, count_value long, last_updated timestamp_ntz, version long")).schema)
    merged = S.merge_updates(empty, S.changelog_updates(changelog))
    got = {r.count_key: (r.count_value, r.version) for r in merged.collect()}
    assert got == {"a": (3, 2), "b": (2, 1), "global": (1, 0)}
    reasons = {r.offset: r.reason for r in S.changelog_rejects(changelog).collect()}
    assert reasons == {6: "null_key", 7: "null_count", 8: "corrupt", 9: "null_value"}
    drops = [(r.count_key, r.previous_count, r.count_value) for r in S.count_drops(S.changelog_updates(changelog)).collect()]
    assert drops == [("b", 5, 2)]


def test_serving_merge_over_snapshot(spark):
    snapshot = spark.createDataFrame(
        [(10, "a", 9, dt.datetime(2023, 12, 31), 4), (11, "z", 1, dt.datetime(2023, 12, 31), 0)],
        "id long, count_key string, count_value long, last_updated timestamp_ntz, version long",
    )
    merged = S.serving_merge(snapshot, S.changelog_updates(envelope(spark, UPDATES)))
    got = {r.count_key: (r.id, r.count_value, r.version) for r in merged.collect()}
    assert got["a"] == (10, 3, 7)
    assert got["z"] == (11, 1, 0)
    assert got["b"][0] > 11 and got["global"][0] > 11 and got["b"][0] != got["global"][0]


def test_incremental_merge_in_two_steps_equals_one(spark):
    updates = S.changelog_updates(envelope(spark, UPDATES))
    base = S.empty_positions(spark.createDataFrame([], "id long, count_key string, count_value long, last_updated timestamp_ntz, version long"))
    first, second = updates.where("offset < 3"), updates.where("offset >= 3")
    stepwise = S.merge_updates(S.merge_updates(base, first), second)
    once = S.merge_updates(base, updates)
    pick = lambda df: sorted((r.count_key, r.count_value, r.version) for r in df.collect())
    assert pick(stepwise) == pick(once)


def test_click_log_reads(spark):
    # Log rows made up for the test.
    log = spark.createDataFrame(
        [
            (1, "a", dt.datetime(2024, 1, 1, 0, 0, 10), "s1"),
            (2, "b", dt.datetime(2024, 1, 1, 0, 0, 20), "s2"),
            (3, "a", dt.datetime(2024, 1, 1, 0, 0, 30), "s1"),
            (4, "a", dt.datetime(2024, 1, 1, 0, 0, 30), None),
        ],
        "id long, user_id string, click_timestamp timestamp_ntz, session_id string",
    )
    lookups = spark.createDataFrame([(1, "a", EPOCH_2024), (2, "a", EPOCH_2024), (3, None, EPOCH_2024), (4, "A", EPOCH_2024)], "lookup_id long, count_key string, asked_at timestamp")
    history = [(r.position, r.id) for r in L.click_history(lookups, log).orderBy("position").collect()]
    assert history == [(1, 4), (2, 3), (3, 1)]
    stats = {r.user_id: (r.user_click_count, r.total_click_count) for r in L.user_stats(log).collect()}
    assert stats == {"a": (3, 4), "b": (1, 4)}
    counts = {r.lookup_id: r.user_clicks for r in L.log_user_counts(lookups, log).collect()}
    assert counts == {1: 3, 2: 3, 3: 0, 4: 0}


def test_operators_accept_empty_input(spark):
    feed = spark.createDataFrame([], ENVELOPE)
    assert W.station_report_batch(feed).count() == 0
    assert C.global_click_count(C.counted_records(feed)).count() == 0
    assert C.click_counts(C.window_tallies(C.with_lateness(C.counted_records(feed)))).count() == 0
    assert S.changelog_updates(feed).count() == 0


def test_click_spikes(spark):
    # Made-up clicks: user u clicks once a minute for twenty minutes, then six
    # times in one minute; user v clicks six times in every one of its minutes.
    rows = []
    offset = 0
    for minute in range(20):
        rows.append(("u", _click("u", "[2024,1,1]"), offset, minute * 60_000 + 1_000))
        offset += 1
    for i in range(6):
        rows.append(("u", _click("u", "[2024,1,1]"), offset, 30 * 60_000 + i * 1_000))
        offset += 1
    for minute in range(3):
        for i in range(6):
            rows.append(("v", _click("v", "[2024,1,1]"), offset, minute * 60_000 + i * 1_000))
            offset += 1
    spikes = C.click_spikes(C.counted_records(envelope(spark, rows))).collect()
    assert [(r.user_key, r.click_count) for r in spikes] == [("u", 6)]
    assert spikes[0].window_start.minute == 30 and spikes[0].active_minutes == 21

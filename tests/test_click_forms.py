"""Telling clicks by the form of their text. All bodies are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtally.functions.clickjson import SENT_CLICK, with_click_fields, with_click_ok

ARRAY_TIMES = [
    "2025,3,3,1,0", "2025,3,3,1,0,59", "2025,12,31,23,59,59,999999999", "2025,1,1,0,0,0,0", "2024,2,29,1,0", "2025,2,29,1,0", "2025,2,30,1,0",
    "2025,4,31,1,0", "2025,13,1,1,0", "2025,0,1,1,0", "2025,3,0,1,0", "2025,3,32,1,0", "2025,3,3,24,0", "2025,3,3,1,60", "2025,3,3,1,0,60",
    "2025,03,3,1,0", "2025,3,3,1,00", "2025,3,3,1,0,0,1000000000", "2025,3,3,1,0,0,0,0", "2025,3,3", "2025", "", "0,1,1,0,0", "10000,1,1,0,0",
    "2025, 3,3,1,0", "2025,3,3,1,0.5", "2025,3,3,1,null", "2025,3,3,1,-1",
]
TEXT_TIMES = [
    "2025-03-03T01:00", "2025-03-03T01:00:59.123456789", "2025-12-31T23:59:59", "2024-02-29T01:00", "2025-02-29T01:00", "2025-04-31T01:00",
    "2025-13-01T01:00", "2025-03-03T24:00", "2025-03-03T01:60", "2025-03-03T01:00:00.", "2025-03-03T01:00Z", "2025-3-3T01:00", "2025-03-03 01:00", "",
]
USERS = ["", "user-1", "a b", "\u00e9", "tab\t", "quote\\\"", 'quote"', "\\u0041", "\\x", "x" * 1000]


def _bodies():
    for time in [*[f"[{t}]" for t in ARRAY_TIMES], *[f'"{t}"' for t in TEXT_TIMES], "null", "5"]:
        yield '{"userId":"a","action":"click","timestamp":%s}' % time
    for user in USERS:
        yield '{"userId":"%s","action":"click","timestamp":[2025,3,3,1,0]}' % user
    click = '{"userId":"a","action":"click","timestamp":[2025,3,3,1,0]}'
    yield from [None, "", "{}", "{broken", click + "\n", " " + click, click + "x", click + "]", click + click, click[:-1], "\n" + click]


def test_clicks_told_by_their_text_are_those_that_parse(spark):
    bodies = spark.createDataFrame([(i, body) for i, body in enumerate(_bodies())], "id int, value string")
    parsed = {r.id: r.click_ok for r in with_click_fields(bodies).select("id", "click_ok").collect()}
    assert {r.id: r.click_ok for r in with_click_ok(bodies).collect()} == parsed
    told = {r.id for r in bodies.where(F.col("value").rlike(SENT_CLICK)).collect()}
    assert len(told) > 8 and all(parsed[i] for i in told) and not all(parsed.values())

"""Bodies that go on after their JSON object are no valid records. All bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from streamtally.operators.clicks import click_events, click_rejects
from streamtally.operators.serving import changelog_rejects, changelog_updates
from streamtally.sources.envelope import ENVELOPE

NOW = dt.datetime(2025, 3, 3, 12)
TAILS = ["] junk", "]", "]}", ",5", "{}", " 7", ",{}", "x", "]5", ",1]"]


@pytest.mark.parametrize(("accepted", "rejected", "body"), [
    (click_events, click_rejects, '{"userId":"a"}'),
    (changelog_updates, changelog_rejects, '{"key":"a","count":3}'),
])
def test_text_after_the_object_makes_a_record_corrupt(spark, accepted, rejected, body):
    bodies = [body, f" {body}\n", *[body + tail for tail in TAILS]]
    feed = spark.createDataFrame([("a", text, 0, i, NOW) for i, text in enumerate(bodies)], ENVELOPE)
    assert sorted(r.offset for r in accepted(feed).collect()) == [0, 1]
    assert {(r.offset, r.reason) for r in rejected(feed).collect()} == {(i, "corrupt") for i in range(2, len(bodies))}

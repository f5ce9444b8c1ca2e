"""Click intake and the strict click count on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException

from streamtally.operators.clicks import staged_records
from streamtally.sources.envelope import ENVELOPE
from streamtally.sources.tables import CLICK_REQUESTS
from streamtally.streaming import click_intake as CI

DAY = dt.datetime(2025, 3, 3, 12)


def _take_in(spark, folder, rows):
    spark.createDataFrame(rows, CLICK_REQUESTS).coalesce(1).write.mode("append").parquet(f"{folder}/input")
    CI.start_click_intake(CI.stream_requests(spark, f"{folder}/input"), f"{folder}/out", f"{folder}/checkpoint").awaitTermination()


def test_requests_are_logged_and_published_once(spark, scratch):
    first = [(1, "ann", "S1", DAY), (1, "ann", "S1", DAY), (2, None, None, DAY), (3, "", None, DAY + dt.timedelta(days=1))]
    _take_in(spark, scratch, first)
    _take_in(spark, scratch, [*first, (4, "ann", None, DAY - dt.timedelta(hours=1))])
    logged = CI.logged_clicks(spark, f"{scratch}/out").orderBy("request_id").collect()
    assert [(r.request_id, r.user_id, r.session_id) for r in logged] == [(1, "ann", "S1"), (3, "", None), (4, "ann", None)]
    assert [r.request_id for r in CI.rejected_requests(spark, f"{scratch}/out").collect()] == [2]
    events = [json.loads(r.value) | {"key": r.key} for r in spark.read.parquet(f"{scratch}/out/events/batch_id=*").collect()]
    assert sorted(e["key"] for e in events) == ["", "ann", "ann"]
    assert all(e["userId"] == e["key"] and e["action"] == "click" for e in events)


def test_a_request_without_a_time_is_logged_once(spark, scratch):
    for _ in range(2):
        _take_in(spark, scratch, [(1, "ann", "S1", None), (2, "bob", None, DAY), (3, None, None, None)])
    assert sorted(r.request_id for r in CI.logged_clicks(spark, f"{scratch}/out").collect()) == [1, 2]
    assert [r.request_id for r in CI.rejected_requests(spark, f"{scratch}/out").collect()] == [3]
    assert spark.read.parquet(f"{scratch}/out/events/batch_id=*").count() == 2


def test_strict_count_ends_at_a_malformed_record(spark):
    good = [("a", '{"userId":"a"}', 0, 1, DAY), ("a", None, 0, 2, DAY)]
    assert staged_records(spark.createDataFrame(good, ENVELOPE), strict=True).count() == 2
    assert len(staged_records(spark.createDataFrame(good, ENVELOPE), strict=True).collect()) == 2
    bad = spark.createDataFrame([*good, ("a", '{"userId":', 0, 3, DAY)], ENVELOPE)
    with pytest.raises(PySparkException, match="partition 0, offset 3"):
        staged_records(bad, strict=True).collect()

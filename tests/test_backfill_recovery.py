"""Counts from exports in any order, recovery of lost events, and the path from request to serving table."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_result
from streamtally.operators import backfill as B
from streamtally.operators import clicklog as L
from streamtally.operators import clicks as C
from streamtally.operators import running
from streamtally.plans import intake_jobs as IJ
from streamtally.plans import log_jobs as LJ
from streamtally.sources.envelope import ENVELOPE
from streamtally.sources.sinks import checkpointed, write_batch

START = dt.datetime(2025, 3, 3, 12)


def _feed(spark, clicks):
    """Clicks made up for the test: (partition, offset, key, second)."""
    body = json.dumps({"userId": "u", "action": "click", "timestamp": None})
    return spark.createDataFrame([(k, body, p, o, START + dt.timedelta(seconds=s)) for p, o, k, s in clicks], ENVELOPE)


def _counts(df):
    return sorted(tuple(r) for r in df.select("kind", "count_key", "count_value").collect())


def _batch(feed):
    return _counts(C.click_counts(C.window_tallies(C.with_lateness(C.counted_records(feed)))))


EXPORTS = [
    [(0, 5, "a", 10), (0, 6, "b", 70), (1, 1, "a", 0), (0, 5, "a", 10)],
    [(0, 7, "a", 15), (0, 8, None, 500), (0, 9, "b", 75)],
    # An older record whose minute is later makes the clicks after it late, also those of the first export.
    [(0, 2, "c", 65), (0, 6, "b", 70)],
    [(0, 3, "c", 200), (1, 0, None, 900)],
    [(0, 1, "a", 1)],
]


def test_records_of_one_feed_partition_are_judged_by_many_tasks(spark, scratch):
    names = ["spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name) for name in names}
    spark.conf.set(names[0], "false")
    spark.conf.set(names[1], "-1")
    try:
        kept, export = [C.counted_records(_feed(spark, [(0, o, f"u{o}", o) for o in range(first, 200, 2)])) for first in (0, 1)]
        new, changes = B.tally_changes(kept, export, slices=8)
        assert new.count() == 100 and changes.count() == 100
        assert new.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_judging_an_export_moves_its_records_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(running, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().toString()) or checkpointed(df))
    clicks = [(0, o, f"u{o}", o) for o in range(20)]
    kept, export = [checkpointed(C.counted_records(_feed(spark, part))) for part in (clicks[:15], clicks[5:])]
    new, _ = B.tally_changes(kept, export)
    assert sorted(r.offset for r in new.collect()) == [*range(15, 20)]
    # What lies below the first join only tells which records are concerned.
    above = plans[0].partition("== Physical Plan ==")[2].partition("Join")[0]
    assert "Window" in above and above.count("Exchange ") == 1


def test_offsets_may_lie_far_apart(spark, scratch):
    far = 10**15
    exports = [[(0, far, "a", 90), (0, 5, "a", 10)], [(0, 7, "b", 70), (0, far + 1, "b", 20), (1, far, "a", 0)], [(0, 6, "a", 200)]]
    for export in exports:
        B.apply_export(_feed(spark, export), scratch)
    assert _counts(B.kept_counts(spark, scratch)) == _batch(_feed(spark, sum(exports, [])))


def test_changed_totals_come_from_one_aggregate(spark):
    minutes = [(START + dt.timedelta(minutes=i), START + dt.timedelta(minutes=i + 1)) for i in range(2)]
    kept = spark.createDataFrame([("a", *minutes[0], 3, 3), ("b", *minutes[0], 1, 1), (None, *minutes[0], 1, 1)], B.CHANGES)
    # The click of b turns out late, a clicks again too late, and a click without a key is new.
    changes = spark.createDataFrame([("b", *minutes[0], 0, -1), ("a", *minutes[1], 1, 0), (None, *minutes[1], 1, 1)], B.CHANGES)
    found = C.rolled_up_tallies(kept, changes)
    assert sorted((r.kind, r.count_key.split("-")[0], r.count_value) for r in found.collect()) == [
        ("global", "global", 7), ("user", "a", 4), ("window", "b", 0)
    ]
    assert "Join" not in found._jdf.queryExecution().toString()
    assert C.rolled_up_tallies(kept, changes.limit(0)).count() == 0


def test_counts_equal_the_batch_job_after_each_export(spark, scratch):
    seen = []
    for number, export in enumerate(EXPORTS):
        seen += export
        assert B.apply_export(_feed(spark, export), scratch) == number
        assert _counts(B.kept_counts(spark, scratch)) == _batch(_feed(spark, seen))
    before = _counts(B.kept_counts(spark, scratch))
    again = B.apply_export(_feed(spark, EXPORTS[0] + EXPORTS[2]), scratch)
    assert _counts(B.kept_counts(spark, scratch)) == before
    published = B.published_changes(spark, scratch)
    assert published.where(f"batch_id = {again}").count() == 0
    latest = {}
    for row in published.orderBy("batch_id").collect():
        latest[row.key] = json.loads(row.value)["count"]
    # A window that lost its clicks was published as 0.
    assert {k: n for k, n in latest.items() if n} == {k: n for _, k, n in before}
    assert 0 in latest.values()


def test_an_export_that_failed_half_way_is_applied_again(spark, scratch):
    B.apply_export(_feed(spark, EXPORTS[0]), scratch)
    new, _ = B.tally_changes(C.counted_records(_feed(spark, EXPORTS[0])), C.counted_records(_feed(spark, EXPORTS[1])))
    write_batch(new, f"{scratch}/records", 1)
    assert B.apply_export(_feed(spark, EXPORTS[1]), scratch) == 1
    assert _counts(B.kept_counts(spark, scratch)) == _batch(_feed(spark, EXPORTS[0] + EXPORTS[1]))


def test_lost_events_are_found_and_published_again(spark, scratch):
    times = [START, START + dt.timedelta(microseconds=1)]
    rows = [(1, "a", times[0]), (2, "a", times[0]), (3, "a", times[0]), (4, "a", times[1]), (5, "A", times[0]), (6, ' "é', times[1])]
    log = spark.createDataFrame([(*r, None) for r in rows], "id long, user_id string, click_timestamp timestamp_ntz, session_id string")
    delivered = L.click_events_of_log(log).where("id in (2, 4)").select("key", "value")
    lost = LJ.recover_lost_clicks(log, delivered, scratch)
    assert sorted(map(tuple, lost.collect())) == sorted([("a", times[0], 3, 1, 2), ("A", times[0], 1, 0, 1), (' "é', times[1], 1, 0, 1)])
    after = delivered.unionByName(spark.read.parquet(f"{scratch}/republished"))
    assert after.count() == log.count()
    assert L.lost_clicks(log, after).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_serving_table_counts_each_request_once(spark, data_root, scratch, folder):
    base = f"{data_root}/{folder}"
    want = duckdb_result(IJ.CLICKS_TO_SERVING_SQL, base)
    assert_same_rows(IJ.clicks_to_serving(spark, base, scratch), want)
    # A second run finds no new requests and the same counts.
    assert_same_rows(IJ.clicks_to_serving(spark, base, scratch), want)

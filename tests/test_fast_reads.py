"""Lookups and histories read no more than they need; exports replay in order. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from streamtally.operators import serving as S
from streamtally.operators.clicklog import user_history, write_log
from streamtally.sources.tables import COUNT_SNAPSHOT, open_for_lookups, save_for_lookups

NOW = dt.datetime(2025, 3, 3, 12)


@pytest.mark.parametrize("lookup", [S.lookup_counts, S.lookup_user_counts, S.count_key_exists])
def test_lookups_do_not_shuffle_a_bucketed_serving_table(spark, scratch, lookup):
    rows = [(i, f"user-{i}", i + 1, NOW, 0) for i in range(500)] + [(999, "global", 7, NOW, 3)]
    serving = spark.createDataFrame(rows, COUNT_SNAPSHOT)
    asked = spark.createDataFrame([(1, "user-3"), (2, None), (3, "nobody"), (4, "user-3"), (5, "global")], "lookup_id long, count_key string")
    name = f"serving_{lookup.__name__}"
    save_for_lookups(serving, name, f"{scratch}/serving", buckets=4)
    # As another session would see it: only the files are there.
    spark.sql(f"DROP TABLE {name}")
    table = open_for_lookups(spark, name, f"{scratch}/serving", buckets=4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lookup(asked, table)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
        assert sorted(found.collect()) == sorted(lookup(asked, serving).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.sql(f"DROP TABLE {name}")


def test_one_users_history_skips_row_groups_of_others(spark, scratch):
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    # Small dictionaries would let a reader skip row groups without Bloom filters.
    hadoop.set("parquet.enable.dictionary", "false")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        for part in range(4):
            rows = [(f"user-{i:04d}", NOW + dt.timedelta(seconds=i), "S", NOW.date(), i) for i in range(part, 2000, 4)]
            log = spark.createDataFrame(rows, "user_id string, click_timestamp timestamp_ntz, session_id string, click_date date, id long")
            write_log(log.coalesce(1), f"{scratch}/log", record=("id",))
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        found = user_history(spark.read.parquet(f"{scratch}/log"), "user-1001")
        assert [r.id for r in found.collect()] == [1001]
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= 1000
    finally:
        hadoop.unset("parquet.enable.dictionary")
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)

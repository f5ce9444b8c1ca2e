"""Accounts of the batch jobs, and the plan of the combined click counts."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_result
from streamtally.operators import clicks as C
from streamtally.plans import click_jobs, health_jobs
from streamtally.sources.envelope import ENVELOPE
from streamtally.sources.tables import COUNT_SNAPSHOT


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_accounts_equal_counts_over_the_feeds(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(health_jobs.batch_run_report(spark, base), duckdb_result(health_jobs.BATCH_RUN_REPORT_SQL, base))


def test_jobs_over_empty_feeds_have_an_account(spark, scratch):
    for feed in ("click_feed", "weather_feed", "count_changelog"):
        spark.createDataFrame([], ENVELOPE).write.parquet(f"{scratch}/{feed}.parquet")
    spark.createDataFrame([], COUNT_SNAPSHOT).write.parquet(f"{scratch}/count_snapshot.parquet")
    report = health_jobs.batch_run_report(spark, scratch).collect()
    assert len(report) == 3 and all(set(row[1:]) == {0} for row in report)


def test_click_counts_read_the_tallies_once(spark, odd_dir, scratch):
    C.window_tallies(C.with_lateness(click_jobs._counted(spark, odd_dir))).write.parquet(scratch + "/tallies")
    plan = C.click_counts(spark.read.parquet(scratch + "/tallies"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1

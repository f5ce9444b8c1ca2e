"""Paths that only matter at scale, forced on small data, and properties of whole jobs.

The running aggregate is checked against a plain per-key window with slices
so small that every key is cut many times; the approximate reports against
exact counts within their stated bounds; re-runs, round trips and plans
against what the jobs promise.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from streamtally.operators import clicks as C
from streamtally.operators import serving as S
from streamtally.operators.running import running_aggregate
from streamtally.plans import click_jobs as CJ
from streamtally.plans import log_jobs as LJ
from streamtally.plans import serving_jobs as SJ
from streamtally.plans import weather_jobs as WJ


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: one key holds about a third of them, ties in the order
    # column, nulls in the values.
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.34 else f"k{rng.randrange(40)}"
        rows.append((key, rng.randrange(500), i, rng.choice([None, rng.randrange(100)])))
    return spark.createDataFrame(rows, "k string, t long, o long, v long")


@pytest.mark.parametrize("slices, sliced_by", [(400, None), (50, None), (1, None), (0, None), (None, "fifty")])
def test_running_aggregate_equals_plain_window(skewed, slices, sliced_by):
    got = running_aggregate(
        skewed.withColumn("fifty", F.expr("t div 50")),
        keys=["k"],
        order=["t", "o"],
        sums={"v": "s"},
        maxes={"v": "m"},
        previous={"v": "p"},
        slices=slices,
        sliced_by=sliced_by,
    )
    w = Window.partitionBy("k").orderBy("t", "o")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    want = skewed.select(
        "k", "t", "o", "v",
        F.coalesce(F.sum("v").over(upto), F.lit(0)).alias("s"),
        F.max("v").over(upto).alias("m"),
        F.lag("v").over(w).alias("p"),
    )
    cols = ["k", "t", "o", "v", "s", "m", "p"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_running_max_excluding_current(skewed):
    got = running_aggregate(
        skewed, keys=["k"], order=["o"], maxes={"t": "clock"}, include_current=False, slices=100
    )
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = skewed.select("k", "o", F.max("t").over(w).alias("clock"))
    assert got.select("k", "o", "clock").exceptAll(want).count() == 0


def test_hourly_active_users_within_five_percent(spark, sf001):
    counted = C.counted_records(spark.read.parquet(f"{sf001}/click_feed.parquet"))
    approx = C.hourly_active_users(counted)
    exact = (
        counted.where(F.col("key").isNotNull())
        .groupBy(F.timestamp_micros(F.floor(F.unix_micros("timestamp") / 3_600_000_000) * 3_600_000_000).alias("hour_start"))
        .agg(F.countDistinct("key").alias("exact"), F.count("*").alias("n"))
    )
    rows = approx.join(exact, "hour_start", "full_outer").collect()
    assert rows and all(r.clicks == r.n and abs(r.active_users - r.exact) <= 0.05 * r.exact for r in rows)


def test_log_daily_users_within_five_percent(spark, sf001):
    log = spark.read.parquet(f"{sf001}/click_log.parquet")
    exact = log.groupBy(F.to_date("click_timestamp").alias("click_date")).agg(F.countDistinct("user_id").alias("exact"))
    rows = LJ.log_daily_users_approx(spark, sf001).join(exact, "click_date", "full_outer").collect()
    assert rows and all(abs(r.distinct_users - r.exact) <= 0.05 * r.exact for r in rows)


def test_top_clickers_bounds(spark, sf001):
    exact = {r.user_key: r.click_count for r in CJ.user_click_counts(spark, sf001).collect()}
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    top = CJ.top_clickers_approx(spark, sf001).orderBy("rank").collect()
    assert len(top) <= 10
    assert all(abs(r.est_clicks - exact[r.user_key]) <= 0.001 * n for r in top)
    must = {k for k, v in exact.items() if v > tenth + 0.001 * n}
    assert must <= {r.user_key for r in top}


def test_temperature_quantiles_rank_bounds(spark, sf001):
    hot = WJ.hot_readings_fahrenheit(spark, sf001).where(~F.isnan("temp_f") & (F.abs("temp_f") != float("inf")))
    values = {}
    for r in hot.select("station", "temp_f").collect():
        values.setdefault(r.station, []).append(r.temp_f)
    for r in WJ.station_temperature_quantiles(spark, sf001).collect():
        xs = sorted(values[r.station])
        assert r.n == len(xs)
        slack = max(1, 0.01 * len(xs))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = xs.index(v), len(xs) - 1 - xs[::-1].index(v)
            assert lo - slack <= q * len(xs) <= hi + 1 + slack


def test_changelog_encoding_round_trips(spark, sf001):
    counts = CJ.click_counts_batch(spark, sf001)
    wire = CJ.count_changelog_encode(spark, sf001)
    body = F.from_json("value", "key string, count long, lastUpdated string")
    decoded = wire.select(body["key"].alias("k"), body["count"].alias("c"), body["lastUpdated"].alias("u"), "key")
    assert decoded.where(F.col("k") != F.col("key")).count() == 0
    assert decoded.where(F.col("u").try_cast("timestamp_ntz").isNull()).count() == 0
    pairs = counts.select("count_key", "count_value")
    assert decoded.select("k", "c").exceptAll(pairs).count() == 0 and pairs.exceptAll(decoded.select("k", "c")).count() == 0


def test_station_publish_equals_reports(spark, sf001):
    reports = WJ.station_report_batch(spark, sf001).select(F.col("station").alias("key"), F.col("report").alias("value"))
    published = WJ.station_report_publish(spark, sf001)
    assert published.exceptAll(reports).count() == 0 and reports.exceptAll(published).count() == 0


def test_click_log_ingest_rerun_adds_nothing(spark, sf001, scratch):
    LJ.run_click_log_ingest(spark, sf001, scratch)
    first = spark.read.parquet(f"{scratch}/log").count()
    LJ.run_click_log_ingest(spark, sf001, scratch)
    log = spark.read.parquet(f"{scratch}/log")
    assert log.count() == first
    assert log.groupBy("partition", "offset").count().where("count > 1").count() == 0
    events = CJ.click_events_decode(spark, sf001).where("record_key is not null and event_time is not null")
    assert first == events.count()


def test_merging_a_day_twice_changes_nothing(spark, sf001, scratch):
    result = SJ.serving_incremental_merge(spark, sf001, scratch)
    before = sorted((r.count_key, r.count_value, r.version) for r in result.collect())
    after = SJ.serving_incremental_merge(spark, sf001, scratch)
    assert sorted((r.count_key, r.count_value, r.version) for r in after.collect()) == before


def test_reconciliation_balances(spark, sf001):
    assert CJ.click_count_reconciliation(spark, sf001).where(~F.col("balanced")).count() == 0


def test_global_count_is_users_plus_null_keys(spark, sf001):
    counted = C.counted_records(spark.read.parquet(f"{sf001}/click_feed.parquet"))
    users = sum(r.click_count for r in C.user_click_counts(counted).collect())
    nulls = counted.where(F.col("key").isNull()).count()
    assert C.global_click_count(counted).first().click_count == users + nulls


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, sf001):
    for job in (CJ.user_click_counts, CJ.late_clicks, WJ.station_averages, SJ.click_summary, SJ.ranked_counts):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(CJ.user_click_counts(spark, sf001))
    assert "ReadSchema: struct<key:string,value:string,partition:int,offset:bigint>" in plan
    plan = _plan(SJ.global_click_lookup(spark, sf001))
    assert "count_snapshot" in plan


def test_leaderboard_is_a_bounded_take(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(SJ.leaderboard(spark, sf001))


def test_count_drops_with_sliced_keys(spark, sf001):
    updates = S.changelog_updates(spark.read.parquet(f"{sf001}/count_changelog.parquet"))
    sliced = S.count_drops(updates, slices=20)
    plain = S.count_drops(updates)
    # Compared as collected rows: exceptAll over a dropDuplicates lineage
    # fails to plan in this Spark version.
    assert sorted(sliced.collect()) == sorted(plain.collect())


def test_reading_gaps_with_sliced_stations(spark, sf001):
    from streamtally.operators import weather as W

    readings = WJ.parse_readings(spark, sf001)
    sliced = W.station_reading_gaps(readings, slices=25)
    plain = W.station_reading_gaps(readings)
    assert sorted(sliced.collect()) == sorted(plain.collect())

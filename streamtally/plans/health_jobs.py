"""Feed health and accounts of the batch jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators.health import feeds_health
from streamtally.plans import click_jobs, serving_jobs, weather_jobs
from streamtally.sources.envelope import read_feed
from streamtally.sources.sinks import new_work_dir

FEEDS = ["click_feed", "weather_feed", "count_changelog"]


def feed_health_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and partition: rows, records, replayed copies, nulls and spans."""
    base = base_dir.rstrip("/")
    return feeds_health({name: read_feed(spark, f"{base}/{name}.parquet") for name in FEEDS})


def batch_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the three whole batch jobs; per job, the rows it read, copies, nulls, rejects and results."""
    work = new_work_dir(spark, "batch_runs")
    click_jobs.run_click_count_job(spark, base_dir, f"{work}/clicks")
    serving_jobs.run_serving_merge(spark, base_dir, f"{work}/serving")
    weather_jobs.run_station_report_job(spark, base_dir, f"{work}/weather")
    return spark.read.parquet(*[f"{work}/{job}/run_report" for job in ("clicks", "serving", "weather")])


# Reference SQL (DuckDB) for the feed metrics, over views named after the tables.

def _feed_health_sql(feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, "partition", sum(copies) AS rows, count(*) AS records, sum(copies) - count(*) AS replayed,
       count(*) FILTER (WHERE null_key) AS null_keys, count(*) FILTER (WHERE null_value) AS null_values,
       min("offset") AS min_offset, max("offset") AS max_offset, min(ts) AS min_time, max(ts) AS max_time
FROM (SELECT "partition", "offset", count(*) AS copies, bool_or(key IS NULL) AS null_key,
             bool_or(value IS NULL) AS null_value, min("timestamp") AS ts
      FROM {feed} GROUP BY "partition", "offset")
GROUP BY "partition"
"""


FEED_HEALTH_METRICS_SQL = "\nUNION ALL\n".join(_feed_health_sql(f) for f in FEEDS)


def _run_report_sql(job: str, feed: str, rejects: str, results: str) -> str:
    return f"""
SELECT '{job}' AS job, r.rows_read, d.records, r.rows_read - d.records AS copies, d.null_keys, d.null_values,
       x.rejected, d.records - x.rejected AS accepted, y.results
FROM (SELECT count(*) AS rows_read FROM {feed}) r,
     (SELECT count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values
      FROM (SELECT DISTINCT * FROM {feed})) d,
     (SELECT count(*) AS rejected FROM ({rejects})) x, (SELECT count(*) AS results FROM ({results})) y
"""


_SERVING_KEYS_SQL = f"SELECT count_key FROM ({serving_jobs.COUNT_CHANGELOG_DECODE_SQL}) UNION SELECT count_key FROM count_snapshot"
BATCH_RUN_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _run_report_sql("click_counts_batch", "click_feed", click_jobs.CLICK_DECODE_REJECTS_SQL, click_jobs.CLICK_COUNTS_SQL),
        _run_report_sql("serving_counts_merge", "count_changelog", serving_jobs.CHANGELOG_REJECTS_SQL, _SERVING_KEYS_SQL),
        _run_report_sql("station_report_batch", "weather_feed", weather_jobs.REJECTED_READINGS_SQL, weather_jobs.STATION_REPORTS_SQL),
    ]
)

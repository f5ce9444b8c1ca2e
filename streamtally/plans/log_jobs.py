"""Click-log jobs over a folder of tables (click_feed, click_log, count_lookups)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import clicklog as L
from streamtally.operators.clicks import click_events
from streamtally.sources.envelope import read_feed
from streamtally.sources.sinks import new_work_dir, write_keyed_records
from streamtally.sources.tables import read_click_log, read_count_lookups


def _path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_click_log(spark, _path(base_dir, "click_log"))


def _lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_count_lookups(spark, _path(base_dir, "count_lookups"))


def run_click_log_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write decodable clicks with a user and time to ``log`` (by click date) and the rest to ``rejects``.

    The feed is decoded and deduplicated once into ``events``; the log and
    the rejects are both read from there.
    """
    click_events(read_feed(spark, _path(base_dir, "click_feed"))).write.mode("overwrite").parquet(f"{out_dir}/events")
    events = spark.read.parquet(f"{out_dir}/events")
    L.write_log(L.log_rows(events), f"{out_dir}/log")
    L.log_rejects(events).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return out_dir


def click_log_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the log ingest and return the log it wrote."""
    out_dir = out_dir or new_work_dir(spark, "click_log_ingest")
    run_click_log_ingest(spark, base_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/log").select(
        "partition", "offset", "user_id", "click_timestamp", "session_id", "click_date"
    )


def click_event_publish(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, kafka: tuple[str, str] | None = None
) -> DataFrame:
    """Publish each logged click as a keyed JSON event; return the published records with ids.

    They go to a folder or, with ``kafka`` = (bootstrap servers, topic), to that topic.
    """
    out_dir = out_dir or new_work_dir(spark, "click_event_publish")
    events = L.click_events_of_log(_log(spark, base_dir))
    events.write.mode("overwrite").parquet(f"{out_dir}/events_with_ids")
    written = spark.read.parquet(f"{out_dir}/events_with_ids")
    write_keyed_records(written, f"{out_dir}/published", *(kafka or ()))
    return written.select("id", "key", "value")


def recover_lost_clicks(log: DataFrame, events: DataFrame, out_dir: str, kafka: tuple[str, str] | None = None) -> DataFrame:
    """Find logged clicks without a delivered event and publish their events again; return what was lost.

    ``events`` are the delivered (key, value) records. Below ``out_dir`` are
    ``lost``, one row per user and time, and ``republished``, the records,
    unless they go to ``kafka`` = (bootstrap servers, topic).
    """
    L.lost_clicks(log, events).write.mode("overwrite").parquet(f"{out_dir}/lost")
    lost = log.sparkSession.read.parquet(f"{out_dir}/lost")
    write_keyed_records(L.missing_events(lost), f"{out_dir}/republished", *(kafka or ()))
    return lost


def log_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log rows of each requested user."""
    return L.log_user_counts(_lookups(spark, base_dir), _log(spark, base_dir))


def log_total_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total rows of the click log."""
    return L.log_total_count(_log(spark, base_dir))


def user_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's log count beside the total."""
    return L.user_stats(_log(spark, base_dir))


def click_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged clicks of each requested user, newest first."""
    return L.click_history(_lookups(spark, base_dir), _log(spark, base_dir))


def log_daily_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per day of the log."""
    return L.daily_users(_log(spark, base_dir))


def session_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, clicks, first and last click and duration of each click-log session."""
    return L.session_activity(_log(spark, base_dir))


def user_retention_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per first-click day, how many users came back on each later day."""
    return L.daily_retention(_log(spark, base_dir))


# Reference SQL (DuckDB) for the click-log queries, over views named after
# the tables.

LOG_TOTAL_COUNT_SQL = "SELECT count(*) AS total_clicks FROM click_log"

LOG_USER_COUNTS_SQL = """
SELECT l.lookup_id, l.count_key, coalesce(c.n, 0) AS user_clicks
FROM count_lookups l LEFT JOIN (SELECT user_id, count(*) AS n FROM click_log GROUP BY user_id) c ON l.count_key = c.user_id
"""

USER_STATS_SQL = """
SELECT user_id, count(*) AS user_click_count, (SELECT count(*) FROM click_log) AS total_click_count
FROM click_log GROUP BY user_id
"""

CLICK_HISTORY_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY click_timestamp DESC, id DESC) AS position,
       id, click_timestamp, session_id
FROM click_log WHERE user_id IN (SELECT count_key FROM count_lookups WHERE count_key IS NOT NULL)
"""

CLICK_EVENT_PUBLISH_SQL = """
SELECT id, user_id AS key,
       CAST(json_object('userId', user_id, 'action', 'click',
                        'timestamp', strftime(click_timestamp, '%Y-%m-%dT%H:%M:%S.%f')) AS VARCHAR) AS value
FROM click_log
"""

SESSION_ACTIVITY_SQL = """
SELECT session_id, count(DISTINCT user_id) AS users, min(user_id) AS user_id, count(*) AS clicks,
       min(click_timestamp) AS first_click, max(click_timestamp) AS last_click,
       (epoch_us(max(click_timestamp)) - epoch_us(min(click_timestamp))) / 1e6 AS duration_seconds
FROM click_log WHERE session_id IS NOT NULL GROUP BY session_id
"""

USER_RETENTION_DAILY_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(click_timestamp AS DATE) AS day FROM click_log),
cohorts AS (SELECT user_id, min(day) AS cohort_date FROM days GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM cohorts GROUP BY cohort_date)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_number, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM days JOIN cohorts USING (user_id) JOIN sizes USING (cohort_date) GROUP BY 1, 2
"""

"""Serving, click-log and feed-health queries against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_result
from streamtally.plans import health_jobs as HJ
from streamtally.plans import log_jobs as LJ
from streamtally.plans import serving_jobs as SJ

CASES = [
    ("count_changelog_decode", SJ.count_changelog_decode, SJ.COUNT_CHANGELOG_DECODE_SQL, None),
    ("changelog_rejects", SJ.changelog_rejects, SJ.CHANGELOG_REJECTS_SQL, None),
    ("serving_counts_merge", SJ.serving_counts_merge, SJ.SERVING_COUNT_VERSIONS_SQL, ["count_key", "count_value", "version"]),
    ("serving_incremental_merge", SJ.serving_incremental_merge, SJ.SERVING_COUNT_VERSIONS_SQL, ["count_key", "count_value", "version"]),
    ("global_click_lookup", SJ.global_click_lookup, SJ.GLOBAL_CLICK_LOOKUP_SQL, None),
    ("lookup_counts", SJ.lookup_counts, SJ.LOOKUP_COUNTS_SQL, None),
    ("lookup_user_counts", SJ.lookup_user_counts, SJ.LOOKUP_USER_COUNTS_SQL, None),
    ("count_key_exists", SJ.count_key_exists, SJ.COUNT_KEY_EXISTS_SQL, None),
    ("ranked_counts", SJ.ranked_counts, SJ.RANKED_COUNTS_RANKS_SQL, ["rank", "count_key", "count_value"]),
    ("leaderboard", SJ.leaderboard, SJ.LEADERBOARD_RANKS_SQL, ["rank", "user_id", "click_count", "total_users"]),
    (
        "leaderboard_with_windows",
        SJ.leaderboard_with_windows,
        SJ.LEADERBOARD_WITH_WINDOWS_RANKS_SQL,
        ["rank", "user_id", "click_count", "total_users"],
    ),
    ("click_summary", SJ.click_summary, SJ.CLICK_SUMMARY_SQL, None),
    ("click_summary_with_windows", SJ.click_summary_with_windows, SJ.CLICK_SUMMARY_WITH_WINDOWS_SQL, None),
    ("count_key_kinds", SJ.count_key_kinds, SJ.COUNT_KEY_KINDS_SQL, None),
    ("user_window_profile", SJ.user_window_profile, SJ.USER_WINDOW_PROFILE_SQL, None),
    ("serving_log_drift", SJ.serving_log_drift, SJ.SERVING_LOG_DRIFT_SQL, None),
    ("changelog_count_drops", SJ.changelog_count_drops, SJ.CHANGELOG_COUNT_DROPS_SQL, None),
    ("changelog_publish_delay", SJ.changelog_publish_delay, SJ.CHANGELOG_PUBLISH_DELAY_SQL, None),
    ("lookup_answers_as_of", SJ.lookup_answers_as_of, SJ.LOOKUP_ANSWERS_AS_OF_SQL, None),
    ("user_retention_daily", LJ.user_retention_daily, LJ.USER_RETENTION_DAILY_SQL, None),
    ("log_total_count", LJ.log_total_count, LJ.LOG_TOTAL_COUNT_SQL, None),
    ("log_user_counts", LJ.log_user_counts, LJ.LOG_USER_COUNTS_SQL, None),
    ("user_stats", LJ.user_stats, LJ.USER_STATS_SQL, None),
    ("click_history", LJ.click_history, LJ.CLICK_HISTORY_SQL, None),
    ("click_event_publish", LJ.click_event_publish, LJ.CLICK_EVENT_PUBLISH_SQL, None),
    ("session_activity", LJ.session_activity, LJ.SESSION_ACTIVITY_SQL, None),
    ("feed_health_metrics", HJ.feed_health_metrics, HJ.FEED_HEALTH_METRICS_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, job, sql, cols):
    base = f"{data_root}/{folder}"
    got = job(spark, base)
    if cols:
        got = got.select(*cols)
    assert_same_rows(got, duckdb_result(sql, base))

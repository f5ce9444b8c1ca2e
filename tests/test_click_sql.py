"""Click queries against their reference SQL, on the plain and the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_result
from streamtally.plans import click_jobs as CJ

CASES = [
    ("click_events_decode", CJ.CLICK_EVENTS_DECODE_SQL),
    ("click_decode_rejects", CJ.CLICK_DECODE_REJECTS_SQL),
    ("user_click_counts", CJ.USER_CLICK_COUNTS_SQL),
    ("global_click_count", CJ.GLOBAL_CLICK_COUNT_SQL),
    ("windowed_click_counts", CJ.WINDOWED_CLICK_COUNTS_SQL),
    ("daily_click_counts", CJ.DAILY_CLICK_COUNTS_SQL),
    ("late_clicks", CJ.LATE_CLICKS_SQL),
    ("late_click_summary", CJ.LATE_CLICK_SUMMARY_SQL),
    ("click_count_reconciliation", CJ.CLICK_COUNT_RECONCILIATION_SQL),
    ("click_counts_batch", CJ.CLICK_COUNTS_SQL),
    ("running_click_counts", CJ.RUNNING_CLICK_COUNTS_SQL),
    ("trending_users_last_hour", CJ.TRENDING_USERS_LAST_HOUR_SQL),
    ("payload_key_mismatch", CJ.PAYLOAD_KEY_MISMATCH_SQL),
    ("click_strict_check", CJ.CLICK_STRICT_CHECK_SQL),
    ("click_sessions_inferred", CJ.CLICK_SESSIONS_INFERRED_SQL),
    ("click_session_attribution", CJ.CLICK_SESSION_ATTRIBUTION_SQL),
    ("leaderboard_daily_history", CJ.LEADERBOARD_DAILY_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(getattr(CJ, name)(spark, base), duckdb_result(sql, base))

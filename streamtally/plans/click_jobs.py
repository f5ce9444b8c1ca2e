"""Click jobs over a folder of tables (``<base_dir>/click_feed.parquet``).

Each function takes the Spark session and the folder holding the tables and
returns a DataFrame. The click-count job and the changelog publisher write
their outputs below ``out_dir`` (default: a fresh folder under the session's
checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import clicks as C
from streamtally.sources.envelope import read_feed
from streamtally.operators.run_report import RunAccount
from streamtally.sources.sinks import new_work_dir, write_keyed_records
from streamtally.sources.tables import read_click_log


def feed_path(base_dir: str, table: str = "click_feed") -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, feed_path(base_dir))


def _counted(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.counted_records(_feed(spark, base_dir))


def click_events_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed clicks of the feed."""
    return C.click_events(_feed(spark, base_dir))


def click_decode_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click records that cannot be decoded, with the reason."""
    return C.click_rejects(_feed(spark, base_dir))


def user_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time clicks per record key."""
    return C.user_click_counts(_counted(spark, base_dir))


def global_click_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time count of every click record."""
    return C.global_click_count(_counted(spark, base_dir))


def windowed_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user per one-minute window, late ones included."""
    return C.windowed_click_counts(_counted(spark, base_dir))


def daily_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user per UTC day."""
    return C.daily_click_counts(_counted(spark, base_dir))


def late_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks that arrived after their window closed in their partition."""
    return C.late_clicks(C.with_lateness(_counted(spark, base_dir)))


def late_click_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition, late clicks and the largest lateness."""
    return C.late_click_summary(C.with_lateness(_counted(spark, base_dir)))


def click_count_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, all-time count against on-time window counts plus late clicks."""
    counted = _counted(spark, base_dir)
    return C.click_count_reconciliation(counted, C.with_lateness(counted))


def running_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-user and global counts after every click."""
    return C.running_click_counts(_counted(spark, base_dir))


def trending_users_last_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten users by clicks in the feed's last hour."""
    return C.trending_users(C.decodable_records(_feed(spark, base_dir)))


def hourly_active_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct clicking users per hour."""
    return C.hourly_active_users(_counted(spark, base_dir))


def top_clickers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate top ten users by all-time clicks, in bounded memory."""
    return C.top_clickers(_counted(spark, base_dir))


def click_spike_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """User minutes with far more clicks than the user's usual rate."""
    return C.click_spikes(_counted(spark, base_dir))


def payload_key_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks whose payload user differs from the record key."""
    return C.payload_key_mismatch(C.click_events(_feed(spark, base_dir)))


def click_strict_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed partition, where a strict click-count run would stop."""
    return C.strict_stops(_feed(spark, base_dir))


def click_sessions_inferred(spark: SparkSession, base_dir: str, timeout_minutes: float = 30) -> DataFrame:
    """Each user's visits, separated by more than ``timeout_minutes`` without a click."""
    return C.click_visits(_counted(spark, base_dir), timeout_minutes)


def click_session_attribution(spark: SparkSession, base_dir: str, timeout_minutes: float = 30) -> DataFrame:
    """Each click of the feed with the browser session its user was last seen in."""
    log = read_click_log(spark, feed_path(base_dir, "click_log"))
    return C.click_sessions(click_events_decode(spark, base_dir), log, timeout_minutes)


def leaderboard_daily_history(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """The top users by all-time clicks at the end of each day, with their rank the day before."""
    return C.daily_leaderboards(_counted(spark, base_dir), limit)


def run_click_count_job(
    spark: SparkSession, base_dir: str, out_dir: str, strict: bool = False, kafka: tuple[str, str] | None = None
) -> str:
    """The whole click-count job.

    Writes below ``out_dir``: ``rejects`` (quarantined records with the
    reason), ``counts`` (kind, count_key, count_value) and ``changelog`` (the
    published wire records: key = count_key, JSON body key, count,
    lastUpdated). The feed is decoded and deduplicated once into
    ``records`` (the raw text is kept only for rejected records); the window
    tallies are written once and the three kinds of count roll up from them.
    ``run_report`` accounts for the rows of the run.
    ``strict`` ends the job in an error at a malformed record. With ``kafka``
    = (bootstrap servers, topic) the wire records go to that topic instead.
    """
    account = RunAccount("click_counts_batch")
    staged = C.staged_records(account.reading(_feed(spark, base_dir)), strict)
    rejected = ~F.col("click_ok")
    staged = account.keeping(staged, F.col("key").isNull(), rejected & F.col("value").isNull(), rejected)
    staged.write.mode("overwrite").parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    C.rejects_of_staged(records).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    tallies = C.window_tallies(C.with_lateness(C.counted_of_staged(records)))
    tallies.write.mode("overwrite").parquet(f"{out_dir}/window_tallies")
    counts = C.click_counts(spark.read.parquet(f"{out_dir}/window_tallies"))
    account.returning(counts).write.mode("overwrite").parquet(f"{out_dir}/counts")
    account.write(spark, f"{out_dir}/run_report")
    written = spark.read.parquet(f"{out_dir}/counts")
    write_keyed_records(C.count_records(written), f"{out_dir}/changelog", *(kafka or ()))
    return out_dir


def click_counts_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the click-count job and return its counts."""
    out_dir = out_dir or new_work_dir(spark, "click_counts_batch")
    run_click_count_job(spark, base_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/counts")


def count_changelog_encode(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the click-count job and return the wire records it published."""
    out_dir = out_dir or new_work_dir(spark, "count_changelog_encode")
    run_click_count_job(spark, base_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/changelog").select(F.col("key"), F.col("value"))


# Reference SQL (DuckDB) for the click queries, over views named after the
# tables. Decoding is restated with DuckDB's JSON functions: an object body,
# and a timestamp that is missing, null, an array of up to seven integers
# forming a valid local date-time, or ISO local date-time text.

_DECODED_SQL = r"""
WITH rec AS (
  SELECT DISTINCT ON ("partition", "offset") key, value, "partition", "offset", "timestamp" FROM click_feed
), bodies AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN value END AS valid_json FROM rec
), shaped AS (
  SELECT *, CASE WHEN valid_json IS NOT NULL THEN json_type(valid_json) END AS body_type FROM bodies
), typed AS (
  SELECT *,
    CASE WHEN body_type = 'OBJECT' THEN json_type(valid_json, '$.timestamp') END AS ts_type,
    CASE WHEN body_type = 'OBJECT' THEN CAST(json_extract(valid_json, '$.timestamp') AS VARCHAR) END AS ts_json,
    CASE WHEN body_type = 'OBJECT' THEN json_extract_string(valid_json, '$.timestamp') END AS ts_text,
    CASE WHEN body_type = 'OBJECT' THEN json_extract_string(valid_json, '$.userId') END AS body_user,
    CASE WHEN body_type = 'OBJECT' THEN json_extract_string(valid_json, '$.action') END AS body_action
  FROM shaped
), parts AS (
  SELECT *,
    CASE WHEN ts_type = 'ARRAY' AND regexp_matches(ts_json, '^\[-?[0-9]{1,18}(,-?[0-9]{1,18}){0,6}\]$')
         THEN list_transform(string_split(trim(ts_json, '[]'), ','), lambda x: CAST(x AS BIGINT)) END AS a
  FROM typed
), times AS (
  SELECT *,
    CASE WHEN a IS NOT NULL
          AND a[1] BETWEEN 1 AND 9999 AND coalesce(a[2], 0) BETWEEN 0 AND 99 AND coalesce(a[3], 0) BETWEEN 0 AND 99
          AND coalesce(a[4], 0) BETWEEN 0 AND 23 AND coalesce(a[5], 0) BETWEEN 0 AND 59
          AND coalesce(a[6], 0) BETWEEN 0 AND 59 AND coalesce(a[7], 0) BETWEEN 0 AND 999999999
         THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d.%06d', a[1], coalesce(a[2], 0), coalesce(a[3], 0),
                              coalesce(a[4], 0), coalesce(a[5], 0), coalesce(a[6], 0), coalesce(a[7], 0) // 1000)
                       AS TIMESTAMP) END AS array_time,
    CASE WHEN ts_type = 'VARCHAR'
          AND regexp_matches(ts_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$')
         THEN TRY_CAST(regexp_replace(replace(ts_text, 'T', ' '), '(\.[0-9]{6})[0-9]+$', '\1') AS TIMESTAMP)
         END AS text_time
  FROM parts
), decoded AS (
  SELECT "partition", "offset", key, "timestamp", value,
    body_type = 'OBJECT' AND (ts_type IS NULL OR ts_type = 'NULL'
                              OR (ts_type = 'ARRAY' AND array_time IS NOT NULL)
                              OR (ts_type = 'VARCHAR' AND text_time IS NOT NULL)) AS ok,
    body_user AS user_id,
    body_action AS action,
    coalesce(array_time, text_time) AS event_time
  FROM times
), counted AS (
  SELECT "partition", "offset", key, "timestamp" FROM decoded WHERE ok
)
"""

CLICK_EVENTS_DECODE_SQL = _DECODED_SQL + """
SELECT "partition", "offset", key AS record_key, "timestamp" AS record_time, user_id, action, event_time
FROM decoded WHERE ok
"""

CLICK_DECODE_REJECTS_SQL = _DECODED_SQL + """
SELECT "partition", "offset", key, value, CASE WHEN value IS NULL THEN 'null_value' ELSE 'corrupt' END AS reason
FROM decoded WHERE NOT coalesce(ok, false)
"""

USER_CLICK_COUNTS_SQL = _DECODED_SQL + """
SELECT key AS user_key, count(*) AS click_count FROM counted WHERE key IS NOT NULL GROUP BY key
"""

GLOBAL_CLICK_COUNT_SQL = _DECODED_SQL + """
SELECT 'global' AS count_key, count(*) AS click_count FROM counted HAVING count(*) > 0
"""

_WINDOWS_SQL = _DECODED_SQL + """
, windowed AS (
  SELECT *, epoch_ms("timestamp") // 60000 * 60000 AS start_ms FROM counted
), clocked AS (
  SELECT *, max(CASE WHEN key IS NOT NULL THEN epoch_ms("timestamp") END) OVER (
              PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
  FROM windowed
), flagged AS (
  SELECT *, key IS NOT NULL AND coalesce(start_ms + 60000 <= clock_ms, false) AS late FROM clocked
)
"""

WINDOWED_CLICK_COUNTS_SQL = _WINDOWS_SQL + """
SELECT key AS user_key, make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 60000) * 1000) AS window_end,
       key || '-window-' || start_ms || '-' || (start_ms + 60000) AS window_key, count(*) AS click_count
FROM windowed WHERE key IS NOT NULL GROUP BY key, start_ms
"""

DAILY_CLICK_COUNTS_SQL = _DECODED_SQL + """
SELECT key AS user_key, make_timestamp(epoch_ms("timestamp") // 86400000 * 86400000 * 1000) AS day_start, count(*) AS click_count
FROM counted WHERE key IS NOT NULL GROUP BY 1, 2
"""

LATE_CLICKS_SQL = _WINDOWS_SQL + """
SELECT "partition", "offset", key AS user_key, "timestamp" AS record_time,
       make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 60000) * 1000) AS window_end,
       make_timestamp(clock_ms * 1000) AS clock
FROM flagged WHERE late
"""

LATE_CLICK_SUMMARY_SQL = _WINDOWS_SQL + """
SELECT "partition", count(*) AS records, count(*) FILTER (WHERE late) AS late_records,
       max(CASE WHEN late THEN clock_ms - epoch_ms("timestamp") END) AS max_lateness_ms
FROM flagged WHERE key IS NOT NULL GROUP BY "partition"
"""

CLICK_COUNT_RECONCILIATION_SQL = _WINDOWS_SQL + """
SELECT key AS user_key, count(*) AS user_count, count(*) FILTER (WHERE NOT late) AS window_total,
       count(*) FILTER (WHERE late) AS late_count,
       count(*) = count(*) FILTER (WHERE NOT late) + count(*) FILTER (WHERE late) AS balanced
FROM flagged WHERE key IS NOT NULL GROUP BY key
"""

CLICK_COUNTS_SQL = _WINDOWS_SQL + """
SELECT 'user' AS kind, key AS count_key, count(*) AS count_value FROM flagged WHERE key IS NOT NULL GROUP BY key
UNION ALL
SELECT 'global', 'global', count(*) FROM flagged HAVING count(*) > 0
UNION ALL
SELECT 'window', key || '-window-' || start_ms || '-' || (start_ms + 60000), count(*)
FROM flagged WHERE key IS NOT NULL AND NOT late GROUP BY key, start_ms
"""

RUNNING_CLICK_COUNTS_SQL = _DECODED_SQL + """
SELECT "partition", "offset", key AS user_key, "timestamp" AS record_time,
       CASE WHEN key IS NOT NULL THEN count(*) OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset"
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS user_running_count,
       count(*) OVER (ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS global_running_count
FROM counted
"""

TRENDING_USERS_LAST_HOUR_SQL = _DECODED_SQL + """
, t AS (SELECT max("timestamp") AS t_end FROM counted)
SELECT row_number() OVER (ORDER BY clicks DESC, user_key) AS rank, user_key, clicks FROM (
  SELECT key AS user_key, count(*) AS clicks FROM counted, t
  WHERE key IS NOT NULL AND "timestamp" >= t_end - INTERVAL 1 HOUR AND "timestamp" <= t_end
  GROUP BY key ORDER BY clicks DESC, user_key LIMIT 10)
"""

PAYLOAD_KEY_MISMATCH_SQL = _DECODED_SQL + """
SELECT "partition", "offset", key AS record_key, user_id FROM decoded WHERE ok AND key IS DISTINCT FROM user_id
"""

CLICK_STRICT_CHECK_SQL = _DECODED_SQL + """
, flagged AS (
  SELECT "partition" AS p, "offset" AS o, coalesce(ok, false) AS ok, value IS NOT NULL AND NOT coalesce(ok, false) AS bad FROM decoded
), stops AS (
  SELECT p, count(*) FILTER (WHERE bad) AS malformed, min(o) FILTER (WHERE bad) AS stop_offset FROM flagged GROUP BY p
)
SELECT p AS "partition", malformed, stop_offset,
       (SELECT count(*) FROM flagged f WHERE f.p = s.p AND f.ok AND (s.stop_offset IS NULL OR f.o < s.stop_offset)) AS counted_before
FROM stops s
"""

CLICK_SESSIONS_INFERRED_SQL = _DECODED_SQL + """
, lagged AS (
  SELECT key, "timestamp" AS t, "partition" AS p, "offset" AS o,
         lag("timestamp") OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset") AS prev
  FROM counted WHERE key IS NOT NULL
), numbered AS (
  SELECT key, t, sum(CASE WHEN prev IS NULL OR t - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY key ORDER BY t, p, o ROWS UNBOUNDED PRECEDING) AS visit
  FROM lagged
)
SELECT key AS user_key, min(t) AS visit_start, max(t) AS visit_end, count(*) AS clicks FROM numbered GROUP BY key, visit
"""

CLICK_SESSION_ATTRIBUTION_SQL = _DECODED_SQL + """
SELECT d."partition", d."offset", d.key AS user_key, d.event_time, l.session_id, l.click_timestamp AS seen_at
FROM decoded d LEFT JOIN click_log l
  ON l.user_id = d.key AND l.session_id IS NOT NULL
 AND l.click_timestamp <= d.event_time AND l.click_timestamp >= d.event_time - INTERVAL 30 MINUTE
WHERE d.ok AND d.key IS NOT NULL AND d.event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d."partition", d."offset" ORDER BY l.click_timestamp DESC, l.id DESC) = 1
"""

LEADERBOARD_DAILY_HISTORY_SQL = _DECODED_SQL + """
, clicks AS (
  SELECT key, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM counted WHERE key IS NOT NULL
), days AS (
  SELECT day, row_number() OVER (ORDER BY day) AS at FROM (SELECT DISTINCT day FROM clicks)
), standing AS (
  SELECT d.day, d.at, key, count(*) AS n FROM days d JOIN clicks c ON c.day <= d.day GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, key) AS rank FROM standing QUALIFY rank <= 10
)
SELECT r.day, r.rank, r.key AS user_key, r.n AS click_count, b.rank AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.key = r.key AND b.at = r.at - 1
"""

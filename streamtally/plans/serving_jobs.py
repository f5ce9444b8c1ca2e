"""Serving jobs over a folder of tables: count_changelog, count_snapshot, count_lookups, click_log.

The serving table of a folder is the snapshot with the whole changelog
applied (``serving_counts_merge``); the read queries run over it. Jobs that
write (the merge and the day-by-day merge) put their outputs below
``out_dir``, by default a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import serving as S
from streamtally.operators.run_report import RunAccount
from streamtally.sources.envelope import read_feed
from streamtally.sources.sinks import checkpointed, new_work_dir, read_if_there
from streamtally.sources.tables import read_click_log, read_count_lookups, read_count_snapshot


def _path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def _changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, _path(base_dir, "count_changelog"))


def _snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_count_snapshot(spark, _path(base_dir, "count_snapshot"))


def _lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_count_lookups(spark, _path(base_dir, "count_lookups"))


def serving_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The serving table (snapshot plus the whole changelog), serving columns only."""
    updates = S.changelog_updates(_changelog(spark, base_dir))
    return S.serving_merge(_snapshot(spark, base_dir), updates).select(*S.SERVING_COLUMNS)


def count_changelog_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid count updates of the changelog."""
    return S.changelog_updates(_changelog(spark, base_dir))


def changelog_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changelog records the serving job skips, with the reason."""
    return S.changelog_rejects(_changelog(spark, base_dir))


def run_serving_merge(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write ``rejects``, the new ``serving`` table (one row per count key) and the ``run_report`` below ``out_dir``.

    The changelog is decoded and deduplicated once, into ``records``.
    """
    account = RunAccount("serving_counts_merge")
    staged = S.staged_changelog(account.reading(_changelog(spark, base_dir)))
    rejected = F.col("reason").isNotNull()
    staged = account.keeping(staged, F.col("null_key"), F.col("reason").eqNullSafe("null_value"), rejected)
    staged.write.mode("overwrite").parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    rejects = records.where(rejected).select("partition", "offset", "key", "value", "reason")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    merged = account.returning(S.serving_merge(_snapshot(spark, base_dir), records.where(~rejected)))
    # The merge leaves rows clustered by key; sorting each file by key lets
    # point lookups skip row groups by their statistics.
    merged.sortWithinPartitions("count_key").write.mode("overwrite").parquet(f"{out_dir}/serving")
    account.write(spark, f"{out_dir}/run_report")
    return out_dir


def serving_counts_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the serving merge and return the new serving table."""
    out_dir = out_dir or new_work_dir(spark, "serving_counts_merge")
    run_serving_merge(spark, base_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/serving").select(*S.SERVING_COLUMNS)


APPLIED = "step int, day date, partition int, high long"


def merge_days(spark: SparkSession, out_dir: str) -> str | None:
    """Apply the staged updates below ``out_dir`` day by day; returns the newest table version, if any.

    Every merge writes ``versions/step=N`` from the version before it, then
    notes the highest offset it applied per day and partition. Later runs
    apply only what lies beyond: nothing twice, and updates that arrive late
    for a day already merged are not lost.
    """
    staged = spark.read.parquet(f"{out_dir}/updates")
    applied = read_if_there(spark, f"{out_dir}/applied", APPLIED) or spark.createDataFrame([], APPLIED)
    done = applied.groupBy("day", "partition").agg(F.max("high").alias("high"))
    new = checkpointed(staged.join(done, ["day", "partition"], "left").where("high is null or offset > high").drop("high"))
    step = applied.agg(F.max("step")).first()[0]
    version = None if step is None else f"{out_dir}/versions/step={step}"
    for (day,) in new.select("day").distinct().orderBy("day").collect():
        step = 0 if step is None else step + 1
        table = spark.read.parquet(version) if version else S.empty_positions(spark.read.parquet(f"{out_dir}/snapshot"))
        updates = new.where(F.col("day") == F.lit(day))
        version = f"{out_dir}/versions/step={step}"
        S.merge_updates(table, updates).write.mode("overwrite").parquet(version)
        highs = updates.groupBy("day", "partition").agg(F.max("offset").alias("high"))
        highs.select(F.lit(step).alias("step"), "day", "partition", "high").write.mode("append").parquet(f"{out_dir}/applied")
    return version


def serving_incremental_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the changelog one UTC day at a time; each day reads the previous day's table.

    One serving table version is written per day; the last one is returned.
    """
    out_dir = out_dir or new_work_dir(spark, "serving_incremental_merge")
    updates = S.update_days(S.changelog_updates(_changelog(spark, base_dir)))
    updates.write.mode("overwrite").partitionBy("day").parquet(f"{out_dir}/updates")
    _snapshot(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/snapshot")
    version = merge_days(spark, out_dir)
    table = spark.read.parquet(version) if version else _snapshot(spark, base_dir)
    return table.select(*S.SERVING_COLUMNS)


def global_click_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The global click count from the serving table, or 0."""
    return S.global_lookup(serving_table(spark, base_dir))


def lookup_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving rows of the requested keys that exist."""
    return S.lookup_counts(_lookups(spark, base_dir), serving_table(spark, base_dir))


def lookup_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's count, 0 when the key is unknown."""
    return S.lookup_user_counts(_lookups(spark, base_dir), serving_table(spark, base_dir))


def count_key_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each requested key has a serving row."""
    return S.count_key_exists(_lookups(spark, base_dir), serving_table(spark, base_dir))


def ranked_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user row ranked by count."""
    return S.ranked_counts(serving_table(spark, base_dir))


def leaderboard(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """Top users by count."""
    return S.leaderboard(serving_table(spark, base_dir), limit)


def leaderboard_with_windows(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """The leaderboard where window rows compete with users, as the click service's read API counts them."""
    return S.leaderboard(serving_table(spark, base_dir), limit, with_windows=True)


def click_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global total, number of users and mean clicks per user."""
    return S.click_summary(serving_table(spark, base_dir))


def click_summary_with_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary counting window rows as users, as the click service's read API counts them."""
    return S.click_summary(serving_table(spark, base_dir), with_windows=True)


def count_key_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kind and window parts of every serving key."""
    return S.count_key_kinds(serving_table(spark, base_dir))


def user_window_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, window rows held and the busiest window."""
    return S.user_window_profile(serving_table(spark, base_dir))


def serving_log_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving count against click-log rows per user."""
    log = read_click_log(spark, _path(base_dir, "click_log"))
    return S.serving_log_drift(serving_table(spark, base_dir), log)


def changelog_count_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Updates that lower a key's count."""
    return S.count_drops(S.changelog_updates(_changelog(spark, base_dir)))


def changelog_publish_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window count key, how long after the window closed its final count was published."""
    return S.publish_delay(S.changelog_updates(_changelog(spark, base_dir)))


def lookup_answers_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request with the count that was current at the moment it was asked."""
    updates = S.changelog_updates(_changelog(spark, base_dir))
    return S.answers_as_of(_lookups(spark, base_dir), updates, _snapshot(spark, base_dir))


# Reference SQL (DuckDB) for the serving queries, over views named after the
# tables. The serving table is restated as the snapshot fully outer-joined
# with per-key update counts and last updates. Job-time columns (new ids and
# last_updated of changed rows) cannot be stated, so the SQL for the merge
# and the rankings leaves them out.

_SERVING_SQL = r"""
WITH rec AS (
  SELECT DISTINCT ON ("partition", "offset") key, value, "partition", "offset", "timestamp" FROM count_changelog
), bodies AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN value END AS valid_json FROM rec
), shaped AS (
  SELECT *, CASE WHEN valid_json IS NOT NULL THEN json_type(valid_json) END AS body_type FROM bodies
), fields AS (
  SELECT *,
    CASE WHEN body_type = 'OBJECT' THEN json_extract_string(valid_json, '$.key') END AS body_key,
    CASE WHEN body_type = 'OBJECT' THEN json_type(valid_json, '$.count') END AS count_type,
    CASE WHEN body_type = 'OBJECT' THEN json_extract_string(valid_json, '$.count') END AS count_text
  FROM shaped
), decoded AS (
  SELECT "partition", "offset", key, value, "timestamp" AS record_time, body_key AS count_key,
    TRY_CAST(count_text AS BIGINT) AS count_value,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN body_type IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
         WHEN count_type IS NOT NULL AND count_type <> 'NULL'
              AND (count_type NOT IN ('UBIGINT', 'BIGINT') OR TRY_CAST(count_text AS BIGINT) IS NULL) THEN 'corrupt'
         WHEN body_key IS NULL THEN 'null_key'
         WHEN count_type IS NULL OR count_type = 'NULL' THEN 'null_count' END AS reason
  FROM fields
), updates AS (
  SELECT "partition", "offset", record_time, count_key, count_value FROM decoded WHERE reason IS NULL
), agg AS (
  SELECT count_key, count(*) AS k, min("partition") AS pmin, max("partition") AS pmax,
         last(count_value ORDER BY "offset") AS last_by_offset,
         last(count_value ORDER BY record_time, "partition", "offset") AS last_by_time
  FROM updates GROUP BY count_key
), serving AS (
  SELECT coalesce(s.count_key, a.count_key) AS count_key,
         CASE WHEN a.count_key IS NULL THEN s.count_value
              WHEN a.pmin = a.pmax THEN a.last_by_offset ELSE a.last_by_time END AS count_value,
         CASE WHEN s.count_key IS NOT NULL AND a.count_key IS NOT NULL THEN s.version + a.k
              WHEN a.count_key IS NOT NULL THEN a.k - 1 ELSE s.version END AS version,
         s.count_key IS NOT NULL AND a.count_key IS NULL AS unchanged, s.last_updated AS snapshot_updated
  FROM count_snapshot s FULL OUTER JOIN agg a ON s.count_key = a.count_key
), kinds AS (
  SELECT *, CASE WHEN count_key = 'global' THEN 'global'
                 WHEN regexp_matches(count_key, '(?s)^(.*)-window-([0-9]+)-([0-9]+)\z') THEN 'window'
                 ELSE 'user' END AS kind
  FROM serving
)
"""

COUNT_CHANGELOG_DECODE_SQL = _SERVING_SQL + """
SELECT "partition", "offset", record_time, count_key, count_value FROM updates
"""

CHANGELOG_REJECTS_SQL = _SERVING_SQL + """
SELECT "partition", "offset", key, value, reason FROM decoded WHERE reason IS NOT NULL
"""

SERVING_COUNT_VERSIONS_SQL = _SERVING_SQL + "SELECT count_key, count_value, version FROM serving"

GLOBAL_CLICK_LOOKUP_SQL = _SERVING_SQL + """
SELECT coalesce(max(count_value) FILTER (WHERE count_key = 'global'), 0) AS global_count FROM serving
"""

LOOKUP_COUNTS_SQL = _SERVING_SQL + """
SELECT l.lookup_id, l.count_key, s.count_value, s.version FROM count_lookups l JOIN serving s ON l.count_key = s.count_key
"""

LOOKUP_USER_COUNTS_SQL = _SERVING_SQL + """
SELECT l.lookup_id, l.count_key, coalesce(s.count_value, 0) AS click_count
FROM count_lookups l LEFT JOIN serving s ON l.count_key = s.count_key
"""

COUNT_KEY_EXISTS_SQL = _SERVING_SQL + """
SELECT l.lookup_id, l.count_key, s.count_key IS NOT NULL AS present
FROM count_lookups l LEFT JOIN serving s ON l.count_key = s.count_key
"""

RANKED_COUNTS_RANKS_SQL = _SERVING_SQL + """
SELECT row_number() OVER (ORDER BY count_value DESC, count_key) AS rank, count_key, count_value
FROM kinds WHERE kind = 'user'
"""

LEADERBOARD_RANKS_SQL = _SERVING_SQL + """
SELECT rank, user_id, click_count, count(*) OVER () AS total_users FROM (
  SELECT row_number() OVER (ORDER BY count_value DESC, count_key) AS rank, count_key AS user_id, count_value AS click_count
  FROM kinds WHERE kind = 'user') WHERE rank <= 10
"""

LEADERBOARD_WITH_WINDOWS_RANKS_SQL = _SERVING_SQL + """
SELECT rank, user_id, click_count, count(*) OVER () AS total_users FROM (
  SELECT row_number() OVER (ORDER BY count_value DESC, count_key) AS rank, count_key AS user_id, count_value AS click_count
  FROM kinds WHERE count_key <> 'global') WHERE rank <= 10
"""

CLICK_SUMMARY_SQL = _SERVING_SQL + """
SELECT coalesce(max(count_value) FILTER (WHERE count_key = 'global'), 0) AS total_clicks,
       count(*) FILTER (WHERE kind = 'user') AS total_users,
       coalesce(avg(count_value) FILTER (WHERE kind = 'user'), 0.0) AS avg_clicks_per_user
FROM kinds
"""

CLICK_SUMMARY_WITH_WINDOWS_SQL = _SERVING_SQL + """
SELECT coalesce(max(count_value) FILTER (WHERE count_key = 'global'), 0) AS total_clicks,
       count(*) FILTER (WHERE count_key <> 'global') AS total_users,
       coalesce(avg(count_value) FILTER (WHERE count_key <> 'global'), 0.0) AS avg_clicks_per_user
FROM kinds
"""

COUNT_KEY_KINDS_SQL = _SERVING_SQL + r"""
SELECT count_key, kind,
       CASE WHEN kind = 'window' THEN regexp_extract(count_key, '(?s)^(.*)-window-([0-9]+)-([0-9]+)\z', 1)
            WHEN kind = 'user' THEN count_key END AS user_key,
       CASE WHEN kind = 'window' THEN make_timestamp(CAST(regexp_extract(count_key, '(?s)^(.*)-window-([0-9]+)-([0-9]+)\z', 2) AS BIGINT) * 1000) END AS window_start,
       CASE WHEN kind = 'window' THEN make_timestamp(CAST(regexp_extract(count_key, '(?s)^(.*)-window-([0-9]+)-([0-9]+)\z', 3) AS BIGINT) * 1000) END AS window_end,
       count_value
FROM kinds
"""

USER_WINDOW_PROFILE_SQL = f"""
WITH w AS ({COUNT_KEY_KINDS_SQL})
SELECT user_key, count(*) AS windows, sum(count_value) AS window_clicks, max(count_value) AS max_window_count,
       arg_min(window_start, (-count_value, window_start)) AS busiest_window_start
FROM w WHERE kind = 'window' GROUP BY user_key
"""

SERVING_LOG_DRIFT_SQL = _SERVING_SQL + """
, users AS (SELECT count_key AS user_key, count_value FROM kinds WHERE kind = 'user'),
logged AS (SELECT user_id AS user_key, count(*) AS n FROM click_log GROUP BY user_id)
SELECT coalesce(u.user_key, l.user_key) AS user_key, coalesce(u.count_value, 0) AS serving_count,
       coalesce(l.n, 0) AS log_count, coalesce(u.count_value, 0) - coalesce(l.n, 0) AS drift
FROM users u FULL OUTER JOIN logged l ON u.user_key = l.user_key
"""

CHANGELOG_COUNT_DROPS_SQL = _SERVING_SQL + """
, spans AS (SELECT count_key, min("partition") <> max("partition") AS spans FROM updates GROUP BY count_key),
ordered AS (
  SELECT u.*, lag(count_value) OVER (
           PARTITION BY u.count_key
           ORDER BY CASE WHEN s.spans THEN epoch_us(record_time) ELSE 0 END, "partition", "offset") AS previous_count
  FROM updates u JOIN spans s ON u.count_key = s.count_key
)
SELECT "partition", "offset", count_key, previous_count, count_value FROM ordered WHERE count_value < previous_count
"""

CHANGELOG_PUBLISH_DELAY_SQL = _SERVING_SQL + r"""
, windows AS (
  SELECT count_key, record_time,
         CAST(regexp_extract(count_key, '(?s)^(.*)-window-([0-9]+)-([0-9]+)\z', 2) AS BIGINT) AS start_ms,
         CAST(regexp_extract(count_key, '(?s)^(.*)-window-([0-9]+)-([0-9]+)\z', 3) AS BIGINT) AS end_ms,
         regexp_extract(count_key, '(?s)^(.*)-window-([0-9]+)-([0-9]+)\z', 1) AS user_key
  FROM updates WHERE count_key <> 'global' AND regexp_matches(count_key, '(?s)^(.*)-window-([0-9]+)-([0-9]+)\z')
)
SELECT count_key, any_value(user_key) AS user_key, make_timestamp(any_value(start_ms) * 1000) AS window_start,
       make_timestamp(any_value(end_ms) * 1000) AS window_end, count(*) AS updates,
       min(record_time) AS first_update, max(record_time) AS last_update,
       epoch_ms(max(record_time)) - any_value(end_ms) AS final_delay_ms
FROM windows GROUP BY count_key
"""

LOOKUP_ANSWERS_AS_OF_SQL = _SERVING_SQL + """
, latest AS (
  SELECT l.lookup_id, arg_max(u.count_value, (u.record_time, u."partition", u."offset")) AS count_value, max(u.record_time) AS updated_at
  FROM count_lookups l JOIN updates u ON u.count_key = l.count_key AND u.record_time <= l.asked_at GROUP BY l.lookup_id
)
SELECT l.lookup_id, l.count_key, l.asked_at, coalesce(t.count_value, s.count_value, 0) AS click_count, t.updated_at
FROM count_lookups l LEFT JOIN latest t USING (lookup_id) LEFT JOIN count_snapshot s ON s.count_key = l.count_key
"""

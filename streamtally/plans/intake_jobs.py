"""The whole path of a click: from raw request to the table that answers how often a user clicked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.clickjson import with_click_fields
from streamtally.operators.clicks import WINDOW_MS, click_counts, count_body, window_tallies
from streamtally.sources.envelope import minute_window
from streamtally.sources.sinks import new_work_dir, write_keyed_records
from streamtally.sources.tables import read_click_requests
from streamtally.streaming.click_intake import published_events, take_in_requests

_COUNT = "kind string, key string, count long, lastUpdated timestamp_ntz"


def _utc(local_time: str, utc_offset_hours: float):
    """The instant of a local time, whatever the session's time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(local_time)) - F.lit(round(utc_offset_hours * 3_600_000_000)))


def run_clicks_to_serving(spark: SparkSession, base_dir: str, out_dir: str, utc_offset_hours: float = 1) -> str:
    """Take in click requests, count their events and build the serving table.

    Below ``out_dir``: ``intake`` with the click log, the rejected requests
    and the published events; ``changelog``, the counts as keyed JSON
    records; and ``serving``, the table made from them. Run again, the job
    logs only requests that are new and counts all events anew.

    Requests are logged in the order they were received, so no event is late.
    Since a user may be called 'global', count records name their kind, in
    the record key as in the body.
    """
    intake = f"{out_dir}/intake"
    take_in_requests(read_click_requests(spark, f"{base_dir.rstrip('/')}/click_requests.parquet"), intake)
    clicks = with_click_fields(published_events(spark, intake)).where("click_ok").select("key", _utc("click_time", utc_offset_hours).alias("timestamp"))
    start, end = minute_window(F.col("timestamp"), WINDOW_MS)
    counts = click_counts(window_tallies(clicks.select("key", start.alias("window_start"), end.alias("window_end"), F.lit(False).alias("late"))))
    records = counts.select(F.concat_ws("/", "kind", "count_key").alias("key"), count_body(None, "kind").alias("value"))
    write_keyed_records(records, f"{out_dir}/changelog")
    published = spark.read.parquet(f"{out_dir}/changelog").select(F.from_json("value", _COUNT).alias("c"))
    published.select(
        "c.kind", F.col("c.key").alias("count_key"), F.col("c.count").alias("count_value"), F.col("c.lastUpdated").alias("last_updated")
    ).write.mode("overwrite").parquet(f"{out_dir}/serving")
    return out_dir


def clicks_to_serving(spark: SparkSession, base_dir: str, out_dir: str | None = None, utc_offset_hours: float = 1) -> DataFrame:
    """Run the whole path and return the counts of the serving table."""
    out_dir = run_clicks_to_serving(spark, base_dir, out_dir or new_work_dir(spark, "clicks_to_serving"), utc_offset_hours)
    return spark.read.parquet(f"{out_dir}/serving").select("kind", "count_key", "count_value")


CLICKS_TO_SERVING_SQL = """
WITH clicks AS (
  SELECT user_id, epoch_ms(received_at - INTERVAL 1 HOUR) // 60000 * 60000 AS start_ms
  FROM (SELECT DISTINCT ON (request_id) * FROM click_requests) WHERE user_id IS NOT NULL
)
SELECT 'user' AS kind, user_id AS count_key, count(*) AS count_value FROM clicks GROUP BY user_id
UNION ALL SELECT 'global', 'global', count(*) FROM clicks HAVING count(*) > 0
UNION ALL SELECT 'window', user_id || '-window-' || start_ms || '-' || (start_ms + 60000), count(*) FROM clicks GROUP BY user_id, start_ms
"""

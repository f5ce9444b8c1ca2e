"""The click log: an append-only table of accepted clicks, and the reads it serves.

Clicks are logged as (user, local click time, session). The log is written
partitioned by click date. The service answers per-user and total counts,
a user's history newest first, and publishes each logged click as a keyed
JSON event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.clickjson import with_click_fields
from streamtally.operators.running import running_aggregate
from streamtally.sources.sinks import read_if_there

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def log_rows(events: DataFrame) -> DataFrame:
    """Log rows of decoded clicks that have a user (record key) and an event time.

    (partition, offset) name the source record, so the log gets at most one
    row per record however often the job runs.
    """
    return events.where(F.col("record_key").isNotNull() & F.col("event_time").isNotNull()).select(
        "partition",
        "offset",
        F.col("record_key").alias("user_id"),
        F.col("event_time").alias("click_timestamp"),
        F.lit(None).cast("string").alias("session_id"),
        F.to_date("event_time").alias("click_date"),
    )


def log_rejects(events: DataFrame) -> DataFrame:
    """Decoded clicks the log refuses: no user or no event time."""
    reason = F.when(F.col("record_key").isNull(), F.lit("null_user")).otherwise(F.lit("null_time"))
    return events.where(F.col("record_key").isNull() | F.col("event_time").isNull()).select(
        "partition", "offset", "record_key", "event_time", reason.alias("reason")
    )


def of_dates(log: DataFrame, rows: DataFrame) -> DataFrame:
    """The part of a log, stored by click date, that has the dates of ``rows``; null counts as a date."""
    dates = [x.click_date for x in rows.select("click_date").distinct().collect()]
    return log.where(F.col("click_date").isin([d for d in dates if d]) | (F.col("click_date").isNull() & F.lit(None in dates)))


def without_logged(rows: DataFrame, logged: DataFrame, record: tuple[str, ...]) -> DataFrame:
    """Rows whose record the log doesn't hold at their date."""
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"l.{c}")) for c in ("click_date", *record)]
    return rows.alias("r").join(logged.alias("l"), same, "left_anti")


def write_log(rows: DataFrame, path: str, record: tuple[str, ...] = ("partition", "offset")) -> None:
    """Add log rows below ``path``, partitioned by click date; rows already there stay.

    The columns ``record`` identify the logged record within its date.

    Only records that the log does not hold yet are added, so a run over the
    same feed adds nothing and late clicks join the rows of their old date.
    Rows are range-partitioned on (date, user, record): each task writes a
    contiguous, user-sorted slice (so per-user reads skip row groups by their
    statistics), and neither a busy day nor a heavy user ends up in one task.
    Late clicks add files whose range holds many users; their Bloom filters
    tell a reader of one user which row groups to skip.
    """
    logged = read_if_there(rows.sparkSession, path, rows.schema)
    if logged is not None:
        rows = without_logged(rows, of_dates(logged, rows), record)
    (
        rows.repartitionByRange("click_date", "user_id", *record)
        .sortWithinPartitions("click_date", "user_id", *record)
        .write.mode("append")
        .option("parquet.bloom.filter.enabled#user_id", "true")
        .partitionBy("click_date")
        .parquet(path)
    )


def click_event_body() -> Column:
    """JSON click event of a log row."""
    return F.to_json(
        F.struct(
            F.col("user_id").alias("userId"),
            F.lit("click").alias("action"),
            F.date_format("click_timestamp", ISO_MICROS).alias("timestamp"),
        )
    )


def click_events_of_log(log: DataFrame) -> DataFrame:
    """Each logged click as a keyed JSON click event (key = user id)."""
    return log.select("id", F.col("user_id").alias("key"), click_event_body().alias("value"))


def lost_clicks(log: DataFrame, events: DataFrame) -> DataFrame:
    """Users and times with more logged clicks than delivered events (``key``, ``value`` records).

    An event names its user and time but not its log row, so both sides are
    counted per pair; one aggregate over them together needs no join.
    """
    delivered = with_click_fields(events.select("value")).where("click_ok")
    both = log.select("user_id", "click_timestamp", F.lit(1).alias("_row"), F.lit(0).alias("_event")).unionByName(
        delivered.select(F.col("click_user").alias("user_id"), F.col("click_time").alias("click_timestamp"), F.lit(0).alias("_row"), F.lit(1).alias("_event"))
    )
    pairs = both.groupBy("user_id", "click_timestamp").agg(F.sum("_row").alias("logged"), F.sum("_event").alias("delivered"))
    return pairs.withColumn("missing", F.col("logged") - F.col("delivered")).where("missing > 0")


def missing_events(lost: DataFrame) -> DataFrame:
    """The events to publish again: as many per user and time as are missing."""
    return lost.select(F.explode(F.sequence(F.lit(1), "missing")), "user_id", "click_timestamp").select(
        F.col("user_id").alias("key"), click_event_body().alias("value")
    )


def log_user_counts(lookups: DataFrame, log: DataFrame) -> DataFrame:
    """Rows of the log per requested user, 0 when none (exact text match)."""
    per_user = log.groupBy(F.col("user_id").alias("count_key")).agg(F.count("*").alias("_n"))
    return lookups.select("lookup_id", "count_key").join(per_user, "count_key", "left").select(
        "lookup_id", "count_key", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("user_clicks")
    )


def log_total_count(log: DataFrame) -> DataFrame:
    """Exactly one row with the number of log rows."""
    return log.agg(F.count("*").cast("long").alias("total_clicks"))


def user_stats(log: DataFrame) -> DataFrame:
    """Every user's log count beside the log's total (a scalar subquery, no join)."""
    total = log.select(F.count("*")).scalar()
    return log.groupBy("user_id").agg(F.count("*").alias("user_click_count")).select(
        "user_id", "user_click_count", total.cast("long").alias("total_click_count")
    )


def click_history(lookups: DataFrame, log: DataFrame, slices: int | None = None) -> DataFrame:
    """Every logged click of each requested user, newest first, with its position.

    Requested users are the distinct non-null keys asked about. Positions
    are a running count per user in (time desc, id desc) order, which
    ``running_aggregate`` slices by time for a user with a large history.
    """
    asked = lookups.where(F.col("count_key").isNotNull()).select(F.col("count_key").alias("user_id")).distinct()
    rows = log.join(asked, "user_id", "left_semi")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    t_us = F.timestamp_diff("MICROSECOND", epoch, F.col("click_timestamp"))
    prepared = rows.withColumn("_t", -t_us).withColumn("_i", -F.col("id")).withColumn("_one", F.lit(1).cast("long"))
    ranked = running_aggregate(
        prepared,
        keys=["user_id"],
        order=["_t", "_i"],
        sums={"_one": "position"},
        slices=slices,
    )
    return ranked.select("user_id", F.col("position").cast("long"), "id", "click_timestamp", "session_id")


def user_history(log: DataFrame, user_id: str, record: tuple[str, ...] = ("id",)) -> DataFrame:
    """One user's logged clicks, newest first, on equal times by ``record``; reads only row groups that may hold the user."""
    return log.where(F.col("user_id") == F.lit(user_id)).orderBy(F.desc("click_timestamp"), *[F.desc(c) for c in record])


def daily_users(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users and exact rows per click date (HyperLogLog++)."""
    return log.groupBy(F.to_date("click_timestamp").alias("click_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("distinct_users"), F.count("*").alias("clicks")
    )


def session_activity(log: DataFrame) -> DataFrame:
    """Per session of the click log: its users, clicks, first and last click and duration.

    Rows without a session are left out. All parts are mergeable aggregates,
    so a heavy user's many sessions spread over tasks like any others.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("click_timestamp"))
    return (
        log.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.countDistinct("user_id").alias("users"),
            F.min("user_id").alias("user_id"),
            F.count("*").alias("clicks"),
            F.min("click_timestamp").alias("first_click"),
            F.max("click_timestamp").alias("last_click"),
            ((F.max(micros) - F.min(micros)) / F.lit(1_000_000)).alias("duration_seconds"),
        )
    )


def daily_retention(log: DataFrame) -> DataFrame:
    """Of the users who first clicked on a day, how many clicked again so many days later.

    A user's days are collected as a set, merged map-side and no longer than
    the log's span in days, so a heavy user costs no more than any other.
    """
    users = log.groupBy("user_id").agg(F.collect_set(F.to_date("click_timestamp")).alias("days"))
    returns = users.select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day"))
    active = returns.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_number")).agg(F.count("*").alias("active_users"))
    # Day 0 has every user of the cohort; a cohort has one row per day here.
    everyone = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return active.withColumn("cohort_users", everyone).select(
        "cohort_date", "day_number", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )

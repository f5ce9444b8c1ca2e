"""Click counting: decode the click feed and count clicks per user, globally and per minute.

Counts use the record key and the record timestamp; the payload's user and
time are decoded for the click log and for checks, never for counting. A
record is *counted* when its (partition, offset) is seen for the first time
and its body decodes. Null keys count only in the global total.

Window counts follow a zero-grace rule: each feed partition has a clock, the
greatest record time among earlier-offset counted records with a key, and a
record whose one-minute window has ended by that clock is late. Late records
still count for their user and globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.clickjson import with_click_fields
from streamtally.functions.countkeys import KIND_GLOBAL, KIND_USER, KIND_WINDOW, GLOBAL_KEY, window_key
from streamtally.operators.running import running_aggregate
from streamtally.sources.envelope import distinct_records, minute_window, utc_day, utc_day_start, utc_hour_start
from streamtally.sources.sinks import checkpointed

WINDOW_MS = 60_000


def decoded_clicks(feed: DataFrame) -> DataFrame:
    """Every feed row with its decoded body (no dedup, no row dropped)."""
    narrow = feed.select(
        "partition", "offset", F.col("key").alias("record_key"), F.col("timestamp").alias("record_time"), "value"
    )
    return with_click_fields(narrow)


def click_events(feed: DataFrame) -> DataFrame:
    """Typed clicks: one row per distinct record whose body decodes."""
    events = decoded_clicks(feed).where("click_ok").select(
        "partition",
        "offset",
        "record_key",
        "record_time",
        F.col("click_user").alias("user_id"),
        F.col("click_action").alias("action"),
        F.col("click_time").alias("event_time"),
    )
    return distinct_records(events)


def click_rejects(feed: DataFrame) -> DataFrame:
    """Records whose body is null or not a valid click, with the reason."""
    rejects = decoded_clicks(feed).where(~F.col("click_ok")).select(
        "partition",
        "offset",
        F.col("record_key").alias("key"),
        "value",
        F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("corrupt")).alias("reason"),
    )
    return distinct_records(rejects)


def decodable_records(feed: DataFrame) -> DataFrame:
    """Decodable records, copies included, narrowed to (partition, offset, key, timestamp)."""
    narrow = with_click_fields(feed.select("partition", "offset", "key", "timestamp", "value"))
    return narrow.where("click_ok").select("partition", "offset", "key", "timestamp")


def counted_records(feed: DataFrame) -> DataFrame:
    """Distinct decodable records.

    The body is decoded before the dedup shuffle, so only narrow rows move.
    """
    return distinct_records(decodable_records(feed))


def staged_records(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Each distinct record once, decoded: (partition, offset, key, timestamp, click_ok, value).

    ``value`` is kept only for records that do not decode, so the staged
    table stays narrow; counts and rejects are both read from it. With
    ``strict``, a body that is there but no click ends the job in an error.
    """
    where = F.concat(F.lit("Malformed click record at partition "), "partition", F.lit(", offset "), "offset")
    rejected = F.when(F.col("value").isNotNull(), F.raise_error(where).cast("string")) if strict else F.col("value")
    decoded = with_click_fields(feed.select("partition", "offset", "key", "timestamp", "value"))
    return distinct_records(
        decoded.select(
            "partition",
            "offset",
            "key",
            "timestamp",
            "click_ok",
            F.when(~F.col("click_ok"), rejected).alias("value"),
        )
    )


def counted_of_staged(staged: DataFrame) -> DataFrame:
    """Counted records of a staged table."""
    return staged.where("click_ok").select("partition", "offset", "key", "timestamp")


def rejects_of_staged(staged: DataFrame) -> DataFrame:
    """Rejected records of a staged table, with the reason."""
    return staged.where(~F.col("click_ok")).select(
        "partition",
        "offset",
        "key",
        "value",
        F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("corrupt")).alias("reason"),
    )


def user_click_counts(counted: DataFrame) -> DataFrame:
    """All-time count per non-null record key, exact text."""
    return (
        counted.where(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("user_key"))
        .agg(F.count("*").alias("click_count"))
    )


def global_click_count(counted: DataFrame) -> DataFrame:
    """One row keyed 'global' with the count of every counted record; none when empty."""
    return (
        counted.agg(F.count("*").alias("click_count"))
        .where(F.col("click_count") > 0)
        .select(F.lit(GLOBAL_KEY).alias("count_key"), "click_count")
    )


def windowed_click_counts(counted: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Counts per key and epoch-aligned tumbling window, late records included."""
    start, end = minute_window(F.col("timestamp"), size_ms)
    return (
        counted.where(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("user_key"), start.alias("window_start"), end.alias("window_end"))
        .agg(F.count("*").alias("click_count"))
        .withColumn("window_key", window_key(F.col("user_key"), F.col("window_start"), F.col("window_end")))
        .select("user_key", "window_start", "window_end", "window_key", "click_count")
    )


def daily_click_counts(counted: DataFrame) -> DataFrame:
    """Counts per key and UTC day of the record time."""
    return (
        counted.where(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("user_key"), utc_day_start(F.col("timestamp")).alias("day_start"))
        .agg(F.count("*").alias("click_count"))
    )


def with_lateness(counted: DataFrame, size_ms: int = WINDOW_MS, slices: int | None = None) -> DataFrame:
    """Add each record's window, its partition clock and a ``late`` flag.

    The clock at a record is the greatest timestamp among counted records
    with a non-null key, of the same partition, at lower offsets. It is a
    running maximum per feed partition in offset order; ``running_aggregate``
    cuts each partition into offset ranges so a partition never sits in one
    task. Null-key records get a window but are never late and do not move
    the clock.
    """
    prepared = counted.withColumn(
        "_clock_src", F.when(F.col("key").isNotNull(), F.unix_micros("timestamp"))
    )
    clocked = running_aggregate(
        prepared,
        keys=["partition"],
        order=["offset"],
        maxes={"_clock_src": "_clock_us"},
        include_current=False,
        slices=slices,
    )
    start, end = minute_window(F.col("timestamp"), size_ms)
    return (
        clocked.withColumn("window_start", start)
        .withColumn("window_end", end)
        .withColumn("clock", F.timestamp_micros("_clock_us"))
        .withColumn(
            "late",
            F.col("key").isNotNull() & F.coalesce(F.col("window_end") <= F.col("clock"), F.lit(False)),
        )
        .drop("_clock_src", "_clock_us")
    )


def late_clicks(lateness: DataFrame) -> DataFrame:
    """Late records with their window and the partition clock that closed it."""
    return lateness.where("late").select(
        "partition",
        "offset",
        F.col("key").alias("user_key"),
        F.col("timestamp").alias("record_time"),
        "window_start",
        "window_end",
        "clock",
    )


def late_click_summary(lateness: DataFrame) -> DataFrame:
    """Per partition: keyed records, late ones and the largest lateness in milliseconds."""
    keyed = lateness.where(F.col("key").isNotNull())
    lateness_ms = F.unix_millis("clock") - F.unix_millis("timestamp")
    return keyed.groupBy("partition").agg(
        F.count("*").alias("records"),
        F.count(F.when(F.col("late"), 1)).alias("late_records"),
        F.max(F.when(F.col("late"), lateness_ms)).alias("max_lateness_ms"),
    )


def window_tallies(lateness: DataFrame) -> DataFrame:
    """Per (key, window): all counted records and the on-time ones (null key kept as a group).

    User, global and window counts all roll up from this table, so the
    feed is scanned and shuffled once for all three.
    """
    return lateness.groupBy(F.col("key"), "window_start", "window_end").agg(
        F.count("*").alias("records"),
        F.count(F.when(~F.col("late"), 1)).alias("on_time"),
    )


def rolled_up_tallies(tallies: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """User, global and on-time window totals of the tallies as (kind, count_key, count_value), zeros included.

    All three come from one aggregate over grouping sets, so the tallies are read once.
    With ``changes``, more tallies, these are added and only the totals they change are returned.
    """
    window = ["key", "window_start", "window_end"]
    sums = ["records", "on_time"]
    if changes is not None:
        added = changes.select(*window, *sums, *[F.col(c).alias(f"new_{c}") for c in sums])
        tallies = tallies.select(*window, *sums).unionByName(added, allowMissingColumns=True)
        sums += ["new_records", "new_on_time"]
    counts = tallies.groupingSets([window, ["key"], []], *window).agg(
        F.grouping_id().alias("left_out"), *[F.sum(c).alias(c) for c in sums]
    )
    # One bit per column that a grouping leaves out.
    is_window, is_user = F.col("left_out") == 0b000, F.col("left_out") == 0b011
    if changes is not None:
        counts = counts.where(F.when(is_window, F.col("new_on_time")).otherwise(F.col("new_records")) != 0)
    return counts.select(
        F.when(is_window, KIND_WINDOW).when(is_user, KIND_USER).otherwise(KIND_GLOBAL).alias("kind"),
        F.when(is_window, window_key(F.col("key"), F.col("window_start"), F.col("window_end")))
        .when(is_user, F.col("key"))
        .otherwise(GLOBAL_KEY)
        .alias("count_key"),
        F.when(is_window, F.col("on_time")).otherwise(F.col("records")).cast("long").alias("count_value"),
    ).where("count_key is not null")


def click_counts(tallies: DataFrame) -> DataFrame:
    """The counter's output: every count that is not zero."""
    return rolled_up_tallies(tallies).where("count_value > 0")


def count_body(clock: Column | None = None, *more: str) -> Column:
    """JSON body {key, count, lastUpdated} of a count row and its columns ``more``; ``lastUpdated`` is local ISO text of ``clock`` (now)."""
    clock = clock if clock is not None else F.localtimestamp()
    stamp = F.date_format(clock, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.to_json(
        F.struct(*more, F.col("count_key").alias("key"), F.col("count_value").alias("count"), stamp.alias("lastUpdated"))
    )


def count_records(counts: DataFrame, clock: Column | None = None) -> DataFrame:
    """Wire records of counts: key = count_key, value = the JSON body."""
    return counts.select(F.col("count_key").alias("key"), count_body(clock).alias("value"))


def click_count_reconciliation(counted: DataFrame, lateness: DataFrame) -> DataFrame:
    """Per user: all-time count = on-time window counts + late records, checked."""
    lateness = checkpointed(lateness)
    tallies = window_tallies(lateness).where(F.col("key").isNotNull())
    per_user = tallies.groupBy(F.col("key").alias("user_key")).agg(
        F.sum("records").alias("user_count"),
        F.sum("on_time").alias("window_total"),
        (F.sum("records") - F.sum("on_time")).alias("late_count"),
    )
    late = lateness.where("late").groupBy(F.col("key").alias("user_key")).agg(F.count("*").alias("_late"))
    return (
        per_user.join(late, "user_key", "left")
        .select(
            "user_key",
            F.col("user_count").cast("long"),
            F.col("window_total").cast("long"),
            F.coalesce(F.col("_late"), F.lit(0)).cast("long").alias("late_count"),
        )
        .withColumn("balanced", F.col("user_count") == F.col("window_total") + F.col("late_count"))
    )


def trending_users(clicks: DataFrame, hours: int = 1, limit: int = 10) -> DataFrame:
    """The ``limit`` keys with most clicks in the last ``hours`` of record time.

    ``clicks`` may hold copies of a record: they don't move the end of the
    feed, a scalar subquery, and only the last hours' copies are removed.
    """
    t_end = clicks.select(F.max("timestamp")).scalar()
    recent = distinct_records(
        clicks.where(F.col("key").isNotNull() & (F.col("timestamp") >= t_end - F.expr(f"INTERVAL {int(hours)} HOURS")))
    )
    top = (
        recent.groupBy(F.col("key").alias("user_key"))
        .agg(F.count("*").alias("clicks"))
        .orderBy(F.desc("clicks"), F.asc("user_key"))
        .limit(limit)
    )
    return _ranked(top, [F.desc("clicks"), F.asc("user_key")]).select("rank", "user_key", "clicks")


def _ranked(df: DataFrame, order: list[Column]) -> DataFrame:
    """1-based rank over an already small (top-k) frame."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def hourly_active_users(counted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys and exact clicks per UTC hour (HyperLogLog++ sketches)."""
    return (
        counted.where(F.col("key").isNotNull())
        .groupBy(utc_hour_start(F.col("timestamp")).alias("hour_start"))
        .agg(F.approx_count_distinct("key", rsd).alias("active_users"), F.count("*").alias("clicks"))
    )


def top_clickers(counted: DataFrame, limit: int = 10, tracked: int = 10_000) -> DataFrame:
    """Approximate top users by all-time clicks with a mergeable frequent-items sketch.

    ``approx_top_k`` keeps at most ``tracked`` counters per partial
    aggregate, so memory is bounded whatever the number of users; its count
    error is a small fraction of the number of records.
    """
    top = counted.where(F.col("key").isNotNull()).select(
        F.expr(f"approx_top_k(key, {int(tracked)}, {int(tracked)})").alias("_top")
    )
    items = top.select(F.explode("_top").alias("_i")).select(
        F.col("_i.item").alias("user_key"), F.col("_i.count").cast("long").alias("est_clicks")
    )
    best = items.orderBy(F.desc("est_clicks"), F.asc("user_key")).limit(limit)
    return _ranked(best, [F.desc("est_clicks"), F.asc("user_key")]).select("rank", "user_key", "est_clicks")


def payload_key_mismatch(events: DataFrame) -> DataFrame:
    """Decoded clicks whose payload user differs from the record key (nulls compared too)."""
    return events.where(~F.col("record_key").eqNullSafe(F.col("user_id"))).select(
        "partition", "offset", "record_key", "user_id"
    )


def click_spikes(counted: DataFrame, factor: float = 4.0, min_clicks: int = 5) -> DataFrame:
    """Minutes in which a user clicked far more than usual.

    A user's usual rate is the mean of their per-minute counts over the
    minutes they were active. A minute is a spike when it holds at least
    ``min_clicks`` clicks and at least ``factor`` times the usual rate. The
    per-user mean is a window over the user's minute counts: a user has at
    most one row per minute of the feed's span, however many clicks they
    send, so no window grows with the data volume.
    """
    per_user = Window.partitionBy("user_key")
    return (
        windowed_click_counts(counted)
        .withColumn("usual_per_minute", F.avg("click_count").over(per_user))
        .withColumn("active_minutes", F.count("*").over(per_user))
        .withColumn("spike_ratio", F.col("click_count") / F.col("usual_per_minute"))
        .where((F.col("click_count") >= min_clicks) & (F.col("spike_ratio") >= factor))
        .select(
            "user_key",
            "window_start",
            "window_end",
            "click_count",
            "usual_per_minute",
            "active_minutes",
            "spike_ratio",
        )
    )


def running_click_counts(counted: DataFrame, slices: int | None = None) -> DataFrame:
    """Running per-user and global counts after each record, in (time, partition, offset) order.

    Both are running counts computed by ``running_aggregate``: the global one
    is a single key, so it is always cut into time slices, and so is any
    heavy user.
    """
    order = ["timestamp", "partition", "offset"]
    base = checkpointed(counted.withColumn("_one", F.lit(1).cast("long")))
    per_user = running_aggregate(
        base.where(F.col("key").isNotNull()),
        keys=["key"],
        order=order,
        sums={"_one": "user_running_count"},
        slices=slices,
    ).select("partition", "offset", "user_running_count")
    overall = running_aggregate(
        base.withColumn("_all", F.lit(0)),
        keys=["_all"],
        order=order,
        sums={"_one": "global_running_count"},
        slices=slices,
    )
    return overall.join(per_user, ["partition", "offset"], "left").select(
        "partition",
        "offset",
        F.col("key").alias("user_key"),
        F.col("timestamp").alias("record_time"),
        "user_running_count",
        "global_running_count",
    )


def strict_stops(feed: DataFrame) -> DataFrame:
    """Per feed partition, its malformed records and where a strict run would stop.

    ``counted_before`` is the number of clicks at lower offsets than the first
    malformed record, or of all clicks when there is none. Null bodies are
    skipped by a strict run and so aren't malformed.
    """
    decoded = with_click_fields(feed.select("partition", "offset", "value"))
    bad = ~F.col("click_ok") & F.col("value").isNotNull()
    records = checkpointed(distinct_records(decoded.select("partition", "offset", "click_ok", bad.alias("malformed"))))
    stops = records.groupBy("partition").agg(
        F.count(F.when(F.col("malformed"), 1)).alias("malformed"),
        F.min(F.when(F.col("malformed"), F.col("offset"))).alias("stop_offset"),
    )
    before = (
        records.where("click_ok")
        .select("partition", "offset")
        .join(stops.select("partition", "stop_offset"), "partition")
        .where("stop_offset is null or offset < stop_offset")
        .groupBy("partition")
        .agg(F.count("*").alias("counted_before"))
    )
    return stops.join(before, "partition", "left").select(
        "partition", "malformed", "stop_offset", F.coalesce("counted_before", F.lit(0)).cast("long").alias("counted_before")
    )


def click_visits(counted: DataFrame, timeout_minutes: float = 30, slices: int | None = None) -> DataFrame:
    """Each user's visits: runs of clicks with no gap longer than the timeout.

    A user's history is sliced by ``running_aggregate``, which gives every
    click its position and the time of the click before it. A visit ends
    where the next one starts, so only the first clicks of visits (at most
    one per timeout and user) meet in a window per user.
    """
    clicks = checkpointed(
        counted.where(F.col("key").isNotNull()).select(
            F.col("key").alias("user_key"), F.unix_micros("timestamp").alias("_us"), "partition", "offset", F.lit(1).cast("long").alias("_one")
        )
    )
    placed = running_aggregate(
        clicks, keys=["user_key"], order=["_us", "partition", "offset"], sums={"_one": "_at"}, previous={"_us": "_prev"}, slices=slices
    )
    timeout_us = round(timeout_minutes * 60_000_000)
    starts = placed.where(F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") > timeout_us)).select("user_key", "_us", "_at", "_prev")
    # One row after each user's last click closes the last visit.
    ends = clicks.groupBy("user_key").agg(
        F.lit(None).cast("long").alias("_us"), (F.count("*") + 1).alias("_at"), F.max("_us").alias("_prev")
    )
    following = Window.partitionBy("user_key").orderBy("_at")
    return (
        starts.unionByName(ends)
        .withColumn("_end", F.lead("_prev").over(following))
        .withColumn("clicks", F.lead("_at").over(following) - F.col("_at"))
        .where(F.col("_us").isNotNull())
        .select("user_key", F.timestamp_micros("_us").alias("visit_start"), F.timestamp_micros("_end").alias("visit_end"), "clicks")
    )


def daily_leaderboards(counted: DataFrame, limit: int = 10) -> DataFrame:
    """The top ``limit`` users by all-time clicks at the end of each day that has clicks.

    A user's count changes only on days they click, and nobody loses clicks.
    So whoever is on a day's board was, on the last day they clicked, among
    the first ``limit`` of that day's users. Only those places (``limit`` a
    day) are carried forward to later days, never every user.
    """
    if limit < 0:
        raise ValueError("limit must be at least 0")
    so_far = Window.partitionBy("user_key").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = Window.partitionBy("day").orderBy(F.desc("click_count"), F.asc("user_key"))
    daily = (
        counted.where(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("user_key"), utc_day(F.col("timestamp")).alias("day"))
        .agg(F.count("*").alias("_clicks"))
        .withColumn("click_count", F.sum("_clicks").over(so_far))
    )
    places = checkpointed(daily.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= limit))
    days = places.select(F.array_sort(F.collect_set("day"))).scalar()
    by_user = Window.partitionBy("user_key").orderBy("_at")
    standing = (
        places.select("user_key", "click_count", days.alias("_days"), "day")
        .withColumn("_at", F.array_position("_days", F.col("day")))
        .withColumn("_until", F.coalesce(F.lead("_at").over(by_user) - 1, F.size("_days")))
        .select("user_key", "click_count", "_days", F.explode(F.sequence("_at", "_until")).alias("_at"))
        .withColumn("day", F.element_at("_days", F.col("_at").cast("int")))
    )
    ranked = standing.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= limit)
    day_before = F.lag("_at").over(by_user) == F.col("_at") - 1
    return ranked.select("day", "rank", "user_key", "click_count", F.when(day_before, F.lag("rank").over(by_user)).alias("previous_rank"))


def click_sessions(events: DataFrame, log: DataFrame, timeout_minutes: float = 30, slices: int = 0) -> DataFrame:
    """Each keyed click with the browser session its user was last logged in.

    The session is that of the user's latest log row at or before the click,
    of equally late rows the one with the greatest id, if it is no older than
    the timeout. Clicks and log rows of a user are lined up in time and the
    latest row so far is a running maximum.

    No click needs log rows older than the timeout, so a user's time is cut
    into spans of twice the timeout that are lined up apart. Log rows that
    are still good when their span ends are there in the next one, too.
    ``slices`` cuts the spans of a user too busy for one task, see
    ``running_aggregate``.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    timeout = round(timeout_minutes * 60_000_000)
    length = max(2 * timeout, 60_000_000)

    def span(time: str) -> Column:
        """Start of the span that holds a time, in microseconds."""
        micros = F.timestamp_diff("MICROSECOND", epoch, F.col(time))
        return micros - F.pmod(micros, F.lit(length))

    own = span("click_timestamp")
    good_until = F.timestamp_diff("MICROSECOND", epoch, F.col("click_timestamp")) + timeout
    spans = F.when(good_until >= own + length, F.array(own, own + length)).otherwise(F.array(own))
    logged = log.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull()).select(
        F.col("user_id").alias("user_key"), F.explode(spans).alias("_span"), F.col("click_timestamp").alias("event_time"), F.lit(0).alias("_click"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.struct(F.col("click_timestamp").alias("seen_at"), "id", "session_id").alias("_seen"),
    )
    clicks = events.where("record_key is not null and event_time is not null").select(
        F.col("record_key").alias("user_key"), span("event_time").alias("_span"), "event_time", F.lit(1).alias("_click"),
        "partition", "offset", F.lit(None).cast(logged.schema["_seen"].dataType).alias("_seen"),
    )
    lined_up = running_aggregate(
        logged.unionByName(clicks), keys=["user_key", "_span"], order=["event_time", "_click", "partition", "offset"],
        maxes={"_seen": "_last"}, slices=slices,
    )
    recent = F.timestamp_diff("MICROSECOND", F.col("_last.seen_at"), F.col("event_time")) <= timeout
    return lined_up.where("_click = 1").select(
        "partition", "offset", "user_key", "event_time",
        F.when(recent, F.col("_last.session_id")).alias("session_id"),
        F.when(recent, F.col("_last.seen_at")).alias("seen_at"),
    )

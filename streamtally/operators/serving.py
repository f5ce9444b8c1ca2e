"""The serving table of latest counts and the queries it answers.

The click counter publishes absolute counts as a changelog of keyed JSON
records ``{"key": ..., "count": ..., "lastUpdated": ...}``. The serving job
upserts them into a table with one row per count key: the last arrival wins
even when it is smaller, and every applied update bumps the row's version.

Ordering of a key's updates: by offset when all of them sit in one topic
partition (the producer keeps a key in one partition), otherwise by record
time, then partition, then offset.

The read side answers lookups, a leaderboard and summaries. Keys are of kind
``global`` (exactly 'global'), ``window`` (``<user>-window-<ms>-<ms>``) or
``user``. The leaderboard and summary take user rows only; the
``*_with_windows`` variants reproduce the click service's read API, which only
excluded the global row and so let window rows compete with users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.clickjson import is_one_value
from streamtally.functions.countkeys import GLOBAL_KEY, KIND_USER, KIND_WINDOW, key_kind, window_key_parts
from streamtally.functions.once import with_columns_once
from streamtally.operators.running import running_aggregate
from streamtally.sources.envelope import distinct_records, utc_day
from streamtally.sources.sinks import checkpointed

_CORRUPT = "_corrupt"
_BODY = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

SERVING_COLUMNS = ["id", "count_key", "count_value", "last_updated", "version"]


def decode_changelog(changelog: DataFrame) -> DataFrame:
    """Every changelog row with its body key and count and, for unusable rows, the reason.

    The body is parsed once per row; the fields are read from that parse.
    """
    value = F.col("value")
    typed = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), "$.key", "variant"))
    fields = F.struct(F.from_json(value, _BODY, _JSON_OPTIONS).alias("body"), typed.alias("key_type"))
    parsed = with_columns_once(changelog, {"_parsed": F.when(is_one_value(value), fields)})
    parsed = parsed.select("*", F.col("_parsed.body").alias("_body"), F.col("_parsed.key_type").alias("_key_type"))
    body = F.col("_body")
    ok = body.isNotNull() & body[_CORRUPT].isNull()
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~ok, F.lit("corrupt"))
        .when(body["key"].isNull() | (F.col("_key_type") != "STRING"), F.lit("null_key"))
        .when(body["count"].isNull(), F.lit("null_count"))
    )
    return parsed.select(
        "key",
        "value",
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
        body["key"].alias("count_key"),
        body["count"].alias("count_value"),
        reason.alias("reason"),
    )


def changelog_updates(changelog: DataFrame) -> DataFrame:
    """Valid updates: one per distinct record with a JSON body holding a key and a count."""
    valid = decode_changelog(changelog).where(F.col("reason").isNull())
    return distinct_records(valid.select("partition", "offset", "record_time", "count_key", "count_value"))


def changelog_rejects(changelog: DataFrame) -> DataFrame:
    """Records the serving job skips, with the reason and the raw key and text."""
    bad = decode_changelog(changelog).where(F.col("reason").isNotNull())
    return distinct_records(bad.select("partition", "offset", "key", "value", "reason"))


def staged_changelog(changelog: DataFrame) -> DataFrame:
    """Each distinct record once, decoded, with the reason if it is no update; only rejects keep their raw key and text."""
    rejected = F.col("reason").isNotNull()
    return distinct_records(
        decode_changelog(changelog).select(
            "partition",
            "offset",
            "record_time",
            "count_key",
            "count_value",
            F.when(rejected, F.col("key")).alias("key"),
            F.when(rejected, F.col("value")).alias("value"),
            "reason",
            F.col("key").isNull().alias("null_key"),
        )
    )


def update_aggregates(updates: DataFrame) -> DataFrame:
    """Per key: the number of updates and the winning (last) update with its position.

    All parts are mergeable aggregates, so Spark combines them map-side and
    the key 'global', which receives an update per click, costs no more
    than any other; the same aggregate works as streaming state.
    """
    by_offset = F.struct("offset", "record_time", "partition", "count_value")
    by_time = F.struct("record_time", "partition", "offset", "count_value")
    return updates.groupBy("count_key").agg(
        F.count("*").alias("updates"),
        F.min("partition").alias("_pmin"),
        F.max("partition").alias("_pmax"),
        F.max(by_offset).alias("_last_by_offset"),
        F.max(by_time).alias("_last_by_time"),
    )


#: How the columns that tell a key's last update combine.
_LAST = {"_pmin": F.min, "_pmax": F.max, "_last_by_offset": F.max, "_last_by_time": F.max}
_LAST_TYPES = {
    "_pmin": "int",
    "_pmax": "int",
    "_last_by_offset": "struct<offset:bigint,record_time:timestamp,partition:int,count_value:bigint>",
    "_last_by_time": "struct<record_time:timestamp,partition:int,offset:bigint,count_value:bigint>",
}


def empty_positions(table: DataFrame) -> DataFrame:
    """A serving table that knows of no update yet (e.g. a snapshot)."""
    return table.select(*SERVING_COLUMNS, *[F.lit(None).cast(t).alias(c) for c, t in _LAST_TYPES.items()])


def merge_updates(table: DataFrame, updates: DataFrame, applied_at: Column | None = None) -> DataFrame:
    """Upsert a set of updates into a serving table that knows its last updates.

    ``table`` has the serving columns plus those of ``empty_positions``. A
    key's new count is that of its latest update, whether the latest is in
    ``updates`` or already applied: by offset while all updates of the key
    came from one partition, by record time otherwise. Its version rises by
    the number of updates. New keys start at version ``updates - 1`` and get
    fresh ids above every existing id. Merging in steps, in any order, gives
    the same counts and versions as merging at once.
    """
    return merge_aggregates(table, update_aggregates(updates), applied_at)


def merge_aggregates(table: DataFrame, aggs: DataFrame, applied_at: Column | None = None) -> DataFrame:
    """``merge_updates`` for updates already folded by ``update_aggregates``.

    When ``aggs`` has an ``applied_at`` column (the time each key's updates
    were applied, as kept by the streaming job) it is used as the rows'
    ``last_updated``; otherwise ``applied_at`` or the current local time.
    """
    if applied_at is None:
        applied_at = F.col("u.applied_at") if "applied_at" in aggs.columns else F.localtimestamp()
    joined = table.alias("t").join(aggs.alias("u"), F.col("t.count_key") == F.col("u.count_key"), "full_outer")
    has_t = F.col("t.count_key").isNotNull()
    has_u = F.col("u.count_key").isNotNull()
    last = {c: (F.least if how is F.min else F.greatest)(f"t.{c}", f"u.{c}") for c, how in _LAST.items()}
    last_count = F.when(last["_pmin"] == last["_pmax"], last["_last_by_offset"]["count_value"]).otherwise(
        last["_last_by_time"]["count_value"]
    )
    max_id = table.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    new_id = max_id + F.lit(1) + F.monotonically_increasing_id()
    return joined.select(
        F.when(has_t, F.col("t.id")).otherwise(new_id).alias("id"),
        F.coalesce(F.col("t.count_key"), F.col("u.count_key")).alias("count_key"),
        F.coalesce(last_count, F.col("t.count_value")).alias("count_value"),
        F.when(has_u, applied_at).otherwise(F.col("t.last_updated")).alias("last_updated"),
        F.when(has_t & has_u, F.col("t.version") + F.col("u.updates"))
        .when(has_u, F.col("u.updates") - 1)
        .otherwise(F.col("t.version"))
        .alias("version"),
        *[c.alias(name) for name, c in last.items()],
    )


def serving_merge(snapshot: DataFrame, updates: DataFrame, applied_at: Column | None = None) -> DataFrame:
    """The serving table after applying every update to the snapshot (with positions)."""
    return merge_updates(empty_positions(snapshot), updates, applied_at)


def update_days(updates: DataFrame) -> DataFrame:
    """The UTC day of each update's record time, for day-by-day merging."""
    return updates.withColumn("day", utc_day(F.col("record_time")))


def serving_with_kinds(serving: DataFrame) -> DataFrame:
    return serving.withColumn("kind", key_kind(F.col("count_key")))


def global_lookup(serving: DataFrame) -> DataFrame:
    """Exactly one row: the 'global' row's count, or 0."""
    return serving.agg(
        F.coalesce(F.max(F.when(F.col("count_key") == F.lit(GLOBAL_KEY), F.col("count_value"))), F.lit(0))
        .cast("long")
        .alias("global_count")
    )


def lookup_counts(lookups: DataFrame, serving: DataFrame) -> DataFrame:
    """The serving row of each request whose key exists, one row per request."""
    rows = serving.select("count_key", "count_value", "version")
    return lookups.select("lookup_id", "count_key").join(rows, "count_key").select(
        "lookup_id", "count_key", "count_value", "version"
    )


def lookup_user_counts(lookups: DataFrame, serving: DataFrame) -> DataFrame:
    """Each request's count from the serving table, 0 when the key is unknown or null."""
    rows = serving.select("count_key", F.col("count_value").alias("_v"))
    return lookups.select("lookup_id", "count_key").join(rows, "count_key", "left").select(
        "lookup_id", "count_key", F.coalesce(F.col("_v"), F.lit(0)).cast("long").alias("click_count")
    )


def count_key_exists(lookups: DataFrame, serving: DataFrame) -> DataFrame:
    """Whether each requested key has a serving row."""
    keys = serving.select("count_key", F.lit(True).alias("_hit"))
    return lookups.select("lookup_id", "count_key").join(keys, "count_key", "left").select(
        "lookup_id", "count_key", F.coalesce(F.col("_hit"), F.lit(False)).alias("present")
    )


def _key_prefix_number(key: Column) -> Column:
    """First seven UTF-8 bytes of a key as a number; it never decreases in code-point order."""
    head = F.substring(F.encode(key, "UTF-8"), 1, 7)
    return F.conv(F.rpad(F.hex(head), 14, "0"), 16, 10).cast("long")


def ranked_counts(serving: DataFrame, slices: int | None = None) -> DataFrame:
    """Every user row with its rank by count descending, ties by key ascending.

    A rank over the whole table is the number of rows with a higher count
    (a running sum over the distinct counts) plus the position within
    its count by key. The latter is a running count per count value, which
    ``running_aggregate`` slices by key prefix when many users share a count.
    """
    users = checkpointed(serving_with_kinds(serving).where(F.col("kind") == F.lit(KIND_USER)))
    per_value = users.groupBy("count_value").agg(F.count("*").alias("_same"))
    above = running_aggregate(
        per_value.withColumns({"_all": F.lit(0), "_down": -F.col("count_value")}),
        keys=["_all"],
        order=["_down"],
        sums={"_same": "_above"},
        include_current=False,
        slices=slices,
    ).select("count_value", "_above")
    within = running_aggregate(
        users.withColumn("_one", F.lit(1).cast("long")),
        keys=["count_value"],
        order=["count_key"],
        sums={"_one": "_pos"},
        slices=slices,
    )
    return within.join(above, "count_value").select(
        (F.col("_above") + F.col("_pos")).cast("long").alias("rank"),
        "count_key",
        "count_value",
        "last_updated",
    )


def leaderboard(serving: DataFrame, limit: int = 10, with_windows: bool = False) -> DataFrame:
    """Top rows by count (ties by key), ranked, with the number of rows returned.

    Only user rows take part unless ``with_windows``, in which case every row
    but 'global' does, as the click service's read API ranks them. The top-k is planned as
    a bounded take, not a full sort.
    """
    if limit < 0:
        raise ValueError("limit must be at least 0")
    if with_windows:
        rows = serving.where(F.col("count_key") != F.lit(GLOBAL_KEY))
    else:
        rows = serving_with_kinds(serving).where(F.col("kind") == F.lit(KIND_USER))
    order = [F.desc("count_value"), F.asc("count_key")]
    top = rows.select("count_key", "count_value", "last_updated").orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        F.col("count_key").alias("user_id"),
        F.col("count_value").alias("click_count"),
        "last_updated",
        F.count("*").over(Window.partitionBy()).cast("long").alias("total_users"),
    )


def click_summary(serving: DataFrame, with_windows: bool = False) -> DataFrame:
    """One row: the global total, the number of user rows and their mean count."""
    if with_windows:
        member = F.col("count_key") != F.lit(GLOBAL_KEY)
    else:
        member = key_kind(F.col("count_key")) == F.lit(KIND_USER)
    is_global = F.col("count_key") == F.lit(GLOBAL_KEY)
    return serving.agg(
        F.coalesce(F.max(F.when(is_global, F.col("count_value"))), F.lit(0)).cast("long").alias("total_clicks"),
        F.count(F.when(member, 1)).cast("long").alias("total_users"),
        F.coalesce(F.avg(F.when(member, F.col("count_value"))), F.lit(0.0)).alias("avg_clicks_per_user"),
    )


def count_key_kinds(serving: DataFrame) -> DataFrame:
    """Kind of each serving key, and for window keys the user and window bounds."""
    kind = key_kind(F.col("count_key"))
    user, start, end = window_key_parts(F.col("count_key"))
    is_window = kind == F.lit(KIND_WINDOW)
    return serving.select(
        "count_key",
        kind.alias("kind"),
        F.when(is_window, user).when(kind == F.lit(KIND_USER), F.col("count_key")).alias("user_key"),
        F.when(is_window, start).alias("window_start"),
        F.when(is_window, end).alias("window_end"),
        "count_value",
    )


def user_window_profile(serving: DataFrame) -> DataFrame:
    """Per user: window rows held, their total, the busiest count and its earliest window."""
    windows = count_key_kinds(serving).where(F.col("kind") == F.lit(KIND_WINDOW))
    busiest = F.min(F.struct((-F.col("count_value")).alias("neg"), F.col("window_start").alias("start")))
    return windows.groupBy("user_key").agg(
        F.count("*").alias("windows"),
        F.sum("count_value").cast("long").alias("window_clicks"),
        F.max("count_value").alias("max_window_count"),
        busiest["start"].alias("busiest_window_start"),
    )


def serving_log_drift(serving: DataFrame, log: DataFrame) -> DataFrame:
    """Per user key in either store: serving count, log rows and their difference."""
    users = serving_with_kinds(serving).where(F.col("kind") == F.lit(KIND_USER)).select(
        F.col("count_key").alias("user_key"), F.col("count_value").alias("_s")
    )
    logged = log.groupBy(F.col("user_id").alias("user_key")).agg(F.count("*").alias("_l"))
    return (
        users.join(logged, "user_key", "full_outer")
        .select(
            "user_key",
            F.coalesce(F.col("_s"), F.lit(0)).cast("long").alias("serving_count"),
            F.coalesce(F.col("_l"), F.lit(0)).cast("long").alias("log_count"),
        )
        .withColumn("drift", F.col("serving_count") - F.col("log_count"))
    )


def count_drops(updates: DataFrame, slices: int | None = None) -> DataFrame:
    """Updates whose count is below the key's previous valid update (a counter reset).

    The previous update is a lag per key; ``running_aggregate`` slices busy
    keys (such as 'global') into offset or time ranges. A key kept in one
    partition is ordered by offset, otherwise by time, partition, offset.
    """
    # One row per key; adaptive execution broadcasts it when small and
    # otherwise splits the partition of a key as busy as 'global'.
    updates = checkpointed(updates)
    spread = updates.groupBy("count_key").agg((F.min("partition") != F.max("partition")).alias("_spans"))
    tagged = updates.join(spread, "count_key")
    t_us = F.unix_micros("record_time")
    prepared = tagged.withColumn("_o1", F.when(F.col("_spans"), t_us).otherwise(F.lit(0)))
    lagged = running_aggregate(
        prepared,
        keys=["count_key"],
        order=["_o1", "partition", "offset"],
        previous={"count_value": "previous_count"},
        slices=slices,
    )
    return lagged.where(F.col("count_value") < F.col("previous_count")).select(
        "partition", "offset", "count_key", "previous_count", "count_value"
    )


def publish_delay(updates: DataFrame) -> DataFrame:
    """Per window count key: its updates, first and last one, and the final count's delay.

    ``final_delay_ms`` is the record time of the window's last update minus
    the window's end: how long after a minute closed the counter published
    its final count (negative when the last update came while it was open).
    """
    windows = updates.where(key_kind(F.col("count_key")) == F.lit(KIND_WINDOW))
    user, start, end = window_key_parts(F.col("count_key"))
    return (
        windows.groupBy("count_key")
        .agg(
            F.count("*").alias("updates"),
            F.min("record_time").alias("first_update"),
            F.max("record_time").alias("last_update"),
        )
        .select(
            "count_key",
            user.alias("user_key"),
            start.alias("window_start"),
            end.alias("window_end"),
            "updates",
            "first_update",
            "last_update",
            (F.unix_millis("last_update") - F.unix_millis(end)).alias("final_delay_ms"),
        )
    )


def answers_as_of(lookups: DataFrame, updates: DataFrame, snapshot: DataFrame, slices: int | None = None) -> DataFrame:
    """Each request with the count that was current when it was asked.

    Requests and updates of a key are lined up in time; the latest update so
    far is a running maximum, which ``running_aggregate`` slices for keys such
    as 'global'. A request without an earlier update gets the snapshot's
    count, and 0 if the key is not there either.
    """
    update = F.struct("record_time", "partition", "offset", "count_value")
    changes = updates.select(
        "count_key", F.col("record_time").alias("at"), F.lit(0).alias("_asks"), "partition", "offset",
        update.alias("_update"), F.lit(None).cast("long").alias("lookup_id"),
    )
    asked = lookups.select(
        "count_key", F.col("asked_at").alias("at"), F.lit(1).alias("_asks"), F.lit(0).alias("partition"), F.col("lookup_id").alias("offset"),
        F.lit(None).cast(changes.schema["_update"].dataType).alias("_update"), "lookup_id",
    )
    answered = running_aggregate(
        changes.unionByName(asked),
        keys=["count_key"],
        order=["at", "_asks", "partition", "offset"],
        maxes={"_update": "_latest"},
        slices=slices,
    ).where("_asks = 1")
    known = snapshot.select("count_key", F.col("count_value").alias("_stored"))
    return answered.join(known, "count_key", "left").select(
        "lookup_id",
        "count_key",
        F.col("at").alias("asked_at"),
        F.coalesce("_latest.count_value", "_stored", F.lit(0)).cast("long").alias("click_count"),
        F.col("_latest.record_time").alias("updated_at"),
    )

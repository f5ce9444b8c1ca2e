"""Click counts kept up to date from exports of the feed that come in any order.

Exports may overlap and may fill old gaps. Applying one costs what it
changes: user and global counts grow by the records seen for the first time.
Whether a click was on time depends on the records before it in its partition,
so only clicks from an export's lowest offset on are judged again.

What is kept is additive: the counted records, and per export the change of
every window tally. The counts at any moment are the sums of the changes. An
export is numbered and its changes are committed last, so one that failed
half-way is applied again under its number and replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.operators.clicks import WINDOW_MS, click_counts, count_records, counted_records, rolled_up_tallies
from streamtally.operators.running import running_aggregate
from streamtally.sources.envelope import minute_window
from streamtally.sources.sinks import checkpointed, read_committed_batches, write_batch

RECORDS = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
CHANGES = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("records", T.LongType()),
        T.StructField("on_time", T.LongType()),
    ]
)
#: Ranges of offsets per task, so that hashing deals every task about as much, and the most offsets of a range.
RANGES_PER_TASK = 8
MOST_OFFSETS = 1_000_000
PUBLISHED = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def tally_changes(kept: DataFrame, export: DataFrame, slices: int | None = None) -> tuple[DataFrame, DataFrame]:
    """What an export adds to the kept records: the new records, and the change of each window tally.

    Both inputs hold counted records; the export's may be copies of kept
    ones. A click is late if its window had ended by the latest keyed record
    before it. That clock is taken once over the kept records and once over
    all, and the difference of the two verdicts is the change.

    What is known per feed partition goes to every task: a topic has few
    partitions, and records dealt out by them would meet in as few tasks.
    Records are dealt out by ranges of offsets instead. Copies share a range
    and a range has each offset once, so one shuffle serves to drop the
    copies and to run the clocks, and no range holds more than its width.
    """
    slices = slices or int(export.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    export = checkpointed(export.select(*RECORDS.names))
    first = export.groupBy("partition").agg(F.min("offset").alias("_from"), F.max("offset").alias("_to"))
    touched = kept.select(*RECORDS.names).join(F.broadcast(first), "partition")
    keyed_time = F.when(F.col("key").isNotNull(), F.unix_micros("timestamp"))
    clocks = touched.groupBy("partition").agg(
        F.max(F.when(F.col("offset") < F.col("_from"), keyed_time)).alias("_start"), F.max("offset").alias("_kept_to")
    )
    known = checkpointed(first.join(F.broadcast(clocks), "partition", "left"))
    offsets = known.agg(F.sum(F.greatest("_to", "_kept_to") - F.col("_from") + 1)).first()[0] or 0
    width = min(offsets // (slices * RANGES_PER_TASK) + 1, MOST_OFFSETS)
    tail = touched.where("offset >= _from").select(*RECORDS.names, F.lit(True).alias("_kept"))
    dealt = (
        tail.unionByName(export.withColumn("_kept", F.lit(False)))
        .join(F.broadcast(known.select("partition", "_from")), "partition", "left")
        .select(*RECORDS.names, "_kept", F.expr(f"(offset - _from) div {width}").alias("_range"))
        .repartition("partition", "_range")
    )
    records = dealt.groupBy("partition", "_range", "offset").agg(
        F.any_value("key").alias("key"), F.any_value("timestamp").alias("timestamp"), F.max("_kept").alias("_kept")
    )
    timed = running_aggregate(
        records.withColumns({"_all": keyed_time, "_old": F.when(F.col("_kept"), keyed_time)}),
        keys=["partition"],
        order=["offset"],
        maxes={"_all": "_clock", "_old": "_old_clock"},
        include_current=False,
        sliced_by="_range",
    ).join(F.broadcast(known.select("partition", "_start")), "partition", "left")
    start, end = minute_window(F.col("timestamp"), WINDOW_MS)

    def on_time(clock: str):
        closed = F.unix_micros(end) <= F.greatest(clock, "_start")
        return F.when(F.col("key").isNotNull() & F.coalesce(closed, F.lit(False)), 0).otherwise(1)

    judged = checkpointed(
        timed.select(
            *RECORDS.names, "_kept", start.alias("window_start"), end.alias("window_end"),
            on_time("_clock").alias("_now"), F.when(F.col("_kept"), on_time("_old_clock")).otherwise(0).alias("_before"),
        )
    )
    changes = judged.groupBy("key", "window_start", "window_end").agg(
        F.count(F.when(~F.col("_kept"), 1)).alias("records"), F.sum(F.col("_now") - F.col("_before")).alias("on_time")
    )
    return judged.where(~F.col("_kept")).select(*RECORDS.names), changes.where("records <> 0 or on_time <> 0")


def _applied(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_committed_batches(spark, f"{out_dir}/changes", CHANGES)


def kept_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts over all exports applied so far: (kind, count_key, count_value)."""
    return click_counts(_applied(spark, out_dir))


def published_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The keyed JSON records published so far, with the number of their export as ``batch_id``."""
    return read_committed_batches(spark, f"{out_dir}/published", PUBLISHED)


def apply_export(feed: DataFrame, out_dir: str) -> int:
    """Bring the counts kept below ``out_dir`` up to date with an export of the feed; returns the export's number.

    Publishes the new value of every count that changed. A window whose
    clicks all turned out late is published as 0 and has no count any more.
    One export is applied at a time.
    """
    spark = feed.sparkSession
    last = _applied(spark, out_dir).agg(F.max("batch_id")).first()[0]
    number = 0 if last is None else last + 1
    kept = read_committed_batches(spark, f"{out_dir}/records", RECORDS).where(F.col("batch_id") < number)
    new, changes = tally_changes(kept, counted_records(feed))
    write_batch(new, f"{out_dir}/records", number)
    changes = checkpointed(changes.select([F.col(f.name).cast(f.dataType) for f in CHANGES]))
    write_batch(count_records(rolled_up_tallies(_applied(spark, out_dir), changes)), f"{out_dir}/published", number)
    write_batch(changes, f"{out_dir}/changes", number)
    return number

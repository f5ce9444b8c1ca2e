"""The serving job as Structured Streaming queries.

The first query decodes the count changelog once and lands its valid updates
and rejects, each record once however often it is delivered. The second folds
the updates of a key into their number and the last one with its position,
kept by Spark as streaming state. Each batch writes the keys it changed,
stamped with the time it applied them.

The serving table is readable at any time: the snapshot merged with each
key's latest committed aggregate, by the same rules as the batch merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamtally.operators import serving as S
from streamtally.sources.envelope import observed
from streamtally.sources.sinks import compact_batches, read_if_there, read_latest, write_batch
from streamtally.streaming.landing import first_deliveries, land, landed_stream, start_query

#: A landed record; ``outcome`` is update or rejected.
LANDED = (
    "partition int, offset long, record_time timestamp, count_key string, count_value long, "
    "key string, value string, reason string, outcome string"
)

_POSITION_OFFSET = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("record_time", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("count_value", T.LongType()),
    ]
)
_POSITION_TIME = T.StructType(
    [
        T.StructField("record_time", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("count_value", T.LongType()),
    ]
)
AGGREGATE_ROW = T.StructType(
    [
        T.StructField("count_key", T.StringType()),
        T.StructField("updates", T.LongType()),
        T.StructField("_pmin", T.IntegerType()),
        T.StructField("_pmax", T.IntegerType()),
        T.StructField("_last_by_offset", _POSITION_OFFSET),
        T.StructField("_last_by_time", _POSITION_TIME),
        T.StructField("applied_at", T.TimestampNTZType()),
    ]
)


def decoded_updates(changelog: DataFrame) -> DataFrame:
    """Valid updates and rejected records of the changelog stream, once each."""
    rejected = F.col("reason").isNotNull()
    narrow = S.decode_changelog(changelog).select(
        "partition",
        "offset",
        F.unix_micros("record_time").alias("time_us"),
        F.when(~rejected, F.col("count_key")).alias("count_key"),
        F.coalesce("count_value", F.lit(0)).cast("long").alias("count_value"),
        F.when(rejected, F.col("key")).alias("key"),
        F.when(rejected, F.col("value")).alias("value"),
        "reason",
        F.when(rejected, "rejected").otherwise("update").alias("outcome"),
    )
    new = first_deliveries(narrow)
    return new.withColumn("record_time", F.timestamp_micros("time_us")).drop("time_us", "clock")


def start_serving_stream(
    changelog: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str = "1 second",
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Start the queries writing ``records`` and ``updates`` below ``out_dir``."""
    timing = (available_now, processing_time)
    landing = land(decoded_updates(observed(changelog, "count_changelog")), f"{out_dir}/records", f"{checkpoint_dir}/records", *timing)

    def emit(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed.withColumn("applied_at", F.localtimestamp()), f"{out_dir}/updates", batch_id)

    landed = landed_stream(changelog.sparkSession, f"{out_dir}/records", LANDED, files_per_batch)
    aggs = S.update_aggregates(landed.where("outcome = 'update'"))
    return [landing, start_query(aggs, aggs.writeStream.outputMode("update").foreachBatch(emit), f"{checkpoint_dir}/updates", *timing)]


def rejected_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Changelog records the job skipped, once each, with the reason."""
    found = read_if_there(spark, f"{out_dir}/records", LANDED)
    found = spark.createDataFrame([], LANDED) if found is None else found
    return found.where("outcome = 'rejected'").select("partition", "offset", "key", "value", "reason")


def current_serving_table(spark: SparkSession, snapshot: DataFrame, out_dir: str) -> DataFrame:
    """The serving table as of the last committed batch."""
    aggs = read_latest(spark, f"{out_dir}/updates", AGGREGATE_ROW, ["count_key"]).drop("batch_id")
    return S.merge_aggregates(S.empty_positions(snapshot), aggs).select(*S.SERVING_COLUMNS)


def compact_updates(spark: SparkSession, out_dir: str) -> None:
    """Fold the emitted updates into one latest-per-key table for readers."""
    compact_batches(spark, f"{out_dir}/updates", AGGREGATE_ROW, ["count_key"])

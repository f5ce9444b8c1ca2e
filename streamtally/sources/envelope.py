"""Message-topic records: the envelope every feed shares.

A topic record is a key and a text body plus the topic partition, the offset
within that partition and the sender's timestamp. Dumps of a topic may hold
the same record more than once (an export delivered twice); a record is
identified by (partition, offset) and its copies are equal in every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

RECORD_ID = ["partition", "offset"]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic dump (Parquet) with the fixed envelope schema, never inferred."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Read a Kafka topic as envelope rows (needs the Kafka connector on the classpath)."""
    raw = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition",
        "offset",
        "timestamp",
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep each (partition, offset) once.

    Copies of a record are equal in every column, so any copy may be kept.
    Callers project the columns they need (and derive per-row values) before
    calling this, so the shuffle carries narrow rows only.
    """
    return df.dropDuplicates(RECORD_ID)


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp (time-zone independent)."""
    return F.unix_millis(ts)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_day_start(ts: Column) -> Column:
    """Start of the UTC day holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)) * F.lit(86_400_000_000))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def minute_window(ts: Column, size_ms: int = 60_000) -> tuple[Column, Column]:
    """Epoch-aligned half-open tumbling window [start, end) of ``size_ms`` holding ``ts``."""
    start_ms = F.floor(F.unix_millis(ts) / F.lit(size_ms)) * F.lit(size_ms)
    return F.timestamp_millis(start_ms), F.timestamp_millis(start_ms + F.lit(size_ms))


def observed(feed: DataFrame, name: str) -> DataFrame:
    """``feed`` with in-flight metrics attached under ``name``.

    Rows, null keys, null values and the latest record time are computed
    as the rows pass, with no extra scan; streaming queries report them per
    micro-batch in ``lastProgress["observedMetrics"]``.
    """
    return feed.observe(
        name,
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.max("timestamp").alias("max_time"),
    )

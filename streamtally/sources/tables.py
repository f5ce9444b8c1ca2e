"""Database tables of the click service, read with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COUNT_SNAPSHOT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("count_key", T.StringType()),
        T.StructField("count_value", T.LongType()),
        T.StructField("last_updated", T.TimestampNTZType()),
        T.StructField("version", T.LongType()),
    ]
)

CLICK_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("click_timestamp", T.TimestampNTZType()),
        T.StructField("session_id", T.StringType()),
    ]
)

COUNT_LOOKUPS = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("count_key", T.StringType()),
        T.StructField("asked_at", T.TimestampType()),
    ]
)

CLICK_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def read_count_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The serving table of latest counts as it stood before the changelog."""
    return spark.read.schema(COUNT_SNAPSHOT).parquet(path)


def read_click_log(spark: SparkSession, path: str) -> DataFrame:
    """The click service's log of accepted clicks."""
    return spark.read.schema(CLICK_LOG).parquet(path)


def read_count_lookups(spark: SparkSession, path: str) -> DataFrame:
    """Keys that clients asked the serving side about."""
    return spark.read.schema(COUNT_LOOKUPS).parquet(path)


def read_click_requests(spark: SparkSession, path: str) -> DataFrame:
    """Click requests as the web servers received them, copies included."""
    return spark.read.schema(CLICK_REQUESTS).parquet(path)


def save_for_lookups(serving: DataFrame, name: str, path: str, buckets: int = 200) -> None:
    """Save a serving table as table ``name`` at ``path``, bucketed and sorted by count key.

    Joins on the key then read it as it lies: requests are sent to the
    buckets, the table itself is never shuffled. Aim at some 100 MB a bucket.
    """
    rows = serving.select(*COUNT_SNAPSHOT.names).repartition(buckets, "count_key")
    rows.write.bucketBy(buckets, "count_key").sortBy("count_key").option("path", path).mode("overwrite").saveAsTable(name)


def open_for_lookups(spark: SparkSession, name: str, path: str, buckets: int = 200) -> DataFrame:
    """The table saved by ``save_for_lookups``, also in a session whose catalog doesn't know it yet."""
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in COUNT_SNAPSHOT)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY (count_key) SORTED BY (count_key) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return spark.table(name)

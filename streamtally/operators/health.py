"""In-flight metrics of the topic feeds: volume, replayed copies, nulls, offset and time span."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feed_health(feed: DataFrame, name: str) -> DataFrame:
    """Per partition of one feed: rows, distinct records, copies, null keys and values, spans.

    Rows are first folded per record (partition, offset), a shuffle of narrow
    rows with no hot key, and then per partition, where each task only
    carries partial counts.
    """
    per_record = feed.groupBy("partition", "offset").agg(
        F.count("*").alias("_copies"),
        F.max(F.col("key").isNull().cast("int")).alias("_null_key"),
        F.max(F.col("value").isNull().cast("int")).alias("_null_value"),
        F.min("timestamp").alias("_ts"),
    )
    return per_record.groupBy("partition").agg(
        F.lit(name).alias("feed"),
        F.sum("_copies").cast("long").alias("rows"),
        F.count("*").cast("long").alias("records"),
        (F.sum("_copies") - F.count("*")).cast("long").alias("replayed"),
        F.sum("_null_key").cast("long").alias("null_keys"),
        F.sum("_null_value").cast("long").alias("null_values"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("_ts").alias("min_time"),
        F.max("_ts").alias("max_time"),
    ).select(
        "feed",
        "partition",
        "rows",
        "records",
        "replayed",
        "null_keys",
        "null_values",
        "min_offset",
        "max_offset",
        "min_time",
        "max_time",
    )


def feeds_health(feeds: dict[str, DataFrame]) -> DataFrame:
    """Metrics of several feeds, one row per feed and partition."""
    return reduce(DataFrame.unionByName, [feed_health(df, name) for name, df in feeds.items()])

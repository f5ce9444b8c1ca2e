"""Click intake as a stream: log every request once, publish its click event, set aside those without a user.

Requests may be delivered again after any delay. A request is new when no
earlier batch logged its id, which the log itself tells: copies are equal, so
only the log's dates of the current batch are read.

A batch publishes its events before it adds to the log. If it fails in
between and runs again, it finds the same new requests (rows of its own are
no earlier rows), publishes the same events and logs what is still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamtally.operators.clicklog import click_event_body, of_dates, without_logged, write_log
from streamtally.sources.sinks import checkpointed, read_committed_batches, read_if_there, write_batch, write_keyed_records
from streamtally.sources.tables import CLICK_REQUESTS

LOG = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("click_timestamp", T.TimestampNTZType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("click_date", T.DateType()),
    ]
)
EVENTS = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
_REQUEST = ("request_id",)


def stream_requests(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A folder of click-request Parquet files read as a stream."""
    reader = spark.readStream.schema(CLICK_REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _table(spark: SparkSession, path: str) -> DataFrame:
    found = read_if_there(spark, path, LOG)
    return spark.createDataFrame([], LOG) if found is None else found


def logged_clicks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The click log kept below ``out_dir``, one row per request with a user."""
    return _table(spark, f"{out_dir}/log")


def rejected_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Requests without a user, once each."""
    return _table(spark, f"{out_dir}/rejects")


def published_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The click events published below ``out_dir``: keyed JSON records, one per logged click."""
    return read_committed_batches(spark, f"{out_dir}/events", EVENTS)


def take_in_requests(requests: DataFrame, out_dir: str, batch_id: int = 0, kafka: tuple[str, str] | None = None) -> None:
    """Take in one batch of requests; run again under its number, it leaves the same log and events."""
    rows = checkpointed(
        requests.dropDuplicates(list(_REQUEST)).select(
            "request_id",
            "user_id",
            F.col("received_at").alias("click_timestamp"),
            "session_id",
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.to_date("received_at").alias("click_date"),
        )
    )
    clicks = rows.where("user_id is not null")
    earlier = of_dates(logged_clicks(requests.sparkSession, out_dir), clicks).where(F.col("batch_id") < batch_id)
    new = checkpointed(without_logged(clicks, earlier, _REQUEST).select(*LOG.names))
    events = new.select(F.col("user_id").alias("key"), click_event_body().alias("value"))
    if kafka:
        write_keyed_records(events, kafka_servers=kafka[0], topic=kafka[1])
    else:
        write_batch(events, f"{out_dir}/events", batch_id)
    write_log(new, f"{out_dir}/log", _REQUEST)
    write_log(rows.where("user_id is null"), f"{out_dir}/rejects", _REQUEST)


def start_click_intake(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str = "1 second",
    kafka: tuple[str, str] | None = None,
) -> StreamingQuery:
    """Start the intake writing ``log``, ``rejects`` (both by click date) and ``events`` below ``out_dir``.

    ``out_dir`` belongs to one checkpoint. With ``kafka`` = (bootstrap
    servers, topic) events go to that topic instead, at least once.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        take_in_requests(batch, out_dir, batch_id, kafka)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(apply)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()

"""The weather job as Structured Streaming queries.

The first query parses the feed once and lands its hot readings and rejects,
each record once however often it is delivered. The second folds the readings
into exact sums per station, kept by Spark as streaming state; each micro-batch
emits the reports of the stations that changed, and a station's latest report
replaces the earlier ones. No late reading is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamtally.operators import weather as W
from streamtally.sources.envelope import observed
from streamtally.sources.sinks import compact_batches, read_committed_batches, read_if_there, read_latest, write_batch, write_keyed_records
from streamtally.streaming.landing import first_deliveries, land, landed_stream, start_query

REPORT_COLUMNS = ["station", "n", "avg_temp_f", "avg_humidity", "report"]
REPORT_ROW = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("avg_temp_f", T.DoubleType()),
        T.StructField("avg_humidity", T.DoubleType()),
        T.StructField("report", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

#: A landed record; ``outcome`` is hot or rejected.
LANDED = "partition int, offset long, station string, temp_f double, humidity string, key string, value string, reason string, outcome string"


def usable_records(stream: DataFrame) -> DataFrame:
    """Hot readings and rejected records of the stream, once each; cool readings are left out."""
    fielded = W.with_fields(stream)
    outcome = W.reading_outcome(fielded)
    rejected = outcome.isin(W.REJECT_REASONS)
    narrow = fielded.select(
        "partition",
        "offset",
        F.when(~rejected | (outcome == "bad_humidity"), F.col("station")).alias("station"),
        F.coalesce(W.to_fahrenheit(F.col("temp_c")), F.lit(0.0)).alias("temp_f"),
        F.col("humidity").cast("string").alias("humidity"),
        F.when(rejected, F.col("key")).alias("key"),
        F.when(rejected, F.col("value")).alias("value"),
        F.when(rejected, outcome).alias("reason"),
        F.when(rejected, "rejected").otherwise(outcome).alias("outcome"),
    )
    return first_deliveries(narrow.where("outcome in ('hot', 'rejected')")).drop("clock")


def folded_sums(landed: DataFrame) -> DataFrame:
    """Exact sums per station; a hot reading without a usable humidity only creates its station."""
    return W.station_sums(landed.where("station is not null").withColumn("humidity", F.col("humidity").cast("double")))


def start_station_reports(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str = "1 second",
    kafka: tuple[str, str] | None = None,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Start the queries writing ``records`` and ``reports`` below ``out_dir``.

    ``kafka`` = (bootstrap servers, topic) also publishes each changed
    station's report, keyed by station, to that topic. ``files_per_batch``
    bounds the landed files that one batch of reports takes.
    """
    timing = (available_now, processing_time)
    landing = land(usable_records(observed(stream, "weather_feed")), f"{out_dir}/records", f"{checkpoint_dir}/records", *timing)
    path = f"{out_dir}/reports"

    def emit(changed: DataFrame, batch_id: int) -> None:
        reports = W.station_reports(changed).withColumns({"key": F.col("station"), "value": F.col("report")})
        write_batch(reports, path, batch_id)
        if kafka:
            written = changed.sparkSession.read.parquet(f"{path}/batch_id={batch_id}")
            write_keyed_records(written, kafka_servers=kafka[0], topic=kafka[1])

    sums = folded_sums(landed_stream(stream.sparkSession, f"{out_dir}/records", LANDED, files_per_batch))
    return [landing, start_query(sums, sums.writeStream.outputMode("update").foreachBatch(emit), f"{checkpoint_dir}/reports", *timing)]


def rejected_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Unusable records set aside by the job, once each, with the reason."""
    found = read_if_there(spark, f"{out_dir}/records", LANDED)
    found = spark.createDataFrame([], LANDED) if found is None else found
    return found.where("outcome = 'rejected'").select("partition", "offset", "key", "value", "reason")


def emitted_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every report the job emitted (committed batches), with its batch id."""
    return read_committed_batches(spark, f"{out_dir}/reports", REPORT_ROW)


def latest_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each station's latest report: the row of its highest batch."""
    return read_latest(spark, f"{out_dir}/reports", REPORT_ROW, ["station"]).select(*REPORT_COLUMNS)


def compact_reports(spark: SparkSession, out_dir: str) -> None:
    """Fold the emitted reports into one latest-per-station table for readers."""
    compact_batches(spark, f"{out_dir}/reports", REPORT_ROW, ["station"])

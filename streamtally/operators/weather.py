"""Weather readings: parse sensor lines, keep hot readings, average per station.

A reading line is ``station,temperature,humidity`` in degrees Celsius and
percent. The job keeps readings strictly above 30 °C, converts them to
Fahrenheit rounded to one decimal, and keeps all-time sums per station from
which it publishes the mean temperature and humidity as a French sentence.

Every operator here is a ``DataFrame -> DataFrame`` function over envelope
rows (or their parsed form) and works on batch and streaming frames alike,
except the history and quantile reports, which are batch only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.numbers import (
    HUMIDITY_SCALE,
    TEMP_SCALE,
    exact_mean_double,
    exact_mean_text,
    exact_sum_aggs,
    exact_sum_double,
    parse_number,
    to_fahrenheit,
)
from streamtally.functions.once import with_columns_once
from streamtally.operators.running import running_aggregate
from streamtally.sources.envelope import RECORD_ID, distinct_records, utc_day
from streamtally.sources.sinks import checkpointed

HOT_THRESHOLD_C = 30.0

# Report sentences of the station job, as its consumers expect them.
REPORT_TEMPLATE = "{station} : Température Moyenne = {temp}°F, Humidité Moyenne = {humidity}%"
NO_DATA_TEMPLATE = "{station} : Aucune donnée"

REJECT_REASONS = ["null_value", "too_few_fields", "bad_temperature", "bad_humidity"]


def _fields(value: Column) -> Column:
    """Comma-separated fields, trailing empty fields dropped as the JVM's split does."""
    return F.split(F.regexp_replace(value, r",+\z", ""), ",", -1)


def with_fields(records: DataFrame) -> DataFrame:
    """Add the raw text fields and parsed numbers of each line (no row dropped).

    Adds ``n_fields``, ``station``, ``raw_temp``, ``temp_c``, ``raw_humidity``
    and ``humidity``; the last five are null when the line has fewer than
    three fields. The split and the number parses run once per line.
    """
    split = with_columns_once(records, {"_parts": _fields(F.col("value"))})
    parts = F.col("_parts")
    enough = F.size(parts) >= 3
    fields = with_columns_once(
        split,
        {
            "n_fields": F.when(F.col("value").isNotNull(), F.size(parts)),
            "station": F.when(enough, F.get(parts, 0)),
            "raw_temp": F.when(enough, F.get(parts, 1)),
            "raw_humidity": F.when(enough, F.get(parts, 2)),
            "temp_c": F.when(enough, parse_number(F.get(parts, 1))),
            "humidity": F.when(enough, parse_number(F.get(parts, 2))),
        },
    )
    return fields.drop("_parts")


def is_hot(temp_c: Column, threshold: float = HOT_THRESHOLD_C) -> Column:
    """Strictly above the threshold; NaN is never hot (it compares high in Spark)."""
    return (temp_c > F.lit(float(threshold))) & ~F.isnan(temp_c)


def reading_outcome(fielded: DataFrame, threshold: float = HOT_THRESHOLD_C) -> Column:
    """One outcome per record: a reject reason, else ``hot`` or ``cool``."""
    hot = is_hot(F.col("temp_c"), threshold)
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("n_fields") < 3, F.lit("too_few_fields"))
        .when(F.col("temp_c").isNull(), F.lit("bad_temperature"))
        .when(hot & F.col("humidity").isNull(), F.lit("bad_humidity"))
        .when(hot, F.lit("hot"))
        .otherwise(F.lit("cool"))
    )


def parse_readings(records: DataFrame) -> DataFrame:
    """Typed readings of the lines that have a station and a numeric temperature.

    Extra fields are ignored and humidity is not validated here: it is null
    when field 3 is not a number, and ``raw_humidity`` keeps its text.
    """
    return (
        with_fields(records)
        .where(F.col("temp_c").isNotNull())
        .select(
            "partition",
            "offset",
            F.col("timestamp").alias("record_time"),
            "station",
            "temp_c",
            "humidity",
            "raw_humidity",
        )
    )


def rejected_readings(records: DataFrame, threshold: float = HOT_THRESHOLD_C) -> DataFrame:
    """Records the job cannot use, with the reason.

    Bad humidity only rejects a hot reading; a cool reading is dropped by the
    threshold before its humidity matters.
    """
    fielded = with_fields(records)
    return (
        fielded.withColumn("reason", reading_outcome(fielded, threshold))
        .where(F.col("reason").isin(REJECT_REASONS))
        .select("partition", "offset", "value", "reason")
    )


def hot_readings(readings: DataFrame, threshold: float = HOT_THRESHOLD_C) -> DataFrame:
    """Readings strictly above the threshold, converted to Fahrenheit, keyed by station."""
    return readings.where(is_hot(F.col("temp_c"), threshold)).select(
        "partition",
        "offset",
        "record_time",
        "station",
        to_fahrenheit(F.col("temp_c")).alias("temp_f"),
        "humidity",
    )


def _totals_aggs() -> list[Column]:
    valid = F.col("humidity").isNotNull()
    return [
        F.count(F.when(valid, 1)).alias("n"),
        *exact_sum_aggs(F.col("temp_f"), valid, TEMP_SCALE, "t"),
        *exact_sum_aggs(F.col("humidity"), valid, HUMIDITY_SCALE, "h"),
    ]


def station_sums(hot: DataFrame) -> DataFrame:
    """Per station, the exact-sum aggregates of its hot readings.

    A hot reading whose humidity is not a number is skipped whole but still
    creates the station's row. The aggregates are all sums and counts, so
    Spark combines them map-side before the shuffle and the busiest station
    costs no more than any other; they also serve as streaming state.
    """
    return hot.groupBy("station").agg(*_totals_aggs())


def station_totals(sums: DataFrame) -> DataFrame:
    """All-time sums of Fahrenheit temperature and humidity and the reading count."""
    n = F.col("n")
    return sums.select(
        "station",
        "n",
        exact_sum_double("t", n).alias("sum_temp_f"),
        exact_sum_double("h", n).alias("sum_humidity"),
    )


def station_averages(sums: DataFrame) -> DataFrame:
    """Mean temperature and humidity per station; null when nothing was counted."""
    n = F.col("n")
    return sums.select(
        "station",
        "n",
        exact_mean_double("t", n).alias("avg_temp_f"),
        exact_mean_double("h", n).alias("avg_humidity"),
    )


def report_text(station: Column, n: Column, temp_text: Column, humidity_text: Column) -> Column:
    """The published sentence, or the no-data sentence when nothing was counted."""
    head, rest = REPORT_TEMPLATE.split("{station}")
    t_before, t_after = rest.split("{temp}")
    h_before, h_after = t_after.split("{humidity}")
    report = F.concat(station, F.lit(head + t_before), temp_text, F.lit(h_before), humidity_text, F.lit(h_after))
    no_data = F.concat(station, F.lit(NO_DATA_TEMPLATE.replace("{station}", "")))
    return F.when(n > 0, report).otherwise(no_data)


def station_reports(sums: DataFrame, *more: str) -> DataFrame:
    """Per station: count, means, the report sentence with exact rounded means, and the columns ``more``."""
    n = F.col("n")
    return sums.select(
        "station",
        "n",
        exact_mean_double("t", n).alias("avg_temp_f"),
        exact_mean_double("h", n).alias("avg_humidity"),
        report_text(F.col("station"), n, exact_mean_text("t", n), exact_mean_text("h", n)).alias("report"),
        *more,
    )


def staged_readings(feed: DataFrame, threshold: float = HOT_THRESHOLD_C) -> DataFrame:
    """Each distinct record once, parsed: what the station sums and the rejects need of it.

    ``station``, ``temp_f`` and ``humidity`` are there for hot readings only,
    ``reason`` and the raw ``value`` for rejects only, so most rows are narrow.
    """
    fielded = with_fields(feed.select("partition", "offset", "key", "value"))
    outcome = reading_outcome(fielded, threshold)
    hot, rejected = outcome.isin("hot", "bad_humidity"), outcome.isin(REJECT_REASONS)
    return distinct_records(
        fielded.select(
            "partition",
            "offset",
            F.when(hot, F.col("station")).alias("station"),
            F.when(hot, to_fahrenheit(F.col("temp_c"))).alias("temp_f"),
            F.when(hot, F.col("humidity")).alias("humidity"),
            F.when(rejected, F.col("value")).alias("value"),
            F.when(rejected, outcome).alias("reason"),
            F.col("key").isNull().alias("null_key"),
        )
    )


def hot_readings_of_feed(feed: DataFrame, threshold: float = HOT_THRESHOLD_C) -> DataFrame:
    """Distinct hot readings of a raw feed; lines are parsed before the shuffle."""
    narrow = feed.select("partition", "offset", "timestamp", "value")
    return distinct_records(hot_readings(parse_readings(narrow), threshold))


def station_report_batch(feed: DataFrame, threshold: float = HOT_THRESHOLD_C) -> DataFrame:
    """Whole weather job over a raw feed: one report per station with a hot reading."""
    return station_reports(station_sums(hot_readings_of_feed(feed, threshold)))


def station_running_means(hot: DataFrame, slices: int | None = None) -> DataFrame:
    """Each station's running mean after every hot reading, in record-time order.

    A reading with non-numeric humidity changes nothing and repeats the
    previous values. The running sums are computed by ``running_aggregate``,
    which splits a busy station's history into time slices so no single task
    holds it whole.
    """
    valid = F.col("humidity").isNotNull()
    prepared = hot.select(
        "station",
        "partition",
        "offset",
        "record_time",
        F.when(valid, 1).otherwise(0).cast("long").alias("c"),
        F.when(valid, F.col("temp_f")).alias("st"),
        F.when(valid, F.col("humidity")).alias("sh"),
    )
    running = running_aggregate(
        prepared,
        keys=["station"],
        order=["record_time", "partition", "offset"],
        sums={"c": "n", "st": "sum_t", "sh": "sum_h"},
        slices=slices,
    )
    n = F.col("n")
    return running.select(
        "station",
        "partition",
        "offset",
        "record_time",
        "n",
        F.when(n > 0, F.col("sum_t") / n).alias("avg_temp_f"),
        F.when(n > 0, F.col("sum_h") / n).alias("avg_humidity"),
    )


def reading_quality_daily(feed: DataFrame) -> DataFrame:
    """Per UTC day, the number of records of each outcome (hot, cool or a reject reason)."""
    fielded = with_fields(feed.select("partition", "offset", "timestamp", "value"))
    outcomes = fielded.select(
        "partition", "offset", utc_day(F.col("timestamp")).alias("day"), reading_outcome(fielded).alias("outcome")
    )
    return distinct_records(outcomes).groupBy("day", "outcome").agg(F.count("*").alias("records"))


def station_hot_share(readings: DataFrame) -> DataFrame:
    """Per station, how many readings it sent and the share above 30 °C."""
    hot = is_hot(F.col("temp_c"))
    return (
        readings.groupBy("station")
        .agg(F.count("*").alias("readings"), F.count(F.when(hot, 1)).alias("hot"))
        .withColumn("hot_share", F.col("hot") / F.col("readings"))
    )


def station_temperature_quantiles(hot: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each station's finite hot temperatures.

    ``percentile_approx`` keeps a bounded sketch per station and merges
    partial sketches map-side, so a busy station needs no more memory than a
    quiet one. Its rank error is at most n / ``accuracy``.
    """
    finite = ~F.isnan("temp_f") & (F.abs("temp_f") != F.lit(float("inf")))
    q = F.percentile_approx("temp_f", [0.5, 0.9, 0.99], accuracy)
    return (
        hot.where(finite)
        .groupBy("station")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("station", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def weather_records(feed: DataFrame) -> DataFrame:
    """The topic dump with each (partition, offset) once, columns unchanged."""
    return distinct_records(feed).select("key", "value", *RECORD_ID, "timestamp")


def station_reading_gaps(readings: DataFrame, slices: int | None = None) -> DataFrame:
    """Per station, its readings and the longest silence between two consecutive ones.

    Readings are ordered by record time, partition and offset; the gap is
    the time from one reading to the next in milliseconds. The previous
    reading of each row comes from ``running_aggregate``, which slices a busy
    station's history by time. ``gap_start`` is the earliest reading that
    opens a longest gap; stations with a single reading have no gap.
    """
    t_ms = F.unix_millis("record_time")
    prepared = readings.select("station", "partition", "offset", "record_time", t_ms.alias("_t"))
    lagged = running_aggregate(
        prepared,
        keys=["station"],
        order=["_t", "partition", "offset"],
        previous={"_t": "_prev"},
        slices=slices,
    )
    gap = F.col("_t") - F.col("_prev")
    return (
        lagged.groupBy("station")
        .agg(
            F.count("*").alias("readings"),
            F.min("record_time").alias("first_reading"),
            F.max("record_time").alias("last_reading"),
            F.max(gap).alias("max_gap_ms"),
            F.min(F.when(gap.isNotNull(), F.struct((-gap).alias("neg"), F.col("_prev").alias("start")))).alias("_g"),
        )
        .select(
            "station",
            "readings",
            "first_reading",
            "last_reading",
            "max_gap_ms",
            F.timestamp_millis(F.col("_g.start")).alias("gap_start"),
        )
    )


def station_hot_spells(readings: DataFrame, threshold: float = HOT_THRESHOLD_C, slices: int | None = None) -> DataFrame:
    """Unbroken runs of readings above ``threshold`` per station, with their length and peak.

    All readings of one spell have the same number of cool readings before
    them. That running count numbers the spells, so a spell of any length is
    a partial aggregate and never sits in one task.
    """
    hot = is_hot(F.col("temp_c"), threshold)
    counted = running_aggregate(
        readings.select("station", "record_time", "partition", "offset", "temp_c", F.when(hot, 0).otherwise(1).cast("long").alias("_cool")),
        keys=["station"],
        order=["record_time", "partition", "offset"],
        sums={"_cool": "_spell"},
        slices=slices,
    )
    return (
        counted.where("_cool = 0")
        .groupBy("station", "_spell")
        .agg(
            F.min(F.struct("record_time", "partition", "offset")).alias("_first"),
            F.max("record_time").alias("spell_end"),
            F.count("*").alias("readings"),
            F.max("temp_c").alias("peak_c"),
        )
        .select(
            "station",
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"),
            F.col("_first.record_time").alias("spell_start"),
            "spell_end",
            "readings",
            "peak_c",
        )
    )


def _is_finite(number: Column) -> Column:
    return ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))


def station_daily_climate(readings: DataFrame) -> DataFrame:
    """Per station and UTC day, the range and mean of its finite temperatures and its mean humidity.

    ``max_at`` is when the day's highest temperature was first read.
    Humidity that is missing or not finite is left out of its own mean only.
    """
    hottest = F.max(F.struct("temp_c", (-F.unix_micros("record_time")).alias("neg_us")))
    return (
        readings.where(_is_finite(F.col("temp_c")))
        .groupBy("station", utc_day(F.col("record_time")).alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.min("temp_c").alias("min_c"),
            F.max("temp_c").alias("max_c"),
            F.avg("temp_c").alias("mean_c"),
            F.timestamp_micros(-hottest["neg_us"]).alias("max_at"),
            F.avg(F.when(_is_finite(F.col("humidity")), F.col("humidity"))).alias("mean_humidity"),
        )
    )


def _medians(counts: DataFrame, value: str, name: str, slices: int | None) -> DataFrame:
    """Exact median of ``value`` per station, each value counting ``n`` times.

    The median's place is found in a running count over a station's distinct
    values, which ``running_aggregate`` slices when a station has many.
    """
    placed = running_aggregate(counts, keys=["station"], order=[value], sums={"n": "_upto"}, slices=slices)
    totals = counts.groupBy("station").agg(F.sum("n").alias("_total"))
    half = F.col("_total") / 2
    # With an even number of values the median is the mean of the middle two.
    lower = F.min(F.when(F.col("_upto") >= half, F.col(value)))
    upper = F.min(F.when(F.col("_upto") > half, F.col(value)))
    return placed.join(totals, "station").groupBy("station").agg((lower / 2 + upper / 2).alias(name))


def station_outliers(readings: DataFrame, factor: float = 5.0, slices: int | None = None) -> DataFrame:
    """Readings further from their station's median temperature than ``factor`` times the median distance.

    Both medians are exact and ignore readings that are not finite, which are
    always listed. Equal temperatures of a station are counted before
    anything is sorted, so a busy station costs what its distinct
    temperatures cost. Distances within 1e-9 degrees of the limit pass.
    """
    readings = checkpointed(readings.select("partition", "offset", "station", "record_time", "temp_c"))
    finite = _is_finite(F.col("temp_c"))
    counts = checkpointed(readings.where(finite).groupBy("station", "temp_c").agg(F.count("*").alias("n")))
    usual = checkpointed(_medians(counts, "temp_c", "usual_c", slices))
    distance = F.abs(F.col("temp_c") - F.col("usual_c"))
    distances = counts.join(usual, "station").groupBy("station", distance.alias("distance")).agg(F.sum("n").alias("n"))
    stations = usual.join(_medians(distances, "distance", "spread_c", slices), "station")
    return (
        readings.join(stations, "station", "left")
        .where(~finite | (distance - F.lit(float(factor)) * F.col("spread_c") > 1e-9))
        .select("partition", "offset", "station", "record_time", "temp_c", "usual_c", "spread_c")
    )

"""Weather jobs over a folder of tables (``<base_dir>/weather_feed.parquet``).

Each function takes the Spark session and the folder holding the tables and
returns a DataFrame. Jobs that publish (the station report job and its
publisher) also write their outputs below ``out_dir``, which defaults to a
fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import weather as W
from streamtally.operators.run_report import RunAccount
from streamtally.sources.envelope import distinct_records, read_feed
from streamtally.sources.sinks import new_work_dir, write_keyed_records


def feed_path(base_dir: str, table: str = "weather_feed") -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def _narrow_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, feed_path(base_dir)).select("partition", "offset", "timestamp", "value")


def weather_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weather topic dump with each record once."""
    return W.weather_records(read_feed(spark, feed_path(base_dir)))


def parse_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings (station, temperature, humidity) of the usable lines."""
    return distinct_records(W.parse_readings(_narrow_feed(spark, base_dir)))


def rejected_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable weather records with their reason; only rejects are shuffled."""
    return distinct_records(W.rejected_readings(_narrow_feed(spark, base_dir)))


def hot_readings_fahrenheit(spark: SparkSession, base_dir: str, threshold: float = W.HOT_THRESHOLD_C) -> DataFrame:
    """Readings above ``threshold`` °C in Fahrenheit, keyed by station."""
    return W.hot_readings_of_feed(read_feed(spark, feed_path(base_dir)), threshold)


def station_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time sums per station over its hot readings."""
    return W.station_totals(W.station_sums(W.hot_readings_of_feed(read_feed(spark, feed_path(base_dir)))))


def station_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean Fahrenheit temperature and humidity per station."""
    return W.station_averages(W.station_sums(W.hot_readings_of_feed(read_feed(spark, feed_path(base_dir)))))


def run_station_report_job(
    spark: SparkSession,
    base_dir: str,
    out_dir: str,
    threshold: float = W.HOT_THRESHOLD_C,
    kafka: tuple[str, str] | None = None,
) -> str:
    """The whole weather job: write rejects, the report table and keyed report records.

    Layout below ``out_dir``: ``rejects`` (partition, offset, value, reason),
    ``reports`` (the report table) and ``published`` (key = station, value =
    report text). With ``kafka`` = (bootstrap servers, topic) the records go
    to that topic instead. Returns ``out_dir``.
    """
    account = RunAccount("station_report_batch")
    staged = W.staged_readings(account.reading(read_feed(spark, feed_path(base_dir))), threshold)
    rejected = F.col("reason").isNotNull()
    staged = account.keeping(staged, F.col("null_key"), F.col("reason").eqNullSafe("null_value"), rejected)
    staged.write.mode("overwrite").parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    records.where(rejected).select("partition", "offset", "value", "reason").write.mode("overwrite").parquet(f"{out_dir}/rejects")
    reports = W.station_reports(W.station_sums(records.where("station is not null")))
    account.returning(reports).write.mode("overwrite").parquet(f"{out_dir}/reports")
    account.write(spark, f"{out_dir}/run_report")
    written = spark.read.parquet(f"{out_dir}/reports")
    write_keyed_records(
        written.select(F.col("station").alias("key"), F.col("report").alias("value")), f"{out_dir}/published", *(kafka or ())
    )
    return out_dir


def station_report_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the weather job and return its report table."""
    out_dir = out_dir or new_work_dir(spark, "station_report_batch")
    run_station_report_job(spark, base_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/reports")


def station_report_publish(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the weather job and return the keyed report records it published."""
    out_dir = out_dir or new_work_dir(spark, "station_report_publish")
    run_station_report_job(spark, base_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/published")


def station_running_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """History of each station's running means after every hot reading."""
    return W.station_running_means(W.hot_readings_of_feed(read_feed(spark, feed_path(base_dir))))


def reading_quality_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts of accepted and rejected readings by outcome."""
    return W.reading_quality_daily(read_feed(spark, feed_path(base_dir)))


def station_hot_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, readings sent and the share above 30 °C."""
    return W.station_hot_share(parse_readings(spark, base_dir))


def station_temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate temperature percentiles per station."""
    return W.station_temperature_quantiles(W.hot_readings_of_feed(read_feed(spark, feed_path(base_dir))))


def station_reading_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, reading count, first and last reading and the longest silence between readings."""
    return W.station_reading_gaps(parse_readings(spark, base_dir))


def station_hot_spells(spark: SparkSession, base_dir: str, threshold: float = W.HOT_THRESHOLD_C) -> DataFrame:
    """Each station's unbroken runs of readings above ``threshold`` °C."""
    return W.station_hot_spells(parse_readings(spark, base_dir), threshold)


def station_daily_climate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and day, temperature range and means over all readings."""
    return W.station_daily_climate(parse_readings(spark, base_dir))


def station_outlier_readings(spark: SparkSession, base_dir: str, factor: float = 5) -> DataFrame:
    """Readings far from what their station usually reports."""
    return W.station_outliers(parse_readings(spark, base_dir), factor)


# Reference SQL (DuckDB) for the weather queries, over views named after the
# tables. It restates the rules independently: a number is what the JVM's
# Double.valueOf accepts (hex floats and f/d suffixes included), means are
# exact and rounded half up with integer arithmetic.

_NUMBER_RE = (
    r"^[\x00-\x20]*[+-]?(NaN|Infinity|((([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?)|(\.[0-9]+([eE][+-]?[0-9]+)?)|"
    r"(((0[xX][0-9a-fA-F]+\.?)|(0[xX][0-9a-fA-F]*\.[0-9a-fA-F]+))[pP][+-]?[0-9]+))[fFdD]?))[\x00-\x20]*$"
)


def _number_sql(text: str) -> str:
    trimmed = f"regexp_replace({text}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    hex_re = r"^([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)"
    sign = f"CASE WHEN regexp_extract({trimmed}, '{hex_re}', 1) = '-' THEN -1.0 ELSE 1.0 END"
    whole = f"coalesce(TRY_CAST('0x' || regexp_extract({trimmed}, '{hex_re}', 2) AS UBIGINT), 0)"
    frac_digits = f"regexp_extract({trimmed}, '{hex_re}', 3)"
    frac = f"coalesce(TRY_CAST('0x' || {frac_digits} AS UBIGINT), 0) / pow(16.0, length({frac_digits}))"
    exp = f"CAST(regexp_extract({trimmed}, '{hex_re}', 4) AS INTEGER)"
    hex_value = f"{sign} * ({whole} + {frac}) * pow(2.0, {exp})"
    plain = f"TRY_CAST(regexp_replace({trimmed}, '[fFdD]$', '') AS DOUBLE)"
    return (
        f"(CASE WHEN NOT regexp_matches({text}, '{_NUMBER_RE}') THEN NULL "
        f"WHEN regexp_matches({trimmed}, '^[+-]?0[xX]') THEN {hex_value} ELSE {plain} END)"
    )



def _scaled_to_double(total: str, scale: int) -> str:
    """SQL for the double nearest to ``total`` / 10^scale (``total`` an exact integer).

    The exact decimal text is parsed, which rounds once, as a decimal sum's
    conversion to double does.
    """
    plain = f"CAST(abs({total}) AS VARCHAR)"
    digits = f"(repeat('0', greatest(0, {scale + 1} - length({plain}))) || {plain})"
    text = (
        f"(CASE WHEN {total} < 0 THEN '-' ELSE '' END || left({digits}, length({digits}) - {scale})"
        f" || '.' || right({digits}, {scale}))"
    )
    return f"CAST({text} AS DOUBLE)"


_H18_DOUBLE = _scaled_to_double("h18", 18)

_FIELDS_SQL = f"""
WITH rec AS (
  SELECT DISTINCT ON ("partition", "offset") key, value, "partition", "offset", "timestamp" FROM weather_feed
), parts AS (
  SELECT *, string_split(regexp_replace(value, ',+\\z', ''), ',') AS p FROM rec
), fields AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN value IS NULL THEN NULL ELSE len(p) END AS n_fields,
         CASE WHEN len(p) >= 3 THEN p[1] END AS station,
         CASE WHEN len(p) >= 3 THEN p[3] END AS raw_humidity,
         CASE WHEN len(p) >= 3 THEN {_number_sql("p[2]")} END AS temp_c,
         CASE WHEN len(p) >= 3 THEN {_number_sql("p[3]")} END AS humidity
  FROM parts
), outcomes AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                 WHEN n_fields < 3 THEN 'too_few_fields'
                 WHEN temp_c IS NULL THEN 'bad_temperature'
                 WHEN temp_c > 30.0 AND NOT isnan(temp_c) AND humidity IS NULL THEN 'bad_humidity'
                 WHEN temp_c > 30.0 AND NOT isnan(temp_c) THEN 'hot'
                 ELSE 'cool' END AS outcome
  FROM fields
), hot AS (
  SELECT "partition", "offset", "timestamp" AS record_time, station,
         round(temp_c * 9.0 / 5.0 + 32.0, 1) AS temp_f, humidity
  FROM outcomes WHERE outcome IN ('hot', 'bad_humidity')
)
"""

WEATHER_RECORDS_SQL = """
SELECT DISTINCT ON ("partition", "offset") key, value, "partition", "offset", "timestamp" FROM weather_feed
"""

PARSED_READINGS_SQL = _FIELDS_SQL + """
SELECT "partition", "offset", "timestamp" AS record_time, station, temp_c, humidity, raw_humidity
FROM outcomes WHERE temp_c IS NOT NULL
"""

REJECTED_READINGS_SQL = _FIELDS_SQL + """
SELECT "partition", "offset", value, outcome AS reason
FROM outcomes WHERE outcome NOT IN ('hot', 'cool')
"""

HOT_READINGS_FAHRENHEIT_SQL = _FIELDS_SQL + "SELECT * FROM hot"

_STATION_SUMS_SQL = _FIELDS_SQL + """
, valid AS (
  SELECT station, temp_f, humidity, humidity IS NOT NULL AS ok,
         CASE WHEN humidity IS NOT NULL AND isfinite(temp_f) THEN CAST(round(temp_f * 10) AS HUGEINT) END AS t10,
         CASE WHEN humidity IS NOT NULL AND isfinite(humidity)
              THEN CAST(replace(CAST(CAST(CAST(humidity AS VARCHAR) AS DECIMAL(38,18)) AS VARCHAR), '.', '') AS HUGEINT)
         END AS h18
  FROM hot
), sums AS (
  SELECT station,
         count(*) FILTER (WHERE ok) AS n,
         coalesce(sum(t10), 0) AS t10, coalesce(sum(h18), 0) AS h18,
         count(*) FILTER (WHERE ok AND isnan(temp_f)) AS t_nan,
         count(*) FILTER (WHERE ok AND temp_f = 'Infinity'::DOUBLE) AS t_pinf,
         count(*) FILTER (WHERE ok AND temp_f = '-Infinity'::DOUBLE) AS t_ninf,
         count(*) FILTER (WHERE ok AND isnan(humidity)) AS h_nan,
         count(*) FILTER (WHERE ok AND humidity = 'Infinity'::DOUBLE) AS h_pinf,
         count(*) FILTER (WHERE ok AND humidity = '-Infinity'::DOUBLE) AS h_ninf
  FROM valid GROUP BY station
), special AS (
  SELECT *,
    CASE WHEN t_nan > 0 OR (t_pinf > 0 AND t_ninf > 0) THEN 'NaN'::DOUBLE
         WHEN t_pinf > 0 THEN 'Infinity'::DOUBLE WHEN t_ninf > 0 THEN '-Infinity'::DOUBLE END AS t_special,
    CASE WHEN h_nan > 0 OR (h_pinf > 0 AND h_ninf > 0) THEN 'NaN'::DOUBLE
         WHEN h_pinf > 0 THEN 'Infinity'::DOUBLE WHEN h_ninf > 0 THEN '-Infinity'::DOUBLE END AS h_special
  FROM sums
)
"""

STATION_TOTALS_SQL = _STATION_SUMS_SQL + f"""
SELECT station, n,
       CASE WHEN n = 0 THEN 0.0 WHEN t_special IS NOT NULL THEN t_special ELSE CAST(t10 AS DOUBLE) / 10 END AS sum_temp_f,
       CASE WHEN n = 0 THEN 0.0 WHEN h_special IS NOT NULL THEN h_special ELSE {_H18_DOUBLE} END AS sum_humidity
FROM special
"""

STATION_AVERAGES_SQL = _STATION_SUMS_SQL + f"""
SELECT station, n,
       CASE WHEN n = 0 THEN NULL WHEN t_special IS NOT NULL THEN t_special ELSE CAST(t10 AS DOUBLE) / 10 / n END AS avg_temp_f,
       CASE WHEN n = 0 THEN NULL WHEN h_special IS NOT NULL THEN h_special ELSE {_H18_DOUBLE} / n END AS avg_humidity
FROM special
"""


def _tenths_text(total: str, unit: str) -> str:
    """Text of total / unit (in tenths) rounded half away from zero, with one decimal."""
    q = (
        f"(CASE WHEN {total} >= 0 THEN (2 * {total} + {unit}) // (2 * {unit}) "
        f"ELSE -((2 * (-{total}) + {unit}) // (2 * {unit})) END)"
    )
    sign = f"(CASE WHEN {q} < 0 OR ({total} < 0 AND {q} = 0) THEN '-' ELSE '' END)"
    return f"({sign} || CAST(abs({q}) // 10 AS VARCHAR) || '.' || CAST(abs({q}) % 10 AS VARCHAR))"


def _special_text(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN 'NaN' WHEN {col} > 0 THEN 'Infinity' ELSE '-Infinity' END)"


STATION_REPORTS_SQL = _STATION_SUMS_SQL + f"""
SELECT station, n,
       CASE WHEN n = 0 THEN NULL WHEN t_special IS NOT NULL THEN t_special ELSE CAST(t10 AS DOUBLE) / 10 / n END AS avg_temp_f,
       CASE WHEN n = 0 THEN NULL WHEN h_special IS NOT NULL THEN h_special ELSE {_H18_DOUBLE} / n END AS avg_humidity,
       CASE WHEN n = 0 THEN station || ' : Aucune donnée'
            ELSE station || ' : Température Moyenne = '
                 || CASE WHEN t_special IS NOT NULL THEN {_special_text("t_special")} ELSE {_tenths_text("t10", "CAST(n AS HUGEINT)")} END
                 || '°F, Humidité Moyenne = '
                 || CASE WHEN h_special IS NOT NULL THEN {_special_text("h_special")}
                         ELSE {_tenths_text("h18", "(CAST(n AS HUGEINT) * 100000000000000000)")} END
                 || '%' END AS report
FROM special
"""

READING_QUALITY_DAILY_SQL = _FIELDS_SQL + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, outcome, count(*) AS records
FROM outcomes GROUP BY 1, 2
"""

STATION_HOT_SHARE_SQL = _FIELDS_SQL + """
SELECT station, count(*) AS readings,
       count(*) FILTER (WHERE temp_c > 30.0 AND NOT isnan(temp_c)) AS hot,
       count(*) FILTER (WHERE temp_c > 30.0 AND NOT isnan(temp_c)) / count(*) AS hot_share
FROM outcomes WHERE temp_c IS NOT NULL GROUP BY station
"""

STATION_READING_GAPS_SQL = _FIELDS_SQL + """
, ordered AS (
  SELECT station, "timestamp" AS record_time, epoch_ms("timestamp") AS t,
         lag(epoch_ms("timestamp")) OVER (PARTITION BY station ORDER BY "timestamp", "partition", "offset") AS prev
  FROM outcomes WHERE temp_c IS NOT NULL
)
SELECT station, count(*) AS readings, min(record_time) AS first_reading, max(record_time) AS last_reading,
       max(t - prev) AS max_gap_ms,
       make_timestamp(arg_min(prev, (-(t - prev), prev)) FILTER (WHERE prev IS NOT NULL) * 1000) AS gap_start
FROM ordered GROUP BY station
"""

STATION_RUNNING_MEANS_SQL = _FIELDS_SQL + """
, running AS (
  SELECT station, "partition", "offset", record_time,
         count(humidity) OVER w AS n,
         sum(CASE WHEN humidity IS NOT NULL THEN temp_f END) OVER w AS sum_t,
         sum(humidity) OVER w AS sum_h
  FROM hot
  WINDOW w AS (PARTITION BY station ORDER BY record_time, "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT station, "partition", "offset", record_time, n,
       CASE WHEN n > 0 THEN sum_t / n END AS avg_temp_f, CASE WHEN n > 0 THEN sum_h / n END AS avg_humidity
FROM running
"""

STATION_HOT_SPELLS_SQL = _FIELDS_SQL + """
, runs AS (
  SELECT station, "partition" AS p, "offset" AS o, "timestamp" AS t, temp_c, temp_c > 30.0 AND NOT isnan(temp_c) AS is_hot,
         row_number() OVER (PARTITION BY station ORDER BY "timestamp", "partition", "offset")
         - row_number() OVER (PARTITION BY station, temp_c > 30.0 AND NOT isnan(temp_c)
                              ORDER BY "timestamp", "partition", "offset") AS run
  FROM outcomes WHERE temp_c IS NOT NULL
)
SELECT station, arg_min(p, (t, p, o)) AS first_partition, arg_min(o, (t, p, o)) AS first_offset,
       min(t) AS spell_start, max(t) AS spell_end, count(*) AS readings, max(temp_c) AS peak_c
FROM runs WHERE is_hot GROUP BY station, run
"""

STATION_DAILY_CLIMATE_SQL = _FIELDS_SQL + """
SELECT station, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS readings,
       min(temp_c) AS min_c, max(temp_c) AS max_c, avg(temp_c) AS mean_c,
       arg_min("timestamp", (-temp_c, "timestamp")) AS max_at,
       avg(humidity) FILTER (WHERE isfinite(humidity)) AS mean_humidity
FROM outcomes WHERE isfinite(temp_c) GROUP BY 1, 2
"""

STATION_OUTLIER_READINGS_SQL = _FIELDS_SQL + """
, readings AS (SELECT "partition" AS p, "offset" AS o, station, "timestamp" AS t, temp_c FROM outcomes WHERE temp_c IS NOT NULL),
usual AS (SELECT station, median(temp_c) AS usual_c FROM readings WHERE isfinite(temp_c) GROUP BY station),
spread AS (SELECT station, any_value(usual_c) AS usual_c, median(abs(temp_c - usual_c)) AS spread_c
           FROM readings JOIN usual USING (station) WHERE isfinite(temp_c) GROUP BY station)
SELECT p AS "partition", o AS "offset", station, t AS record_time, temp_c, usual_c, spread_c
FROM readings LEFT JOIN spread USING (station)
WHERE NOT isfinite(temp_c) OR abs(temp_c - usual_c) - 5 * spread_c > 1e-9
"""

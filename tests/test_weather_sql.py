"""Weather queries against their reference SQL, on the plain and the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_result
from streamtally.plans import weather_jobs as WJ

CASES = [
    ("weather_records", WJ.WEATHER_RECORDS_SQL),
    ("parse_readings", WJ.PARSED_READINGS_SQL),
    ("rejected_readings", WJ.REJECTED_READINGS_SQL),
    ("hot_readings_fahrenheit", WJ.HOT_READINGS_FAHRENHEIT_SQL),
    ("station_totals", WJ.STATION_TOTALS_SQL),
    ("station_averages", WJ.STATION_AVERAGES_SQL),
    ("station_report_batch", WJ.STATION_REPORTS_SQL),
    ("reading_quality_daily", WJ.READING_QUALITY_DAILY_SQL),
    ("station_hot_share", WJ.STATION_HOT_SHARE_SQL),
    ("station_reading_gaps", WJ.STATION_READING_GAPS_SQL),
    ("station_running_means", WJ.STATION_RUNNING_MEANS_SQL),
    ("station_hot_spells", WJ.STATION_HOT_SPELLS_SQL),
    ("station_daily_climate", WJ.STATION_DAILY_CLIMATE_SQL),
    ("station_outlier_readings", WJ.STATION_OUTLIER_READINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(getattr(WJ, name)(spark, base), duckdb_result(sql, base))

"""Climate jobs against reference SQL, and the rules for days on made-up lines."""

from __future__ import annotations

import datetime
import os

import pytest

from isotherm.plans import climate, climate_sql
from tests.support import assert_same_rows, duck, obs_rows, write_tables

JOBS = [
    (climate.station_registry_check, climate_sql.STATION_REGISTRY_CHECK_SQL),
    (climate.elevation_band_means, climate_sql.ELEVATION_BAND_MEANS_SQL),
    (climate.region_year_means, climate_sql.REGION_YEAR_MEANS_SQL),
    (climate.station_trends, climate_sql.STATION_TRENDS_SQL),
    (climate.monthly_anomalies, climate_sql.MONTHLY_ANOMALIES_SQL),
    (climate.clean_daily_temperatures, climate_sql.CLEAN_DAILY_TEMPERATURES_SQL),
    (climate.yearly_area_anomalies, climate_sql.YEARLY_AREA_ANOMALIES_SQL),
]


def rounded(rows):
    return [tuple(round(value, 7) if isinstance(value, float) else value for value in row) for row in rows]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    assert_same_rows(rounded(job(spark, folder).collect()), rounded(duck(folder, sql)))


def test_left_out_readings_are_kept_with_their_reason(spark, tmp_path):
    lines = ["S,20240229,TMIN,5,,,x\r", "S,2024-02-29,TMIN,3,, ,x", "S,20240229,TMAX,9", "S,20240229,TMAX,99,,X,x",
             "S,20230229,TMAX,8", "S,2024-0229,TMAX,8", "S,20240229,TMIN,-9999", "S,20240229,TMIN,NaN,,X", "S,20240229,PRCP,bad"]
    folder = write_tables(spark, str(tmp_path / "tables"), obs_lines=obs_rows({"/a.csv": lines}))
    rows = climate.clean_daily_temperatures(spark, folder, str(tmp_path / "days"), str(tmp_path / "left-out")).collect()
    assert [tuple(row) for row in rows] == [("S", datetime.date(2024, 2, 29), 3.0, 9.0)]
    left_out = {row.line_id: row.reason for row in spark.read.parquet(str(tmp_path / "left-out")).collect()}
    assert left_out == {4: "quality_flag", 5: "bad_date", 6: "bad_date", 7: "missing_value", 8: "missing_value"}


def test_an_unreadable_value_fails_even_when_flagged(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "tables"), obs_lines=obs_rows({"/a.csv": ["S,20240229,TMIN,bad,,X"]}))
    with pytest.raises(Exception, match="unreadable value"):
        climate.clean_daily_temperatures(spark, folder)

"""Archive jobs against their reference SQL, a golden case and edge lines."""

from __future__ import annotations

import os

import pytest

from isotherm.plans import archive, archive_sql
from tests.support import assert_same_rows, duck, obs_rows, write_tables

JOBS = [
    (archive.scan_observations, archive_sql.SCANNED_FIELDS_SQL),
    (archive.filter_temperatures, archive_sql.TEMPERATURE_LINES_SQL),
    (archive.parse_readings, archive_sql.TYPED_READINGS_SQL),
    (archive.derive_year, archive_sql.READINGS_WITH_YEAR_SQL),
    (archive.split_measures, archive_sql.MEASURE_SLOTS_SQL),
    (archive.station_partials, archive_sql.STATION_SUMMARIES_SQL),
    (archive.station_means, archive_sql.STATION_MEANS_SQL),
    (archive.file_partials, archive_sql.FILE_STATION_SUMMARIES_SQL),
    (archive.station_year_partials, archive_sql.STATION_YEAR_SUMMARIES_SQL),
    (archive.file_year_partials, archive_sql.FILE_YEAR_SUMMARIES_SQL),
    (archive.station_year_means, archive_sql.STATION_YEAR_MEANS_SQL),
    (archive.station_series, archive_sql.STATION_SERIES_SQL),
    (archive.sort_by_station, archive_sql.STATIONS_IN_ORDER_SQL),
    (archive.format_means, archive_sql.MEANS_LINES_SQL),
    (archive.format_series, archive_sql.SERIES_LINES_SQL),
    (archive.station_coverage, archive_sql.STATION_COVERAGE_SQL),
    (archive.late_readings, archive_sql.LATE_READINGS_SQL),
    (archive.station_gap_years, archive_sql.STATION_GAP_YEARS_SQL),
    (archive.duplicate_reading_summary, archive_sql.DUPLICATE_READINGS_SQL),
]

# Made-up observation files: a station over two files, unordered years, a gap
# year, a missing measure on each side, real zeros, a repeating fraction and a
# station with no temperatures.
GOLDEN = {
    "/archive/a.csv": [
        "ST002,18810101,TMAX,30,,,E,",
        "ST001,18810101,TMIN,-20,,,E,",
        "ST001,18800101,TMIN,-10,,,E,",
        "ST001,18800101,TMAX,100,,,E,",
        "ST001,18800102,TMIN,-30,,,E,",
        "ST001,18800101,PRCP,7,,,E,",
        "ST004,18800101,SNOW,5,,,E,",
    ],
    "/archive/b.csv": [
        "ST001,18800103,TMIN,10,,,E,",
        "ST001,18830101,TMAX,55,,,E,",
        "ST002,18800101,TMAX,41,,,E,",
        "ST003,18800101,TMIN,0,,,E,",
        "ST003,18800102,TMIN,0,,,E,",
        "ST003,18800103,TMIN,1,,,E,",
    ],
}


@pytest.fixture(scope="module")
def golden(spark, scratch):
    return write_tables(spark, os.path.join(scratch, "golden"), obs_lines=obs_rows(GOLDEN))


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_reference_sql_at_sf001(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001).collect(), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_reference_sql_on_golden(spark, golden, job, sql):
    assert_same_rows(job(spark, golden).collect(), duck(golden, sql))


def test_golden_means_lines(spark, golden):
    lines = sorted(r.line for r in archive.format_means(spark, golden).collect())
    assert lines == [
        "ST001, -12.5, 77.5",
        "ST002, None, 35.5",
        "ST003, 0.3333333333333333, None",
    ]


def test_golden_series_lines(spark, golden):
    lines = sorted(r.line for r in archive.format_series(spark, golden).collect())
    assert lines == [
        "ST001, [(1880, -10.0, 100.0), (1881, -20.0, None), (1883, None, 55.0)]",
        "ST002, [(1880, None, 41.0), (1881, None, 30.0)]",
        "ST003, [(1880, 0.3333333333333333, None)]",
    ]


def test_golden_file_partials(spark, golden):
    rows = {
        (r.source_file, r.station_id): (r.sum_tmin, r.sum_tmax, r.count_tmin, r.count_tmax)
        for r in archive.file_partials(spark, golden).collect()
    }
    assert rows == {
        ("/archive/a.csv", "ST001"): (-60.0, 100.0, 3, 1),
        ("/archive/a.csv", "ST002"): (0.0, 30.0, 0, 1),
        ("/archive/b.csv", "ST001"): (10.0, 55.0, 1, 1),
        ("/archive/b.csv", "ST002"): (0.0, 41.0, 0, 1),
        ("/archive/b.csv", "ST003"): (1.0, 0.0, 3, 0),
    }


# One made-up line per case: (line, means line or None when skipped, series line or None).
ACCEPTED = [
    ("S,18800101,TMIN,5", "S, 5.0, None", "S, [(1880, 5.0, None)]"),
    ("S,18800101,TMAX,-9999,,X,E,", "S, None, -9999.0", "S, [(1880, None, -9999.0)]"),
    ("S,18800101,TMIN, 12 ,", "S, 12.0, None", "S, [(1880, 12.0, None)]"),
    ("S,18800101,TMIN,1e7", "S, 1.0E7, None", "S, [(1880, 1.0E7, None)]"),
    ("S,18800101,TMIN,0.0005", "S, 5.0E-4, None", "S, [(1880, 5.0E-4, None)]"),
    ("S,18800101,TMIN,-0", "S, 0.0, None", "S, [(1880, 0.0, None)]"),
    ("S,18800101,TMIN,NaN", "S, NaN, None", "S, [(1880, NaN, None)]"),
    ("S,18801399,TMIN,5", "S, 5.0, None", "S, [(1880, 5.0, None)]"),
    ("S,1880-01-01,TMIN,5", "S, 5.0, None", "S, [(1880, 5.0, None)]"),
    ("S,00990101,TMIN,5", "S, 5.0, None", "S, [(99, 5.0, None)]"),
    (",18800101,TMIN,5", ", 5.0, None", ", [(1880, 5.0, None)]"),
    ('"S",18800101,TMIN,5', '"S", 5.0, None', '"S", [(1880, 5.0, None)]'),
    ("S,18800101,TMIN,12.0\r", "S, 12.0, None", "S, [(1880, 12.0, None)]"),
    ("S,18800101,TMAX,+16", "S, None, 16.0", "S, [(1880, None, 16.0)]"),
    ("S,+8800101,TMAX,1", "S, None, 1.0", "S, [(880, None, 1.0)]"),
]
SKIPPED = [
    'S,18800101,"TMIN",5',
    "S,18800101, TMIN,5",
    "S,18800101,tmin,5",
    "TMAX1,18800101,PRCP,5",
    "S,bad,PRCP,bad",
    "ID,DATE,ELEMENT,VALUE",
    "",
    "note about TMIN",
    "TMAX1,bad,PRCP,5",
]
FAIL_BOTH = [
    "ID,DATE,TMAX,TMIN",
    "S,18800101,TMIN,abc",
    "S,18800101,TMIN,,,,E,",
    "S,18800101,TMIN",
    "S,18800101,TMIN,1O5",
    "S,18800101,TMIN,12..5",
]
FAIL_SERIES_ONLY = [
    ("S,xxxx0101,TMIN,5", "S, 5.0, None"),
    ("S,188,TMIN,5", "S, 5.0, None"),
    ("S, 1880101,TMIN,5", "S, 5.0, None"),
    ("S,2O230101,TMIN,5", "S, 5.0, None"),
]


def _one_line(spark, scratch, name, line):
    folder = os.path.join(scratch, "edge", name)
    return write_tables(spark, folder, obs_lines=obs_rows({"/archive/x.csv": [line]}))


@pytest.mark.parametrize("line,means,series", ACCEPTED)
def test_accepted_line(spark, scratch, line, means, series):
    folder = _one_line(spark, scratch, f"ok{abs(hash(line))}", line)
    assert [r.line for r in archive.format_means(spark, folder).collect()] == [means]
    assert [r.line for r in archive.format_series(spark, folder).collect()] == [series]


@pytest.mark.parametrize("line", SKIPPED)
def test_skipped_line(spark, scratch, line):
    folder = _one_line(spark, scratch, f"skip{abs(hash(line))}", line)
    assert archive.format_means(spark, folder).collect() == []
    assert archive.format_series(spark, folder).collect() == []


@pytest.mark.parametrize("line", FAIL_BOTH)
def test_unreadable_value_fails(spark, scratch, line):
    folder = _one_line(spark, scratch, f"bad{abs(hash(line))}", line)
    with pytest.raises(Exception, match="unreadable value"):
        archive.format_means(spark, folder).collect()
    with pytest.raises(Exception, match="unreadable value"):
        archive.parse_readings(spark, folder).collect()


@pytest.mark.parametrize("line,means", FAIL_SERIES_ONLY)
def test_unreadable_year_fails_only_yearly_jobs(spark, scratch, line, means):
    folder = _one_line(spark, scratch, f"year{abs(hash(line))}", line)
    assert [r.line for r in archive.format_means(spark, folder).collect()] == [means]
    with pytest.raises(Exception, match="unreadable year"):
        archive.format_series(spark, folder).collect()
    with pytest.raises(Exception, match="unreadable year"):
        archive.derive_year(spark, folder).collect()


def test_summaries_merge_laws(spark, sf001):
    from pyspark.sql import functions as F

    from isotherm.operators import summarize, with_means

    by_year = archive.station_year_partials(spark, sf001)
    by_file = archive.file_partials(spark, sf001)
    by_station = archive.station_partials(spark, sf001)
    assert_same_rows(summarize(by_year, "station_id").collect(), by_station.collect())
    assert_same_rows(summarize(by_file, "station_id").collect(), by_station.collect())
    assert_same_rows(summarize(by_station, "station_id").collect(), by_station.collect())
    assert_same_rows(with_means(by_station).collect(), archive.station_means(spark, sf001).collect())
    total = by_station.agg(F.sum("count_tmin") + F.sum("count_tmax")).first()[0]
    assert total == archive.parse_readings(spark, sf001).count()


def test_secondary_sort_layout(spark, sf001):
    rows = archive.secondary_sort(spark, sf001, shards=5).collect()
    shard_of = {}
    for r in rows:
        assert 0 <= r.shard < 5
        assert shard_of.setdefault(r.station_id, r.shard) == r.shard
    for shard in range(5):
        in_shard = sorted((r for r in rows if r.shard == shard), key=lambda r: r.position)
        assert [r.position for r in in_shard] == list(range(1, len(in_shard) + 1))
        keys = [(r.station_id.encode(), r.year) for r in in_shard]
        assert keys == sorted(keys)

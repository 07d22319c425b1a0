"""Properties on generated observation files, checked against a plain-Python computation."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from isotherm.operators import measure_slots, readings, summarize, with_means
from isotherm.plans import archive
from tests.support import assert_same_rows, obs_rows, write_tables

ELEMENTS = ("TMIN", "TMAX", "PRCP", "SNOW")


def generated_files(seed: int) -> dict[str, list[str]]:
    """Made-up by-year files: 1-50 stations, one holding half the lines, repeats included."""
    rng = random.Random(seed)
    stations = [f"G{rng.randrange(10**6):06d}" for _ in range(rng.randint(1, 50))]
    hot = stations[0]
    lines = []
    for _ in range(rng.randint(200, 600)):
        station = hot if rng.random() < 0.5 else rng.choice(stations)
        year = rng.randint(1880, 1889)
        line = f"{station},{year}{rng.randint(1, 12):02d}{rng.randint(1, 28):02d},{rng.choice(ELEMENTS)},{rng.randint(-500, 500)},,,E,"
        lines.append(line)
        if rng.random() < 0.05:
            lines.append(line)
    rng.shuffle(lines)
    files: dict[str, list[str]] = defaultdict(list)
    n_files = rng.randint(1, 8)
    for line in lines:
        files[f"/archive/by_year/{line.split(',')[1][:4]}/f{rng.randrange(n_files)}.csv"].append(line)
    return dict(files)


def brute_force_means(files: dict[str, list[str]]) -> dict[str, tuple]:
    totals: dict[str, list] = defaultdict(lambda: [0.0, 0.0, 0, 0])
    for lines in files.values():
        for line in lines:
            station, _, element, value = line.split(",")[:4]
            if element == "TMIN":
                totals[station][0] += float(value)
                totals[station][2] += 1
            elif element == "TMAX":
                totals[station][1] += float(value)
                totals[station][3] += 1
    return {
        s: (t[0] / t[2] if t[2] else None, t[1] / t[3] if t[3] else None)
        for s, t in totals.items()
    }


@pytest.fixture(params=[1, 2, 3], ids=lambda s: f"seed{s}")
def generated(request, spark, scratch):
    files = generated_files(request.param)
    folder = write_tables(spark, os.path.join(scratch, f"generated{request.param}"), obs_lines=obs_rows(files))
    return files, folder


def test_station_means_equal_brute_force(spark, generated):
    files, folder = generated
    got = {r.station_id: (r.mean_tmin, r.mean_tmax) for r in archive.station_means(spark, folder).collect()}
    expected = brute_force_means(files)
    assert got.keys() == expected.keys()
    for station, (mn, mx) in expected.items():
        for a, b in zip(got[station], (mn, mx)):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=0, abs_tol=1e-9)


def test_finer_summaries_merge_to_station_means(spark, generated):
    _, folder = generated
    means = archive.station_means(spark, folder).collect()
    for finer in (archive.file_partials, archive.station_year_partials):
        merged = with_means(summarize(finer(spark, folder).select("station_id", "sum_tmin", "sum_tmax",
                                                                  "count_tmin", "count_tmax"), "station_id"))
        assert_same_rows(merged.collect(), means)
    once = archive.station_partials(spark, folder)
    assert_same_rows(summarize(once, "station_id").collect(), once.collect())


def test_counts_add_up_to_temperature_rows(spark, generated):
    files, folder = generated
    temps = sum(1 for lines in files.values() for line in lines if line.split(",")[2] in ("TMIN", "TMAX"))
    totals = archive.station_partials(spark, folder).agg(F.sum("count_tmin") + F.sum("count_tmax")).first()[0]
    assert totals == temps


def test_row_order_and_partitioning_change_nothing(spark, generated):
    _, folder = generated
    lines = spark.read.parquet(os.path.join(folder, "obs_lines.parquet"))
    shuffled = lines.orderBy(F.rand(5)).repartition(7)
    slots = measure_slots(readings(shuffled, year=True), keep=("station_id", "year"))
    assert_same_rows(
        with_means(summarize(slots, "station_id", "year")).collect(),
        archive.station_year_means(spark, folder).collect(),
    )


def test_series_are_year_ordered_without_gaps_filled(spark, generated):
    files, folder = generated
    years = defaultdict(set)
    for lines in files.values():
        for line in lines:
            station, date, element = line.split(",")[:3]
            if element in ("TMIN", "TMAX"):
                years[station].add(int(date[:4]))
    for row in archive.station_series(spark, folder).collect():
        got = [entry.year for entry in row.series]
        assert got == sorted(years[row.station_id])


def test_late_readings_are_those_outside_their_file_year(spark, scratch):
    # Made-up files: one reading of 1881 sits in the 1882 file.
    files = {
        "/archive/by_year/1882/a.csv": ["S,18810101,TMIN,1", "S,18820101,TMIN,2", "S,18810101,PRCP,3"],
        "/archive/other/b.csv": ["S,18800101,TMAX,4"],
    }
    folder = write_tables(spark, os.path.join(scratch, "late"), obs_lines=obs_rows(files))
    rows = archive.late_readings(spark, folder).collect()
    assert [(r.line_id, r.file_year, r.year) for r in rows] == [(1, 1882, 1881)]
    coverage = archive.station_coverage(spark, folder).first()
    assert (coverage.first_year, coverage.last_year, coverage.years, coverage.readings) == (1880, 1882, 3, 3)


def test_gap_years_by_hand(spark, generated):
    files, folder = generated
    years = defaultdict(set)
    for lines in files.values():
        for line in lines:
            station, date, element = line.split(",")[:3]
            if element in ("TMIN", "TMAX"):
                years[station].add(int(date[:4]))
    expected = sorted((s, y) for s, ys in years.items() for y in range(min(ys), max(ys) + 1) if y not in ys)
    got = sorted(tuple(r) for r in archive.station_gap_years(spark, folder).collect())
    assert got == expected

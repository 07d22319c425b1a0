"""Jobs that follow single stations, against reference SQL and on made-up lines."""

from __future__ import annotations

import datetime
import os
import random

import pytest

from isotherm.plans import stations, stations_sql
from tests.support import assert_same_rows, duck, obs_rows, write_tables

JOBS = [
    (stations.filled_daily_temperatures, stations_sql.FILLED_DAILY_TEMPERATURES_SQL),
    (stations.warm_spells, stations_sql.WARM_SPELLS_SQL),
    (stations.station_breakpoints, stations_sql.STATION_BREAKPOINTS_SQL),
    (stations.neighbour_differences, stations_sql.NEIGHBOUR_DIFFERENCES_SQL),
    (stations.twin_stations, stations_sql.TWIN_STATIONS_SQL),
]


def rounded(rows):
    return [tuple(round(value, 7) if isinstance(value, float) else value for value in row) for row in rows]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, sample, job, sql):
    folder = os.path.join(data_root, sample)
    assert_same_rows(rounded(job(spark, folder).collect()), rounded(duck(folder, sql)))


def test_short_gaps_are_filled_on_a_line(spark, tmp_path):
    days = [("20240227", 0), ("20240302", 8), ("20240309", 1), ("20240310", 3)]
    folder = write_tables(spark, str(tmp_path), obs_lines=obs_rows({"/a.csv": [f"S,{day},TMIN,{value}" for day, value in days]}))
    rows = sorted(stations.filled_daily_temperatures(spark, folder).collect())
    assert [(row.obs_date.isoformat(), row.tmin, row.tmin_filled) for row in rows] == [
        ("2024-02-27", 0, False), ("2024-02-28", 2, True), ("2024-02-29", 4, True), ("2024-03-01", 6, True), ("2024-03-02", 8, False),
        ("2024-03-09", 1, False), ("2024-03-10", 3, False)]
    assert {(row.tmax, row.tmax_filled) for row in rows} == {(None, None)}


def test_gaps_of_both_elements_overlap(spark, tmp_path):
    """Made-up readings that lack each element on days of its own, so that short and long gaps cross."""
    rng = random.Random(5)
    lines = []
    for station, share in (("A", 0.9), ("B", 0.5), ("C", 0.25), ("D", 0.1)):
        for i in range(400):
            day = (datetime.date(1999, 12, 1) + datetime.timedelta(i)).strftime("%Y%m%d")
            lines += [f"{station},{day},{element},{rng.randrange(-99, 99)}" for element in ("TMIN", "TMAX", "TMAX") if rng.random() < share]
    folder = write_tables(spark, str(tmp_path), obs_lines=obs_rows({"/a.csv": lines}))
    found = stations.filled_daily_temperatures(spark, folder)
    assert_same_rows(rounded(found.collect()), rounded(duck(folder, stations_sql.FILLED_DAILY_TEMPERATURES_SQL)))


def test_filling_gathers_nothing_after_the_window(spark, tmp_path):
    """A table of all filled days in the memory of a task would grow with the number of stations."""
    folder = write_tables(spark, str(tmp_path), obs_lines=obs_rows({"/a.csv": ["S,20240101,TMIN,1"]}))
    plan = stations.filled_daily_temperatures(spark, folder)._jdf.queryExecution().executedPlan().toString()
    above, window, below = plan.partition("Window")
    assert window and "Aggregate" in below and "Aggregate" not in above


def test_a_jump_is_dated(spark, tmp_path):
    lines = [f"S,{year}0101,TMAX,{10 if year < 1907 else 13}" for year in range(1900, 1915)] + [f"S,{year}0101,TMIN,4.1" for year in range(1900, 1912)]
    folder = write_tables(spark, str(tmp_path), obs_lines=obs_rows({"/a.csv": lines}))
    rows = {row.element: (row.years, row.break_year, round(row.shift, 9), round(row.strength, 9)) for row in stations.station_breakpoints(spark, folder).collect()}
    assert rows == {"TMAX": (15, 1907, 3, 1), "TMIN": (12, 1905, 0, 0)}


def test_twins_with_gaps_and_corrections_are_found(spark, tmp_path):
    """Made-up stations: copies of one series that lack or change up to a fifth of it, and some that go beyond."""
    rng = random.Random(3)
    days = [(datetime.date(2001, 1, 1) + datetime.timedelta(i)).strftime("%Y%m%d") for i in range(200)]
    lines = []
    for number, length in enumerate([200, 200, 100, 37, 30, 29]):
        series = {day: rng.randrange(-50, 50) for day in days[:length]}
        changes = {"": 0, "a": length // 10, "b": length // 5, "c": length // 5 + 1, "d": length // 2}
        for name, changed in changes.items():
            other = set(rng.sample(sorted(series), changed))
            lines += [f"S{number}{name},{day},TMIN,{value + 1000 if day in other else value}" for day, value in series.items()]
        lines += [f"S{number}long,{day},TMIN,{value}.0" for day, value in series.items()]
        lines += [f"S{number}long,{day},TMAX,{rng.randrange(100)}" for day in days]
    lines += [f"{name},{day},TMAX,0" for name in ("stuck", "stuck too", "-0") for day in days]
    folder = write_tables(spark, str(tmp_path), obs_lines=obs_rows({"/a.csv": lines + lines[:50]}))
    found = stations.twin_stations(spark, folder).collect()
    assert_same_rows(found, duck(folder, stations_sql.TWIN_STATIONS_SQL))
    pairs = {(row.station_id, row.twin_id) for row in found}
    assert {("S0", "S0b"), ("S3", "S3long"), ("S4", "S4long"), ("stuck", "stuck too")} <= pairs
    assert ("S0", "S0c") not in pairs and not any(one.startswith("S5") for one, _ in pairs)


def test_twins_among_odd_lines(spark, tmp_path):
    """Made-up lines: an empty station id, a null line, repeats, and readings that only one station has."""
    days = [f"200101{day:02}" for day in range(1, 32)]
    lines = [f"{name},{day},TMIN,{day}" for name in ("", "A", "B") for day in days] + [f"B,{day},TMAX,{day}7" for day in days[:7]]
    lines += [f"C,{day},TMIN,{day}" for day in days[:29]] + [f"C,{day},TMAX,1" for day in days] + [None, "A", "A,20010101,TMIN,-9999"]
    folder = write_tables(spark, str(tmp_path / "in"), obs_lines=obs_rows({"/a.csv": lines, "/b.csv": lines}))
    found = stations.twin_stations(spark, folder).collect()
    assert sorted(map(tuple, found)) == [("", "A", 31, 31, 31), ("", "B", 31, 38, 31), ("A", "B", 31, 38, 31)]
    assert_same_rows(found, duck(folder, stations_sql.TWIN_STATIONS_SQL))
    empty = write_tables(spark, str(tmp_path / "empty"), obs_lines=[])
    assert stations.twin_stations(spark, empty).collect() == []


def test_few_pairs_of_stations_are_sent_to_the_readings(spark, tmp_path):
    """Two stations with many readings: only the last join, of readings with readings, shuffles."""
    lines = [f"{name},{1900 + i // 300}{i % 300},TMIN,{i * 7919 % 10007}" for name in "AB" for i in range(20000)]
    folder = write_tables(spark, str(tmp_path), obs_lines=obs_rows({"/a.csv": lines}))
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        twins = stations.twin_stations(spark, folder)
        plan = twins._jdf.queryExecution().executedPlan().toString()
        assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (2, 1)
        assert [tuple(row) for row in twins.collect()] == [("A", "B", 20000, 20000, 20000)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)


def test_neighbours_near_poles_and_the_date_line(spark):
    places = [("north1", 89.9, 0.0), ("north2", 89.9, 180.0), ("north3", 89.9, -90.0), ("pole", 90.0, 77.0), ("east", 10.0, 179.9), ("west", 10.0, -179.9),
              ("line", 10.0, 180.0), ("same", 10.0, -180.0), ("far", 10.0, 179.0), ("south", -90.0, 0.0), ("south2", -89.6, 50.0), ("unknown", None, 1.0)]
    pairs = stations.neighbours(spark.createDataFrame(places, "station_id string, latitude double, longitude double"), 50.0)
    groups = [{"north1", "north2", "north3", "pole"}, {"east", "west", "line", "same"}, {"south", "south2"}]
    assert {tuple(pair) for pair in pairs.collect()} == {(a, b) for group in groups for a in group for b in group if a != b}


def share(values, limit):
    return sum(value <= limit for value in values) / len(values), sum(value < limit for value in values) / len(values)


def test_percentiles_of_merged_summaries(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    lines, table = spark.read.parquet(f"{folder}/obs_lines.parquet"), str(tmp_path / "ranges")
    for part in range(3):
        stations.add_temperature_ranges(spark, lines.where(f"line_id % 3 = {part}"), table)
    merged = {tuple(row[:3]): row for row in stations.read_temperature_ranges(spark, table).collect()}
    exact = duck(folder, stations_sql.TEMPERATURE_PERCENTILES_SQL)
    assert {key: row.readings for key, row in merged.items()} == {row[:3]: row[3] for row in exact}
    one = duck(folder, stations_sql.TEMPERATURE_PERCENTILES_SQL.split("SELECT station_id, CAST")[0] + """
        SELECT value FROM taken WHERE station_id = 'XAH00000001' AND element = 'TMAX' AND substr(replace(obs_date, '-', ''), 5, 2) = '07'""")
    for name, part in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
        within, below = share([value for value, in one], merged["XAH00000001", 7, "TMAX"][name])
        assert within >= part - 0.01 and below <= part + 0.01

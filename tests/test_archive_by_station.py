"""The archive rewritten by station, against sorting its lines in Python."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from isotherm.plans import reports
from tests.support import obs_rows, write_tables


def key(line: str) -> tuple[bytes, bytes]:
    station, day = [*line.split(","), ""][:2]
    return station.encode(), day.replace("-", "").encode()


def check(rows, lines):
    kept = [line.rstrip("\r") for line in lines]
    kept = [line for line in kept if re.search(r"[^\x00-\x20]", line) and line.split(",")[:2] != ["ID", "DATE"]]
    rows = sorted(rows, key=lambda row: (row.file.encode(), row.line_no))
    assert sorted(row.line for row in rows) == sorted(kept)
    assert [key(row.line) for row in rows] == sorted(map(key, kept))
    places = {}
    for row in rows:
        places.setdefault(row.file, []).append(row.line_no)
    assert all(numbers == list(range(1, len(numbers) + 1)) for numbers in places.values())


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_lines_stand_by_station_and_day(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    lines = [row.line for row in spark.read.parquet(f"{folder}/obs_lines.parquet").select("line").collect()]
    check(reports.archive_by_station(spark, folder).collect(), lines)


def test_odd_lines_and_earlier_content(spark, tmp_path):
    lines = ["ID,DATE,ELEMENT", "ID,DATE\r", "ID", "ID,DATES,x", "", " \t\r", "b,2001-01-02,PRCP,1\r\r", "b,20010101,TMIN,2",
             "b,20010101,TMIN,2", ",20010101,TMIN,2", "no comma", "\u00e9,2001,x", "a\rb,2001,x", "Z", "Z,", ",", "Z,,1999", "Z,-,0", "Z,1-9", "ID,DATE,", "ID,,DATE"]
    folder = write_tables(spark, str(tmp_path / "in"), obs_lines=obs_rows({"/a.csv": lines}))
    output = str(tmp_path / "out")
    for _ in range(2):
        check(reports.archive_by_station(spark, folder, output).collect(), lines)


def test_files_follow_the_number_of_lines_and_are_read_alone(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reports, "LINES_PER_FILE", 100, raising=False)
    lines = [f"S{i % 7},{19000101 + i % 500},TMIN,{i}" for i in range(3000)]
    folder = write_tables(spark, str(tmp_path / "in"), obs_lines=obs_rows({"/a.csv": lines}))
    rows = reports.archive_by_station(spark, folder).withColumn("task", F.spark_partition_id()).collect()
    check(rows, lines)
    sizes = Counter(row.file for row in rows)
    assert len(sizes) > 20 and max(sizes.values()) < 300
    assert len({row.task for row in rows}) == len({(row.task, row.file) for row in rows}) == len(sizes)


def test_an_empty_archive_gives_no_lines(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "in"), obs_lines=[])
    assert reports.archive_by_station(spark, folder, str(tmp_path / "out")).collect() == []

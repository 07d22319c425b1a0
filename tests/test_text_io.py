"""Text sources and report sinks: the two pipelines, layouts, overwrite and overlap guards."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from isotherm.functions import java_string_hash
from isotherm.plans import archive, reports
from isotherm.sources import read_lines, write_reducer_layout
from tests.support import assert_same_rows

# Made-up observation files (the golden case: two files, unordered years, a
# gap year, missing measures, zeros and a station with no temperatures).
A_CSV = [
    "ST002,18810101,TMAX,30,,,E,",
    "ST001,18810101,TMIN,-20,,,E,",
    "ST001,18800101,TMIN,-10,,,E,",
    "ST001,18800101,TMAX,100,,,E,",
    "ST001,18800102,TMIN,-30,,,E,",
    "ST001,18800101,PRCP,7,,,E,",
    "ST004,18800101,SNOW,5,,,E,",
]
B_CSV = [
    "ST001,18800103,TMIN,10,,,E,\r",
    "ST001,18830101,TMAX,55,,,E,",
    "ST002,18800101,TMAX,41,,,E,",
    "ST003,18800101,TMIN,0,,,E,",
    "ST003,18800102,TMIN,0,,,E,",
    "ST003,18800103,TMIN,1,,,E,",
]


def _write(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as out:
        out.write("\n".join(lines) + "\n")


@pytest.fixture()
def inbox(tmp_path):
    folder = str(tmp_path / "input")
    _write(folder, "a.csv", A_CSV)
    _write(os.path.join(folder, "more"), "b.csv", B_CSV)
    return folder


def _files(folder: str) -> dict[str, list[str]]:
    out = {}
    for name in sorted(os.listdir(folder)):
        if name.startswith(("_", ".")):
            continue
        with open(os.path.join(folder, name), newline="") as f:
            out[name] = f.read().splitlines()
    return out


def test_read_lines_keeps_carriage_returns_and_paths(spark, inbox):
    rows = read_lines(spark, inbox).collect()
    assert len(rows) == len(A_CSV) + len(B_CSV)
    assert {r.source_file.rsplit("/", 1)[-1] for r in rows} == {"a.csv", "b.csv"}
    assert "ST001,18800103,TMIN,10,,,E,\r" in {r.line for r in rows}


def test_file_partials_of_text_files(spark, inbox):
    from isotherm.plans import archive

    rows = {
        (r.source_file.rsplit("/", 1)[-1], r.station_id): (r.sum_tmin, r.sum_tmax, r.count_tmin, r.count_tmax)
        for r in archive.file_partials_of(read_lines(spark, inbox)).collect()
    }
    assert rows == {
        ("a.csv", "ST001"): (-60.0, 100.0, 3, 1),
        ("a.csv", "ST002"): (0.0, 30.0, 0, 1),
        ("b.csv", "ST001"): (10.0, 55.0, 1, 1),
        ("b.csv", "ST002"): (0.0, 41.0, 0, 1),
        ("b.csv", "ST003"): (1.0, 0.0, 3, 0),
    }


def test_means_report_golden_and_sorted(spark, inbox, tmp_path):
    out = str(tmp_path / "means")
    got = sorted(r.line for r in reports.means_report(spark, inbox, out).collect())
    assert got == ["ST001, -12.5, 77.5", "ST002, None, 35.5", "ST003, 0.3333333333333333, None"]
    written = [line for lines in _files(out).values() for line in lines]
    assert written == sorted(written, key=lambda s: s.encode())


def test_means_report_replaces_earlier_output(spark, inbox, tmp_path):
    out = str(tmp_path / "means")
    _write(out, "stale.txt", ["old line"])
    reports.means_report(spark, inbox, out)
    lines = [line for lines in _files(out).values() for line in lines]
    assert "old line" not in lines and len(lines) == 3


def test_means_report_refuses_overlapping_output(spark, inbox):
    with pytest.raises(ValueError, match="overlaps"):
        reports.means_report(spark, inbox, os.path.join(inbox, "out"))
    with pytest.raises(ValueError, match="overlaps"):
        reports.means_report(spark, inbox, inbox)
    assert os.path.exists(os.path.join(inbox, "a.csv"))


def test_empty_input_gives_empty_report(spark, tmp_path):
    src = str(tmp_path / "empty")
    _write(src, "x.csv", ["ID,DATE,ELEMENT,VALUE", "S,18800101,PRCP,3"])
    out = str(tmp_path / "out")
    assert reports.means_report(spark, src, out).count() == 0


def test_series_report_layout(spark, inbox, tmp_path):
    out = str(tmp_path / "series")
    got = sorted(r.line for r in reports.series_report(spark, inbox, out, shards=5).collect())
    assert got == [
        "ST001, [(1880, -10.0, 100.0), (1881, -20.0, None), (1883, None, 55.0)]",
        "ST002, [(1880, None, 41.0), (1881, None, 30.0)]",
        "ST003, [(1880, 0.3333333333333333, None)]",
    ]
    written = _files(out)
    assert 1 <= len(written) <= 5
    seen = [line.split(",")[0] for lines in written.values() for line in lines]
    assert len(seen) == len(set(seen)) == 3
    for lines in written.values():
        assert lines == sorted(lines, key=lambda s: s.encode())


def _java_hash(text: str) -> int:
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_java_string_hash_matches_java_rules(spark):
    rng = random.Random(3)
    samples = ["", "ST001", "XAH00000001", "﻿QNW00000036", "é", "\U0001F600x", "a" * 40]
    alphabet = "ABCXYZ0123456789 ,\"éÿ中"
    samples += ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = {r.s: r.h for r in df.select("s", java_string_hash("s").alias("h")).collect()}
    assert got == {s: _java_hash(s) for s in samples}
    assert _java_hash("Aa") == _java_hash("BB") == 2112


def test_reducer_layout_files(spark, tmp_path):
    stations = [f"ST{i:03d}" for i in range(40)]
    report = spark.createDataFrame([(s, f"{s}, []") for s in stations], "station_id string, line string")
    out = str(tmp_path / "layout")
    write_reducer_layout(spark, report, out, shards=5)
    written = _files(out)
    assert sorted(written) == [f"part-r-{i:05d}" for i in range(5)]
    for name, lines in written.items():
        shard = int(name[-5:])
        keys = [line.split(",")[0] for line in lines]
        assert keys == sorted(keys)
        assert all(abs(_java_hash(k)) % 5 == shard for k in keys)
    assert sum(len(v) for v in written.values()) == 40


def test_archive_reducer_layout_matches_sql(spark, sf001):
    from isotherm.plans import archive_sql
    from tests.support import assert_same_rows, duck

    got = reports.reducer_layout_report(spark, sf001)
    assert_same_rows(got.collect(), duck(sf001, archive_sql.REDUCER_LAYOUT_SQL))


def test_written_reports_read_back(spark, sf001):
    from tests.support import assert_same_rows

    means = reports.written_means_report(spark, sf001)
    from isotherm.plans import archive

    assert_same_rows(means.collect(), archive.format_means(spark, sf001).select("line").collect())
    sharded = reports.written_series_report(spark, sf001, shards=5)
    assert sharded.select(F.countDistinct("file")).first()[0] <= 5


def test_series_report_layout(spark, tmp_path):
    stations = [f"K{i:04d}" for i in range(200)]
    means = spark.createDataFrame([(s, 1900, 1.0, None) for s in reversed(stations)],
                                  "station_id string, year int, mean_tmin double, mean_tmax double").repartition(7)
    out = str(tmp_path / "sharded")
    reports.write_series_report(means, out, shards=5)
    written = _files(out)
    assert 1 <= len(written) <= 5
    keys = [line.split(",")[0] for lines in written.values() for line in lines]
    assert sorted(keys) == stations
    for lines in written.values():
        assert lines == sorted(lines, key=lambda s: s.encode())
    reports.write_series_report(means.limit(3), out, shards=5)
    assert sum(len(v) for v in _files(out).values()) == 3


def test_fields_of_files_with_any_line_ending(spark, tmp_path):
    # Made-up files: a header, blank lines and all three line endings, in a folder with a space.
    folder = tmp_path / "daily in"
    (folder / "1990").mkdir(parents=True)
    (folder / "1990" / "a b+c.csv").write_bytes(b"ID,DATE\r\n\r\nS,19900101,TMIN,5,x\r\n")
    (folder / "z.csv").write_bytes(b"T,,\rU,1,2,3")
    assert_same_rows(archive.scan_observation_files(spark, str(folder)).collect(), [
        ("/1990/a b+c.csv", "ID", "DATE", None, None), ("/1990/a b+c.csv", "", None, None, None),
        ("/1990/a b+c.csv", "S", "19900101", "TMIN", "5"), ("/z.csv", "T", "", "", None), ("/z.csv", "U", "1", "2", "3")])


@pytest.mark.parametrize("output", ["in/1990", "in", "in/1990/deeper"])
def test_patterns_never_hide_an_overlap(spark, tmp_path, output):
    (tmp_path / "in" / "1990").mkdir(parents=True)
    kept = tmp_path / "in" / "1990" / "a.csv"
    kept.write_text("S,19900101,TMIN,5\n")
    with pytest.raises(ValueError, match="overlaps"):
        reports.means_report(spark, str(tmp_path / "in" / "*"), str(tmp_path / output))
    assert kept.read_text() == "S,19900101,TMIN,5\n"


def test_command_line_reports(spark, inbox, tmp_path):
    from isotherm.__main__ import main

    out = str(tmp_path / "cli-means")
    assert main(["means-report", inbox, out]) == 0
    assert [line for lines in _files(out).values() for line in lines] == [
        "ST001, -12.5, 77.5", "ST002, None, 35.5", "ST003, 0.3333333333333333, None",
    ]
    out = str(tmp_path / "cli-series")
    assert main(["series-report", inbox, out, "--shards", "2"]) == 0
    assert 1 <= len(_files(out)) <= 2


@pytest.mark.parametrize("report,line", [(reports.means_report, "S,18800101,TMIN,bad"), (reports.series_report, "S,188,TMIN,5")])
def test_a_failed_report_names_the_file(spark, tmp_path, report, line):
    _write(str(tmp_path / "in" / "1880"), "broken.csv", ["S,18800101,TMIN,1", line])
    with pytest.raises(Exception, match=f"unreadable .* of file:.*/1880/broken.csv: {line}"):
        report(spark, str(tmp_path / "in"), str(tmp_path / "out"))

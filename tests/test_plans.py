"""Physical plan shapes: shuffles per job, pruned scans and no Python in any plan."""

from __future__ import annotations

import re

import pytest

from isotherm.plans import archive, current, deliveries, history, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(df) -> int:
    plan = _plan(df)
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", plan))


@pytest.mark.parametrize(
    "job,shuffles",
    [
        (archive.station_means, 1),
        (archive.station_partials, 1),
        (archive.file_partials, 1),
        (archive.station_year_means, 1),
        (archive.station_series, 2),
        (archive.format_series, 2),
        (archive.secondary_sort, 2),
        (archive.late_readings, 0),
        (archive.parse_readings, 0),
    ],
    ids=lambda v: getattr(v, "__name__", str(v)),
)
def test_shuffle_count(spark, sf001, job, shuffles):
    assert _exchanges(job(spark, sf001)) == shuffles


def test_series_report_shares_the_station_exchange(spark, sf001):
    assert _exchanges(reports.sharded_series_lines(archive.station_year_means(spark, sf001), 5)) == 2


def test_archive_scan_reads_only_the_line(spark, sf001):
    plan = _plan(archive.station_means(spark, sf001))
    assert re.search(r"ReadSchema: struct<line:string>", plan)


@pytest.mark.parametrize(
    "job",
    [
        archive.station_means,
        archive.format_means,
        archive.format_series,
        history.history_station_means,
        current.current_station_means,
        current.file_replacement_delta,
        deliveries.delivery_quality_summary,
        deliveries.latest_delivery_per_file,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_current_content_never_joins_raw_lines(spark, sf001):
    plan = _plan(current.current_station_means(spark, sf001))
    # Old rows leave by path after they are summarized; delivery summaries meet their manifest rows.
    assert "LeftAnti" in plan and "Window" not in plan
    for scan in re.findall(r"ReadSchema: struct<[^>]*>", plan):
        assert "line_id" not in scan


@pytest.mark.parametrize("job", [current.affected_stations, current.file_replacement_delta], ids=lambda f: f.__name__)
def test_replacements_summarize_only_delivered_paths(spark, sf001, job):
    tree = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    archive_scan = next(i for i, line in enumerate(tree.splitlines()) if "Relation" in line and "source_file" in line and "line_id" in line)
    above = tree.splitlines()[:archive_scan]
    nearest = [max(i for i, line in enumerate(above) if node in line) for node in ("Aggregate", "LeftSemi")]
    assert nearest == sorted(nearest)  # the semi-join lies below the aggregate, next to the scan

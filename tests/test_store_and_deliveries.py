"""Stored-summary, whole-history, delivery and current-content jobs against reference SQL."""

from __future__ import annotations

import datetime
import os

import pytest

from isotherm.plans import current, deliveries, deliveries_sql, history, history_sql, reports, store
from isotherm.sources import files, generations
from tests.support import assert_same_rows, duck, obs_rows, write_tables


JOBS = [
    (history.merge_stored_partials, history_sql.STORED_STATION_YEAR_SUMMARIES_SQL),
    (history.store_station_partials, history_sql.STORED_STATION_SUMMARIES_SQL),
    (history.means_from_partials, history_sql.STORED_STATION_MEANS_SQL),
    (history.series_from_partials, history_sql.STORED_SERIES_SQL),
    (history.means_report_from_store, history_sql.STORED_MEANS_LINES_SQL),
    (history.series_report_from_store, history_sql.STORED_SERIES_LINES_SQL),
    (history.history_station_means, history_sql.HISTORY_STATION_MEANS_SQL),
    (history.history_station_series, history_sql.HISTORY_SERIES_SQL),
    (reports.history_means_report, history_sql.HISTORY_MEANS_LINES_SQL),
    (reports.history_series_report, history_sql.HISTORY_SERIES_LINES_SQL),
    (history.history_series_lines, history_sql.HISTORY_SERIES_LINES_SQL),
    (deliveries.validate_lines, deliveries_sql.LINE_STATUS_SQL),
    (deliveries.quarantine_lines, deliveries_sql.REJECTED_LINES_SQL),
    (deliveries.ingest_deliveries, deliveries_sql.ACCEPTED_READINGS_SQL),
    (deliveries.delivery_quality_summary, deliveries_sql.DELIVERY_QUALITY_SQL),
    (deliveries.latest_delivery_per_file, deliveries_sql.LATEST_DELIVERY_SQL),
    (deliveries.resend_detection, deliveries_sql.RESENDS_SQL),
    (current.current_station_means, deliveries_sql.CURRENT_STATION_MEANS_SQL),
    (current.current_station_series, deliveries_sql.CURRENT_SERIES_SQL),
    (reports.current_means_report, deliveries_sql.CURRENT_MEANS_LINES_SQL),
    (reports.current_series_report, deliveries_sql.CURRENT_SERIES_LINES_SQL),
    (current.file_replacement_delta, deliveries_sql.REPLACEMENT_DELTA_SQL),
    (current.affected_stations, deliveries_sql.AFFECTED_STATIONS_SQL),
    (store.upsert_file_partials, deliveries_sql.CURRENT_FILE_SUMMARIES_SQL),
    (store.incremental_means_refresh, deliveries_sql.CURRENT_STATION_MEANS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_reference_sql_at_sf001(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001).collect(), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    assert_same_rows(job(spark, odd).collect(), duck(odd, sql))


def test_merge_twice_changes_nothing(spark, sf001, scratch):
    table = os.path.join(scratch, "merge-twice")
    first = store.upsert_file_partials(spark, sf001, table).collect()
    again = store.upsert_deliveries(spark, sf001, table).collect()
    assert_same_rows(again, first)


A, B = "/archive/by_year/1990/a.csv", "/archive/by_year/1990/b.csv"


def arrived(day):
    return datetime.datetime(2024, 3, day)


@pytest.fixture
def weather(spark, tmp_path):
    """A made-up archive of two files, and folders with one delivery each."""
    def folder(name, **more):
        archive = obs_rows({A: ["S,19900101,TMIN,5", "T,19900101,TMIN,6"], B: ["U,19900101,TMAX,7"]})
        return write_tables(spark, str(tmp_path / name), obs_lines=archive, **more)

    def delivery(number, day, value):
        return folder(f"delivery-{number}", deliveries=[(number, A, arrived(day), "correction", None)], delivery_lines=[
            (10 * number, number, 1, f"S,19900101,TMIN,{value}"), (10 * number + 1, number, 2, "S,19900101,TMIN,bad")])

    return delivery


def sums(rows):
    return {row.station_id: row.sum_tmin for row in rows.collect()}


def test_an_older_delivery_in_a_later_run_changes_nothing(spark, weather, tmp_path):
    state = str(tmp_path / "state")
    store.incremental_means_refresh(spark, weather(1, 9, 100), state)
    store.incremental_means_refresh(spark, weather(2, 2, -7), state)
    assert sums(store.read_file_summaries(spark, f"{state}/file_summaries")) == {"S": 100.0, "U": 0.0}
    assert sums(store.read_station_totals(spark, f"{state}/station_totals")) == {"S": 100.0, "U": 0.0}
    store.incremental_means_refresh(spark, weather(3, 20, 8), state)
    assert sums(store.read_station_totals(spark, f"{state}/station_totals")) == {"S": 8.0, "U": 0.0}


def test_only_affected_stations_are_written(spark, weather, tmp_path):
    state = tmp_path / "state"
    store.incremental_means_refresh(spark, weather(1, 9, 100), str(state))
    newest = sorted(path for path in (state / "station_totals").iterdir() if path.name[0] != "_")[-1]
    assert {row.station_id for row in spark.read.parquet(str(newest / "rows")).collect()} == {"S"}


@pytest.mark.parametrize("stop_at", ["station_totals", "file_summaries"])
def test_a_merge_stopped_before_its_marker_loses_nothing(spark, weather, tmp_path, monkeypatch, stop_at):
    state = str(tmp_path / "state")
    store.prepare_tables(spark, weather(1, 9, 100), f"{state}/file_summaries", f"{state}/station_totals")
    create = files.create_empty

    def stopped(session, path):
        if stop_at in path:
            raise KeyboardInterrupt
        create(session, path)

    monkeypatch.setattr(files, "create_empty", stopped)
    with pytest.raises(KeyboardInterrupt):
        store.incremental_means_refresh(spark, weather(2, 9, 100), state)
    assert sums(store.read_file_summaries(spark, f"{state}/file_summaries")) == {"S": 5.0, "T": 6.0, "U": 0.0}
    monkeypatch.setattr(files, "create_empty", create)
    store.incremental_means_refresh(spark, weather(3, 9, 100), state)
    assert sums(store.read_station_totals(spark, f"{state}/station_totals")) == {"S": 100.0, "U": 0.0}


def test_a_half_built_table_is_built_anew(spark, weather, tmp_path, monkeypatch):
    table, folder = str(tmp_path / "table"), weather(1, 9, 100)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "create_empty", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        store.prepare_tables(spark, folder, table)
    store.prepare_tables(spark, folder, table)
    assert sums(store.read_file_summaries(spark, table)) == {"S": 5.0, "T": 6.0, "U": 0.0}


def test_many_merges_are_gathered_into_a_new_base(spark, weather, tmp_path, monkeypatch):
    monkeypatch.setattr(generations, "MERGES", 2)
    table = str(tmp_path / "table")
    for day in (3, 4, 5, 2):
        store.upsert_file_partials(spark, weather(day, day, day), table)
    assert sums(store.read_file_summaries(spark, table)) == {"S": 5.0, "U": 0.0}
    assert any("-base-" in name and not name.startswith("0000000000") for name in os.listdir(f"{table}/_complete"))


def test_ingesting_again_adds_only_new_lines(spark, weather, tmp_path):
    output, quarantine = str(tmp_path / "readings"), str(tmp_path / "quarantine")
    for number in (1, 2, 1):
        rows = deliveries.ingest_deliveries(spark, weather(number, 9, 3) if number == 2 or not os.path.exists(output)
                                            else str(tmp_path / "delivery-1"), output, quarantine)
    assert sorted(row.line_id for row in rows.collect()) == [10, 20]
    rejected = spark.read.parquet(quarantine).collect()
    assert sorted((row.line_id, row.reason) for row in rejected) == [(11, "bad_value"), (21, "bad_value")]


def test_outputs_never_overlap_the_tables(spark, weather):
    folder = weather(1, 9, 100)
    for job in (reports.history_means_report, reports.current_series_report, deliveries.quarantine_lines, deliveries.ingest_deliveries):
        with pytest.raises(ValueError, match="overlaps"):
            job(spark, folder, f"{folder}/partial_store.parquet")

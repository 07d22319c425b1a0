"""Streaming jobs: equal to the batch jobs, in any arrival order, across stops and restarts."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from isotherm.plans import archive, current, deliveries, store
from isotherm.sources import files
from isotherm.streaming import deliveries as delivery_streams
from tests.support import assert_same_rows, obs_rows, write_tables

# Made-up archive files, delivered files and manifests: a correction of an
# archive file (received twice, the older copy listed last), a correction of
# a stored summary file, a new file whose lines arrive before its manifest,
# damaged lines and a late line for an old year.
ARCHIVE = {
    "/archive/1990/a.csv": [
        "ST1,19900101,TMIN,-10,,,E,",
        "ST1,19900102,TMAX,100,,,E,",
        "ST2,19900101,TMAX,50,,,E,",
        "ST2,19900101,PRCP,5,,,E,",
        "ST3,19890101,TMIN,7,,,E,",
    ],
    "/archive/1991/b.csv": [
        "ST1,19910101,TMIN,-20,,,E,",
        "ST1,19910101,TMIN,-20,,,E,",
        "ST4,19910101,TMAX,NaN,,,E,",
        "ST5,19910101,TMAX,30,,,E,",
    ],
}
STORE = [
    ("/archive/summarized/1950/s.csv", "ST1", 1950, 10.0, 20.0, 1, 1, None),
    ("/archive/summarized/1950/s.csv", "ST1", 1950, 10.0, 20.0, 1, 1, None),
    ("/archive/summarized/1951/t.csv", "ST6", 1951, 5.0, 0.0, 1, 0, None),
]


def _ts(text):
    import datetime

    return datetime.datetime.fromisoformat(text)


DELIVERIES = [
    (11, "/archive/1990/a.csv", _ts("2024-03-01 00:00:00"), "correction", 3),
    (12, "/archive/1990/a.csv", _ts("2024-01-01 00:00:00"), "correction", 2),
    (13, "/archive/summarized/1951/t.csv", _ts("2024-02-01 00:00:00"), "correction", 1),
    (14, "/incoming/2024/n.csv", _ts("2024-04-01 00:00:00"), "new", None),
    (15, "/incoming/2024/m.csv", _ts("2024-04-02 00:00:00"), None, 5),
]
DELIVERY_LINES = [
    (101, 11, 1, "ST1,19900101,TMIN,-30,,,E,"),
    (102, 11, 2, "ST7,19900101,TMAX, 25 ,,,E,"),
    (103, 11, 3, "ST1,19900101,TMAX,1O5,,,E,"),
    (104, 12, 1, "ST2,19900101,TMAX,999,,,E,"),
    (105, 12, 2, "ST2,19900101,TMIN,1,,,E,"),
    (106, 13, 1, "ID,DATE,ELEMENT,VALUE"),
    (107, 14, 1, "ST8,20240101,TMIN,+12,,,E,"),
    (108, 14, 2, "ST8,2O240101,TMIN,12,,,E,"),
    (109, 14, 3, "ST8,19990101,TMAX,1e2,,,E,"),
    (110, 14, 4, "note about TMAX"),
    (111, 15, 1, "ST9,20240101,TMIN,N/A,,,E,"),
    (112, 15, 2, "ST9,20240102,TMAX,33,,,E,\r"),
]


@pytest.fixture(scope="module")
def tables_dir(spark, scratch):
    return write_tables(
        spark, os.path.join(scratch, "stream-tables"), obs_lines=obs_rows(ARCHIVE), partial_store=STORE,
        deliveries=DELIVERIES, delivery_lines=DELIVERY_LINES,
    )


def _split(df, folder, pieces, order):
    """Write ``df`` as ``pieces`` files, rows assigned by ``order`` (a column expression)."""
    df.withColumn("_p", order).repartitionByRange(pieces, "_p").drop("_p").write.mode("overwrite").parquet(folder)
    return folder


def _sources(spark, tables_dir, scratch, label):
    lines = spark.read.parquet(os.path.join(tables_dir, "delivery_lines.parquet"))
    manifest = spark.read.parquet(os.path.join(tables_dir, "deliveries.parquet"))
    lines_src = _split(lines, os.path.join(scratch, label, "lines"), 4, -F.col("line_id"))
    manifest_src = _split(manifest, os.path.join(scratch, label, "manifest"), 3, -F.col("delivery_id"))
    return lines_src, manifest_src


def test_streaming_ingest_holds_lines_until_manifest(spark, tables_dir, scratch):
    lines_src, manifest_src = _sources(spark, tables_dir, scratch, "ingest")
    state = os.path.join(scratch, "ingest-state")
    got = delivery_streams.streaming_delivery_ingest(spark, lines_src, manifest_src, state, 1)
    expected = deliveries.ingest_deliveries(spark, tables_dir, os.path.join(scratch, "ingest-batch"))
    assert_same_rows(got.collect(), expected.collect())
    quarantined = delivery_streams.quarantined_lines(spark, state)
    assert sorted(r.line_id for r in quarantined.collect()) == [103, 108, 111]


def test_streaming_ingest_survives_restarts(spark, tables_dir, scratch):
    lines_src, manifest_src = _sources(spark, tables_dir, scratch, "restart")
    state = os.path.join(scratch, "restart-state")
    for stop_after in (1, 2, 3):
        query = delivery_streams.start_delivery_ingest(spark, lines_src, manifest_src, state,
                                                       max_files_per_trigger=1, compact_every=2)
        deadline = time.time() + 120
        while query.isActive and time.time() < deadline:
            progress = query.lastProgress
            if progress is not None and progress["batchId"] + 1 >= stop_after:
                break
            time.sleep(0.05)
        query.stop()
    query = delivery_streams.start_delivery_ingest(spark, lines_src, manifest_src, state,
                                                   max_files_per_trigger=1, compact_every=2)
    query.awaitTermination()
    got = delivery_streams.ingested_readings(spark, state).collect()
    assert len(got) == len({r.line_id for r in got})
    expected = deliveries.ingest_deliveries(spark, tables_dir, os.path.join(scratch, "restart-batch"))
    assert_same_rows(got, expected.collect())
    rejected = delivery_streams.quarantined_lines(spark, state).collect()
    assert sorted(r.line_id for r in rejected) == [103, 108, 111]


def test_streaming_upsert_and_current_means_equal_batch(spark, tables_dir, scratch):
    lines_src, manifest_src = _sources(spark, tables_dir, scratch, "upsert")
    table = delivery_streams.streaming_upsert_file_partials(
        spark, tables_dir, lines_src, manifest_src, os.path.join(scratch, "upsert-state"), 1, compact_every=2
    )
    assert_same_rows(table.collect(), store.upsert_file_partials(spark, tables_dir).collect())
    means = delivery_streams.streaming_current_means(
        spark, tables_dir, lines_src, manifest_src, os.path.join(scratch, "current-state"), 1, compact_every=2
    )
    assert_same_rows(means.collect(), current.current_station_means(spark, tables_dir).collect())


def test_batch_current_content_by_hand(spark, tables_dir):
    rows = {r.station_id: tuple(r)[1:] for r in current.current_station_means(spark, tables_dir).collect()}
    # /archive/1990/a.csv is replaced by delivery 11 (latest arrival): ST1 keeps
    # -30 there, ST7 appears, ST2 and ST3 lose that file; t.csv is replaced by
    # a delivery without readings, so ST6 disappears.
    assert "ST6" not in rows and "ST2" not in rows and "ST3" not in rows
    assert rows["ST1"] == ((-30.0 - 40.0 + 10.0) / 4, 20.0 / 1, 4, 1)
    assert rows["ST7"] == (None, 25.0, 0, 1)
    assert rows["ST8"] == (12.0, 100.0, 1, 1)
    assert rows["ST9"] == (None, 33.0, 0, 1)

"""Delivery jobs on small hand-built manifests and lines."""

from __future__ import annotations

import datetime
import os

from isotherm.plans import deliveries, deliveries_sql
from tests.support import assert_same_rows, duck, write_tables


def _ts(day: int) -> datetime.datetime:
    return datetime.datetime(2024, 1, day)


# Made-up deliveries of two paths: exact copies, a copy with a repeated pair,
# a copy cut short, a copy whose line numbers carry two different lines, an
# empty delivery delivered twice, and a later arrival listed first.
DELIVERIES = [
    (1, "/p/a.csv", _ts(1), "new", 2),
    (2, "/p/a.csv", _ts(2), "resend", 2),
    (3, "/p/a.csv", _ts(3), "resend", 2),
    (4, "/p/a.csv", _ts(4), "resend", 2),
    (5, "/p/b.csv", _ts(9), None, 0),
    (6, "/p/b.csv", _ts(8), None, None),
    (7, "/p/a.csv", _ts(5), "correction", 2),
    (8, "/p/a.csv", _ts(6), "resend", 2),
    (9, "/p/c.csv", _ts(1), "new", 2),
]
LINES = [
    (10, 1, 1, "S,20240101,TMIN,1"),
    (11, 1, 2, "S,20240102,TMIN,2"),
    (20, 2, 1, "S,20240101,TMIN,1"),
    (21, 2, 2, "S,20240102,TMIN,2"),
    (22, 2, 2, "S,20240102,TMIN,2"),
    (30, 3, 1, "S,20240101,TMIN,1"),
    (40, 4, 2, "S,20240102,TMIN,2"),
    (41, 4, 1, "S,20240101,TMIN,1"),
    (70, 7, 1, "S,20240101,TMIN,1"),
    (71, 7, 1, "S,20240101,TMIN,9"),
    (80, 8, 1, "S,20240101,TMIN,9"),
    (81, 8, 1, "S,20240101,TMIN,1"),
    (90, 9, 1, "S,20240101,TMIN,1"),
    (91, 9, 2, "S,20240102,TMIN,2"),
]


def test_resend_detection_by_hand(spark, scratch):
    folder = write_tables(spark, os.path.join(scratch, "resends"), deliveries=DELIVERIES, delivery_lines=LINES)
    got = {r.delivery_id: r.same_as for r in deliveries.resend_detection(spark, folder).collect()}
    assert got == {1: None, 2: 1, 3: None, 4: 1, 5: 6, 6: None, 7: None, 8: 7, 9: None}
    assert_same_rows(deliveries.resend_detection(spark, folder).collect(), duck(folder, deliveries_sql.RESENDS_SQL))


def test_quality_summary_by_hand(spark, scratch):
    folder = write_tables(spark, os.path.join(scratch, "quality"), deliveries=DELIVERIES, delivery_lines=LINES)
    rows = {r.delivery_id: r for r in deliveries.delivery_quality_summary(spark, folder).collect()}
    assert (rows[3].received_lines, rows[3].declared_lines, rows[3].short) == (1, 2, True)
    assert (rows[2].received_lines, rows[2].short) == (3, False)
    assert (rows[5].received_lines, rows[5].short) == (0, False)
    assert (rows[6].received_lines, rows[6].declared_lines, rows[6].short) == (0, None, None)
    latest = {r.source_file: (r.delivery_id, r.deliveries) for r in
              deliveries.latest_delivery_per_file(spark, folder).collect()}
    assert latest == {"/p/a.csv": (8, 6), "/p/b.csv": (5, 2), "/p/c.csv": (9, 1)}

"""Station means at the end of each month against reference SQL and the current means."""

from __future__ import annotations

import datetime
import os

import pytest

from isotherm.plans import current, deliveries_sql
from tests.support import assert_same_rows, duck, obs_rows, write_tables


def rounded(rows):
    return [tuple(round(value, 7) if isinstance(value, float) else value for value in row) for row in rows]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_matches_reference_sql_and_ends_with_the_current_means(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    rows = current.means_as_of_month(spark, folder).collect()
    assert_same_rows(rounded(rows), rounded(duck(folder, deliveries_sql.MEANS_AS_OF_MONTH_SQL)))
    last = max(row.month for row in rows)
    assert_same_rows(rounded(row[1:] for row in rows if row.month == last), rounded(current.current_station_means(spark, folder).collect()))


def test_a_file_changes_with_each_delivery(spark, tmp_path):
    def at(month, day, hour=12):
        return datetime.datetime(2024, month, day, hour, tzinfo=datetime.timezone.utc)

    folder = write_tables(
        spark, str(tmp_path), obs_lines=obs_rows({"/a.csv": ["S,20200101,TMIN,1"], "/b.csv": ["T,20200101,TMAX,9"]}),
        deliveries=[(1, "/new.csv", at(1, 5), "new", None), (2, "/a.csv", at(2, 29, 23), "correction", None), (3, "/a.csv", at(2, 1), "correction", None),
                    (4, "/a.csv", at(4, 1, 0), "correction", None)],
        delivery_lines=[(1, 2, 1, "S,20200101,TMIN,5"), (2, 3, 1, "S,20200101,TMIN,99"), (3, 4, 1, "S,20200101,TMIN,bad")])
    rows = {(row.month.month, row.station_id): row.mean_tmin for row in current.means_as_of_month(spark, folder).collect()}
    assert rows == {(1, "S"): 1, (2, "S"): 5, (3, "S"): 5, **{(month, "T"): None for month in (1, 2, 3, 4)}}
    assert current.means_as_of_month(spark, write_tables(spark, str(tmp_path / "none"), obs_lines=obs_rows({"/a.csv": ["S,20200101,TMIN,1"]}))).collect() == []

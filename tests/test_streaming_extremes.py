"""Daily extremes from a stream, stopped and resumed, against reference SQL over the whole tables."""

from __future__ import annotations

import os

import pytest

from isotherm.plans import deliveries_sql
from isotherm.streaming import extremes
from tests.support import assert_same_rows, duck


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_extremes_and_late_readings(spark, data_root, tmp_path, sample):
    """Half of the lines and half of the manifest rows come first, so that lines have to wait."""
    folder = os.path.join(data_root, sample)
    lines, manifest, state = (str(tmp_path / name) for name in ("lines", "manifest", "state"))
    for half in (0, 1):
        spark.read.parquet(f"{folder}/deliveries.parquet").where(f"pmod(hash(delivery_id), 2) = {half}").write.mode("append").parquet(manifest)
        part = spark.read.parquet(f"{folder}/delivery_lines.parquet").where(f"line_id % 2 = {half}")
        part.repartition(2).write.mode("append").parquet(lines)
        query = extremes.start_daily_extremes(spark, lines, manifest, state, max_files_per_trigger=1, compact_every=2)
        query.awaitTermination()
        assert query.exception() is None
    assert_same_rows(extremes.daily_extremes(spark, state).collect(), duck(folder, deliveries_sql.DAILY_EXTREMES_SQL))
    assert_same_rows(extremes.late_readings(spark, state).select("line_id").collect(), duck(folder, deliveries_sql.LATE_DELIVERED_READINGS_SQL))

"""Helpers for tests: build tables from rows, run reference SQL, compare results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ("obs_lines", "partial_store", "deliveries", "delivery_lines")

OBS_SCHEMA = "line_id bigint, source_file string, line_no int, line string"
STORE_SCHEMA = (
    "source_file string, station_id string, year int, sum_tmin double, sum_tmax double, "
    "count_tmin bigint, count_tmax bigint, stored_at timestamp"
)
DELIVERIES_SCHEMA = (
    "delivery_id bigint, source_file string, received_at timestamp, kind string, declared_lines bigint"
)
DELIVERY_LINES_SCHEMA = "line_id bigint, delivery_id bigint, line_no int, line string"


def write_tables(spark, folder: str, **tables) -> str:
    """Write each named table (rows and schema) as ``<folder>/<name>.parquet``."""
    schemas = {
        "obs_lines": OBS_SCHEMA,
        "partial_store": STORE_SCHEMA,
        "deliveries": DELIVERIES_SCHEMA,
        "delivery_lines": DELIVERY_LINES_SCHEMA,
    }
    for name in TABLES:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schemas[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def obs_rows(files: dict[str, list[str]]) -> list[tuple]:
    """``obs_lines`` rows for a mapping of file path to its lines."""
    rows, line_id = [], 1
    for path, lines in files.items():
        for no, line in enumerate(lines, start=1):
            rows.append((line_id, path, no, line))
            line_id += 1
    return rows


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in (*TABLES, "station_registry"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet')"
                        if os.path.isdir(path) else f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    return v


def normalized(rows) -> list:
    return sorted((_norm(r) for r in rows), key=repr)


def assert_same_rows(actual, expected):
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first difference:\n  got      {x}\n  expected {y}"

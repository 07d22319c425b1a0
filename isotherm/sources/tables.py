"""Readers for the stored tables the jobs work on.

A data folder holds one Parquet table per name: ``obs_lines`` (the archive,
one row per text line of a by-year file), ``partial_store`` (sum-and-count
summaries of files whose lines are no longer kept), ``deliveries`` (the
manifest of delivered files), ``delivery_lines`` (their raw lines) and
``station_registry`` (where each station stands).
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.sources import files

OBS_LINES = "obs_lines"
PARTIAL_STORE = "partial_store"
DELIVERIES = "deliveries"
DELIVERY_LINES = "delivery_lines"
STATION_REGISTRY = "station_registry"
NAMES = (OBS_LINES, PARTIAL_STORE, DELIVERIES, DELIVERY_LINES, STATION_REGISTRY)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def refuse_table_overlap(spark: SparkSession, folder: str, *outputs: str | None) -> None:
    """Raise ``ValueError`` when an output folder overlaps a table of the data folder."""
    for output in filter(None, outputs):
        files.refuse_overlap(spark, [table_path(folder, name) for name in NAMES], output)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def obs_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, source_file, line_no, line``: the archive's text lines."""
    return read_table(spark, folder, OBS_LINES)


def partial_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ``source_file, station_id, year`` sums and counts (may hold exact repeats)."""
    return read_table(spark, folder, PARTIAL_STORE)


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """``delivery_id, source_file, received_at, kind, declared_lines``."""
    return read_table(spark, folder, DELIVERIES)


def delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, delivery_id, line_no, line``: raw lines of delivered files."""
    return read_table(spark, folder, DELIVERY_LINES)


def station_registry(spark: SparkSession, folder: str) -> DataFrame:
    """``station_id, name, latitude, longitude, elevation, network``: one row per registered station."""
    return read_table(spark, folder, STATION_REGISTRY)

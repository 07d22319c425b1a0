"""Stored summary tables kept current by merging deliveries.

Two tables carry state between runs:

* the **file summary table**: one row per source file, station and year, in
  the layout of ``partial_store``, with the delivery that each replaced path
  now stands for;
* the **station totals table**: one row per station with its sums and counts.

A merge writes the rows of the replaced files and the totals of the stations
in them, and nothing else (:mod:`isotherm.sources.generations`). A delivery is
merged only if it arrived after the one that stands for its path, so a late
older copy changes nothing. Totals are published before the summaries they
follow from. A merge that stops in between is simply run again: it finds the
old summaries and writes the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators import STORED, SUMMARY, summarize, with_means
from isotherm.plans import current
from isotherm.plans.deliveries import latest_deliveries
from isotherm.sources import files, generations, tables

_SUMS = "sum_tmin double, sum_tmax double, count_tmin long, count_tmax long"
_ROWS = f"source_file string, station_id string, year int, {_SUMS}"
_MERGED = "source_file string, received_at timestamp, delivery_id long"
_TOTALS = f"station_id string, {_SUMS}"


def create_file_summary_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Write the file summary table from the archive lines and the distinct stored rows."""
    archive = current.archive_file_summaries(spark, folder, year=True)
    stored = current.stored_file_summaries(spark, folder, year=True)
    generations.create(spark, table, archive.select(*STORED).unionByName(stored.select(*STORED)),
                       spark.createDataFrame([], _MERGED))
    return read_file_summaries(spark, table)


def read_file_summaries(spark: SparkSession, table: str) -> DataFrame:
    return generations.read(spark, table, _ROWS, "source_file").select(*STORED)


def create_station_totals(spark: SparkSession, summaries: DataFrame, table: str) -> DataFrame:
    """Write per-station sums and counts of a file summary table."""
    totals = summarize(summaries.select("station_id", *SUMMARY), "station_id")
    generations.create(spark, table, totals, spark.createDataFrame([], "station_id string"))
    return read_station_totals(spark, table)


def read_station_totals(spark: SparkSession, table: str) -> DataFrame:
    return generations.read(spark, table, _TOTALS, "station_id").select("station_id", *SUMMARY)


def merge_deliveries(spark: SparkSession, table: str, winners: DataFrame, new_rows: DataFrame,
                     totals_table: str | None = None) -> None:
    """Replace each path of ``winners`` by its rows in ``new_rows``, unless a later delivery stands for it.

    ``winners``: ``source_file, received_at, delivery_id``; ``new_rows``: the
    stored layout. With ``totals_table``, the totals of every station in the
    old or new rows of a replaced path are recomputed from the summaries. A
    station left without rows loses its totals.
    """
    merged = generations.read_keys(spark, table, _MERGED, "source_file").select(
        "source_file", F.struct("received_at", "delivery_id").alias("standing"))
    newer = F.col("standing").isNull() | (F.struct("received_at", "delivery_id") >= F.col("standing"))
    replaced = files.checkpointed(
        winners.join(merged, "source_file", "left").where(newer).select("source_file", "received_at", "delivery_id"))
    if replaced.isEmpty():
        return
    paths = replaced.select("source_file")
    rows = files.checkpointed(new_rows.select(*STORED).join(paths, "source_file", "left_semi"))
    if totals_table:
        old = read_file_summaries(spark, table)
        affected = files.checkpointed(
            old.join(paths, "source_file", "left_semi").select("station_id").unionByName(rows.select("station_id")).distinct())
        after = (old.join(affected, "station_id", "left_semi").join(paths, "source_file", "left_anti")
                 .select("station_id", *SUMMARY).unionByName(rows.select("station_id", *SUMMARY)))
        generations.replace(spark, totals_table, summarize(after, "station_id"), affected, _TOTALS, "station_id string")
    generations.replace(spark, table, rows, replaced, _ROWS, _MERGED)


def upsert_deliveries(spark: SparkSession, folder: str, table: str, totals_table: str | None = None) -> DataFrame:
    """Merge the deliveries of ``folder`` into the file summary table at ``table`` (and the station totals)."""
    winners = latest_deliveries(tables.deliveries(spark, folder)).drop("deliveries")
    merge_deliveries(spark, table, winners, current.delivered_file_summaries(spark, folder, year=True), totals_table)
    return read_file_summaries(spark, table)


def upsert_file_partials(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the folder's deliveries into the file summary table at ``table``, created first if need be."""
    table = table or files.scratch_path(spark, "file-summaries")
    if not generations.exists(spark, table):
        create_file_summary_table(spark, folder, table)
    return upsert_deliveries(spark, folder, table)


def prepare_tables(spark: SparkSession, folder: str, summary_table: str, totals_table: str | None = None) -> None:
    """Create the tables from the archive; those that are complete stay, half-written ones are built anew."""
    if not generations.exists(spark, summary_table):
        create_file_summary_table(spark, folder, summary_table)
    if totals_table and not generations.exists(spark, totals_table):
        create_station_totals(spark, read_file_summaries(spark, summary_table), totals_table)


def incremental_means_refresh(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Refresh the tables under ``state`` with the folder's deliveries, creating them first if need be.

    Returns per-station means and total counts after the refresh, which equal
    the means over current content. Later runs over the same ``state`` read
    no archive line.
    """
    state = state or files.scratch_path(spark, "means-state")
    summary_table, totals_table = f"{state}/file_summaries", f"{state}/station_totals"
    prepare_tables(spark, folder, summary_table, totals_table)
    upsert_deliveries(spark, folder, summary_table, totals_table)
    return with_means(read_station_totals(spark, totals_table), keep_counts=True)

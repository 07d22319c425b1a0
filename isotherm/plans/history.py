"""Jobs over stored summaries, alone or merged with the archive lines.

``partial_store`` holds per-file, per-station, per-year sums and counts of
files whose lines are no longer kept; retried writes left exact repeats,
which count once. The whole history of a station is its archive readings
plus its distinct stored rows, merged by adding sums and counts.

The merge is one aggregation: archive readings become one-reading summaries,
are unioned with the stored rows, and a single ``groupBy`` adds them up, so
the archive side is pre-aggregated in its map tasks before the only shuffle
of archive data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import distinct_stored, measure_slots, readings, series, summarize, with_means
from isotherm.plans.archive import means_lines, series_lines
from isotherm.sources import tables


def stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored summaries in their stored layout (``stored_at`` dropped)."""
    return distinct_stored(tables.partial_store(spark, folder))


def merge_stored_partials(spark: SparkSession, folder: str) -> DataFrame:
    """One summary per station and year from the distinct stored rows."""
    return summarize(stored_rows(spark, folder), "station_id", "year")


def store_station_partials(spark: SparkSession, folder: str) -> DataFrame:
    """One summary per station from the distinct stored rows, over all files and years."""
    return summarize(stored_rows(spark, folder), "station_id")


def means_from_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Count-weighted means per station from stored rows, with the total counts."""
    return with_means(store_station_partials(spark, folder), keep_counts=True)


def series_from_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Year-ordered yearly means per station from stored rows alone."""
    return series(with_means(merge_stored_partials(spark, folder)))


def means_report_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """Means report lines (``station_id, line``) from stored rows alone."""
    return means_lines(with_means(store_station_partials(spark, folder)))


def series_report_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """Series report lines (``station_id, line``) from stored rows alone."""
    return series_lines(series_from_partials(spark, folder))


def history_slots(spark: SparkSession, folder: str, *, year: bool) -> DataFrame:
    """Archive readings as one-reading summaries, unioned with the distinct stored rows."""
    keys = ("station_id", "year") if year else ("station_id",)
    archive = measure_slots(readings(tables.obs_lines(spark, folder), year=year), keep=keys)
    stored = stored_rows(spark, folder).select(*keys, "sum_tmin", "sum_tmax", "count_tmin", "count_tmax")
    return archive.unionByName(stored)


def history_station_means(spark: SparkSession, folder: str) -> DataFrame:
    """Means and counts per station over archive lines plus stored summaries."""
    return with_means(summarize(history_slots(spark, folder, year=False), "station_id"), keep_counts=True)


def history_station_year_means(spark: SparkSession, folder: str) -> DataFrame:
    """Means per station and year over archive lines plus stored summaries."""
    return with_means(summarize(history_slots(spark, folder, year=True), "station_id", "year"))


def history_station_series(spark: SparkSession, folder: str) -> DataFrame:
    """Year-ordered yearly means per station over archive lines plus stored summaries."""
    return series(history_station_year_means(spark, folder))


def history_means_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Means report lines over the whole history."""
    return means_lines(with_means(summarize(history_slots(spark, folder, year=False), "station_id")))


def history_series_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Series report lines over the whole history."""
    return series_lines(history_station_series(spark, folder))

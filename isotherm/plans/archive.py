"""Jobs over archive observation lines.

Every aggregating job comes in two forms. ``name_of(lines)`` works on any
DataFrame of lines with a ``line`` column (and ``source_file`` /
``line_id`` where the job reports them): the ``obs_lines`` table, or text
files read with :func:`isotherm.sources.read_lines`. ``name(spark, folder)``
runs it over the ``obs_lines`` table in ``folder``. Where a form takes
``source``, a column of that name tells a failed job which file to name.

Reading, filtering and typing happen in the scan's stage; the aggregating
jobs shuffle only partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions import means_line, series_line
from isotherm.operators import (
    measure_slots,
    readings,
    series,
    split_fields,
    summarize,
    temperature_rows,
    with_means,
    with_position,
)
from isotherm.operators.ordering import cluster_by_key
from isotherm.sources import files, read_file_lines, tables


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.obs_lines(spark, folder)


# DataFrame-level jobs --------------------------------------------------------


def station_partials_of(lines: DataFrame, source: str | None = None) -> DataFrame:
    """Sum-and-count summary per station."""
    return summarize(measure_slots(readings(lines, source=source), keep=("station_id",)), "station_id")


def station_means_of(lines: DataFrame, source: str | None = None) -> DataFrame:
    """``station_id, mean_tmin, mean_tmax`` over all readings."""
    return with_means(station_partials_of(lines, source))


def file_partials_of(lines: DataFrame) -> DataFrame:
    """Sum-and-count summary per source file and station."""
    slots = measure_slots(readings(lines), keep=("source_file", "station_id"))
    return summarize(slots, "source_file", "station_id")


def station_year_partials_of(lines: DataFrame, source: str | None = None) -> DataFrame:
    """Sum-and-count summary per station and year."""
    slots = measure_slots(readings(lines, year=True, source=source), keep=("station_id", "year"))
    return summarize(slots, "station_id", "year")


def file_year_partials_of(lines: DataFrame) -> DataFrame:
    """Per source file, station and year summaries (the stored-summary layout)."""
    slots = measure_slots(readings(lines, year=True), keep=("source_file", "station_id", "year"))
    return summarize(slots, "source_file", "station_id", "year")


def station_year_means_of(lines: DataFrame, source: str | None = None) -> DataFrame:
    """``station_id, year, mean_tmin, mean_tmax``; years without readings are absent."""
    return with_means(station_year_partials_of(lines, source))


def station_series_of(lines: DataFrame) -> DataFrame:
    """One row per station with its yearly means in ascending year order."""
    return series(station_year_means_of(lines))


def means_lines(means: DataFrame) -> DataFrame:
    """Report lines (``station_id, line``) of a per-station means table."""
    return means.select("station_id", means_line("station_id", "mean_tmin", "mean_tmax").alias("line"))


def series_lines(station_series_df: DataFrame) -> DataFrame:
    """Report lines (``station_id, line``) of a per-station series table."""
    return station_series_df.select("station_id", series_line("station_id", "series").alias("line"))


def station_coverage_of(lines: DataFrame) -> DataFrame:
    """Per station: first and last year with a reading, years with a reading, and readings.

    Counted per station and year first, so each map task pre-aggregates and
    the distinct years never need a per-station set.
    """
    per_year = readings(lines, year=True).groupBy("station_id", "year").agg(F.count(F.lit(1)).alias("n"))
    return per_year.groupBy("station_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("years"),
        F.sum("n").alias("readings"),
    )


def station_gap_years_of(lines: DataFrame) -> DataFrame:
    """``station_id, year`` for each year between a station's first and last year with no reading.

    The span of a station is expanded with ``sequence`` (at most the range of
    four-character years), and the years that have readings are removed with
    an anti-join on the per-station-year keys; no list of years is collected.
    """
    present = readings(lines, year=True).select("station_id", "year").distinct()
    spans = present.groupBy("station_id").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    every = spans.select("station_id", F.explode(F.sequence("first", "last")).alias("year"))
    return every.join(present, ["station_id", "year"], "left_anti")


def file_year(source_file: str = "source_file") -> F.Column:
    """The year a by-year file stands for: its parent folder when that is four digits."""
    text = F.regexp_extract(F.col(source_file), r"/([0-9]{4})/[^/]*$", 1)
    return F.when(text != "", text.cast("int"))


def late_readings_of(lines: DataFrame) -> DataFrame:
    """Readings whose year differs from the year of the by-year file that holds them."""
    rows = readings(lines, year=True).withColumn("file_year", file_year())
    return rows.where(F.col("file_year").isNotNull() & (F.col("year") != F.col("file_year"))).select(
        "line_id", "source_file", "file_year", "station_id", "year", "element", "value"
    )


def station_of_line(line: str = "line") -> F.Column:
    """The station of a report line: the text before its first comma."""
    return F.substring_index(F.col(line), ",", 1)


# Jobs over the obs_lines table in a folder -----------------------------------


def scan_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive line as ``line_id, source_file`` and its first four fields."""
    return split_fields(_lines(spark, folder)).select(
        "line_id", "source_file", "station_id", "obs_date", "element", "raw_value"
    )


def scan_observation_files(spark: SparkSession, folder: str) -> DataFrame:
    """``source_file`` and the first four fields of every line of the text files under ``folder``.

    A line ends at a line feed, a carriage return or both. ``source_file`` is
    the file's path below the folder, with a slash in front. Blank lines and
    headers are rows like any other.
    """
    return split_fields(read_file_lines(spark, folder)).drop("line")


def duplicate_reading_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive file, how many temperature lines repeat exactly in the same or another file.

    Lines are counted per text and file first, so a line repeated any number
    of times is one row when texts are compared. ``surplus`` counts the lines
    that would go if each text counted once.
    """
    lines = tables.obs_lines(spark, folder).select("source_file", "line_id", "line")
    readings_only = temperature_rows(split_fields(lines.where(F.col("line").contains("TM"))))
    held = readings_only.groupBy("source_file", F.regexp_replace("line", "\\r\\z", "").alias("text")).agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first"))
    everywhere = held.groupBy("text").agg(F.count(F.lit(1)).alias("files"), F.min("first").alias("earliest"))
    per_file = held.join(everywhere, "text").groupBy("source_file").agg(
        F.sum("n").alias("readings"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("same_file"),
        F.sum(F.when(F.col("files") > 1, F.col("n")).otherwise(0)).alias("other_file"),
        F.sum(F.col("n") - (F.col("first") == F.col("earliest")).cast("long")).alias("surplus"))
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("readings", "same_file", "other_file", "surplus")]
    return lines.select("source_file").distinct().join(per_file, "source_file", "left").select("source_file", *counts)


def filter_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines whose element is exactly TMIN or TMAX, value still as text."""
    return temperature_rows(split_fields(_lines(spark, folder))).select(
        "line_id", "station_id", "obs_date", "element", "raw_value"
    )


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature readings with a double ``value``; a bad value fails the job."""
    return readings(_lines(spark, folder)).select("line_id", "station_id", "obs_date", "element", "value")


def derive_year(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature readings with their ``year``; a bad year fails the job."""
    return readings(_lines(spark, folder), year=True).select("line_id", "station_id", "year", "element", "value")


def split_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading as a one-reading summary with separate TMIN and TMAX slots."""
    return measure_slots(readings(_lines(spark, folder), year=True), keep=("line_id", "station_id", "year"))


def station_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Sum-and-count summary per station."""
    return station_partials_of(_lines(spark, folder))


def station_means(spark: SparkSession, folder: str) -> DataFrame:
    """``station_id, mean_tmin, mean_tmax`` over all archive readings."""
    return station_means_of(_lines(spark, folder))


def file_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Sum-and-count summary per source file and station."""
    return file_partials_of(_lines(spark, folder))


def station_year_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Sum-and-count summary per station and year."""
    return station_year_partials_of(_lines(spark, folder))


def file_year_partials(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Summaries per archive file, station and year, written as a table and read back.

    The written table has the columns of the stored summaries, so the two can
    be read and merged together. ``output`` defaults to a fresh scratch folder.
    """
    partials = file_year_partials_of(_lines(spark, folder))
    tables.refuse_table_overlap(spark, folder, output)
    output = output or files.scratch_path(spark, "file-year-summaries")
    partials.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def station_year_means(spark: SparkSession, folder: str) -> DataFrame:
    """``station_id, year, mean_tmin, mean_tmax``; years without readings are absent."""
    return station_year_means_of(_lines(spark, folder))


def station_series(spark: SparkSession, folder: str) -> DataFrame:
    """One row per station with its yearly means in ascending year order."""
    return station_series_of(_lines(spark, folder))


def sort_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Station means in binary station order with a 1-based ``position``."""
    ordered = with_position(station_means(spark, folder), "station_id")
    return ordered.select("position", "station_id", "mean_tmin", "mean_tmax")


def secondary_sort(spark: SparkSession, folder: str, shards: int = 5) -> DataFrame:
    """Yearly means clustered by station into ``shards`` shards, ranked by station then year."""
    clustered = cluster_by_key(station_year_means(spark, folder), shards, "station_id", "year")
    return clustered.select("station_id", "year", "mean_tmin", "mean_tmax", "shard", "position")


def format_means(spark: SparkSession, folder: str) -> DataFrame:
    """``station_id, line`` with lines like ``ST002, None, 35.5``."""
    return means_lines(station_means(spark, folder))


def format_series(spark: SparkSession, folder: str) -> DataFrame:
    """``station_id, line`` with lines like ``ST002, [(1880, None, 41.0), (1881, None, 30.0)]``."""
    return series_lines(station_series(spark, folder))


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last year, years and readings per station over the archive lines."""
    return station_coverage_of(_lines(spark, folder))


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Archive readings whose year differs from the year of the by-year file that holds them."""
    return late_readings_of(_lines(spark, folder))


def station_gap_years(spark: SparkSession, folder: str) -> DataFrame:
    """Years without a reading inside each station's span of years, over the archive lines."""
    return station_gap_years_of(_lines(spark, folder))

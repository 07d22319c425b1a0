"""Current content: the archive and stored summaries after deliveries replace files.

The current content of a file is the content of its latest delivery when a
delivery names its path (greatest ``received_at``, then greatest
``delivery_id``, whatever the kind); otherwise its archive lines, or its
distinct stored summary rows. Delivered lines that are not readable
readings are dropped.

Everything is computed at the level of per-file summaries: archive lines
and delivered lines are first reduced to one row per file (or delivery),
station (and year) with partial aggregation in their map tasks. The manifest
alone tells which delivery stands for a path. Old rows of delivered paths drop
out by an anti-join, and the summaries of the winning deliveries take their
place, so no task needs all deliveries of one path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.operators import SUMMARY, distinct_stored, measure_slots, readings, series, summarize, with_means
from isotherm.plans.deliveries import accepted_readings, latest_deliveries
from isotherm.sources import tables


def _keys(year: bool) -> tuple[str, ...]:
    return ("station_id", "year") if year else ("station_id",)


def archive_file_summaries(spark: SparkSession, folder: str, *, year: bool = True,
                           paths: DataFrame | None = None) -> DataFrame:
    """Per archive file and station (and year) summaries of the archive lines.

    With ``paths`` (``source_file``), only the lines of those files are parsed.
    """
    keys = ("source_file", *_keys(year))
    lines = tables.obs_lines(spark, folder).select("source_file", "line")
    if paths is not None:
        lines = lines.join(paths, "source_file", "left_semi")
    slots = measure_slots(readings(lines, year=year), keep=keys)
    return summarize(slots, *keys)


def stored_file_summaries(spark: SparkSession, folder: str, *, year: bool = True) -> DataFrame:
    """Distinct stored rows, rolled up to file and station when the year is not wanted."""
    keys = ("source_file", *_keys(year))
    stored = distinct_stored(tables.partial_store(spark, folder))
    return stored if year else summarize(stored.select(*keys, *SUMMARY), *keys)


def winning_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """``source_file, delivery_id``: the delivery standing for each delivered path."""
    return latest_deliveries(tables.deliveries(spark, folder)).select("source_file", "delivery_id")


def delivered_file_summaries(spark: SparkSession, folder: str, *, year: bool = True) -> DataFrame:
    """Per delivered path and station (and year) summaries of its winning delivery's readings.

    Lines are summarized per delivery first (partial aggregation on the
    line side), then joined to the winners, so losing deliveries drop out
    at the level of summaries.
    """
    keys = _keys(year)
    winners = winning_deliveries(spark, folder)
    return delivery_summaries(spark, folder, year=year).join(winners, "delivery_id").select(
        "source_file", *keys, *SUMMARY
    )


def delivery_summaries(spark: SparkSession, folder: str, *, year: bool = True) -> DataFrame:
    """Per delivery and station (and year) summaries of its readable readings."""
    keys = _keys(year)
    slots = measure_slots(accepted_readings(tables.delivery_lines(spark, folder)), keep=("delivery_id", *keys))
    return summarize(slots, "delivery_id", *keys)


def current_file_summaries(spark: SparkSession, folder: str, *, year: bool = True) -> DataFrame:
    """Summaries per file and station (and year) of the current content of every file.

    A delivered path has the rows of its latest delivery alone, even if that
    holds no readable reading.
    """
    columns = ["source_file", *_keys(year), *SUMMARY]
    old = archive_file_summaries(spark, folder, year=year).select(*columns).unionByName(
        stored_file_summaries(spark, folder, year=year).select(*columns))
    delivered = winning_deliveries(spark, folder).select("source_file")
    return old.join(delivered, "source_file", "left_anti").unionByName(delivered_file_summaries(spark, folder, year=year))


def current_station_means(spark: SparkSession, folder: str) -> DataFrame:
    """Means and total counts per station over current content."""
    totals = summarize(current_file_summaries(spark, folder, year=False), "station_id")
    return with_means(totals, keep_counts=True)


def month_of(moment: str) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int")), "month")


def means_as_of_month(spark: SparkSession, folder: str) -> DataFrame:
    """Station means as they stood at the end of each month, from the first delivery's to the last one's.

    Every summary of a file's content is dated: it counts from the month in
    which its delivery arrived to the one before the next delivery of that path
    counts. A station's summaries with the same dates are added up before they
    are repeated for each month, so the tables are read once and a file that
    nobody replaced costs its stations nothing more.
    """
    manifest = tables.deliveries(spark, folder).withColumn("month", month_of("received_at"))
    standing = manifest.groupBy("source_file", "month").agg(F.max(F.struct("received_at", "delivery_id")).alias("last")).select(
        "source_file", "last.delivery_id", F.col("month").alias("since"),
        F.lead("month").over(Window.partitionBy("source_file").orderBy("month")).alias("until"))
    first, last = manifest.agg(F.min("month"), F.max("month")).first()
    delivered = delivery_summaries(spark, folder, year=False).join(standing, "delivery_id").select("station_id", *SUMMARY, "since", "until")
    replaced = manifest.groupBy("source_file").agg(F.min("month").alias("until"))
    columns = ["source_file", "station_id", *SUMMARY]
    original = archive_file_summaries(spark, folder, year=False).select(*columns).unionByName(
        stored_file_summaries(spark, folder, year=False).select(*columns)).join(replaced, "source_file", "left")
    dated = delivered.unionByName(original.select("station_id", *SUMMARY, F.lit(first).cast("date").alias("since"), "until"))
    end = F.coalesce(F.add_months("until", -1), F.lit(last).cast("date"))
    monthly = summarize(dated, "station_id", "since", "until").where(F.col("since") <= end).withColumn(
        "month", F.explode(F.sequence("since", end, F.expr("interval 1 month"))))
    return with_means(summarize(monthly, "month", "station_id"), keep_counts=True)


def current_station_year_means(spark: SparkSession, folder: str) -> DataFrame:
    """Means per station and year over current content."""
    return with_means(summarize(current_file_summaries(spark, folder, year=True), "station_id", "year"))


def current_station_series(spark: SparkSession, folder: str) -> DataFrame:
    """Year-ordered yearly means per station over current content."""
    return series(current_station_year_means(spark, folder))


def replacement_sides(spark: SparkSession, folder: str, *, year: bool = True) -> DataFrame:
    """Old and new summaries of every replaced path, tagged ``side`` = ``old`` or ``new``.

    Old: the path's archive readings plus its distinct stored rows. New:
    the readings of its winning delivery. A path is replaced when any
    delivery names it.
    """
    columns = ["source_file", *_keys(year), *SUMMARY]
    paths = winning_deliveries(spark, folder).select("source_file")
    archive = archive_file_summaries(spark, folder, year=year, paths=paths).select(*columns)
    stored = stored_file_summaries(spark, folder, year=year).join(paths, "source_file", "left_semi").select(*columns)
    new = delivered_file_summaries(spark, folder, year=year)
    return archive.unionByName(stored).withColumn("side", F.lit("old")).unionByName(new.withColumn("side", F.lit("new")))


def file_replacement_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Per replaced path, station and year: new total minus old total of each summary column."""
    sides = replacement_sides(spark, folder, year=True)
    is_new = F.col("side") == "new"

    def delta(column: str) -> F.Column:
        new = F.coalesce(F.sum(F.when(is_new, F.col(column))), F.lit(0))
        old = F.coalesce(F.sum(F.when(~is_new, F.col(column))), F.lit(0))
        return (new - old).alias(f"delta_{column}")

    return sides.groupBy("source_file", "station_id", "year").agg(*[delta(c) for c in SUMMARY])


def affected_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations in the old or new content of any replaced path, with how many such paths."""
    sides = replacement_sides(spark, folder, year=False).select("source_file", "station_id").distinct()
    return sides.groupBy("station_id").agg(F.count(F.lit(1)).alias("replaced_files"))

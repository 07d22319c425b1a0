"""End-to-end report jobs: observation lines in, text report files out.

``means_report`` and ``series_report`` are the two report pipelines: they
read every text file under an input folder and write the report to an
output folder, refusing an output that overlaps the input and replacing any
earlier output. The other jobs here write reports of the archive table or
of the whole history and read the written lines back.

Layouts:

* means reports are globally ordered by station: a range-partitioned sort,
  so part files in name order concatenate to ascending stations;
* series reports go to at most N files, each station in exactly one file,
  each file sorted by station. The yearly aggregate is repartitioned by
  station once; that exchange serves both the per-station collect and the
  file layout, so the plan has two exchanges in all;
* the reducer layout puts each station in ``part-r-0000S`` where S is
  Java's string hash of the station modulo the shard count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators import series
from isotherm.plans import archive, current, history
from isotherm.sources import files, read_lines, read_report, tables
from isotherm.sources.text import read_numbered_lines, write_lines, write_reducer_layout, write_report

LINES_PER_FILE = 250_000  # about 10 MB of text, which a task sorts in memory
MOST_FILES = 100_000  # part numbers have five digits, and names must stay in order


def _read_back(spark: SparkSession, output: str) -> DataFrame:
    return read_report(spark, output).select(
        archive.station_of_line("line").alias("station_id"), "line"
    )


def means_lines_of(lines: DataFrame, source: str | None = None) -> DataFrame:
    """Means report lines (``station_id, line``) of any table with a ``line`` column."""
    return archive.means_lines(archive.station_means_of(lines, source))


def sharded_series_lines(yearly_means: DataFrame, shards: int) -> DataFrame:
    """Series report lines of per-station-year means in at most ``shards`` sorted partitions.

    The yearly means are hash-partitioned by station once; collecting each
    station's series, formatting and sorting need no further exchange.
    """
    table = series(yearly_means.repartition(shards, "station_id"))
    return archive.series_lines(table).sortWithinPartitions("station_id")


def write_series_report(yearly_means: DataFrame, output: str, shards: int = 5) -> None:
    """Write the series report into at most ``shards`` files, each sorted by station."""
    write_lines(sharded_series_lines(yearly_means, shards), output)


def means_report(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Write the means report of the text files under ``input_folder``; return its lines.

    Output: one line ``station, mean TMIN, mean TMAX`` per station with a
    reading, no header, stations ascending in binary order across the files
    in name order. A reading with an absent or unreadable value fails the job,
    which names the line and its file, before anything is written.
    """
    files.refuse_overlap(spark, input_folder, output_folder)
    write_report(means_lines_of(read_lines(spark, input_folder), "source_file"), output_folder)
    return _read_back(spark, output_folder)


def series_report(spark: SparkSession, input_folder: str, output_folder: str, shards: int = 5) -> DataFrame:
    """Write the sharded series report of the text files under ``input_folder``; return its lines.

    At most ``shards`` files; each station's line in exactly one of them,
    and lines ascending by station within each file. Unreadable values or
    years fail the job, which names the line and its file.
    """
    files.refuse_overlap(spark, input_folder, output_folder)
    lines = read_lines(spark, input_folder)
    write_series_report(archive.station_year_means_of(lines, "source_file"), output_folder, shards)
    return _read_back(spark, output_folder)


def written_means_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the archive table's means report to ``output`` and read its ``line`` back."""
    output = output or files.scratch_path(spark, "means-report")
    tables.refuse_table_overlap(spark, folder, output)
    write_report(archive.format_means(spark, folder), output)
    return read_report(spark, output).select("line")


def written_series_report(spark: SparkSession, folder: str, output: str | None = None,
                          shards: int = 5) -> DataFrame:
    """Write the archive table's series report into at most ``shards`` files; read ``file, line`` back."""
    output = output or files.scratch_path(spark, "series-report")
    tables.refuse_table_overlap(spark, folder, output)
    write_series_report(archive.station_year_means(spark, folder), output, shards)
    return read_report(spark, output)


def reducer_layout_report(spark: SparkSession, folder: str, output: str | None = None,
                          shards: int = 5) -> DataFrame:
    """Write the series report as ``part-r-0000S`` files by Java string hash; read it back.

    Returns ``station_id, shard, line`` where ``shard`` is the number in the
    name of the file the line was read from.
    """
    output = output or files.scratch_path(spark, "series-report-by-reducer")
    tables.refuse_table_overlap(spark, folder, output)
    write_reducer_layout(spark, archive.format_series(spark, folder), output, shards)
    back = read_report(spark, output)
    return back.select(
        archive.station_of_line("line").alias("station_id"),
        F.regexp_extract("file", r"part-r-(\d+)$", 1).cast("int").alias("shard"),
        "line",
    )


def history_means_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the whole-history means report (archive plus stored summaries); read it back."""
    output = output or files.scratch_path(spark, "history-means-report")
    tables.refuse_table_overlap(spark, folder, output)
    write_report(history.history_means_lines(spark, folder), output)
    return _read_back(spark, output)


def history_series_report(spark: SparkSession, folder: str, output: str | None = None,
                          shards: int = 5) -> DataFrame:
    """Write the whole-history series report into at most ``shards`` files; read it back."""
    output = output or files.scratch_path(spark, "history-series-report")
    tables.refuse_table_overlap(spark, folder, output)
    write_series_report(history.history_station_year_means(spark, folder), output, shards)
    return _read_back(spark, output)


def current_means_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the means report of current content (after deliveries); read it back."""
    output = output or files.scratch_path(spark, "current-means-report")
    tables.refuse_table_overlap(spark, folder, output)
    write_report(archive.means_lines(current.current_station_means(spark, folder)), output)
    return _read_back(spark, output)


def current_series_report(spark: SparkSession, folder: str, output: str | None = None,
                          shards: int = 5) -> DataFrame:
    """Write the sharded series report of current content (after deliveries); read it back."""
    output = output or files.scratch_path(spark, "current-series-report")
    tables.refuse_table_overlap(spark, folder, output)
    write_series_report(current.current_station_year_means(spark, folder), output, shards)
    return _read_back(spark, output)


def archive_by_station(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rewrite the archive as text files ordered by station and day; read them back as ``file, line_no, line``.

    A station's history then lies in one file or a few neighbouring ones. All
    elements and repeated lines stay; header lines, blank lines and carriage
    returns at the end of lines go. Rows are dealt by ranges of station and day,
    so a station with very many lines spans several files. The number of files
    follows the number of lines, so a task sorts about as many however large the
    archive is.
    """
    output = output or files.scratch_path(spark, "archive-by-station")
    tables.refuse_table_overlap(spark, folder, output)
    table = tables.obs_lines(spark, folder)
    parts = min(table.count() // LINES_PER_FILE + 1, MOST_FILES)
    lines = table.select(F.rtrim("line", F.lit("\r")).alias("line"))
    station = F.substring_index("line", ",", 1)
    second = F.when(F.contains("line", F.lit(",")), F.substring_index(F.substring_index("line", ",", 2), ",", -1)).otherwise("")
    header = (station == "ID") & (second == "DATE")
    kept = lines.where(F.col("line").rlike(r"[^\x00-\x20]") & ~header)
    order = [station, F.replace(second, F.lit("-"), F.lit(""))]
    write_lines(kept.repartitionByRange(parts, *order).sortWithinPartitions(*order), output)
    return read_numbered_lines(spark, output)

"""Plain-text observation files in, plain-text reports out.

Input files are read line by line with ``\\n`` as the only separator, so a
carriage return at the end of a line stays part of the line, exactly as a
table of lines keeps it. Reports are written with no header, one line per
station, and replace whatever the output folder held before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions import java_partition
from isotherm.sources import files


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``source_file, line`` for every line of every text file under a folder.

    Subfolders are read too (``recursiveFileLookup``), and names starting
    with ``_`` or ``.`` are skipped as Spark always does. Repeated lines stay.
    """
    text = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(folder)
    )
    return text.select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"))


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``source_file, line`` for every line under a folder, whichever line ending a file uses.

    ``source_file`` is the file's path below the folder, with a slash in front.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(folder)
    root = files.url_path(spark, folder)
    path = F.col("_metadata.file_path")
    below = F.substr(path, F.locate(root + "/", path) + len(root))
    return text.select(F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B"))).alias("source_file"), F.col("value").alias("line"))


def write_lines(report: DataFrame, folder: str, column: str = "line") -> None:
    """Write one text line per row, replacing earlier content of the folder."""
    report.select(column).write.mode("overwrite").text(folder)


def write_report(report: DataFrame, folder: str, key: str = "station_id") -> None:
    """Write report lines globally ordered by ``key`` in binary order.

    ``orderBy`` range-partitions the rows, so part files in name order hold
    ascending key ranges and their concatenation is sorted. The rows never
    meet in one task.
    """
    write_lines(report.orderBy(key), folder)


def write_reducer_layout(spark: SparkSession, report: DataFrame, folder: str, shards: int = 5,
                         key: str = "station_id") -> None:
    """Write ``part-r-0000S`` files with Java-hash partitioning of the key.

    A key lands in file ``|hashCode(key) rem shards|``, where ``hashCode`` is
    Java's string hash, which is where a Hadoop job with ``shards`` reducers
    and hash partitioning puts it. Within a file keys ascend in binary order.
    Every shard gets its file, empty when no key falls into it.
    """
    staged = (
        report.withColumn("shard", java_partition(key, shards))
        .repartitionByRange(shards, "shard")
        .sortWithinPartitions("shard", key)
    )
    staged.select("shard", "line").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("shard").text(folder)
    for shard in range(shards):
        target = f"{folder}/part-r-{shard:05d}"
        shard_dir = f"{folder}/shard={shard}"
        written = files.list_files(spark, shard_dir)
        if len(written) > 1:
            raise RuntimeError(f"shard {shard} was written as {len(written)} files")
        if written:
            files.rename(spark, f"{shard_dir}/{written[0]}", target)
        else:
            files.create_empty(spark, target)
        if files.exists(spark, shard_dir):
            files.delete_own(spark, shard_dir)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """``file, line`` for every line written to a report folder."""
    return (
        spark.read.option("lineSep", "\n")
        .text(folder)
        .select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file"),
                F.col("value").alias("line"))
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file, line_no, line``: the lines of a folder's part files with their place in their file, from 1.

    The lines of one file meet in one task, so files should have the usual size of a part file.
    Files are dealt by their part number, so no task gets several while there is one for each.
    """
    text = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("row"))
    part = F.substring("file", len("part-") + 1, 5).try_cast("int")
    dealt = text.repartitionById(max(1, len(files.list_files(spark, folder))), part)
    in_file = Window.partitionBy(part, "file").orderBy("start", "row")
    return dealt.select("file", F.row_number().over(in_file).cast("long").alias("line_no"), "line")

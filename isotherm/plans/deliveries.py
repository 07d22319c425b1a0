"""Jobs over delivered files: validation, quarantine, ingest and manifests.

A delivery is one file sent again or anew (``deliveries``), with its raw
lines in ``delivery_lines``. Lines are classified independently of each
other, so classification is a map-only step; per-delivery figures are
partial aggregates joined to the manifest afterwards, so no join ever runs
on raw lines except the ones whose output is per line.

Every line gets one status:

* ``reading``: element exactly TMIN or TMAX, a readable value and year;
* ``rejected``: element TMIN or TMAX but the value is absent, empty or not a
  number (``bad_value``), or else the year is unreadable (``bad_year``);
* ``skipped``: anything else (headers, blank or cut lines, other elements,
  notes, lower-case or quoted tokens).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions import is_temperature, read_value, read_year
from isotherm.operators import split_fields
from isotherm.sources import files, tables

READING, REJECTED, SKIPPED = "reading", "rejected", "skipped"
BAD_VALUE, BAD_YEAR = "bad_value", "bad_year"


def classify(lines: DataFrame) -> DataFrame:
    """Add the fields, ``value``, ``year``, ``status`` and ``reason`` to raw lines.

    ``value`` and ``year`` are set for readings only; ``reason`` for rejected
    lines only.
    """
    fields = split_fields(lines)
    temp = is_temperature("element")
    parsed = fields.withColumn("_value", read_value("raw_value")).withColumn("_year", read_year("obs_date"))
    reason = (
        F.when(temp & F.col("_value").isNull(), F.lit(BAD_VALUE))
        .when(temp & F.col("_year").isNull(), F.lit(BAD_YEAR))
    )
    status = F.when(~temp, F.lit(SKIPPED)).when(reason.isNotNull(), F.lit(REJECTED)).otherwise(F.lit(READING))
    good = temp & F.col("_value").isNotNull() & F.col("_year").isNotNull()
    return parsed.select(
        *lines.columns,
        "station_id",
        "obs_date",
        "element",
        "raw_value",
        F.when(good, F.col("_value")).alias("value"),
        F.when(good, F.col("_year")).alias("year"),
        status.alias("status"),
        reason.alias("reason"),
    )


def accepted_readings(lines: DataFrame) -> DataFrame:
    """Delivered lines that are readings, with ``station_id, year, element, value``."""
    return classify(lines).where(F.col("status") == READING)


def validate_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """``line_id, delivery_id, status, reason`` for every delivered line.

    The rejected lines are also written, with their text and reason, to the
    ``quarantine`` table (a fresh scratch folder when not given).
    """
    tables.refuse_table_overlap(spark, folder, quarantine)
    quarantine = quarantine or files.scratch_path(spark, "quarantine")
    write_quarantine(rejected_lines(spark, folder), quarantine)
    return classify(tables.delivery_lines(spark, folder)).select("line_id", "delivery_id", "status", "reason")


def quarantine_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write rejected temperature lines as the quarantine table at ``output``; read it back."""
    tables.refuse_table_overlap(spark, folder, output)
    output = output or files.scratch_path(spark, "quarantine")
    write_quarantine(rejected_lines(spark, folder), output)
    return spark.read.parquet(output)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected temperature lines with their text, file and reason, for review and resubmission."""
    rejected = classify(tables.delivery_lines(spark, folder)).where(F.col("status") == REJECTED)
    manifest = tables.deliveries(spark, folder).select("delivery_id", "source_file")
    return rejected.join(manifest, "delivery_id", "left").select(
        "line_id", "delivery_id", "source_file", "line_no", "line", "reason"
    )


def write_quarantine(rejected: DataFrame, output: str) -> None:
    """Add rejected lines to the quarantine table; lines that it already holds are left out."""
    add_new_lines(rejected, output)


def add_new_lines(rows: DataFrame, output: str, day: str | None = None) -> None:
    """Append the rows whose ``line_id`` the table at ``output`` does not hold yet.

    With ``day``, the table is partitioned by that date column and only the
    days in ``rows`` are compared. There are at most as many as the calendar
    has. Rows of a day are gathered before writing, so files stay large.
    """
    spark = rows.sparkSession
    if files.exists(spark, output):
        held = spark.read.schema(rows.schema).parquet(output)
        if day:
            held = held.where(F.col(day).isin([row[0] for row in rows.select(day).distinct().collect()]))
        rows = rows.join(held.select("line_id"), "line_id", "left_anti").select(rows.columns)
    if day:
        rows.hint("rebalance", day).write.mode("append").partitionBy(day).parquet(output)
    else:
        rows.write.mode("append").parquet(output)


def ingest(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Accepted readings of delivered lines with their delivery's file and arrival time.

    The manifest has one row per delivery, so the join never multiplies a
    line; Spark broadcasts it only when its measured size is under the
    broadcast threshold, and adaptive execution splits a delivery that holds
    a large share of the lines.
    """
    readings = accepted_readings(lines).select("line_id", "delivery_id", "station_id", "year", "element", "value")
    return readings.join(manifest.select("delivery_id", "source_file", "received_at"), "delivery_id").select(
        "line_id", "delivery_id", "source_file", "received_at", "station_id", "year", "element", "value"
    )


def ingest_deliveries(spark: SparkSession, folder: str, output: str | None = None,
                      quarantine: str | None = None) -> DataFrame:
    """Accepted readings of every delivery, written to ``output`` and read back.

    Rejected lines are written to ``quarantine``. Either folder defaults to
    a fresh scratch folder. Both tables grow from run to run: new lines are
    added, and lines ingested before are left out, so running again over the
    same deliveries adds nothing.
    """
    tables.refuse_table_overlap(spark, folder, output, quarantine)
    output = output or files.scratch_path(spark, "accepted-readings")
    write_quarantine(rejected_lines(spark, folder), quarantine or files.scratch_path(spark, "quarantine"))
    readings = ingest(tables.delivery_lines(spark, folder), tables.deliveries(spark, folder))
    add_new_lines(readings.withColumn("received_on", F.to_date("received_at")), output, day="received_on")
    return spark.read.parquet(output).drop("received_on")


def delivery_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: received, reading, skipped and rejected line counts, and whether it is short.

    ``short`` is true when the manifest declared more lines than arrived,
    null when it declared nothing. Deliveries with no lines get zero counts.
    """
    counts = (
        classify(tables.delivery_lines(spark, folder))
        .groupBy("delivery_id")
        .agg(
            F.count(F.lit(1)).alias("received_lines"),
            F.count_if(F.col("status") == READING).alias("readings"),
            F.count_if(F.col("status") == SKIPPED).alias("skipped"),
            F.count_if(F.col("status") == REJECTED).alias("rejected"),
        )
    )
    manifest = tables.deliveries(spark, folder)
    joined = manifest.join(counts, "delivery_id", "left")
    received = F.coalesce(F.col("received_lines"), F.lit(0)).cast("long")
    return joined.select(
        "delivery_id",
        "source_file",
        received.alias("received_lines"),
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
        F.coalesce(F.col("skipped"), F.lit(0)).cast("long").alias("skipped"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
        F.col("declared_lines").cast("long").alias("declared_lines"),
        (F.col("declared_lines") > received).alias("short"),
    )


def latest_deliveries(manifest: DataFrame) -> DataFrame:
    """Per delivered path, the delivery that stands for it now, and how many name it.

    The winner has the greatest ``received_at``, ties broken by the greatest
    ``delivery_id``; its kind plays no part. One partial aggregate per path.
    """
    latest = F.max(F.struct("received_at", "delivery_id"))
    return manifest.groupBy("source_file").agg(
        latest.alias("_latest"), F.count(F.lit(1)).alias("deliveries")
    ).select(
        "source_file",
        F.col("_latest.delivery_id").alias("delivery_id"),
        F.col("_latest.received_at").alias("received_at"),
        "deliveries",
    )


def latest_delivery_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Winning delivery per path and what the path replaces: ``archive``, ``summary`` or ``none``."""
    latest = latest_deliveries(tables.deliveries(spark, folder))
    archive_paths = tables.obs_lines(spark, folder).select("source_file").distinct().withColumn("_archive", F.lit(True))
    store_paths = tables.partial_store(spark, folder).select("source_file").distinct().withColumn("_store", F.lit(True))
    joined = latest.join(archive_paths, "source_file", "left").join(store_paths, "source_file", "left")
    replaces = (
        F.when(F.col("_archive"), F.lit("archive"))
        .when(F.col("_store"), F.lit("summary"))
        .otherwise(F.lit("none"))
    )
    return joined.select("source_file", "delivery_id", "received_at", "deliveries", replaces.alias("replaces"))


def content_fingerprints(lines: DataFrame) -> DataFrame:
    """Per delivery: line count and two independent 64-bit sums of line hashes.

    The sums do not depend on line order, so equal contents give equal
    fingerprints; they are computed with partial aggregation, never by
    collecting a delivery's lines.
    """
    pair = [F.col("line_no"), F.col("line")]
    h1 = F.xxhash64(*pair).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), *pair).cast("decimal(38,0)")
    return lines.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(h1).alias("h1"),
        F.sum(h2).alias("h2"),
    )


def resend_detection(spark: SparkSession, folder: str) -> DataFrame:
    """``delivery_id, same_as``: the first earlier delivery of the same path with identical content.

    Only deliveries of a path delivered more than once can repeat another,
    so the line work below covers those alone; every other delivery gets a
    null. Content is the set of ``(line_no, line)`` pairs, so the pairs are
    made distinct first (and checkpointed, since the rounds read them
    again). Deliveries of one path are grouped by fingerprint; the earliest of a group (by arrival, then
    id) is its representative, and every other member is checked line by
    line against the representative alone (one join on ``line_no``, linear
    in the lines). A member that fails the check is a fingerprint collision
    and starts a new round among the remaining members, so the answer is
    exact. No pairs within a group are formed.
    """
    everything = tables.deliveries(spark, folder).select("delivery_id", "source_file", "received_at")
    repeated_paths = everything.groupBy("source_file").count().where(F.col("count") > 1).select("source_file")
    manifest = files.checkpointed(everything.join(repeated_paths, "source_file", "left_semi"))
    singles = everything.join(manifest.select("delivery_id"), "delivery_id", "left_anti").select(
        "delivery_id", F.lit(None).cast("long").alias("same_as")
    )
    # Content is a set: a pair repeated within a delivery counts once.
    lines = (
        tables.delivery_lines(spark, folder)
        .select("delivery_id", "line_no", "line")
        .join(manifest.select("delivery_id"), "delivery_id", "left_semi")
        .distinct()
    )
    lines = files.checkpointed(lines)
    prints = content_fingerprints(lines)
    members = manifest.join(prints, "delivery_id", "left").select(
        "delivery_id",
        "source_file",
        "received_at",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("h1", F.lit(0).cast("decimal(38,0)")).alias("h1"),
        F.coalesce("h2", F.lit(0).cast("decimal(38,0)")).alias("h2"),
    )
    members = files.checkpointed(members)
    resolved = None
    pending = members
    while True:
        group = ["source_file", "n_lines", "h1", "h2"]
        first = pending.groupBy(*group).agg(F.min(F.struct("received_at", "delivery_id")).alias("_first"))
        assigned = pending.join(first, group).select(
            "delivery_id", "n_lines", F.col("_first.delivery_id").alias("rep")
        )
        others = assigned.where(F.col("delivery_id") != F.col("rep"))
        mine = lines.join(others.select("delivery_id", "rep"), "delivery_id")
        theirs = lines.select(F.col("delivery_id").alias("rep"), "line_no", F.col("line").alias("rep_line")).join(
            others.select("rep").distinct(), "rep", "left_semi"
        )
        matched = (
            mine.join(theirs, ["rep", "line_no"])
            .where(F.col("line") == F.col("rep_line"))
            .groupBy("delivery_id")
            .agg(F.count(F.lit(1)).alias("_matched"))
        )
        checked = others.join(matched, "delivery_id", "left").withColumn(
            "_ok", F.coalesce(F.col("_matched"), F.lit(0)) == F.col("n_lines")
        )
        checked = files.checkpointed(checked)
        confirmed = checked.where("_ok").select("delivery_id", F.col("rep").alias("same_as"))
        reps = assigned.where(F.col("delivery_id") == F.col("rep")).select("delivery_id")
        failed = checked.where(~F.col("_ok")).select("delivery_id")
        done = confirmed.unionByName(reps.withColumn("same_as", F.lit(None).cast("long")))
        resolved = done if resolved is None else resolved.unionByName(done)
        if failed.isEmpty():
            break
        pending = files.checkpointed(pending.join(failed, "delivery_id", "left_semi"))
    return resolved.unionByName(singles)

"""Streaming jobs over deliveries: ingest, and keeping summaries current.

Two folders receive Parquet files: delivered lines (``delivery_lines``
layout) and manifest rows (``deliveries`` layout). Either may run ahead of
the other: a delivery's lines can arrive before its manifest row. Both are
read as one stream of events, classified line by line on the way in
(skipped lines are dropped at once), and handled per micro-batch with
``foreachBatch``. A batch writes epoch logs, which a replay replaces, and
merges into the stored tables, which may be repeated. So a restarted job counts
no line twice and loses none.

The ingest holds readings whose manifest has not arrived in a pending log
and releases them in the batch that brings the manifest. The summary jobs
log per-delivery partial sums; after each batch they recompute the files
whose deliveries changed (latest arrival wins, so an older delivery
arriving late never does) and write those files' rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.operators import SUMMARY, measure_slots, summarize, with_means
from isotherm.plans import store
from isotherm.plans.deliveries import READING, REJECTED, classify, latest_deliveries
from isotherm.sources import files
from isotherm.streaming import logs

LINES_SCHEMA = "line_id bigint, delivery_id bigint, line_no int, line string"
MANIFEST_SCHEMA = (
    "delivery_id bigint, source_file string, received_at timestamp, kind string, declared_lines bigint"
)
MANIFEST = "manifest"
COMPACT_EVERY = 10

_EVENT_COLUMNS = [
    ("kind", "string"),
    ("delivery_id", "bigint"),
    ("line_id", "bigint"),
    ("line_no", "int"),
    ("line", "string"),
    ("station_id", "string"),
    ("year", "int"),
    ("element", "string"),
    ("value", "double"),
    ("reason", "string"),
    ("source_file", "string"),
    ("received_at", "timestamp"),
]
_MANIFEST_LOG = "delivery_id bigint, source_file string, received_at timestamp"
_READING_LOG = (
    "line_id bigint, delivery_id bigint, station_id string, year int, element string, value double"
)
_QUARANTINE_LOG = "line_id bigint, delivery_id bigint, line_no int, line string, reason string"
_PARTIAL_LOG = (
    "delivery_id bigint, station_id string, year int, "
    "sum_tmin double, sum_tmax double, count_tmin bigint, count_tmax bigint"
)
_INGESTED_LOG = (
    "line_id bigint, delivery_id bigint, source_file string, received_at timestamp, "
    "station_id string, year int, element string, value double"
)


def _stream(spark: SparkSession, schema: str, source: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _events(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Lines (classified, skipped ones dropped) and manifest rows as one event stream."""
    def shape(df: DataFrame) -> DataFrame:
        return df.select(*[
            (F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name)
            for name, kind in _EVENT_COLUMNS
        ])

    classified = classify(lines).where(F.col("status") != "skipped").withColumn("kind", F.col("status"))
    return shape(classified).unionByName(shape(manifests.withColumn("kind", F.lit(MANIFEST))))


def delivery_events(spark: SparkSession, lines_source: str, manifest_source: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The event stream of delivered lines and manifest rows arriving in two folders."""
    lines = _stream(spark, LINES_SCHEMA, lines_source, max_files_per_trigger)
    manifests = _stream(spark, MANIFEST_SCHEMA, manifest_source, max_files_per_trigger)
    return _events(lines, manifests)


def _start(events: DataFrame, state: str, handler, trigger: dict | None) -> StreamingQuery:
    writer = events.writeStream.option("checkpointLocation", f"{state}/checkpoint").foreachBatch(handler)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _await(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _due(epoch: int, every: int | None) -> bool:
    return bool(every) and epoch % every == every - 1


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    manifests = batch.where(F.col("kind") == MANIFEST).select("delivery_id", "source_file", "received_at")
    readings = batch.where(F.col("kind") == READING).select(
        "line_id", "delivery_id", "station_id", "year", "element", "value"
    )
    rejected = batch.where(F.col("kind") == REJECTED).select("line_id", "delivery_id", "line_no", "line", "reason")
    return manifests, readings, rejected


def start_delivery_ingest(spark: SparkSession, lines_source: str, manifest_source: str, state: str, *,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None,
                          compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Start the ingest: accepted readings with their delivery, rejected lines to quarantine.

    Tables under ``state``: ``manifests``, ``pending`` (readings waiting for
    their manifest), ``readings`` (the output) and ``quarantine``. Every
    ``compact_every`` batches the pending log is compacted to the readings
    still waiting.
    """
    def handler(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        batch.persist()
        manifests_now, readings_now, rejected_now = _split(batch)
        logs.write_epoch(manifests_now, f"{state}/manifests", epoch)
        logs.write_epoch(rejected_now, f"{state}/quarantine", epoch)
        known = logs.read_state(session, f"{state}/manifests", _MANIFEST_LOG, up_to=epoch).drop(logs.EPOCH)
        matched = readings_now.join(known, "delivery_id")
        logs.write_epoch(readings_now.join(known, "delivery_id", "left_anti"), f"{state}/pending", epoch)
        waiting = logs.read_state(session, f"{state}/pending", _READING_LOG, up_to=epoch - 1).drop(logs.EPOCH)
        released = waiting.join(manifests_now, "delivery_id")
        columns = [c.split(" ")[0] for c in _INGESTED_LOG.split(", ")]
        logs.write_epoch(matched.select(columns).unionByName(released.select(columns)), f"{state}/readings", epoch)
        if _due(epoch, compact_every):
            # Keep only readings whose manifest had not arrived by the epoch compacted.
            before = epoch - 1
            logs.compact(session, f"{state}/manifests", _MANIFEST_LOG, before, lambda rows: rows.drop(logs.EPOCH))
            arrived = logs.read_state(session, f"{state}/manifests", _MANIFEST_LOG, up_to=before).select("delivery_id")
            logs.compact(session, f"{state}/pending", _READING_LOG, before,
                         lambda rows: rows.drop(logs.EPOCH).join(arrived, "delivery_id", "left_anti"))
        batch.unpersist()

    events = delivery_events(spark, lines_source, manifest_source, max_files_per_trigger)
    return _start(events, state, handler, trigger)


def ingested_readings(spark: SparkSession, state: str) -> DataFrame:
    """Every accepted reading ingested so far, once each."""
    return logs.read_log(spark, f"{state}/readings", _INGESTED_LOG).drop(logs.EPOCH)


def quarantined_lines(spark: SparkSession, state: str) -> DataFrame:
    """Every rejected line seen so far, once each, with its reason."""
    return logs.read_log(spark, f"{state}/quarantine", _QUARANTINE_LOG).drop(logs.EPOCH)


def streaming_delivery_ingest(spark: SparkSession, lines_source: str, manifest_source: str, state: str,
                              max_files_per_trigger: int | None = None,
                              compact_every: int | None = COMPACT_EVERY) -> DataFrame:
    """Run the ingest over what has arrived; return the accepted readings."""
    _await(start_delivery_ingest(spark, lines_source, manifest_source, state,
                                 max_files_per_trigger=max_files_per_trigger, compact_every=compact_every))
    return ingested_readings(spark, state)


def prepare_summary_state(spark: SparkSession, folder: str, state: str, *, totals: bool) -> None:
    """Create the file summary table (and station totals) from the archive, unless they exist.

    A restarted job keeps the tables that are complete and builds the others anew.
    """
    store.prepare_tables(spark, folder, f"{state}/file_summaries", f"{state}/station_totals" if totals else None)


def start_summary_upsert(spark: SparkSession, lines_source: str, manifest_source: str, state: str, *,
                         totals: bool = False, max_files_per_trigger: int | None = None,
                         trigger: dict | None = None, compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Start the stream that applies deliveries to the file summary table (and station totals).

    Call :func:`prepare_summary_state` first. Per batch: log the manifests and
    per-delivery partial sums, find the paths whose deliveries changed, and
    replace each by its winning delivery's summed partials. With ``totals``,
    the totals of the stations in the old and new rows follow.
    """
    summary_table, totals_table = f"{state}/file_summaries", f"{state}/station_totals"

    def handler(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        batch.persist()
        manifests_now, readings_now, _ = _split(batch)
        partials_now = summarize(
            measure_slots(readings_now, keep=("delivery_id", "station_id", "year")),
            "delivery_id", "station_id", "year",
        )
        logs.write_epoch(manifests_now, f"{state}/manifests", epoch)
        logs.write_epoch(partials_now, f"{state}/partials", epoch)
        manifests = logs.read_state(session, f"{state}/manifests", _MANIFEST_LOG, up_to=epoch).drop(logs.EPOCH)
        partials = logs.read_state(session, f"{state}/partials", _PARTIAL_LOG, up_to=epoch).drop(logs.EPOCH)
        touched = manifests_now.select("delivery_id").unionByName(partials_now.select("delivery_id")).distinct()
        paths = manifests.join(touched, "delivery_id", "left_semi").select("source_file").distinct()
        winners = files.checkpointed(
            latest_deliveries(manifests.join(paths, "source_file", "left_semi")).drop("deliveries"))
        new_rows = summarize(
            partials.join(winners, "delivery_id").select("source_file", "station_id", "year", *SUMMARY),
            "source_file", "station_id", "year",
        )
        store.merge_deliveries(session, summary_table, winners, new_rows, totals_table if totals else None)
        if _due(epoch, compact_every):
            logs.compact(session, f"{state}/partials", _PARTIAL_LOG, epoch - 1,
                         lambda rows: summarize(rows.drop(logs.EPOCH), "delivery_id", "station_id", "year"))
            logs.compact(session, f"{state}/manifests", _MANIFEST_LOG, epoch - 1, lambda rows: rows.drop(logs.EPOCH))
        batch.unpersist()

    events = delivery_events(spark, lines_source, manifest_source, max_files_per_trigger)
    return _start(events, state, handler, trigger)


def streaming_upsert_file_partials(spark: SparkSession, folder: str, lines_source: str, manifest_source: str,
                                   state: str, max_files_per_trigger: int | None = None,
                                   compact_every: int | None = COMPACT_EVERY) -> DataFrame:
    """Start from the archive and stored summaries, apply streamed deliveries; return the table."""
    prepare_summary_state(spark, folder, state, totals=False)
    _await(start_summary_upsert(spark, lines_source, manifest_source, state,
                                max_files_per_trigger=max_files_per_trigger, compact_every=compact_every))
    return store.read_file_summaries(spark, f"{state}/file_summaries")


def streaming_current_means(spark: SparkSession, folder: str, lines_source: str, manifest_source: str,
                            state: str, max_files_per_trigger: int | None = None,
                            compact_every: int | None = COMPACT_EVERY) -> DataFrame:
    """Keep per-station totals current as streamed deliveries replace files; return means."""
    prepare_summary_state(spark, folder, state, totals=True)
    _await(start_summary_upsert(spark, lines_source, manifest_source, state, totals=True,
                                max_files_per_trigger=max_files_per_trigger, compact_every=compact_every))
    return with_means(store.read_station_totals(spark, f"{state}/station_totals"), keep_counts=True)

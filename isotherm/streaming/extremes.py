"""Each day's lowest and highest temperature, kept current while deliveries arrive.

A reading counts if its delivery arrived at most some days after the reading's
own day. Later ones go to a table of their own. Lines whose manifest row is not
there yet wait for it: every batch takes up the lines that the one before left
waiting. All that a batch writes is one epoch of each log, which a replay
replaces, so a restarted job counts no line twice and loses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions import TMAX, TMIN
from isotherm.plans.climate import checked_readings
from isotherm.streaming import logs
from isotherm.streaming.deliveries import COMPACT_EVERY, LINES_SCHEMA, MANIFEST_SCHEMA

_READINGS = "line_id bigint, delivery_id bigint, station_id string, element string, value double, day date"
_LATE = f"{_READINGS}, received_on date"
_PLACE = "struct<value: double, station: string>"
_DAYS = f"obs_date date, low {_PLACE}, high {_PLACE}"


def _merged(days: DataFrame) -> DataFrame:
    """One row per day. ``high`` holds the value with its sign changed, so the least is the highest, first station first."""
    return days.groupBy("obs_date").agg(F.min("low").alias("low"), F.min("high").alias("high"))


def _extremes(readings: DataFrame) -> DataFrame:
    def of(element: str, value: F.Column) -> F.Column:
        return F.when(F.col("element") == element, F.struct(value.alias("value"), F.col("station_id").alias("station")))

    return _merged(readings.select(F.col("day").alias("obs_date"), of(TMIN, F.col("value")).alias("low"), of(TMAX, -F.col("value")).alias("high")))


def start_daily_extremes(spark: SparkSession, lines_source: str, manifest_source: str, state: str, *, most_days: int = 30,
                         max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the stream over delivered lines; ``manifest_source`` is read anew in every batch.

    Logs under ``state``: ``days``, ``late`` and ``waiting`` (readings without
    a manifest row so far). It works off what has arrived and then ends.
    """
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(lines_source).select("line_id", "delivery_id", "line")
    names = [column.split(" ")[0] for column in _READINGS.split(", ")]
    good = checked_readings(lines, strict=False).where(F.col("reason").isNull() & (F.abs("value") < float("inf"))).select(names)

    def handler(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        waiting = logs.read_epoch(session, f"{state}/waiting", _READINGS, epoch - 1)
        manifests = session.read.schema(MANIFEST_SCHEMA).parquet(manifest_source)
        received_on = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
        rows = batch.unionByName(waiting).join(manifests.select("delivery_id", received_on.alias("received_on")), "delivery_id", "left")
        rows = rows.select(*names, "received_on").persist()
        late = F.datediff("received_on", "day") > most_days
        logs.write_epoch(rows.where("received_on IS NULL").select(names), f"{state}/waiting", epoch)
        logs.write_epoch(rows.where(late), f"{state}/late", epoch)
        logs.write_epoch(_extremes(rows.where(~late)), f"{state}/days", epoch)
        rows.unpersist()
        if epoch % compact_every == compact_every - 1:
            logs.compact(session, f"{state}/days", _DAYS, epoch - 1, _merged)

    return (good.writeStream.option("checkpointLocation", f"{state}/checkpoint").foreachBatch(handler)
            .trigger(availableNow=True).start())


def daily_extremes(spark: SparkSession, state: str) -> DataFrame:
    """Lowest TMIN and highest TMAX of every day so far, with the station that reported it, the first on ties."""
    return _merged(logs.read_state(spark, f"{state}/days", _DAYS)).select(
        "obs_date", F.col("low.value").alias("lowest"), F.col("low.station").alias("lowest_station"),
        (-F.col("high.value")).alias("highest"), F.col("high.station").alias("highest_station"))


def late_readings(spark: SparkSession, state: str) -> DataFrame:
    """Readings that came too late to count, once each."""
    return logs.read_log(spark, f"{state}/late", _LATE).drop(logs.EPOCH)

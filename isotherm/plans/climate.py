"""Climate jobs: places, elevation, trends, anomalies and quality-checked days.

Stations are placed by the registry (``station_registry``), which has one row
per station. Readings are summed up per station, and per year or month where a
job needs it, before the registry is joined. So the joins and the later steps
handle a few rows per station, however many readings it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions import TMIN, read_value, required
from isotherm.operators import SUMMARY, measure_slots, readings, split_fields, summarize, temperature_rows, with_means
from isotherm.plans.history import history_slots, stored_rows
from isotherm.sources import files, tables

MISSING = -9999.0  # stands for a value that was not taken
BASE_YEARS = (1991, 2020)


def station_registry_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, its readings in each table and whether it is ``reporting``, ``silent`` or ``unregistered``."""
    nothing = {name: F.lit(0).cast("long").alias(name) for name in ("archive_readings", "stored_readings", "delivered_readings", "registered")}

    def counted(rows: DataFrame, name: str, count: Column) -> DataFrame:
        return rows.select("station_id", *(nothing | {name: count.cast("long").alias(name)}).values())

    stored = stored_rows(spark, folder)
    every = (
        counted(temperature_rows(split_fields(tables.obs_lines(spark, folder).select("line"))), "archive_readings", F.lit(1))
        .unionByName(counted(temperature_rows(split_fields(tables.delivery_lines(spark, folder).select("line"))), "delivered_readings", F.lit(1)))
        .unionByName(counted(stored, "stored_readings", F.col("count_tmin") + F.col("count_tmax")))
        .unionByName(counted(tables.station_registry(spark, folder), "registered", F.lit(1)))
    )
    found = every.groupBy("station_id").agg(*(F.sum(name).alias(name) for name in nothing))
    silent = F.col("archive_readings") + F.col("stored_readings") + F.col("delivered_readings") == 0
    status = F.when(F.col("registered") == 0, "unregistered").when(silent, "silent").otherwise("reporting")
    return found.select("station_id", status.alias("status"), "archive_readings", "stored_readings", "delivered_readings")


def step_below(value: str, step: int) -> Column:
    """Greatest multiple of ``step`` not above a finite value, else null."""
    finite = F.abs(value) < float("inf")  # NaN sorts above infinity
    return F.when(finite, F.floor(F.col(value) / step) * step).cast("int")


def _means_of_places(summaries: DataFrame, places: DataFrame, *keys: str) -> DataFrame:
    """Means, counts and number of stations per key; ``summaries`` has each station once per key."""
    placed = summaries.join(places, "station_id", "left")
    totals = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("stations"), *(F.sum(name).alias(name) for name in SUMMARY))
    return with_means(totals, keep_counts=True)


def elevation_band_means(spark: SparkSession, folder: str) -> DataFrame:
    """Means of the whole history per band of 500 meters; null for stations of unknown elevation."""
    stations = summarize(history_slots(spark, folder, year=False), "station_id")
    bands = tables.station_registry(spark, folder).select("station_id", step_below("elevation", 500).alias("band"))
    return _means_of_places(stations, bands, "band")


def region_year_means(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly means of the whole history per region of five by five degrees, named by its south-west corner.

    Stations without a known place form one region, whose corner is null.
    """
    yearly = summarize(history_slots(spark, folder, year=True), "station_id", "year")
    corners = tables.station_registry(spark, folder).select(
        "station_id", step_below("latitude", 5).alias("south"), step_below("longitude", 5).alias("west"))
    known = F.col("south").isNotNull() & F.col("west").isNotNull()
    regions = corners.select("station_id", F.when(known, F.col("south")).alias("south"),
                             F.when(known, F.when(F.col("west") == 180, -180).otherwise(F.col("west"))).alias("west"))
    return _means_of_places(yearly, regions, "south", "west", "year")


def taken_values(rows: DataFrame) -> DataFrame:
    """Readings without the missing ones (-9999 and NaN)."""
    return rows.where((F.col("value") != MISSING) & ~F.isnan("value"))


def station_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Change per decade of each station's yearly means, by least squares; null with fewer than two years."""
    rows = taken_values(readings(tables.obs_lines(spark, folder).select("line"), year=True))
    yearly = with_means(summarize(measure_slots(rows, keep=("station_id", "year")), "station_id", "year"))

    def trend(mean: str) -> Column:
        return F.when(F.count(mean) > 1, 10 * F.regr_slope(F.col(mean), F.col("year").cast("double")))

    return yearly.groupBy("station_id").agg(
        F.count("mean_tmin").alias("years_tmin"), trend("mean_tmin").alias("trend_tmin"),
        F.count("mean_tmax").alias("years_tmax"), trend("mean_tmax").alias("trend_tmax"))


def monthly_anomalies(spark: SparkSession, folder: str, base_years: tuple[int, int] = BASE_YEARS) -> DataFrame:
    """Each station's monthly means less its normals, the means of that calendar month over the base years.

    The normals are taken over monthly sums, of which a station has one a year
    for each calendar month.
    """
    month = r"^([0-9]{4})-?(0[1-9]|1[0-2])"
    rows = taken_values(readings(tables.obs_lines(spark, folder).select("line"))).where(F.col("obs_date").rlike(month))
    rows = rows.withColumns({name: F.regexp_extract("obs_date", month, group).cast("int") for group, name in ((1, "year"), (2, "month"))})
    keys = ("station_id", "year", "month")
    monthly = summarize(measure_slots(rows, keep=keys), *keys)
    same_month = Window.partitionBy("station_id", "month")

    def anomaly(element: str) -> Column:
        total, count = F.col(f"sum_{element}"), F.col(f"count_{element}")
        base = [F.sum(F.when(F.col("year").between(*base_years), part)).over(same_month) for part in (total, count)]
        return (F.try_divide(total, count) - F.try_divide(*base)).alias(f"anomaly_{element}")

    return monthly.select(*keys, anomaly("tmin"), anomaly("tmax"))


def yearly_area_anomalies(spark: SparkSession, folder: str, base_years: tuple[int, int] = BASE_YEARS) -> DataFrame:
    """Yearly anomalies of the whole network: stations averaged per region of five by five degrees, regions by area.

    The area of a region is in proportion to the difference of the sines of its
    latitudes. Of regions there are at most 2,592, so those of a year fit in a list.
    """
    corners = tables.station_registry(spark, folder).select(
        "station_id", step_below("latitude", 5).alias("south"), step_below("longitude", 5).alias("west")).dropna()
    regions = corners.select("station_id", F.least("south", F.lit(85)).alias("south"), F.when(F.col("west") == 180, -180).otherwise(F.col("west")).alias("west"))
    anomalies = ("anomaly_tmin", "anomaly_tmax")
    placed = monthly_anomalies(spark, folder, base_years).dropna("all", subset=list(anomalies)).join(regions, "station_id")
    by_region = placed.groupBy("south", "west", "year", "month").agg(*(F.avg(name).alias(name) for name in anomalies))
    area = F.sin(F.radians(F.col("south") + 5)) - F.sin(F.radians("south"))

    def over_regions(name: str) -> Column:
        return F.try_divide(F.sum(area * F.col(name)), F.sum(F.when(F.col(name).isNotNull(), area))).alias(name)

    by_month = by_region.groupBy("year", "month").agg(F.collect_set(F.struct("south", "west")).alias("regions"), *map(over_regions, anomalies))
    distinct = F.size(F.array_distinct(F.flatten(F.collect_list("regions")))).cast("long")
    return by_month.groupBy("year").agg(distinct.alias("regions"), *(F.avg(name).alias(name) for name in anomalies))


def checked_readings(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Readings with their ``day`` and the ``reason`` to leave them out, null for good ones.

    An absent or unreadable value fails the job. It is read first, so that no
    other reason hides it. If not ``strict``, it becomes null instead.
    """
    value = read_value("raw_value")
    rows = temperature_rows(split_fields(lines)).withColumn("value", required(value, "value", "line") if strict else value)
    written = F.regexp_extract("obs_date", r"^([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})\z", 0)
    day = F.regexp_replace(written, r"^(....)-?(..)-?(..)$", "$1-$2-$3").try_cast("date")
    flag = F.get(F.split("line", ",", 7), F.lit(5))
    reason = (F.when(F.isnan("value") | (F.col("value") == MISSING), "missing_value")
              .when(F.coalesce(flag.rlike(r"[^\x00-\x20]"), F.lit(False)), "quality_flag")
              .when(day.isNull(), "bad_date"))
    return rows.select(*lines.columns, "station_id", "element", "value", day.alias("day"), reason.alias("reason"))


def clean_daily_temperatures(spark: SparkSession, folder: str, output: str | None = None,
                             quarantine: str | None = None) -> DataFrame:
    """Write each station's lowest TMIN and highest TMAX of a day to ``output``; read the table back.

    Readings that are flagged, missing or without a calendar day go to the
    ``quarantine`` table with the reason. Either folder defaults to a fresh
    scratch folder and must not exist yet.
    """
    tables.refuse_table_overlap(spark, folder, output, quarantine)
    output = output or files.scratch_path(spark, "daily-temperatures")
    rows = checked_readings(tables.obs_lines(spark, folder).select("line_id", "line"))
    rows.where("reason IS NOT NULL").select("line_id", "line", "reason").write.parquet(
        quarantine or files.scratch_path(spark, "daily-quarantine"))
    is_min = F.col("element") == TMIN
    daily = rows.where("reason IS NULL").groupBy("station_id", F.col("day").alias("obs_date")).agg(
        F.min(F.when(is_min, F.col("value"))).alias("tmin"), F.max(F.when(~is_min, F.col("value"))).alias("tmax"))
    daily.write.parquet(output)
    return spark.read.parquet(output)

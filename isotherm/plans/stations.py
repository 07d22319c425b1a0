"""Jobs that follow single stations: daily series, warm spells, jumps, neighbours and usual ranges.

Readings are reduced to one row per station and day, year or month in their map
tasks. What follows works within one station's history, which time bounds: a
century has 36,525 days. So windows over a station stay small however many
stations or repeated readings there are.
"""

from __future__ import annotations

from math import sin

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions import TMAX, TMIN
from isotherm.operators import measure_slots, readings, summarize, with_means
from isotherm.plans.climate import BASE_YEARS, MISSING, checked_readings, taken_values
from isotherm.sources import files, generations, tables

EARTH_KM = 6371.0
SKETCH_SIZE = 4000  # keeps percentiles within a tenth of a percentage point in rank
_RANGES = "station_id string, month int, element string, sketch binary"


def finite(value: str = "value") -> Column:
    return F.abs(value) < float("inf")  # NaN sorts above infinity


def good_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's finite readings that have a calendar day and no quality flag."""
    return checked_readings(tables.obs_lines(spark, folder).select("line")).where(F.col("reason").isNull() & finite())


def daily_extremes(good: DataFrame) -> DataFrame:
    """``station_id, element, day, value``: a day's lowest TMIN and highest TMAX."""
    extreme = F.when(F.col("element") == TMIN, F.min("value")).otherwise(F.max("value"))
    return good.groupBy("station_id", "element", "day").agg(extreme.alias("value"))


def filled_daily_temperatures(spark: SparkSession, folder: str, longest_gap: int = 5) -> DataFrame:
    """Daily temperatures per station, with gaps of up to ``longest_gap`` days filled along a straight line.

    ``tmin_filled`` and ``tmax_filled`` tell filled values from measured ones.

    Each day looks for the measured values around it, no further than a gap can
    reach, and gives a row for itself and for the days without readings that
    follow it. So a task sorts one row per day and gathers nothing after that.
    """
    is_min = F.col("element") == TMIN
    daily = good_readings(spark, folder).groupBy("station_id", F.unix_date("day").alias("day")).agg(
        F.min(F.when(is_min, F.col("value"))).alias("tmin"), F.max(F.when(~is_min, F.col("value"))).alias("tmax"))
    station = Window.partitionBy("station_id").orderBy("day")
    until, after = station.rangeBetween(-longest_gap, 0), station.rangeBetween(1, longest_gap + 1)

    def measured(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct("day", F.col(name).alias("value")))

    def in_reach(name: str) -> Column:
        return F.col(f"{name}_after.day") - F.col(f"{name}_until.day") <= longest_gap + 1

    around = daily.select("station_id", "day", *(
        column for name in ("tmin", "tmax") for column in (
            F.last(measured(name), ignorenulls=True).over(until).alias(f"{name}_until"),
            F.first(measured(name), ignorenulls=True).over(after).alias(f"{name}_after"))))
    empty = F.least("tmin_after.day", "tmax_after.day") - F.col("day") - 1
    steps = F.sequence(F.lit(0), F.when(in_reach("tmin") | in_reach("tmax"), empty).otherwise(0))
    days = around.withColumn("step", F.explode(steps)).withColumn("day", F.col("day") + F.col("step"))

    def value(name: str) -> Column:
        start, end = F.col(f"{name}_until"), F.col(f"{name}_after")
        on_line = start["value"] + (end["value"] - start["value"]) * (F.col("day") - start["day"]) / (end["day"] - start["day"])
        return F.when(F.col("day") == start["day"], start["value"]).when(in_reach(name), on_line)

    rows = days.select("station_id", "day", value("tmin").alias("tmin"), value("tmax").alias("tmax"), "tmin_until", "tmax_until")
    return rows.select("station_id", F.date_from_unix_date("day").alias("obs_date"), "tmin", "tmax", *(
        F.when(F.col(name).isNotNull(), F.col("day") > F.col(f"{name}_until.day")).alias(f"{name}_filled") for name in ("tmin", "tmax")))


def warm_spells(spark: SparkSession, folder: str, base_years: tuple[int, int] = BASE_YEARS, percent: int = 90,
                least_days: int = 2) -> DataFrame:
    """Runs of days whose maximum is above what ``percent`` of the station's days in the base years stay within.

    Stations without a maximum in the base years have no threshold and give no rows.
    """
    daily = daily_extremes(good_readings(spark, folder)).where(F.col("element") == TMAX)
    station = Window.partitionBy("station_id")
    in_base = F.year("day").between(*base_years)
    ranked = daily.withColumn("base", in_base).withColumn(
        "place", F.row_number().over(Window.partitionBy("station_id", "base").orderBy("value")))
    enough = F.col("base") & (F.col("place") * 100 >= F.count(F.when(F.col("base"), 1)).over(station) * percent)
    hot = (ranked.withColumn("enough", enough).withColumn("threshold", F.min(F.when(F.col("enough"), F.col("value"))).over(station))
           .where(F.col("value") > F.col("threshold")))
    # Days in a row all have the same distance to their place among the hot days.
    run = F.date_sub("day", F.row_number().over(station.orderBy("day")))
    return hot.withColumn("run", run).groupBy("station_id", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("day").alias("days"),
        F.max("value").alias("peak"), F.first("threshold").alias("threshold")).where(F.col("days") >= least_days).drop("run")


def station_breakpoints(spark: SparkSession, folder: str, least_years: int = 5) -> DataFrame:
    """The year from which each station's yearly means lie apart from those before it, per element.

    Of all cuts with ``least_years`` yearly means or more on both sides, the one
    that leaves the least squared distance from the averages of its two parts.
    ``strength`` is the share of the squared distance that it explains.

    With means taken from their overall average, the sums before and after a
    cut are opposite numbers. So a running sum gives the distance of every cut.
    """
    rows = readings(tables.obs_lines(spark, folder).select("line"), year=True).where(finite() & (F.col("value") != MISSING))
    yearly = rows.groupBy("station_id", "element", "year").agg(F.avg("value").alias("mean"))
    series = Window.partitionBy("station_id", "element")
    by_year = series.orderBy("year")
    apart = yearly.withColumns({"years": F.count("year").over(series), "apart": F.col("mean") - F.avg("mean").over(series)})
    cuts = apart.withColumns({
        "before": F.row_number().over(by_year), "sum": F.sum("apart").over(by_year), "break_year": F.lead("year").over(by_year),
        "all": F.sum(F.col("apart") ** 2).over(series), "size": F.sum(F.col("mean") ** 2).over(series)})
    cuts = cuts.where(F.col("before").between(least_years, F.col("years") - least_years))
    shift = -F.col("sum") * F.col("years") / (F.col("before") * (F.col("years") - F.col("before")))
    cuts = cuts.withColumn("shift", shift).withColumn("explained", -F.col("shift") * F.col("sum"))
    rounding = F.col("size") * 1e-24 + F.col("all") * 1e-13
    cuts = cuts.withColumn("left", F.greatest(F.lit(0.0), F.col("all") - F.col("explained")))
    best = cuts.withColumn("least", F.min("left").over(series)).where(F.col("left") <= F.col("least") * (1 + 1e-9) + rounding)
    strength = F.when(F.col("all") > rounding, F.least(F.lit(1.0), F.col("explained") / F.col("all"))).otherwise(0.0)
    return best.groupBy("station_id", "element").agg(
        F.min(F.struct("before", "years", "break_year", "shift", strength.alias("strength"))).alias("cut")).select(
        "station_id", "element", "cut.years", "cut.break_year", "cut.shift", "cut.strength")


def neighbours(stations: DataFrame, radius_km: float) -> DataFrame:
    """``station_id, neighbour`` for every two stations at most ``radius_km`` apart, in both orders.

    Positions become points in space, where the poles and the date line are
    places like any other. Space is cut into cubes as wide as the radius, so a
    neighbour is in the same cube or in one next to it.
    """
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    width = 2 * sin(min(radius_km / EARTH_KM, 3.14159) / 2)  # the straight line through the Earth, whose radius is 1 here
    points = stations.where(finite("latitude") & finite("longitude")).select(
        "station_id", F.array(F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)).alias("point"))
    cube = [F.floor(F.get("point", F.lit(axis)) / width) for axis in range(3)]
    home = points.select("station_id", "point", *(part.alias(f"cube{axis}") for axis, part in enumerate(cube)))
    around = home.select(F.col("station_id").alias("neighbour"), F.col("point").alias("other"), *(f"cube{axis}" for axis in range(3)))
    for axis in range(3):
        around = around.withColumn(f"cube{axis}", F.explode(F.array(*(F.col(f"cube{axis}") + step for step in (-1, 0, 1)))))
    squared = F.aggregate(F.zip_with("point", "other", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, part: total + part)
    return (home.join(around, [f"cube{axis}" for axis in range(3)])
            .where((squared <= width ** 2 * (1 + 1e-12)) & (F.col("station_id") != F.col("neighbour"))).select("station_id", "neighbour"))


def neighbour_differences(spark: SparkSession, folder: str, radius_km: float = 50.0) -> DataFrame:
    """Each station's yearly means less the average of those of the stations around it.

    ``neighbours`` counts those with a reading that year. A station that moved
    or drifted departs from them.
    """
    rows = taken_values(readings(tables.obs_lines(spark, folder).select("line"), year=True))
    yearly = files.checkpointed(with_means(summarize(measure_slots(rows, keep=("station_id", "year")), "station_id", "year")))
    pairs = neighbours(tables.station_registry(spark, folder), radius_km)
    around = yearly.withColumnRenamed("station_id", "neighbour").join(pairs, "neighbour").groupBy("station_id", "year").agg(
        F.count("neighbour").alias("neighbours"), F.avg("mean_tmin").alias("near_tmin"), F.avg("mean_tmax").alias("near_tmax"))
    return yearly.join(around, ["station_id", "year"]).select(
        "station_id", "year", "neighbours", (F.col("mean_tmin") - F.col("near_tmin")).alias("diff_tmin"),
        (F.col("mean_tmax") - F.col("near_tmax")).alias("diff_tmax"))


def twin_stations(spark: SparkSession, folder: str, least_shared: int = 30, percent: int = 80) -> DataFrame:
    """Pairs of stations that report the same values on the same days, as one station does under two ids.

    They share at least ``least_shared`` readings, which are ``percent`` or more
    of those of the station with fewer. Equal readings of a station count once.

    A twin can lack only so many of the smaller station's readings. So among any
    readings that outnumber these by ``k``, it has ``k`` or more. The search
    takes each station's rarest ones, which few others hold, and only pairs that
    pass are compared in full. Readings that no other station has are left out
    once they are counted, as no pair shares them.
    """
    reading = ["day", "element", "value"]
    taken = readings(tables.obs_lines(spark, folder).select("line")).where(finite() & (F.col("value") != MISSING))
    distinct = taken.select("station_id", F.replace("obs_date", F.lit("-"), F.lit("")).alias("day"), "element", "value").distinct()
    station = Window.partitionBy("station_id")
    counted = (distinct.withColumn("holders", F.count("station_id").over(Window.partitionBy(*reading)))
               .withColumn("place", F.row_number().over(station.orderBy("holders")))
               .withColumns({"readings": F.count("value").over(station), "common": F.count_if(F.col("holders") > 1).over(station)}))
    rows = files.checkpointed(counted.where((F.col("holders") > 1) & (F.col("common") >= least_shared)).drop("holders"))

    needed = F.greatest(F.lit(least_shared), F.ceil(F.col("readings") * percent / 100))
    lacking = F.col("readings") - needed
    hits = F.least(needed, lacking + 10)
    rarest = rows.where((F.col("place") <= lacking + hits) & (F.col("common") >= needed)).drop("place", "common")
    other = rows.select(*reading, F.col("station_id").alias("other_id"), F.col("readings").alias("other_readings"))
    larger = F.struct("other_readings", "other_id") > F.struct("readings", "station_id")
    found = (rarest.join(other, reading).where(larger).groupBy("station_id", "readings", "other_id", "other_readings")
             .count().where(F.col("count") >= hits).drop("count"))

    # Spark knows the size of a stored table. While the pairs are few, it sends them to the readings instead of shuffling all readings.
    pairs = files.scratch_path(spark, "likely-twins")
    found.write.parquet(pairs)
    likely = spark.read.schema(found.schema).parquet(pairs)
    own = likely.join(rows.select("station_id", *reading), "station_id")
    theirs = other.drop("other_readings").join(likely.select("other_id"), "other_id", "left_semi")
    shared = (own.join(theirs, ["other_id", *reading])
              .groupBy(*likely.columns).agg(F.count("value").alias("shared")).where(F.col("shared") >= needed))
    first = F.col("station_id") < F.col("other_id")
    return shared.select(
        F.least("station_id", "other_id").alias("station_id"), F.greatest("station_id", "other_id").alias("twin_id"),
        F.when(first, F.col("readings")).otherwise(F.col("other_readings")).alias("readings"),
        F.when(first, F.col("other_readings")).otherwise(F.col("readings")).alias("twin_readings"), "shared")


def add_temperature_ranges(spark: SparkSession, lines: DataFrame, table: str) -> None:
    """Add the readings of ``lines`` to the stored summaries at ``table``, created first if need be.

    A summary is a quantile sketch per station, calendar month and element.
    Sketches merge, so lines added before are not read again, and only the
    stations in the new lines get new rows. Lines added twice count twice.
    """
    month = r"^[0-9]{4}-?(0[1-9]|1[0-2])"
    rows = readings(lines.select("line")).where(finite() & (F.col("value") != MISSING) & F.col("obs_date").rlike(month))
    keys = ["station_id", "month", "element"]
    new = rows.withColumn("month", F.regexp_extract("obs_date", month, 1).cast("int")).groupBy(*keys).agg(
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
    if not generations.exists(spark, table):
        generations.create(spark, table, new, spark.createDataFrame([], "station_id string"))
        return
    new = files.checkpointed(new)
    stations = new.select("station_id").distinct()
    old = generations.read(spark, table, _RANGES, "station_id").join(stations, "station_id", "left_semi")
    merged = old.select(*keys, "sketch").unionByName(new).groupBy(*keys).agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    generations.replace(spark, table, merged, stations, _RANGES, "station_id string")


def read_temperature_ranges(spark: SparkSession, table: str) -> DataFrame:
    """Number of readings and their 10th, 50th and 90th percentile per station, calendar month and element."""
    percentiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(part / 100)).alias(f"p{part}") for part in (10, 50, 90)]
    return generations.read(spark, table, _RANGES, "station_id").select(
        "station_id", "month", "element", F.kll_sketch_get_n_double("sketch").alias("readings"), *percentiles)


def temperature_percentiles(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Add the archive lines to the summaries at ``table``, a fresh scratch table by default, and read the usual ranges."""
    tables.refuse_table_overlap(spark, folder, table)
    table = table or files.scratch_path(spark, "temperature-ranges")
    add_temperature_ranges(spark, tables.obs_lines(spark, folder), table)
    return read_temperature_ranges(spark, table)

"""Mergeable sum-and-count summaries, means and year-ordered series.

A summary holds ``sum_tmin, sum_tmax, count_tmin, count_tmax`` for a key.
Summaries merge by adding all four columns, so they can be built per file,
per station or per station and year, stored, and combined later; a mean is
always total sum over total count, never an average of averages.

Every aggregation here is algebraic, so Spark runs a partial aggregate in
each map task before the shuffle. A station holding a third of all readings
therefore sends one small row per task and key, not its readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions import TMIN

SUMMARY = ("sum_tmin", "sum_tmax", "count_tmin", "count_tmax")
STORED = ("source_file", "station_id", "year", *SUMMARY)


def measure_slots(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One-reading summaries: TMIN gives ``(v, 0.0, 1, 0)``, TMAX ``(0.0, v, 0, 1)``."""
    is_min = F.col("element") == TMIN
    return readings.select(
        *keep,
        F.when(is_min, F.col("value")).otherwise(F.lit(0.0)).alias("sum_tmin"),
        F.when(is_min, F.lit(0.0)).otherwise(F.col("value")).alias("sum_tmax"),
        is_min.cast("long").alias("count_tmin"),
        (~is_min).cast("long").alias("count_tmax"),
    )


def summarize(summaries: DataFrame, *keys: str) -> DataFrame:
    """Add summaries up per key; the output has the input's summary columns.

    Applying it again to its own output changes nothing, and adding a finer
    summary (per file, per year) up to a coarser key gives the coarser one.
    """
    return summaries.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMMARY])


def distinct_stored(store: DataFrame) -> DataFrame:
    """Stored summaries with exact repeats counted once (``stored_at`` ignored)."""
    return store.select(*STORED).distinct()


def with_means(summaries: DataFrame, *, keep_counts: bool = False) -> DataFrame:
    """Replace sums and counts by ``mean_tmin, mean_tmax``; null where a count is 0."""
    keys = [c for c in summaries.columns if c not in SUMMARY]
    counts = [F.col("count_tmin"), F.col("count_tmax")] if keep_counts else []
    return summaries.select(
        *keys,
        F.try_divide("sum_tmin", "count_tmin").alias("mean_tmin"),
        F.try_divide("sum_tmax", "count_tmax").alias("mean_tmax"),
        *counts,
    )


def series(yearly_means: DataFrame, key: str = "station_id") -> DataFrame:
    """One row per key with ``series``: its ``(year, mean_tmin, mean_tmax)`` by ascending year.

    Collected after the yearly aggregate, so a list holds one entry per year
    (a bounded number) however many readings the key has.
    """
    entry = F.struct(F.col("year"), F.col("mean_tmin"), F.col("mean_tmax"))
    return yearly_means.groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias("series"))

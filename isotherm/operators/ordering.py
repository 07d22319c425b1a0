"""Orderings: a global order with positions, and clustering by station.

Spark's string comparison is binary over UTF-8 bytes, which is the order the
reports use. A global position is computed without moving rows to one task:
the sorted rows are checkpointed so their layout is fixed, each partition's
row count is gathered (one row per partition, a bound that does not grow
with the data), and each row adds its partition's offset to its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.sources.files import checkpointed

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, *order: str, name: str = "position") -> DataFrame:
    """Sort globally by ``order`` and add a 1-based ``name`` column for each row's place.

    Ties get distinct, arbitrary positions. Uses the session's checkpoint
    folder to pin the sorted layout between the two passes.
    """
    ordered = checkpointed(df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", _ROW_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        ordered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_row", "_part", "_offset")
    )


def shard_of(key: str, shards: int) -> F.Column:
    """Spark's hash partition number for a key (what ``repartition(n, key)`` uses)."""
    return F.pmod(F.hash(F.col(key)), F.lit(shards))


def cluster_by_key(df: DataFrame, shards: int, key: str, *then: str) -> DataFrame:
    """Put all rows of a key in one of ``shards`` shards, sorted by key then ``then``.

    Adds ``shard`` (0 to shards-1) and ``position``, the 1-based place of the
    row within its shard. One range exchange on the shard number gives each
    shard its own task (hashing the shard numbers could put two in one);
    the window ranks within each shard with no further shuffle.
    """
    in_shard = Window.partitionBy("shard").orderBy(key, *then)
    return (
        df.withColumn("shard", shard_of(key, shards))
        .repartitionByRange(shards, "shard")
        .withColumn("position", F.row_number().over(in_shard).cast("long"))
    )

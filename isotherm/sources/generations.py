"""Tables that change by whole generations and never in place.

A table starts with a base generation that holds every row. Each later one
names the keys it replaces and holds only their new rows, so a key's rows are
those of the newest generation that names it. A generation counts once an empty
marker file exists for it, which is the last thing written: a job that stops
earlier leaves the table as it was, and readers never see half of a change.

After ``MERGES`` generations a new base is written, which keeps reads bounded.
Older generations stay on storage for a retention policy to remove. One job
may change a table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.sources import files

MERGES = 10
_NUMBER = "_generation"


def _current(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Number and folder of the complete generations from the newest base on."""
    found = []
    for name in files.list_names(spark, f"{table}/_complete"):
        number, kind, _ = name.split("-", 2)
        found.append((int(number), kind, name))
    found.sort()
    bases = [at for at, (_, kind, _) in enumerate(found) if kind == "base"]
    return [(number, name) for number, _, name in found[bases[-1]:]] if bases else []


def exists(spark: SparkSession, table: str) -> bool:
    """Whether the table has been created completely."""
    return bool(_current(spark, table))


def _publish(spark: SparkSession, table: str, kind: str, rows: DataFrame, keys: DataFrame) -> None:
    number = max([number for number, _ in _current(spark, table)], default=-1) + 1
    name = f"{number:010d}-{kind}-{uuid.uuid4().hex}"
    for part, content in (("rows", rows), ("keys", keys)):
        content.withColumn(_NUMBER, F.lit(number).cast("long")).write.parquet(f"{table}/{name}/{part}")
    files.create_empty(spark, f"{table}/_complete/{name}")


def create(spark: SparkSession, table: str, rows: DataFrame, keys: DataFrame) -> None:
    """Start a table, or start it anew, with ``rows``; ``keys`` may describe some of them."""
    _publish(spark, table, "base", rows, keys)


def _read(spark: SparkSession, table: str, part: str, schema: str) -> tuple[DataFrame, list[tuple[int, str]]]:
    current = _current(spark, table)
    if not current:
        raise ValueError(f"{table!r} holds no complete table")
    paths = [f"{table}/{name}/{part}" for _, name in current]
    return spark.read.schema(f"{schema}, {_NUMBER} long").parquet(*paths), current


def read_keys(spark: SparkSession, table: str, schema: str, key: str) -> DataFrame:
    """What the newest generation says about each key that was replaced since the table began."""
    keys, _ = _read(spark, table, "keys", schema)
    columns = [name for name in keys.columns if name not in (key, _NUMBER)]
    newest = keys.groupBy(key).agg(F.max_by(F.struct(_NUMBER, *columns), _NUMBER).alias("newest"))
    return newest.select(key, *(f"newest.{name}" for name in columns))


def read(spark: SparkSession, table: str, schema: str, key: str) -> DataFrame:
    """The current rows of a table."""
    rows, current = _read(spark, table, "rows", schema)
    base = current[0][0]
    if len(current) == 1:
        return rows.drop(_NUMBER)
    keys = _read(spark, table, "keys", f"{key} string")[0].where(F.col(_NUMBER) > base)
    newest = keys.groupBy(key).agg(F.max(_NUMBER).alias("_newest"))
    return (rows.join(newest, key, "left").where(F.col(_NUMBER) == F.coalesce("_newest", F.lit(base)))
            .select([name for name in rows.columns if name != _NUMBER]))


def replace(spark: SparkSession, table: str, rows: DataFrame, keys: DataFrame, schema: str, key_schema: str) -> None:
    """Replace all rows of ``keys`` by ``rows``; the first column of ``keys`` is the key."""
    _publish(spark, table, "part", rows, keys)
    if len(_current(spark, table)) > MERGES:
        key = keys.columns[0]
        _publish(spark, table, "base", read(spark, table, schema, key), read_keys(spark, table, key_schema, key))

"""From text lines to typed temperature readings.

These are the map side of every job: split a line into its positional
fields, keep the TMIN and TMAX rows, type the value and, where a job needs
it, the year. All of it is row-local built-in expressions, so Spark fuses
the steps into one generated function that runs before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions import is_temperature, line_pieces, piece, read_value, read_year, required

FIELDS = ("station_id", "obs_date", "element", "raw_value")


def split_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the first four comma-separated pieces of ``line`` as string columns.

    Fields are verbatim: no trimming, unquoting or case folding, and a piece
    the line does not have is null. Pieces after the fourth are never read.
    The split runs once per row; the four fields index into its result.
    """
    with_pieces = lines.withColumn("_pieces", line_pieces(line))
    return with_pieces.select(
        *[c for c in lines.columns],
        *[piece(F.col("_pieces"), i).alias(name) for i, name in enumerate(FIELDS)],
    )


def temperature_rows(fields: DataFrame) -> DataFrame:
    """Keep rows whose element is exactly ``TMIN`` or ``TMAX``."""
    return fields.where(is_temperature("element"))


def typed_values(rows: DataFrame, line: str = "line", source: str | None = None) -> DataFrame:
    """Replace ``raw_value`` by a double ``value``, failing the job on a bad one.

    An absent, empty or non-numeric value stops the job with an error that
    quotes the line. Call it on temperature rows only: other rows are never
    parsed.
    """
    value = required(read_value("raw_value"), "value", line, source)
    return rows.withColumn("value", value).drop("raw_value")


def with_year(rows: DataFrame, line: str = "line", source: str | None = None) -> DataFrame:
    """Add ``year``, the first four characters of ``obs_date``; fail when unreadable."""
    year = required(read_year("obs_date"), "year", line, source)
    return rows.withColumn("year", year)


def readings(lines: DataFrame, *, year: bool = False, line: str = "line", source: str | None = None) -> DataFrame:
    """Typed temperature readings of a lines table, with the year when asked.

    Keeps every column of ``lines`` plus ``station_id, obs_date, element,
    value`` (and ``year``). The means jobs never read the date, so a bad year
    only fails the jobs that ask for it. ``source`` names the column with a
    line's file, for the message of such a failure.
    """
    # A reading's third field is TMIN or TMAX, so its line contains "TM"; a
    # byte search drops most other lines before the costlier split.
    candidates = lines.where(F.col(line).contains("TM"))
    out = typed_values(temperature_rows(split_fields(candidates, line)), line, source)
    return with_year(out, line, source) if year else out

"""Column expressions that render report lines.

Numbers print the way Java prints a double: the shortest decimal that reads
back as the same value, plain between 10^-3 and 10^7 (``77.5``,
``0.3333333333333333``) and in computerized scientific notation outside it
(``1.0E7``, ``5.0E-4``), with ``NaN`` for not-a-number. Spark's own cast from
double to string produces exactly that text, so no Python runs per row.
A mean that has no reading prints ``None``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "None"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_double(value: Column | str) -> Column:
    """Java's text for a double, or ``None`` when the value is null."""
    return F.coalesce(_col(value).cast("string"), F.lit(MISSING))


def means_line(station: Column | str, mean_tmin: Column | str, mean_tmax: Column | str) -> Column:
    """``station, mean TMIN, mean TMAX``, for example ``ST002, None, 35.5``."""
    return F.concat(
        F.coalesce(_col(station), F.lit("")),
        F.lit(", "),
        java_double(mean_tmin),
        F.lit(", "),
        java_double(mean_tmax),
    )


def series_entry(entry: Column) -> Column:
    """``(year, mean TMIN, mean TMAX)`` for one element of a series array."""
    return F.concat(
        F.lit("("),
        entry["year"].cast("string"),
        F.lit(", "),
        java_double(entry["mean_tmin"]),
        F.lit(", "),
        java_double(entry["mean_tmax"]),
        F.lit(")"),
    )


def series_line(station: Column | str, series: Column | str) -> Column:
    """``station, [(year, min, max), ...]`` in the array's (year) order."""
    return F.concat(
        F.coalesce(_col(station), F.lit("")),
        F.lit(", ["),
        F.array_join(F.transform(_col(series), series_entry), ", "),
        F.lit("]"),
    )


def java_string_hash(text: Column | str) -> Column:
    """Java's ``String.hashCode`` of a string, as a 32-bit signed integer.

    The hash is the sum of c_i * 31^(n-1-i) over the UTF-16 code units of the
    string, wrapping on overflow. The code units come from the UTF-16BE
    encoding, four hex digits each; the fold keeps the running value modulo
    2^32 in a 64-bit integer, so no step can overflow.
    """
    units = F.regexp_extract_all(F.hex(F.encode(_col(text), "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    modulus = F.lit(4294967296)
    unsigned = F.aggregate(
        units,
        F.lit(0).cast("long"),
        lambda acc, unit: F.pmod(acc * 31 + F.conv(unit, 16, 10).cast("long"), modulus),
    )
    return F.when(unsigned >= 2147483648, unsigned - modulus).otherwise(unsigned).cast("int")


def java_partition(text: Column | str, partitions: int) -> Column:
    """The reducer number Java-hash partitioning gives a key: |hash rem n|."""
    return F.abs(java_string_hash(text) % F.lit(partitions))

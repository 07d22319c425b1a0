"""Column expressions: line parsing, number reading and report formatting."""

from isotherm.functions.formatting import (
    MISSING,
    java_double,
    java_partition,
    java_string_hash,
    means_line,
    series_line,
)
from isotherm.functions.parsing import (
    TEMPERATURE_ELEMENTS,
    TMAX,
    TMIN,
    is_temperature,
    line_pieces,
    piece,
    read_value,
    read_year,
    required,
)

__all__ = [
    "MISSING",
    "TEMPERATURE_ELEMENTS",
    "TMAX",
    "TMIN",
    "is_temperature",
    "java_double",
    "java_partition",
    "java_string_hash",
    "line_pieces",
    "means_line",
    "piece",
    "read_value",
    "read_year",
    "required",
    "series_line",
]

"""Column expressions that read observation lines.

An observation line is comma separated and addressed by position:
``station_id,obs_date,element,value[,m_flag,q_flag,s_flag,obs_time,...]``.
Every function here returns a Spark ``Column`` built from built-in
expressions, so parsing stays inside whole-stage code generation and never
calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Element codes of the two measures the jobs average, in report order.
TMIN = "TMIN"
TMAX = "TMAX"
TEMPERATURE_ELEMENTS = (TMIN, TMAX)

# A readable year: the first four characters of the date, an optional sign
# followed by ASCII digits only, up to the very end (``$`` would pass a final line break).
_YEAR = r"^[+-]?[0-9]+\z"


def line_pieces(line: Column | str) -> Column:
    """The first four comma-separated pieces of a line, then the unsplit rest.

    Splitting keeps empty pieces. The limit of five means a long free-text
    remainder after the fourth field is never cut into pieces, while the
    first four pieces are exactly those of a full split.
    """
    return F.split(F.col(line) if isinstance(line, str) else line, ",", 5)


def piece(pieces: Column, index: int) -> Column:
    """The piece at a 0-based position, null when the line is shorter."""
    return F.get(pieces, index)


def is_temperature(element: Column | str) -> Column:
    """True when the element is exactly TMIN or TMAX (case and spaces matter)."""
    col = F.col(element) if isinstance(element, str) else element
    return F.coalesce(col.isin(*TEMPERATURE_ELEMENTS), F.lit(False))


def read_value(raw_value: Column | str) -> Column:
    """Parse a value as a double, or null when it is absent or unreadable.

    Characters up to U+0020 around the number are ignored. After an optional
    sign comes ``NaN``, ``Infinity``, or a number in decimal, exponent or
    hexadecimal notation (``0x1.8p1``), which may end in ``d`` or ``f``.

    Spark's cast from string reads just this, and also the names in other
    spellings (``nan``, ``inf``). No number has an N in it, so a text with
    one must hold a name as it is written here.
    """
    raw = F.col(raw_value) if isinstance(raw_value, str) else raw_value
    named = raw.contains("n") | raw.contains("N")
    return F.when(~named | raw.contains("NaN") | raw.contains("Infinity"), raw.try_cast("double"))


def read_year(obs_date: Column | str) -> Column:
    """The first four characters of the date as an integer, or null.

    Null when the date has fewer than four characters or the four are not
    an optional sign followed by ASCII digits. There is no calendar check.
    """
    date = F.col(obs_date) if isinstance(obs_date, str) else obs_date
    head = F.substring(date, 1, 4)
    return F.when(
        (F.length(date) >= 4) & head.rlike(_YEAR), head.try_cast("int")
    )


def required(value: Column, what: str, line: Column | str, source: str | None = None) -> Column:
    """``value``, or a job failure naming the line when it is null, and its file if the column ``source`` holds it."""
    text = F.col(line) if isinstance(line, str) else line
    place = [F.lit(" of "), F.coalesce(source, F.lit("<null>"))] if source else []
    message = F.concat(
        F.lit(f"unreadable {what} in observation line"),
        *place,
        F.lit(": "),
        F.coalesce(text, F.lit("<null>")),
    )
    return F.coalesce(value, F.raise_error(message))

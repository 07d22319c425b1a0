"""Shared pieces of the reference SQL that states what the jobs return.

The reference SQL is plain DuckDB-dialect SQL over views named after the
tables (``obs_lines``, ``partial_store``, ``deliveries``, ``delivery_lines``).
It restates each job's result independently of Spark, and the test suite
compares the Spark jobs with it on generated and sample data.
"""

from __future__ import annotations

# Characters U+0000..U+0020 stripped around a value, and the accepted number forms.
_TRIM = r"regexp_replace({raw}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$"
_HEXADECIMAL = r"^[+-]?0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[dDfF]?$"
_NAMED = r"^[+-]?(NaN|Infinity)$"


def _hexadecimal_sql(t: str) -> str:
    """SQL for a hexadecimal number of at most 16 digits: its digits times a power of two."""
    digits = f"regexp_extract({t}, '0[xX]([^pP]*)', 1)"
    places = f"4 * length(regexp_extract({digits}, '\\.(.*)', 1))"
    power = f"CAST(regexp_extract({t}, '[pP]([+-]?[0-9]+)', 1) AS INTEGER)"
    sign = f"CASE WHEN starts_with({t}, '-') THEN -1 ELSE 1 END"
    return f"{sign} * TRY_CAST('0x' || replace({digits}, '.', '') AS UBIGINT) * pow(2.0, {power} - {places})"


def value_sql(raw: str) -> str:
    """SQL for a value read as a double, null when absent or unreadable."""
    t = _TRIM.format(raw=raw)
    return (
        f"(CASE WHEN regexp_matches({t}, '{_NUMBER}') THEN TRY_CAST(rtrim({t}, 'dDfF') AS DOUBLE) "
        f"WHEN regexp_matches({t}, '{_NAMED}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_matches({t}, '{_HEXADECIMAL}') THEN {_hexadecimal_sql(t)} END)"
    )


def year_sql(date: str) -> str:
    """SQL for the year: the first four characters as an integer, null when unreadable."""
    head = f"substr({date}, 1, 4)"
    return (
        f"(CASE WHEN length({date}) >= 4 AND regexp_matches({head}, '^[+-]?[0-9]+$') "
        f"THEN TRY_CAST({head} AS INTEGER) END)"
    )


def java_double_sql(x: str) -> str:
    """SQL for Java's text of a double (shortest round trip), ``None`` for null."""
    s = f"ltrim(CAST({x} AS VARCHAR), '-')"
    mant = f"(CASE WHEN contains({s}, 'e') THEN split_part({s}, 'e', 1) ELSE {s} END)"
    ex = f"(CASE WHEN contains({s}, 'e') THEN CAST(split_part({s}, 'e', 2) AS INTEGER) ELSE 0 END)"
    intp = f"split_part({mant}, '.', 1)"
    frac = f"(CASE WHEN contains({mant}, '.') THEN split_part({mant}, '.', 2) ELSE '' END)"
    digits = f"({intp} || {frac})"
    lead = f"(length({digits}) - length(ltrim({digits}, '0')))"
    sig = f"rtrim(ltrim({digits}, '0'), '0')"
    exponent = f"({ex} + length({intp}) - 1 - {lead})"
    sign = f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END)"
    scientific = (
        f"{sign} || substr({sig}, 1, 1) || '.' || "
        f"(CASE WHEN length({sig}) > 1 THEN substr({sig}, 2) ELSE '0' END) || 'E' || CAST({exponent} AS VARCHAR)"
    )
    return (
        f"(CASE WHEN {x} IS NULL THEN 'None' "
        f"WHEN isnan({x}) THEN 'NaN' "
        f"WHEN isinf({x}) THEN (CASE WHEN {x} > 0 THEN 'Infinity' ELSE '-Infinity' END) "
        f"WHEN {x} = 0 THEN '0.0' "
        f"WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN CAST({x} AS VARCHAR) "
        f"ELSE {scientific} END)"
    )


def mean_sql(total: str, count: str) -> str:
    """Total over count, null when the count is 0 (``+ 0.0`` turns -0.0 into 0.0)."""
    return f"(CASE WHEN {count} > 0 THEN {total} / {count} + 0.0 END)"


def fields_cte(source: str = "obs_lines", keep: str = "line_id, source_file, line") -> str:
    """CTE ``fields``: the first four comma-separated pieces of every line."""
    return (
        f"pieces AS (SELECT {keep}, string_split(line, ',') AS p FROM {source}), "
        f"fields AS (SELECT {keep}, p[1] AS station_id, p[2] AS obs_date, p[3] AS element, "
        f"p[4] AS raw_value FROM pieces)"
    )


def readings_cte(source: str = "obs_lines", keep: str = "line_id, source_file, line") -> str:
    """CTEs ``fields`` and ``readings``: typed TMIN/TMAX readings with value and year."""
    return (
        fields_cte(source, keep)
        + ", readings AS (SELECT *, "
        + value_sql("raw_value")
        + " AS value, "
        + year_sql("obs_date")
        + " AS year FROM fields WHERE element IN ('TMIN', 'TMAX'))"
    )


SLOTS = (
    "CASE WHEN element = 'TMIN' THEN value ELSE 0.0 END AS sum_tmin, "
    "CASE WHEN element = 'TMAX' THEN value ELSE 0.0 END AS sum_tmax, "
    "CAST(element = 'TMIN' AS BIGINT) AS count_tmin, "
    "CAST(element = 'TMAX' AS BIGINT) AS count_tmax"
)

SUMS = (
    "sum(sum_tmin) AS sum_tmin, sum(sum_tmax) AS sum_tmax, "
    "CAST(sum(count_tmin) AS BIGINT) AS count_tmin, CAST(sum(count_tmax) AS BIGINT) AS count_tmax"
)

STORE_DISTINCT = (
    "store AS (SELECT DISTINCT source_file, station_id, year, sum_tmin, sum_tmax, count_tmin, count_tmax "
    "FROM partial_store)"
)


def series_list_sql(year: str = "year", tmin: str = "mean_tmin", tmax: str = "mean_tmax") -> str:
    """SQL aggregate: the year-ordered list of ``(year, mean_tmin, mean_tmax)`` structs."""
    return (
        f"list(struct_pack(year := {year}, mean_tmin := {tmin}, mean_tmax := {tmax}) "
        f"ORDER BY {year})"
    )


def series_text_sql(year: str = "year", tmin: str = "mean_tmin", tmax: str = "mean_tmax") -> str:
    """SQL aggregate: ``(year, min, max)`` entries joined by ``, `` in year order."""
    entry = (
        f"'(' || CAST({year} AS VARCHAR) || ', ' || {java_double_sql(tmin)} || ', ' "
        f"|| {java_double_sql(tmax)} || ')'"
    )
    return f"string_agg({entry}, ', ' ORDER BY {year})"

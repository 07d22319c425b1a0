"""Reference SQL (DuckDB dialect) for the archive jobs in :mod:`isotherm.plans.archive`.

Each constant is named for what it computes. A failing value or year makes
the Spark job fail; the SQL has no such branch and simply keeps the null,
so it states results for input without unreadable readings.
"""

from __future__ import annotations

from isotherm.plans.sql_parts import (
    SLOTS,
    SUMS,
    fields_cte,
    java_double_sql,
    mean_sql,
    readings_cte,
    series_list_sql,
    series_text_sql,
)

SCANNED_FIELDS_SQL = (
    f"WITH {fields_cte()} "
    "SELECT line_id, source_file, station_id, obs_date, element, raw_value FROM fields"
)

FILE_LINE_FIELDS_SQL = """
WITH text AS (SELECT source_file, string_split(regexp_replace(line, '\\r$', ''), ',') AS p FROM obs_lines)
SELECT source_file, p[1] AS station_id, p[2] AS obs_date, p[3] AS element, p[4] AS raw_value FROM text
"""

DUPLICATE_READINGS_SQL = """
WITH held AS (
  SELECT source_file, line_id, regexp_replace(line, '\\r$', '') AS text
  FROM obs_lines WHERE string_split(line, ',')[3] IN ('TMIN', 'TMAX')
), marked AS (
  SELECT source_file,
    count(*) OVER (PARTITION BY text, source_file) AS here,
    count(*) OVER (PARTITION BY text) AS everywhere,
    min(line_id) OVER (PARTITION BY text) < line_id AS later
  FROM held
), counted AS (
  SELECT source_file, count(*) AS readings, count(*) FILTER (here > 1) AS same_file,
    count(*) FILTER (everywhere > here) AS other_file, count(*) FILTER (later) AS surplus
  FROM marked GROUP BY source_file
)
SELECT source_file, coalesce(readings, 0), coalesce(same_file, 0), coalesce(other_file, 0), coalesce(surplus, 0)
FROM (SELECT DISTINCT source_file FROM obs_lines) LEFT JOIN counted USING (source_file)
"""

TEMPERATURE_LINES_SQL = (
    f"WITH {fields_cte()} "
    "SELECT line_id, station_id, obs_date, element, raw_value FROM fields "
    "WHERE element IN ('TMIN', 'TMAX')"
)

TYPED_READINGS_SQL = (
    f"WITH {readings_cte()} SELECT line_id, station_id, obs_date, element, value FROM readings"
)

READINGS_WITH_YEAR_SQL = (
    f"WITH {readings_cte()} SELECT line_id, station_id, year, element, value FROM readings"
)

MEASURE_SLOTS_SQL = (
    f"WITH {readings_cte()} SELECT line_id, station_id, year, {SLOTS} FROM readings"
)

_SLOTTED = f"WITH {readings_cte()}, slots AS (SELECT source_file, station_id, year, {SLOTS} FROM readings) "

STATION_SUMMARIES_SQL = _SLOTTED + f"SELECT station_id, {SUMS} FROM slots GROUP BY station_id"

FILE_STATION_SUMMARIES_SQL = (
    _SLOTTED + f"SELECT source_file, station_id, {SUMS} FROM slots GROUP BY source_file, station_id"
)

STATION_YEAR_SUMMARIES_SQL = (
    _SLOTTED + f"SELECT station_id, year, {SUMS} FROM slots GROUP BY station_id, year"
)

FILE_YEAR_SUMMARIES_SQL = (
    _SLOTTED
    + f"SELECT source_file, station_id, year, {SUMS} FROM slots GROUP BY source_file, station_id, year"
)

_STATION_TOTALS = f"totals AS (SELECT station_id, {SUMS} FROM slots GROUP BY station_id) "
_MEANS = f"{mean_sql('sum_tmin', 'count_tmin')} AS mean_tmin, {mean_sql('sum_tmax', 'count_tmax')} AS mean_tmax"

STATION_MEANS_SQL = _SLOTTED + f", {_STATION_TOTALS} SELECT station_id, {_MEANS} FROM totals"

STATION_MEANS_AND_COUNTS_SQL = (
    _SLOTTED + f", {_STATION_TOTALS} SELECT station_id, {_MEANS}, count_tmin, count_tmax FROM totals"
)

_YEAR_TOTALS = f"totals AS (SELECT station_id, year, {SUMS} FROM slots GROUP BY station_id, year) "
_YEAR_MEANS = f"means AS (SELECT station_id, year, {_MEANS} FROM totals) "

STATION_YEAR_MEANS_SQL = _SLOTTED + f", {_YEAR_TOTALS} SELECT station_id, year, {_MEANS} FROM totals"

STATION_SERIES_SQL = (
    _SLOTTED + f", {_YEAR_TOTALS}, {_YEAR_MEANS} "
    f"SELECT station_id, {series_list_sql()} AS series FROM means GROUP BY station_id"
)

STATIONS_IN_ORDER_SQL = (
    _SLOTTED + f", {_STATION_TOTALS}, m AS (SELECT station_id, {_MEANS} FROM totals) "
    "SELECT row_number() OVER (ORDER BY station_id) AS position, station_id, mean_tmin, mean_tmax FROM m"
)

MEANS_LINES_SQL = (
    _SLOTTED + f", {_STATION_TOTALS}, m AS (SELECT station_id, {_MEANS} FROM totals) "
    f"SELECT station_id, station_id || ', ' || {java_double_sql('mean_tmin')} || ', ' || "
    f"{java_double_sql('mean_tmax')} AS line FROM m"
)

SERIES_LINES_SQL = (
    _SLOTTED + f", {_YEAR_TOTALS}, {_YEAR_MEANS} "
    f"SELECT station_id, station_id || ', [' || {series_text_sql()} || ']' AS line "
    "FROM means GROUP BY station_id"
)

REPORT_LINES_SQL = f"SELECT line FROM ({MEANS_LINES_SQL})"

# Java's String.hashCode of the station over its characters (stations are
# Basic Multilingual Plane text, one UTF-16 unit per character), then |h rem 5|.
_UNITS = "list_transform(string_split(station_id, ''), lambda c: unicode(c))"
_UNSIGNED = f"list_reduce(list_prepend(0::BIGINT, {_UNITS}), lambda acc, x: (acc * 31 + x) % 4294967296)"
_SIGNED = f"(CASE WHEN {_UNSIGNED} >= 2147483648 THEN {_UNSIGNED} - 4294967296 ELSE {_UNSIGNED} END)"

REDUCER_LAYOUT_SQL = (
    f"SELECT station_id, CAST(CASE WHEN station_id = '' THEN 0 ELSE abs({_SIGNED} % 5) END AS INTEGER) AS shard, "
    f"line FROM ({SERIES_LINES_SQL})"
)

STATION_COVERAGE_SQL = (
    f"WITH {readings_cte()}, per_year AS (SELECT station_id, year, count(*) AS n FROM readings "
    "GROUP BY station_id, year) "
    "SELECT station_id, min(year) AS first_year, max(year) AS last_year, CAST(count(*) AS BIGINT) AS years, "
    "CAST(sum(n) AS BIGINT) AS readings FROM per_year GROUP BY station_id"
)

LATE_READINGS_SQL = (
    f"WITH {readings_cte()}, r AS (SELECT *, TRY_CAST(regexp_extract(source_file, '/([0-9]{{4}})/[^/]*$', 1) "
    "AS INTEGER) AS file_year FROM readings) "
    "SELECT line_id, source_file, file_year, station_id, year, element, value FROM r "
    "WHERE file_year IS NOT NULL AND year <> file_year"
)

STATION_GAP_YEARS_SQL = (
    f"WITH {readings_cte()}, present AS (SELECT DISTINCT station_id, year FROM readings), "
    "spans AS (SELECT station_id, min(year) AS first, max(year) AS last FROM present GROUP BY station_id), "
    "every AS (SELECT station_id, CAST(unnest(generate_series(first, last)) AS INTEGER) AS year FROM spans) "
    "SELECT station_id, year FROM every EXCEPT SELECT station_id, year FROM present"
)

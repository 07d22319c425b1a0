"""Reference SQL (DuckDB dialect) for the stored-summary and whole-history jobs."""

from __future__ import annotations

from isotherm.plans.sql_parts import (
    SLOTS,
    STORE_DISTINCT,
    SUMS,
    java_double_sql,
    mean_sql,
    readings_cte,
    series_list_sql,
    series_text_sql,
)

_MEANS = f"{mean_sql('sum_tmin', 'count_tmin')} AS mean_tmin, {mean_sql('sum_tmax', 'count_tmax')} AS mean_tmax"
_LINE = f"station_id || ', ' || {java_double_sql('mean_tmin')} || ', ' || {java_double_sql('mean_tmax')} AS line"

STORED_STATION_YEAR_SUMMARIES_SQL = (
    f"WITH {STORE_DISTINCT} SELECT station_id, year, {SUMS} FROM store GROUP BY station_id, year"
)

STORED_STATION_SUMMARIES_SQL = f"WITH {STORE_DISTINCT} SELECT station_id, {SUMS} FROM store GROUP BY station_id"

STORED_STATION_MEANS_SQL = (
    f"WITH {STORE_DISTINCT}, t AS (SELECT station_id, {SUMS} FROM store GROUP BY station_id) "
    f"SELECT station_id, {_MEANS}, count_tmin, count_tmax FROM t"
)

_STORED_YEARLY = (
    f"WITH {STORE_DISTINCT}, t AS (SELECT station_id, year, {SUMS} FROM store GROUP BY station_id, year), "
    f"means AS (SELECT station_id, year, {_MEANS} FROM t) "
)

STORED_SERIES_SQL = _STORED_YEARLY + f"SELECT station_id, {series_list_sql()} AS series FROM means GROUP BY station_id"

STORED_MEANS_LINES_SQL = (
    f"WITH {STORE_DISTINCT}, t AS (SELECT station_id, {SUMS} FROM store GROUP BY station_id), "
    f"m AS (SELECT station_id, {_MEANS} FROM t) SELECT station_id, {_LINE} FROM m"
)

STORED_SERIES_LINES_SQL = _STORED_YEARLY + (
    f"SELECT station_id, station_id || ', [' || {series_text_sql()} || ']' AS line FROM means GROUP BY station_id"
)

_HISTORY = (
    f"WITH {readings_cte()}, {STORE_DISTINCT}, "
    f"slots AS (SELECT station_id, year, {SLOTS} FROM readings "
    "UNION ALL SELECT station_id, year, sum_tmin, sum_tmax, count_tmin, count_tmax FROM store) "
)

HISTORY_STATION_MEANS_SQL = _HISTORY + (
    f", t AS (SELECT station_id, {SUMS} FROM slots GROUP BY station_id) "
    f"SELECT station_id, {_MEANS}, count_tmin, count_tmax FROM t"
)

_HISTORY_YEARLY = _HISTORY + (
    f", t AS (SELECT station_id, year, {SUMS} FROM slots GROUP BY station_id, year), "
    f"means AS (SELECT station_id, year, {_MEANS} FROM t) "
)

HISTORY_SERIES_SQL = _HISTORY_YEARLY + (
    f"SELECT station_id, {series_list_sql()} AS series FROM means GROUP BY station_id"
)

HISTORY_MEANS_LINES_SQL = _HISTORY + (
    f", t AS (SELECT station_id, {SUMS} FROM slots GROUP BY station_id), "
    f"m AS (SELECT station_id, {_MEANS} FROM t) SELECT station_id, {_LINE} FROM m"
)

HISTORY_SERIES_LINES_SQL = _HISTORY_YEARLY + (
    f"SELECT station_id, station_id || ', [' || {series_text_sql()} || ']' AS line FROM means GROUP BY station_id"
)

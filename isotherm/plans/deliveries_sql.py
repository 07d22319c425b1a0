"""Reference SQL (DuckDB dialect) for the delivery jobs and the current-content jobs."""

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
    value_sql,
    year_sql,
)

# Delivered lines with fields, parsed value and year, status and reason.
CLASSIFIED_CTE = (
    "dpieces AS (SELECT line_id, delivery_id, line_no, line, string_split(line, ',') AS p FROM delivery_lines), "
    "dfields AS (SELECT line_id, delivery_id, line_no, line, p[1] AS station_id, p[2] AS obs_date, "
    "p[3] AS element, p[4] AS raw_value FROM dpieces), "
    f"dparsed AS (SELECT *, {value_sql('raw_value')} AS v, {year_sql('obs_date')} AS y, "
    "coalesce(element IN ('TMIN', 'TMAX'), false) AS temp FROM dfields), "
    "classified AS (SELECT *, "
    "CASE WHEN NOT temp THEN 'skipped' WHEN v IS NULL OR y IS NULL THEN 'rejected' ELSE 'reading' END AS status, "
    "CASE WHEN temp AND v IS NULL THEN 'bad_value' WHEN temp AND y IS NULL THEN 'bad_year' END AS reason "
    "FROM dparsed)"
)

LINE_STATUS_SQL = f"WITH {CLASSIFIED_CTE} SELECT line_id, delivery_id, status, reason FROM classified"

REJECTED_LINES_SQL = (
    f"WITH {CLASSIFIED_CTE} SELECT c.line_id, c.delivery_id, d.source_file, c.line_no, c.line, c.reason "
    "FROM classified c LEFT JOIN deliveries d USING (delivery_id) WHERE c.status = 'rejected'"
)

ACCEPTED_READINGS_SQL = (
    f"WITH {CLASSIFIED_CTE} SELECT c.line_id, c.delivery_id, d.source_file, "
    "CAST(d.received_at AS TIMESTAMP) AS received_at, c.station_id, "
    "c.y AS year, c.element, c.v AS value FROM classified c JOIN deliveries d USING (delivery_id) "
    "WHERE c.status = 'reading'"
)

ACCEPTED_VALUES_SQL = f"SELECT line_id, delivery_id, value FROM ({ACCEPTED_READINGS_SQL})"

DELIVERY_QUALITY_SQL = (
    f"WITH {CLASSIFIED_CTE}, counts AS (SELECT delivery_id, count(*) AS n, "
    "count(*) FILTER (WHERE status = 'reading') AS r, count(*) FILTER (WHERE status = 'skipped') AS s, "
    "count(*) FILTER (WHERE status = 'rejected') AS j FROM classified GROUP BY delivery_id) "
    "SELECT d.delivery_id, d.source_file, CAST(coalesce(n, 0) AS BIGINT) AS received_lines, "
    "CAST(coalesce(r, 0) AS BIGINT) AS readings, CAST(coalesce(s, 0) AS BIGINT) AS skipped, "
    "CAST(coalesce(j, 0) AS BIGINT) AS rejected, CAST(d.declared_lines AS BIGINT) AS declared_lines, "
    "d.declared_lines > coalesce(n, 0) AS short FROM deliveries d LEFT JOIN counts USING (delivery_id)"
)

# The delivery standing for each path: latest arrival, then greatest id.
WINNERS_CTE = (
    "ranked AS (SELECT source_file, delivery_id, received_at, "
    "row_number() OVER (PARTITION BY source_file ORDER BY received_at DESC, delivery_id DESC) AS rn, "
    "count(*) OVER (PARTITION BY source_file) AS n FROM deliveries), "
    "win AS (SELECT source_file, delivery_id, received_at, n FROM ranked WHERE rn = 1)"
)

LATEST_DELIVERY_SQL = (
    f"WITH {WINNERS_CTE} SELECT source_file, delivery_id, CAST(received_at AS TIMESTAMP) AS received_at, "
    "CAST(n AS BIGINT) AS deliveries, "
    "CASE WHEN source_file IN (SELECT source_file FROM obs_lines) THEN 'archive' "
    "WHEN source_file IN (SELECT source_file FROM partial_store) THEN 'summary' ELSE 'none' END AS replaces "
    "FROM win"
)

RESENDS_SQL = (
    "WITH pairs AS (SELECT DISTINCT delivery_id, line_no, line FROM delivery_lines), "
    "content AS (SELECT delivery_id, list((line_no, line) ORDER BY line_no, line) AS c "
    "FROM pairs GROUP BY delivery_id), "
    "d AS (SELECT d.delivery_id, d.source_file, d.received_at, coalesce(c.c, []) AS c "
    "FROM deliveries d LEFT JOIN content c USING (delivery_id)), "
    "f AS (SELECT delivery_id, first_value(delivery_id) OVER (PARTITION BY source_file, c "
    "ORDER BY received_at, delivery_id) AS first FROM d) "
    "SELECT delivery_id, CASE WHEN first <> delivery_id THEN first END AS same_as FROM f"
)

# Current content of every file, one summary row per reading or stored row.
_CURRENT = (
    f"WITH {readings_cte()}, {STORE_DISTINCT}, {CLASSIFIED_CTE}, {WINNERS_CTE}, "
    "newr AS (SELECT w.source_file, c.station_id, c.y AS year, c.element, c.v AS value "
    "FROM classified c JOIN win w USING (delivery_id) WHERE c.status = 'reading'), "
    f"cur AS (SELECT source_file, station_id, year, {SLOTS} FROM readings "
    "WHERE source_file NOT IN (SELECT source_file FROM win) "
    "UNION ALL SELECT source_file, station_id, year, sum_tmin, sum_tmax, count_tmin, count_tmax FROM store "
    "WHERE source_file NOT IN (SELECT source_file FROM win) "
    f"UNION ALL SELECT source_file, station_id, year, {SLOTS} FROM newr) "
)

_MEANS = f"{mean_sql('sum_tmin', 'count_tmin')} AS mean_tmin, {mean_sql('sum_tmax', 'count_tmax')} AS mean_tmax"

CURRENT_FILE_SUMMARIES_SQL = _CURRENT + (
    f"SELECT source_file, station_id, year, {SUMS} FROM cur GROUP BY source_file, station_id, year"
)

CURRENT_STATION_MEANS_SQL = _CURRENT + (
    f", t AS (SELECT station_id, {SUMS} FROM cur GROUP BY station_id) "
    f"SELECT station_id, {_MEANS}, count_tmin, count_tmax FROM t"
)

_CURRENT_YEARLY = _CURRENT + (
    f", t AS (SELECT station_id, year, {SUMS} FROM cur GROUP BY station_id, year), "
    f"means AS (SELECT station_id, year, {_MEANS} FROM t) "
)

CURRENT_SERIES_SQL = _CURRENT_YEARLY + (
    f"SELECT station_id, {series_list_sql()} AS series FROM means GROUP BY station_id"
)

CURRENT_MEANS_LINES_SQL = _CURRENT + (
    f", t AS (SELECT station_id, {SUMS} FROM cur GROUP BY station_id), "
    f"m AS (SELECT station_id, {_MEANS} FROM t) "
    f"SELECT station_id, station_id || ', ' || {java_double_sql('mean_tmin')} || ', ' || "
    f"{java_double_sql('mean_tmax')} AS line FROM m"
)

CURRENT_SERIES_LINES_SQL = _CURRENT_YEARLY + (
    f"SELECT station_id, station_id || ', [' || {series_text_sql()} || ']' AS line FROM means GROUP BY station_id"
)

_SIDES = (
    f"WITH {readings_cte()}, {STORE_DISTINCT}, {CLASSIFIED_CTE}, {WINNERS_CTE}, "
    "newr AS (SELECT w.source_file, c.station_id, c.y AS year, c.element, c.v AS value "
    "FROM classified c JOIN win w USING (delivery_id) WHERE c.status = 'reading'), "
    f"old AS (SELECT source_file, station_id, year, {SLOTS} FROM readings "
    "WHERE source_file IN (SELECT source_file FROM win) "
    "UNION ALL SELECT source_file, station_id, year, sum_tmin, sum_tmax, count_tmin, count_tmax FROM store "
    "WHERE source_file IN (SELECT source_file FROM win)), "
    f"new AS (SELECT source_file, station_id, year, {SLOTS} FROM newr) "
)

REPLACEMENT_DELTA_SQL = _SIDES + (
    f", o AS (SELECT source_file, station_id, year, {SUMS} FROM old GROUP BY ALL), "
    f"n AS (SELECT source_file, station_id, year, {SUMS} FROM new GROUP BY ALL) "
    "SELECT source_file, station_id, year, "
    "coalesce(n.sum_tmin, 0.0) - coalesce(o.sum_tmin, 0.0) AS delta_sum_tmin, "
    "coalesce(n.sum_tmax, 0.0) - coalesce(o.sum_tmax, 0.0) AS delta_sum_tmax, "
    "coalesce(n.count_tmin, 0) - coalesce(o.count_tmin, 0) AS delta_count_tmin, "
    "coalesce(n.count_tmax, 0) - coalesce(o.count_tmax, 0) AS delta_count_tmax "
    "FROM n FULL OUTER JOIN o USING (source_file, station_id, year)"
)

AFFECTED_STATIONS_SQL = _SIDES + (
    "SELECT station_id, CAST(count(DISTINCT source_file) AS BIGINT) AS replaced_files FROM "
    "(SELECT source_file, station_id FROM old UNION ALL SELECT source_file, station_id FROM new) "
    "GROUP BY station_id"
)

MEANS_AS_OF_MONTH_SQL = (
    f"WITH {readings_cte()}, {STORE_DISTINCT}, {CLASSIFIED_CTE}, "
    "months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(received_at AT TIME ZONE 'UTC')), "
    "date_trunc('month', max(received_at AT TIME ZONE 'UTC')), INTERVAL 1 MONTH)) AS DATE) AS month FROM deliveries), "
    "standing AS (SELECT month, source_file, arg_max(delivery_id, (received_at, delivery_id)) AS delivery_id "
    "FROM months JOIN deliveries ON date_trunc('month', received_at AT TIME ZONE 'UTC') <= month GROUP BY month, source_file), "
    f"old AS (SELECT source_file, station_id, {SLOTS} FROM readings "
    "UNION ALL SELECT source_file, station_id, sum_tmin, sum_tmax, count_tmin, count_tmax FROM store), "
    "content AS (SELECT month, old.* FROM months CROSS JOIN old ANTI JOIN standing USING (month, source_file) "
    f"UNION ALL SELECT month, source_file, station_id, {SLOTS} "
    "FROM (SELECT *, v AS value FROM classified WHERE status = 'reading') JOIN standing USING (delivery_id)), "
    f"t AS (SELECT month, station_id, {SUMS} FROM content GROUP BY month, station_id) "
    f"SELECT month, station_id, {_MEANS}, count_tmin, count_tmax FROM t"
)

_DELIVERED_DAYS = f"""WITH {readings_cte("delivery_lines", "line_id, delivery_id, line")},
dated AS (SELECT *, TRY_CAST(substr(digits, 1, 4) || '-' || substr(digits, 5, 2) || '-' || substr(digits, 7, 2) AS DATE) AS day
  FROM (SELECT *, replace(obs_date, '-', '') AS digits FROM readings)
  WHERE isfinite(value) AND value <> -9999 AND regexp_full_match(obs_date, '[0-9]{{8}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND NOT regexp_matches(coalesce(string_split(line, ',')[6], ''), '[^\\x00-\\x20]')),
arrived AS (SELECT *, CAST(floor(epoch(received_at) / 86400) AS INTEGER) - (day - DATE '1970-01-01') > 30 AS late
  FROM dated JOIN deliveries USING (delivery_id) WHERE day IS NOT NULL)"""

DAILY_EXTREMES_SQL = f"""{_DELIVERED_DAYS}
SELECT day AS obs_date, min(value) FILTER (element = 'TMIN') AS lowest,
  first(station_id ORDER BY value, station_id) FILTER (element = 'TMIN') AS lowest_station,
  max(value) FILTER (element = 'TMAX') AS highest,
  first(station_id ORDER BY value DESC, station_id) FILTER (element = 'TMAX') AS highest_station
FROM arrived WHERE NOT late GROUP BY day
"""

LATE_DELIVERED_READINGS_SQL = f"{_DELIVERED_DAYS} SELECT line_id FROM arrived WHERE late"

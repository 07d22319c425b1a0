"""Reference SQL (DuckDB dialect) for the climate jobs."""

from __future__ import annotations

from isotherm.plans.sql_parts import SLOTS, STORE_DISTINCT, SUMS, mean_sql, readings_cte

_MEANS = f"{mean_sql('sum_tmin', 'count_tmin')} AS mean_tmin, {mean_sql('sum_tmax', 'count_tmax')} AS mean_tmax"
_HISTORY = (
    f"WITH {readings_cte()}, {STORE_DISTINCT}, slots AS (SELECT station_id, year, {SLOTS} FROM readings "
    "UNION ALL SELECT station_id, year, sum_tmin, sum_tmax, count_tmin, count_tmax FROM store) "
)
_TAKEN = f"WITH {readings_cte()}, taken AS (SELECT * FROM readings WHERE value <> -9999 AND NOT isnan(value)) "

STATION_REGISTRY_CHECK_SQL = f"""
WITH {STORE_DISTINCT},
a AS (SELECT string_split(line, ',')[1] AS station_id, count(*) AS n FROM obs_lines
      WHERE string_split(line, ',')[3] IN ('TMIN', 'TMAX') GROUP BY 1),
d AS (SELECT string_split(line, ',')[1] AS station_id, count(*) AS n FROM delivery_lines
      WHERE string_split(line, ',')[3] IN ('TMIN', 'TMAX') GROUP BY 1),
s AS (SELECT station_id, sum(count_tmin + count_tmax) AS n FROM store GROUP BY 1),
k AS (SELECT station_id FROM a UNION SELECT station_id FROM d UNION SELECT station_id FROM s
      UNION SELECT station_id FROM station_registry)
SELECT k.station_id,
  CASE WHEN k.station_id NOT IN (SELECT station_id FROM station_registry) THEN 'unregistered'
       WHEN coalesce(a.n, 0) + coalesce(s.n, 0) + coalesce(d.n, 0) = 0 THEN 'silent' ELSE 'reporting' END AS status,
  coalesce(a.n, 0) AS archive_readings, CAST(coalesce(s.n, 0) AS BIGINT) AS stored_readings,
  coalesce(d.n, 0) AS delivered_readings
FROM k LEFT JOIN a USING (station_id) LEFT JOIN s USING (station_id) LEFT JOIN d USING (station_id)
"""

ELEVATION_BAND_MEANS_SQL = _HISTORY + f""",
t AS (SELECT CASE WHEN isfinite(elevation) THEN CAST(floor(elevation / 500) * 500 AS INTEGER) END AS band,
        count(DISTINCT station_id) AS stations, {SUMS}
      FROM slots LEFT JOIN station_registry USING (station_id) GROUP BY 1)
SELECT band, stations, {_MEANS}, count_tmin, count_tmax FROM t
"""

REGION_YEAR_MEANS_SQL = _HISTORY + f""",
places AS (SELECT station_id, CAST(floor(latitude / 5) * 5 AS INTEGER) AS south,
             CAST(CASE WHEN longitude = 180 THEN -180 ELSE floor(longitude / 5) * 5 END AS INTEGER) AS west
           FROM station_registry WHERE isfinite(latitude) AND isfinite(longitude)),
t AS (SELECT south, west, year, count(DISTINCT station_id) AS stations, {SUMS}
      FROM slots LEFT JOIN places USING (station_id) GROUP BY south, west, year)
SELECT south, west, year, stations, {_MEANS}, count_tmin, count_tmax FROM t
"""

STATION_TRENDS_SQL = _TAKEN + """,
yearly AS (SELECT station_id, year, avg(value) FILTER (element = 'TMIN') AS tmin,
             avg(value) FILTER (element = 'TMAX') AS tmax FROM taken GROUP BY station_id, year)
SELECT station_id, count(tmin) AS years_tmin, CASE WHEN count(tmin) > 1 THEN 10 * regr_slope(tmin, year) END AS trend_tmin,
  count(tmax) AS years_tmax, CASE WHEN count(tmax) > 1 THEN 10 * regr_slope(tmax, year) END AS trend_tmax
FROM yearly GROUP BY station_id
"""

MONTHLY_ANOMALIES_SQL = _TAKEN + """,
dated AS (SELECT station_id, element, value, CAST(substr(obs_date, 1, 4) AS INTEGER) AS year,
            CAST(substr(replace(obs_date, '-', ''), 5, 2) AS INTEGER) AS month
          FROM taken WHERE regexp_matches(obs_date, '^[0-9]{4}-?(0[1-9]|1[0-2])')),
normals AS (SELECT station_id, month, avg(value) FILTER (element = 'TMIN') AS tmin,
              avg(value) FILTER (element = 'TMAX') AS tmax
            FROM dated WHERE year BETWEEN 1991 AND 2020 GROUP BY station_id, month)
SELECT station_id, year, month, avg(value) FILTER (element = 'TMIN') - any_value(normals.tmin) AS anomaly_tmin,
  avg(value) FILTER (element = 'TMAX') - any_value(normals.tmax) AS anomaly_tmax
FROM dated LEFT JOIN normals USING (station_id, month) GROUP BY station_id, year, month
"""

CLEAN_DAILY_TEMPERATURES_SQL = _TAKEN + r""",
dated AS (SELECT station_id, element, value, TRY_CAST(substr(digits, 1, 4) || '-' || substr(digits, 5, 2) || '-'
            || substr(digits, 7, 2) AS DATE) AS obs_date
          FROM (SELECT *, replace(obs_date, '-', '') AS digits FROM taken)
          WHERE regexp_full_match(obs_date, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND NOT regexp_matches(coalesce(string_split(line, ',')[6], ''), '[^\x00-\x20]'))
SELECT station_id, obs_date, min(value) FILTER (element = 'TMIN') AS tmin, max(value) FILTER (element = 'TMAX') AS tmax
FROM dated WHERE obs_date IS NOT NULL GROUP BY station_id, obs_date
"""

YEARLY_AREA_ANOMALIES_SQL = f"""WITH stations AS ({MONTHLY_ANOMALIES_SQL}),
places AS (SELECT station_id, least(floor(latitude / 5) * 5, 85) AS south, CASE WHEN longitude = 180 THEN -180 ELSE floor(longitude / 5) * 5 END AS west
           FROM station_registry WHERE isfinite(latitude) AND isfinite(longitude)),
regions AS (SELECT south, west, year, month, avg(anomaly_tmin) AS tmin, avg(anomaly_tmax) AS tmax, sin(radians(south + 5)) - sin(radians(south)) AS area
            FROM stations JOIN places USING (station_id) WHERE anomaly_tmin IS NOT NULL OR anomaly_tmax IS NOT NULL GROUP BY ALL),
months AS (SELECT year, month, sum(area * tmin) / sum(area) FILTER (tmin IS NOT NULL) AS tmin, sum(area * tmax) / sum(area) FILTER (tmax IS NOT NULL) AS tmax
           FROM regions GROUP BY year, month),
counts AS (SELECT year, count(DISTINCT (south, west)) AS regions FROM regions GROUP BY year)
SELECT year, any_value(regions), avg(tmin) AS anomaly_tmin, avg(tmax) AS anomaly_tmax FROM months JOIN counts USING (year) GROUP BY year
"""

"""Reference SQL (DuckDB dialect) for the jobs that follow single stations."""

from __future__ import annotations

from isotherm.plans.climate_sql import CLEAN_DAILY_TEMPERATURES_SQL
from isotherm.plans.sql_parts import readings_cte

_DAILY = "WITH daily AS (" + CLEAN_DAILY_TEMPERATURES_SQL.replace("NOT isnan(value)", "isfinite(value)") + ")"
_TAKEN = f"WITH {readings_cte()}, taken AS (SELECT * FROM readings WHERE value <> -9999 AND isfinite(value))"


def _filled(name: str) -> str:
    """One temperature by day, with up to five days between two measured ones on the line between them."""
    return f"""
{name}_steps AS (SELECT station_id, obs_date, {name} AS a, lead({name}) OVER w AS b, lead(obs_date) OVER w - obs_date AS days
  FROM daily WHERE {name} IS NOT NULL WINDOW w AS (PARTITION BY station_id ORDER BY obs_date)),
{name}_filled AS (SELECT station_id, obs_date, a AS value, false AS filled FROM {name}_steps
  UNION ALL SELECT station_id, obs_date + CAST(i AS INTEGER), a + (b - a) * i / days, true
  FROM {name}_steps, range(1, 6) AS r(i) WHERE days BETWEEN 2 AND 6 AND i < days)"""


FILLED_DAILY_TEMPERATURES_SQL = f"""{_DAILY}, {_filled('tmin')}, {_filled('tmax')}
SELECT station_id, obs_date, n.value AS tmin, x.value AS tmax, n.filled AS tmin_filled, x.filled AS tmax_filled
FROM tmin_filled n FULL JOIN tmax_filled x USING (station_id, obs_date)
"""

WARM_SPELLS_SQL = f"""{_DAILY},
base AS (SELECT station_id, tmax, cume_dist() OVER (PARTITION BY station_id ORDER BY tmax) AS share
         FROM daily WHERE tmax IS NOT NULL AND year(obs_date) BETWEEN 1991 AND 2020),
limits AS (SELECT station_id, min(tmax) AS threshold FROM base WHERE share >= 0.9 GROUP BY station_id),
hot AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS INTEGER) AS run
        FROM daily JOIN limits USING (station_id) WHERE tmax > threshold)
SELECT station_id, min(obs_date) AS first_day, max(obs_date) AS last_day, count(*) AS days, max(tmax) AS peak, any_value(threshold) AS threshold
FROM hot GROUP BY station_id, run HAVING count(*) >= 2
"""

STATION_BREAKPOINTS_SQL = f"""{_TAKEN},
yearly AS (SELECT station_id, element, year, avg(value) AS mean FROM taken GROUP BY ALL),
cuts AS (SELECT a.station_id, a.element, a.year, count(*) AS years, count(*) FILTER (b.year < a.year) AS before,
           var_pop(b.mean) * count(*) AS spread,
           var_pop(b.mean) FILTER (b.year < a.year) * count(*) FILTER (b.year < a.year)
             + var_pop(b.mean) FILTER (b.year >= a.year) * count(*) FILTER (b.year >= a.year) AS left_over,
           avg(b.mean) FILTER (b.year >= a.year) - avg(b.mean) FILTER (b.year < a.year) AS shift
         FROM yearly a JOIN yearly b USING (station_id, element) GROUP BY ALL),
good AS (SELECT *, min(left_over) OVER (PARTITION BY station_id, element) AS least FROM cuts WHERE before >= 5 AND years - before >= 5)
SELECT station_id, element, any_value(years) AS years, min(year) AS break_year, arg_min(shift, year) AS shift,
  arg_min(CASE WHEN spread < 1e-15 THEN 0 ELSE 1 - left_over / spread END, year) AS strength
FROM good WHERE left_over <= least * (1 + 1e-9) + spread * 1e-13 GROUP BY station_id, element
"""

NEIGHBOUR_DIFFERENCES_SQL = f"""WITH {readings_cte()},
yearly AS (SELECT station_id, year, avg(value) FILTER (element = 'TMIN') AS tmin, avg(value) FILTER (element = 'TMAX') AS tmax
           FROM readings WHERE value <> -9999 AND NOT isnan(value) GROUP BY station_id, year),
places AS (SELECT station_id, radians(latitude) AS lat, radians(longitude) AS lon FROM station_registry
           WHERE isfinite(latitude) AND isfinite(longitude)),
pairs AS (SELECT a.station_id, b.station_id AS neighbour FROM places a JOIN places b ON a.station_id <> b.station_id
          WHERE 2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2))) <= 50)
SELECT y.station_id, y.year, count(*) AS neighbours, any_value(y.tmin) - avg(o.tmin) AS diff_tmin, any_value(y.tmax) - avg(o.tmax) AS diff_tmax
FROM yearly y JOIN pairs p USING (station_id) JOIN yearly o ON o.station_id = p.neighbour AND o.year = y.year GROUP BY y.station_id, y.year
"""

TWIN_STATIONS_SQL = f"""{_TAKEN},
distinct_readings AS (SELECT DISTINCT station_id, replace(obs_date, '-', '') AS day, element, value + 0.0 AS value FROM taken),
counts AS (SELECT station_id, count(*) AS readings FROM distinct_readings GROUP BY station_id),
pairs AS (SELECT a.station_id, b.station_id AS twin_id, count(*) AS shared FROM distinct_readings a
          JOIN distinct_readings b USING (day, element, value) WHERE a.station_id < b.station_id GROUP BY ALL)
SELECT p.station_id, twin_id, a.readings, b.readings AS twin_readings, shared
FROM pairs p JOIN counts a ON a.station_id = p.station_id JOIN counts b ON b.station_id = twin_id
WHERE shared >= 30 AND shared * 100 >= 80 * least(a.readings, b.readings)
"""

# Exact percentiles; the stored summaries may be off by one percentage point in rank.
TEMPERATURE_PERCENTILES_SQL = f"""{_TAKEN}
SELECT station_id, CAST(substr(replace(obs_date, '-', ''), 5, 2) AS INTEGER) AS month, element, count(*) AS readings,
  quantile_disc(value, 0.1) AS p10, quantile_disc(value, 0.5) AS p50, quantile_disc(value, 0.9) AS p90
FROM taken WHERE regexp_matches(obs_date, '^[0-9]{{4}}-?(0[1-9]|1[0-2])') GROUP BY 1, 2, 3
"""

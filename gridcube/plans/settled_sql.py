"""Reference SQL (DuckDB dialect) for the settled plant energy and its reports."""

from gridcube.plans.plant_sql import _REAL_HOUR, _TRUNC_HOUR, _VALUE


def _readings(feed: str, hour: str, time: str) -> str:
    return f"""
  SELECT '{feed}' AS feed, lower(regexp_replace(Nombre, '[^a-zA-Z0-9]', '', 'g')) AS plant, {hour} AS hour,
         {time} AS time, {_VALUE} AS value, file_path, modification_date
  FROM plant_{feed}"""


WITH_SETTLED = f"""
WITH readings AS ({_readings('real', _REAL_HOUR, _REAL_HOUR)}
  UNION ALL {_readings('reductions', _TRUNC_HOUR, 'Fecha')}
  UNION ALL {_readings('coordinated', _TRUNC_HOUR, 'Fecha')}),
units AS (
  SELECT feed, plant, hour, time, file_path, value, max(modification_date) AS file_time FROM readings
  WHERE plant IS NOT NULL AND time IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
files AS (
  SELECT feed, plant, hour, time, file_path, count(*) AS n, sum(value) AS total, max(file_time) AS file_time
  FROM units GROUP BY feed, plant, hour, time, file_path),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed, plant, time
    ORDER BY n DESC, file_time DESC NULLS LAST, file_path DESC NULLS LAST) AS place FROM files),
settled AS (
  SELECT feed, plant, hour, sum(total) AS value, CAST(sum(n) AS BIGINT) AS readings
  FROM ranked WHERE place = 1 GROUP BY feed, plant, hour)"""

PLANT_HOUR_SETTLED_SQL = WITH_SETTLED + "\nSELECT * FROM settled"

PLANT_MONTHLY_PERFORMANCE_SQL = WITH_SETTLED + """,
months AS (
  SELECT plant, CAST(date_trunc('month', hour) AS DATE) AS month,
         sum(value) FILTER (feed = 'real') AS generated_mwh,
         sum(value) FILTER (feed = 'reductions') AS curtailed_mwh,
         sum(value) FILTER (feed = 'coordinated') AS coordinated_mwh
  FROM settled GROUP BY 1, 2),
compared AS (
  SELECT r.plant, CAST(date_trunc('month', r.hour) AS DATE) AS month, count(*) AS compared_hours,
         avg(r.value - c.value) AS bias, avg(abs(r.value - c.value)) AS mean_abs_deviation
  FROM settled r JOIN settled c ON r.plant = c.plant AND r.hour = c.hour
  WHERE r.feed = 'real' AND c.feed = 'coordinated' GROUP BY 1, 2)
SELECT m.plant, m.month, generated_mwh, curtailed_mwh, coordinated_mwh,
       CASE WHEN generated_mwh + curtailed_mwh > 0 THEN curtailed_mwh / (generated_mwh + curtailed_mwh) END
         AS curtailed_share,
       coalesce(compared_hours, 0) AS compared_hours, bias, mean_abs_deviation
FROM months m LEFT JOIN compared c ON m.plant = c.plant AND m.month = c.month"""

# Every hour between first and last reading, less those with a row, grouped into unbroken stretches.
MISSING_HOURS_SQL = WITH_SETTLED + """,
expected AS (
  SELECT feed, plant, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
  FROM settled WHERE feed <> 'reductions' GROUP BY feed, plant),
missing AS (SELECT feed, plant, hour FROM expected EXCEPT SELECT feed, plant, hour FROM settled),
stretches AS (
  SELECT *, hour - to_hours(row_number() OVER (PARTITION BY feed, plant ORDER BY hour)) AS stretch FROM missing)
SELECT feed, plant, min(hour) AS gap_start, max(hour) AS gap_end, count(*) AS hours
FROM stretches GROUP BY feed, plant, stretch"""

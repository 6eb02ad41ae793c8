"""Reference SQL (DuckDB dialect) for the plant dimension and the reports on the whole grid."""

from gridcube.plans.country_sql import COUNTRY_YEAR_PANEL_SQL
from gridcube.plans.settled_sql import WITH_SETTLED

_WITH_PLANTS = WITH_SETTLED + """,
named AS (
  SELECT lower(regexp_replace(Nombre, '[^a-zA-Z0-9]', '', 'g')) AS plant, Nombre AS name, resource
  FROM (SELECT Nombre, resource FROM plant_real UNION ALL SELECT Nombre, resource FROM plant_reductions
        UNION ALL SELECT Nombre, resource FROM plant_coordinated) WHERE Nombre IS NOT NULL),
names AS (
  SELECT plant, name FROM (SELECT plant, name, count(*) AS n FROM named GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY plant ORDER BY contains(name, chr(65533)), n DESC, name) = 1),
resources AS (
  SELECT plant, resource FROM (SELECT plant, resource, count(*) AS n FROM named GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY plant ORDER BY resource IS NULL, n DESC, resource) = 1)"""

DIMENSION_PLANT_SQL = _WITH_PLANTS + """
SELECT plant, name, resource, min(hour) AS first_hour, max(hour) AS last_hour, max(value) AS peak_mwh,
       CASE WHEN max(value) > 0 THEN avg(value) / max(value) END AS load_factor
FROM names JOIN resources USING (plant) LEFT JOIN (FROM settled WHERE feed = 'real') USING (plant)
GROUP BY plant, name, resource"""

GRID_HOUR_BALANCE_SQL = _WITH_PLANTS + """,
compared AS (
  SELECT plant, hour, r.value AS real_value, c.value AS coordinated_value
  FROM (FROM settled WHERE feed = 'real') r JOIN (FROM settled WHERE feed = 'coordinated') c USING (plant, hour)),
compared_sums AS (
  SELECT resource, hour, count(*) AS n, sum(real_value) AS r, sum(coordinated_value) AS c
  FROM compared JOIN resources USING (plant) GROUP BY ALL),
sums AS (
  SELECT resource, hour, sum(value) FILTER (feed = 'real') AS generated_mwh,
         sum(value) FILTER (feed = 'reductions') AS curtailed_mwh,
         sum(value) FILTER (feed = 'coordinated') AS coordinated_mwh, count(*) FILTER (feed = 'real') AS plants
  FROM settled JOIN resources USING (plant) GROUP BY ALL)
SELECT sums.*, coalesce(n, 0) AS compared_plants, r AS compared_real_mwh, c AS compared_coordinated_mwh
FROM sums LEFT JOIN compared_sums USING (resource, hour)"""

# An episode starts at a curtailed hour without a curtailed hour before it and lasts until the next start.
CURTAILMENT_EPISODES_SQL = WITH_SETTLED + """,
curtailed AS (SELECT plant, hour, value FROM settled WHERE feed = 'reductions' AND value > 1e-9),
starts AS (
  SELECT plant, hour AS episode_start FROM curtailed c WHERE NOT EXISTS (
    SELECT 1 FROM curtailed p WHERE p.plant = c.plant AND p.hour = c.hour - INTERVAL 1 HOUR))
SELECT c.plant, episode_start, max(c.hour) AS episode_end, count(*) AS hours, sum(c.value) AS curtailed_mwh,
       max(c.value) AS peak_mwh, sum(r.value) AS generated_mwh
FROM curtailed c ASOF JOIN starts s ON s.plant = c.plant AND s.episode_start <= c.hour
LEFT JOIN (FROM settled WHERE feed = 'real') r ON r.plant = c.plant AND r.hour = c.hour
GROUP BY c.plant, episode_start"""

NATIONAL_COVERAGE_SQL = _WITH_PLANTS + f""",
panel AS ({COUNTRY_YEAR_PANEL_SQL}),
national AS (
  SELECT 'solar' AS resource, year, electricity_from_solar AS national_twh FROM panel WHERE entity = 'chile'
  UNION ALL SELECT 'eolic', year, electricity_from_wind FROM panel WHERE entity = 'chile'),
output AS (
  SELECT resource, CAST(year(hour) AS INT) AS year, sum(value) / 1e6 AS plant_twh, count(DISTINCT hour) AS hours
  FROM settled JOIN resources USING (plant) WHERE feed = 'real' GROUP BY ALL)
SELECT resource, year, plant_twh, hours, national_twh,
       CASE WHEN national_twh > 0 THEN plant_twh / national_twh END AS coverage
FROM output LEFT JOIN national USING (resource, year)"""

# The settled hours are worked out anew for every delivery month, from all rows delivered until then.
MONTH_REVISIONS_SQL = WITH_SETTLED.split("units AS")[0] + """
usable AS (
  SELECT *, CAST(date_trunc('month', hour) AS DATE) AS reading_month,
         CAST(date_trunc('month', modification_date AT TIME ZONE 'UTC') AS DATE) AS delivered
  FROM readings WHERE plant IS NOT NULL AND time IS NOT NULL AND value IS NOT NULL),
deliveries AS (SELECT DISTINCT feed, reading_month, delivered AS delivery_month FROM usable),
units AS (
  SELECT feed, reading_month, delivery_month, plant, hour, time, file_path, value, max(modification_date) AS file_time
  FROM usable JOIN deliveries USING (feed, reading_month) WHERE delivered <= delivery_month GROUP BY ALL),
files AS (
  SELECT feed, reading_month, delivery_month, plant, hour, time, file_path, count(*) AS n, sum(value) AS total,
         max(file_time) AS file_time FROM units GROUP BY ALL),
chosen AS (
  FROM files QUALIFY row_number() OVER (PARTITION BY feed, delivery_month, plant, time
    ORDER BY n DESC, file_time DESC, file_path DESC) = 1)
SELECT feed, reading_month, delivery_month, sum(total) AS energy_mwh, count(DISTINCT (plant, hour)) AS plant_hours
FROM chosen GROUP BY feed, reading_month, delivery_month"""

"""Reference SQL (DuckDB dialect) for the plant reports, over views named like the feed tables."""

from gridcube.plans.plant_sql import _NAME, _REAL_HOUR, _TRUNC_HOUR, _VALUE, _with_hubs, _with_satellite

_FEEDS = {"real": ("plant_real", _REAL_HOUR), "reductions": ("plant_reductions", _TRUNC_HOUR),
          "coordinated": ("plant_coordinated", _TRUNC_HOUR)}

VALOR_PARSE_SQL = f"""
WITH v AS (SELECT valor FROM plant_real UNION ALL SELECT valor FROM plant_reductions
           UNION ALL SELECT valor FROM plant_coordinated)
SELECT valor, {_VALUE} AS value, count(*) AS rows FROM v GROUP BY valor"""

PLANT_NAME_FORMS_SQL = f"""
WITH n AS (SELECT Nombre, 'real' AS feed FROM plant_real UNION ALL SELECT Nombre, 'reductions' FROM plant_reductions
           UNION ALL SELECT Nombre, 'coordinated' FROM plant_coordinated)
SELECT Nombre AS nombre, sha256(Nombre) AS hash_key, {_NAME} AS name_f2,
       translate(upper(Nombre), 'Ñ�', 'NN') AS name_x2,
       CAST(count(DISTINCT feed) AS INTEGER) AS feeds, count(*) AS rows
FROM n WHERE Nombre IS NOT NULL GROUP BY Nombre"""

PLANT_NAME_COLLISIONS_SQL = f"""
WITH forms AS ({PLANT_NAME_FORMS_SQL})
SELECT replace(name_x2, ' ', '') AS folded, count(DISTINCT name_f2) AS plant_names,
       count(DISTINCT nombre) AS spellings, sum(rows) AS rows
FROM forms GROUP BY 1 HAVING count(DISTINCT name_f2) > 1"""

_ALL_TABLES = ["plant_real", "plant_reductions", "plant_coordinated", "country_hydropower", "country_consumption",
               "country_solar_capacity", "country_production", "country_renewable_share"]

REPEATED_ROWS_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (SELECT '{t}' AS table_name, file_path, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t} d WHERE d.file_path = o.file_path)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t} d WHERE d.file_path = o.file_path)) AS repeated_rows
FROM {t} o GROUP BY file_path) WHERE repeated_rows > 0""" for t in _ALL_TABLES)

TABLE_PREVIEW_SQL = """
SELECT * FROM plant_real
ORDER BY Nombre NULLS FIRST, Fecha NULLS FIRST, Hora NULLS FIRST, valor NULLS FIRST,
         modification_date NULLS FIRST, file_path NULLS FIRST, resource NULLS FIRST
LIMIT 5"""

LATE_ARRIVAL_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{feed}' AS feed, resource, CAST(date_trunc('month', h) AS DATE) AS reading_month, count(*) AS rows,
       count(*) FILTER (WHERE lag > 40 * 86400) AS late_rows, CAST(floor(max(lag) / 3600) AS BIGINT) AS max_lag_hours
FROM (SELECT resource, {hour} AS h,
             epoch(modification_date) - epoch(CAST({hour} AS TIMESTAMP) AT TIME ZONE 'UTC') AS lag FROM {table})
WHERE h IS NOT NULL GROUP BY 1, 2, 3""" for feed, (table, hour) in _FEEDS.items())

LATE_ARRIVAL_BY_FILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{feed}' AS feed, file_path, count(h) AS rows, count(*) FILTER (WHERE lag > 40 * 86400) AS late_rows,
       min(h) FILTER (WHERE lag > 40 * 86400) AS oldest_late_hour
FROM (SELECT file_path, {hour} AS h,
             epoch(modification_date) - epoch(CAST({hour} AS TIMESTAMP) AT TIME ZONE 'UTC') AS lag FROM {table})
GROUP BY 1, 2""" for feed, (table, hour) in _FEEDS.items())

PLANT_QUARANTINE_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (SELECT '{feed}' AS feed, Nombre, valor, file_path,
  CASE WHEN Nombre IS NULL THEN 'null_name' WHEN ({hour}) IS NULL THEN 'bad_hour'
       WHEN valor IS NOT NULL AND ({_VALUE}) IS NULL THEN 'bad_value' WHEN valor IS NULL THEN 'null_value' END AS reason
  FROM {table}) WHERE reason IS NOT NULL""" for feed, (table, hour) in _FEEDS.items())

PLANT_RULE_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{feed}' AS feed, rule, rows_in, failed, rows_in - failed AS passed FROM (
  SELECT 'valid_planta_name' AS rule, count(*) AS rows_in, count(*) FILTER (WHERE Nombre IS NULL) AS failed FROM {table}
  UNION ALL
  SELECT 'valid_hash_key', count(*), count(*) FILTER (WHERE Nombre IS NULL) FROM {table}
  UNION ALL
  SELECT 'recent_load_date', count(*), 0 FROM {table})""" for feed, (table, hour) in _FEEDS.items())

SATELLITE_FANOUT_SQL = _with_satellite() + """
SELECT hash_measure_key, record_date, count(*) AS pairs, count(DISTINCT plant_value) AS real_values,
       count(DISTINCT reduction_value) AS reduction_values, count(DISTINCT coordinated_value) AS coordinated_values
FROM satellite WHERE record_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

FEED_COVERAGE_SQL = _with_hubs("hourly") + """,
tagged AS (SELECT DISTINCT plant_name, value_date, 'r' AS f FROM hub_real
           UNION SELECT DISTINCT plant_name, value_date, 'd' FROM hub_reductions
           UNION SELECT DISTINCT plant_name, value_date, 'c' FROM hub_coordinated),
per_hour AS (SELECT plant_name, value_date, bool_or(f = 'r') AS r, bool_or(f = 'd') AS d, bool_or(f = 'c') AS c
             FROM tagged GROUP BY 1, 2)
SELECT plant_name,
       count(*) FILTER (WHERE value_date IS NOT NULL AND r) AS hours_real,
       count(*) FILTER (WHERE value_date IS NOT NULL AND d) AS hours_reductions,
       count(*) FILTER (WHERE value_date IS NOT NULL AND c) AS hours_coordinated,
       count(*) FILTER (WHERE value_date IS NOT NULL AND r AND d AND c) AS hours_all,
       min(value_date) AS first_hour, max(value_date) AS last_hour
FROM per_hour GROUP BY plant_name"""

CORRECTION_REPORT_SQL = _with_hubs("hourly") + ",\n" + ",\n".join(
    f"ft_{feed} AS (SELECT file_path, max(modification_date) AS ft FROM {table} GROUP BY 1)"
    for feed, (table, _) in _FEEDS.items()) + ",\ntimed AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, h.*, t.ft FROM {hub} h LEFT JOIN ft_{feed} t ON t.file_path = h.record_source"
    for feed, hub in (("real", "hub_real"), ("reductions", "hub_reductions"),
                      ("coordinated", "hub_coordinated"))) + """)
SELECT feed, plant_name, value_date, count(DISTINCT record_source) AS files, count(DISTINCT value) AS distinct_values,
       arg_min(value, (ft, record_source, value)) FILTER (WHERE value IS NOT NULL) AS first_value,
       arg_max(value, (ft, record_source, value)) FILTER (WHERE value IS NOT NULL) AS last_value
FROM timed WHERE value_date IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT value) >= 2"""

FILE_INVENTORY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{feed}' AS feed, o.file_path, max(resource) AS resource, max(modification_date) AS modification_date,
       count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} d WHERE d.file_path = o.file_path)) AS repeated_rows,
       count(*) FILTER (WHERE ({_VALUE}) IS NULL) AS bad_values, min({hour}) AS first_hour, max({hour}) AS last_hour
FROM {table} o GROUP BY o.file_path""" for feed, (table, hour) in _FEEDS.items())

"""Reference SQL (DuckDB dialect) for the landing-file jobs and for the jobs that combine landing
rows with the stored feed tables (daily refreshes and merges), over views named like the tables.

The landing parse is spelled out independently of the Spark code: lines are split at LF, a CR
before it and a leading byte-order mark are dropped, fields bind by header name; country
fields are matched as quoted or plain fields followed by a comma.
"""

from gridcube.plans.country_sql import with_facts
from gridcube.plans.plant_sql import (
    _MONTH,
    _REAL_HOUR,
    _TRUNC_HOUR,
    ROLLUP_MONTHLY_SQL,
    _clean,
    _deviation,
    _hourly_hub,
    _name_hub,
    _rollup,
)

DELIVERY_TIME_SQL = "TIMESTAMPTZ '2025-09-02 00:00:00+00'"
BOM = "\ufeff"

_PLANT_FILES = ("SELECT * FROM landing_files "
                "WHERE regexp_matches(file_path, '/(solar|eolic)/(real|reducciones|coor)/[^/]*$')")
_COUNTRY_FILES = ("SELECT * FROM landing_files WHERE regexp_extract(file_path, '([^/]*)/[^/]*$', 1) IN "
                  "('hydropower_consumption', 'renewable_energy_consumption', 'installed_solar', "
                  "'modern_renewable_prod', 'share_electricity_renewable')")


def _plant_split(x: str) -> str:
    return f"string_split({x}, ';')"


def _country_split(x: str) -> str:
    return (f"list_transform(regexp_extract_all({x} || ',', '(\"(?:[^\"]|\"\")*\"|[^\",]*),', 1), "
            "lambda f: CASE WHEN length(f) >= 2 AND f LIKE '\"%\"' THEN replace(f[2:-2], '\"\"', '\"') ELSE f END)")


def _lines(files: str, split) -> str:
    header = f"regexp_replace(regexp_replace(split_part(content, chr(10), 1), '\\r$', ''), '^{BOM}', '')"
    line = (f"CASE WHEN line_number = 1 THEN regexp_replace(regexp_replace(raw, '\\r$', ''), '^{BOM}', '') "
            "ELSE regexp_replace(raw, '\\r$', '') END")
    return f"""
    SELECT file_path, modification_date, header, line_number, line, {split('line')} AS fields FROM (
      SELECT file_path, modification_date, header, line_number, {line} AS line FROM (
        SELECT file_path, modification_date, {split(header)} AS header,
               unnest(range(1, len(string_split(content, chr(10))) + 1)) AS line_number,
               unnest(string_split(content, chr(10))) AS raw
        FROM ({files})))"""


def _field(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


_DATE_TIME = ("CASE WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
              "THEN try_strptime({v}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END")

_PLANT_ROWS = f"""
SELECT {_field('Nombre')} AS Nombre, {_DATE_TIME.format(v=_field('Fecha'))} AS Fecha,
       TRY_CAST({_field('Hora')} AS INTEGER) AS Hora, {_field('valor')} AS valor, {_field('Barra')} AS Barra,
       CASE regexp_extract(file_path, '/(real|reducciones|coor)/[^/]*$', 1)
            WHEN 'real' THEN 'real' WHEN 'reducciones' THEN 'reductions' ELSE 'coordinated' END AS feed,
       regexp_extract(file_path, '/(solar|eolic)/(real|reducciones|coor)/[^/]*$', 1) AS resource,
       modification_date, file_path
FROM ({_lines(_PLANT_FILES, _plant_split)}) WHERE line_number > 1 AND line <> ''"""

_MEASURES = ["Electricity_from_hydro", "Geo_Biomass_Other", "Solar_Generation", "Wind_Generation",
             "Hydro_Generation", "Solar_Capacity", "Electricity_from_wind", "Electricity_from_solar",
             "Other_renewables_including_bioenergy", "Renewables"]

_COUNTRY_ROWS = f"""
SELECT regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS feed, {_field('Entity')} AS Entity,
       {_field('Code')} AS Code, TRY_CAST({_field('Year')} AS INTEGER) AS Year,
       {', '.join(f"TRY_CAST({_field(m)} AS DOUBLE) AS {m}" for m in _MEASURES)},
       {_field('Source_note')} AS Source_note, modification_date, file_path
FROM ({_lines(_COUNTRY_FILES, _country_split)}) WHERE line_number > 1 AND line <> ''"""

PLANT_BRONZE_INGEST_SQL = _PLANT_ROWS
COUNTRY_BRONZE_INGEST_SQL = _COUNTRY_ROWS

LANDING_BAD_LINES_SQL = f"""
SELECT file_path, line_number, CAST(len(header) AS INTEGER) AS expected_fields,
       CAST(len(fields) AS INTEGER) AS found_fields, line
FROM ({_lines(_PLANT_FILES, _plant_split)} UNION ALL {_lines(_COUNTRY_FILES, _country_split)})
WHERE line_number > 1 AND line <> '' AND len(header) <> len(fields)"""

LANDING_HEADER_DRIFT_SQL = f"""
WITH heads AS (
  SELECT file_path, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, modification_date, header
  FROM ({_lines(_PLANT_FILES, _plant_split)} UNION ALL {_lines(_COUNTRY_FILES, _country_split)})
  WHERE line_number = 1),
base AS (SELECT folder, arg_min(header, (modification_date, file_path)) AS base FROM heads GROUP BY folder)
SELECT h.file_path, h.folder, h.header,
       list_filter(h.header, lambda x: NOT list_contains(b.base, x)) AS added,
       list_filter(b.base, lambda x: NOT list_contains(h.header, x)) AS missing,
       list_filter(h.header, lambda x: list_contains(b.base, x))
         <> list_filter(b.base, lambda x: list_contains(h.header, x)) AS reordered
FROM heads h JOIN base b ON b.folder = h.folder"""

# Feed tables with the landing rows of their feed appended.
_PLANT_APPENDED = f"""WITH landing_plant AS ({_PLANT_ROWS}),
plant_real_all AS (
  SELECT Nombre, Fecha, Hora, valor, modification_date, file_path, resource FROM plant_real
  UNION ALL SELECT Nombre, CAST(Fecha AS DATE), Hora, valor, modification_date, file_path, resource
  FROM landing_plant WHERE feed = 'real'),
plant_reductions_all AS (
  SELECT Nombre, Fecha, valor, modification_date, file_path, resource FROM plant_reductions
  UNION ALL SELECT Nombre, Fecha, valor, modification_date, file_path, resource
  FROM landing_plant WHERE feed = 'reductions'),
plant_coordinated_all AS (
  SELECT Nombre, Fecha, valor, modification_date, file_path, resource FROM plant_coordinated
  UNION ALL SELECT Nombre, Fecha, valor, modification_date, file_path, resource
  FROM landing_plant WHERE feed = 'coordinated'),"""

PLANT_DAILY_REFRESH_SQL = _deviation("name", _PLANT_APPENDED,
                                     ("plant_real_all", "plant_reductions_all", "plant_coordinated_all"))

_COUNTRY_TABLE_COLUMNS = {
    "country_hydropower": ("hydropower_consumption", ["Electricity_from_hydro"]),
    "country_consumption": ("renewable_energy_consumption",
                            ["Geo_Biomass_Other", "Solar_Generation", "Wind_Generation", "Hydro_Generation"]),
    "country_solar_capacity": ("installed_solar", ["Solar_Capacity"]),
    "country_production": ("modern_renewable_prod", ["Electricity_from_wind", "Electricity_from_hydro",
                                                     "Electricity_from_solar",
                                                     "Other_renewables_including_bioenergy"]),
    "country_renewable_share": ("share_electricity_renewable", ["Renewables"]),
}

_COUNTRY_APPENDED = "WITH landing_country AS (" + _COUNTRY_ROWS + "),\n" + ",\n".join(
    f"""{t}_all AS (
  SELECT Entity, Code, Year, {', '.join(cols)}, modification_date, file_path FROM {t}
  UNION ALL SELECT Entity, Code, Year, {', '.join(cols)}, modification_date, file_path
  FROM landing_country WHERE feed = '{folder}')""" for t, (folder, cols) in _COUNTRY_TABLE_COLUMNS.items()) + ","

COUNTRY_DAILY_REFRESH_SQL = with_facts(_COUNTRY_APPENDED, "_all") + """
SELECT c.year, c.renewables - l.renewables AS chile_vs_latam, c.renewables - w.renewables AS chile_vs_world
FROM fact_production c JOIN fact_production l ON c.year = l.year JOIN fact_production w ON c.year = w.year
WHERE c.hash_key = sha1('chile') AND l.hash_key = sha1('southamerica') AND w.hash_key = sha1('world')"""

_HUB_COLS = "hash_key, plant_name, value_date, value, load_date, record_source, resource"


def _merge(feed: str, hub: str) -> str:
    table = f"plant_{feed}"
    hour = _REAL_HOUR if feed == "real" else _TRUNC_HOUR
    fecha = "CAST(Fecha AS DATE)" if feed == "real" else "Fecha"
    hora = "Hora, " if feed == "real" else ""
    build = _hourly_hub if hub == "hourly" else _name_hub
    keys = (["hash_key", "plant_name", "record_source", "value_date"] if hub == "hourly" else ["hash_key"])
    same = " AND ".join(f"n.{k} IS NOT DISTINCT FROM s.{k}" for k in keys)
    delivered = _clean("delivered", hour).replace("TIMESTAMPTZ '2025-09-01 00:00:00+00'", DELIVERY_TIME_SQL)
    return f"""
WITH landing_plant AS ({_PLANT_ROWS}),
delivered AS (SELECT Nombre, {fecha} AS Fecha, {hora}valor, modification_date, file_path, resource
              FROM landing_plant WHERE feed = '{feed}'),
stored_clean AS ({_clean(table, hour)}),
stored AS ({build('stored_clean')}),
new_clean AS ({delivered}),
new_rows AS ({build('new_clean')})
SELECT {_HUB_COLS} FROM stored s WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE {same})
UNION ALL SELECT {_HUB_COLS} FROM new_rows"""


HUB_REAL_MERGE_SQL = _merge("real", "hourly")
HUB_REDUCTIONS_MERGE_SQL = _merge("reductions", "hourly")
HUB_COORDINATED_MERGE_SQL = _merge("coordinated", "name")

DIMENSION_COUNTRY_MERGE_SQL = with_facts() + f""",
landing_country AS ({_COUNTRY_ROWS}),
new_keys AS (
  SELECT DISTINCT lower(regexp_replace(Entity, '[^a-zA-Z0-9]', '', 'g')) AS entity FROM landing_country)
SELECT hash_key, entity FROM dim
UNION ALL
SELECT sha1(entity), entity FROM new_keys
WHERE entity IS NOT NULL AND NOT regexp_matches(entity, '[0-9]') AND entity NOT IN (SELECT entity FROM dim)"""

DAILY_FULL_EXECUTION_SQL = f"""
SELECT 'country' AS job, 'benchmark_gap' AS table_name, count(*) AS rows FROM ({COUNTRY_DAILY_REFRESH_SQL})
UNION ALL
SELECT 'plant', 'deviation', count(*) FROM ({PLANT_DAILY_REFRESH_SQL})"""

DELIVERY_PREVIEW_SQL = f"""
WITH old AS ({ROLLUP_MONTHLY_SQL}),
new AS ({_rollup(_MONTH, False, "name", _PLANT_APPENDED,
                 ("plant_real_all", "plant_reductions_all", "plant_coordinated_all"))}),
both_sides AS (
  SELECT hash_measure_key, date_,
         CASE WHEN old.avg_real IS NULL THEN 'new' WHEN new.avg_real IS NULL THEN 'removed' ELSE 'changed' END AS change,
         old.avg_real AS old_avg_real, new.avg_real AS new_avg_real,
         old.avg_reductions AS old_avg_reductions, new.avg_reductions AS new_avg_reductions,
         old.avg_coordinated AS old_avg_coordinated, new.avg_coordinated AS new_avg_coordinated
  FROM old FULL OUTER JOIN new USING (hash_measure_key, date_))
SELECT * FROM both_sides WHERE change <> 'changed' OR abs(new_avg_real - old_avg_real) >= 0.01
  OR abs(new_avg_reductions - old_avg_reductions) >= 0.01 OR abs(new_avg_coordinated - old_avg_coordinated) >= 0.01"""

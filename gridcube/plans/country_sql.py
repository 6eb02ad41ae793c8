"""Reference SQL (DuckDB dialect) for the country tables and reports, over views named like the
feed tables. Each statement spells out the report's definition directly."""

_KEY = "lower(regexp_replace({c}, '[^a-zA-Z0-9]', '', 'g'))"
_FEEDS = ["country_hydropower", "country_consumption", "country_solar_capacity", "country_production",
          "country_renewable_share"]


def _keyed(table: str, cols: str) -> str:
    return f"SELECT {_KEY.format(c='Entity')} AS entity, Year, {cols} FROM {table}"


def with_facts(prefix: str = "", suffix: str = "") -> str:
    """CTEs ``dim``, ``fact_production`` and ``fact_consumption`` over the feed tables (named
    ``<table><suffix>``), after the CTEs in ``prefix`` (which then ends with a comma)."""
    t = {name: name + suffix for name in _FEEDS}
    return f"""
{prefix or 'WITH'} keys AS (
  {' UNION '.join(f"SELECT {_KEY.format(c='Entity')} AS entity FROM {t[n]}" for n in _FEEDS)}),
dim AS (SELECT sha1(entity) AS hash_key, entity FROM keys
        WHERE entity IS NOT NULL AND NOT regexp_matches(entity, '[0-9]')),
s AS ({_keyed(t['country_solar_capacity'], 'Solar_Capacity')}),
p AS ({_keyed(t['country_production'],
              'Electricity_from_wind, Electricity_from_hydro, Electricity_from_solar, '
              'Other_renewables_including_bioenergy')}),
r AS ({_keyed(t['country_renewable_share'], 'Renewables')}),
c AS ({_keyed(t['country_consumption'], 'Geo_Biomass_Other, Solar_Generation, Wind_Generation, Hydro_Generation')}),
h AS ({_keyed(t['country_hydropower'], 'Electricity_from_hydro')}),
fact_production AS (
  SELECT dim.hash_key, CAST(s.Year AS SMALLINT) AS year, sha1(dim.entity || '|' || CAST(s.Year AS VARCHAR)) AS diff_hash,
         s.Solar_Capacity AS solar_capacity, p.Electricity_from_wind AS electricity_from_wind,
         p.Electricity_from_hydro AS electricity_from_hydro, p.Electricity_from_solar AS electricity_from_solar,
         p.Other_renewables_including_bioenergy AS other_renewables_including_bioenergy, r.Renewables AS renewables
  FROM dim JOIN s ON s.entity = dim.entity
           JOIN p ON p.entity = dim.entity AND p.Year = s.Year
           JOIN r ON r.entity = dim.entity AND r.Year = s.Year
  WHERE s.Year < 2100),
fact_consumption AS (
  SELECT dim.hash_key, CAST(c.Year AS SMALLINT) AS year, sha1(dim.entity || '|' || CAST(c.Year AS VARCHAR)) AS diff_hash,
         h.Electricity_from_hydro AS electricity_from_hydro, c.Geo_Biomass_Other AS geo_biomass_other,
         c.Solar_Generation AS solar_generation, c.Wind_Generation AS wind_generation,
         c.Hydro_Generation AS hydro_generation
  FROM dim JOIN c ON c.entity = dim.entity
           JOIN h ON h.entity = dim.entity AND h.Year = c.Year
  WHERE c.Year < 2100)"""


_WITH_FACTS = with_facts()

_PROD = ["solar_capacity", "electricity_from_wind", "electricity_from_hydro", "electricity_from_solar",
         "other_renewables_including_bioenergy", "renewables"]
_CONS = ["electricity_from_hydro", "geo_biomass_other", "solar_generation", "wind_generation", "hydro_generation"]


def _yoy(table: str, measures: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ["year", "diff_hash", *measures])
    window = f"(PARTITION BY hash_key ORDER BY {order})"
    cols = ", ".join(f"{m} - lag({m}) OVER {window} AS increase_{m}" for m in measures)
    return f"SELECT hash_key, year, {cols} FROM {table}"


DIMENSION_COUNTRY_SQL = _WITH_FACTS + "\nSELECT hash_key, entity FROM dim"
FACT_PRODUCTION_SQL = _WITH_FACTS + "\nSELECT * FROM fact_production"
FACT_CONSUMPTION_SQL = _WITH_FACTS + "\nSELECT * FROM fact_consumption"
YOY_PRODUCTION_SQL = _WITH_FACTS + "\n" + _yoy("fact_production", _PROD)
YOY_CONSUMPTION_SQL = _WITH_FACTS + "\n" + _yoy("fact_consumption", _CONS)

BENCHMARK_GAP_SQL = _WITH_FACTS + """
SELECT c.year, c.renewables - l.renewables AS chile_vs_latam, c.renewables - w.renewables AS chile_vs_world
FROM fact_production c JOIN fact_production l ON c.year = l.year JOIN fact_production w ON c.year = w.year
WHERE c.hash_key = sha1('chile') AND l.hash_key = sha1('southamerica') AND w.hash_key = sha1('world')"""

BENCHMARK_GAP_ALL_SQL = _WITH_FACTS + """
SELECT f.hash_key, dim.entity, f.year, f.renewables - l.renewables AS vs_south_america,
       f.renewables - w.renewables AS vs_world
FROM fact_production f JOIN dim ON dim.hash_key = f.hash_key
  JOIN fact_production l ON f.year = l.year JOIN fact_production w ON f.year = w.year
WHERE l.hash_key = sha1('southamerica') AND w.hash_key = sha1('world')"""

ENTITY_SERIES_SQL = _WITH_FACTS + """
SELECT hash_key, year, renewables FROM fact_production WHERE hash_key = sha1('chile')"""

COUNTRY_YEAR_GAPS_SQL = _WITH_FACTS + """,
years AS (SELECT DISTINCT 'consumption' AS fact, hash_key, year FROM fact_consumption
          UNION SELECT DISTINCT 'production', hash_key, year FROM fact_production)
SELECT y.fact, y.hash_key, dim.entity, min(y.year) AS first_year, max(y.year) AS last_year,
       CAST(count(*) AS INTEGER) AS years,
       CAST(max(y.year) - min(y.year) + 1 - count(*) AS INTEGER) AS missing_years
FROM years y LEFT JOIN dim ON dim.hash_key = y.hash_key
GROUP BY y.fact, y.hash_key, dim.entity"""

ENTITY_SPELLINGS_SQL = f"""
WITH raw AS (
  {' UNION ALL '.join(f"SELECT Entity, '{t}' AS feed FROM {t} WHERE Entity IS NOT NULL" for t in _FEEDS)})
SELECT {_KEY.format(c='Entity')} AS match_key, count(DISTINCT Entity) AS spellings,
       CAST(count(DISTINCT feed) AS INTEGER) AS feeds, count(*) AS rows,
       regexp_matches({_KEY.format(c='Entity')}, '[0-9]') AS has_digit
FROM raw GROUP BY 1"""

COUNTRY_RULE_REPORT_SQL = _WITH_FACTS + f""",
unchecked_production AS (
  SELECT s.Year FROM dim JOIN s ON s.entity = dim.entity
    JOIN p ON p.entity = dim.entity AND p.Year = s.Year JOIN r ON r.entity = dim.entity AND r.Year = s.Year),
unchecked_consumption AS (
  SELECT c.Year FROM dim JOIN c ON c.entity = dim.entity JOIN h ON h.entity = dim.entity AND h.Year = c.Year),
counts AS (
  SELECT 'silver_dim_country' AS dataset, 'valid_values' AS rule, count(*) AS rows_in,
         count(*) FILTER (WHERE entity IS NULL OR regexp_matches(entity, '[0-9]')) AS failed FROM keys
  UNION ALL
  SELECT 'silver_fact_energy_consumption', 'valid_year', count(*), count(*) FILTER (WHERE NOT (Year < 2100))
  FROM unchecked_consumption
  UNION ALL
  SELECT 'silver_fact_energy_production', 'valid_year', count(*), count(*) FILTER (WHERE NOT (Year < 2100))
  FROM unchecked_production)
SELECT dataset, rule, rows_in, failed, rows_in - failed AS passed FROM counts"""

_NULL_CHECKED = {
    "plant_real": ["Nombre", "Fecha", "Hora", "valor"],
    "plant_reductions": ["Nombre", "Fecha", "valor"],
    "plant_coordinated": ["Nombre", "Fecha", "valor"],
    **{t: ["Entity", "Year"] for t in _FEEDS},
}

NULL_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM {t} WHERE {c} IS NULL) AS nulls"
    for t, cols in _NULL_CHECKED.items() for c in cols)

FACT_DUPLICATE_KEYS_SQL = _WITH_FACTS + """,
both_facts AS (
  SELECT 'consumption' AS fact, hash_key, year, count(*) AS copies,
         count(DISTINCT (diff_hash, electricity_from_hydro, geo_biomass_other, solar_generation, wind_generation,
                         hydro_generation)) AS distinct_rows
  FROM fact_consumption GROUP BY hash_key, year
  UNION ALL
  SELECT 'production', hash_key, year, count(*),
         count(DISTINCT (diff_hash, solar_capacity, electricity_from_wind, electricity_from_hydro,
                         electricity_from_solar, other_renewables_including_bioenergy, renewables))
  FROM fact_production GROUP BY hash_key, year)
SELECT * FROM both_facts WHERE copies > 1"""

UNMATCHED_ENTITIES_SQL = _WITH_FACTS + ",\nraw AS (\n  " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, Entity AS entity_raw, count(*) AS rows FROM {t} GROUP BY Entity" for t in _FEEDS) + f""")
SELECT table_name, entity_raw, {_KEY.format(c='entity_raw')} AS match_key, rows,
       CASE WHEN entity_raw IS NULL THEN 'null' ELSE 'digit' END AS reason
FROM raw WHERE {_KEY.format(c='entity_raw')} IS NULL
   OR {_KEY.format(c='entity_raw')} NOT IN (SELECT entity FROM dim)"""

GOLD_ORPHAN_KEYS_SQL = _WITH_FACTS + """
SELECT 'gold_increase_consumption' AS table_name, hash_key, count(*) AS rows FROM fact_consumption
WHERE hash_key IS NULL OR hash_key NOT IN (SELECT hash_key FROM dim) GROUP BY hash_key
UNION ALL
SELECT 'gold_increase_production', hash_key, count(*) FROM fact_production
WHERE hash_key IS NULL OR hash_key NOT IN (SELECT hash_key FROM dim) GROUP BY hash_key"""


def _latest(table: str, columns: dict[str, str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["modification_date", "file_path", *columns])
    return f"""(
  SELECT {_KEY.format(c='Entity')} AS entity, Year AS year,
         {', '.join(f'{c} AS {out}' for c, out in columns.items())}
  FROM {table} WHERE Year < 2100
  QUALIFY row_number() OVER (PARTITION BY {_KEY.format(c='Entity')}, Year ORDER BY {order}) = 1)"""


_PANEL_COLUMNS = {
    "country_hydropower": {"Electricity_from_hydro": "hydropower_consumption"},
    "country_consumption": {c: c.lower() for c in [
        "Geo_Biomass_Other", "Solar_Generation", "Wind_Generation", "Hydro_Generation"]},
    "country_solar_capacity": {"Solar_Capacity": "solar_capacity"},
    "country_production": {c: c.lower() for c in [
        "Electricity_from_wind", "Electricity_from_hydro", "Electricity_from_solar",
        "Other_renewables_including_bioenergy"]},
    "country_renewable_share": {"Renewables": "renewables"},
}

COUNTRY_YEAR_PANEL_SQL = with_facts() + f""",
years AS ({' UNION '.join(f"SELECT {_KEY.format(c='Entity')} AS entity, Year AS year FROM {t} WHERE Year < 2100"
                          for t in _PANEL_COLUMNS)})
SELECT dim.hash_key, dim.entity, CAST(years.year AS SMALLINT) AS year,
       {', '.join(out for columns in _PANEL_COLUMNS.values() for out in columns.values())}
FROM years JOIN dim ON dim.entity = years.entity
""" + "\n".join(f"LEFT JOIN {_latest(t, columns)} {t}_latest ON {t}_latest.entity = years.entity "
                f"AND {t}_latest.year = years.year" for t, columns in _PANEL_COLUMNS.items())

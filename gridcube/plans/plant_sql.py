"""Reference SQL (DuckDB dialect) for the plant reports, over views named like the feed tables.

Each statement states the definition of one report plainly, without the plan choices of the
Spark code (for instance, the satellite here keeps every hub row and removes identical rows
at the end), so comparing the two checks those choices. The load time is the default
reproducible run time, 2025-09-01 00:00:00 UTC.
"""

RUN_TIME_SQL = "TIMESTAMPTZ '2025-09-01 00:00:00+00'"

# Lenient decimal-comma parse and the hub name form, as SQL expressions over one column.
_VALUE = ("CASE WHEN regexp_full_match(replace(valor, ',', '.'), '-?[0-9]+(\\.[0-9]*)?') "
          "THEN CAST(replace(valor, ',', '.') AS DOUBLE) END")
_NAME = "upper(translate(Nombre, ' Ñ�', '_NN'))"
_ROUND = "round_even(CAST(CAST(CAST({x} AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 20)), 2)::DOUBLE"


def _clean(table: str, hour: str) -> str:
    return f"""
    SELECT sha256(Nombre) AS hash_key, {_NAME} AS plant_name, {hour} AS value_date, {_VALUE} AS value,
           {RUN_TIME_SQL} AS load_date, file_path AS record_source, resource, modification_date
    FROM {table} WHERE Nombre IS NOT NULL"""


_REAL_HOUR = "CASE WHEN Hora BETWEEN 0 AND 24 THEN CAST(CAST(Fecha AS DATE) AS TIMESTAMP) + to_hours(CAST(Hora AS BIGINT)) END"
_TRUNC_HOUR = "date_trunc('hour', Fecha)"


def _hourly_hub(clean: str) -> str:
    return f"""
    SELECT hash_key, plant_name, value_date, max(value) AS value, load_date, record_source, resource
    FROM {clean} GROUP BY hash_key, plant_name, value_date, load_date, record_source, resource"""


def _name_hub(clean: str) -> str:
    return f"""
    SELECT hash_key, plant_name, value_date, value, load_date, record_source, resource FROM (
      SELECT *, row_number() OVER (PARTITION BY hash_key ORDER BY value_date DESC NULLS LAST,
             record_source DESC NULLS LAST, value DESC NULLS LAST, resource DESC, plant_name DESC) AS rn
      FROM {clean}) WHERE rn = 1"""


def _with_hubs(coordinated: str = "name", prefix: str = "", tables: tuple[str, str, str] = (
        "plant_real", "plant_reductions", "plant_coordinated")) -> str:
    coor = _name_hub("coor_clean") if coordinated == "name" else _hourly_hub("coor_clean")
    return f"""
{prefix or 'WITH'} real_clean AS ({_clean(tables[0], _REAL_HOUR)}),
red_clean AS ({_clean(tables[1], _TRUNC_HOUR)}),
coor_clean AS ({_clean(tables[2], _TRUNC_HOUR)}),
hub_real AS ({_hourly_hub('real_clean')}),
hub_reductions AS ({_hourly_hub('red_clean')}),
hub_coordinated AS ({coor})"""


def _with_satellite(coordinated: str = "name", prefix: str = "", tables: tuple[str, str, str] = (
        "plant_real", "plant_reductions", "plant_coordinated")) -> str:
    return _with_hubs(coordinated, prefix, tables) + """,
rd AS (
  SELECT r.plant_name AS rn, r.value_date AS rdt, r.value AS rv,
         d.plant_name AS dn, d.value_date AS ddt, d.value AS dv
  FROM hub_real r FULL OUTER JOIN hub_reductions d
    ON r.plant_name = d.plant_name AND r.value_date = d.value_date),
rdc AS (
  SELECT rn, dn, c.plant_name AS cn, coalesce(rdt, ddt, c.value_date) AS record_date,
         rv, dv, c.value AS cv
  FROM rd FULL OUTER JOIN hub_coordinated c
    ON coalesce(rn, dn) = c.plant_name AND coalesce(rdt, ddt) = c.value_date),
satellite AS (
  SELECT DISTINCT
    sha256(coalesce(rn, '') || coalesce(dn, '') || coalesce(cn, '')) AS hash_measure_key,
    CASE WHEN record_date IS NOT NULL THEN sha256(coalesce(rn, '') || coalesce(dn, '') || coalesce(cn, '')
         || strftime(record_date, '%Y-%m-%d %H:%M:%S')) END AS diff_key,
    rn AS real_name, dn AS reduction_name, cn AS coordinated_name, record_date,
    rv AS plant_value, dv AS reduction_value, cv AS coordinated_value
  FROM rdc)"""


_HUB_SELECT = "SELECT hash_key, plant_name, value_date, value, load_date, record_source, resource FROM {}"

HUB_REAL_SQL = _with_hubs() + "\n" + _HUB_SELECT.format("hub_real")
HUB_REDUCTIONS_SQL = _with_hubs() + "\n" + _HUB_SELECT.format("hub_reductions")
HUB_COORDINATED_SQL = _with_hubs() + "\n" + _HUB_SELECT.format("hub_coordinated")
HUB_COORDINATED_HOURLY_SQL = _with_hubs("hourly") + "\n" + _HUB_SELECT.format("hub_coordinated")

LINK_SOURCES_SQL = _with_hubs() + """,
names AS (
  SELECT plant_name FROM hub_real UNION SELECT plant_name FROM hub_reductions
  UNION SELECT plant_name FROM hub_coordinated),
flags AS (
  SELECT n.plant_name,
    CASE WHEN n.plant_name IN (SELECT plant_name FROM hub_real) THEN n.plant_name END AS plant_key,
    CASE WHEN n.plant_name IN (SELECT plant_name FROM hub_reductions) THEN n.plant_name END AS reductions_key,
    CASE WHEN n.plant_name IN (SELECT plant_name FROM hub_coordinated) THEN n.plant_name END AS coordinated_key
  FROM names n)
SELECT plant_key, reductions_key, coordinated_key, CAST(DATE '2025-09-01' AS DATE) AS record_date,
       sha256(concat_ws('||', coordinated_key, plant_key, reductions_key)) AS hash_key
FROM flags"""

SATELLITE_MEASURES_SQL = _with_satellite() + "\nSELECT * FROM satellite"


def _mean(measure: str) -> str:
    return f"coalesce(CAST(sum(CAST({measure} AS DECIMAL(28, 8))) AS DOUBLE) / nullif(count({measure}), 0), 0.0)"


def _rollup(label: str, scale: bool, coordinated: str = "name", prefix: str = "",
            tables: tuple[str, str, str] = ("plant_real", "plant_reductions", "plant_coordinated")) -> str:
    means = [_mean("plant_value"), _mean("reduction_value"), _mean("coordinated_value")]
    if scale:
        means = [_ROUND.format(x=m) for m in means]
    return _with_satellite(coordinated, prefix, tables) + f""",
grouped AS (
  SELECT hash_measure_key, {label} AS date_, {means[0]} AS avg_real, {means[1]} AS avg_reductions,
         {means[2]} AS avg_coordinated
  FROM satellite GROUP BY 1, 2)
SELECT hash_measure_key, date_, avg_real, avg_reductions, avg_coordinated,
       avg_real - avg_coordinated AS diff_real_coordinated FROM grouped"""


_MONTH = "coalesce(CAST(month(record_date) AS VARCHAR) || '/' || CAST(year(record_date) AS VARCHAR), '')"
_WEEK = "coalesce(CAST(weekofyear(record_date) AS VARCHAR) || '/' || CAST(year(record_date) AS VARCHAR), '')"
_ISO_WEEK = "coalesce(CAST(weekofyear(record_date) AS VARCHAR) || '/' || CAST(isoyear(record_date) AS VARCHAR), '')"

ROLLUP_MONTHLY_SQL = _rollup(_MONTH, False)
ROLLUP_WEEKLY_SQL = _rollup(_WEEK, True)
ROLLUP_WEEKLY_ISO_YEAR_SQL = _rollup(_ISO_WEEK, True)
ROLLUP_DAILY_SQL = _rollup("record_date", False).replace(" AS date_,", " AS record_date,").replace(
    "SELECT hash_measure_key, date_, avg_real", "SELECT hash_measure_key, record_date, avg_real")
ROLLUP_CALENDAR_DAILY_SQL = _rollup("CAST(record_date AS DATE)", False).replace(
    " AS date_,", " AS record_day,").replace(
    "SELECT hash_measure_key, date_, avg_real", "SELECT hash_measure_key, record_day, avg_real")


def _deviation(coordinated: str, prefix: str = "", tables: tuple[str, str, str] = (
        "plant_real", "plant_reductions", "plant_coordinated")) -> str:
    daily = _rollup("record_date", False, coordinated, prefix, tables).replace(" AS date_,", " AS record_date,").replace(
        "SELECT hash_measure_key, date_, avg_real", "SELECT hash_measure_key, record_date, avg_real")
    return f"""
SELECT hash_measure_key AS hash_link_key, record_date,
       {_ROUND.format(x='diff_real_coordinated')} AS value_,
       CASE WHEN avg_real = 0 THEN 0.0 ELSE {_ROUND.format(x='diff_real_coordinated * 100 / avg_real')} END
         AS value_percentage
FROM ({daily})"""


DEVIATION_REPORT_SQL = _deviation("name")
PLANT_DEVIATION_HOURLY_SQL = _deviation("hourly")

DEVIATION_BY_PLANT_SQL = _with_satellite("hourly") + f""",
grouped AS (
  SELECT coalesce(real_name, reduction_name, coordinated_name) AS plant_name, record_date,
         {_mean('plant_value')} AS avg_real, {_mean('coordinated_value')} AS avg_coordinated
  FROM satellite GROUP BY 1, 2)
SELECT plant_name, record_date, avg_real, avg_coordinated,
       {_ROUND.format(x='avg_real - avg_coordinated')} AS value_,
       CASE WHEN avg_real = 0 THEN 0.0 ELSE {_ROUND.format(x='(avg_real - avg_coordinated) * 100 / avg_real')} END
         AS value_percentage
FROM grouped"""

"""Reference SQL (DuckDB dialect) for the size of every table of both models."""

from gridcube.plans import country_sql, plant_sql

_TABLES = {
    "silver_hub_plant": plant_sql.HUB_REAL_SQL,
    "silver_hub_reductions": plant_sql.HUB_REDUCTIONS_SQL,
    "silver_hub_coordinated": plant_sql.HUB_COORDINATED_SQL,
    "silver_link_measure": plant_sql.LINK_SOURCES_SQL,
    "silver_sat_measure": plant_sql.SATELLITE_MEASURES_SQL,
    "gold_monthly_measure": plant_sql.ROLLUP_MONTHLY_SQL,
    "gold_daily_measure": plant_sql.ROLLUP_DAILY_SQL,
    "gold_weekly_measure": plant_sql.ROLLUP_WEEKLY_SQL,
    "gold_different_real_coordinated": plant_sql.DEVIATION_REPORT_SQL,
    "silver_dim_country": country_sql.DIMENSION_COUNTRY_SQL,
    "silver_fact_energy_consumption": country_sql.FACT_CONSUMPTION_SQL,
    "silver_fact_energy_production": country_sql.FACT_PRODUCTION_SQL,
    "gold_increase_consumption": country_sql.YOY_CONSUMPTION_SQL,
    "gold_increase_production": country_sql.YOY_PRODUCTION_SQL,
    "gold_different_renewable_again_chile": country_sql.BENCHMARK_GAP_SQL,
}

WAREHOUSE_FULL_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{name.split('_')[0]}' AS layer, count(*) AS rows FROM ({sql})"
    for name, sql in _TABLES.items())

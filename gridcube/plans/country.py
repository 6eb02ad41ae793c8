"""Country pipeline: yearly indicators per country -> dimension and facts -> changes and gaps.

Five feeds report per entity and year. Entity names are reduced to a match key (ASCII letters
and digits, lower-cased); the dimension holds every digit-free key with a SHA-1 surrogate key.
The consumption fact joins the dimension with the consumption and hydropower feeds, the
production fact with the solar-capacity, production and renewable-share feeds. Reports give
the change from the previous recorded year and Chile's renewable share against South America
and the World.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.functions import match_key, sha1_key
from gridcube.operators.analytics import lag_difference
from gridcube.operators.quality import conform, duplicate_keys, expect_or_drop, null_counts, orphan_keys, rule_failures
from gridcube.sources.tables import COUNTRY_TABLES, read_table, stored

# Quality rules: the dimension drops names with digits (and NULL names); facts drop years
# from 2100 on.
DIMENSION_RULES = {"valid_values": "entity IS NOT NULL AND NOT entity RLIKE '[0-9]'"}
FACT_RULES = {"valid_year": "year < 2100"}

DIMENSION_DDL = "hash_key STRING NOT NULL, entity STRING"
FACT_CONSUMPTION_DDL = ("hash_key STRING NOT NULL, year SMALLINT, diff_hash STRING, electricity_from_hydro DOUBLE, "
                        "geo_biomass_other DOUBLE, solar_generation DOUBLE, wind_generation DOUBLE, "
                        "hydro_generation DOUBLE")
FACT_PRODUCTION_DDL = ("hash_key STRING NOT NULL, year SMALLINT, diff_hash STRING, solar_capacity DOUBLE, "
                       "electricity_from_wind DOUBLE, electricity_from_hydro DOUBLE, electricity_from_solar DOUBLE, "
                       "other_renewables_including_bioenergy DOUBLE, renewables DOUBLE")

CONSUMPTION_MEASURES = ["electricity_from_hydro", "geo_biomass_other", "solar_generation", "wind_generation",
                        "hydro_generation"]
PRODUCTION_MEASURES = ["solar_capacity", "electricity_from_wind", "electricity_from_hydro", "electricity_from_solar",
                       "other_renewables_including_bioenergy", "renewables"]

# Which feed supplies which measures of each fact; the first feed joins on the entity alone,
# the others on entity and year.
CONSUMPTION_PARTS = [("consumption", ["Geo_Biomass_Other", "Solar_Generation", "Wind_Generation", "Hydro_Generation"]),
                     ("hydropower", ["Electricity_from_hydro"])]
PRODUCTION_PARTS = [("solar_capacity", ["Solar_Capacity"]),
                    ("production", ["Electricity_from_wind", "Electricity_from_hydro", "Electricity_from_solar",
                                    "Other_renewables_including_bioenergy"]),
                    ("renewable_share", ["Renewables"])]

# Indicators of the yearly panel: for each feed, its columns and their names in the panel.
PANEL_PARTS = {
    "hydropower": {"Electricity_from_hydro": "hydropower_consumption"},
    **{feed: {c: c.lower() for c in columns}
       for feed, columns in (CONSUMPTION_PARTS[0], *PRODUCTION_PARTS)},
}

# Entities compared in the benchmark report, by name; their keys are derived, not stored.
FOCUS_ENTITY = "Chile"
BENCHMARKS = {"latam": "South America", "world": "World"}


def country_feeds(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {feed: read_table(spark, base, name) for feed, name in COUNTRY_TABLES.items()}


def entity_key(name: str | Column) -> Column:
    """Surrogate key of an entity given by name: SHA-1 of its match key."""
    return sha1_key(match_key(F.lit(name) if isinstance(name, str) else name))


def dimension(feeds: list[DataFrame]) -> DataFrame:
    """Distinct digit-free match keys of all feeds, each with its SHA-1 key.

    Each feed is reduced to its distinct keys before the union, so only distinct names are
    shuffled.
    """
    keys = reduce(DataFrame.unionByName,
                  [f.select(match_key("Entity").alias("entity")).distinct() for f in feeds]).distinct()
    keys = expect_or_drop(keys, DIMENSION_RULES)
    return keys.select(sha1_key("entity").alias("hash_key"), "entity")


def fact(dim: DataFrame, parts: list[tuple[DataFrame, list[str]]], ddl: str,
         apply_rules: bool = True) -> DataFrame:
    """Join the dimension with feeds on the match key (first feed) and on (key, Year) (the rest).

    Every combination of matching rows is kept, so repeated feed rows repeat fact rows. NULL
    never matches. Rows failing the year rule are dropped unless ``apply_rules`` is false.
    """
    joined = dim
    for i, (feed, measures) in enumerate(parts):
        side = feed.select(match_key("Entity").alias(f"_e{i}"), F.col("Year").alias(f"_y{i}"),
                           *[F.col(m).alias(m.lower()) for m in measures])
        if i == 0:
            joined = joined.join(side, F.col("entity") == F.col("_e0")).withColumnRenamed("_y0", "year")
        else:
            joined = joined.join(side, (F.col("entity") == F.col(f"_e{i}")) & (F.col("year") == F.col(f"_y{i}")))
        joined = joined.drop(f"_e{i}", f"_y{i}")
    out = joined.withColumn("diff_hash", sha1_key("entity", "year"))
    if apply_rules:
        out = expect_or_drop(out, FACT_RULES)
    return conform(out, ddl)


def facts(feeds: dict[str, DataFrame], dim: DataFrame) -> dict[str, DataFrame]:
    return {
        "consumption": fact(dim, [(feeds[f], m) for f, m in CONSUMPTION_PARTS], FACT_CONSUMPTION_DDL),
        "production": fact(dim, [(feeds[f], m) for f, m in PRODUCTION_PARTS], FACT_PRODUCTION_DDL),
    }


def year_panel(feeds: dict[str, DataFrame], dim: DataFrame) -> DataFrame:
    """One row per dimension entity and year found in any feed, every indicator side by side.

    In each feed the latest delivered row of an entity and year counts, whole (its NULLs
    included), so re-delivered rows don't multiply. Rows without a year, or from 2100 on, are
    left out.
    """
    latest = []
    for name, columns in PANEL_PARTS.items():
        rows = feeds[name].select(match_key("Entity").alias("entity"), F.col("Year").alias("year"),
                                  "modification_date", "file_path",
                                  *[F.col(c).alias(out) for c, out in columns.items()])
        winner = F.max(F.struct("modification_date", "file_path", *columns.values())).alias("_w")
        latest.append(rows.where(F.col("year") < 2100).groupBy("entity", "year").agg(winner)
                      .select("entity", "year", *[f"_w.{out}" for out in columns.values()]))
    measures = [out for columns in PANEL_PARTS.values() for out in columns.values()]
    side_by_side = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), latest)
    panel = side_by_side.groupBy("entity", "year").agg(*[F.max(m).alias(m) for m in measures])
    return panel.join(dim, "entity").select("hash_key", "entity", F.col("year").cast("smallint").alias("year"), *measures)


def year_on_year(fact_df: DataFrame, measures: list[str]) -> DataFrame:
    """Each measure minus its value on the previous row of the same key, rows ordered by year,
    diff_hash and the measures (NULLs first). All measures share one window."""
    order = ["year", "diff_hash", *measures]
    out = lag_difference(fact_df, ["hash_key"], [F.col(c).asc_nulls_first() for c in order],
                         {f"increase_{m}": m for m in measures})
    return out.select("hash_key", "year", *[f"increase_{m}" for m in measures])


def renewables_of(fact_df: DataFrame, name: str, alias: str) -> DataFrame:
    return fact_df.where(F.col("hash_key") == entity_key(name)).select("year", F.col("renewables").alias(alias))


def benchmark_gap(fact_df: DataFrame, focus: str = FOCUS_ENTITY, benchmarks: dict[str, str] = BENCHMARKS) -> DataFrame:
    """Renewable share of ``focus`` minus that of each benchmark, for years all report."""
    out = renewables_of(fact_df, focus, "_focus")
    for label, name in benchmarks.items():
        out = out.join(renewables_of(fact_df, name, f"_{label}"), "year")
    return out.select(F.col("year").cast("smallint").alias("year"),
                      *[(F.col("_focus") - F.col(f"_{label}")).alias(f"chile_vs_{label}") for label in benchmarks])


def benchmark_gap_all(fact_df: DataFrame, dim: DataFrame) -> DataFrame:
    """Every entity's renewable share minus South America's and the World's, per year."""
    out = fact_df.select("hash_key", "year", "renewables")
    for label, name in (("south_america", "South America"), ("world", "World")):
        out = out.join(renewables_of(fact_df, name, f"_{label}"), "year")
    out = out.join(dim.select("hash_key", "entity"), "hash_key")
    return out.select("hash_key", "entity", "year",
                      (F.col("renewables") - F.col("_south_america")).alias("vs_south_america"),
                      (F.col("renewables") - F.col("_world")).alias("vs_world"))


def entity_series(fact_df: DataFrame, name: str = FOCUS_ENTITY) -> DataFrame:
    """One entity's yearly renewable share, the entity given by any spelling of its name."""
    return fact_df.where(F.col("hash_key") == entity_key(name)).select("hash_key", "year", "renewables")


def year_gaps(named_facts: dict[str, DataFrame], dim: DataFrame) -> DataFrame:
    """Per fact and key: first and last year, distinct years, and years missing in between."""
    parts = [f.select(F.lit(name).alias("fact"), "hash_key", "year").distinct() for name, f in named_facts.items()]
    years = reduce(DataFrame.unionByName, parts)
    span = years.groupBy("fact", "hash_key").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count("year").cast("int").alias("years"))
    span = span.join(dim.select("hash_key", "entity"), "hash_key", "left")
    return span.select("fact", "hash_key", "entity", "first_year", "last_year", "years",
                       (F.col("last_year") - F.col("first_year") + 1 - F.col("years")).cast("int").alias("missing_years"))


def spellings(feeds: dict[str, DataFrame]) -> DataFrame:
    """How raw entity spellings collapse onto match keys."""
    raw = reduce(DataFrame.unionByName, [
        f.where(F.col("Entity").isNotNull()).groupBy("Entity").agg(F.count(F.lit(1)).alias("_n"))
         .select("Entity", F.lit(name).alias("feed"), "_n")
        for name, f in feeds.items()])
    keyed = raw.withColumn("match_key", match_key("Entity"))
    return keyed.groupBy("match_key").agg(
        F.countDistinct("Entity").alias("spellings"),
        F.countDistinct("feed").cast("int").alias("feeds"),
        F.sum("_n").alias("rows"),
    ).select("match_key", "spellings", "feeds", "rows", F.col("match_key").rlike("[0-9]").alias("has_digit"))


def unmatched(feeds: dict[str, DataFrame], dim: DataFrame) -> DataFrame:
    """Raw entity spellings per table whose match key is NULL or missing from the dimension."""
    parts = []
    for name, f in feeds.items():
        counted = f.groupBy("Entity").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(COUNTRY_TABLES[name]).alias("table_name"), F.col("Entity").alias("entity_raw"),
                    match_key("Entity").alias("match_key"), "rows")
        parts.append(counted)
    raw = reduce(DataFrame.unionByName, parts)
    missing = raw.join(dim.select(F.col("entity").alias("match_key")), "match_key", "left_anti")
    return missing.select("table_name", "entity_raw", "match_key", "rows",
                          F.when(F.col("entity_raw").isNull(), "null").otherwise("digit").alias("reason"))


def rule_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows the country rules drop: digit or NULL names from the dimension, late years from the facts."""
    keys = reduce(DataFrame.unionByName,
                  [f.select(match_key("Entity").alias("entity")).distinct() for f in feeds.values()]).distinct()
    dim_report = rule_failures(keys, DIMENSION_RULES).select(F.lit("silver_dim_country").alias("dataset"), "*")
    dim = dimension(list(feeds.values()))
    reports = [dim_report]
    for name, parts, ddl in (("silver_fact_energy_consumption", CONSUMPTION_PARTS, FACT_CONSUMPTION_DDL),
                             ("silver_fact_energy_production", PRODUCTION_PARTS, FACT_PRODUCTION_DDL)):
        unchecked = fact(dim, [(feeds[f], m) for f, m in parts], ddl.replace("year SMALLINT", "year INT"),
                         apply_rules=False)
        reports.append(rule_failures(unchecked, FACT_RULES).select(F.lit(name).alias("dataset"), "*"))
    return reduce(DataFrame.unionByName, reports).select("dataset", "rule", "rows_in", "failed", "passed")


# Columns every later step relies on, per raw table.
NULL_CHECKED = {
    "plant_real": ["Nombre", "Fecha", "Hora", "valor"],
    "plant_reductions": ["Nombre", "Fecha", "valor"],
    "plant_coordinated": ["Nombre", "Fecha", "valor"],
    **{name: ["Entity", "Year"] for name in COUNTRY_TABLES.values()},
}


def null_key_report(spark: SparkSession, base: str) -> DataFrame:
    parts = [null_counts(read_table(spark, base, t), t, cols) for t, cols in NULL_CHECKED.items()]
    return reduce(DataFrame.unionByName, parts)


def fact_duplicates(named_facts: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_keys(f, ["hash_key", "year"]).select(F.lit(name).alias("fact"), "hash_key", "year", "copies",
                                                             "distinct_rows")
             for name, f in named_facts.items()]
    return reduce(DataFrame.unionByName, parts)


def gold_orphans(yoy: dict[str, DataFrame], dim: DataFrame) -> DataFrame:
    parts = [orphan_keys(t, "hash_key", dim).select(F.lit(name).alias("table_name"), "hash_key", "rows")
             for name, t in yoy.items()]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------------------------
# Whole-table entry points over a folder of feed tables


def dimension_country(spark: SparkSession, base: str) -> DataFrame:
    return stored(dimension(list(country_feeds(spark, base).values())), "dimension_country", ["hash_key"])


def dimension_and_facts(spark: SparkSession, base: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The stored dimension and the two facts joined from it."""
    dim = dimension_country(spark, base)
    return dim, facts(country_feeds(spark, base), dim)


def fact_production(spark: SparkSession, base: str) -> DataFrame:
    return stored(dimension_and_facts(spark, base)[1]["production"], "fact_production", ["hash_key"])


def fact_consumption(spark: SparkSession, base: str) -> DataFrame:
    return stored(dimension_and_facts(spark, base)[1]["consumption"], "fact_consumption", ["hash_key"])


def yoy_production(spark: SparkSession, base: str) -> DataFrame:
    return stored(year_on_year(fact_production(spark, base), PRODUCTION_MEASURES), "yoy_production")


def yoy_consumption(spark: SparkSession, base: str) -> DataFrame:
    return year_on_year(fact_consumption(spark, base), CONSUMPTION_MEASURES)


def chile_benchmark_gap(spark: SparkSession, base: str) -> DataFrame:
    return stored(benchmark_gap(fact_production(spark, base)), "benchmark_gap")


def all_benchmark_gaps(spark: SparkSession, base: str) -> DataFrame:
    dim, named_facts = dimension_and_facts(spark, base)
    return benchmark_gap_all(named_facts["production"], dim)


def chile_series(spark: SparkSession, base: str) -> DataFrame:
    return entity_series(fact_production(spark, base), FOCUS_ENTITY)


def country_year_gaps(spark: SparkSession, base: str) -> DataFrame:
    dim, named_facts = dimension_and_facts(spark, base)
    return year_gaps(named_facts, dim)


def country_year_panel(spark: SparkSession, base: str) -> DataFrame:
    return stored(year_panel(country_feeds(spark, base), dimension_country(spark, base)), "country_year_panel")


def entity_spellings(spark: SparkSession, base: str) -> DataFrame:
    return spellings(country_feeds(spark, base))


def unmatched_entities(spark: SparkSession, base: str) -> DataFrame:
    feeds = country_feeds(spark, base)
    return unmatched(feeds, dimension(list(feeds.values())))


def country_rule_report(spark: SparkSession, base: str) -> DataFrame:
    return rule_report(country_feeds(spark, base))


def fact_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    return fact_duplicates(dimension_and_facts(spark, base)[1])


def gold_orphan_keys(spark: SparkSession, base: str) -> DataFrame:
    dim, f = dimension_and_facts(spark, base)
    yoy = {"gold_increase_consumption": year_on_year(f["consumption"], CONSUMPTION_MEASURES),
           "gold_increase_production": year_on_year(f["production"], PRODUCTION_MEASURES)}
    return gold_orphans(yoy, dim)

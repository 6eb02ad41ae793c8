"""Reports on plants and the whole grid, built on the settled plant energy.

The plant dimension names each plant once, however its exports spell it. On it and the settled
hours rest the hourly balance of the grid, the episodes of curtailment, the share of the
country's output that the plants account for, and the history of each month's total.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridcube.functions import match_key
from gridcube.functions.cleaning import REPLACEMENT_CHAR
from gridcube.plans.country import FOCUS_ENTITY, country_feeds, dimension, year_panel
from gridcube.plans.plant import plant_feeds
from gridcube.plans.settled import READING, settled_hours, usable_readings
from gridcube.sources.tables import stored

# Values this close to 0 are what is left of sums that cancel out.
NOISE = 1e-9

# Column of the country panel that holds the national output of each technology, in TWh.
NATIONAL_OUTPUT = {"solar": "electricity_from_solar", "eolic": "electricity_from_wind"}


def plant_names(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per plant: the spelling and the technology that most of its rows carry.

    Spellings with a character lost in decoding count only where there is no other, and a missing
    technology likewise; ties go to the least text.
    """
    rows = reduce(DataFrame.unionByName, [df.select("Nombre", "resource") for df in feeds.values()])
    counted = rows.where(F.col("Nombre").isNotNull()).groupBy("Nombre", "resource").agg(F.count("*").alias("_n"))
    # Never NULL, so that a join on the plant doesn't test the match key of every row below the count.
    texts = counted.select(F.coalesce(match_key("Nombre"), F.lit("")).alias("plant"), "_n", F.explode(F.create_map(
        F.lit("name"), F.col("Nombre"), F.lit("resource"), F.col("resource"))).alias("_kind", "_text"))
    totals = texts.groupBy("plant", "_kind", "_text").agg(F.sum("_n").alias("_n"))

    def most_frequent(kind: str, last: Column) -> Column:
        order = F.when(F.col("_kind") == kind, F.struct(last, -F.col("_n"), "_text"))
        return F.min_by("_text", order).alias(kind)

    return totals.groupBy("plant").agg(most_frequent("name", F.contains("_text", F.lit(REPLACEMENT_CHAR))),
                                       most_frequent("resource", F.col("_text").isNull()))


def plant_dimension(names: DataFrame, settled: DataFrame) -> DataFrame:
    """Each plant with its reporting span, peak hour and load factor from its real output, NULL without any."""
    output = settled.where(F.col("feed") == "real").groupBy("plant").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.max("value").alias("peak_mwh"),
        F.avg("value").alias("_mean"))
    return names.join(output, "plant", "left").select(
        "plant", "name", "resource", "first_hour", "last_hour", "peak_mwh",
        F.when(F.col("peak_mwh") > 0, F.col("_mean") / F.col("peak_mwh")).alias("load_factor"))


def feeds_side_by_side(settled: DataFrame) -> DataFrame:
    """One row per plant and hour with the value of each feed, NULL where it has none."""
    return settled.groupBy("plant", "hour").agg(*[
        F.max(F.when(F.col("feed") == feed, F.col("value"))).alias(feed) for feed in ("real", "reductions", "coordinated")])


def hour_balance(settled: DataFrame, names: DataFrame) -> DataFrame:
    """Per technology and hour: energy generated, curtailed and programmed over all plants, and real against
    programmed energy over the plants that report both, so that a plant missing from one feed isn't a deviation."""
    both = F.col("real").isNotNull() & F.col("coordinated").isNotNull()
    return feeds_side_by_side(settled).join(names.select("plant", "resource"), "plant").groupBy("resource", "hour").agg(
        F.sum("real").alias("generated_mwh"), F.sum("reductions").alias("curtailed_mwh"),
        F.sum("coordinated").alias("coordinated_mwh"), F.count("real").alias("plants"),
        F.count_if(both).alias("compared_plants"), F.sum(F.when(both, F.col("real"))).alias("compared_real_mwh"),
        F.sum(F.when(both, F.col("coordinated"))).alias("compared_coordinated_mwh"))


def episodes(settled: DataFrame) -> DataFrame:
    """Per plant, each longest unbroken stretch of hours with curtailment, and the energy lost and generated in it."""
    curtailed = feeds_side_by_side(settled).where(F.col("reductions") > NOISE)
    # hours in a row keep the same distance to their number within the plant
    number = F.row_number().over(Window.partitionBy("plant").orderBy("hour"))
    return curtailed.withColumn("_start", F.col("hour") - F.make_dt_interval(hours=number)).groupBy("plant", "_start").agg(
        F.min("hour").alias("episode_start"), F.max("hour").alias("episode_end"), F.count("*").alias("hours"),
        F.sum("reductions").alias("curtailed_mwh"), F.max("reductions").alias("peak_mwh"),
        F.sum("real").alias("generated_mwh")).drop("_start")


def coverage(settled: DataFrame, names: DataFrame, panel: DataFrame, entity: str = FOCUS_ENTITY) -> DataFrame:
    """Per technology and year: output of the plants in TWh, the hours it covers and its share of the output of ``entity``."""
    # The few plants are sent to the settled hours, which stay where they lie, dealt out by hour.
    by_hour = settled.where(F.col("feed") == "real").join(F.broadcast(names.select("plant", "resource")), "plant") \
        .groupBy("resource", "hour").agg(F.sum("value").alias("_mwh"))
    by_year = by_hour.groupBy("resource", F.year("hour").alias("year")).agg(
        (F.sum("_mwh") / 1_000_000).alias("plant_twh"), F.count("*").alias("hours"))
    national = panel.where(F.col("entity") == match_key(F.lit(entity))).select(
        F.col("year").cast("int").alias("year"), F.explode(F.create_map(*[
            part for resource, column in NATIONAL_OUTPUT.items() for part in (F.lit(resource), F.col(column))
        ])).alias("resource", "national_twh"))
    return by_year.join(national, ["resource", "year"], "left").select(
        "resource", "year", "plant_twh", "hours", "national_twh",
        F.when(F.col("national_twh") > 0, F.col("plant_twh") / F.col("national_twh")).alias("coverage"))


def revisions(feeds: dict[str, DataFrame]) -> DataFrame:
    """Each feed's total per reading month, as known after every month in which rows for it were delivered.

    After a delivery, the file that counts for a reading is chosen as in the settled hours, among the rows delivered until
    then. More rows never lower the rank of a file, so the best rank so far is the one that counts. Only the changes are
    added up, as decimals, so a restated value leaves no trace of the old one.
    """
    file_value = [*READING, "file_path", "_value"]
    rows = usable_readings(feeds).withColumn("delivery_month", F.trunc(F.to_date("modification_date"), "month")) \
        .groupBy(*file_value, "delivery_month").agg(F.max(F.struct("modification_date")).alias("_file_time"))

    def until_now(*keys: str):
        return Window.partitionBy(*keys).orderBy("delivery_month")

    is_new = F.row_number().over(until_now(*file_value)) == 1
    files = rows.withColumn("_new", is_new).groupBy(*READING, "file_path", "delivery_month").agg(
        F.count_if("_new").alias("_n"), F.sum(F.when(F.col("_new"), F.col("_value"))).alias("_sum"),
        F.max("_file_time").alias("_file_time"))
    so_far = until_now(*READING, "file_path")
    rank = F.struct(F.sum("_n").over(so_far).alias("n"), F.max("_file_time").over(so_far).alias("time"), "file_path",
                    F.sum("_sum").over(so_far).alias("sum"))
    best = files.select(*READING, "delivery_month", rank.alias("_rank")).groupBy(*READING, "delivery_month").agg(
        F.max("_rank").alias("_rank")).withColumn("_now", F.max("_rank").over(until_now(*READING))["sum"])
    changes = best.withColumn("_before", F.lag("_now", 1, 0.0).over(until_now(*READING))).withColumn(
        "_first", F.row_number().over(Window.partitionBy("hour", "plant", "feed").orderBy("delivery_month", "_time")) == 1)

    exact = F.col("_now").try_cast("decimal(28,12)") - F.col("_before").try_cast("decimal(28,12)")
    months = changes.groupBy("feed", F.trunc(F.to_date("hour"), "month").alias("reading_month"), "delivery_month").agg(
        F.sum(exact).alias("_exact"), F.sum(F.when(exact.isNull(), F.col("_now") - F.col("_before"))).alias("_large"),
        F.count_if("_first").alias("_hours"))
    total = until_now("feed", "reading_month")
    return months.select(
        "feed", "reading_month", "delivery_month",
        (F.coalesce(F.sum("_exact").over(total).cast("double"), F.lit(0.0))
         + F.coalesce(F.sum("_large").over(total), F.lit(0.0))).alias("energy_mwh"),
        F.sum("_hours").over(total).alias("plant_hours"))


# ---------------------------------------------------------------------------------------------
# Whole-table entry points over a folder of feed tables


def dimension_plant(spark: SparkSession, base: str) -> DataFrame:
    feeds = plant_feeds(spark, base)
    return stored(plant_dimension(plant_names(feeds), settled_hours({"real": feeds["real"]})), "dimension_plant")


def grid_hour_balance(spark: SparkSession, base: str) -> DataFrame:
    feeds = plant_feeds(spark, base)
    return stored(hour_balance(settled_hours(feeds), plant_names(feeds)), "grid_hour_balance")


def curtailment_episodes(spark: SparkSession, base: str) -> DataFrame:
    feeds = plant_feeds(spark, base)
    return episodes(settled_hours({feed: feeds[feed] for feed in ("real", "reductions")}))


def national_coverage(spark: SparkSession, base: str, entity: str = FOCUS_ENTITY) -> DataFrame:
    feeds, country = plant_feeds(spark, base), country_feeds(spark, base)
    panel = year_panel(country, dimension(list(country.values())))
    return coverage(settled_hours({"real": feeds["real"]}), plant_names(feeds), panel, entity)


def month_revisions(spark: SparkSession, base: str) -> DataFrame:
    return revisions(plant_feeds(spark, base))

"""Settled plant energy: one trusted value per feed, plant and hour, and the reports built on it.

Exports repeat and restate each other, so summing raw rows counts energy twice. The settled
table lets one file count per reading: the one with the most rows for it, then the latest. A
restated reading thus replaces the old one, while a file that restates a single unit of an
aggregate label doesn't replace all its units.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridcube.functions import match_key, parse_decimal_comma
from gridcube.plans.plant import plant_feeds, reading_hour
from gridcube.sources.tables import stored


# The hour comes first, as Spark sorts by this order and compares times faster than texts.
READING = ["hour", "plant", "feed", "_time"]


def usable_readings(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows of all feeds that have a plant (match key of its name), a reading time and a value, dealt out by hour.

    Every later step on readings groups them by keys that hold the hour, so the rows move between tasks this once.
    Even a label that stands for very many units has only its share of them in an hour.
    """
    parts = []
    for feed, df in feeds.items():
        hour = reading_hour(df, feed)
        # tested by the name, as a test of the match key would compute it once more for each row
        parts.append(df.where(F.col("Nombre").isNotNull()).select(
            F.lit(feed).alias("feed"), match_key("Nombre").alias("plant"), hour.alias("hour"),
            (hour if feed == "real" else F.col("Fecha").cast("timestamp_ntz")).alias("_time"),
            parse_decimal_comma("valor").alias("_value"), "file_path", "modification_date",
        ).where(F.col("_time").isNotNull() & F.col("_value").isNotNull()))
    return reduce(DataFrame.unionByName, parts).repartition("hour")


def settled_hours(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per feed, plant and hour: energy and number of readings.

    Rows without plant, reading time or value are left out. Within a file, rows of one plant and
    reading time with equal value count once. Quarter-hours and the units of an aggregate label
    add up.
    """
    # Spark sorts anew for each step whose keys hold a constant, so the name of a single feed is left out until the end.
    reading = [key for key in READING if key != "feed" or len(feeds) > 1]
    # The greatest struct is found in sorted rows, and the steps that follow use the same order. The greatest bare value would
    # be kept in a hash table for each step, with the long file names in its keys.
    distinct = usable_readings(feeds).groupBy(*reading, "file_path", "_value").agg(
        F.max(F.struct("modification_date")).alias("_file_time"))
    per_file = distinct.groupBy(*reading, "file_path").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_value").alias("_sum"), F.max("_file_time").alias("_file_time"))
    winner = F.max(F.struct("_n", "_file_time", "file_path", "_sum")).alias("_w")
    chosen = per_file.groupBy(*reading).agg(winner)
    settled = chosen.groupBy(*[key for key in ("feed", "plant", "hour") if key in reading]).agg(
        F.sum("_w._sum").alias("value"), F.sum("_w._n").alias("readings"))
    return settled if len(feeds) > 1 else settled.select(F.lit(*feeds).alias("feed"), "*")


def monthly_performance(settled: DataFrame) -> DataFrame:
    """Per plant and calendar month: energy generated, curtailed and programmed, the share lost to
    curtailment, and how far real output was from the programme in the hours that have both.

    A feed without rows in the month gives NULL, not 0.
    """
    per_hour = settled.groupBy("plant", "hour").agg(*[
        F.max(F.when(F.col("feed") == feed, F.col("value"))).alias(f"_{feed}")
        for feed in ("real", "reductions", "coordinated")])
    gap = F.col("_real") - F.col("_coordinated")
    sums = per_hour.groupBy("plant", F.trunc(F.to_date("hour"), "month").alias("month")).agg(
        F.sum("_real").alias("generated_mwh"), F.sum("_reductions").alias("curtailed_mwh"),
        F.sum("_coordinated").alias("coordinated_mwh"), F.count(gap).alias("compared_hours"),
        F.avg(gap).alias("bias"), F.avg(F.abs(gap)).alias("mean_abs_deviation"))
    available = F.col("generated_mwh") + F.col("curtailed_mwh")
    return sums.select("plant", "month", "generated_mwh", "curtailed_mwh", "coordinated_mwh",
                       F.when(available > 0, F.col("curtailed_mwh") / available).alias("curtailed_share"),
                       "compared_hours", "bias", "mean_abs_deviation")


def gaps(settled: DataFrame) -> DataFrame:
    """Per feed and plant, each longest stretch of hours without a row between the first and the last."""
    following = F.lead("hour").over(Window.partitionBy("feed", "plant").orderBy("hour"))
    step = F.col("_next") - F.col("hour")
    hours = F.extract(F.lit("DAY"), step) * 24 + F.extract(F.lit("HOUR"), step) - 1
    one_hour = F.expr("INTERVAL '1' HOUR")
    return settled.select("feed", "plant", "hour", following.alias("_next")).select(
        "feed", "plant", (F.col("hour") + one_hour).alias("gap_start"), (F.col("_next") - one_hour).alias("gap_end"),
        hours.cast("bigint").alias("hours")).where(F.col("hours") > 0)


# ---------------------------------------------------------------------------------------------
# Whole-table entry points over a folder of feed tables


def plant_hour_settled(spark: SparkSession, base: str) -> DataFrame:
    return stored(settled_hours(plant_feeds(spark, base)), "plant_hour_settled")


def plant_monthly_performance(spark: SparkSession, base: str) -> DataFrame:
    return stored(monthly_performance(settled_hours(plant_feeds(spark, base))), "plant_monthly_performance")


def missing_hours(spark: SparkSession, base: str) -> DataFrame:
    """Gaps in the real and coordinated series; curtailment is only reported when it happens."""
    feeds = plant_feeds(spark, base)
    return gaps(settled_hours({feed: feeds[feed] for feed in ("real", "coordinated")}))

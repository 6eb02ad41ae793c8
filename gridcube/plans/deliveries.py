"""Control totals of delivered readings, to hold against what the grid operator says it has sent.

They count every delivered row, repeats included. A run reads only the deliveries since the last one and
adds their sums, so its cost follows the delivery and not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.functions import match_key, parse_decimal_comma
from gridcube.operators.analytics import add_sums, measure_sums
from gridcube.sources.batches import process_new_batches

ENERGY = {"energy": "_value"}


def reading_sums(rows: DataFrame) -> DataFrame:
    """Rows, values and their sum per plant and month of ``Fecha``."""
    return measure_sums(rows.withColumn("_value", parse_decimal_comma("valor")), [
        match_key("Nombre").alias("plant"), F.trunc(F.to_date("Fecha"), "month").alias("month")], ENERGY)


def update_control_totals(spark: SparkSession, readings: str, results: str) -> DataFrame:
    """Totals over all batches of the table at ``readings``; ``results`` keeps those of earlier runs."""
    totals = add_sums(process_new_batches(spark, readings, results, reading_sums), ["plant", "month"], ENERGY)
    return totals.select("plant", "month", F.col("n_rows").alias("rows"), F.col("energy_count").alias("values"),
                         F.when(F.col("energy_count") > 0, F.coalesce(F.col("energy_sum").cast("double"), F.lit(0.0))
                                + F.coalesce("energy_large", F.lit(0.0))).alias("energy_mwh"))

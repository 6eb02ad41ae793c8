"""Intermediate results kept in the shared folder of the cluster.

A written table ends the lineage of what follows: a lost executor costs the running tasks, never
the steps before. Each call writes to a new folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcube.session import new_run_dir
from gridcube.sources.tables import read_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return it read back."""
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A named Parquet table below ``base``."""
    return read_table(spark, base, name)

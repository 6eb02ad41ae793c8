"""Named tables stored as Parquet below a base folder, and batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.session import new_run_dir

PLANT_TABLES = {
    "real": "plant_real",
    "reductions": "plant_reductions",
    "coordinated": "plant_coordinated",
}

COUNTRY_TABLES = {
    "hydropower": "country_hydropower",
    "consumption": "country_consumption",
    "solar_capacity": "country_solar_capacity",
    "production": "country_production",
    "renewable_share": "country_renewable_share",
}

# How tables are written. Hash keys are hexadecimal texts, which this codec halves and the default one leaves as they are.
PACKED = {"compression": "zstd"}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store Spark reads ``path`` from."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """``<base>/<name>.parquet`` when it exists, else ``<base>/<name>``."""
    candidate = f"{base.rstrip('/')}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else f"{base.rstrip('/')}/{name}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of a stored table."""
    return spark.read.parquet(table_path(spark, base, name))


def materialize(df: DataFrame, path: str, cluster_by: list[str] | None = None) -> None:
    """Write a batch result, replacing the previous one at ``path``.

    With ``cluster_by`` rows are range-partitioned and sorted on those columns first, so each
    file covers a narrow key range and Parquet min/max statistics skip most files on lookups.
    """
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    df.write.mode("overwrite").options(**PACKED).parquet(path)


def stored(df: DataFrame, name: str, cluster_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` to a new folder below the shared folder and return it read back."""
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    materialize(df, path, cluster_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a repeatable order: every column ascending, NULLs first.

    Planned as a per-partition top-n and a merge, never a full sort.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)

"""Gapless positions and running sums within groups of any size, without gathering a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, group: list[str], order: list[str], size: str | None = None,
                   buckets: int | None = None) -> DataFrame:
    """Add ``position``, the rows before each row in its group, and ``before``, the sum of their ``size``.

    Rows are ordered by a hash of the ``order`` columns. Ranges of the hash also deal a group over buckets:
    a window numbers the rows of one bucket, and the totals of the buckets before it are added.
    So a group that holds most of the table spreads over all tasks. By default there are at least four
    buckets for each shuffle partition; their number has no effect on the order. Without ``size``, ``before`` is the position.
    """
    spark = df.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    amount = F.col(size) if size else F.lit(1)
    rows = df.withColumn("_hash", F.xxhash64(*order)).withColumn("_bucket", F.shiftright("_hash", 64 - max(buckets - 1, 1).bit_length()))
    totals = rows.groupBy(*group, "_bucket").agg(F.count("*").alias("_rows"), F.sum(amount).alias("_size"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, "_bucket",
                           F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"),
                           F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_size"))
    inside = Window.partitionBy(*group, "_bucket").orderBy("_hash", *order)
    until = inside.rowsBetween(Window.unboundedPreceding, -1)
    numbered = rows.withColumn("_at", F.row_number().over(inside) - 1) \
        .withColumn("_sum", F.coalesce(F.sum(amount).over(until), F.lit(0)))
    return numbered.join(totals, [*group, "_bucket"]) \
        .withColumn("position", (F.col("_rows") + F.col("_at")).cast("long")) \
        .withColumn("before", (F.col("_size") + F.col("_sum")).cast("long")) \
        .drop("_hash", "_bucket", "_rows", "_size", "_at", "_sum")

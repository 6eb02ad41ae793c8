"""Rollups, deviations, lag differences and benchmark comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcube.functions.periods import round_half_even
from gridcube.sources.tables import stored


# Measures are summed as decimals, so a sum doesn't depend on the order of the rows and parts of it can be taken away
# again without a trace. Finer digits are cut off; numbers too large for it are summed as doubles.
EXACT = "decimal(28,8)"


def measure_sums(df: DataFrame, keys: list[str | Column], measures: dict[str, str], weight: str | None = None) -> DataFrame:
    """Number of rows and, per measure, exact sum and count per key: parts of means that can be added up.

    ``measures`` maps output name to input column; NULLs are skipped. Rows whose ``weight`` is negative are taken away.
    """
    def signed(value: Column) -> Column:
        return F.when(F.col(weight) < 0, -value).otherwise(value) if weight else value

    aggs = [F.sum(signed(F.lit(1))).alias("n_rows")]
    for out, src in measures.items():
        value, exact = F.col(src), F.col(src).try_cast(EXACT)
        aggs += [F.sum(signed(exact)).alias(f"{out}_sum"),
                 F.sum(F.when(exact.isNull(), signed(value))).alias(f"{out}_large"),
                 F.sum(F.when(value.isNotNull(), signed(F.lit(1))).otherwise(0)).alias(f"{out}_count")]
    return df.groupBy(*keys).agg(*aggs)


def add_sums(parts: DataFrame, keys: list[str | Column], measures: dict[str, str]) -> DataFrame:
    """Add up ``measure_sums`` per key; keys whose rows were all taken away again are gone."""
    columns = ["n_rows", *[f"{out}_{part}" for out in measures for part in ("sum", "large", "count")]]
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns]).where("n_rows <> 0")


def means_of_sums(sums: DataFrame, keys: list[str], measures: dict[str, str], fill: float | None = 0.0,
                  scale: int | None = None) -> DataFrame:
    """The mean of each measure from its sum and count; ``fill`` where there is no value."""
    means = []
    for out in measures:
        total = F.coalesce(F.col(f"{out}_sum").cast("double"), F.lit(0.0)) + F.coalesce(f"{out}_large", F.lit(0.0))
        mean = total / F.nullif(f"{out}_count", F.lit(0))
        if fill is not None:
            mean = F.coalesce(mean, F.lit(float(fill)))
        if scale is not None:
            mean = round_half_even(mean, scale)
        means.append(mean.alias(out))
    return sums.select(*keys, *means)


def period_means(df: DataFrame, keys: dict[str, Column], measures: dict[str, str], fill: float | None = 0.0,
                 scale: int | None = None) -> DataFrame:
    """Mean of each measure per key; NULLs skipped, ``fill`` for an all-NULL group.

    ``keys`` and ``measures`` are given by output name. With ``scale`` each mean is rounded half to
    even. Sums aggregate partially on the map side, so large groups cost no more than small, and are
    exact, so the means are the same however the rows are spread.
    """
    return means_of_sums(measure_sums(df, [key.alias(name) for name, key in keys.items()], measures),
                         list(keys), measures, fill, scale)


def lag_difference(df: DataFrame, partition_by: list[str], order_by: list[str | Column],
                   columns: dict[str, str]) -> DataFrame:
    """Add ``value - previous row's value`` within each partition for every column.

    The previous *row* is used, so gaps in the order key are ignored. NULL on the first row or
    when either value is NULL. All columns share one window, hence one shuffle and one sort.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.select("*", *[(F.col(src) - F.lag(src).over(w)).alias(out) for out, src in columns.items()])


def spread_lag_difference(df: DataFrame, partition_by: list[str], order_by: list[str | Column],
                          columns: dict[str, str]) -> DataFrame:
    """``lag_difference`` for keys that may hold most of the table.

    The rows are sorted into ranges of key and order, which share out a large key over all tasks. Each range
    finds its own previous rows; the first row of a key in a range takes the key's last row from the ranges before.
    The ranges are stored, so that a task that runs again finds the same rows in them.
    """
    order = [c if isinstance(c, Column) else F.col(c) for c in order_by]
    values = F.struct(*[F.col(src).alias(out) for out, src in columns.items()])
    ranges = stored(df.repartitionByRange(*partition_by, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    inside = Window.partitionBy(*partition_by, "_range").orderBy(*order)
    rows = ranges.select("*", F.lag(values).over(inside).alias("_previous"),
                         (F.row_number().over(inside) == 1).alias("_first"), F.lead(F.lit(True)).over(inside).alias("_more"),
                         values.alias("_values"))
    # Only keys cut by a range have an earlier one: at most one row for each range.
    last = Window.partitionBy(*partition_by).orderBy("_range")
    carried = rows.where("_more IS NULL").select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(partition_by)], F.col("_range").alias("_at"),
        F.lag("_values").over(last).alias("_carried")).where("_carried IS NOT NULL")
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(partition_by)]
    joined = rows.join(F.broadcast(carried), [F.col("_first"), F.col("_range") == F.col("_at"), *same], "left")
    previous = F.coalesce("_previous", "_carried")
    return joined.select(*df.columns, *[(F.col(src) - previous[out]).alias(out) for out, src in columns.items()])

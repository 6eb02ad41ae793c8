"""Data-quality rules and declared-constraint checks.

A rule set is ``{name: SQL predicate}``. A row passes when every predicate is true; a rule
that evaluates to NULL fails, as in ``WHERE``. Constraint checks (non-null, primary key,
foreign key) only report: they never block a write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _all_pass(rules: dict[str, str]) -> Column:
    return reduce(lambda a, b: a & b, [F.expr(p) for p in rules.values()])


def expect_or_drop(df: DataFrame, rules: dict[str, str], metrics_name: str | None = None) -> DataFrame:
    """Keep the rows that pass every rule.

    With ``metrics_name`` the failures per rule are also counted through ``observe`` (visible
    in a streaming query's progress or an ``Observation``); this sits below the filter and so
    stops the rules being pushed into the scan, which is why it is optional.
    """
    if not rules:
        return df
    if metrics_name:
        df = df.observe(
            metrics_name,
            F.count(F.lit(1)).alias("rows_in"),
            *[F.count_if(~F.coalesce(F.expr(p), F.lit(False))).alias(name) for name, p in rules.items()],
        )
    return df.where(_all_pass(rules))


def rule_failures(df: DataFrame, rules: dict[str, str], group_cols: list[str] | None = None) -> DataFrame:
    """One row per group and rule: rows_in, failed (false or NULL) and passed."""
    group_cols = group_cols or []
    aggs = [F.count(F.lit(1)).alias("rows_in")] + [
        F.count_if(~F.coalesce(F.expr(p), F.lit(False))).alias(f"_fail_{i}") for i, p in enumerate(rules.values())
    ]
    counts = df.groupBy(*group_cols).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"_fail_{i}").alias("failed")) for i, name in enumerate(rules)
    ])).alias("r")
    return (counts.select(*group_cols, "rows_in", stacked)
            .select(*group_cols, "r.rule", "rows_in", "r.failed")
            .withColumn("passed", F.col("rows_in") - F.col("failed")))


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select the declared columns by name (case-insensitively) and cast them to the declared types."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per column: rows of the table and rows where the column is NULL (one scan)."""
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(columns)
    ])).alias("n")
    return counts.select(F.lit(table_name).alias("table_name"), "rows", stacked).select(
        "table_name", "n.column_name", "rows", "n.nulls")


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys on more than one row: copies, and distinct_rows (whole rows, NULL equal to NULL).

    Whole rows are first counted by themselves, so one hot key never gathers its rows in one
    task before they are reduced.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(*keys)
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("copies") > 1))


def orphan_keys(df: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Rows per key value whose key is NULL or missing from ``parent``; NULL keys form one row."""
    parent_key = parent_key or key
    refs = parent.select(F.col(parent_key).alias("_pk")).distinct()
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    missing = counted.join(refs, counted[key] == refs["_pk"], "left_anti")
    return missing.select(key, "rows")

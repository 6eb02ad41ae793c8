"""Latest-row-per-key tables (slowly changing dimension type 1) without MERGE.

Changes are appended; the current table is the greatest row per key under a sequence order.
Because the winner depends only on the rows and never on their arrival, replaying or
re-batching the changes gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], sequence: list[str | Column]) -> DataFrame:
    """One row per key (NULL keys match each other): the row with the greatest ``sequence``.

    ``sequence`` is compared as a struct, so NULL sorts lowest in each position. Columns not
    named in keys or sequence are appended to it, so ties are broken the same way every time.
    ``max_by`` aggregates partially before the shuffle, so a hot key never gathers all its
    rows in one task.
    """
    seq_cols = [F.col(c) if isinstance(c, str) else c for c in sequence]
    named = {c for c in sequence if isinstance(c, str)}
    others = [c for c in df.columns if c not in keys]
    tie_break = [F.col(c) for c in others if c not in named]
    order = F.struct(*[c.alias(f"_s{i}") for i, c in enumerate(seq_cols + tie_break)])
    winner = F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, "_w.*").select(*df.columns)


def greatest_value_by_key(df: DataFrame, keys: list[str], value: str, carried: list[str]) -> DataFrame:
    """One row per key with the greatest ``value`` (NULL lowest).

    ``carried`` columns must be determined by the key (the same on every row of a key); they
    join the grouping, which keeps the aggregation on the hash path.
    """
    out = df.groupBy(*keys, *carried).agg(F.max(value).alias(value))
    return out.select(*df.columns)


def upsert(target: DataFrame, changes: DataFrame, keys: list[str], sequence: list[str | Column],
           replace_on_arrival: bool = False) -> DataFrame:
    """Merge ``changes`` into ``target``: new keys inserted, changed keys updated, nothing deleted.

    With ``replace_on_arrival`` any key present in ``changes`` takes its winner among the
    changes, whatever the stored row holds; otherwise stored and new rows compete under
    ``sequence``. Either way merging the same changes twice gives the same rows.
    """
    if replace_on_arrival:
        fresh = latest_by_key(changes.select(*target.columns), keys, sequence)
        kept = target.join(fresh.select(*keys), on=[target[k].eqNullSafe(fresh[k]) for k in keys], how="left_anti")
        return kept.unionByName(fresh)
    return latest_by_key(target.unionByName(changes.select(*target.columns)), keys, sequence)


def insert_new_keys(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows unchanged plus one row per key of ``changes`` not stored yet."""
    new = changes.select(*target.columns).dropDuplicates(keys)
    new = new.join(target.select(*keys), on=[new[k].eqNullSafe(target[k]) for k in keys], how="left_anti")
    return target.unionByName(new)

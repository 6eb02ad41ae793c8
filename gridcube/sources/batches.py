"""Tables that grow by numbered batches, so that a job reads only what came since its last run.

Every row keeps the number of its batch. Compaction moves rows to fewer files without changing
these numbers, so what a job has read stays read and what it hasn't stays new. A replaced table is
new as a whole. A job's results and its place in the table are one and the same write: a job that was stopped
neither skips nor repeats a batch.

A log names the folders that make up the table. A folder counts once it is in the log, which is the last step
of each write. Replaced folders are left to the owner of the table to delete when nobody reads them any more.
Writers of one table take turns.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.sources.tables import path_exists

BATCH = "_batch"
LOG = "entry int, kind string, first int, last int, folder string"


@dataclass(frozen=True)
class Part:
    """A folder with the rows of batches ``first`` to ``last``."""
    first: int
    last: int
    folder: str


def _log(spark: SparkSession, path: str) -> tuple[int, int, int, list[Part]]:
    """Number of log entries, last batch, the batch that last replaced the table, and the folders that make it up."""
    entries, last, start, parts = 0, -1, 0, []
    if path_exists(spark, f"{path}/log"):
        for row in spark.read.schema(LOG).parquet(f"{path}/log").orderBy("entry").collect():  # a row for each write
            if row.kind == "replace":
                parts, start = [], row.last
            elif row.kind == "compact":
                parts = [p for p in parts if not row.first <= p.first <= p.last <= row.last]
            parts.append(Part(row.first, row.last, row.folder))
            entries, last = row.entry + 1, max(last, row.last)
    return entries, last, start, parts


def _write(rows: DataFrame, path: str, kind: str, first: int, last: int, entry: int) -> None:
    folder = f"rows/{first}-{last}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{path}/{folder}")
    rows.sparkSession.createDataFrame([(entry, kind, first, last, folder)], LOG).coalesce(1) \
        .write.mode("append").parquet(f"{path}/log")


def append_batch(rows: DataFrame, path: str) -> int:
    """Add ``rows`` as the next batch, with any new columns they bring; returns its number."""
    entries, last, _, _ = _log(rows.sparkSession, path)
    _write(rows.withColumn(BATCH, F.lit(last + 1)), path, "append", last + 1, last + 1, entries)
    return last + 1


def replace_batches(rows: DataFrame, path: str) -> int:
    """Replace the whole table by ``rows``, which may come from the table itself; returns their batch."""
    entries, last, _, _ = _log(rows.sparkSession, path)
    _write(rows.withColumn(BATCH, F.lit(last + 1)), path, "replace", last + 1, last + 1, entries)
    return last + 1


def compact(spark: SparkSession, path: str) -> None:
    """Store the rows of all batches together, ordered by batch, in files of the usual size."""
    entries, _, _, parts = _log(spark, path)
    if len(parts) > 1:
        rows = _read(spark, path, parts).repartitionByRange(BATCH, F.rand(1)).sortWithinPartitions(BATCH)
        _write(rows, path, "compact", min(p.first for p in parts), max(p.last for p in parts), entries)


def _read(spark: SparkSession, path: str, parts: list[Part]) -> DataFrame:
    return spark.read.option("mergeSchema", True).parquet(*[f"{path}/{p.folder}" for p in parts])


def read_batches(spark: SparkSession, path: str, after: int = -1) -> DataFrame | None:
    """The rows of the batches after number ``after``; None if there are no such batches.

    Folders with older batches alone aren't opened; in compacted ones, Parquet statistics skip the older rows.
    """
    parts = [p for p in _log(spark, path)[3] if p.last > after]
    return _read(spark, path, parts).where(F.col(BATCH) > after).drop(BATCH) if parts else None


def process_new_batches(spark: SparkSession, path: str, results: str,
                        work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``work`` to the rows that came since the last call with the same ``results`` folder.

    Each call keeps its result as a part of its own, named for the last batch in it. Returns the parts together;
    ``work`` should give what can be added up or merged. If the table was replaced since, the parts from before don't count.
    """
    _, last, start, _ = _log(spark, path)
    done = [n for n in range(start, last + 1) if path_exists(spark, f"{results}/until={n}/_SUCCESS")]
    if not done or done[-1] < last:
        rows = read_batches(spark, path, done[-1] if done else -1)
        if rows is None:
            raise ValueError(f"{path} has no batches yet")
        work(rows).write.mode("overwrite").parquet(f"{results}/until={last}")
        done.append(last)
    return spark.read.option("mergeSchema", True).parquet(*[f"{results}/until={n}" for n in done])

"""Exact duplicates by a tree merge of sorted digest runs.

Each input partition is sorted into a run of different text digests. In every round the runs of ``WAYS`` neighbours are
merged: rows of those neighbours are exchanged by digest, sorted, and equal digests next to each
other collapse into one entry that keeps the leading identifier and the number of copies. Each
round also cuts the digests into ``WAYS`` times more ranges, so the work stays spread over all
tasks up to the last round. A text that fills a third of the table enters a round at most once
per merged neighbour; its copies never meet in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stored, table

WAYS = 16
ENTRY = "node int, digest binary, n_bytes long, id long, row long, copies long"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each text after lower-casing A-Z; ``row`` tells rows of the whole table apart."""
    run, at = TaskContext.get().partitionId(), 0
    for batch in batches:
        texts = [(t.as_py() or b"").lower() for t in batch["text"].cast(pa.binary())]
        rows = np.arange(at, at + len(texts)) + (run << 40)
        at += len(texts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(texts), run, dtype=np.int32)),
             pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
             pa.array([len(t) for t in texts], pa.int64()), batch["id"], pa.array(rows),
             pa.array(np.ones(len(texts), dtype=np.int64))],
            ["node", "digest", "n_bytes", "id", "row", "copies"])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge entries of equal node, digest and length that follow each other; the first one leads."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks()
        if not len(rows):
            continue
        digest = np.frombuffer(b"".join(rows["digest"].to_pylist()), dtype=np.int64).reshape(-1, 4)
        key = np.column_stack([digest, rows["node"].to_numpy(), rows["n_bytes"].to_numpy()])
        first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1)]))
        copies = np.add.reduceat(rows["copies"].to_numpy(), first)
        merged = rows.take(pa.array(first)).drop(["copies"]).append_column("copies", pa.array(copies)) \
            .combine_chunks().to_batches()[0]
        yield merged.slice(0, len(merged) - 1)
        held = merged.slice(len(merged) - 1)
    if held is not None:
        yield held


def merge_runs(entries: DataFrame, runs: int, keep: str = "smallest") -> DataFrame:
    """Merge sorted digest runs, ``WAYS`` at a time, until one entry per text is left."""
    lead = F.asc if keep == "smallest" else F.desc
    ranges = 1
    entries = entries.sortWithinPartitions("node", "digest", "n_bytes", lead("id"), "row").mapInArrow(_collapse, ENTRY)
    while True:
        tasks = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        entries = entries.withColumn("node", (F.col("node") / WAYS).cast("int")) \
            .withColumn("range", F.pmod(F.crc32("digest"), F.lit(max(ranges, tasks)))) \
            .repartition(tasks, "node", "range") \
            .sortWithinPartitions("node", "digest", "n_bytes", lead("id"), "row").drop("range") \
            .mapInArrow(_collapse, ENTRY)
        ranges *= WAYS
        if ranges >= runs:
            return entries


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           keep: str = "smallest") -> DataFrame:
    """Group documents of equal text; returns ``id, keep_id, group_size, kept, text_sha256`` per row.

    Texts are equal if they are identical after lower-casing A-Z only; a null text counts as
    empty. One row of each group is kept: the one with the ``smallest`` or ``largest`` id, and of
    rows that repeat this id just one. Rows with a null id stand alone and are kept. Equal digests
    are merged only where the text lengths agree too. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep}")
    entries = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                     .mapInArrow(_digests, ENTRY), "digests")
    runs = (entries.agg(F.max("node")).first()[0] or 0) + 1
    merged = merge_runs(entries.where("id IS NOT NULL"), runs, keep).select(
        "digest", "n_bytes", F.col("id").alias("keep_id"), F.col("row").alias("keep_row"),
        F.col("copies").alias("group_size"))
    alone = F.col("id").isNull()
    return entries.select("id", "row", "digest", "n_bytes").join(merged, ["digest", "n_bytes"], "left").select(
        "id", F.when(~alone, F.col("keep_id")).alias("keep_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("group_size")).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table; the largest id of each group stays."""
    return exact_duplicate_groups(table(spark, base, "documents"), keep="largest") \
        .withColumnRenamed("id", "doc_id").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pipeline stage: one document of each group of equal texts stays."""
    kept = exact_duplicate_groups(docs).where("kept AND id IS NOT NULL").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]) \
        .unionByName(docs.where("doc_id IS NULL")).select(*docs.columns)

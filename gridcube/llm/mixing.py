"""Interleaving sources in target proportions by Pfair scheduling.

Each source is cut into blocks of equal size. A source with share ``a`` of a total of ``q`` may
start its k-th block (from 0) no earlier than turn ``k * q / a`` and must have it out by turn
``(k + 1) * q / a``. Taking the open block with the earliest deadline at every turn meets all of
them, so after any number of turns each source is less than one block from its exact share. The
turns repeat every ``q``, so one period is planned from the shares alone, whatever the size of the
data. When a source runs out, the others go on in the proportions of their own shares.

Placing the documents takes only DataFrame operations.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .positions import with_positions
from .storage import stored, table

BLOCK_BYTES = 1 << 16
PLAN = "array<struct<source:string,first:long,last:long,start:long,period:long,share:long,turns:array<long>>>"


def one_period(shares: dict[str, int]) -> dict[str, list[int]]:
    """The turns of each source within one period, by earliest deadline among released blocks."""
    period, turns = sum(shares.values()), {s: [] for s in shares}
    waiting, ready = [(0, s) for s in sorted(shares)], []
    for turn in range(period):
        while waiting and waiting[0][0] <= turn:
            _, source = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(len(turns[source]) + 1) * period // shares[source]), source))
        _, source = heapq.heappop(ready)
        turns[source].append(turn)
        if len(turns[source]) < shares[source]:
            heapq.heappush(waiting, (len(turns[source]) * period // shares[source], source))
    return turns


def plan(blocks: dict[str, int], shares: dict[str, int]) -> list[dict]:
    """For each source, its turns in every phase between two moments at which a source runs out."""
    rows, start, done = [], 0, dict.fromkeys(blocks, 0)
    while left := {s: shares[s] for s in blocks if done[s] < blocks[s]}:
        period, turns = sum(left.values()), one_period(left)

        def turn_of(source: str, block: int) -> int:
            return block // left[source] * period + turns[source][block % left[source]]

        end = min(turn_of(s, blocks[s] - done[s] - 1) for s in left) + 1
        for s in left:
            taken = end // period * left[s] + sum(t < end % period for t in turns[s])
            if taken:
                rows.append({"source": s, "first": done[s], "last": done[s] + taken - 1, "start": start,
                             "period": period, "share": left[s], "turns": turns[s]})
            done[s] += taken
        start += end
    return rows


def flattened_shares(sizes: dict[str, int], power: float = 0.5, most: int = 100) -> dict[str, int]:
    """Shares that grow as a power of each source's size, the largest being ``most``."""
    top = max(sizes.values(), default=1)
    return {s: max(1, round(most * (n / top) ** power)) for s, n in sizes.items()}


def mix_sources(docs: DataFrame, shares: dict[str, int] | None = None, block_bytes: int = BLOCK_BYTES,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Give every document its turn; order by ``turn, place`` to read the mixture.

    ``shares`` are whole numbers by source; a source that they don't name has share 1, and without
    them shares follow the square root of each source's size. Returns one row per document: ``id,
    source, size, block, release, deadline, turn, place``, the window being that of the document's
    block, and ``place`` ordering the documents of one block. No document is dropped or repeated. A
    document larger than a block takes its source's next blocks with it. A null source is a source
    of its own, written as an empty name, and a null text is of size 1. The table of turns has a
    row per source and phase; its size depends on the sources and shares, not on the documents.
    An empty table gives an empty result.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(source_col), F.lit("")).alias("source"),
        (F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + 1).cast("long").alias("size")), "sources")
    sizes = {r["source"]: r["bytes"] for r in rows.groupBy("source").agg(F.sum("size").alias("bytes")).collect()}
    shares = flattened_shares(sizes) if shares is None else {s: shares.get(s, 1) for s in sizes}
    turns = plan({s: -(-n // block_bytes) for s, n in sizes.items()}, shares)
    phases = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(turns)), PLAN))) \
        .withColumnRenamed("source", "_source")
    placed = with_positions(rows, ["source"], ["id", "size"], "size") \
        .withColumn("block", F.floor(F.col("before") / block_bytes).cast("long"))
    own = F.col("block") - F.col("first")
    return placed.join(F.broadcast(phases), (F.col("source") == F.col("_source")) & F.col("block").between(
        F.col("first"), F.col("last"))).select(
        "id", "source", "size", "block",
        (F.col("start") + F.floor(own * F.col("period") / F.col("share"))).cast("long").alias("release"),
        (F.col("start") + F.ceil((own + 1) * F.col("period") / F.col("share"))).cast("long").alias("deadline"),
        (F.col("start") + F.floor(own / F.col("share")) * F.col("period")
         + F.get("turns", (own % F.col("share")).cast("int"))).cast("long").alias("turn"),
        F.col("position").alias("place"))


def document_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Turns of the ``documents`` table, its sources weighted by the square root of their size."""
    return mix_sources(table(spark, base, "documents")).withColumnRenamed("id", "doc_id")


def order_by_mixture(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pipeline stage: all documents, in the order of the mixture."""
    turns = mix_sources(docs).groupBy(F.col("id").alias("_id")).agg(F.min(F.struct("turn", "place")).alias("_turn"))
    return docs.join(turns, F.col("doc_id").eqNullSafe(F.col("_id")), "left").orderBy("_turn").select(*docs.columns)

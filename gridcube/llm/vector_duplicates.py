"""Near-duplicate embeddings by products of int8 tiles with exact error bounds.

Every vector is scaled to length one and rounded to 8-bit steps; the length of what rounding took
away is kept. The product of two rounded vectors then misses their cosine by no more than those
two lengths allow. Tiles of rounded vectors are multiplied whole, and only pairs whose cosine may
reach the threshold within that bound are computed again from the original values in double
precision. Every pair of vectors is covered, whatever its labels.

The work grows with the square of the number of different vectors, in tiles that spread over the
cluster. Equal vectors are compared once. A tile pair reports link counts and the smallest vector
that each one reaches, never its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components, roots
from .storage import stored, table

TILE = 4096
SLACK = 1e-5  # covers the rounding of single-precision sums


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes, with a digest that is equal for equal vectors; null where a vector can't link."""
    for batch in batches:
        data = []
        for vector in batch["vector"]:
            values = np.array(vector.as_py() or [], dtype=np.float64) + 0.0  # null components become NaN, -0 becomes 0
            data.append(values.tobytes() if np.isfinite(values).all() and values.any() else None)
        digests = [d and hashlib.blake2b(d, digest_size=16).digest() for d in data]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array([d and len(d) // 8 for d in data], pa.int32()),
             pa.array(digests, pa.binary()), pa.array(data, pa.binary())], ["id", "dim", "digest", "data"])


def _by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather the sorted rows of each tile in one row."""
    def row(key, ids, copies, data):
        return pa.RecordBatch.from_pylist(
            [{"dim": key[0], "tile": key[1], "ids": np.array(ids).tobytes(),
              "copies": np.array(copies).tobytes(), "data": b"".join(data)}],
            pa.schema([("dim", pa.int32()), ("tile", pa.int32()), *((c, pa.binary()) for c in ("ids", "copies", "data"))]))

    now, held = None, ([], [], [])
    for batch in batches:
        for r in batch.to_pylist():
            if now != (r["dim"], r["tile"]) and now:
                yield row(now, *held)
                held = ([], [], [])
            now = (r["dim"], r["tile"])
            for column, name in zip(held, ("id", "copies", "data")):
                column.append(r[name])
    if now:
        yield row(now, *held)


class _Tile:
    def __init__(self, row: dict):
        self.ids, self.copies = (np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "copies"))
        self.full = np.frombuffer(row["data"], dtype=np.float64).reshape(len(self.ids), -1)
        scaled = self.full / np.abs(self.full).max(axis=1, keepdims=True)
        self.length = np.sqrt((scaled * scaled).sum(axis=1))
        self.unit = scaled / self.length[:, None]
        step = np.abs(self.unit).max(axis=1) / 127
        self.int8 = np.rint(self.unit / step[:, None]).astype(np.int8)
        self.step = step.astype(np.float32)
        self.error = np.linalg.norm(self.unit - self.int8 * step[:, None], axis=1).astype(np.float32)


def _links(a: _Tile, b: _Tile, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of the two tiles whose cosine reaches the threshold."""
    found, right = [], b.int8.astype(np.float32).T
    for i in range(0, len(a.ids), 512):
        rows = slice(i, i + 512)
        about = a.int8[rows].astype(np.float32) @ right  # sums of 8-bit products, exact
        about *= a.step[rows, None]
        about *= b.step
        about += b.error * (1 + a.error.max())
        p, q = np.nonzero(about >= np.float32(threshold - SLACK) - a.error[rows, None])
        for k in range(0, len(p), 1 << 16):
            x, y = p[k:k + (1 << 16)] + i, q[k:k + (1 << 16)]
            near = np.einsum("ij,ij->i", a.unit[x], b.unit[y]) >= threshold
            found.append((x[near], y[near]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, int), np.empty(0, int))


def _compare(threshold: float):
    def report(left: _Tile, right: _Tile | None) -> pa.RecordBatch:
        """For each linked vector: the vectors it links to here, and the smallest one it reaches."""
        p, q = _links(left, right or left, threshold)
        if right is None:
            p, q = p[p != q], q[p != q]
            ids, copies = left.ids, left.copies
            links = np.bincount(p, weights=copies[q], minlength=len(ids))
        else:
            q = q + len(left.ids)
            ids, copies = np.concatenate([left.ids, right.ids]), np.concatenate([left.copies, right.copies])
            links = np.bincount(p, weights=copies[q], minlength=len(ids)) + \
                np.bincount(q, weights=copies[p], minlength=len(ids))
        order = np.argsort(ids)
        place = np.empty_like(order)
        place[order] = np.arange(len(ids))
        low = ids[order][roots(place[p], place[q], len(ids))][place]
        some = links > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(low[some])], ["id", "links", "low"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["i"] == row["j"]:
                    yield report(_Tile(row), None)
                elif held is None:
                    held = row
                else:
                    yield report(_Tile(held), _Tile(row))
                    held = None
    return run


def vector_duplicate_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                            threshold: float = 0.95) -> DataFrame:
    """Link vectors by cosine and group them; returns ``id, n_links, component, kept`` per row.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``; ``component`` is the
    smallest id that links reach, and ``kept`` marks its row. Vectors that are null, empty or zero,
    or hold a null or non-finite component, link with nothing, nor do vectors of different lengths.
    Ids must be unique; rows with a null id stand alone. An empty table gives an empty result.
    """
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                  .mapInArrow(_digest, "id long, dim int, digest binary, data binary"), "vectors")
    sets = stored(rows.where("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("dim").alias("dim"),
        F.first("data").alias("data")), "vectors")
    tiles = sets.count() // TILE + 1
    packed = stored(sets.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int"))
                    .repartition("dim", "tile").sortWithinPartitions("dim", "tile")
                    .select("dim", "tile", "id", "copies", "data")
                    .mapInArrow(_by_tile, "dim int, tile int, ids binary, copies binary, data binary"), "tiles")
    meet = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))) \
        .select("dim", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "ids", "copies", "data")
    full = meet.groupBy("dim", "i", "j").agg(F.count("*").alias("n")).where("n = 2 OR i = j").drop("n")
    found = stored(meet.join(full, ["dim", "i", "j"]).repartition("dim", "i", "j").sortWithinPartitions("dim", "i", "j")
                   .mapInArrow(_compare(threshold), "id long, links long, low long"), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("u"), F.col("low").alias("v")))
    sets = sets.select("digest", F.col("id").alias("first"), "copies") \
        .join(links.withColumnRenamed("id", "first"), "first", "left") \
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
    alone = F.col("id").isNull() | F.col("digest").isNull()
    return rows.select("id", "digest").join(sets, "digest", "left").select(
        "id", F.when(alone, F.lit(0)).otherwise(F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .cast("long").alias("n_links"),
        F.when(alone, F.col("id")).otherwise(F.coalesce("component", "first")).alias("component")) \
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True)))


def embedding_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-equal vectors in the ``embeddings`` table."""
    return vector_duplicate_groups(table(spark, base, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")

"""Connected components of a large graph, by the smallest identifier that links reach."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

EDGES = "u long, v long"


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node index reachable from each of ``n`` nodes over the edges ``a``-``b``."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        if not open_.any():
            break
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])
        while (jump := root[root]).tobytes() != root.tobytes():
            root = jump
    return root


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of each batch as stars: every node linked to the smallest one it reaches there."""
    for batch in batches:
        u, v = batch["u"].to_numpy(), batch["v"].to_numpy()
        nodes, index = np.unique(np.concatenate([u, v]), return_inverse=True)
        root = roots(index[:len(u)], index[len(u):], len(nodes))
        linked = root != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["u", "v"])


def _toward_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them; ``both_ways`` looks at larger ones too."""
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    near = edges.join(lowest, "u")
    moved = near.where("v > u" if both_ways else "v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    if not both_ways:
        moved = moved.unionByName(lowest.select("u", F.col("low").alias("v")))
    return moved.where("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (``u, v`` long) that isn't the smallest of its component.

    Edges first shrink to stars within each batch. Then the neighbours of each node are linked to
    the smallest of them, by turns with and without the larger ones, until nothing changes; the
    number of turns grows with the logarithm of the longest chain. No component is gathered in one
    task, and a node with very many links is a skewed join key that adaptive execution splits.
    Null ends and loops are ignored; an empty table gives an empty result.
    """
    edges = edges.where("u <> v").mapInArrow(_stars, EDGES)
    state, before = stored(edges, "components"), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return state.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now
        state = stored(_toward_smallest(_toward_smallest(state, True), False), "components")

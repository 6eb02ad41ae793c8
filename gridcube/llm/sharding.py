"""Stable placement of documents on shards by a hierarchical weighted hash tree.

A document descends from region to rack to shard. At each level every child draws a number from a
hash of its name and the document's key, scaled by the weight of the shards below it, and the
lowest draw wins. A child's draw depends on nothing but its own name and weight, so when weights
change below one subtree, documents move only into or out of that subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .positions import with_positions
from .storage import stored, table

#: Region -> rack -> shard -> weight.
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, racks: int = 2, shards_per_rack: int = 2) -> Tree:
    """Shards of equal weight, dealt over racks and regions in order."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(f"region-{rack // racks}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def grown(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own: documents move into the new shard only."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _draw(key: list[str], name: str, weight: float) -> Column:
    """An exponential draw with the weight as its rate."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(name), *key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.ln(uniform) / F.lit(float(weight))


def _descend(key: list[str], path: str, node: dict) -> Column:
    """The shard that a key reaches below ``node``."""
    def weight(child) -> float:
        return sum(map(weight, child.values())) if isinstance(child, dict) else child

    live = {name: child for name, child in node.items() if weight(child) > 0}
    below = {name: _descend(key, f"{path}/{name}", child) if isinstance(child, dict) else F.lit(name)
             for name, child in live.items()}
    if len(live) == 1:
        return next(iter(below.values()))
    draws = [F.struct(_draw(key, f"{path}/{name}", weight(child)).alias("draw"), F.lit(i).alias("at"))
             for i, (name, child) in enumerate(live.items())]
    winner = F.array_min(F.array(*draws))["at"]
    names = list(live)
    shard = F.lit(None).cast("int")
    for i in reversed(range(len(names))):
        shard = F.when(winner == i, below[names[i]]).otherwise(shard)
    return shard


def shard_of(tree: Tree, *key: str) -> Column:
    """The shard of a row whose key lies in the named columns; equal keys always share a shard."""
    return _descend(list(key), "", tree).cast("int")


def assign_shards(docs: DataFrame, tree: Tree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place documents on the shards of ``tree``; one row per input row.

    Returns ``id, size, text_crc32, shard, slot, grown_shard``: the text's UTF-8 bytes plus one,
    its unsigned CRC-32, the shard, a gapless position in it, and the shard if one more were added.
    A null text has no bytes. Placement depends on the id and the tree only; rows with a null id
    share a shard. An empty table gives an empty result.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    placed = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32")).select(
        "*", shard_of(tree, "id").alias("shard"), shard_of(grown(tree), "id").alias("grown_shard")), "shards")
    return with_positions(placed, ["shard"], ["id", "text_crc32"]).select(
        "id", "size", "text_crc32", "shard", F.col("position").alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table on eight shards of equal weight, placed by document id alone."""
    return assign_shards(table(spark, base, "documents"), even_tree(8)).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")

"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Documents are linked when their sets of word shingles have a Jaccard similarity of at least a
threshold; groups are the connected components of those links.

1.  Every document gets a signature of ``SYMBOLS`` b-bit minimum hashes of its shingles. Two
    documents differ in about ``(1 - similarity) * SYMBOLS`` symbols.
2.  Documents with equal sets are one from here on, so groups of exact copies cost nothing more.
3.  The first ``CHUNKS * CHUNK`` symbols are split into chunks. If two signatures differ in fewer
    than ``2 * CHUNKS`` of them, some chunk has at most one error (pigeonhole). Each chunk is
    therefore indexed once for every symbol that may be wrong, by the other symbols: all pairs
    within that distance meet under at least one key. This holds for the distance on the indexed
    symbols only; the distance on all ``SYMBOLS`` is a later filter on the pairs that met.
4.  Documents that share a key are compared on whole signatures, in tiles of bounded size. From a
    large bucket only a spanning forest of the closest pairs goes on to the check on full sets.
5.  When those links have merged, the documents of large buckets that still hold several components
    meet again with their texts, and all pairs of different components are checked within the tile.
    So no link that could join two groups is left out, and a group never becomes rows of its pairs.

A pair at a similarity of exactly 0.75 exceeds the signature distances with a probability of
about 1 in 50,000; closer pairs far less often. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import words
from .components import components, roots
from .storage import stored, table

SYMBOLS, CHUNKS, CHUNK = 128, 8, 3
SMALL, TILE = 8, 1024
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, SYMBOLS, dtype=np.uint64) | np.uint64(1)


def allowed_distance(similarity: float) -> int:
    """Differing symbols that a pair of this similarity exceeds with negligible probability."""
    mean = SYMBOLS * (1 - similarity)
    return min(SYMBOLS, int(mean + 4.5 * (mean * similarity) ** 0.5) + 1)


def _sign(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.slices(batch["text"]):
                hashes, at = words.shingles(*words.word_hashes(texts), shingle_words)
                filled = np.flatnonzero(np.diff(at))
                sizes, keys = np.zeros(len(texts), dtype=np.int64), np.zeros((2, len(texts)), dtype=np.uint64)
                for i in filled:
                    own = np.unique(hashes[at[i]:at[i + 1]])
                    sizes[i], keys[0, i], keys[1, i] = len(own), own.sum(), np.bitwise_xor.reduce(own * own[0])
                symbols = np.zeros((len(texts), SYMBOLS), dtype=np.uint16)
                if len(filled):
                    for k, factor in enumerate(_FACTORS):
                        lowest = np.minimum.reduceat(hashes * factor, at[filled])
                        symbols[filled, k] = (lowest >> np.uint64(16)).astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, len(texts)), pa.array(sizes), *map(pa.array, keys.view(np.int64)),
                     pa.array([s.tobytes() for s in symbols], pa.binary())],
                    ["id", "n_shingles", "set_sum", "set_xor", "signature"])
    return run


def _index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, chunk and symbol left out: the key made of the chunk's other symbols."""
    for batch in batches:
        if not len(batch):
            continue
        symbols = np.frombuffer(b"".join(batch["signature"].to_pylist()), dtype=np.uint16).reshape(-1, SYMBOLS)
        for chunk in range(CHUNKS):
            for part, pick in enumerate(combinations(range(chunk * CHUNK, (chunk + 1) * CHUNK), CHUNK - 1)):
                key = np.full(len(symbols), chunk * CHUNK + part, dtype=np.int64)
                for i in pick:
                    key = key << 16 | symbols[:, i]
                yield pa.RecordBatch.from_arrays([pa.array(key), batch["id"]], ["key", "id"])


def _forest(p: np.ndarray, q: np.ndarray, distance: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the closest pairs."""
    order = np.argsort(distance, kind="stable")
    p, q = p[order], q[order]
    chosen, root = np.zeros(len(p), dtype=bool), np.arange(n)
    while True:
        rp, rq = root[p], root[q]
        cross = np.flatnonzero(rp != rq)
        if not len(cross):
            return p[chosen], q[chosen]
        best = np.full(n, len(p))
        np.minimum.at(best, rp[cross], cross)
        np.minimum.at(best, rq[cross], cross)
        chosen[best[best < len(p)]] = True
        root = roots(p[chosen], q[chosen], n)


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of the first key under which two signatures meet."""
    same = (a[:, :CHUNKS * CHUNK] == b[:, :CHUNKS * CHUNK])
    meet = [same[:, list(pick)].all(axis=1) for c in range(CHUNKS)
            for pick in combinations(range(c * CHUNK, (c + 1) * CHUNK), CHUNK - 1)]
    return np.argmax(np.stack(meet, axis=1), axis=1)


def _similar(texts: list, p: np.ndarray, q: np.ndarray, similarity: float, shingle_words: int) -> np.ndarray:
    """Which pairs of positions in ``texts`` have similar enough shingle sets; ``p`` is sorted."""
    used, place = np.unique(np.concatenate([p, q]), return_inverse=True)
    p, q = place[:len(p)], place[len(p):]
    sets = []
    for _, part in words.slices(pa.array([texts[i] for i in used], pa.binary())):
        hashes, at = words.shingles(*words.word_hashes(part), shingle_words)
        sets += [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
    size = np.array([len(s) for s in sets], dtype=np.int64)
    first = np.cumsum(size) - size
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    both, own = np.empty(len(p), dtype=np.int64), np.zeros(len(shingle), dtype=np.int64)
    for i in np.unique(p):
        mine = shingle[first[i]:first[i] + size[i]]
        own[mine] = 1
        pairs = slice(*np.searchsorted(p, [i, i + 1]))
        for a in range(pairs.start, pairs.stop, 256):
            others = q[a:min(a + 256, pairs.stop)]
            begin = np.cumsum(size[others]) - size[others]
            at = np.arange(size[others].sum()) + np.repeat(first[others] - begin, size[others])
            both[a:a + len(others)] = np.add.reduceat(own[shingle[at]], begin)
        own[mine] = 0
    return 10000 * both >= round(similarity * 10000) * (size[p] + size[q] - both)


def _compare(similarity: float, shingle_words: int, merged: bool):
    """Pairs of each tile that may be similar.

    ``merged``: rows have texts, and the result is a spanning forest of the confirmed links between
    different components; a pair counts only under the first key that it shares.
    """
    allowed, limit = allowed_distance(similarity), 0 if merged else SMALL

    def likely(s, size, p, q):
        ok = np.minimum(size[p], size[q]) >= similarity * np.maximum(size[p], size[q]) - 1e-6
        p, q = p[ok], q[ok]
        distance = np.concatenate([(s[p[i:i + 65536]] != s[q[i:i + 65536]]).sum(axis=1)
                                   for i in range(0, len(p), 65536)] or [np.empty(0, dtype=int)])
        near = distance <= allowed
        return p[near], q[near], distance[near]

    def tile(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        s = np.frombuffer(b"".join(rows["signature"].to_pylist()), dtype=np.uint16).reshape(-1, SYMBOLS)
        size, part, group = (rows[c].to_numpy() for c in ("n_shingles", "part", "component"))
        found = []
        for i in range(0, len(s), 64):
            p, q = np.nonzero(np.arange(i, min(i + 64, len(s)))[:, None] < np.arange(len(s)))
            p = p + i
            if merged:
                apart = (group[p] != group[q]) & ((part[p] != part[q]) | (rows["i"][0].as_py() == rows["j"][0].as_py()))
                p, q = p[apart], q[apart]
            found.append(likely(s, size, p, q))
        p, q, distance = map(np.concatenate, zip(*found))
        if merged:
            mine = _first_shared(s[p], s[q]) == rows["key"][0].as_py() >> 16 * (CHUNK - 1)
            p, q, distance = p[mine], q[mine], distance[mine]
            if len(p):
                sure = _similar(rows["text"].to_pylist(), p, q, similarity, shingle_words)
                p, q, distance = p[sure], q[sure], distance[sure]
        return _forest(p, q, distance, len(s))

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        """``rows`` hold whole tiles, in order."""
        ids, code = rows["id"].to_numpy(), np.stack([rows[c].to_numpy() for c in ("key", "i", "j")])
        edge = np.flatnonzero(np.concatenate([[True], (code[:, 1:] != code[:, :-1]).any(axis=0), [True]]))
        length = np.diff(edge)
        out = []
        small = np.repeat(length <= limit, length)
        if small.any():
            own = rows.filter(pa.array(small))
            s = np.frombuffer(b"".join(own["signature"].to_pylist()), dtype=np.uint16).reshape(-1, SYMBOLS)
            tile_of, at, size = np.repeat(np.arange(len(length)), length)[small], ids[small], own["n_shingles"].to_numpy()
            for lag in range(1, SMALL):
                p = np.flatnonzero(tile_of[lag:] == tile_of[:-lag])
                p, q, _ = likely(s, size, p, p + lag)
                out.append((at[p], at[q]))
        for k in np.flatnonzero(length > limit):
            p, q = tile(rows.slice(edge[k], length[k]))
            out.append((ids[edge[k] + p], ids[edge[k] + q]))
        a, b = map(np.concatenate, zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            if not len(held):
                continue
            code = np.stack([held[c].to_numpy() for c in ("key", "i", "j")])
            cut = len(held) - int(np.argmax((code[:, ::-1] != code[:, -1:]).any(axis=0)))
            if cut < len(held):
                yield pairs(held.slice(0, cut))
                held = held.slice(cut).combine_chunks()
        if held is not None and len(held):
            yield pairs(held)
    return run


def _confirm(similarity: float, shingle_words: int):
    """Keep the pairs whose full shingle sets are similar enough."""
    percent = round(similarity * 10000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), dtype=bool)
            for first, left in words.slices(batch["text_u"]):
                right = batch["text_v"].slice(first, len(left)).cast(pa.binary()).to_pylist()
                sets = []
                for texts in (left, right):
                    sets.append(words.shingles(*words.word_hashes(texts), shingle_words))
                for i in range(len(left)):
                    a, b = (np.unique(h[at[i]:at[i + 1]]) for h, at in sets)
                    both = len(a) + len(b) - len(np.union1d(a, b))
                    keep[first + i] = both > 0 and 10000 * both >= percent * (len(a) + len(b) - both)
            yield pa.RecordBatch.from_arrays(
                [batch["u"].filter(pa.array(keep)), batch["v"].filter(pa.array(keep))], ["u", "v"])
    return run


def _tiles(members: DataFrame, *more: str) -> DataFrame:
    """Deal the members of large buckets over tiles, so that every pair of members meets in one."""
    parts = F.ceil(F.col("n") / TILE).cast("int")
    return (members.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .select("key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                    "part", "id", "n_shingles", "signature", "component", *more)
            .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          similarity: float = 0.75, shingle_words: int = 5) -> DataFrame:
    """Group near-duplicate documents; returns ``id, n_shingles, component, kept`` per row.

    ``n_shingles`` is the size of the shingle set, ``component`` the smallest id of the group,
    ``kept`` whether the row's id is that one. A text with fewer words than a shingle is one
    shingle. Documents without text or words are linked with nothing. Rows with the same id count
    as one document; rows with a null id are returned as kept and without a component. Other
    columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(rows.mapInArrow(
        _sign(shingle_words), "id long, n_shingles long, set_sum long, set_xor long, signature binary"), "signatures")
    same = ["n_shingles", "set_sum", "set_xor"]
    sets = stored(signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*same).agg(
        F.min("id").alias("id"), F.min_by("signature", "id").alias("signature")), "sets")

    keys = sets.select("id", "signature").mapInArrow(_index_keys, "key long, id long")
    # stored, so that the join below reads both sides from plain exchanges and a hot key can be split
    buckets = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    members = stored(keys.join(buckets, "key").join(sets.select("id", "n_shingles", "signature"), "id"), "buckets")
    texts = stored(rows.join(members.select("id").distinct(), "id").dropDuplicates(["id"]), "texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        sides = [texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in ("u", "v")]
        return pairs.distinct().join(sides[0], "u").join(sides[1], "v").select("u", "v", "text_u", "text_v") \
            .mapInArrow(_confirm(similarity, shingle_words), "u long, v long")

    close = _tiles(members.withColumn("component", F.col("id"))).mapInArrow(_compare(similarity, shingle_words, False), "u long, v long")
    links = stored(confirmed(close), "links")
    merged = components(links)

    large = members.where(F.col("n") > SMALL).join(merged, "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    split = large.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b")
    apart = large.join(stored(split.select("key"), "buckets"), "key").join(texts, "id") \
        .withColumn("text", F.col("text").cast("binary"))
    apart = _tiles(apart, "text").mapInArrow(_compare(similarity, shingle_words, True), "u long, v long")
    merged = components(stored(apart, "links").unionByName(
        merged.select(F.col("id").alias("u"), F.col("component").alias("v"))))

    group = sets.select(*same, F.col("id").alias("lowest")).join(
        merged.withColumnRenamed("id", "lowest"), "lowest", "left") \
        .select(*same, F.coalesce("component", "lowest").alias("component"))
    return signed.join(group, same, "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")) \
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(table(spark, base, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pipeline stage: one document of each near-duplicate group stays."""
    kept = near_duplicate_groups(docs).where("kept").select(F.col("id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")

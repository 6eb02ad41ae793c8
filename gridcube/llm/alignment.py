"""Alignment of two tokenizers on the same texts.

Both token sequences of a text cover the same bytes. Sorted by their first byte, tokens form a group until one starts where
all earlier ones have ended. Within the groups, tokens whose bytes overlap are linked. The links of
the whole table tell which tokens of the first tokenizer each token of the second one mostly stands for.

Texts are handled in blocks of a few megabytes. A block lists its different links once and its texts refer to that
list, so what is shuffled to count the links, and to bring the counts back, is much less than the links themselves.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .packing import WordTokens
from .storage import stored, table
from .words import slices

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How byte-level tokenizers split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What follows a token in the written form of the groups: nothing, a token of its side, the other side, a new group.
FOLLOWS = ("", ",", "|", ";")


class ByteTokens:
    """A byte-level BPE tokenizer from a ``tokenizers`` file; special tokens in a text are plain text."""

    def __init__(self, path: str):
        import tiktoken
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"] for token in content["added_tokens"]}
        byte = {chr(WordTokens.BYTES.get(b, b)): b for b in range(256)}
        ids = {bytes(map(byte.__getitem__, entry)): i for entry, i in content["model"]["vocab"].items()
               if entry not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
        self.entries = [b""] * (max(ids.values()) + 1)
        for entry, i in ids.items():
            self.entries[i] = entry

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(" " + text), dtype=np.int64)


class PieceTokens:
    """A sentencepiece model; it puts a blank before each text by itself."""

    def __init__(self, path: str):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.entries = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), dtype=np.int64)


@lru_cache(maxsize=4)
def _load(path: str):
    """Tokenizer, length of each token in bytes, and each id written out with what may follow it."""
    tokens = (ByteTokens if path.endswith(".json") else PieceTokens)(path)
    return tokens, np.array(list(map(len, tokens.entries))), [f"{i}{f}" for i in range(len(tokens.entries)) for f in FOLLOWS]


def _encode(text: bytes | None, tokenizers) -> list[np.ndarray]:
    """Ids by each tokenizer; none if the text is empty or a tokenizer doesn't give its bytes back."""
    ids = [tokens.encode(text.decode()) for tokens, _, _ in tokenizers] if text else []
    for (tokens, _, _), found in zip(tokenizers, ids):
        if b"".join(map(tokens.entries.__getitem__, found.tolist())) != b" " + text:
            ids = []
    return ids or [np.empty(0, dtype=np.int64)] * 2


def group_tokens(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray) -> np.ndarray:
    """Number of the group of each token, first those of A, then those of B.

    All are sorted by start; a group ends where a start reaches the greatest end so far.
    """
    start, end = np.concatenate([a_start, b_start]), np.concatenate([a_end, b_end])
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    groups = np.empty(len(start), dtype=np.int64)
    groups[order] = np.cumsum(np.concatenate([[False], start[order][1:] >= reached[:-1]])) if len(start) else 0
    return groups


def link_tokens(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of an A and a B token whose bytes overlap, in order."""
    first = np.searchsorted(b_end, a_start, side="right")
    links = np.searchsorted(b_start, a_end, side="left") - first
    a = np.repeat(np.arange(len(a_start)), links)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(links) - links, links) + first[a]


def _written(groups: np.ndarray, ids: tuple[np.ndarray, np.ndarray], names: tuple[list[str], list[str]],
             docs: np.ndarray, n_docs: int) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
    order = np.lexsort((side, groups))
    groups, side, docs = groups[order], side[order], docs[order]
    follows = np.where(np.diff(groups) > 0, 3, np.where(np.diff(side) != 0, 2, 1))
    follows = np.append(np.where(np.diff(docs) > 0, 0, follows), 0)
    both = names[0] + names[1]
    at = 4 * np.concatenate(ids)[order] + len(names[0]) * side + follows
    parts = list(map(both.__getitem__, at.tolist()))
    bounds = np.searchsorted(docs, np.arange(n_docs + 1)).tolist()
    return ["".join(parts[a:b]) for a, b in zip(bounds, bounds[1:])]


PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])
ALIGNED = ("block long, id long, n_a long, n_b long, n_groups long, groups string, links binary, "
           "pairs array<struct<a: int, b: int, n: long>>")


def _align(a_path: str, b_path: str):
    def block(number: int, ids: pa.Array, texts: list[bytes | None], tokenizers) -> pa.RecordBatch:
        encoded = [_encode(text, tokenizers) for text in texts]
        n, ends = len(texts), []
        counts = [np.array([len(e[side]) for e in encoded]) for side in (0, 1)]
        both = tuple(np.concatenate([e[side] for e in encoded]) for side in (0, 1))
        for side in (0, 1):
            lengths = tokenizers[side][1][both[side]]
            ends += [np.cumsum(lengths) - lengths, np.cumsum(lengths)]
        docs = np.concatenate([np.repeat(np.arange(n), c) for c in counts])
        groups = group_tokens(*ends)
        # groups never span two texts, as both sides of a text end at the same byte
        bounds = np.searchsorted(docs[:counts[0].sum()], np.arange(n + 1))
        last = np.concatenate([[-1], groups[:counts[0].sum()]])[bounds]
        a, b = link_tokens(*ends)
        pairs, links, times = np.unique(both[0][a] << 32 | both[1][b], return_inverse=True, return_counts=True)
        bounds = np.searchsorted(docs[a], np.arange(n + 1)).tolist()
        links = links.astype(np.int32)
        listed = pa.StructArray.from_arrays([pa.array((pairs >> 32).astype(np.int32)),
                                             pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(times)], fields=list(PAIR))
        texts_groups = _written(groups, both, (tokenizers[0][2], tokenizers[1][2]), docs, n) if len(docs) else [""] * n
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(n + 1, number)), pa.concat_arrays([ids, pa.nulls(1, pa.int64())]),
            *(pa.array([*c.tolist(), None], pa.int64()) for c in (*counts, np.diff(last))),
            pa.array([*texts_groups, None], pa.string()),
            pa.array([*(links[s:e].tobytes() for s, e in zip(bounds, bounds[1:])), None], pa.binary()),
            pa.concat_arrays([pa.nulls(n, pa.list_(PAIR)), pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), listed)])],
            ["block", "id", "n_a", "n_b", "n_groups", "groups", "links", "pairs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, number = (_load(a_path), _load(b_path)), TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in slices(batch["text"]):
                yield block(number, batch["id"].slice(first, len(texts)), texts, tokenizers)
                number += 1
    return run


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of two tokenizers in groups that cover the same bytes, with their links.

    A ``.json`` path is a byte-level ``tokenizers`` file, any other a sentencepiece model; both lie at the same
    path on every machine. Returns a row per text: ``id``, the numbers of tokens ``n_a, n_b`` and of groups, and
    ``groups`` written as ``a1,a2|b1;a3|b2,b3``. ``links`` numbers entries of the list ``pairs`` (A id, B id, links) that closes each
    ``block`` in a row of its own. A text that is null or empty, or that a tokenizer doesn't give back byte
    by byte, has no tokens. Repeated rows and null ids are kept as they are; an empty table gives an empty result.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(_align(a_path, b_path), ALIGNED)


def token_pairs(aligned: DataFrame) -> DataFrame:
    """How often each A id is linked to each B id: ``a, b, n, best``; ``best`` marks the highest ``n`` of a B id."""
    pairs = aligned.where("pairs IS NOT NULL").select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("n").alias("n"))
    return pairs.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def _weigh(names: list[str]):
    def run(docs: pa.Table, weights: pa.Table) -> pa.Table:
        at = weights["at"].to_numpy()
        n, best = np.zeros(len(at), dtype=np.int64), np.zeros(len(at), dtype=np.int64)
        n[at], best[at] = weights["n"].to_numpy(), weights["best"].to_numpy()
        links = [np.frombuffer(x.as_py(), dtype=np.int32) for x in docs["links"]]
        columns = [[len(x) for x in links], [int(best[x].sum()) for x in links], [int(n[x].sum()) for x in links]]
        return pa.table([*(docs[c] for c in names), *(pa.array(c, pa.int64()) for c in columns)],
                        names=[*names, "n_links", "n_best", "count_sum"])
    return run


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Replace the links of each text by figures: ``n_links``, ``n_best`` and ``count_sum``.

    A link weighs as much as there are links between its two ids in the whole table. ``n_best`` counts the links that are the
    most frequent of their B id, ties included. ``aligned`` is read several times, so store it first.
    """
    lists = aligned.where("pairs IS NOT NULL").select("block", F.posexplode("pairs").alias("at", "pair"))
    weights = lists.select("block", "at", "pair.a", "pair.b").join(token_pairs(aligned), ["a", "b"]) \
        .select(F.col("block").alias("own_block"), "at", "n", "best")
    texts = aligned.where("pairs IS NULL").drop("pairs")
    kept = texts.drop("block", "links")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return texts.groupBy("block").cogroup(weights.groupBy("own_block")).applyInArrow(
        _weigh(kept.columns), f"{schema}, n_links long, n_best long, count_sum long")


def document_alignment(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table under a byte-level and a sentencepiece tokenizer: groups, links and their weights."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(table(spark, base, "documents"), os.path.join(folder, BYTE_TOKENIZER),
                           os.path.join(folder, PIECE_TOKENIZER))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return weigh_links(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignment")) \
        .withColumnRenamed("id", "doc_id") \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

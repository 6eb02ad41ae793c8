"""Packing documents into training sequences by their length histogram.

Documents are tokenized and cut into pieces of at most one sequence. Only the number of pieces of
each length goes to the driver. Shortest-pack-first places the lengths there, longest first: each
goes to the open packs that are shortest so far, many at once, by splitting pattern counts. The
patterns are then joined back by rank: the n-th piece of a length takes the n-th place that the
patterns hold for that length.

Documents that have an order, such as that of a mixture of sources, are packed stretch by stretch:
the pieces of some successive turns share their sequences, and the sequences follow the turns. Each
stretch is of bounded size and has its own histogram, so nothing about them goes to the driver.
"""

from __future__ import annotations

import heapq
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .mixing import mix_sources
from .storage import stored, table

TOKENIZER = "word_bpe_49k.json"
PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, run int, rank long"
#: Turns of a mixture that are packed together: a few megabytes of text.
STRETCH = 64


class WordTokens(dict):
    """Token ids of single words, as bytes, each looked up once.

    For tokenizers that drop white space: the ids of a text are then those of its words in a row.
    Words of plain letters skip the tokenizer's text clean-up and go straight to its model.
    """

    LIMIT = 1_000_000
    #: How byte-level models write each byte: printable ones as themselves, others from 256 on.
    PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
    BYTES = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        core = text.rstrip(".,")
        if core.isalpha() and max(core) < "Ā" and len(text) - len(core) < 2:
            plain = core.lower().encode().decode("latin-1").translate(self.BYTES)
            ids = [t.id for part in (plain, text[len(core):]) if part for t in self.model.tokenize(part)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = found = array("I", ids).tobytes()
        return found

    def encode(self, text: bytes) -> bytes:
        """Little-endian 32-bit ids of a text."""
        if len(self) > self.LIMIT:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


def _pieces(tokenizer: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = WordTokens(tokenizer), TaskContext.get().partitionId()
        seen, end = np.zeros(capacity + 1, dtype=np.int64), array("I", [end_id]).tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary())):
                ids = words.encode(text.as_py() or b"") + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    n = len(piece) // 4
                    rows.append((doc, at // 4, n, zlib.crc32(piece), len(ids) // 4, task, seen[n]))
                    seen[n] += 1
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), pa.int32() if i == 5 else pa.int64()) for i, c in enumerate(columns)],
                ["id", "start", "length", "ids_crc32", "doc_tokens", "run", "rank"])
    return run


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns ``(count, lengths)`` that hold every piece of the histogram."""
    packs: list[tuple[int, int, int, tuple[int, ...]]] = []  # used, number, count, lengths; shortest first
    patterns, number = [], 0
    for length in sorted(histogram, reverse=True):
        left, grown = histogram[length], []
        while left and packs and packs[0][0] + length <= capacity:
            used, _, count, lengths = heapq.heappop(packs)
            take = min(left, count)
            if take < count:
                number += 1
                heapq.heappush(packs, (used, number, count - take, lengths))
            grown.append((take, (*lengths, length)))
            left -= take
        each = capacity // length
        if left >= each:
            grown.append((left // each, (length,) * each))
        if left % each:
            grown.append((1, (length,) * (left % each)))
        for count, lengths in grown:
            if sum(lengths) == capacity:
                patterns.append((count, lengths))
            else:
                number += 1
                heapq.heappush(packs, (sum(lengths), number, count, lengths))
    return patterns + [pack[2:] for pack in packs]


def _places(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows of length, first rank, first sequence and offset, sorted; a row serves one rank per pack."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + count
            offset += length
        sequence += count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def _place(places: np.ndarray):
    key = places[:, 0] << 44 | places[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["rank"].to_numpy()
            row = places[np.searchsorted(key, batch["length"].to_numpy() << 44 | rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                [*batch.schema.names[:5], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens; one row per piece.

    ``tokenizer`` is a ``tokenizers`` file, of a kind that drops white space, at the same path on
    every machine. Each document ends with ``end_id``; a null text counts as empty and so holds
    that token alone. Returns ``id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    Repeated ids are packed like any other document. An empty table gives an empty result.
    """
    pieces = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                    .mapInArrow(_pieces(tokenizer, capacity, end_id), PIECES), "pieces")
    counts = pieces.groupBy("run", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("run", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = dict(counts.groupBy("length").agg(F.sum("n")).collect())
    places = _places(shortest_pack_first(histogram, capacity))
    return pieces.join(offsets, ["run", "length"]) \
        .select("id", "start", "length", "ids_crc32", "doc_tokens", (F.col("rank") + F.col("before")).alias("rank")) \
        .mapInArrow(_place(places), "id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                    "sequence_id long, offset long")


def _pack_stretch(capacity: int):
    """Pack the pieces of one stretch; sequences are numbered from 0.

    Packs are made by length, and sources differ in length. Steps of the golden ratio deal the packs of
    every length evenly over the stretch, so no source comes first in it.
    """
    def run(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([(c, "ascending") for c in ("turn", "place", "id", "start")])
        length = pieces["length"].to_numpy()
        order = np.argsort(length, kind="stable")
        lengths, first, counts = np.unique(length[order], return_index=True, return_counts=True)
        rank = np.empty(len(length), dtype=np.int64)
        rank[order] = np.arange(len(length)) - np.repeat(first, counts)
        places = _places(shortest_pack_first(dict(zip(lengths.tolist(), counts.tolist())), capacity))
        row = places[np.searchsorted(places[:, 0] << 44 | places[:, 1], length << 44 | rank, side="right") - 1]
        pack = row[:, 2] + rank - row[:, 1]
        dealt = np.argsort(np.argsort(np.arange(pack.max() + 1) * (5 ** 0.5 - 1) / 2 % 1))
        return pieces.select(["stretch", "id", "start", "length", "ids_crc32", "doc_tokens"]) \
            .append_column("sequence", pa.array(dealt[pack])) \
            .append_column("offset", pa.array(row[:, 3]))
    return run


def pack_in_turn(docs: DataFrame, turns: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text", stretch: int = STRETCH) -> DataFrame:
    """Like ``pack_documents``, with sequences numbered in the order of ``turns`` (``id, turn, place``).

    Documents share a sequence only within ``stretch`` successive turns, so any longer part of the
    result holds the sources in the proportions of those turns. Documents of one id take its first turn.
    """
    pieces = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(_pieces(tokenizer, capacity, end_id), PIECES).drop("run", "rank")
    first = turns.groupBy(F.col("id").cast("long").alias("_id")).agg(F.min(F.struct("turn", "place")).alias("_turn"))
    packed = stored(
        pieces.join(first, F.col("id").eqNullSafe(F.col("_id"))).select(*pieces.columns, "_turn.turn", "_turn.place")
        .withColumn("stretch", F.floor(F.col("turn") / stretch)).groupBy("stretch").applyInArrow(
            _pack_stretch(capacity), "stretch long, id long, start long, length long, ids_crc32 long, "
                                     "doc_tokens long, sequence long, offset long"), "packed")
    # sequences before each stretch: summed within groups of stretches, then over the groups
    counts = packed.groupBy("stretch").agg((F.max("sequence") + 1).alias("n")) \
        .withColumn("part", F.floor(F.col("stretch") / 4096))
    until = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("n").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(until), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("part").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(parts, "part") \
        .select("stretch", (F.col("before") + F.col("earlier")).alias("before"))
    return packed.join(before, "stretch").select(
        "id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("sequence")).alias("sequence_id"), "offset")


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)) \
        .withColumnRenamed("id", "doc_id")


def pack_kept_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pipeline stage: pack what is left into training sequences, in the order of the mixture.

    A table read back has lost the order of its rows, so the turns are worked out again; they depend on the rows alone.
    """
    return pack_in_turn(docs, mix_sources(docs), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)) \
        .withColumnRenamed("id", "doc_id")

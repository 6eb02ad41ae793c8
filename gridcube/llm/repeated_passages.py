"""Passages that several documents share, found with a sparse suffix array.

Suffixes start only at minimisers: words whose run of ``RUN`` words has the smallest hash within
some ``WINDOW`` of neighbours. The choice depends on the text alone, so a passage gets the same
suffixes wherever it stands, and one of them lies near its start. Suffixes whose first words occur
in one document only are dropped. The others are sorted over the whole cluster by the words that
follow, neighbours that begin alike are compared, and matches are extended to the left and right.
Long matches come out whole because those of successive suffixes overlap.

The sort spreads the suffixes of a very common passage over many tasks. A passage that goes on in
another task has the same words on the right as the first or last suffix of its own task, because
all suffixes between share them. Each task gives a key to every such passage, one row for all its
documents if it found several, and the keys are compared over the whole cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import words
from .storage import stored, table

RUN = 5
#: Suffixes compared at a time.
CHUNK = 50_000


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` over the ``width`` values from each position on; the array's end counts as cut off."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.concatenate([pick(values[:-step], values[step:]), values[-step:]]) if step < len(values) else values
        done += step
    return values


def minimisers(hashes: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Positions of all words that start the smallest run of some window within one text."""
    runs, first = words.shingles(hashes, bounds, RUN)
    counts = np.diff(first)
    at = np.arange(len(runs)) - np.repeat(first[:-1], counts)
    whole = at + window <= np.repeat(counts, counts)
    lowest = np.where(whole, _slide(runs, window, np.minimum), 0)
    chosen = _slide(lowest[::-1], window, np.maximum)[::-1] == runs
    return (np.repeat(bounds[:-1], counts) + at)[chosen & (np.repeat(counts, counts) >= window)]


def _suffixes(window: int, prefix: int):
    """The chosen suffixes of each text, with a hash of their first ``prefix`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.slices(batch["text"]):
                hashes, bounds = words.word_hashes(texts)
                at = minimisers(hashes, bounds, window)
                text = np.searchsorted(bounds, at, side="right") - 1
                fits = at + prefix <= bounds[text + 1]
                at, text = at[fits], text[fits]
                starts = words.rolling(hashes, at, prefix)
                rows = batch["row"].to_numpy()[first:first + len(texts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[text]), pa.array((at - bounds[text]).astype(np.int32)), pa.array(starts.view(np.int64))],
                    ["row", "word", "start"])
    return run


def _contexts(window: int, prefix: int):
    """What stands left and right of the shared first words of each suffix, two bytes a word, 0 beyond the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = np.arange(window - 1)
        for batch in batches:
            for first, texts in words.slices(batch["text"]):
                hashes, bounds = words.word_hashes(texts)
                symbols = np.concatenate([(hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1), [np.uint16(0)]])
                part = batch.slice(first, len(texts))
                chosen = [np.array(w, dtype=np.int64) for w in part["words"].to_pylist()]
                text = np.repeat(np.arange(len(texts)), [len(c) for c in chosen])
                word = np.concatenate(chosen)
                at, low, high = word + bounds[text], bounds[text][:, None], bounds[text + 1][:, None]
                right, left = at[:, None] + prefix + reach, at[:, None] - 1 - reach
                right, left = (symbols[np.where((x >= low) & (x < high), x, len(hashes))] for x in (right, left))
                take = pa.array(text)
                starts = words.rolling(hashes, at, prefix).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(starts), *(pa.array([r.tobytes() for r in side], pa.binary()) for side in (right, left)),
                     part["row"].take(take), pa.array(word.astype(np.int32)), part["id"].take(take)],
                    ["start", "right", "left", "row", "word", "id"])
    return run


CONTEXT = "start long, right binary, left binary, row long, word int, id long"
ORDER = ["start", "right", "left", "row", "word"]


def _chained(symbols: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, 2, ... symbols of each row; 0 where the text has ended."""
    out = np.ones((symbols.shape[1] + 1, len(symbols)), dtype=np.uint64)
    for i, column in enumerate(symbols.T):
        out[i + 1] = np.where((column == 0) | (out[i] == 0), 0, words.mix(out[i] * np.uint64(65537) + column))
    return out


def _extend(start: np.ndarray, right: np.ndarray, left: np.ndarray, rows: np.ndarray, ids: np.ndarray, reach: np.ndarray):
    """Extend matching suffixes; returns words gained to the left and right (-1: no match), and the other id.

    Also returns the passages that other tasks may hold, those with at most ``reach`` words on the
    right: position, words to the left, key, and smallest and largest row and id.

    A long enough passage around a suffix begins 0, 1, 2, ... words before it. For each of these
    beginnings the suffixes are sorted by the passage, and equal neighbours from different
    documents match. All beginnings together give the whole match on both sides.
    """
    n, width = len(start), right.shape[1]
    less, more, match = np.full(n, -1), np.full(n, -1), np.full(n, np.iinfo(np.int64).max)
    before, after, shared = _chained(left), _chained(right), [np.empty((7, 0), dtype=np.int64)]
    for back in range(width + 1):
        here = np.flatnonzero((before[back] != 0) & (after[width - back] != 0))
        passage = words.mix(start[here].view(np.uint64) ^ before[back][here]) + after[width - back][here]
        order = np.argsort(passage)
        here, passage = here[order], passage[order]
        first = np.flatnonzero(np.concatenate([[True], passage[1:] != passage[:-1]])[:len(here)])
        if not len(first):
            continue
        size = np.diff(np.append(first, len(here)))
        a, b, low, high = (np.repeat(pick.reduceat(of[here], first), size) for of in (rows, ids) for pick in (np.minimum, np.maximum))
        several = a != b
        told = ~several
        told[first] = True
        told &= reach[here] >= width - back
        shared.append(np.stack([x[told] for x in (here, np.full(len(here), back), passage.view(np.int64), a, b, low, high)]))
        own, low, high = here[several], low[several], high[several]
        less[own] = back
        more[own] = np.maximum(more[own], width - back)
        match[own] = np.minimum(match[own], np.where(low == ids[own], high, low))
    return less, more, match, np.concatenate(shared, axis=1)


def _match(window: int, prefix: int):
    def spans(part: pa.Table, edges: list[dict]) -> Iterator[pa.RecordBatch]:
        start, rows, word, ids = (part[c].to_numpy() for c in ("start", "row", "word", "id"))
        right, left = (np.frombuffer(b"".join(part[c].to_pylist()), dtype=np.uint16).reshape(len(part), window - 1)
                       for c in ("right", "left"))
        reach = np.full(len(part), -1)
        for edge in edges:
            own = np.flatnonzero(start == edge["start"])
            same = right[own] == np.frombuffer(edge["right"], dtype=np.uint16)
            reach[own] = np.maximum(reach[own], np.logical_and.accumulate(same, axis=1).sum(axis=1))
        less, more, match, shared = _extend(start, right, left, rows, ids, reach)
        found = np.flatnonzero(more >= 0)
        columns = [rows[found], ids[found], word[found] - less[found], word[found] + prefix + more[found], match[found]]
        yield pa.RecordBatch.from_arrays([*(pa.array(c.astype(np.int64)) for c in columns),
                                          *[pa.nulls(len(found), pa.int64())] * 5], _SPAN_NAMES)
        at, back, *keys = shared
        first = word[at] - back
        yield pa.RecordBatch.from_arrays([*map(pa.array, (rows[at], ids[at], first, first + prefix + window - 1)),
                                          pa.nulls(len(at), pa.int64()), *map(pa.array, keys)], _SPAN_NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, edges = None, []
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            edges = edges or rows.slice(0, 1).to_pylist()
            held = rows if held is None else pa.concat_tables([held, rows])
            last = int(np.searchsorted(held["start"].to_numpy(), held["start"][-1].as_py()))
            if last >= CHUNK:  # suffixes that begin alike stay together
                yield from spans(held.slice(0, last), edges)
                held = held.slice(last)
        if held is not None:
            yield from spans(held, edges + held.slice(len(held) - 1).to_pylist())
    return run


_SPAN_NAMES = ["row", "id", "first", "last", "match", "key", "low_row", "high_row", "low_id", "high_id"]
SPAN = ", ".join(f"{name} long" for name in _SPAN_NAMES)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that also stand in another document.

    Returns ``id, first_word, n_words, match_id``: one row per longest stretch of such passages in
    a document, words counted from 0, with the smallest id among the documents compared. A-Z count
    as a-z, and white space only separates words. Passages repeated within one document alone don't
    count, nor do identical rows of one id. Null texts and rows with a null id have none. An empty
    table gives an empty result.
    """
    window = min_words // 2
    prefix = min_words - window + 1  # a shared passage holds these words from one of its suffixes on
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .where("id IS NOT NULL AND text IS NOT NULL").withColumn("row", F.xxhash64("id", "text"))
    suffixes = stored(rows.select("row", "text").mapInArrow(
        _suffixes(window, prefix), "row long, word int, start long"), "suffixes")
    # stored, so that the join below reads both sides from plain exchanges and a hot passage can be split
    shared = stored(suffixes.groupBy("start").agg(F.min("row").alias("a"), F.max("row").alias("b")).where("a <> b")
                    .select("start"), "shared")
    chosen = suffixes.join(shared, "start").groupBy("row").agg(F.collect_set("word").alias("words"))
    contexts = rows.join(chosen, "row").select("row", "id", "text", "words") \
        .mapInArrow(_contexts(window, prefix), CONTEXT)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = stored(contexts.repartitionByRange(tasks, *ORDER).sortWithinPartitions(*ORDER)
                   .mapInArrow(_match(window, prefix), SPAN), "spans")
    same = Window.partitionBy("key")  # a row for each task, or for each place within one document
    low, high = F.min("low_id").over(same), F.max("high_id").over(same)
    across = spans.where("key IS NOT NULL").select(
        "row", "id", "first", "last", F.when(low == F.col("id"), high).otherwise(low).alias("match"),
        (F.min("low_row").over(same) != F.max("high_row").over(same)).alias("several")).where("several").drop("several")
    spans = spans.where("key IS NULL").select(*across.columns).unionByName(across)

    own = Window.partitionBy("row", "id").orderBy("first", "last")
    before = own.rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("opens", (F.col("first") > F.coalesce(F.max("last").over(before), F.lit(-1))).cast("int")) \
        .withColumn("stretch", F.sum("opens").over(own)).groupBy("row", "id", "stretch").agg(
            F.min("first").alias("first_word"), (F.max("last") - F.min("first")).alias("n_words"),
            F.min("match").alias("match_id")).select("id", "first_word", "n_words", "match_id")


def document_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 50 words and more that documents of the ``documents`` table share."""
    return repeated_passages(table(spark, base, "documents")).withColumnRenamed("id", "doc_id")

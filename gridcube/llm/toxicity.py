"""Toxicity scores from a convolutional text classifier.

Words are looked up by hash: two buckets of the whole word and one of its first bytes, whose
vectors add up. Filters of several widths slide over the words of the whole text, the largest
response of each filter goes to a logistic output, and the weights are trained with numpy on the
driver from a bounded sample of labelled documents. Thresholds are calibrated by language, guessed
from frequent short words of the text itself; scores are shifted so that each language's threshold
is the same score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import words
from .storage import table

THRESHOLD = 0.3
HEAD = 5
BUCKETS, SIZE, WIDTHS, FILTERS = 1 << 16, 8, (1, 2, 3), 6
#: Share of a text's words that one training pass sees.
KEEP = 0.4
#: Frequent short words that tell languages apart.
LANGUAGES = {
    "en": "the of and to in is was that for with",
    "de": "der die und den das ist mit dem ein von",
    "fr": "le les des est une et du pour qui dans",
    "es": "el los las y en del por con una que",
}
_LANGUAGE_OF = np.zeros(1 << 16, dtype=np.int8)
for _i, _list in enumerate(LANGUAGES.values(), 1):
    _LANGUAGE_OF[words.word_hashes([_list.encode()])[0] & np.uint64(0xFFFF)] = _i


def encode(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket numbers of every word (three columns), where each text's words begin, and its language."""
    hashes, bounds, heads = words.word_hashes(texts, HEAD)
    buckets = np.column_stack([hashes >> np.uint64(48), (hashes >> np.uint64(32)) & np.uint64(0xFFFF),
                               heads >> np.uint64(48)]).astype(np.int32)
    hits = _LANGUAGE_OF[hashes & np.uint64(0xFFFF)]
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    counts = np.bincount(row * 5 + hits, minlength=5 * len(texts)).reshape(-1, 5)
    counts[:, 0] = 0
    return buckets, bounds, counts.argmax(axis=1)


class TextCnn:
    """Weights of the classifier; ``offsets`` holds the calibrated threshold of each language."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.tables = [rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32) for _ in range(3)]
        self.filters = [rng.normal(0, 0.5, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.biases = np.zeros((len(WIDTHS), FILTERS), dtype=np.float32)
        self.out = rng.normal(0, 0.5, len(WIDTHS) * FILTERS).astype(np.float32)
        self.base = np.float32(0)
        self.offsets = np.zeros(1 + len(LANGUAGES), dtype=np.float32)

    def _vectors(self, buckets: np.ndarray) -> np.ndarray:
        return sum(t[buckets[:, i]] for i, t in enumerate(self.tables))

    def pooled(self, vectors: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter over one text, and its position if asked for."""
        top, at = np.zeros(self.biases.shape, np.float32), np.zeros(self.biases.shape, dtype=int)
        every = (vectors @ np.concatenate([part for f in self.filters for part in f], axis=1)) \
            .reshape(len(vectors), sum(WIDTHS), FILTERS)
        for k, width in enumerate(WIDTHS):
            n, first = len(vectors) - width + 1, sum(WIDTHS[:k])
            if n > 0:
                found = every[:n, first]
                for o in range(1, width):
                    found = found + every[o:o + n, first + o]
                if where:
                    at[k] = found.argmax(axis=0)
                top[k] = np.maximum(found.max(axis=0) + self.biases[k], 0)
        return top, at

    def logits(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        vectors = self._vectors(buckets)
        tops = [self.pooled(vectors[a:b])[0].ravel() for a, b in zip(bounds[:-1], bounds[1:])]
        return np.array(tops, dtype=np.float32).reshape(len(bounds) - 1, -1) @ self.out + self.base

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Scores from 0 to 1; at ``THRESHOLD`` a text is as toxic as its language's threshold."""
        buckets, bounds, language = encode(texts)
        z = self.logits(buckets, bounds) - self.offsets[language] + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30).astype(np.float64)))

    def fit(self, texts: list[tuple[np.ndarray, int]], labels: np.ndarray, epochs: int, rate: float = 0.05) -> None:
        """Train by AdaGrad; with max pooling, only the words that win a filter get a gradient.

        Each pass sees a random part of every text, so that no telling word hides behind others.
        """
        rng, n = np.random.default_rng(3), len(texts)
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.base = np.float32(np.log(share / (1 - share)))
        seen = {id(a): np.full(a.shape, 1e-3, np.float32) for a in (*self.tables, *self.filters, self.biases, self.out)}

        def step(array: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
            total = seen[id(array)]
            total[rows] += gradient * gradient
            array[rows] -= rate * gradient / np.sqrt(total[rows])

        for _ in range(epochs):
            for start in range(0, n, 16):
                if start == 0:
                    order = rng.permutation(n)
                pick = order[start:start + 16]
                word_rows, word_grads = [], []
                sums = [np.zeros_like(f) for f in self.filters], np.zeros_like(self.biases), np.zeros_like(self.out)
                for i in pick:
                    buckets = texts[i][0]
                    buckets = buckets[rng.random(len(buckets)) < KEEP]
                    vectors = self._vectors(buckets)
                    top, at = self.pooled(vectors, where=True)
                    z = float(top.ravel() @ self.out + self.base)
                    error = np.float32((1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[i]) / len(pick))
                    back = (error * self.out).reshape(top.shape) * (top > 0)
                    sums[2][:] += error * top.ravel()
                    sums[1][:] += back
                    for k, width in enumerate(WIDTHS):
                        live = np.flatnonzero(back[k])
                        here = at[k, live, None] + np.arange(width)
                        pull = back[k, live, None, None]
                        sums[0][k][:, :, live] += (pull * vectors[here]).transpose(1, 2, 0)
                        word_rows.append(buckets[here].reshape(-1, 3))
                        word_grads.append((pull * self.filters[k][:, :, live].transpose(2, 0, 1)).reshape(-1, SIZE))
                for array, gradient in zip((*self.filters, self.biases, self.out), (*sums[0], *sums[1:])):
                    step(array, gradient)
                rows, grads = np.concatenate(word_rows), np.concatenate(word_grads)
                for i, array in enumerate(self.tables):
                    own, place = np.unique(rows[:, i], return_inverse=True)
                    total = np.zeros((len(own), SIZE), np.float32)
                    np.add.at(total, place, grads)
                    step(array, total, own)

    def calibrate(self, texts: list[tuple[np.ndarray, int]], labels: np.ndarray) -> None:
        """Threshold of each language: halfway in the widest gap among those with the fewest errors."""
        z = np.array([self.logits(b, np.array([0, len(b)]))[0] for b, _ in texts])
        language = np.array([x for _, x in texts])
        self.offsets[:] = _best_threshold(z, labels)
        for code in range(1, len(self.offsets)):
            own = language == code
            if min(labels[own].sum(), (1 - labels[own]).sum()) >= 10:
                self.offsets[code] = _best_threshold(z[own], labels[own])


def _best_threshold(z: np.ndarray, labels: np.ndarray) -> float:
    if not len(z):
        return 0.0
    order = np.argsort(z)
    z, y = z[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([[0], np.cumsum((1 - y)[::-1])])[::-1]
    cuts = np.concatenate([[z[0] - 1], (z[1:] + z[:-1]) / 2, [z[-1] + 1]])
    gaps = np.concatenate([[0], np.diff(z), [0]])
    best = np.flatnonzero(errors == errors.min())
    return float(cuts[best[np.argmax(gaps[best])]])


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in words.slices(batch["text"]):
            buckets, bounds, language = encode(texts)
            data = [buckets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].slice(first, len(texts)), pa.array(data, pa.binary()), pa.array(language.astype(np.int32)),
                 batch["label"].slice(first, len(texts))], ["id", "words", "language", "label"])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_training_docs: int = 7000, epochs: int = 4) -> TextCnn:
    """Train on whole texts of ``docs`` (``id, text``) with ``labels`` (``id, label`` 0 or 1).

    At most ``max_training_docs`` labelled documents are used, chosen by a hash of their id; a fifth
    of them calibrates the thresholds. Null ids and labels are ignored. Without labels of both
    kinds the model can't tell texts apart and gives them all one score, below ``THRESHOLD``.
    """
    sample = labels.where("id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.max("label").cast("int").alias("label")) \
        .orderBy(F.xxhash64("id"), "id").limit(max_training_docs)
    rows = docs.join(F.broadcast(sample), "id").select("id", "text", "label") \
        .mapInArrow(_encoded, "id long, words binary, language int, label int").collect()
    rows = sorted({r["id"]: r for r in rows}.values(), key=lambda r: words.mix(np.array([r["id"]]).astype(np.uint64))[0])
    texts = [(np.frombuffer(r["words"], dtype=np.int32).reshape(-1, 3), r["language"]) for r in rows]
    truth = np.array([r["label"] for r in rows], dtype=np.int64)
    model, held = TextCnn(), len(rows) // 5
    if len(set(truth[held:])) < 2:
        model.out[:], model.offsets[:] = 0, 1
        return model
    model.fit(texts[held:], truth[held:], epochs + 20000 // (len(texts) + 1000))
    model.calibrate(texts[:held], truth[:held]) if len(set(truth[:held])) == 2 else model.calibrate(texts, truth)
    return model


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """``id, score`` for every row of ``docs`` (``id, text``); null and empty texts get a score too."""
    model = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.slices(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, len(texts)), pa.array(model.value.scores(texts))], ["id", "score"])

    return docs.select("id", "text").mapInArrow(run, "id long, score double")


def _held_out() -> F.Column:
    return F.crc32(F.col("id").cast("string").cast("binary")) % 4 == 2


def _inputs(docs: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    labels = table(docs.sparkSession, base, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return docs.select(F.col("doc_id").cast("long").alias("id"), "text"), labels.where(~_held_out())


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from ``labels`` without the held-out quarter."""
    docs, labels = _inputs(table(spark, base, "documents"), base)
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        F.col("id").alias("doc_id"), _held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pipeline stage: documents that score as toxic go.

    Null and empty texts, repeated rows and null ids are scored like any other. Without labels of both kinds every
    document stays. An empty table gives an empty result.
    """
    rows, labels = _inputs(docs, base)
    model = spark.sparkContext.broadcast(train_toxicity(rows, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.slices(batch["text"]):
                yield batch.slice(first, len(texts)).filter(pa.array(model.value.scores(texts) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)

"""Quality scores from a generalised additive model with pairwise interactions.

Each whole text is reduced to a few statistics of its characters, words and lines. The model adds
up one table per statistic and one per chosen pair of statistics. Training goes round the
statistics, and later the pairs, and each time adds a shallow tree, written as a step in the table.
A score is therefore a sum of looked-up steps, which also shows why a text scored as it did.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import words
from .storage import stored, table

THRESHOLD = 0.3
BINS, PAIR_BINS = 32, 8
#: Byte classes whose shares are statistics.
CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digits": range(48, 58), "beyond_ascii": range(128, 256),
    "sentence_marks": b".,;:?", "shouting": b"!", "columns": b"|", "symbols": b"#$%&*+/<=>@\\^_`{}~[]", "lines": b"\n",
}
STATISTICS = ["bytes", "words", "word_length", "repeated_next", "distinct_words", "repeated_runs", *CLASSES]
_CLASS_OF = np.array([[b in members for members in CLASSES.values()] for b in range(256)], dtype=np.int64)


def _repeated(hashes: np.ndarray) -> float:
    """Share of values that occurred before."""
    if len(hashes) < 2:
        return 0.0
    ordered = np.sort(hashes)
    return float(np.count_nonzero(ordered[1:] == ordered[:-1])) / len(hashes)


def statistics(texts: list[bytes | None]) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; an empty or null text has only zeros."""
    out = np.zeros((len(texts), len(STATISTICS)), dtype=np.float32)
    hashes, bounds = words.word_hashes(texts)
    runs, first = words.shingles(hashes, bounds, 4)
    for i, text in enumerate(texts):
        if text:
            n, own = len(text), hashes[bounds[i]:bounds[i + 1]]
            counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) @ _CLASS_OF
            out[i, :2] = np.log1p([n, len(own)])
            if len(own):
                out[i, 2] = n / len(own)
                out[i, 3] = np.count_nonzero(own[1:] == own[:-1]) / len(own)
                out[i, 4] = 1 - _repeated(own)
                out[i, 5] = _repeated(runs[first[i]:first[i + 1]])
            out[i, 6:] = counts / n
    return out


class AdditiveModel:
    """Tables of steps by statistic and by pair of statistics."""

    def __init__(self, base: float = 0.0):
        self.base = base
        self.edges: list[np.ndarray] = []
        self.tables: list[np.ndarray] = []
        self.pairs: dict[tuple[int, int], np.ndarray] = {}

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)])

    def _sum(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for i, steps in enumerate(self.tables):
            total += steps[bins[:, i]]
        for (i, j), steps in self.pairs.items():
            total += steps[bins[:, i] * PAIR_BINS // BINS, bins[:, j] * PAIR_BINS // BINS]
        return total

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1."""
        total = self._sum(self._binned(x)) if self.tables else np.full(len(x), self.base)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 60, pairs: int = 8, rate: float = 0.3) -> None:
        share = np.clip(y.mean(), 0.01, 0.99)
        self.base = float(np.log(share / (1 - share)))
        self.edges = [np.unique(np.quantile(c, np.arange(1, BINS) / BINS)) for c in x.T]
        self.tables = [np.zeros(BINS) for _ in self.edges]
        bins = self._binned(x)
        coarse = bins * PAIR_BINS // BINS

        def pulls(z):
            p = 1 / (1 + np.exp(-z))
            return y - p, p * (1 - p)

        z = self._sum(bins)
        for _ in range(rounds):
            for i in range(len(self.tables)):
                sums = [np.bincount(bins[:, i], w, BINS) for w in pulls(z)]
                step, _ = _tree(*sums)
                self.tables[i] += rate * step
                z += rate * step[bins[:, i]]
        sums = {(i, j): [np.bincount(coarse[:, i] * PAIR_BINS + coarse[:, j], w, PAIR_BINS ** 2).reshape(PAIR_BINS, -1)
                         for w in pulls(z)] for i, j in combinations(range(len(self.tables)), 2)}
        best = sorted(sums, key=lambda pair: -_pair_tree(*sums[pair])[1])[:pairs]
        self.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in best}
        for _ in range(rounds // 2):
            for i, j in best:
                cell = coarse[:, i] * PAIR_BINS + coarse[:, j]
                step, _ = _pair_tree(*(np.bincount(cell, w, PAIR_BINS ** 2).reshape(PAIR_BINS, -1) for w in pulls(z)))
                self.pairs[i, j] += rate * step
                z += rate * step[coarse[:, i], coarse[:, j]]


def _tree(pull: np.ndarray, weight: np.ndarray, depth: int = 2) -> tuple[np.ndarray, float]:
    """A shallow tree over the bins of one statistic: the step of each bin, and the gain."""
    total, mass = pull.sum(), weight.sum() + 1.0
    step, gain = np.full(len(pull), total / mass), total ** 2 / mass
    if depth == 0 or len(pull) < 2:
        return step, gain
    left, left_mass = np.cumsum(pull)[:-1], np.cumsum(weight)[:-1] + 1.0
    split = left ** 2 / left_mass + (total - left) ** 2 / (mass - left_mass + 1.0)
    at = int(np.argmax(split)) + 1
    if split[at - 1] <= gain:
        return step, gain
    halves = [_tree(pull[part], weight[part], depth - 1) for part in (slice(at), slice(at, None))]
    return np.concatenate([h[0] for h in halves]), sum(h[1] for h in halves)


def _pair_tree(pull: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree that splits the first statistic of a pair once and the second within each half."""
    best = (np.zeros_like(pull), -1.0)
    for at in range(1, len(pull)):
        halves = [_tree(pull[part].sum(axis=0), weight[part].sum(axis=0), 1) for part in (slice(at), slice(at, None))]
        gain = halves[0][1] + halves[1][1]
        if gain > best[1]:
            best = np.vstack([np.tile(halves[0][0], (at, 1)), np.tile(halves[1][0], (len(pull) - at, 1))]), gain
    return best


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in words.slices(batch["text"]):
            yield pa.RecordBatch.from_arrays(
                [batch["id"].slice(first, len(texts)), pa.array(list(statistics(texts)), pa.list_(pa.float32()))],
                ["id", "statistics"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """``id, statistics`` for every row of ``docs`` (``id, text``), stored."""
    return stored(docs.select("id", "text").mapInArrow(_measure, "id long, statistics array<float>"), "statistics")


def train_quality(measured: DataFrame, labels: DataFrame, max_training_docs: int = 30000) -> AdditiveModel:
    """Train on ``text_statistics`` with ``labels`` (``id, label`` 0 or 1).

    At most ``max_training_docs`` labelled documents are used, chosen by a hash of their id. Null
    ids and labels are ignored. Without labels of both kinds all texts get one score.
    """
    sample = labels.where("id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label")) \
        .orderBy(F.xxhash64("id"), "id").limit(max_training_docs)
    rows = sorted(measured.join(F.broadcast(sample), "id").select("id", "statistics", "label").collect())
    truth, model = np.array([r["label"] for r in rows], dtype=np.float64), AdditiveModel()
    if len(set(truth)) == 2:
        model.fit(np.array([r["statistics"] for r in rows], dtype=np.float32), truth)
    return model


def score_quality(measured: DataFrame, model: AdditiveModel) -> DataFrame:
    """``id, score`` for every row of ``text_statistics``; empty and null texts get a score too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["statistics"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(model.scores(x))], ["id", "score"])

    return measured.mapInArrow(run, "id long, score double")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of the ``documents`` table, learned from ``labels`` without the held-out fifth."""
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 0
    measured = text_statistics(table(spark, base, "documents").select(F.col("doc_id").cast("long").alias("id"), "text"))
    labels = table(spark, base, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return score_quality(measured, train_quality(measured, labels.where(~held_out))).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""Secrets in texts: known forms by pattern, other random strings by two character models.

Passwords and keys look random, while identifiers, words and numbers do not. Two Markov models
hold how characters follow each other in secrets and in ordinary strings. A string is reported when it is
far likelier under the first. Both learn from labelled samples; in a table without labels, what the patterns find
serves as secrets and every other string as ordinary. The counts cover the whole table. They are made
on the executors, and their number depends on the alphabet alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import table
from .words import slices

KINDS = ("assign", "access", "hex", "random")
#: Names a secret is assigned to, in either case; the value is the second group.
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Characters of a string; 0 stands for its ends.
ALPHABET = b"\n" + bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + b"+/_=-"
SIZE = len(ALPHABET)
CODE = np.zeros(256, dtype=np.int64)
CODE[list(ALPHABET)] = np.arange(SIZE)
#: Ordinary strings of this length and more are counted; secrets of any length.
SAMPLE = re.compile(r"[A-Za-z0-9+/_=-]{6,}")


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """Start, end, kind and start of the secret itself of everything the patterns find."""
    found = [(m.start(), m.end(), "assign", m.start(2)) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 8]
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        found += [(m.start(), m.end(), kind, m.start()) for m in pattern.finditer(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _pairs(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Two successive characters as one number, an end before each string, and where each string begins."""
    codes = CODE[np.frombuffer("\n".join(["", *strings]).encode(), dtype=np.uint8)]
    return codes[:-1] * SIZE + codes[1:], np.cumsum([0] + [len(s) + 1 for s in strings[:-1]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, SIZE ** 2), dtype=np.int64)
    for batch in batches:
        samples = [s for s in zip(batch["text"].to_pylist(), batch["secret"].to_pylist()) if s[0] and s[0].isascii()]
        for row in (0, 1):
            pairs, _ = _pairs([text for text, secret in samples if secret == row])
            counts[row] += np.bincount(pairs[pairs % SIZE > 0], minlength=SIZE ** 2)
    yield _counted(counts)


def _counted(counts: np.ndarray) -> pa.RecordBatch:
    secret, pair = np.nonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(secret > 0), pa.array(pair), pa.array(counts[secret, pair])],
                                      ["secret", "pair", "n"])


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the strings of whole texts, labelled by the patterns."""
    counts = np.zeros((2, SIZE ** 2), dtype=np.int64)
    for batch in batches:
        for _, texts in slices(batch["text"]):
            ordinary, secret = [], []
            for text in texts:
                rest, at = [], 0
                text = (text or b"").decode()
                for start, end, _, value in pattern_spans(text):
                    if start >= at:
                        secret += SAMPLE.findall(text, value, end)
                        rest.append(text[at:start])
                        at = end
                ordinary += SAMPLE.findall(" ".join([*rest, text[at:]]))
            for row, strings in enumerate((ordinary, secret)):
                pairs, _ = _pairs(strings)
                counts[row] += np.bincount(pairs[pairs % SIZE > 0], minlength=SIZE ** 2)
    yield _counted(counts)


def _likelihoods(counts: np.ndarray, weight: float = 8.0) -> np.ndarray:
    """Log probability of each character after each other one; after rare ones it leans on how common it is at all."""
    pairs = counts.reshape(SIZE, SIZE)
    common = (pairs.sum(axis=0) + 1) / (pairs.sum() + SIZE - 1)
    return np.log((pairs + weight * common) / (pairs.sum(axis=1, keepdims=True) + weight)).ravel()


def _model(counted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every two characters; at most two counts for each come to the driver.

    Half of the first model is plain chance, as new kinds of secrets use other characters than the samples.
    """
    counts = np.zeros((2, SIZE ** 2))
    for secret, pair, n in counted.groupBy("secret", "pair").agg(F.sum("n")).toLocalIterator():
        counts[int(secret), pair] = n
    secret = np.logaddexp(_likelihoods(counts[1]), -np.log(SIZE - 1)) - np.log(2)
    return (secret - _likelihoods(counts[0])).astype(np.float32)


COUNTED = "secret boolean, pair long, n long"


def train_on_samples(samples: DataFrame) -> np.ndarray:
    """Model from single strings labelled as secret or ordinary: ``text string, secret boolean``.

    Nulls and strings with characters outside ASCII are left out. Without samples of a kind, its characters count as drawn by chance.
    """
    return _model(samples.select("text", "secret").where("secret IS NOT NULL").mapInArrow(_count, COUNTED))


def train_on_documents(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Model from all strings of whole texts, those found by the patterns labelled as secrets."""
    return _model(docs.select(F.col(text_col).alias("text")).mapInArrow(_count_documents, COUNTED))


def _scan(model: np.ndarray, min_length: int, min_ratio: float):
    strings = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % min_length)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                found, open_strings = [], []
                for row, text in enumerate(texts):
                    text = (text or b"").decode()
                    spans = pattern_spans(text)
                    found.append([s[:3] for s in spans])
                    at, reach = 0, 0
                    for m in strings.finditer(text):
                        while at < len(spans) and spans[at][0] < m.end():
                            reach, at = max(reach, spans[at][1]), at + 1
                        if reach <= m.start():
                            open_strings.append((row, m.start(), m.end(), m.group()))
                if open_strings:
                    pairs, begins = _pairs([s[3] for s in open_strings])
                    ratios = np.add.reduceat(np.where(pairs % SIZE > 0, model[pairs], 0), begins)
                    for i in np.flatnonzero(ratios >= min_ratio):
                        row, start, end, _ = open_strings[i]
                        found[row].append((start, end, "random"))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, len(texts)),
                     pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in sorted(
                         spans, key=lambda s: (s[0], KINDS.index(s[2])))] for spans in found], pa.list_(span))],
                    ["id", "spans"])
    return run


def scan_secrets(docs: DataFrame, model: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                 min_length: int = 16, min_ratio: float = 12.0) -> DataFrame:
    """Secrets in each whole text: ``id, spans (array of kind, start, end)``, in code points, the end exclusive.

    The kinds are ``assign`` (a value given to a name such as password, at least 8 characters), ``access`` (key ids that start with
    AKIA), ``hex`` (32 digits and more) and ``random``: strings of ``min_length`` characters and more, outside the others,
    whose log-likelihood ratio under ``model`` is ``min_ratio`` or more. Spans are sorted by start, then in
    that order of kinds. A null or empty text has none. Rows are scanned one by one, so repeated rows and null ids
    stay; other columns are ignored; an empty table gives an empty result.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _scan(model, min_length, min_ratio), "id long, spans array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in the ``documents`` table: counts of each known form, and all spans as ``kind:start:end``."""
    docs = table(spark, base, "documents")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def n(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan_secrets(docs, train_on_documents(docs)).select(
        F.col("id").alias("doc_id"), n("assign"), n("access"), n("hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))

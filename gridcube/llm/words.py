"""Words of texts as 64-bit hashes, computed for many texts at once with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return. A-Z count as a-z; every other byte counts as it is. Each word gets a polynomial hash
read off running sums over the bytes, so no Python code runs per word. A null text has no words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 2 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_IS_SPACE] = 0
_powers = np.ones((2, 1), dtype=np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse, for exponents up to ``n``."""
    global _powers
    if _powers.shape[1] <= n:
        steps = np.empty((2, n + 1), dtype=np.uint64)
        steps[:, 0] = 1
        steps[0, 1:] = _BASE
        steps[1, 1:] = _INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly; different values stay different."""
    v = values ^ (values >> np.uint64(30))
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _hash_slice(data: bytes, head: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word of ``data``, and the hash of its first ``head`` bytes."""
    codes = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[codes], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64), starts, np.empty(0, dtype=np.uint64)
    power, inverse = _powers_to(len(codes))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[codes] * power[:len(codes)], out=sums[1:])
    hashes, scale = sums[ends] - sums[starts], inverse[starts]
    heads = mix((sums[np.minimum(starts + head, ends)] - sums[starts]) * scale) if head else hashes[:0]
    return mix(hashes * scale), starts, heads


def _cut(text: bytes) -> list[bytes]:
    """A long text in slices that end between words."""
    parts, at = [], 0
    while len(text) - at > 2 * SLICE_BYTES:
        space = _SPACE.search(text, at + SLICE_BYTES)
        if not space:
            break
        parts.append(text[at:space.start()])
        at = space.start()
    return [*parts, text[at:]]


def word_hashes(texts: list[bytes | None], head: int = 0) -> tuple[np.ndarray, ...]:
    """Hashes of all words in order, and where each text's words begin (one entry more than texts).

    With ``head`` a third array follows: the hashes of the words' first ``head`` bytes.
    """
    if len(texts) == 1 and texts[0] and len(texts[0]) > 2 * SLICE_BYTES:
        parts = [_hash_slice(part, head) for part in _cut(texts[0])]
        hashes, heads = (np.concatenate([p[i] for p in parts]) for i in (0, 2))
        bounds = np.array([0, len(hashes)])
    else:
        texts = [t or b"" for t in texts]
        hashes, starts, heads = _hash_slice(b"\n".join(texts), head)
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    return (hashes, bounds, heads) if head else (hashes, bounds)


def slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes | None]]]:
    """The texts of an Arrow column as bytes: position of the first one, and about SLICE_BYTES of them."""
    column = texts.cast(pa.binary()) if not pa.types.is_binary(texts.type) else texts
    first, held, size = 0, [], 0
    for i, value in enumerate(column):
        text = value.as_py()
        if held and size + len(text or b"") > SLICE_BYTES:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text or b"")
    if held:
        yield first, held


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and where each text's runs begin.

    A text of fewer words, but at least one, has its whole word sequence as its only run.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    if not first[-1]:
        return np.empty(0, dtype=np.uint64), first
    weights = _powers_to(width)[0]
    padded = np.concatenate([hashes, np.zeros(width, dtype=np.uint64)])
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(width):
        rolled += padded[i:i + len(hashes)] * weights[i]
    at = np.arange(first[-1]) + np.repeat(bounds[:-1] - first[:-1], runs)
    out = rolled[at]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        own = hashes[bounds[i]:bounds[i + 1]]
        out[first[i]] = (own * weights[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), first


def rolling(hashes: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position of ``at`` on."""
    power, inverse = _powers_to(len(hashes))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * power[:len(hashes)], dtype=np.uint64)])
    return mix((sums[at + width] - sums[at]) * inverse[at])

"""Periodic runs of words: stretches of a text that repeat one sequence of words several times in a row.

The first phase of Baier's suffix sorter groups the positions of a text by their longest Lyndon word.
Done under an order of the words and under its reverse, it meets a root of every run. Roots that
repeat are extended to both sides as far as words one period apart agree. That takes a few steps per
word, so it is spent only on the parts of a text that can hold a run: a run of 24 words that repeats
its period three times holds windows of 16 words that come again one period later.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mix, rolling, slices

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(word: list[int]) -> np.ndarray:
    """Length of the longest Lyndon word from each position, letters ordered by their numbers.

    Groups of positions are taken from the greatest down. Each member ends where the next position
    not yet taken begins. The position before a member takes it over: it moves to a new group just above its own,
    the higher the more equal members it took over.
    """
    n = len(word)
    letters = defaultdict(list)
    for i, letter in enumerate(word):
        letters[letter].append(i)
    members = [letters[letter] for letter in sorted(letters)]
    group = [0] * n
    for g, positions in enumerate(members):
        for i in positions:
            group[i] = g
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    left, right = list(range(-1, n)), [*range(1, n + 1), 0]  # neighbours not yet taken; the last entry is a stop
    lengths, top = [0] * n, len(members) - 1
    while top >= 0:
        taken: dict[int, int] = defaultdict(int)
        for i in members[top]:
            if group[i] == top:
                before, after = left[i], right[i]
                lengths[i] = after - i
                left[after], right[before] = before, after
                taken[before] += 1
        taken.pop(-1, None)
        moved = defaultdict(list)
        for i, times in taken.items():
            moved[group[i], times].append(i)
        top, place = below[top], {}
        for (old, _), positions in sorted(moved.items()):
            new, at = len(members), place.get(old, old)
            members.append(positions)
            for i in positions:
                group[i] = new
            below.append(at)
            above.append(above[at])
            if at == top:
                top = new
            else:
                below[above[at]] = new
            above[at] = place[old] = new
    return np.array(lengths, dtype=np.int64)


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many entries two arrays share from their beginning."""
    at, step, n = 0, 64, min(len(a), len(b))
    while at < n:
        differ = np.flatnonzero(a[at:min(at + step, n)] != b[at:min(at + step, n)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return n


def _stretches(hashes: np.ndarray, min_words: int, repeats: int) -> list[tuple[int, int]]:
    """Parts of a text, from and to, outside which no run can lie.

    Only windows that come again count, at a distance that fits ``repeats`` times into their part.
    """
    n, width = len(hashes), -(-min_words * (repeats - 1) // repeats)
    if n < min_words:
        return []
    windows = rolling(hashes, np.arange(n - width + 1), width)
    order = np.argsort(windows, kind="stable")
    again = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    first, second = order[again], order[again + 1]
    room = np.full(len(windows), n)
    while True:
        near = (second - first) * repeats <= room[first]
        first, second = first[near], second[near]
        edges = np.zeros(n + 1, dtype=np.int64)
        for at in (first, second):
            np.add.at(edges, at, 1)
            np.add.at(edges, at + width, -1)
        inside = np.cumsum(edges[:-1]) > 0
        bounds = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)
        if near.all():
            return [(int(a), int(b)) for a, b in bounds if b - a >= min_words]
        for a, b in bounds:
            room[a:b] = b - a


def periodic_runs(ids: np.ndarray, min_words: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start, then period.

    ``ids`` numbers the words of a text. A run has at least ``min_words`` words and ``repeats`` periods, and no
    neighbouring word continues it.
    """
    hashes = mix(ids.astype(np.uint64) + np.uint64(1))
    runs, ends = set(), {}
    for a, b in _stretches(hashes, min_words, repeats):
        part, roots = ids[a:b], []
        for letters in (part, -part):
            period = lyndon_lengths(letters.tolist())
            at = np.arange(len(part))
            same = np.maximum(np.maximum(min_words - 2 * period, (repeats - 2) * period) + 1, 1)
            fits = at + period + same <= len(part)
            at, period, same = at[fits] + a, period[fits], same[fits]
            again = rolling(hashes, at, same) == rolling(hashes, at + period, same)
            roots += zip(at[again].tolist(), period[again].tolist())
        for i, period in sorted(roots):
            if i + period < ends.get(period, 0):
                continue  # a later root of a run already found
            start = i - _agree(ids[:i][::-1], ids[:i + period][::-1])
            end = i + period + _agree(ids[i:], ids[i + period:])
            if end - start >= max(min_words, repeats * period):
                ends[period] = end
                runs.add((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _find(min_words: int, repeats: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                found, collapsed = [], []
                for text in texts:
                    words, numbers = (text or b"").split(), defaultdict(count().__next__)
                    ids = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
                    runs = periodic_runs(ids, min_words, repeats)
                    if runs:
                        keep = np.ones(len(words), dtype=bool)
                        for start, length, period in runs:
                            keep[start + period:start + length] = False
                        words = [words[i] for i in np.flatnonzero(keep)]
                    found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                    collapsed.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, len(texts)), pa.array(found, pa.list_(RUN)),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])
    return run


def document_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = 24, repeats: int = 3) -> DataFrame:
    """Periodic runs of each text, and the text with each run cut down to its first period.

    Words are what stands between ASCII white space, numbered from 0; letter case counts. Returns per row
    ``id, runs (array of start, length, period), collapsed``; ``collapsed`` joins the kept words by one blank.
    A null or empty text has no runs and collapses to an empty text. Repeated rows and null ids are handled row by row;
    other columns are ignored; an empty table gives an empty result.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _find(min_words, repeats),
        "id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row per result of ``document_runs``: number of runs, the run that repeats most often, and checksums.

    Of runs that repeat equally often the first one counts, then the one of the shorter period. ``exponent_milli`` is
    length / period in thousandths, rounded down; without runs it is null, like ``start, length`` and ``period``.
    """
    most = F.array_sort("runs", lambda a, b: F.coalesce(
        F.nullif(F.signum(b["length"] * a["period"] - a["length"] * b["period"]).cast("int"), F.lit(0)),
        F.nullif(F.signum(a["start"] - b["start"]).cast("int"), F.lit(0)),
        F.signum(a["period"] - b["period"]).cast("int")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("top", F.get(most, F.lit(0))).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
